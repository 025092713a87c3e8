"""Aggregate expressions shared across reports, with standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.numbers import exact_sum_sql, to_fixed_decimal


def trip_count(alias: str = "total_trip") -> Column:
    """Count the trips."""
    return F.count("*").alias(alias)


def revenue(alias: str = "total_revenue") -> Column:
    """Sum ``total_amount`` without rounding."""
    return F.sum("total_amount").alias(alias)


def rounded_revenue(alias: str = "total_revenue") -> Column:
    """Sum ``total_amount`` exactly, then round once to two decimal places."""
    return to_fixed_decimal(exact_sum_sql("total_amount"), 18).alias(alias)
