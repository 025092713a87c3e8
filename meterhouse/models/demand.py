"""Pickup forecasting per zone, and zone clustering by hourly demand profile."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import (
    floor_time,
    is_weekend,
    minute_interval,
    timestamp_ntz_literal,
)
from meterhouse.functions.numbers import zero_fill
from meterhouse.operators.clustering import cluster_histograms
from meterhouse.operators.joins import join_stats
from meterhouse.operators.series import with_overall_aggregates
from meterhouse.sources.scratch import materialize

WEEK = timedelta(days=7)
HOURS_PER_WEEK = 168

# Weight of the citywide prior, in pickups. Above this count, a zone's own hourly profile dominates.
_CITY_PATTERN_WEIGHT = 50

# Hourly counts above this multiple of the typical count are treated as one-off spikes.
_BUSY_DAY_FACTOR = 3

# Dates below this fraction of the typical daily volume may come from incorrect meter clocks.
_SPARSE_DAY_FRACTION = 0.01


def forecast_week(trips: DataFrame, zones: DataFrame, start: date) -> DataFrame:
    """Return forecast, actual and prior-week hourly pickups per zone for the week from ``start``.

    The forecast uses all trips before ``start`` and no later ones. It multiplies the citywide median
    total for the day of the week (robust to storms and festivals) by the zone's share of citywide
    trips for that day type and by the hour's share of the zone's daily trips.
    """
    filtered_trips = trips.filter(F.col("pickup_date") < start + WEEK)
    zone = F.col("pickup_location_id").alias("location_id")
    hourly = materialize(
        filtered_trips.groupBy(
            zone, floor_time("pickup_datetime", 60).alias("hour_start")
        ).count()
    )
    history = _with_calendar(
        hourly.filter(F.col("hour_start") < timestamp_ntz_literal(start))
    )
    offsets = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("offset")
    grid = zones.select("location_id", offsets).select(
        "location_id",
        (timestamp_ntz_literal(start) + F.col("offset") * minute_interval(60)).alias(
            "hour_start"
        ),
    )
    join_keys = ["location_id", "hour_start"]
    lagged = hourly.withColumn(
        "hour_start", F.col("hour_start") + minute_interval(HOURS_PER_WEEK * 60)
    )
    result = _forecast(_with_calendar(grid), history)
    for name, counts in {"actual_trips": hourly, "last_week_trips": lagged}.items():
        result = join_stats(result, join_keys, counts.withColumnRenamed("count", name))
    return result.select(
        *join_keys, "actual_trips", "last_week_trips", "forecast_trips"
    )


def cluster_zones(trips: DataFrame, k: int = 4) -> DataFrame:
    """Group zones that have pickups into ``k`` clusters by hourly pickup distribution."""
    hourly = trips.groupBy(
        F.col("pickup_location_id").alias("location_id"), "pickup_hour"
    ).count()
    bins_sql = ", ".join(
        f"sum(if(pickup_hour = {hour}, count, 0))" for hour in range(24)
    )
    histograms = hourly.groupBy("location_id").agg(
        F.sum("count").alias("total_trip"), F.expr(f"array({bins_sql}) AS by_hour")
    )
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")) - 1
    return cluster_histograms(histograms, "location_id", "by_hour", k).select(
        "location_id",
        "total_trip",
        peak_hour.cast("int").alias("peak_hour"),
        F.col("cluster").alias("cluster_id"),
        F.col("distance").alias("centre_distance"),
    )


def _forecast(grid: DataFrame, history: DataFrame) -> DataFrame:
    weekday_medians = _weekday_median_trips(history)
    slot_cols = ["weekend", "hour"]
    zone_counts = history.groupBy("location_id", *slot_cols).agg(
        _sum_without_spike().alias("own")
    )
    city_counts = zone_counts.groupBy(*slot_cols).agg(F.sum("own").alias("count"))
    city_pattern = with_overall_aggregates(
        city_counts, ["weekend"], city_trips=F.sum("count")
    ).selectExpr(*slot_cols, "city_trips", "count / city_trips AS city_hour")
    # Broadcast the citywide tables: at most 48 rows, one per weekday or per day type and hour.
    enriched = (
        join_stats(grid, ["location_id", *slot_cols], zone_counts)
        .join(F.broadcast(weekday_medians), "weekday", "left")
        .join(F.broadcast(city_pattern), slot_cols, "left")
    )
    zone_trips = F.sum("own").over(Window.partitionBy("location_id", "weekday"))
    zone_share = zone_trips / F.col("city_trips")
    forecast = zero_fill(F.col("city_day") * zone_share * _hour_share(zone_trips))
    return enriched.select(
        "location_id", "hour_start", forecast.alias("forecast_trips")
    )


def _weekday_median_trips(history: DataFrame) -> DataFrame:
    """Return median daily trips per weekday, downweighting dates with few trips or active hours."""
    daily = history.groupBy("weekday", F.to_date("hour_start")).agg(
        F.sum("count").alias("count"), F.count_distinct("hour").alias("hours")
    )
    with_baseline = with_overall_aggregates(
        daily, usual=F.percentile("count", 0.5, F.col("count"))
    )
    weight = F.col("hours") * F.least(
        "count", F.ceil(_SPARSE_DAY_FRACTION * F.col("usual"))
    )
    return with_baseline.groupBy("weekday").agg(
        F.percentile("count", 0.5, weight).alias("city_day")
    )


def _sum_without_spike() -> Column:
    """Sum the counts for a zone and hour across days, capping the maximum to limit one-off spikes."""
    sum_excl_max = F.sum("count") - F.max("count")
    mean_excl_max = sum_excl_max / F.greatest(F.count("*") - 1, F.lit(1))
    return sum_excl_max + F.least(
        F.max("count"), _BUSY_DAY_FACTOR * (mean_excl_max + 1)
    )


def _hour_share(zone_trips: Column) -> Column:
    pseudocount = _CITY_PATTERN_WEIGHT * F.col("city_hour")
    return (F.col("own") + pseudocount) / (zone_trips + _CITY_PATTERN_WEIGHT)


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "weekday": F.weekday("hour_start"),
            "weekend": is_weekend("hour_start"),
            "hour": F.hour("hour_start"),
        }
    )
