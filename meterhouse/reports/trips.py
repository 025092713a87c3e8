"""Trip-level extracts and distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.ordering import with_sequential_ids
from meterhouse.operators.sampling import stratified_sample
from meterhouse.reports.measures import trip_count
from meterhouse.tables import ROUTE, TRIP_KEY, TRIP_TIMES

TRIP_ORDER = (*TRIP_TIMES, *ROUTE, "total_amount")

# Deduplication keeps the record with the highest values, compared in this column order.
BILLING_COLUMNS = ("total_amount", "fare_amount", "tip_amount", "trip_distance")


def trip_stable_ids(trips: DataFrame) -> DataFrame:
    """Assign consecutive IDs in chronological order, so the same input always gets the same IDs."""
    return with_sequential_ids(trips.select(*TRIP_ORDER), "trip_id", TRIP_ORDER)


def trip_dedup_by_key(trips: DataFrame) -> DataFrame:
    """Deduplicate by trip key, keeping the record with the largest charge.

    ``copies`` counts the key's records, and ``versions`` counts their distinct billing values.
    """
    versions = trips.groupBy(*TRIP_KEY, *BILLING_COLUMNS).count()
    deduplicated = versions.groupBy(*TRIP_KEY).agg(
        F.max(F.struct(*BILLING_COLUMNS)).alias("bill"),
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
    )
    return deduplicated.select(*TRIP_KEY, "bill.*", "copies", "versions")


def zone_stratified_sample(
    trips: DataFrame, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted stratified sample that covers every pickup zone."""
    return stratified_sample(
        trips.select(*TRIP_ORDER), ["pickup_location_id"], one_in_n, seed
    )


def approx_zone_quantiles(
    trips: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate fare and duration percentiles per pickup zone using fixed-size sketches."""
    measures = {"fare": "fare_amount", "minutes": "trip_duration_minutes"}
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_aggs = (
        F.percentile_approx(column, probabilities, round(1 / rank_error)).alias(name)
        for name, column in measures.items()
    )
    quantile_cols = (
        F.col(name)[index].alias(f"{name}_p{percentile}")
        for name in measures
        for index, percentile in enumerate(percentiles)
    )
    zone_stats = trips.groupBy("pickup_location_id").agg(trip_count(), *quantile_aggs)
    return zone_stats.select("pickup_location_id", "total_trip", *quantile_cols)
