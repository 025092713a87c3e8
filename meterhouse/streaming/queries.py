"""One-off runs of the streaming jobs. Each processes an input and returns the stored result.

Like :mod:`meterhouse.plans.queries`, they write to a new warehouse in scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.dataset import Dataset
from meterhouse.streaming import records, summaries
from meterhouse.streaming.feed import Feed
from meterhouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    DISTINCT_TRIPS,
    ISSUES,
    LIVE_ZONE_PERFORMANCE,
    REJECT_ALERTS,
    TRIPS,
    ZONES,
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the same files twice and return the bronze trips. The second run is a no-op."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(BRONZE_TRIPS)
    for _ in range(2):
        records.ingest_new_files(
            warehouse, _create_stream_source(dataset)
        ).awaitTermination()
    return warehouse.read(BRONZE_TRIPS)


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered trip records after deduplication."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(DISTINCT_TRIPS)
    records.drop_repeats(
        warehouse, _create_stream_source(dataset, "landed_trips")
    ).awaitTermination()
    return warehouse.read(DISTINCT_TRIPS).drop("pickup_date")


def stream_silver_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of valid trips and of quarantined trips by error type."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(ZONES, TRIPS, ISSUES)
    warehouse.replace(ZONES, dataset.zones)
    records.split_trips(warehouse, _create_stream_source(dataset)).awaitTermination()
    return records.outcomes_by_date(warehouse)


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(DAILY_MART)
    summaries.keep_daily_mart(
        warehouse, _create_stream_source(dataset), dataset.zone_ids
    ).awaitTermination()
    return warehouse.read(DAILY_MART)


def stream_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, dropoffs, revenue and averages per zone."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(LIVE_ZONE_PERFORMANCE)
    summaries.keep_zone_performance(
        warehouse, _create_stream_source(dataset), dataset.zones
    ).awaitTermination()
    return warehouse.read(LIVE_ZONE_PERFORMANCE)


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor and hour combinations in which most trips were rejected."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(REJECT_ALERTS)
    summaries.keep_reject_alerts(
        warehouse, _create_stream_source(dataset), dataset.zone_ids
    ).awaitTermination()
    return warehouse.read(REJECT_ALERTS)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and revenue per zone over one-hour windows that slide every 15 minutes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    summaries.keep_demand_windows(
        warehouse, _create_stream_source(dataset), dataset.zone_ids
    ).awaitTermination()
    return summaries.DEMAND_WINDOWS.read(warehouse)


def stream_zone_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of continuous pickup activity in each zone."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    summaries.keep_activity_spells(
        warehouse, _create_stream_source(dataset), dataset.zone_ids
    ).awaitTermination()
    return summaries.ACTIVITY_SPELLS.read(warehouse)


def _create_stream_source(dataset: Dataset, name: str = "raw_taxi_trips") -> Feed:
    # A file stream does not accept a single file path, so use a glob that matches only that file.
    return Feed(dataset.path(f"{{{name}}}"))
