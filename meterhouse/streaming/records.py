"""Streaming jobs that ingest, deduplicate and validate trip records."""

from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.clock import date_of
from meterhouse.operators.joins import prune_to_candidate_matches, null_safe_anti_join
from meterhouse.operators.keyed import min_row_per_key
from meterhouse.plans.deliveries import stage_file_deliveries
from meterhouse.plans.silver import append_raw_trips, restore_raw_columns
from meterhouse.sources.folders import literally
from meterhouse.sources.layouts import list_files
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Change, Warehouse
from meterhouse.streaming.feed import Feed, stage_load
from meterhouse.tables import (
    BRONZE_TRIPS,
    DELIVERED_TRIPS,
    DISTINCT_TRIPS,
    INGESTED_FILES,
    ISSUES,
    RAW_TRIP_SCHEMA,
    TRIPS,
)


def ingest_new_files(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Append incoming files to the bronze trips table, skipping file names already ingested.

    Among files with the same name, the oldest is loaded, with ties broken by path, regardless of
    micro-batch boundaries. Ingested file names are committed in the same transaction as their rows.
    """

    def stage_batch(change: Change, paths: list[str]) -> None:
        files_df = list_files(warehouse.spark, [feed.path]).select(
            F.substring_index("path", "/", -1).alias("file_name"),
            "modificationTime",
            "path",
        )
        candidates_df = files_df.filter(
            F.col("file_name").isin([basename(path) for path in paths])
        )
        oldest_files_df = min_row_per_key(candidates_df, ["file_name"])
        new_files_df = oldest_files_df.join(
            change.read(INGESTED_FILES), "file_name", "left_anti"
        )
        if change.append(INGESTED_FILES, new_files_df):
            new_paths = (
                change.appended(INGESTED_FILES).agg(F.collect_list("path")).first()[0]
            )
            stage_load(change, new_paths, BRONZE_TRIPS, append_to_bronze)

    def append_to_bronze(change: Change, trips_df: DataFrame) -> int:
        return change.append(BRONZE_TRIPS, trips_df)

    return feed.watch(warehouse, "ingest", BRONZE_TRIPS, stage_batch)


def ingest_deliveries(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Run the streaming equivalent of :func:`meterhouse.plans.deliveries.load_file_deliveries`.

    The source files are manifests listing each delivery's ``file_id``, ``path`` and ``file_type``.
    """

    def stage_batch(change: Change, paths: list[str]) -> None:
        stage_file_deliveries(
            change, warehouse.spark.read.parquet(*map(literally, paths))
        )

    return feed.watch(warehouse, "deliveries", DELIVERED_TRIPS, stage_batch)


def drop_repeats(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Deduplicate and store trip records, regardless of how late a duplicate arrives.

    ``dropDuplicates`` would keep every record in the state store indefinitely. Instead, each batch
    is anti-joined against the target table, pruned to the batch's pickup date partitions.
    """

    def stage_batch(change: Change, batch_df: DataFrame) -> int:
        deduped_df = batch_df.distinct().withColumn(
            "pickup_date", date_of("tpep_pickup_datetime")
        )
        deduped_df = materialize(deduped_df)
        existing_df = prune_to_candidate_matches(
            change.read(DISTINCT_TRIPS),
            deduped_df,
            RAW_TRIP_SCHEMA.names,
            "pickup_date",
        )
        new_trips_df = null_safe_anti_join(
            deduped_df, existing_df, RAW_TRIP_SCHEMA.names
        )
        return change.append(
            DISTINCT_TRIPS, new_trips_df.hint("rebalance", "pickup_date")
        )

    return feed.load_trips(warehouse, "distinct_trips", DISTINCT_TRIPS, stage_batch)


def split_trips(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Validate trips using the stored zones and route each to the cleaned or quarantine table."""
    return feed.load_trips(warehouse, "silver", TRIPS, append_raw_trips)


def outcomes_by_date(warehouse: Warehouse) -> DataFrame:
    """Count stored trips by pickup date and ``outcome``, which is 'Valid' or the violated rule."""
    valid_df = warehouse.read(TRIPS).select(
        "pickup_date", F.lit("Valid").alias("outcome")
    )
    quarantined_df = restore_raw_columns(warehouse.read(ISSUES), "tpep_pickup_datetime")
    outcomes_df = valid_df.union(
        quarantined_df.select(date_of("tpep_pickup_datetime"), "error_type")
    )
    return outcomes_df.groupBy("pickup_date", "outcome").agg(
        F.count("*").alias("total_trip")
    )
