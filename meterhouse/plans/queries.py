"""Queries that run the warehouse jobs against an input directory.

Each query runs its job in a new scratch warehouse and returns the stored output.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.operators.joins import join_stats, skew_safe_join
from meterhouse.operators.keyed import (
    diff_row_counts,
    min_row_per_key,
    with_merge_action,
)
from meterhouse.plans import gold, increments, silver
from meterhouse.plans.bronze import load_bronze, load_bronze_lines
from meterhouse.plans.compaction import compact, count_rows_and_files
from meterhouse.plans.refresh import (
    CORE_TABLES,
    refresh_incrementally,
    refresh_warehouse,
)
from meterhouse.reports import measures
from meterhouse.reports.loads import count_relation_rows, warehouse_status
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse
from meterhouse.tables import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    CSV_TRIPS,
    DAILY_MART,
    ISSUES,
    LOAD_AUDIT,
    RESENT_TRIPS,
    ROUTE,
    TRIP_KEY,
    TRIP_TIMES,
    TRIPS,
    ZONES,
)


def build_scratch_trips_warehouse(dataset: Dataset) -> Warehouse:
    """Build a scratch warehouse populated with only the zones and the month's cleaned trips."""
    warehouse = _create_warehouse_with_zones(dataset)
    trips, _ = silver.split_by_validity(dataset.raw_trips, dataset.zone_ids)
    warehouse.replace(TRIPS, silver.with_trip_ids_and_features(trips))
    warehouse.create(TRIPS, ISSUES, DAILY_MART, LOAD_AUDIT)
    return warehouse


def build_scratch_silver_warehouse(dataset: Dataset) -> Warehouse:
    """Build a scratch warehouse with silver loaded from the raw tables instead of bronze."""
    warehouse = dataset.new_warehouse(ZONES, TRIPS, ISSUES, DAILY_MART, LOAD_AUDIT)
    silver.refresh_silver(warehouse, dataset.raw_trips, dataset.raw_zones)
    return warehouse


def build_scratch_gold_warehouse(dataset: Dataset) -> Warehouse:
    """Build the gold layer on top of :func:`build_scratch_silver_warehouse`."""
    warehouse = build_scratch_silver_warehouse(dataset)
    gold.refresh_gold(warehouse, warehouse.read(TRIPS))
    return warehouse


def warehouse_full_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a full refresh and return each relation's stored and audited row counts."""
    dataset = Dataset(spark, input_dir)
    warehouse = dataset.new_warehouse()
    _run_full_refresh(dataset, warehouse)
    return warehouse_status(
        warehouse, [*(table.name for table in CORE_TABLES), *gold.VIEWS]
    )


def warehouse_rerun_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seed the audit log, refresh twice, and return the new entries with current row counts."""
    dataset = Dataset(spark, input_dir)
    warehouse = dataset.new_warehouse()
    warehouse.append(LOAD_AUDIT, dataset.table("load_audit"))
    first_new_id = warehouse.next_id(LOAD_AUDIT, "audit_id")
    _run_full_refresh(dataset, warehouse)
    _run_full_refresh(dataset, warehouse)
    table_names = [
        table.name for table in (BRONZE_TRIPS, BRONZE_ZONES, TRIPS, DAILY_MART)
    ]
    row_counts = count_relation_rows(warehouse, table_names).toDF(
        "target_table", "rows_now"
    )
    new_entries = (
        warehouse.read(LOAD_AUDIT)
        .filter(F.col("audit_id") >= first_new_id)
        .drop("execution_time")
    )
    return new_entries.join(row_counts, "target_table").select(
        *new_entries.columns, "rows_now"
    )


def warehouse_compaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append daily batches to the month's trips, compact, and compare each date before and after."""
    dataset = Dataset(spark, input_dir)
    warehouse = build_scratch_trips_warehouse(dataset)
    _append_daily_batches(dataset, warehouse)
    partition_cols = ["pickup_date"]
    trips_before = materialize(warehouse.read(TRIPS))
    files_before = materialize(
        count_rows_and_files(warehouse.read(TRIPS), partition_cols)
    )
    compact(warehouse, TRIPS)
    warehouse.free_superseded(TRIPS)

    trips_after = warehouse.read(TRIPS)
    row_count_diffs = diff_row_counts(trips_after, trips_before)
    compaction_stats = (
        row_count_diffs.groupBy(*partition_cols).agg(
            F.sum(F.abs("balance")).alias("changed_rows")
        ),
        files_before.selectExpr(*partition_cols, "files AS files_before"),
        count_rows_and_files(trips_after, partition_cols).selectExpr(
            *partition_cols, "files AS files_after"
        ),
    )
    daily_totals = trips_after.groupBy(*partition_cols).agg(
        measures.trip_count(), measures.revenue()
    )
    return reduce(
        lambda left, right: join_stats(left, partition_cols, right),
        compaction_stats,
        daily_totals,
    )


def bronze_trips_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the monthly trip file and return the bronze table."""
    dataset = Dataset(spark, input_dir)
    warehouse = dataset.new_warehouse(BRONZE_TRIPS, LOAD_AUDIT)
    load_bronze(warehouse, BRONZE_TRIPS, dataset.path("raw_taxi_trips"))
    return warehouse.read(BRONZE_TRIPS)


def bronze_zones_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the zone lookup from CSV and return the bronze table."""
    dataset = Dataset(spark, input_dir)
    warehouse = dataset.new_warehouse(BRONZE_ZONES, LOAD_AUDIT)
    load_bronze_lines(warehouse, BRONZE_ZONES, dataset.table("zone_csv_lines"))
    return warehouse.read(BRONZE_ZONES)


def silver_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return the zone dimension."""
    return _create_warehouse_with_zones(Dataset(spark, input_dir)).read(ZONES)


def silver_trips_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build silver and return the cleaned trips."""
    return build_scratch_silver_warehouse(Dataset(spark, input_dir)).read(TRIPS)


def silver_quality_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the quarantine table and return it without ``created_at``."""
    dataset = Dataset(spark, input_dir)
    warehouse = dataset.new_warehouse(ISSUES)
    _, issues = silver.split_by_validity(dataset.raw_trips, dataset.zone_ids)
    warehouse.replace(ISSUES, silver.with_issue_ids(issues))
    return warehouse.read(ISSUES).drop("created_at")


def silver_append_new_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the month's trips, ingest the deliveries, and return the inserted trips."""
    dataset = Dataset(spark, input_dir)
    warehouse = build_scratch_trips_warehouse(dataset)
    increments.append_new_trips(
        warehouse, dataset.table("landing_files"), dataset.landed_trips
    )
    inserted = increments.read_appended_trips(warehouse)
    return inserted.select("trip_id", *TRIP_KEY, "total_amount", "file_id")


def gold_daily_mart_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the month's trips, build gold from them, and return the daily summary view."""
    warehouse = build_scratch_trips_warehouse(Dataset(spark, input_dir))
    gold.refresh_gold(warehouse, warehouse.read(TRIPS))
    return warehouse.by_name(gold.DAILY_SUMMARY)


def gold_trip_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the month's trips and return the view that enriches them with zone names."""
    warehouse = build_scratch_trips_warehouse(Dataset(spark, input_dir))
    gold.publish_views(warehouse)
    return warehouse.by_name(gold.TRIP_ENRICHED)


def gold_zone_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the month's trips and return the zone performance view."""
    warehouse = build_scratch_trips_warehouse(Dataset(spark, input_dir))
    gold.publish_views(warehouse)
    return warehouse.by_name(gold.ZONE_PERFORMANCE)


def daily_mart_late_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the month's mart, merge late deliveries, and return each date with its merge action."""
    dataset = Dataset(spark, input_dir)
    warehouse = dataset.new_warehouse(DAILY_MART, LOAD_AUDIT)
    gold.rebuild_mart(warehouse, dataset.trips)
    mart_before = warehouse.read(DAILY_MART)
    files = dataset.table("landing_files")
    increments.merge_late_trips(
        warehouse, files, dataset.landed_trips, dataset.zone_ids
    )
    return with_merge_action(warehouse.read(DAILY_MART), mart_before, "pickup_date")


def _run_full_refresh(dataset: Dataset, warehouse: Warehouse) -> None:
    trips_path = dataset.path("raw_taxi_trips")
    zones_path = dataset.path("raw_taxi_zones")
    refresh_warehouse(warehouse, trips_path, zones_path, zones_format="parquet")


def _append_daily_batches(dataset: Dataset, warehouse: Warehouse) -> None:
    arrivals = dataset.table("landing_files").selectExpr(
        "file_id", "string(date(arrived_at)) AS day"
    )
    valid_trips = skew_safe_join(
        silver.filter_valid_trips(dataset.landed_trips, dataset.zone_ids),
        arrivals,
        ["file_id"],
    )
    trips = materialize(silver.project_trips(valid_trips, "day"))
    for (day,) in sorted(trips.select("day").distinct().collect()):
        with warehouse.change() as change:
            silver.append_trips(change, trips.filter(F.col("day") == day))


def _create_warehouse_with_zones(dataset: Dataset) -> Warehouse:
    warehouse = dataset.new_warehouse(ZONES)
    warehouse.replace(ZONES, dataset.zones)
    return warehouse
