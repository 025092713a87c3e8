"""Test that physical plans avoid unnecessary scans, shuffles and sorts."""

import re

import pytest
from pyspark.sql import DataFrame

from meterhouse.dataset import Dataset
from meterhouse.operators.joins import filter_by_values
from meterhouse.plans.silver import (
    with_trip_ids_and_features,
    refresh_silver,
    split_by_validity,
)
from meterhouse.reports import loads, queries
from meterhouse.tables import TRIPS
from tests.samples import create_cleaned_trips_df, raw_trips, raw_zones, trip


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_date_filter_prunes_silver_partitions(spark, warehouse, plan_of):
    warehouse.create(TRIPS)
    raw_df = raw_trips(spark, [trip(), trip("2026-01-09 08:00")])
    refresh_silver(warehouse, raw_df, raw_zones(spark))
    catalog_df = spark.table(TRIPS.name).where("pickup_date = '2026-01-05'")
    warehouse_df = filter_by_values(
        warehouse.read(TRIPS), "pickup_date", create_cleaned_trips_df(spark, [trip()])
    )
    for df in (catalog_df, warehouse_df):
        assert re.search(r"PartitionFilters: .*2026-01-05", plan_of(df))


def test_trip_running_revenue_scans_once_without_shuffle_join_or_global_sort(
    spark, small_inputs, plan_of
):
    plan = plan_of(queries.trip_running_revenue(spark, small_inputs))
    assert plan.count("raw_taxi_trips.parquet") == 1
    assert not re.search("SortMergeJoin|ShuffledHashJoin|rangepartitioning", plan)


@pytest.mark.parametrize(
    "query",
    [queries.zone_stratified_sample],
)
def test_reports_with_materialized_counts_do_not_rescan_trips(
    spark, small_inputs, plan_of, query
):
    assert not re.search(
        "raw_taxi_trips|Python|Pandas", plan_of(query(spark, small_inputs))
    )


def test_trip_ids_are_assigned_without_global_sort_or_materialization(
    spark, small_inputs, plan_of
):
    dataset = Dataset(spark, small_inputs)
    trips_df = with_trip_ids_and_features(
        split_by_validity(dataset.raw_trips, dataset.zone_ids)[0]
    )
    assert "rangepartitioning" not in plan_of(trips_df)
    assert all("raw_taxi_" in path for path in trips_df.inputFiles())


def test_audit_history_is_ordered_without_extra_sort(spark, plan_of):
    num_entries = 200_000
    log_df = spark.range(num_entries).selectExpr(
        "id AS audit_id", "id % 1000 AS execution_time"
    )
    history_df = loads.audit_history(log_df)
    assert "rangepartitioning" not in plan_of(history_df)
    assert history_df.selectExpr("spark_partition_id()").distinct().count() > 1
    rows = history_df.collect()
    expected_ids = sorted(
        range(num_entries),
        key=lambda audit_id: (audit_id % 1000, audit_id),
        reverse=True,
    )
    assert [(row.recency, row.audit_id) for row in rows] == list(
        enumerate(expected_ids, 1)
    )
