"""Tests that streams match batch results despite late data, restarts and micro-batch replays."""

import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterhouse.dataset import Dataset
from meterhouse.plain_sql import load_statement
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import records
from meterhouse.streaming.feed import Feed
from meterhouse.streaming.summaries import (
    ACTIVITY_SPELLS,
    DEMAND_WINDOWS,
    keep_activity_spells,
    keep_daily_mart,
    keep_demand_windows,
    keep_reject_alerts,
    keep_zone_performance,
)
from meterhouse.streaming.tally import IncrementalAggregate
from meterhouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    LIVE_ZONE_PERFORMANCE,
    REJECT_ALERTS,
    SPELL_CHANGES,
    TRIPS,
    ZONES,
)
from tests.comparing import assert_matches_sql
from tests.samples import (
    at,
    read_audit_entries,
    create_df,
    collect_sorted_rows,
    trip,
    collect_column,
    write_trips_with_schema_drift,
    write_parquet,
    zones,
)


class CrashAfterPublish(Warehouse):
    """A warehouse that fails after publishing a micro-batch, before Spark records the commit."""

    @contextmanager
    def change(self, name=None):
        with super().change(name) as change:
            yield change
        raise OSError("power cut")


def run_stream_with_crash(
    start_query, warehouse: Warehouse, source_path: str, input_dir: Path
) -> None:
    """Stream the rows as two files that each span the full time range, with a crash in between."""
    table = pq.read_table(source_path)
    stream_source = Feed(str(input_dir), files_per_batch=1)
    input_dir.mkdir()
    pq.write_table(
        table.take(list(range(0, table.num_rows, 2))), input_dir / "first.parquet"
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_query(
            CrashAfterPublish(warehouse.spark, warehouse.root), stream_source
        ).awaitTermination()
    pq.write_table(
        table.take(list(range(1, table.num_rows, 2))), input_dir / "second.parquet"
    )
    start_query(warehouse, stream_source).awaitTermination()


# Maps each job to its output table or view and the reference SQL statement it must match.
STREAMING_AGGREGATES = {
    keep_daily_mart: (DAILY_MART.name, "plans", "gold_daily_mart_refresh"),
    keep_zone_performance: (
        LIVE_ZONE_PERFORMANCE.name,
        "plans",
        "gold_zone_performance",
    ),
    keep_reject_alerts: (REJECT_ALERTS.name, "streaming", "stream_reject_rate_alerts"),
    keep_demand_windows: (
        DEMAND_WINDOWS.view,
        "streaming",
        "stream_zone_demand_windows",
    ),
    keep_activity_spells: (
        ACTIVITY_SPELLS.view,
        "streaming",
        "stream_zone_activity_spells",
    ),
}


def test_each_trip_is_written_to_one_silver_table_exactly_once(
    spark, small_inputs, warehouse, tmp_path
):
    dataset = Dataset(spark, small_inputs)
    warehouse.replace(ZONES, dataset.zones)
    run_stream_with_crash(
        records.split_trips,
        warehouse,
        dataset.path("raw_taxi_trips"),
        tmp_path / "feed",
    )
    reference_sql = load_statement("streaming", "stream_silver_split")
    assert_matches_sql(records.outcomes_by_date(warehouse), small_inputs, reference_sql)
    trip_ids = collect_column(warehouse.read(TRIPS), "trip_id")
    assert sorted(trip_ids) == list(range(1, len(trip_ids) + 1))


def test_ingestion_deduplicates_by_file_name_and_accepts_old_files(warehouse, tmp_path):
    stream_source = Feed(str(tmp_path / "feed"))
    write_parquet(tmp_path / "feed/monday/a.parquet", [trip(extra=1.0)])
    records.ingest_new_files(warehouse, stream_source).awaitTermination()
    write_parquet(tmp_path / "feed/tuesday/a.parquet", [trip(extra=2.0)])
    os.utime(
        write_parquet(tmp_path / "feed/tuesday/b.parquet", [trip(extra=3.0)]),
        (10**9, 10**9),
    )
    records.ingest_new_files(warehouse, stream_source).awaitTermination()
    assert collect_sorted_rows(warehouse.read(BRONZE_TRIPS), "extra") == [
        (1.0,),
        (3.0,),
    ]


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_duplicate_file_names_in_one_listing_are_ingested_once(
    warehouse, tmp_path, files_per_batch
):
    for day, extra in {"tuesday": 2.0, "monday": 1.0, "wednesday": 3.0}.items():
        path = write_parquet(
            tmp_path / f"feed/{day}/a.parquet", [trip(extra=extra)] * 2
        )
        os.utime(path, (10**9, 10**9))
    stream_source = Feed(str(tmp_path / "feed"), files_per_batch)
    records.ingest_new_files(warehouse, stream_source).awaitTermination()
    assert collect_sorted_rows(warehouse.read(BRONZE_TRIPS), "extra") == [(1.0,)] * 2
    assert read_audit_entries(warehouse) == [(BRONZE_TRIPS.name, "SUCCESS", 2)]


def test_stream_casts_each_file_and_fails_on_missing_column(spark, warehouse, tmp_path):
    def run_stream():
        keep_daily_mart(
            warehouse, Feed(str(tmp_path / "feed")), zones(spark)
        ).awaitTermination()
        return collect_column(warehouse.read(DAILY_MART), "total_trip")

    write_parquet(tmp_path / "feed/a", [trip()])
    write_trips_with_schema_drift(tmp_path / "feed/b", [trip()])
    assert run_stream() == [2]
    write_trips_with_schema_drift(tmp_path / "feed/c", [trip()], without="fare_amount")
    with pytest.raises(StreamingQueryException, match=r"fare_amount in \S*/feed/c"):
        run_stream()
    write_trips_with_schema_drift(tmp_path / "feed/c", [trip()])
    assert run_stream() == [3]
    assert [entry[1] for entry in read_audit_entries(warehouse)] == [
        "SUCCESS",
        "FAILED",
        "SUCCESS",
    ]


def test_reject_rate_alert_is_raised_then_cleared(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(file_name, rows):
        write_parquet(tmp_path / "feed" / file_name, rows)
        stream_source = Feed(str(tmp_path / "feed"))
        keep_reject_alerts(warehouse, stream_source, zones(spark)).awaitTermination()
        return collect_sorted_rows(warehouse.read(REJECT_ALERTS))

    valid_trip = trip(VendorID=None)
    invalid_trip = trip(VendorID=None, passenger_count=None)
    assert ingest_and_get_alerts("a", [valid_trip] * 2 + [invalid_trip] * 3) == [
        (None, at("2026-01-05 08:00"), 5, 3, 0.6)
    ]
    assert ingest_and_get_alerts("b", [valid_trip]) == []


def test_incremental_aggregate_drops_zero_totals_and_compacts_batches(spark, warehouse):
    aggregate = IncrementalAggregate(
        SPELL_CHANGES, "gold.spells", ("total_trip",), max_batches=2
    )
    noon = at("2026-01-05 12:00")
    for deltas in ([(1, 2), (2, 1)], [(1, -2)], [(2, 4), (3, 1)]):
        rows = [
            (location_id, noon, noon, trip_delta) for location_id, trip_delta in deltas
        ]
        with warehouse.change() as change:
            aggregate.add(change, create_df(spark, rows, SPELL_CHANGES.schema))
    assert warehouse.batch_count(SPELL_CHANGES) == 1
    assert collect_sorted_rows(aggregate.read(warehouse)) == [
        (2, noon, noon, 5),
        (3, noon, noon, 1),
    ]
