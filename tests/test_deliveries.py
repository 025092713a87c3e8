"""Test that deliveries of any layout load into each layer exactly once. Invalid files are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow.csv
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterhouse.operators.constraints import ConstraintViolation
from meterhouse.plans.gold import refresh_gold
from meterhouse.plans.refresh import refresh_incrementally, refresh_warehouse
from meterhouse.plans.silver import insert_trips, refresh_silver
from meterhouse.streaming.records import ingest_deliveries
from meterhouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    ISSUES,
    LONG,
    RAW_TRIP_SCHEMA,
    RAW_ZONE_SCHEMA,
    REFRESH_DELIVERIES,
    TEXT,
    TRIPS,
    columns,
)
from tests.samples import (
    create_arrow_table,
    read_audit_entries,
    make_delivery,
    files,
    create_df,
    create_delivered_trips_df,
    raw_trips,
    raw_zones,
    collect_sorted_rows,
    trip,
    collect_column,
    write_trips_with_schema_drift,
    write_parquet,
    zone,
)

ANNOUNCEMENT_SCHEMA = columns(file_id=LONG, path=TEXT, file_type=TEXT)
MICROSECOND_PRECISION_TRIP = trip("2026-03-08 02:30:00.000001")


@pytest.fixture
def announced(tmp_path) -> list[tuple]:
    table_with_note = create_arrow_table(
        [MICROSECOND_PRECISION_TRIP], RAW_TRIP_SCHEMA
    ).add_column(0, "note", [["two\nlines"]])
    pyarrow.csv.write_csv(table_with_note, tmp_path / "3.csv")
    write_parquet(tmp_path / "4/whole", [MICROSECOND_PRECISION_TRIP])
    write_trips_with_schema_drift(
        tmp_path / "4/cut", [MICROSECOND_PRECISION_TRIP], without="fare_amount"
    )
    rows_with_long_flag = [
        MICROSECOND_PRECISION_TRIP,
        trip(store_and_fwd_flag="QUEUED"),
    ]
    return [
        (1, write_parquet(tmp_path / "1 [a]", [MICROSECOND_PRECISION_TRIP]), "parquet"),
        (
            2,
            write_trips_with_schema_drift(tmp_path / "2", [MICROSECOND_PRECISION_TRIP]),
            "parquet",
        ),
        (3, str(tmp_path / "3.csv"), "csv"),
        (4, str(tmp_path / "4"), "parquet"),
        (5, write_parquet(tmp_path / "5", rows_with_long_flag), "parquet"),
        (6, str(tmp_path / "absent"), "parquet"),
        (7, str(tmp_path / "2"), "json"),
    ]


def test_incremental_refresh_loads_deliveries_into_each_layer_exactly_once(
    spark, warehouse, tmp_path
):
    def run_refresh(delivery_count, trips_df):
        return refresh_incrementally(
            warehouse, files(spark, deliveries[:delivery_count]), trips_df, csv_lines_df
        )

    trips_path = write_parquet(tmp_path / "trips", [trip()])
    zones_path = write_parquet(tmp_path / "zones", [zone(1), zone(2)], RAW_ZONE_SCHEMA)
    refresh_warehouse(warehouse, trips_path, zones_path, zones_format="parquet")
    deliveries = [
        make_delivery(1, "a", 1),
        make_delivery(2, "b", 2, header=RAW_TRIP_SCHEMA.names[1:]),
        make_delivery(3, "a", 3),
        make_delivery(4, "c", 4, "csv"),
        make_delivery(5, "d", 5, "json"),
    ]
    delivered_df = create_delivered_trips_df(
        spark, [trip(file_id=n) for n in (1, 2, 3, 5)] + [{"file_id": 1}]
    )
    csv_line = "1,2026-02-07 10:00:00,2026-02-07 10:10:00,1,2,1,N,1,2,1,5,,,0,,,6.505"
    csv_lines_df = create_df(spark, [(4, csv_line)], "file_id long, line_text string")

    with pytest.raises(PySparkException, match="does not fit"):
        run_refresh(2, delivered_df.withColumn("total_amount", F.lit(1e10)))
    assert [run_refresh(2, delivered_df), run_refresh(5, delivered_df)] == [2, 1]
    assert read_audit_entries(warehouse)[4:] == [
        (BRONZE_TRIPS.name, "FAILED", 0),
        (BRONZE_TRIPS.name, "SUCCESS", 2),
        (BRONZE_TRIPS.name, "FAILED", 0),
        (TRIPS.name, "SUCCESS", 1),
        (DAILY_MART.name, "SUCCESS", 1),
        (BRONZE_TRIPS.name, "SUCCESS", 1),
        (BRONZE_TRIPS.name, "FAILED", 0),
        (TRIPS.name, "SUCCESS", 1),
        (DAILY_MART.name, "SUCCESS", 2),
    ]
    mart_rows = collect_sorted_rows(warehouse.read(DAILY_MART))
    expected = [(date(2026, 1, 5), 2, 27), (date(2026, 2, 7), 1, Decimal("6.51"))]
    assert [row[:3] for row in mart_rows] == expected
    assert sorted(collect_column(warehouse.read(TRIPS), "trip_id")) == [1, 2, 3]
    assert [warehouse.read(table).count() for table in (BRONZE_TRIPS, ISSUES)] == [4, 1]
    assert (3, "skipped") in collect_sorted_rows(
        warehouse.read(REFRESH_DELIVERIES), "file_id", "action"
    )

    refresh_gold(warehouse, warehouse.read(TRIPS))
    assert run_refresh(5, delivered_df) == 0
    assert collect_sorted_rows(warehouse.read(DAILY_MART)) == mart_rows


def test_invalid_insert_raises_with_violated_constraint_type(spark, warehouse):
    refresh_silver(warehouse, raw_trips(spark, [trip()]), raw_zones(spark))
    valid_df = warehouse.read(TRIPS).withColumn("trip_id", F.lit(2))
    violations = {
        "primary key": ("trip_id", 1),
        "foreign key": ("pickup_location_id", 9),
        "not null": ("dropoff_datetime", None),
        "check": ("fare_amount", -1),
    }
    for kind, (column, value) in violations.items():
        with pytest.raises(ConstraintViolation) as exc_info:
            insert_trips(warehouse, valid_df.withColumn(column, F.lit(value)))
        assert exc_info.value.kinds == [kind]
    assert insert_trips(warehouse, valid_df) == 1
    assert sorted(collect_column(warehouse.read(TRIPS), "trip_id")) == [1, 2]
