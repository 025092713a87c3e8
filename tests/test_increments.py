"""Test that incremental jobs are idempotent and independent of how the input is batched."""

from datetime import date
from decimal import Decimal

import pytest

from meterhouse.dataset import INPUT_SCHEMAS
from meterhouse.plans import increments
from meterhouse.plans.gold import rebuild_mart
from meterhouse.plans.silver import refresh_silver
from meterhouse.reports.landing import csv_delivery_check
from meterhouse.tables import (
    DAILY_MART,
    ISSUES,
    TRIPS,
)
from tests.samples import (
    at,
    create_cleaned_trips_df,
    make_delivery,
    files,
    create_df,
    create_delivered_trips_df,
    raw_trips,
    raw_zones,
    collect_sorted_rows,
    trip,
    collect_column,
    zone,
    zones,
)

# In order of arrival. File 2 corrects file 7, and the empty file 6 retracts file 5.
DELIVERIES = [
    make_delivery(7, "a", 1),
    make_delivery(3, "A", 2),
    make_delivery(5, "b", 3),
    make_delivery(2, "a", 4),
    make_delivery(6, "b", 4),
    make_delivery(8, "c", 5, "csv"),
]
ROWS_PER_FILE = {7: 2, 3: 1, 5: 3, 2: 4, 8: 1, 99: 1}


def revisions(spark, *rows):
    """Create a zone revisions DataFrame from (revision ID, day of January, zone) tuples."""
    records = [
        (revision_id, at(f"2026-01-{day:02}"), *zone_fields)
        for revision_id, day, zone_fields in rows
    ]
    return create_df(spark, records, INPUT_SCHEMAS["zone_revisions"])


def test_append_inserts_only_new_trips_and_preserves_existing_ids(spark, warehouse):
    existing_trip = trip(VendorID=None)
    new_trip = trip("2026-01-02 07:00")
    refresh_silver(
        warehouse, raw_trips(spark, [existing_trip, existing_trip]), raw_zones(spark)
    )
    rows_before = collect_sorted_rows(warehouse.read(TRIPS))
    rows = [
        existing_trip | {"file_id": 7, "total_amount": 99.0},
        new_trip | {"file_id": 3, "total_amount": 1.0},
        new_trip | {"file_id": 7, "total_amount": 20.0},
        new_trip | {"file_id": 7, "total_amount": 15.0},
        new_trip | {"file_id": 2},
        trip(file_id=7, tip_amount=-1.0),
        trip("2026-01-03 07:00", file_id=99),
    ]
    incoming_df = create_delivered_trips_df(spark, rows)
    for deliveries, expected_inserts in [(DELIVERIES[:2], 1), (DELIVERIES, 0)]:
        assert (
            increments.append_new_trips(
                warehouse, files(spark, deliveries), incoming_df
            )
            == expected_inserts
        )
    assert collect_sorted_rows(warehouse.read(TRIPS))[:2] == rows_before
    appended_df = increments.read_appended_trips(warehouse)
    columns = "trip_id", "total_amount", "file_id", "time_period"
    assert collect_sorted_rows(appended_df, *columns) == [(3, 15.0, 7, "Morning")]
    issues_df = warehouse.read(ISSUES)
    assert collect_sorted_rows(issues_df, "issue_id", "error_type") == [
        (1, "Negative Tip Amount")
    ]


def test_merge_late_trips_is_exact_and_idempotent_between_rebuilds(spark, warehouse):
    base_df = create_cleaned_trips_df(
        spark, [trip(fare_amount=1.004), trip("2026-01-06 08:00")]
    )
    late_df = create_delivered_trips_df(
        spark, [trip(fare_amount=1.006, file_id=7), trip(file_id=2)]
    )
    expected = [
        (date(2026, 1, 5), 2, Decimal("1.01")),
        (date(2026, 1, 6), 1, Decimal("10.00")),
    ]
    for num_runs in (2, 1):
        rebuild_mart(warehouse, base_df)
        for _ in range(num_runs):
            increments.merge_late_trips(
                warehouse, files(spark, DELIVERIES), late_df, zones(spark)
            )
        mart_df = warehouse.read(DAILY_MART)
        assert (
            collect_sorted_rows(mart_df, "pickup_date", "total_trip", "average_fare")
            == expected
        )


def test_merge_skips_deliveries_already_in_mart_rebuilt_from_silver(spark, warehouse):
    def rebuild_from_silver():
        rebuild_mart(warehouse, warehouse.read(TRIPS))

    def merge_and_count_trips(deliveries):
        increments.merge_late_trips(
            warehouse, files(spark, deliveries), late_df, zones(spark)
        )
        return sum(collect_column(warehouse.read(DAILY_MART), "total_trip"))

    late_df = create_delivered_trips_df(
        spark, [trip("2026-01-06 08:00", file_id=7), trip("2026-01-07", file_id=3)]
    )
    refresh_silver(warehouse, raw_trips(spark, [trip()]), raw_zones(spark))
    rebuild_from_silver()
    increments.append_new_trips(warehouse, files(spark, DELIVERIES[:1]), late_df)
    assert merge_and_count_trips(DELIVERIES[:1]) == 2
    rebuild_from_silver()
    assert [merge_and_count_trips(DELIVERIES[:n]) for n in (1, 2, 2)] == [2, 3, 3]
