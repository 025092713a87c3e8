"""Test gold-layer metrics and business queries against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from meterhouse.plans.gold import (
    daily_summary,
    enrich_trips,
    zone_performance,
    zone_pickups,
)
from tests.samples import (
    create_cleaned_trips_df,
    create_df,
    collect_rows,
    collect_sorted_rows,
    trip,
    zone,
    zones,
)

TRIP_STRATEGY = st.builds(
    trip,
    start=st.datetimes(datetime(2025, 12, 28), datetime(2026, 1, 4)),
    PULocationID=st.integers(1, 3),
    DOLocationID=st.integers(1, 3),
    total_amount=st.integers(0, 10**8).map(lambda cents: cents / 100),
)


def create_daily_mart_df(spark, rows):
    """Create a daily mart DataFrame from (day of January, trip count, revenue) tuples."""
    records = [
        (date(2026, 1, day), trip_count, Decimal(revenue))
        for day, trip_count, revenue in rows
    ]
    return create_df(
        spark, records, "pickup_date date, total_trip long, total_revenue decimal(12,2)"
    )


def create_zone_totals_df(spark, rows):
    """Create a zone totals DataFrame from (pickup count, revenue, total tips) tuples."""
    records = [
        (n, f"Zone {n}", pickups, Decimal(revenue), Decimal(tips))
        for n, (pickups, revenue, tips) in enumerate(rows, 1)
    ]
    totals_schema = "revenue decimal(28,6), tips decimal(28,6)"
    return create_df(
        spark,
        records,
        f"location_id int, zone string, total_pickup_trip long, {totals_schema}",
    )


def create_zone_tips_df(spark, rows):
    """Create a zone totals DataFrame from (pickup count, mean tip) tuples."""
    return create_zone_totals_df(
        spark,
        [(pickups, 0, pickups * Decimal(str(mean_tip))) for pickups, mean_tip in rows],
    )


def test_daily_summary_rounds_means_half_up(spark):
    trips_df = create_cleaned_trips_df(
        spark, [trip(minutes=1, fare_amount=1.0), trip(minutes=1.01, fare_amount=1.01)]
    )
    expected_metrics = map(Decimal, ["27.00", "1.01", "2.50", "1.01"])
    assert collect_rows(daily_summary(trips_df)) == [
        (date(2026, 1, 5), 2, *expected_metrics)
    ]


def test_daily_summary_raises_on_revenue_overflow(spark):
    with pytest.raises(PySparkException, match=r"does not fit decimal\(12,2\)"):
        daily_summary(
            create_cleaned_trips_df(spark, [trip(total_amount=1e10)])
        ).collect()


def test_zone_performance_attributes_revenue_to_pickup_zone_and_zero_fills_others(
    spark,
):
    metrics_df = zone_performance(
        create_cleaned_trips_df(spark, [trip(), trip(tip_amount=3.0)]), zones(spark)
    )
    assert collect_sorted_rows(metrics_df.drop("borough", "zone")) == [
        (1, 2, 0, 27.0, 10.0, 2.5),
        (2, 0, 2, 0.0, 0.0, 0.0),
        (3, 0, 0, 0.0, 0.0, 0.0),
    ]
