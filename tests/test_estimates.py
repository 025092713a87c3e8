"""Test that sketch and sample estimates are within their error bounds of the exact values."""

import math
from collections import Counter

import numpy as np
import pytest

from meterhouse.plain_sql import with_layer_ctes
from meterhouse.reports import queries
from meterhouse.reports.trips import TRIP_ORDER
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def trips(inputs):
    select_list = ", ".join(
        [*TRIP_ORDER, "pickup_date", "fare_amount", "trip_duration_minutes"]
    )
    return run_sql(
        inputs, with_layer_ctes(f"SELECT {select_list} FROM trips")
    ).to_pandas()


def test_quantile_rank_error_is_within_half_a_percent(spark, inputs, trips):
    estimates = queries.approx_zone_quantiles(spark, inputs).toArrow().to_pandas()
    estimates = estimates.set_index("pickup_location_id")
    assert (
        estimates.total_trip.to_dict()
        == trips.pickup_location_id.value_counts().to_dict()
    )
    for location_id, zone_trips in trips.groupby("pickup_location_id"):
        for metric, column in {
            "fare": "fare_amount",
            "minutes": "trip_duration_minutes",
        }.items():
            sorted_values = np.sort(zone_trips[column])
            n = len(zone_trips)
            for percentile in (50, 90, 99):
                ranks = np.floor(
                    [(percentile - 0.5) * n / 100, (percentile + 0.5) * n / 100 + 1]
                )
                low, high = sorted_values[ranks.clip(1, n).astype(int) - 1]
                assert (
                    low <= estimates.at[location_id, f"{metric}_p{percentile}"] <= high
                )


def test_stratified_sample_covers_every_zone_and_preserves_date_distribution(
    spark, inputs, trips
):
    sample = queries.zone_stratified_sample(spark, inputs).toArrow().to_pandas()
    zone_counts = trips.pickup_location_id.value_counts()
    sample_by_zone = sample.groupby("pickup_location_id")
    assert sample_by_zone.size().to_dict() == {
        zone: math.ceil(n / 100) for zone, n in zone_counts.items()
    }
    assert sample_by_zone.weight.sum().to_dict() == pytest.approx(zone_counts.to_dict())
    sample_counts, population_counts = (
        Counter(df[list(TRIP_ORDER)].itertuples(index=False)) for df in (sample, trips)
    )
    assert sample_counts <= population_counts
    for day in trips.pickup_date.unique():
        cdf_error = (sample.pickup_datetime.dt.date <= day).mean() - (
            trips.pickup_date <= day
        ).mean()
        assert abs(cdf_error) <= 3 / math.sqrt(len(sample))
