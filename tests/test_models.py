"""Test that the models beat naive baselines on held-out trips and handle limited training data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from meterhouse.models import queries
from meterhouse.models.anomalies import score_trips
from meterhouse.models.demand import forecast_week
from meterhouse.models.durations import DEFAULT_MINUTES, predict_durations
from meterhouse.models.tips import label_card_trips, predict_low_tips
from meterhouse.plain_sql import with_layer_ctes
from tests.comparing import run_sql
from tests.samples import (
    MONDAY_MORNING,
    create_cleaned_trips_df,
    collect_sorted_rows,
    trip,
    collect_column,
    zones,
)


@pytest.fixture(scope="module")
def trips(inputs) -> pd.DataFrame:
    return run_sql(inputs, with_layer_ctes("SELECT * FROM trips")).to_pandas()


def test_duration_model_halves_median_baseline_error(spark, inputs, trips):
    scored_pdf = queries.trip_duration_model(spark, inputs).toArrow().to_pandas()
    is_train = trips.pickup_date < queries.CUTOFF
    baseline = trips.trip_duration_minutes[is_train].median()
    assert len(scored_pdf) == (~is_train).sum()
    assert scored_pdf.predicted_minutes.between(0, np.inf, inclusive="left").all()
    median_abs_error = (
        (scored_pdf.actual_minutes - scored_pdf.predicted_minutes).abs().median()
    )
    assert median_abs_error <= (scored_pdf.actual_minutes - baseline).abs().median() / 2


def test_duration_model_avoids_target_leakage_and_handles_invalid_distances(spark):
    train_df = create_cleaned_trips_df(
        spark, [trip(minutes=4 * n, trip_distance=float(n)) for n in (1, 2, 4)] * 500
    )
    same_feature_trips = [
        trip(trip_distance=2.0),
        trip(minutes=900, trip_distance=2.0, fare_amount=70.0),
    ]
    invalid_trips = [trip(trip_distance=0.0), trip(trip_distance=1e6)]
    invalid_trips.append(trip(trip_distance=0.0, PULocationID=3))
    test_df = create_cleaned_trips_df(spark, same_feature_trips + invalid_trips)
    predictions = collect_column(
        predict_durations(train_df, test_df), "predicted_minutes"
    )
    assert predictions == pytest.approx([predictions[0]] * 5)
    assert predictions == pytest.approx([8] * 5, rel=0.05)
    fallback_df = predict_durations(train_df.limit(0), test_df)
    assert collect_column(fallback_df, "predicted_minutes") == [DEFAULT_MINUTES] * 5


@pytest.mark.parametrize(("minutes", "miles"), [(240, 150.0), (0, 0.0)])
def test_duration_model_fits_long_and_zero_length_trips_but_ignores_outliers(
    spark, minutes, miles
):
    inliers = [trip(minutes=minutes, trip_distance=miles)] * 200
    outliers = [
        trip(start, 90_000, trip_distance=miles)
        for start in (MONDAY_MORNING, "2026-01-06")
    ]
    scored_df = predict_durations(
        create_cleaned_trips_df(spark, inliers + outliers),
        create_cleaned_trips_df(spark, inliers[:1]),
    )
    assert collect_column(scored_df, "predicted_minutes") == pytest.approx(
        [minutes], rel=0.02, abs=0.05
    )


def test_low_tip_model_learns_separate_effects_for_arbitrary_vendor_ids(spark):
    tip_by_vendor = {2e9: 0.0, -7.0: 5.0}
    rows = [
        trip(VendorID=vendor_id, tip_amount=tip)
        for vendor_id, tip in tip_by_vendor.items()
    ]
    scored_df = predict_low_tips(
        label_card_trips(create_cleaned_trips_df(spark, rows * 100)),
        create_cleaned_trips_df(spark, rows),
    )
    assert collect_sorted_rows(scored_df, "vendor_id", "probability") == [
        (-7, pytest.approx(0, abs=0.1)),
        (2e9, pytest.approx(1, abs=0.1)),
    ]


def test_low_tip_model_meets_auc_and_calibration_thresholds(spark, inputs, trips):
    scored_pdf = queries.low_tip_model(spark, inputs).toArrow().to_pandas()
    test_pdf = trips[trips.pickup_date >= queries.CUTOFF]
    card_trips_pdf = test_pdf[
        (test_pdf.payment_type_label == "Credit Card") & (test_pdf.fare_amount > 0)
    ]
    num_positives = (card_trips_pdf.exact_tip * 10 < card_trips_pdf.exact_fare).sum()
    assert (len(scored_pdf), scored_pdf.low_tip.sum()) == (
        len(card_trips_pdf),
        num_positives,
    )
    mean_rank = scored_pdf.probability.rank()[scored_pdf.low_tip].mean()
    assert (mean_rank - (num_positives + 1) / 2) / (
        len(scored_pdf) - num_positives
    ) >= 0.7
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.low_tip.mean(), abs=0.05
    )


def test_low_tip_model_handles_single_class_and_empty_training_data(spark):
    ten_percent_tip_trip = trip(fare_amount=0.7, tip_amount=0.07, VendorID=None)
    train_df = label_card_trips(
        create_cleaned_trips_df(spark, [ten_percent_tip_trip] * 3)
    )
    test_df = create_cleaned_trips_df(spark, [trip(PULocationID=3, fare_amount=1e9)])
    assert collect_column(train_df, "low_tip") == [False] * 3
    assert collect_column(predict_low_tips(train_df, test_df), "probability") == [0.0]
    assert collect_column(
        predict_low_tips(train_df.limit(0), test_df), "probability"
    ) == [0.5]


def test_forecast_beats_seasonal_naive_baseline(spark, inputs, trips):
    forecast_pdf = queries.zone_demand_forecast(spark, inputs).toArrow().to_pandas()
    assert (forecast_pdf.groupby("location_id").hour_start.nunique() == 168).all()
    counts = trips.groupby(
        ["pickup_location_id", trips.pickup_datetime.dt.floor("h")]
    ).size()
    for column, lag_days in {"actual_trips": 0, "last_week_trips": 7}.items():
        zone_hours = pd.MultiIndex.from_arrays(
            [forecast_pdf.location_id, forecast_pdf.hour_start - timedelta(lag_days)]
        )
        assert (
            forecast_pdf[column].tolist()
            == counts.reindex(zone_hours, fill_value=0).tolist()
        )
    predictions_pdf = forecast_pdf[["forecast_trips", "last_week_trips"]]
    mse = predictions_pdf.sub(forecast_pdf.actual_trips, axis=0).pow(2).mean()
    assert mse.forecast_trips < mse.last_week_trips


def test_forecast_ignores_demand_spikes_and_future_data(spark):
    trips_per_week = {0: 10, 1: 10, 2: 500, 3: 77}
    rows = [
        trip(MONDAY_MORNING + timedelta(weeks=w))
        for w, n in trips_per_week.items()
        for _ in range(n)
    ]
    forecast_df = forecast_week(
        create_cleaned_trips_df(spark, rows), zones(spark), date(2026, 1, 25)
    )
    nonzero_rows = collect_sorted_rows(forecast_df.where("forecast_trips > 0"))
    assert nonzero_rows == [
        (1, MONDAY_MORNING + timedelta(weeks=3), 77, 500, pytest.approx(10))
    ]


def test_forecast_has_no_lookback_limit(spark):
    rows = [trip(MONDAY_MORNING - timedelta(weeks=weeks)) for weeks in (7, 60)] * 20
    forecast_df = forecast_week(
        create_cleaned_trips_df(spark, rows), zones(spark), date(2026, 1, 25)
    )
    assert sum(collect_column(forecast_df, "forecast_trips")) == pytest.approx(20)


def test_outlier_dates_do_not_lower_forecast(spark):
    outliers = [
        trip(MONDAY_MORNING - timedelta(weeks=weeks)) for weeks in (100, 200, 300)
    ]
    rows = [
        trip(MONDAY_MORNING + timedelta(hours=hours)) for hours in range(10)
    ] * 30 + outliers
    forecast_df = forecast_week(
        create_cleaned_trips_df(spark, rows), zones(spark), date(2026, 1, 25)
    )
    assert sum(collect_column(forecast_df, "forecast_trips")) == pytest.approx(300)


def test_zones_are_assigned_to_nearest_centroid(spark, inputs, trips):
    clusters_pdf = queries.zone_demand_clusters(spark, inputs).toArrow().to_pandas()
    clusters_pdf = clusters_pdf.set_index("location_id").sort_index()
    zone_counts = pd.crosstab(trips.pickup_location_id, trips.pickup_hour)
    assert clusters_pdf.peak_hour.tolist() == zone_counts.idxmax(axis=1).tolist()
    assert clusters_pdf.total_trip.tolist() == zone_counts.sum(axis=1).tolist()
    cluster_counts = zone_counts.groupby(clusters_pdf.cluster_id).sum()
    profiles, centroids = (
        counts.div(counts.sum(axis=1), axis=0).to_numpy()
        for counts in (zone_counts, cluster_counts)
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assert len(cluster_counts) == 4
    assert (
        clusters_pdf.cluster_id.tolist()
        == cluster_counts.index[distances.argmin(axis=1)].tolist()
    )
    np.testing.assert_allclose(
        clusters_pdf.centre_distance, distances.min(axis=1), atol=1e-12
    )


def test_flags_only_injected_anomalies_with_expected_signal(spark):
    rng = random.Random(8)

    def make_trip(miles=3.0, minutes=12.0, fare=12.0, tip=2.0, extras=3.0, **overrides):
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + extras,
        }
        return trip(minutes=minutes, trip_distance=miles, **amounts, **overrides)

    normal_trips = [
        make_trip(miles, miles * rng.uniform(3, 5), 3 + 3 * miles, rng.uniform(0, 3))
        for miles in (rng.uniform(2.5, 3.5) for _ in range(300))
    ]
    # Synthetic anomalies, keyed by the signal each should trigger.
    anomalies = {
        "distance_for_route": make_trip(miles=900.0),
        "extras_on_bill": make_trip(extras=400.0),
        "fare_for_distance": make_trip(fare=250.0),
        "time_for_distance": make_trip(minutes=1400.0),
        "tip_for_fare": make_trip(tip=150.0),
    }
    scored_df = score_trips(
        create_cleaned_trips_df(
            spark, [*normal_trips, make_trip(DOLocationID=3), *anomalies.values()]
        )
    )
    assert collect_sorted_rows(
        scored_df.where("is_anomaly"), "main_signal", "total_amount"
    ) == [(signal, record["total_amount"]) for signal, record in anomalies.items()]


def test_all_trips_are_scored_and_anomaly_rate_is_low(spark, inputs, trips):
    scored_pdf = queries.trip_anomaly_scores(spark, inputs).toArrow().to_pandas()
    assert len(scored_pdf) == len(trips)
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert 0 < scored_pdf.is_anomaly.mean() < 0.03
    assert scored_pdf.is_anomaly[scored_pdf.trip_duration_minutes > 10_000].all()
