"""Entry points that run the models on an input folder (see :class:`meterhouse.dataset.Dataset`)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dataset import Dataset
from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.models.anomalies import score_trips
from meterhouse.models.demand import cluster_zones, forecast_week
from meterhouse.models.durations import predict_durations
from meterhouse.models.tips import label_card_trips, predict_low_tips
from meterhouse.tables import ROUTE, TRIP_KEY, TRIP_TIMES

# Models train on trips before this date, the start of the month's last week.
CUTOFF = date(2026, 1, 25)


def trip_duration_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return actual and predicted duration in minutes for each trip on or after the cutoff."""
    predictions = predict_durations(
        *_split_at_cutoff(Dataset(spark, folder).trips, cutoff)
    )
    actual = F.col("trip_duration_minutes").alias("actual_minutes")
    return predictions.select(
        "pickup_datetime", *ROUTE, "trip_distance", actual, "predicted_minutes"
    )


def low_tip_model(spark: SparkSession, folder: str, cutoff: date = CUTOFF) -> DataFrame:
    """Return the low-tip label and probability for each card trip on or after the cutoff."""
    scored = predict_low_tips(
        *_split_at_cutoff(label_card_trips(Dataset(spark, folder).trips), cutoff)
    )
    return scored.select(*TRIP_TIMES, *ROUTE, "fare_amount", "low_tip", "probability")


def zone_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week starting at the cutoff."""
    dataset = Dataset(spark, folder)
    return forecast_week(dataset.trips, dataset.zones, cutoff)


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into four clusters by hourly demand profile."""
    return cluster_zones(Dataset(spark, folder).trips)


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid trip with its anomaly score and highest-scoring signal."""
    metric_cols = (
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return score_trips(Dataset(spark, folder).trips.select(*TRIP_KEY, *metric_cols))


def _split_at_cutoff(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_history = F.col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    return trips.filter(is_history), trips.filter(~is_history)
