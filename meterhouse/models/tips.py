"""Low-tip prediction for card trips. Meters only record tips paid by card."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import to_millionths
from meterhouse.models.regression import fit_on_aggregates
from meterhouse.plans.silver import PAYMENT_LABELS
from meterhouse.sources.scratch import materialize

_CATEGORIES = ("pickup_location_id", "pickup_hour", "vendor_id", "fare_band")


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a positive fare and add ``low_tip`` (tip under 10% of the fare)."""
    is_card_payment = F.col("payment_type_label") == PAYMENT_LABELS[1]
    is_low_tip = to_millionths("tip_amount") * 10 < to_millionths("fare_amount")
    return trips.filter(is_card_payment & (F.col("fare_amount") > 0)).withColumn(
        "low_tip", is_low_tip
    )


def predict_low_tips(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Train on the labelled ``history`` and add the ``probability`` of a low tip to ``trips``.

    The model is a logistic regression on pickup zone, pickup hour, vendor and fare band.
    """
    label = F.col("low_tip").cast("double").alias("label")
    aggregates = (
        _with_fare_band(history)
        .groupBy(*_CATEGORIES, label)
        .agg(F.count("*").alias("trips"))
    )
    estimator = LogisticRegression(family="binomial", tol=1e-4)
    model = fit_on_aggregates(
        estimator, materialize(aggregates), _CATEGORIES, (), penalty=2
    )
    if model is None:
        return trips.withColumn("probability", F.lit(0.5))
    probability = (1 / (1 + F.exp(-F.col("log_odds")))).alias("probability")
    return model.predict(_with_fare_band(trips), "log_odds").select(
        *trips.columns, probability
    )


def _with_fare_band(trips: DataFrame) -> DataFrame:
    """Clamp fares to [4, 256] and bucket them on a log scale, with two bands per doubling."""
    fare = F.least(F.greatest("fare_amount", F.lit(4.0)), F.lit(256.0))
    return trips.withColumn("fare_band", F.floor(F.log2(fare) * 2))
