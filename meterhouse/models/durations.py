"""Trip duration prediction from route, distance and pickup time."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.models.regression import LinearModel, fit_on_aggregates
from meterhouse.operators.joins import skew_safe_join
from meterhouse.sources.scratch import materialize
from meterhouse.tables import ROUTE

# Fallback values used when there is no training data.
DEFAULT_MILES = 2.0
DEFAULT_MINUTES = 12.0

_SHORTEST_MILES = 0.1

# Distances above this multiple of the route median are treated as meter faults.
_DISTANCE_OUTLIER_THRESHOLD = 50

# Groups whose absolute log residual exceeds this in the initial fit are downweighted in the refit.
_TYPICAL_ERROR = 0.5


def predict_durations(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Train on all of ``history`` and add ``predicted_minutes`` to ``trips``.

    Log duration is regressed on log distance, with categorical effects for the distance band, both
    zones, and the hour by day type (weekday or weekend). For robustness to meters left running,
    similar trips are aggregated to their median and the model is refit with outliers downweighted.
    Missing or invalid distances are imputed with the route median.
    """
    aggregates = materialize(
        _with_features(history)
        .groupBy(*ROUTE, "slot", _distance_band())
        .agg(
            F.count("*").alias("trips"),
            F.avg("log_miles").alias("log_miles"),
            F.percentile_approx(F.log1p("trip_duration_minutes"), [0.499, 0.501]).alias(
                "middle"
            ),
        )
        .selectExpr(
            *ROUTE, "slot", "trips", "log_miles", "(middle[0] + middle[1]) / 2 AS label"
        )
    )
    median_log_miles = F.percentile("log_miles", 0.5, F.col("trips")).alias("usual")
    route_medians = materialize(aggregates.groupBy(*ROUTE).agg(median_log_miles))
    aggregates = _with_imputed_distance(aggregates, route_medians)
    if (initial_model := _fit(aggregates)) is None:
        return trips.withColumn("predicted_minutes", F.lit(DEFAULT_MINUTES))
    residual_ratio = F.greatest(
        F.abs(F.col("label") - F.col("fitted")) / _TYPICAL_ERROR, F.lit(1)
    )
    reweighted = initial_model.predict(aggregates, "fitted").withColumn(
        "trips", F.col("trips") / residual_ratio
    )
    model = _fit(materialize(reweighted))
    scored = model.predict(
        _with_imputed_distance(_with_features(trips), route_medians), "fitted"
    )
    minutes = F.greatest(F.expm1("fitted"), F.lit(0.0))
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def _fit(aggregates: DataFrame) -> LinearModel | None:
    categorical_cols = [*ROUTE, "slot", "distance_band"]
    return fit_on_aggregates(
        LinearRegression(), aggregates, categorical_cols, ["steep_miles"], penalty=10
    )


def _distance_band() -> Column:
    return F.floor(F.col("log_miles") * 2)


def _with_features(trips: DataFrame) -> DataFrame:
    miles = F.col("trip_distance")
    valid_miles = F.when(
        (miles > 0) & (miles < math.inf), F.greatest(miles, F.lit(_SHORTEST_MILES))
    )
    slot = F.col("is_weekend").cast("int") * 24 + F.col("pickup_hour")
    return trips.withColumns({"log_miles": F.log(valid_miles), "slot": slot})


def _with_imputed_distance(df: DataFrame, route_medians: DataFrame) -> DataFrame:
    median_log_miles = F.coalesce("usual", F.lit(math.log(DEFAULT_MILES)))
    is_valid = F.col("log_miles") <= median_log_miles + math.log(
        _DISTANCE_OUTLIER_THRESHOLD
    )
    log_miles = F.when(is_valid, F.col("log_miles")).otherwise(median_log_miles)
    imputed = skew_safe_join(df, route_medians, ROUTE, "left").withColumn(
        "log_miles", log_miles
    )
    # Scale up the distance so it is barely regularized and the bands only correct its linear trend.
    return imputed.withColumns(
        {"distance_band": _distance_band(), "steep_miles": log_miles * 10}
    )
