"""Anomaly scoring of valid trips, to detect meter faults and fraud that rule-based checks miss.

A signal is a trip metric that is compared within a peer group of similar trips. Baselines use
medians and deciles because they are robust to outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import skew_safe_join
from meterhouse.sources.scratch import materialize
from meterhouse.tables import ROUTE

_DECILES = (0.1, 0.5, 0.9)

# Interdecile range of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563


@dataclass(frozen=True)
class Signal:
    """A SQL metric (``measure``) and the columns that define its peer group (``peers``).

    ``least_spread`` is a floor on the scale, so small deviations do not score highly in
    low-variance groups.
    """

    name: str
    measure: str
    peers: tuple[str, ...]
    least_spread: float

    @property
    def usual(self) -> str:
        """Name of the column holding the peer group's deciles."""
        return f"usual_{self.name}"


_DISTANCE_PEER_COLUMNS = ("distance_band",)

SIGNALS = (
    Signal("fare_for_distance", "log1p(fare_amount)", _DISTANCE_PEER_COLUMNS, 0.15),
    Signal(
        "time_for_distance", "log1p(trip_duration_minutes)", _DISTANCE_PEER_COLUMNS, 0.2
    ),
    Signal("distance_for_route", "log1p(trip_distance)", ROUTE, 0.15),
    Signal(
        "tip_for_fare",
        "log1p(tip_amount / (fare_amount + 1))",
        _DISTANCE_PEER_COLUMNS,
        0.15,
    ),
    Signal(
        "extras_on_bill",
        "asinh(total_amount - fare_amount - tip_amount)",
        _DISTANCE_PEER_COLUMNS,
        0.5,
    ),
)


def score_trips(
    trips: DataFrame, threshold: float = 6, min_peers: int = 10
) -> DataFrame:
    """Add ``anomaly_score``, ``main_signal`` (the highest-scoring signal) and ``is_anomaly``.

    The score is the trip's largest absolute robust z-score across all signals, relative to the peer
    group median. Groups with fewer than ``min_peers`` trips fall back to the citywide baseline.
    """
    features = trips.selectExpr(
        "*",
        "floor(4 * log1p(trip_distance)) AS distance_band",
        *(f"{signal.measure} AS {signal.name}" for signal in SIGNALS),
    )
    enriched, z_scores = features, []
    for peer_cols in dict.fromkeys(signal.peers for signal in SIGNALS):
        signals = [signal for signal in SIGNALS if signal.peers == peer_cols]
        deciles = (
            F.percentile_approx(s.name, _DECILES, 200).alias(s.usual) for s in signals
        )
        baselines = materialize(
            features.groupBy(*peer_cols).agg(F.count("*").alias("peers"), *deciles)
        )
        citywide = baselines.agg(*map(_citywide_deciles, signals)).first()
        reliable_baselines = baselines.filter(F.col("peers") >= min_peers).drop("peers")
        enriched = skew_safe_join(enriched, reliable_baselines, peer_cols, "left")
        z_scores += map(_robust_z_score, signals, citywide)
    return enriched.withColumn("worst", F.greatest(*z_scores)).select(
        *trips.columns,
        F.col("worst.score").alias("anomaly_score"),
        F.col("worst.signal").alias("main_signal"),
        (F.col("worst.score") > threshold).alias("is_anomaly"),
    )


def _citywide_deciles(signal: Signal) -> Column:
    """Estimate citywide deciles from the per-group deciles to avoid another scan."""
    group_deciles = (
        F.round(F.col(signal.usual)[index], 2) for index in range(len(_DECILES))
    )
    return F.array(
        *(
            F.percentile(col, q, F.col("peers"))
            for col, q in zip(group_deciles, _DECILES)
        )
    )


def _robust_z_score(signal: Signal, citywide: list[float | None]) -> Column:
    deciles = F.coalesce(signal.usual, F.lit(citywide))
    scale = F.greatest(
        (deciles[2] - deciles[0]) / _DECILE_RANGE, F.lit(signal.least_spread)
    )
    score = F.abs(F.col(signal.name) - deciles[1]) / scale
    return F.struct(score.alias("score"), F.lit(signal.name).alias("signal"))
