"""K-means for histograms, such as counts by hour of the day."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.sources.scratch import truncate_lineage

Centroids = list[list[float]]


def cluster_histograms(
    df: DataFrame, key_col: str, counts_col: str, k: int
) -> DataFrame:
    """Cluster rows by the histogram in ``counts_col``, and add ``cluster`` and ``distance``.

    Histograms are normalized to sum to one, and a centroid is the normalized sum of its cluster's
    counts. Each row is assigned to the nearest centroid. A cluster's ID is its minimum ``key_col``.

    Unlike MLlib's k-means, this never leaves a cluster empty given at least ``k`` distinct
    distributions. Only integers are summed across rows, so the result is independent of
    partitioning. Only the ``k`` centroids are collected to the driver.
    """
    total = F.aggregate(
        counts_col, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    normalized = F.transform(counts_col, lambda count: count / F.col("_size"))
    points = truncate_lineage(
        df.withColumn("_size", total).withColumn("_shape", normalized)
    )
    centroids: Centroids = []
    visited: list[Centroids] = []
    while (
        centroids := _add_missing_centroids(points, key_col, centroids, k)
    ) not in visited:
        visited.append(centroids)
        centroids = _compute_centroids(_assign_clusters(points, centroids), counts_col)
    assigned = _assign_clusters(points, centroids)
    cluster_ids = assigned.groupBy("_centre").agg(F.min(key_col).alias("cluster"))
    return assigned.join(F.broadcast(cluster_ids), "_centre").select(
        *df.columns, "cluster", "distance"
    )


def _add_missing_centroids(
    points: DataFrame, key_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Add the highest-cost points as centroids until there are ``k`` or no distinct point remains."""
    while len(centroids) < k:
        with_distance = (
            _assign_clusters(points, centroids)
            if centroids
            else points.withColumn("distance", F.lit(1))
        )
        cost = F.col("_size") * F.col("distance") ** 2
        candidate = (
            with_distance.filter("distance > 0")
            .orderBy(cost.desc(), key_col)
            .select("_shape")
            .first()
        )
        if candidate is None:
            break
        centroids = [*centroids, candidate[0]]
    return centroids


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("_shape", centroid, lambda x, y: (x - y) ** 2)
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), index.alias("_centre"))

    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    nearest = points.withColumn(
        "_nearest", F.array_min(F.transform(centroid_array, score_centroid))
    )
    return nearest.select(*points.columns, "_nearest.*")


def _compute_centroids(assigned: DataFrame, counts_col: str) -> Centroids:
    bins = (
        assigned.select("_centre", F.posexplode(counts_col))
        .groupBy("_centre", "pos")
        .sum("col")
    )
    histograms: dict[int, list[int]] = {}
    for cluster_index, _, count in sorted(bins.collect()):
        histograms.setdefault(cluster_index, []).append(count)
    return [
        [count / sum(histogram) for count in histogram]
        for histogram in histograms.values()
    ]
