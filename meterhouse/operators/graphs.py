"""Iterative graph algorithms on edge lists with ``source`` and ``target`` columns.

Each algorithm runs until convergence and periodically checkpoints its state to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import can_broadcast
from meterhouse.session import get_shuffle_partitions
from meterhouse.sources.scratch import truncate_lineage, materialize

_STEPS_PER_CHECKPOINT = 9
_EXTENSIONS_PER_CHECKPOINT = 4

_DANGLING_HUB_ID = -(2**63)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each integer ``node``, weighting edges by ``weight``.

    The random walk teleports with probability ``1 - damping``, and always from a dangling node.
    Iteration stops once the relative change in every score is at most ``tolerance``.
    """
    transitions = materialize(_transitions(nodes, materialize(edges)))
    links = _broadcast_if_small(transitions)
    ranks = transitions.select("source").distinct().withColumn("visits", F.lit(1.0))
    update_exprs = [
        F.expr(f"1 - {damping}D + {damping}D * sum(visits * share) AS visits"),
        F.expr("max(visits) FILTER (WHERE source = target) AS before"),
    ]
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = (
                ranks.join(links, "source")
                .groupBy(F.expr("target AS source"))
                .agg(*update_exprs)
            )
        ranks = truncate_lineage(ranks)
        if ranks.filter(f"abs(before - visits) > {tolerance}D * visits").isEmpty():
            break
    node_ranks = nodes.join(ranks, F.col("node") == F.col("source"))
    total_rank = (
        ranks.filter(F.col("source") != _DANGLING_HUB_ID).agg(F.sum("visits")).scalar()
    )
    return node_ranks.select("node", (F.col("visits") / total_rank).alias("score"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``cost`` between all connected pairs of distinct nodes.

    Edge costs must be positive. Each iteration extends only the paths improved by the previous one,
    by a single edge. Paths stay partitioned by source, so an iteration needs no shuffle if the edges
    can be broadcast. The edges are read repeatedly and should be materialized.
    """
    self_loops = edges.selectExpr("source", "source", "0D").distinct()
    next_hops = _broadcast_if_small(
        edges.union(self_loops).toDF("via", "next", "extra")
    )
    paths = edges.filter("source != target").withColumn("improved", F.lit(True))
    while not paths.filter("improved").isEmpty():
        paths = paths.repartition(get_shuffle_partitions(edges.sparkSession), "source")
        for _ in range(_EXTENSIONS_PER_CHECKPOINT):
            extended = paths.join(
                next_hops, F.expr("via = if(improved, target, NULL)"), "left"
            )
            candidates = extended.selectExpr(
                "source",
                "nvl(next, target) AS reached",
                "cost + nvl(extra, 0) AS offer",
                "if(next != target, NULL, cost) AS known",
            )
            pairs = candidates.filter("source != reached").groupBy(
                "source", F.expr("reached AS target")
            )
            paths = pairs.agg(
                F.expr("min(offer) AS cost"),
                F.expr("NOT min(offer) <=> min(known) AS improved"),
            )
        paths = truncate_lineage(paths)
    return paths.drop("improved")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``source`` with ``group``, the minimum node in its weakly connected component.

    Every node must have exactly one row, whose ``target`` may be null, so each component ends in a
    single cycle or sink. Pointer jumping doubles the distance covered in each iteration, until all
    nodes in a component agree on the minimum node of that cycle.
    """
    edges = truncate_lineage(
        edges.select("source", F.coalesce("target", "source").alias("target"))
    )
    pointers = edges.withColumn("least_passed", F.col("source"))
    while True:
        successors = pointers.selectExpr(
            "source AS target", "target AS further", "least_passed AS label"
        )
        pointers = truncate_lineage(
            pointers.drop("label")
            .join(successors, "target")
            .selectExpr(
                "source",
                "further AS target",
                "least(least_passed, label) AS least_passed",
                "label",
            )
        )
        labels = pointers.select("source", "label")
        endpoint_labels = edges.join(labels, "source").join(
            labels.toDF("target", "other"), "target"
        )
        if endpoint_labels.filter("label != other").isEmpty():
            component_ids = labels.groupBy("label").agg(F.min("source").alias("group"))
            return labels.join(component_ids, "label").select("source", "group")


def _transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute transition probabilities (``share``), adding edges so that no rank mass is lost.

    Dangling nodes link to a virtual hub, which links to every node. The hub redistributes rank
    uniformly, like a teleport, so it scales all scores equally. Every node also gets a zero-weight
    self-loop, which preserves the node and its previous score across iterations.
    """
    dangling_nodes = nodes.join(edges, F.col("node") == F.col("source"), "left_anti")
    with_hub = nodes.union(nodes.sparkSession.sql(f"SELECT {_DANGLING_HUB_ID}"))
    all_edges = (
        edges.select("source", "target", "weight")
        .union(dangling_nodes.selectExpr("node", f"{_DANGLING_HUB_ID}", "1"))
        .union(nodes.selectExpr(f"{_DANGLING_HUB_ID}", "node", "1"))
        .union(with_hub.selectExpr("node", "node", "0"))
    )
    out_weights = (
        all_edges.groupBy("source")
        .agg(F.sum("weight").alias("outflow"))
        .filter("outflow > 0")
    )
    return all_edges.join(out_weights, "source").selectExpr(
        "source", "target", "weight / outflow AS share"
    )


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialized_df)
        if can_broadcast(materialized_df)
        else materialized_df
    )
