"""Connected components for graphs that may have very high-degree nodes and very long paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.lookups import broadcast_or_salted_join
from meterhouse.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, omitting that root node.

    ``input_edges`` has two columns of node ids. In each iteration, a node takes its smallest
    neighbour as its parent and shortcuts to its grandparent, and its other edges are rewired to
    their endpoints' parents. Path lengths halve until only stars remain (Liu and Tarjan, 2019).
    """
    edges = _canonicalize_edges(input_edges)
    while True:
        edges = materialize(edges)
        endpoints = edges.select(
            F.explode(F.array("high", "low")).alias("node"), "high", "low"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("parent"), F.count("*").alias("degree")
        )
        if nodes.filter("parent < node AND degree > 1").count() == 0:
            return edges.toDF("node", "component")
        nodes = materialize(nodes)
        for endpoint in ("high", "low"):
            parents = nodes.toDF(endpoint, f"over_{endpoint}", "degree")
            edges = broadcast_or_salted_join(
                edges, parents, endpoint, count="degree"
            ).drop("degree")
        new_endpoint = F.when(edges.low == edges.over_high, edges.high).otherwise(
            edges.over_high
        )
        edges = _canonicalize_edges(edges.select(new_endpoint, "over_low"))


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``. Roots and isolated nodes use their own id."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a <> b")
    return pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
