"""Graph reports that model zones as nodes and trip routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.graphs import (
    label_connected_components,
    page_rank,
    shortest_paths,
)
from meterhouse.operators.keyed import min_row_per_key
from meterhouse.operators.quantiles import exact_quantiles
from meterhouse.operators.series import with_overall_aggregates
from meterhouse.sources.scratch import materialize
from meterhouse.tables import ROUTE


def zone_flow_rank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank, with routes weighted by trip count."""
    nodes = zones.selectExpr("location_id AS node")
    return page_rank(nodes, _build_route_edges(trips), damping).withColumnRenamed(
        "node", "location_id"
    )


def zone_fastest_paths(trips: DataFrame) -> DataFrame:
    """Compute shortest travel times between zones, using median route minutes as edge costs."""
    interzone_trips = trips.filter(
        "pickup_location_id != dropoff_location_id AND trip_duration_minutes > 0"
    )
    medians = exact_quantiles(
        interzone_trips, "trip_duration_minutes", ROUTE, {"cost": 0.5}
    )
    edges = materialize(medians.toDF("source", "target", "cost"))
    direct_routes = edges.withColumnRenamed("cost", "direct_minutes")
    return (
        shortest_paths(edges)
        .join(direct_routes, ["source", "target"], "left")
        .toDF("from_location_id", "to_location_id", "fastest_minutes", "direct_minutes")
    )


def zone_catchments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Link each zone to its top destination and label the connected components as catchments."""
    outbound_edges = (
        _build_route_edges(trips)
        .filter("source != target")
        .withColumn("weight", -F.col("weight"))
    )
    top_edges = min_row_per_key(outbound_edges, ["source"], ["weight", "target"]).drop(
        "weight"
    )
    edges = materialize(
        zones.selectExpr("location_id AS source").join(top_edges, "source", "left")
    )
    components = edges.join(label_connected_components(edges), "source")
    catchments = components.toDF("location_id", "main_destination_id", "catchment_id")
    return with_overall_aggregates(
        catchments, ["catchment_id"], catchment_zones=F.count("*")
    )


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE).count().toDF("source", "target", "weight")
