"""Gold layer: the daily mart table and the reporting views.

Each view is defined twice: as a DataFrame transformation, and as SQL to register in a catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import micros_between
from meterhouse.functions.numbers import (
    exact_sum,
    exact_sum_sql,
    rounded_mean,
    sum_of_millionths,
    to_fixed_decimal,
)
from meterhouse.operators.joins import can_broadcast, lookup
from meterhouse.plans.audit import audited
from meterhouse.sources.warehouse import Change, Warehouse
from meterhouse.tables import (
    DAILY_MART,
    DAILY_TOTALS,
    MART_DELIVERIES,
    SILVER_DELIVERIES,
    TIME_FEATURES_SCHEMA,
    TRIP_METRICS,
    TRIP_TIMES,
    TRIPS,
    ZONES,
)

TRIP_ENRICHED = "gold.vw_trip_enriched"
ZONE_PERFORMANCE = "gold.vw_zone_performance"
DAILY_SUMMARY = "gold.vw_daily_trip_summary"
ZONE_PICKUPS = "gold.vw_zone_pickups"
VIEWS = (TRIP_ENRICHED, ZONE_PERFORMANCE, DAILY_SUMMARY)

TRIP_ENDPOINTS = ("pickup", "dropoff")

_ENRICHED_COLUMNS = (
    *TRIP_TIMES,
    *TIME_FEATURES_SCHEMA.names,
    *TRIP_METRICS,
    "payment_type_label",
    *(
        f"{endpoint}_{name}"
        for endpoint in TRIP_ENDPOINTS
        for name in ("borough", "zone")
    ),
)

# Unpivot each trip into a pickup row and a dropoff row to compute both counts in one scan.
_UNPIVOT_ENDPOINTS_SQL = (
    "stack(2, pickup_location_id, true, total_amount, fare_amount, tip_amount,"
    " dropoff_location_id, false, 0D, 0D, 0D) AS (location_id, is_pickup, revenue, fares, tips)"
)
_ZONE_TOTALS = (
    "count_if(is_pickup) AS pickups",
    "count_if(NOT is_pickup) AS dropoffs",
    *(
        f"{exact_sum_sql(amount)} AS {amount}"
        for amount in ("revenue", "fares", "tips")
    ),
)
_ZONE_METRICS = {
    "total_pickup_trip": "pickups",
    "total_dropoff_trip": "dropoffs",
    "total_revenue": "double(revenue)",
    "average_fare": "double(try_divide(fares, pickups))",
    "average_tip": "double(try_divide(tips, pickups))",
}
_ZONE_COLUMNS = (
    "location_id",
    "borough",
    "zone",
    *(f"nvl({expr}, 0) AS {name}" for name, expr in _ZONE_METRICS.items()),
)

# Exact sums for queries that rank and compare zones.
_PICKUP_TOTALS = {
    "total_pickup_trip": "count(*)",
    "revenue": exact_sum_sql("total_amount"),
    "tips": exact_sum_sql("tip_amount"),
}
_PICKUP_SUMS = tuple(f"{expr} AS {name}" for name, expr in _PICKUP_TOTALS.items())
_PICKUP_COLUMNS = (
    "location_id",
    "borough",
    "zone",
    *(f"nvl({name}, 0) AS {name}" for name in _PICKUP_TOTALS),
)


def with_zone_names(
    trips: DataFrame, zones: DataFrame, endpoints: tuple[str, ...] = TRIP_ENDPOINTS
) -> DataFrame:
    """Add zone attributes such as ``pickup_borough`` and ``dropoff_zone`` by location ID."""
    for endpoint in endpoints:
        trips = lookup(
            trips,
            f"{endpoint}_location_id",
            zones,
            "location_id",
            prefix=f"{endpoint}_",
        )
    return trips


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips with pickup and dropoff borough and zone names in place of IDs."""
    return with_zone_names(trips, zones).selectExpr(*_ENRICHED_COLUMNS)


def aggregate_zone_totals(trips: DataFrame) -> DataFrame:
    """Aggregate pickup and dropoff counts and exact pickup amounts by location ID."""
    return (
        trips.selectExpr(_UNPIVOT_ENDPOINTS_SQL)
        .groupBy("location_id")
        .agg(*map(F.expr, _ZONE_TOTALS))
    )


def compute_zone_metrics(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute per-zone metrics from :func:`aggregate_zone_totals`. Zones without trips get 0."""
    return zones.join(totals, "location_id", "left").selectExpr(*_ZONE_COLUMNS)


def zone_performance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff counts per zone, with pickup revenue and average fare and tip."""
    return compute_zone_metrics(aggregate_zone_totals(trips), zones)


def zone_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickup count and exact ``revenue`` and ``tips`` sums, defaulting to 0."""
    by_zone = trips.groupBy(F.col("pickup_location_id").alias("location_id"))
    totals = by_zone.agg(*map(F.expr, _PICKUP_SUMS))
    return zones.join(totals, "location_id", "left").selectExpr(*_PICKUP_COLUMNS)


def aggregate_daily_totals(trips: DataFrame) -> DataFrame:
    """Aggregate exact sums by pickup date. Unlike rounded averages, these are additive."""
    with_duration = trips.dropna(subset="pickup_date").withColumn(
        "micros", micros_between(*TRIP_TIMES)
    )
    return with_duration.groupBy("pickup_date").agg(
        F.count("*").alias("total_trip"),
        exact_sum("total_amount").alias("revenue"),
        exact_sum("fare_amount").alias("fares"),
        exact_sum("trip_distance").alias("miles"),
        sum_of_millionths("micros").alias("seconds"),
    )


def compute_daily_metrics(totals: DataFrame) -> DataFrame:
    """Compute mart rows from :func:`aggregate_daily_totals`, rounding each metric only once."""
    return totals.select(
        "pickup_date",
        "total_trip",
        to_fixed_decimal("revenue", 12).alias("total_revenue"),
        rounded_mean("fares", "total_trip", 10).alias("average_fare"),
        rounded_mean("miles", "total_trip", 10).alias("average_distance"),
        rounded_mean("seconds", "60 * total_trip", 10).alias("average_duration"),
    )


def daily_summary(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and average fare, distance and minutes per date with trips."""
    return compute_daily_metrics(aggregate_daily_totals(trips))


def refresh_gold(warehouse: Warehouse, trips: DataFrame) -> int:
    """Rebuild the mart from the trips, publish the views, and return the number of dates."""
    with audited(warehouse, DAILY_MART) as load:
        load.rows = rebuild_mart(warehouse, trips)
        publish_views(warehouse)
    return load.rows


def rebuild_mart(warehouse: Warehouse, trips: DataFrame) -> int:
    """Rebuild the mart from the silver ``trips`` and return the number of dates.

    The mart then covers exactly the deliveries ingested into silver, so its ledger is synced too.
    """
    with warehouse.change() as change:
        if warehouse.batch_count(SILVER_DELIVERIES):
            change.replace(MART_DELIVERIES, change.read(SILVER_DELIVERIES))
        else:
            change.clear(MART_DELIVERIES)
        return _stage_mart(change, aggregate_daily_totals(trips))


def merge_into_mart(change: Change, trips: DataFrame) -> int:
    """Stage an incremental merge of new trips into the mart without rereading existing trips."""
    combined_totals = change.read(DAILY_TOTALS).unionByName(
        aggregate_daily_totals(trips)
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in combined_totals.columns
        if name != "pickup_date"
    ]
    return _stage_mart(change, combined_totals.groupBy("pickup_date").agg(*sum_exprs))


def publish_views(warehouse: Warehouse) -> None:
    """Register the gold views so they can be queried by name in SQL.

    Zones get a broadcast hint if they are small enough at publish time. Otherwise, adaptive query
    execution handles skewed zones.
    """
    trips, zones, mart = (
        warehouse.sql_name(table.name) for table in (TRIPS, ZONES, DAILY_MART)
    )
    zone_joins_sql = "".join(
        f" LEFT JOIN (SELECT location_id, borough, zone FROM {zones})"
        f" AS {endpoint} ({endpoint}_location_id, {endpoint}_borough, {endpoint}_zone) USING ({endpoint}_location_id)"
        for endpoint in TRIP_ENDPOINTS
    )
    endpoints_sql = f"SELECT {_UNPIVOT_ENDPOINTS_SQL} FROM {trips}"
    totals_sql = f"SELECT location_id, {', '.join(_ZONE_TOTALS)} FROM ({endpoints_sql}) GROUP BY location_id"
    totals_join_sql = f"{zones} LEFT JOIN ({totals_sql}) USING (location_id)"
    pickups_sql = f"SELECT pickup_location_id AS location_id, {', '.join(_PICKUP_SUMS)} FROM {trips}"
    pickups_join_sql = f"{zones} LEFT JOIN ({pickups_sql} GROUP BY pickup_location_id) USING (location_id)"
    hint = (
        f"/*+ BROADCAST({', '.join(TRIP_ENDPOINTS)}) */"
        if can_broadcast(warehouse.read(ZONES))
        else ""
    )
    definitions = {
        TRIP_ENRICHED: f"SELECT {hint} {', '.join(_ENRICHED_COLUMNS)} FROM {trips}{zone_joins_sql}",
        ZONE_PICKUPS: f"SELECT {', '.join(_PICKUP_COLUMNS)} FROM {pickups_join_sql}",
        ZONE_PERFORMANCE: f"SELECT {', '.join(_ZONE_COLUMNS)} FROM {totals_join_sql}",
        DAILY_SUMMARY: f"TABLE {mart} ORDER BY pickup_date",
    }
    for name, query in definitions.items():
        warehouse.publish_view(name, query)


def _stage_mart(change: Change, totals: DataFrame) -> int:
    change.replace(DAILY_TOTALS, totals)
    return change.replace(DAILY_MART, compute_daily_metrics(change.read(DAILY_TOTALS)))
