"""Revenue and payment reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import date_of, epoch_micros
from meterhouse.functions.numbers import from_cents, to_cents, to_fixed_decimal
from meterhouse.operators.intervals import join_as_of
from meterhouse.operators.joins import join_stats, skew_safe_join
from meterhouse.operators.ordering import slice_at_quantiles, with_running_totals
from meterhouse.operators.series import (
    lag_difference,
    lag_value,
    rank_by,
    running_total,
    share_of_total,
)
from meterhouse.plans.gold import with_zone_names
from meterhouse.plans.silver import project_trips
from meterhouse.reports.measures import revenue, rounded_revenue, trip_count
from meterhouse.tables import ROUTE, TRIP_KEY


def zone_revenue_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank all zones by pickup revenue, citywide and within each borough."""
    zone_revenue = trips.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        rounded_revenue()
    )
    return join_stats(
        zones.drop("service_zone"), ["location_id"], zone_revenue
    ).withColumns(
        {
            "city_rank": rank_by("total_revenue"),
            "borough_rank": rank_by("total_revenue", ["borough"]),
        }
    )


def zone_running_revenue(trips: DataFrame) -> DataFrame:
    """Compute each zone's daily revenue, running total and change since its previous active date."""
    partition_cols = ["pickup_location_id"]
    daily_revenue = trips.groupBy(*partition_cols, "pickup_date").agg(
        rounded_revenue("revenue")
    )
    daily_metrics = daily_revenue.withColumns(
        {
            "running_revenue": running_total("revenue", "pickup_date", partition_cols),
            "previous_date": lag_value("pickup_date", "pickup_date", partition_cols),
            "revenue_change": lag_difference("revenue", "pickup_date", partition_cols),
        }
    )
    amount_cols = ("running_revenue", "revenue_change")
    return daily_metrics.withColumns(
        {name: to_fixed_decimal(name, 18) for name in amount_cols}
    )


def trip_running_revenue(trips: DataFrame) -> DataFrame:
    """Compute citywide and per-zone cumulative revenue as of each trip's pickup time."""
    pickup_cols = ["pickup_datetime", "pickup_location_id"]
    pickup_micros = epoch_micros("pickup_datetime").alias("micros")
    charges = trips.select(
        *pickup_cols, to_cents("total_amount").alias("cents"), pickup_micros
    )
    sliced = slice_at_quantiles(charges, "micros").drop("micros")
    keys_by_total = {"city": [], "zone": ["pickup_location_id"]}
    return with_running_totals(
        sliced, "cents", ["pickup_datetime"], keys_by_total
    ).select(
        *pickup_cols,
        from_cents("cents", 18).alias("revenue"),
        from_cents("city", 22).alias("city_running_revenue"),
        from_cents("zone", 22).alias("zone_running_revenue"),
    )


def net_daily_revenue(classified_trips: DataFrame) -> DataFrame:
    """Compute daily revenue net of duplicate charges and refunds.

    The mart includes every valid record and ignores refunds. This report counts each trip key once,
    at its largest valid charge minus its largest refund, with the refund capped at that charge.
    """
    transactions = project_trips(classified_trips, "error_type").withColumn(
        "cents", to_cents("total_amount")
    )
    valid_charge = F.when(F.isnull("error_type"), F.col("cents"))
    trip_amounts = (
        transactions.filter("error_type IS NULL OR cents < 0")
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum(valid_charge).alias("billed"),
            F.max(valid_charge).alias("due"),
            F.min("cents").alias("lowest"),
        )
    )
    by_date = trip_amounts.dropna(subset="due").groupBy(
        date_of("pickup_datetime").alias("pickup_date")
    )
    totals = by_date.agg(
        F.sum("billed").alias("billed"),
        F.expr("sum(billed - due) AS repeated"),
        F.expr("sum(least(due, greatest(-lowest, 0))) AS refunded"),
    ).selectExpr("*", "billed - repeated - refunded AS net")
    amount_cols = (
        from_cents(name, 18).alias(f"{name}_revenue") for name in totals.columns[1:]
    )
    return totals.select("pickup_date", *amount_cols)


def payment_behavior(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize trips, revenue and tipping by pickup borough and payment type."""
    group_keys = ["pickup_borough", "payment_type_label"]
    grouped = with_zone_names(trips, zones, ("pickup",)).groupBy(*group_keys)
    metrics = grouped.agg(
        trip_count(),
        revenue(),
        (F.count_if(F.col("tip_amount") > 0) / F.count("*")).alias("tipped_share"),
        F.try_divide(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
    )
    share = share_of_total("total_trip", ["pickup_borough"]).alias("trip_share")
    return metrics.select(
        *group_keys, "total_trip", share, "total_revenue", "tipped_share", "tip_rate"
    )


def borough_zone_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up pickups, revenue, average tip and distinct destinations by zone, borough and city."""
    routes = trips.groupBy(*ROUTE).agg(
        trip_count(), revenue(), F.sum("tip_amount").alias("tips")
    )
    enriched = skew_safe_join(
        routes.withColumnRenamed(ROUTE[0], "location_id"), zones, ["location_id"]
    )
    rollup_level = F.grouping("borough") + F.grouping("location_id")
    rollup = enriched.rollup("borough", "location_id").agg(
        F.get(F.lit(["zone", "borough", "city"]), rollup_level).alias("grain"),
        F.sum("total_trip").alias("total_pickup_trip"),
        F.sum("total_revenue").alias("total_revenue"),
        (F.sum("tips") / F.sum("total_trip")).alias("average_tip"),
        F.count_distinct("dropoff_location_id").alias("destinations"),
    )
    return rollup.select("grain", *(name for name in rollup.columns if name != "grain"))


def zone_revenue_as_of_pickup(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Aggregate pickups and revenue by the zone revision in effect at pickup time."""
    versions = revisions.selectExpr(
        "LocationID AS location_id",
        "revision_id",
        "published_at",
        "Borough AS revised_borough",
        "Zone AS revised_zone",
    )
    pickups = trips.withColumnRenamed("pickup_location_id", "location_id")
    order_cols = ["published_at", "revision_id"]
    versioned_pickups = join_as_of(
        pickups,
        "pickup_datetime",
        versions.select("location_id", *order_cols),
        "location_id",
        order_cols,
    )
    totals = versioned_pickups.groupBy("location_id", "revision_id").agg(
        trip_count(), revenue()
    )
    enriched = totals.join(zones, "location_id").join(
        versions, ["location_id", "revision_id"], "left"
    )
    return enriched.select(
        "location_id",
        "revision_id",
        F.nvl2("revision_id", "revised_borough", "borough").alias("borough"),
        F.nvl2("revision_id", "revised_zone", "zone").alias("zone"),
        "total_trip",
        "total_revenue",
    )
