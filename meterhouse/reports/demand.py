"""Taxi demand reports by time and location.

Each report first aggregates trips to counts per zone and time. Window functions run only on those
aggregates, so high-volume zones or days do not cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import date_of, dates_in_period, floor_time, in_period
from meterhouse.operators.intervals import active_per_minute
from meterhouse.operators.joins import join_stats
from meterhouse.operators.outliers import series_outliers
from meterhouse.operators.series import (
    lag_difference,
    moving_average,
    running_total,
    share_of_total,
)
from meterhouse.plans.gold import with_zone_names
from meterhouse.reports.measures import revenue, trip_count
from meterhouse.tables import TRIP_TIMES


def demand_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Return trip and passenger counts by pickup zone, day of the week and hour."""
    hourly_demand = trips.groupBy(
        "pickup_location_id", "pickup_day_name", "pickup_hour"
    ).agg(trip_count(), F.sum("passenger_count").alias("total_passengers"))
    return hourly_demand.withColumn(
        "zone_share", share_of_total("total_trip", ["pickup_location_id"])
    )


def day_part_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize demand, revenue and trip length by service zone, weekend flag and time of day."""
    service_zone = F.col("pickup_service_zone").alias("service_zone")
    grouped = with_zone_names(trips, zones, ("pickup",)).groupBy(
        service_zone, "is_weekend", "time_period"
    )
    return grouped.agg(
        trip_count(),
        revenue(),
        F.avg("fare_amount").alias("average_fare"),
        F.avg("trip_distance").alias("average_distance"),
        F.avg("trip_duration_minutes").alias("average_duration"),
    )


def zone_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return each zone's hourly net inflow (dropoffs minus pickups) and its daily running total."""
    endpoints = trips.selectExpr(
        "stack(2, pickup_location_id, pickup_datetime, true,"
        " dropoff_location_id, dropoff_datetime, false) AS (location_id, moment, is_pickup)"
    )
    hourly_counts = endpoints.groupBy(
        "location_id", floor_time("moment", 60).alias("hour_start")
    ).agg(
        F.count_if("is_pickup").alias("pickups"),
        F.count_if(~F.col("is_pickup")).alias("dropoffs"),
    )
    net_flows = hourly_counts.withColumn(
        "net_inflow", F.col("dropoffs") - F.col("pickups")
    )
    partition_cols = ["location_id", date_of("hour_start")]
    return net_flows.withColumn(
        "day_balance", running_total("net_inflow", "hour_start", partition_cols)
    )


def zone_anomalous_days(trips: DataFrame, z_threshold: float = 2) -> DataFrame:
    """Return the dates on which a zone's pickup count is a high or low outlier for that zone."""
    daily_counts = trips.groupBy("pickup_location_id", "pickup_date").agg(trip_count())
    return series_outliers(
        daily_counts, "total_trip", ["pickup_location_id"], z_threshold
    ).select(
        *daily_counts.columns,
        F.col("mean").alias("average_trip"),
        F.col("stddev").alias("stddev_trip"),
        F.when(F.col("total_trip") > F.col("mean"), "high")
        .otherwise("low")
        .alias("direction"),
    )


def zone_weekly_trend(
    trips: DataFrame, zones: DataFrame, start: date, end: date
) -> DataFrame:
    """Return pickups for every zone and date in range, with a 7-day average and weekly change."""
    join_keys = ["location_id", "pickup_date"]
    period_trips = trips.filter(in_period("pickup_date", start, end))
    daily_counts = (
        period_trips.groupBy("pickup_location_id", "pickup_date")
        .count()
        .toDF(*join_keys, "total_trip")
    )
    date_spine = zones.select(
        "location_id", F.explode(dates_in_period(start, end))
    ).toDF(*join_keys)
    return join_stats(date_spine, join_keys, daily_counts).withColumns(
        {
            "moving_average": moving_average(
                "total_trip", "pickup_date", 7, ["location_id"]
            ),
            "week_change": lag_difference(
                "total_trip", "pickup_date", ["location_id"], 7
            ),
        }
    )


def trips_in_progress(
    trips: DataFrame, zones: DataFrame, start: date, end: date
) -> DataFrame:
    """Count active trips at each minute of a period, by pickup borough."""
    enriched_trips = with_zone_names(trips, zones, ("pickup",))
    counts = active_per_minute(
        enriched_trips, *TRIP_TIMES, ["pickup_borough"], start, end
    )
    return counts.withColumnRenamed("active", "active_trips")
