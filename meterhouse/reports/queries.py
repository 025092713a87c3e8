"""Report entry points that read from an input folder (see :class:`meterhouse.dataset.Dataset`)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.dataset import Dataset
from meterhouse.operators.profiling import profile_columns
from meterhouse.operators.validation import filter_rejected
from meterhouse.plans.gold import daily_summary, enrich_trips, zone_pickups
from meterhouse.plans.queries import build_scratch_gold_warehouse
from meterhouse.reports import (
    demand,
    landing,
    loads,
    network,
    revenue,
    trips,
)
from meterhouse.tables import DAILY_MART, ISSUES, TRIPS

# Default reporting period: inclusive start date, exclusive end date.
REPORTING_MONTH = (date(2026, 1, 1), date(2026, 2, 1))

Period = tuple[date, date]


def demand_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand by pickup zone, day of the week and hour."""
    return demand.demand_by_weekday_hour(Dataset(spark, folder).trips)


def day_part_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize demand and revenue by service area, weekend flag and day part."""
    data = Dataset(spark, folder)
    return demand.day_part_summary(data.trips, data.zones)


def zone_hourly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compare dropoffs with pickups per zone and hour."""
    return demand.zone_hourly_net_flow(Dataset(spark, folder).trips)


def zone_anomalous_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalous dates for each zone."""
    return demand.zone_anomalous_days(Dataset(spark, folder).trips)


def zone_weekly_trend(
    spark: SparkSession, folder: str, period: Period = REPORTING_MONTH
) -> DataFrame:
    """Return each zone's gap-filled daily demand over ``period``, with weekly comparisons."""
    data = Dataset(spark, folder)
    return demand.zone_weekly_trend(data.trips, data.zones, *period)


def trips_in_progress(
    spark: SparkSession, folder: str, period: Period = REPORTING_MONTH
) -> DataFrame:
    """Count the trips in progress at each minute of ``period``."""
    data = Dataset(spark, folder)
    return demand.trips_in_progress(data.trips, data.zones, *period)


def zone_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by revenue, citywide and within each borough."""
    data = Dataset(spark, folder)
    return revenue.zone_revenue_rank(data.trips, data.zones)


def zone_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's daily revenue with its running total and change."""
    return revenue.zone_running_revenue(Dataset(spark, folder).trips)


def trip_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative revenue as of each trip's pickup time."""
    return revenue.trip_running_revenue(Dataset(spark, folder).trips)


def net_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue net of duplicate charges and refunds."""
    return revenue.net_daily_revenue(Dataset(spark, folder).classified_trips)


def payment_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize payment types and tipping by pickup borough."""
    data = Dataset(spark, folder)
    return revenue.payment_behavior(data.trips, data.zones)


def borough_zone_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up zone metrics with borough subtotals and a city total."""
    data = Dataset(spark, folder)
    return revenue.borough_zone_rollup(data.trips, data.zones)


def zone_revenue_as_of_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by the zone revision in effect at pickup time."""
    data = Dataset(spark, folder)
    return revenue.zone_revenue_as_of_pickup(
        data.trips, data.zones, data.table("zone_revisions")
    )


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's PageRank in the trip graph."""
    data = Dataset(spark, folder)
    return network.zone_flow_rank(data.trips, data.zones)


def zone_fastest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest travel times between all connected zones."""
    return network.zone_fastest_paths(Dataset(spark, folder).trips)


def zone_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into catchments by their top destinations."""
    data = Dataset(spark, folder)
    return network.zone_catchments(data.trips, data.zones)


def trip_stable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential IDs to valid trips in chronological order."""
    return trips.trip_stable_ids(Dataset(spark, folder).trips)


def trip_dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate resent or rebilled trips to one row per trip key."""
    return trips.trip_dedup_by_key(Dataset(spark, folder).trips)


def zone_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a weighted 1% sample, stratified by pickup zone."""
    return trips.zone_stratified_sample(Dataset(spark, folder).trips)


def approx_zone_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate fare and duration quantiles per pickup zone."""
    return trips.approx_zone_quantiles(Dataset(spark, folder).trips)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column's range and its missing, distinct and negative values."""
    return profile_columns(Dataset(spark, folder).raw_trips)


def landing_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each delivery can be loaded."""
    data = Dataset(spark, folder)
    files = data.table("landing_files")
    lines = data.table("trip_csv_lines")
    return landing.landing_column_check(files, data.landed_trips, lines)


def csv_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which CSV deliveries would be rejected, and why."""
    data = Dataset(spark, folder)
    return landing.csv_delivery_check(
        data.table("landing_files"), data.table("trip_csv_lines")
    )


def landing_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the delivery lag for each trip date."""
    data = Dataset(spark, folder)
    return landing.landing_lateness(data.table("landing_files"), data.landed_trips)


def resent_file_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report the changes in each resent file."""
    data = Dataset(spark, folder)
    return landing.resent_file_diff(data.table("landing_files"), data.landed_trips)


def delivery_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect deliveries whose distances, amounts or durations drift from the monthly baseline."""
    data = Dataset(spark, folder)
    return landing.delivery_value_drift(data.trips, data.delivered_trips)


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log, newest first."""
    return loads.audit_history(Dataset(spark, folder).table("load_audit"))


def audit_table_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each table's load history in one row."""
    return loads.audit_table_health(Dataset(spark, folder).table("load_audit"))


def audit_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive failed loads and their durations."""
    return loads.audit_failure_streaks(Dataset(spark, folder).table("load_audit"))


def audit_short_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful loads with less than half their table's monthly median row count."""
    return loads.audit_short_loads(Dataset(spark, folder).table("load_audit"))
