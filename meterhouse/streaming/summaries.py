"""Streaming queries that incrementally maintain aggregates of incoming trips."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.clock import (
    floor_time,
    minute_interval,
    timestamp_ntz_literal,
)
from meterhouse.operators.intervals import merge_sessions, build_session_fragments
from meterhouse.plans.gold import (
    merge_into_mart,
    compute_zone_metrics,
    aggregate_zone_totals,
)
from meterhouse.plans.silver import classify_trips, clean_trips
from meterhouse.reports.quality import alarming, hourly_rejects
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Change, Warehouse
from meterhouse.streaming.feed import Feed
from meterhouse.streaming.tally import IncrementalAggregate
from meterhouse.tables import (
    DAILY_MART,
    HOURLY_REJECT_CHANGES,
    LIVE_ZONE_PERFORMANCE,
    LIVE_ZONE_TOTALS,
    REJECT_ALERTS,
    SPELL_CHANGES,
    WINDOW_CHANGES,
)

DEMAND_WINDOWS = IncrementalAggregate(
    WINDOW_CHANGES, "gold.vw_zone_demand_windows", ("total_trip", "total_revenue")
)
ACTIVITY_SPELLS = IncrementalAggregate(
    SPELL_CHANGES, "gold.vw_zone_activity_spells", ("total_trip",)
)
HOURLY_REJECTS = IncrementalAggregate(
    HOURLY_REJECT_CHANGES, "gold.vw_hourly_rejects", ("total_trip", "rejected_trips")
)


def keep_daily_mart(
    warehouse: Warehouse, feed: Feed, zones: DataFrame
) -> StreamingQuery:
    """Merge incoming trips into the daily mart, adding to any totals loaded by a refresh."""

    def process_batch(change: Change, batch_df: DataFrame) -> int:
        return merge_into_mart(change, clean_trips(batch_df, zones))

    return feed.load_trips(warehouse, "daily_mart", DAILY_MART, process_batch)


def keep_zone_performance(
    warehouse: Warehouse, feed: Feed, zones: DataFrame
) -> StreamingQuery:
    """Maintain pickups, dropoffs, revenue and averages per zone, with zeros for inactive zones."""

    def process_batch(change: Change, batch_df: DataFrame) -> int:
        combined = change.read(LIVE_ZONE_TOTALS).unionByName(
            aggregate_zone_totals(clean_trips(batch_df, zones))
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in combined.columns
            if name != "location_id"
        )
        change.replace(
            LIVE_ZONE_TOTALS, combined.groupBy("location_id").agg(*sum_exprs)
        )
        metrics = compute_zone_metrics(change.read(LIVE_ZONE_TOTALS), zones)
        return change.replace(LIVE_ZONE_PERFORMANCE, metrics)

    return feed.load_trips(
        warehouse, "zone_performance", LIVE_ZONE_PERFORMANCE, process_batch
    )


def keep_reject_alerts(
    warehouse: Warehouse,
    feed: Feed,
    zones: DataFrame,
    choose: Callable[[DataFrame], DataFrame] = alarming,
) -> StreamingQuery:
    """Maintain reject-rate alerts per vendor and hour, clearing them if the rate later recovers."""

    def process_batch(change: Change, batch_df: DataFrame) -> int:
        batch_counts = materialize(
            hourly_rejects(classify_trips(batch_df, zones)).drop("reject_rate")
        )
        HOURLY_REJECTS.add(change, batch_counts)
        hourly_totals = HOURLY_REJECTS.fold(
            batch_counts.unionByName(warehouse.read(HOURLY_REJECTS.table))
        )
        hourly_rates = hourly_totals.withColumn(
            "reject_rate", F.col("rejected_trips") / F.col("total_trip")
        )
        return change.replace(REJECT_ALERTS, choose(hourly_rates))

    HOURLY_REJECTS.publish(warehouse)
    return feed.load_trips(warehouse, "reject_alerts", REJECT_ALERTS, process_batch)


def keep_demand_windows(
    warehouse: Warehouse,
    feed: Feed,
    zones: DataFrame,
    step_minutes: int = 15,
    steps: int = 4,
) -> StreamingQuery:
    """Maintain pickups and revenue per zone in sliding windows of ``steps * step_minutes`` minutes.

    Trips are pre-aggregated per slide interval, so only the aggregates are exploded into windows.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> int:
        trips = clean_trips(batch_df, zones)
        step_start = floor_time("pickup_datetime", step_minutes).alias("step")
        step_totals = trips.groupBy("pickup_location_id", step_start).agg(
            F.count("*").alias("total_trip"),
            F.sum("total_amount").alias("total_revenue"),
        )
        exploded = step_totals.withColumn("back", F.explode(F.lit(list(range(steps)))))
        start = F.col("step") - F.col("back") * minute_interval(step_minutes)
        bounds = {
            "window_start": start,
            "window_end": start + minute_interval(steps * step_minutes),
        }
        return DEMAND_WINDOWS.add(
            change, exploded.withColumns(bounds).drop("step", "back")
        )

    DEMAND_WINDOWS.publish(warehouse)
    return feed.load_trips(warehouse, "demand_windows", WINDOW_CHANGES, process_batch)


def keep_activity_spells(
    warehouse: Warehouse, feed: Feed, zones: DataFrame, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each zone's pickups, allowing up to ``gap_minutes`` between consecutive pickups.

    Stored sessions within the gap of a batch's time range are retracted, merged with the batch and
    reinserted, so a late-arriving trip can extend a session or merge two. The deltas of unchanged
    sessions net to zero.
    """
    session_keys = ["pickup_location_id"]

    def process_batch(change: Change, batch_df: DataFrame) -> int:
        trips = clean_trips(batch_df, zones)
        new_fragments = materialize(
            build_session_fragments(trips, "pickup_datetime", session_keys, gap_minutes)
        )
        earliest, latest = new_fragments.agg(F.min("first"), F.max("last")).first()
        if earliest is None:
            return 0
        candidate_sessions = ACTIVITY_SPELLS.read(warehouse).filter(
            (
                F.col("last_pickup")
                >= timestamp_ntz_literal(earliest) - minute_interval(gap_minutes)
            )
            & (
                F.col("first_pickup")
                <= timestamp_ntz_literal(latest) + minute_interval(gap_minutes)
            )
        )
        merged = merge_sessions(
            new_fragments.union(candidate_sessions), session_keys, gap_minutes
        )
        retractions = candidate_sessions.withColumn("total_trip", -F.col("total_trip"))
        return ACTIVITY_SPELLS.add(change, retractions.union(merged))

    ACTIVITY_SPELLS.publish(warehouse)
    return feed.load_trips(warehouse, "activity_spells", SPELL_CHANGES, process_batch)
