"""Operators for wall-clock time intervals: overlap counts, sessionization and as-of joins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import (
    MICROS_PER_MINUTE,
    floor_time,
    micros_between,
    minute_interval,
    timestamp_ntz_literal,
)
from meterhouse.functions.numbers import int_div
from meterhouse.operators.joins import skew_safe_join


def active_per_minute(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    group_cols: Sequence[str],
    start: date,
    stop: date,
) -> DataFrame:
    """Count the intervals ``active`` at each minute boundary (``moment``) in ``[start, stop)``.

    Intervals are half-open, ``[start_col, end_col)``. Minutes with no active interval are omitted.
    A sweep line emits +1 at each start and -1 at each end, so the cost is independent of interval
    length and the running sum processes at most one row per minute.
    """
    origin = timestamp_ntz_literal(start)

    def ceil_minute_offset(time_col: str) -> Column:
        clamped = F.least(
            F.greatest(F.col(time_col), origin), timestamp_ntz_literal(stop)
        )
        return int_div(
            micros_between(origin, clamped) + MICROS_PER_MINUTE - 1, MICROS_PER_MINUTE
        )

    endpoints = F.stack(
        F.lit(2),
        ceil_minute_offset(start_col),
        F.lit(1),
        ceil_minute_offset(end_col),
        F.lit(-1),
    )
    deltas = intervals.select(*group_cols, endpoints.alias("_minute", "_step"))
    net_deltas = deltas.groupBy(*group_cols, "_minute").agg(
        F.sum("_step").alias("_step")
    )
    window = Window.partitionBy(*group_cols).orderBy("_minute")
    running_counts = net_deltas.withColumns(
        {
            "active": F.sum("_step").over(window),
            "_until": F.lead("_minute").over(window),
        }
    )
    minute_offsets = F.explode(F.sequence("_minute", F.col("_until") - 1))
    active_minutes = running_counts.filter("active > 0").withColumn(
        "_minute", minute_offsets
    )
    return active_minutes.select(
        *group_cols,
        (origin + F.col("_minute") * minute_interval(1)).alias("moment"),
        "active"
    )


def build_session_fragments(
    events: DataFrame, time_col: str, group_cols: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Pre-aggregate events to ``first``, ``last`` and ``events`` per ``gap_minutes`` time bucket.

    No gap within a bucket can split a session, so this is lossless for :func:`merge_sessions`.
    """
    buckets = events.groupBy(
        *group_cols, floor_time(time_col, gap_minutes).alias("_slot")
    )
    return buckets.agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("events"),
    ).drop("_slot")


def merge_sessions(
    fragments: DataFrame, group_cols: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge fragments or existing sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*group_cols).orderBy("first")
    max_prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = fragments.withColumn(
        "_breaks", F.col("first") > max_prev_end + minute_interval(gap_minutes)
    )
    with_session_id = flagged.withColumn("_spell", F.count_if("_breaks").over(window))
    sessions = with_session_id.groupBy(*group_cols, "_spell").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )
    return sessions.drop("_spell")


def join_as_of(
    facts: DataFrame,
    time_col: str,
    versions: DataFrame,
    join_key: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Left join each fact to the version of its ``join_key`` that was effective at ``time_col``.

    The first of ``order_cols`` is the version's valid-from time; the rest break ties. Versions are
    converted to non-overlapping validity periods, so the facts are neither sorted nor duplicated.
    """
    valid_from = F.col(order_cols[0])
    valid_to = F.lead(valid_from).over(
        Window.partitionBy(join_key).orderBy(*order_cols)
    )
    periods = versions.withColumn("_until", valid_to)
    is_effective = (F.col(time_col) >= valid_from) & (
        F.isnull("_until") | (F.col(time_col) < F.col("_until"))
    )
    return skew_safe_join(
        facts, periods, [join_key], "left", condition=is_effective
    ).drop("_until")
