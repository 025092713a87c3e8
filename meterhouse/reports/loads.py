"""Reports on load history, built from the audit log."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import date_of, minutes_between
from meterhouse.operators.joins import skew_safe_join
from meterhouse.operators.ordering import (
    slice_by_range,
    sort_with_row_numbers,
    with_running_totals,
)
from meterhouse.operators.quantiles import exact_quantiles
from meterhouse.plans.audit import FAILED, SUCCESS
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse
from meterhouse.tables import LOAD_AUDIT

_AUDIT_ORDER = ("execution_time", "audit_id")


def audit_history(audit_log: DataFrame) -> DataFrame:
    """Return the audit log newest first, numbered by ``recency``. Null timestamps sort first."""
    sort_order = [F.desc_nulls_first(name) for name in _AUDIT_ORDER]
    return sort_with_row_numbers(audit_log, "recency", sort_order).select(
        *audit_log.columns, "recency"
    )


def audit_table_health(audit_log: DataFrame) -> DataFrame:
    """Summarize each table's load counts, latest status and last successful load."""
    is_success = F.col("status") == SUCCESS
    has_timestamp = F.isnotnull("execution_time")

    def get_latest_entry(condition: Column, value_col: str) -> Column:
        return F.max(F.when(condition, F.struct(*_AUDIT_ORDER, value_col)))

    last_success = get_latest_entry(has_timestamp & is_success, "rows_processed")
    return audit_log.groupBy("target_table").agg(
        F.count("*").alias("entries"),
        F.count_if(is_success).alias("successes"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        get_latest_entry(has_timestamp, "status")["status"].alias("last_status"),
        last_success["execution_time"].alias("last_success_time"),
        last_success["rows_processed"].alias("last_success_rows"),
    )


def audit_failure_streaks(audit_log: DataFrame) -> DataFrame:
    """Find each table's streaks of consecutive failed loads and their time to recovery.

    Uses gaps-and-islands grouping: a streak's failures and the success that ends it all have the
    same number of preceding successes.
    """
    has_failed_status = F.col("status") == FAILED
    entries = audit_log.filter(
        F.isnotnull("execution_time") & F.col("status").isin(SUCCESS, FAILED)
    )
    flagged = entries.select(
        "target_table",
        *_AUDIT_ORDER,
        (~has_failed_status).cast("long").alias("success"),
    )
    running_counts = with_running_totals(
        slice_by_range(flagged, _AUDIT_ORDER),
        "success",
        _AUDIT_ORDER,
        {"so_far": ["target_table"]},
    )
    is_failure = F.col("success") == 0
    streaks = running_counts.groupBy(
        "target_table", F.col("so_far") - F.col("success")
    ).agg(
        F.min(F.struct(*_AUDIT_ORDER)).alias("first"),
        F.count_if(is_failure).alias("failures"),
        F.max(F.when(~is_failure, F.col("execution_time"))).alias("recovered_at"),
    )
    return streaks.filter("failures > 0").select(
        F.col("first.audit_id").alias("first_audit_id"),
        "target_table",
        F.col("first.execution_time").alias("started_at"),
        "failures",
        "recovered_at",
        minutes_between("first.execution_time", "recovered_at").alias("outage_minutes"),
    )


def audit_short_loads(audit_log: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Find successful loads with row counts below ``min_ratio`` of the table's monthly median.

    The refresh only rejects completely empty files, so a truncated file passes that check.
    """
    group_keys = ["target_table", "month"]
    month = F.trunc(date_of("execution_time"), "month")
    loads = audit_log.filter(F.col("status") == SUCCESS).withColumn("month", month)
    medians = materialize(
        exact_quantiles(loads, "rows_processed", group_keys, {"usual_rows": 0.5})
    )
    is_below_threshold = F.col("rows_processed") < min_ratio * F.col("usual_rows")
    return (
        skew_safe_join(loads, medians, group_keys)
        .filter(is_below_threshold)
        .drop("status", "month")
    )


def count_relation_rows(
    warehouse: Warehouse, relation_names: Sequence[str]
) -> DataFrame:
    """Return the current ``row_count`` of each named table or view."""
    counts = (
        warehouse.by_name(name).selectExpr(
            f"'{name}' AS relation_name", "count(*) AS row_count"
        )
        for name in relation_names
    )
    return reduce(DataFrame.union, counts)


def warehouse_status(warehouse: Warehouse, relation_names: Sequence[str]) -> DataFrame:
    """Return each relation's current row count and the audited count of its last successful load."""
    audited_counts = audit_table_health(warehouse.by_name(LOAD_AUDIT.name)).selectExpr(
        "target_table AS relation_name", "last_success_rows AS audited_rows"
    )
    return count_relation_rows(warehouse, relation_names).join(
        audited_counts, "relation_name", "left"
    )
