"""Reports on landing files: pre-load validation, late arrivals, resent files and data drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import date_of
from meterhouse.functions.numbers import zero_fill
from meterhouse.operators.joins import join_stats, skew_safe_join
from meterhouse.operators.ordering import slice_by_range, with_running_totals
from meterhouse.operators.series import running_total
from meterhouse.plans.deliveries import (
    ARRIVAL,
    UNSUPPORTED,
    header_of,
    judge,
    missing_columns,
    of_type,
    parse_csv_deliveries,
    with_header_fault,
)
from meterhouse.reports.measures import trip_count
from meterhouse.sources.files import FORMATS
from meterhouse.sources.scratch import materialize
from meterhouse.tables import RAW_TRIP_SCHEMA

DRIFT_MEASURES = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_minutes",
)

# Drift must exceed both a minimum effect size and the KS critical value at alpha = 0.001.
_MIN_DRIFT = 0.1
_KS_CRITICAL_COEFFICIENT = 1.95


def landing_column_check(
    files: DataFrame, landed_trips: DataFrame, csv_lines: DataFrame
) -> DataFrame:
    """Validate each delivery's file format and columns, and report its row count."""
    rows = landed_trips.select("file_id").union(
        csv_lines.filter("line_text != ''").select("file_id")
    )
    status = (
        F.when(~F.col("file_type").isin(*FORMATS), UNSUPPORTED)
        .when(F.size(missing_columns()) > 0, "missing columns")
        .otherwise("ok")
    )
    validation_results = files.select(
        "file_id",
        status.alias("verdict"),
        missing_columns().alias("missing_columns"),
        F.filter(header_of(), lambda name: ~name.isin(RAW_TRIP_SCHEMA.names)).alias(
            "extra_columns"
        ),
    )
    return join_stats(
        validation_results,
        ["file_id"],
        rows.groupBy("file_id").agg(trip_count("row_count")),
    )


def csv_delivery_check(files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Dry-run the load of each CSV delivery and return its action and any rejection reason."""
    csv_files = of_type(files, "csv")
    return judge(
        with_header_fault(csv_files), parse_csv_deliveries(csv_files, csv_lines)
    )


def landing_lateness(files: DataFrame, landed_trips: DataFrame) -> DataFrame:
    """Report the lag in days from pickup to file arrival, to show when a date is complete."""
    pickup_date = date_of("tpep_pickup_datetime").alias("pickup_date")
    counts_by_file = (
        landed_trips.filter("tpep_pickup_datetime IS NOT NULL")
        .groupBy("file_id", pickup_date)
        .count()
    )
    days_late = F.datediff(date_of("arrived_at"), "pickup_date").alias("days_late")
    arrivals = (
        counts_by_file.join(files, "file_id")
        .groupBy("pickup_date", days_late)
        .agg(F.sum("count").alias("total_trip"), F.count("*").alias("files"))
    )
    cumulative_trips = running_total("total_trip", "days_late", ["pickup_date"])
    total_trips = F.sum("total_trip").over(Window.partitionBy("pickup_date"))
    return arrivals.withColumn("arrived_share", cumulative_trips / total_trips)


def resent_file_diff(files: DataFrame, landed_trips: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows in each resent file, including duplicates."""
    previous_file_id = F.lag("file_id").over(
        Window.partitionBy("file_name").orderBy(*ARRIVAL)
    )
    parquet_files = of_type(files, "parquet").withColumn(
        "previous_file_id", previous_file_id
    )
    resent_files = parquet_files.select(
        "file_id", "file_name", "previous_file_id"
    ).dropna()
    # A delivery is the new version in its own diff and the old version in the next delivery's.
    diff_versions = resent_files.selectExpr(
        "file_id AS compared",
        "stack(2, file_id, true, previous_file_id, false) AS (file_id, is_new)",
    )
    record_counts = (
        skew_safe_join(landed_trips, diff_versions, ["file_id"])
        .groupBy("compared", *RAW_TRIP_SCHEMA.names)
        .agg(
            F.count_if("is_new").alias("now"),
            F.count_if(~F.col("is_new")).alias("before"),
        )
    )
    unchanged_count = F.least("now", "before")
    diff_stats = record_counts.groupBy(F.col("compared").alias("file_id")).agg(
        F.sum(unchanged_count).alias("rows_kept"),
        F.sum(F.col("now") - unchanged_count).alias("rows_added"),
        F.sum(F.col("before") - unchanged_count).alias("rows_removed"),
    )
    return join_stats(resent_files, ["file_id"], diff_stats)


def delivery_value_drift(
    baseline: DataFrame,
    delivered_trips: DataFrame,
    measures: Sequence[str] = DRIFT_MEASURES,
) -> DataFrame:
    """Detect distribution drift from ``baseline`` for each delivery and measure.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic. A file's empirical CDF is
    constant between its observed values, so the maximum occurs at or just before one of them. All
    files share a single sorted pass with the baseline, which is never replicated per file.
    """
    combined = delivered_trips.select("file_id", *measures).unionByName(
        baseline.select(*measures), True
    )
    unpivoted = combined.unpivot("file_id", list(measures), "measure", "value")
    value_counts = unpivoted.groupBy("file_id", "measure", "value").count()
    value_counts = slice_by_range(value_counts, ["measure", "value"])
    sample_sizes = materialize(
        value_counts.groupBy("file_id", "measure").agg(F.sum("count").alias("trips"))
    )

    eval_points = F.when(F.isnull("file_id"), F.array(F.lit(1))).otherwise(
        F.lit([0, 1])
    )
    cdf_steps = value_counts.withColumn("at_value", F.explode(eval_points)).selectExpr(
        "*", "count * at_value AS step", "nvl2(file_id, 0, count) AS baseline_step"
    )
    cumulative_counts = with_running_totals(
        cdf_steps,
        {"own": "step", "usual": "baseline_step"},
        ["value", "at_value"],
        {"own": ["measure", "file_id"], "usual": ["measure"]},
    )
    baseline_sizes = sample_sizes.filter("file_id IS NULL").selectExpr(
        "measure", "trips AS m"
    )
    with_sizes = skew_safe_join(
        cumulative_counts,
        sample_sizes.withColumnRenamed("trips", "n"),
        ["file_id", "measure"],
    )
    with_sizes = skew_safe_join(with_sizes, baseline_sizes, ["measure"], "left")
    grouped = with_sizes.groupBy("file_id", "measure", "n", "m")
    drift_threshold = F.greatest(
        F.lit(_MIN_DRIFT), _KS_CRITICAL_COEFFICIENT * F.expr("sqrt(1 / n + 1 / m)")
    )
    return grouped.agg(F.expr("max(abs(own / n - usual / m)) AS max_gap")).select(
        "file_id",
        "measure",
        F.col("n").alias("file_trips"),
        zero_fill("m").alias("baseline_trips"),
        "max_gap",
        (F.col("max_gap") > drift_threshold).alias("drifted"),
    )
