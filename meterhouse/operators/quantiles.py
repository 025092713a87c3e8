"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
first builds a histogram to find the bin containing each target rank, and restricts the next
scan to those bins.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import skew_safe_join
from meterhouse.operators.series import with_overall_aggregates
from meterhouse.sources.scratch import materialize

ROWS_PER_TASK = 5_000_000

_BINS_PER_DOUBLING = 16
_NUM_SUB_BINS = 4096


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    rows_per_task: int = ROWS_PER_TASK,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of ``value_col``.

    Values must be finite. Quantile q is linearly interpolated at position q * (n - 1) of the
    ascending values. Rows with a null value or group key are ignored. No task sorts more than
    ``rows_per_task`` rows of a group.

    The ``sum_cols`` are summed during the first scan and returned under their original names.
    """
    values_df = df.select(
        *group_cols, F.col(value_col).cast("double").alias("_value"), *sum_cols
    )
    values_df = values_df.dropna(subset=[*group_cols, "_value"])
    positions = {name: (F.col("_n") - 1) * q for name, q in quantiles.items()}
    ranks = [
        round_func(position)
        for position in positions.values()
        for round_func in (F.floor, F.ceil)
    ]
    initial_bins_df = materialize(
        _find_initial_bins(values_df, group_cols, ranks, sum_cols)
    )
    target_bins_df = initial_bins_df.drop(*sum_cols)
    needs_split = (F.col("_size") > rows_per_task) & (F.col("_low") < F.col("_high"))
    while not target_bins_df.filter(needs_split).isEmpty():
        normalized_value = (F.col("_value") - F.col("_low")) / (
            F.col("_high") - F.col("_low")
        )
        target_bins_df = materialize(
            _refine_bins(
                values_df,
                target_bins_df,
                group_cols,
                F.floor(normalized_value * _NUM_SUB_BINS),
            )
        )
    rank_values_df = _refine_bins(
        values_df, target_bins_df, group_cols, F.col("_value")
    )
    return (
        rank_values_df.unionByName(initial_bins_df.select(*group_cols, *sum_cols), True)
        .groupBy(*group_cols)
        .agg(
            *(F.max(name).alias(name) for name in sum_cols),
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def _find_initial_bins(
    values_df: DataFrame,
    group_cols: Sequence[str],
    ranks: Sequence[Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Find each target rank's bin on a log scale, which keeps the bin count low for any data."""
    log_value = F.signum("_value") * F.log2(1 + F.abs("_value")) * _BINS_PER_DOUBLING
    bins_df = _build_histogram(
        values_df,
        group_cols,
        F.floor(log_value),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    with_totals_df = with_overall_aggregates(
        bins_df,
        group_cols,
        _n=F.sum("_size"),
        **{name: F.sum(name) for name in sum_cols},
    )
    candidates_df = with_totals_df.withColumn(
        "_rank", F.explode(F.array_distinct(F.array(*ranks)))
    )
    return _find_bin_for_rank(
        candidates_df.withColumn("_skip", F.col("_rank")), [*group_cols, *sum_cols]
    )


def _refine_bins(
    values_df: DataFrame,
    target_bins_df: DataFrame,
    group_cols: Sequence[str],
    bin_expr: Column,
) -> DataFrame:
    """Narrow each target bin to the sub-bin containing its rank. Single-value bins are kept."""
    is_splittable = F.col("_low") < F.col("_high")
    in_range_df = skew_safe_join(
        values_df, target_bins_df.filter(is_splittable), group_cols
    ).filter("_value BETWEEN _low AND _high")
    sub_bins_df = _build_histogram(
        in_range_df, [*group_cols, "_n", "_rank", "_skip"], bin_expr
    )
    return _find_bin_for_rank(sub_bins_df, group_cols).unionByName(
        target_bins_df.filter(~is_splittable)
    )


def _build_histogram(
    values_df: DataFrame,
    group_cols: Sequence[str],
    bin_expr: Column,
    *sum_exprs: Column,
) -> DataFrame:
    bins_df = values_df.groupBy(*group_cols, bin_expr.alias("_band")).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        *sum_exprs,
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_band")
    )
    return bins_df.withColumn("_before", cumulative_count - F.col("_size"))


def _find_bin_for_rank(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the bin containing row offset ``_skip``, and make ``_skip`` relative to that bin."""
    offsets_df = bins_df.withColumn("_skip", F.col("_skip") - F.col("_before"))
    matched_df = offsets_df.filter("_skip >= 0 AND _skip < _size")
    return matched_df.select(
        *group_cols, "_n", "_rank", "_skip", "_size", "_low", "_high"
    )


def _interpolate(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(F.col("_rank") == round_func(position), F.col("_low")))
        for round_func in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
