"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import int_div
from meterhouse.operators.joins import skew_safe_join
from meterhouse.operators.ordering import slice_by_hash, with_running_totals
from meterhouse.session import get_shuffle_partitions
from meterhouse.sources.scratch import materialize

_REPEATS_PER_TASK = 1_000_000


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], interval: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / ``interval``) rows from each stratum of n rows and add their ``weight``.

    Uses circular systematic sampling: each stratum is ordered by row hash, and every
    ``interval``-th row is selected from a hash-derived starting offset. All rows have the same
    selection probability, duplicates are sampled in proportion to their count, and the result does
    not depend on input order. Rows with a null in ``strata_cols`` are excluded.
    """
    columns = df.columns
    row_counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    hashed_df = materialize(
        row_counts_df.withColumn("_hash", F.xxhash64(F.lit(seed), *columns))
    )
    strata_sizes_df = materialize(
        hashed_df.groupBy(*strata_cols).agg(F.sum("_copies").alias("_n"))
    )
    cumulative_df = with_running_totals(
        slice_by_hash(hashed_df, "_hash"),
        "_copies",
        ["_hash", *columns],
        {"_through": strata_cols},
    )
    n = F.col("_n")
    sample_size = int_div(n + interval - 1, interval)

    def count_sampled_before(position: Column) -> Column:
        return int_div(position, n) * sample_size + int_div(
            position % n + interval - 1, interval
        )

    end_position = F.col("_through") + F.pmod(F.xxhash64(F.lit(seed), *strata_cols), n)
    sample_counts_df = skew_safe_join(
        cumulative_df, strata_sizes_df, strata_cols
    ).select(
        *columns,
        (n / sample_size).alias("weight"),
        (
            count_sampled_before(end_position)
            - count_sampled_before(end_position - F.col("_copies"))
        ).alias("_times"),
    )
    return _replicate_rows(sample_counts_df.filter("_times > 0"), "_times")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting very large counts across tasks."""
    chunks_df = df.withColumn(
        count_col, F.explode(F.sequence(count_col, F.lit(1), F.lit(-_REPEATS_PER_TASK)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(count_col, F.lit(_REPEATS_PER_TASK)))
    )
    return repartitioned_df.withColumn(count_col, copy_index).drop(count_col)
