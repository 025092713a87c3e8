"""Deduplicate, upsert and compare rows by key.

Deduplication uses aggregates rather than windows, so the duplicates of a hot key are reduced
map-side instead of being shuffled to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate number of rows each task holds in memory during a full table comparison.
COMPARED_ROWS = 500_000


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key, comparing by ``order`` and then the remaining columns.

    Nulls sort first.
    """
    return _select_row_per_key(df, keys, order, F.min)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, comparing by ``order`` and then the remaining columns."""
    return _select_row_per_key(df, keys, order, F.max)


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``, replacing matched rows and inserting the rest.

    Key matching is null-safe. ``updates_df`` is read only once, as a micro-batch should be.
    """
    combined_df = target_df.withColumn("_new", F.lit(False)).unionByName(
        updates_df.withColumn("_new", F.lit(True))
    )
    return max_row_per_key(combined_df, keys, ["_new"]).drop("_new")


def with_merge_action(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Add ``action``: whether each row is 'inserted', 'updated' or 'unchanged' since ``before``."""
    row_struct = F.struct(*after.columns)
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined_df = after.join(before.select(key, row_struct.alias("_before")), key, "left")
    return joined_df.select(*after.columns, action.alias("action"))


def diff_row_counts(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``balance``: the count in ``after`` minus ``before``.

    All columns are compared using null-safe equality. Mostly distinct rows would accumulate in
    memory during map-side aggregation, so they are first repartitioned, with the number of
    partitions based on the row count.
    """
    signed_df = after.withColumn("balance", F.lit(1)).unionByName(
        before.withColumn("balance", F.lit(-1))
    )
    num_partitions = 1 + signed_df.count() // COMPARED_ROWS
    partition_id = F.pmod(F.xxhash64(*after.columns), F.lit(num_partitions)).cast("int")
    repartitioned_df = signed_df.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )
    diff_df = repartitioned_df.groupBy("_task", *after.columns).agg(
        F.sum("balance").alias("balance")
    )
    return diff_df.filter("balance != 0").drop("_task")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)
