"""Scalable row numbering and running totals.

A plain window function processes an entire table, or an entire key, in one task. These operators
range-partition the rows into consecutive slices of similar size. Each slice is processed
independently and then offset by the cumulative total of the preceding slices.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.numbers import zero_fill
from meterhouse.session import get_plan_size_bytes, get_shuffle_partitions
from meterhouse.sources.scratch import truncate_lineage, materialize

SLICE_COLUMN = "_slice"

# Number of salt buckets for a skewed slice whose rows all share one sort key; 0 for other slices.
_SALT_BUCKETS_COLUMN = "_lanes"

# monotonically_increasing_id stores the row position within a partition in its lower 33 bits.
_ROW_POSITION_MASK = 2**33 - 1

_LEAST_TASK_BYTES = 256 * 1024


def with_sequential_ids(
    df: DataFrame, name: str, order: Sequence[Column | str] = (), start: int = 1
) -> DataFrame:
    """Add consecutive ids from ``start``, sorted by ``order`` if given and in input order otherwise.

    Row positions are materialized before use, so task retries cannot change the ids.
    Without ``order``, the rows are not shuffled.
    """
    ordered_df = _skew_safe_sort(df, order).select(*df.columns) if order else df
    return _assign_row_numbers(
        materialize(_with_partition_positions(ordered_df)), name, start
    )


def sort_with_row_numbers(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Sort by ``order`` and add 1-based row numbers, using a single sort.

    Uses a checkpoint because it preserves partition order, unlike a table written to files.
    """
    ordered_df = _skew_safe_sort(df, order).select(*df.columns)
    return _assign_row_numbers(
        truncate_lineage(_with_partition_positions(ordered_df)), name, 1
    )


def with_scan_row_numbers(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers from ``start`` to a scan, without materializing or shuffling it.

    ``df`` must be derived from immutable files using only filters, projections and broadcast
    joins, so that every run of a task reads the same rows in the same order. The first pass counts
    the rows per partition, and the second offsets each partition by the preceding counts.
    Both passes must run within :func:`meterhouse.session.fixed_splits`.
    """
    return _assign_row_numbers(_with_partition_positions(df), name, start)


def slice_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into slices by ``order``. Ties share a slice, so aggregate them first."""
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def slice_by_hash(df: DataFrame, digest: str) -> DataFrame:
    """Assign slices by ranges of a 64-bit hash. Hashes are uniform, so no sampling is needed."""
    normalized_hash = F.shiftright(digest, 32) / 2**32 + 0.5
    return df.withColumn(
        SLICE_COLUMN,
        (normalized_hash * get_shuffle_partitions(df.sparkSession)).cast("int"),
    )


def slice_at_quantiles(df: DataFrame, key: str) -> DataFrame:
    """Assign slices by approximate quantiles of a non-null integer key, without materializing.

    A hot key with too many rows for one slice gets as many dedicated slices as it needs.
    """
    num_partitions = _estimate_num_partitions(df)
    probabilities = _array_literal(
        [i / num_partitions for i in range(num_partitions)], "double"
    )
    quantiles = (
        df.agg(F.percentile_approx(key, probabilities, 10 * num_partitions)).first()[0]
        or []
    )
    counts = Counter(quantiles)
    bounds, bucket_counts = (
        _array_literal(values)
        for values in (quantiles, [counts[q] - 1 for q in quantiles])
    )
    # Binary search for the number of slice boundaries below each row's key.
    df = df.withColumn(SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(len(quantiles).bit_length())):
        exceeds_bound = F.get(bounds, F.col(SLICE_COLUMN) + 2**bit - 1) < F.col(key)
        df = df.withColumn(
            SLICE_COLUMN,
            F.col(SLICE_COLUMN) + F.when(exceeds_bound, 2**bit).otherwise(0),
        )
    salt_buckets = F.when(
        F.get(bounds, SLICE_COLUMN) == F.col(key), F.get(bucket_counts, SLICE_COLUMN)
    ).otherwise(0)
    df = df.withColumn(_SALT_BUCKETS_COLUMN, salt_buckets.cast("int"))
    return df.withColumn(
        SLICE_COLUMN, F.col(SLICE_COLUMN) + F.least(_SALT_BUCKETS_COLUMN, F.lit(1))
    )


def with_running_totals(
    sliced_df: DataFrame,
    value: str | Mapping[str, str],
    order: Sequence[str],
    totals: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add running totals to a DataFrame that is already sliced by ``order``.

    ``value`` is the column to sum, or a mapping from each total's name to its source column.
    ``totals`` maps each total's name to its grouping columns. Rows that tie in ``order`` are
    included in each other's totals. All totals share one shuffle: the sum of the preceding slices
    is added to each slice as an offset row that sorts first. Tied rows salted across several tasks
    all have the same total, so their own sum is also included in the offset row.
    """
    value_cols = dict.fromkeys(totals, value) if isinstance(value, str) else value
    df = (
        sliced_df
        if _SALT_BUCKETS_COLUMN in sliced_df.columns
        else sliced_df.withColumn(_SALT_BUCKETS_COLUMN, F.lit(0))
    )
    all_keys = dict.fromkeys(key for keys in totals.values() for key in keys)
    sum_exprs = (F.sum(column).alias(name) for name, column in value_cols.items())
    slice_totals_df = materialize(
        df.groupBy(SLICE_COLUMN, _SALT_BUCKETS_COLUMN, *all_keys).agg(*sum_exprs)
    )

    is_salted = F.col(_SALT_BUCKETS_COLUMN) > 0
    buckets = F.greatest(_SALT_BUCKETS_COLUMN, F.lit(1))
    increments = {
        name: F.when(~is_salted, F.col(column)) for name, column in value_cols.items()
    }
    salt = F.spark_partition_id() % buckets
    result_df = df.withColumns(
        {**increments, "_entry": F.lit(True), SLICE_COLUMN: F.col(SLICE_COLUMN) + salt}
    )
    for name, keys in totals.items():
        sums_df = slice_totals_df.groupBy(
            SLICE_COLUMN, _SALT_BUCKETS_COLUMN, *keys
        ).agg(zero_fill(F.sum(name)).alias(name))
        cumulative_sum = F.sum(name).over(
            Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        )
        offsets_df = sums_df.withColumn(
            name, cumulative_sum - F.when(is_salted, 0).otherwise(F.col(name))
        )
        offsets_df = offsets_df.withColumn(
            SLICE_COLUMN,
            F.explode(F.sequence(SLICE_COLUMN, F.col(SLICE_COLUMN) + buckets - 1)),
        )
        result_df = result_df.unionByName(offsets_df, allowMissingColumns=True)
    result_df = result_df.drop(_SALT_BUCKETS_COLUMN).repartitionById(
        _estimate_num_partitions(sliced_df), SLICE_COLUMN
    )
    for name, keys in totals.items():
        running_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(
            F.asc_nulls_first("_entry"), *order
        )
        result_df = result_df.withColumn(name, F.sum(name).over(running_window))
    return result_df.filter("_entry").drop("_entry", SLICE_COLUMN)


def _array_literal(values: Sequence[float], kind: str = "long") -> Column:
    # Encode as JSON to send a long list to the JVM in one call. The optimizer constant-folds it.
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _skew_safe_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, but split duplicate sort keys by source partition to avoid skew.

    The partition count is fixed because duplicates compress well, so adaptive query execution
    would otherwise coalesce their partitions again.
    """
    num_partitions = _estimate_num_partitions(df)
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(
        num_partitions, *order, "_origin"
    ).sortWithinPartitions(*order)


def _estimate_num_partitions(df: DataFrame) -> int:
    return min(
        get_shuffle_partitions(df.sparkSession),
        1 + get_plan_size_bytes(df) // _LEAST_TASK_BYTES,
    )


def _with_partition_positions(df: DataFrame) -> DataFrame:
    position = F.monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK)
    return df.select(
        "*", F.spark_partition_id().alias(SLICE_COLUMN), position.alias("_position")
    )


def _assign_row_numbers(indexed_df: DataFrame, name: str, start: int) -> DataFrame:
    # The window and the broadcast hold only one row per partition, regardless of the input size.
    offsets_df = (
        indexed_df.groupBy(SLICE_COLUMN)
        .count()
        .selectExpr(
            SLICE_COLUMN,
            "count AS _size",
            f"sum(count) OVER (ORDER BY {SLICE_COLUMN}) - count AS _offset",
        )
    )
    error_expr = "raise_error('the rows changed while they were numbered')"
    id_expr = f"if(_position < _size, _offset + _position + {start:d}, {error_expr}) AS {name}"
    return indexed_df.join(F.broadcast(offsets_df), SLICE_COLUMN, "left").selectExpr(
        id_expr, *indexed_df.columns[:-2]
    )
