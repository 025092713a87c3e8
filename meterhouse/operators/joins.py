"""Joins for large fact tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from meterhouse.session import get_plan_size_bytes, get_shuffle_partitions
from meterhouse.sources.scratch import materialize

# Limits on data sent to every task: a table's on-disk size, its in-memory size, the number of
# 64-bit hashes, and the number of literals in an IN filter.
BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_ROW_BYTES = 128 * 1024 * 1024
BROADCAST_HASHES = 1_000_000
LITERAL_VALUES = 2_000

# Skip the in-memory size estimate if the files would still fit after expanding by this factor.
_SAFE_EXPANSION = 1024


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be small enough to broadcast.

    Materialize an aggregate first so that its size can be measured. On-disk size alone is not
    enough, because repeated values compress to almost nothing.
    """
    plan_bytes = get_plan_size_bytes(df)
    if plan_bytes > BROADCAST_BYTES:
        return False
    return (
        plan_bytes * _SAFE_EXPANSION <= BROADCAST_ROW_BYTES
        or estimate_size_bytes(df) <= BROADCAST_ROW_BYTES
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size: 8 bytes per row and per field, plus variable-length data."""
    row_size = F.lit(8 * (1 + len(df.columns))).cast("long")
    for field in df.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            row_size += F.coalesce(
                F.octet_length(df[field.name].cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_size)).first()[0] or 0


def skew_safe_join(
    facts: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed keys in ``facts``.

    ``small_df`` is broadcast if it fits. If its plan statistics are inconclusive, it is
    materialized and measured, falling back to :func:`salted_join` if it is too large. Rows match
    on equal join keys and the optional ``condition``, which refers to columns by name.
    """
    if not can_broadcast(small_df):
        small_df = materialize(small_df)
        if not can_broadcast(small_df):
            return salted_join(facts, small_df, on, how=how, condition=condition)
    return _join(facts, F.broadcast(small_df), on, how, condition)


def salted_join(
    facts: DataFrame,
    large_df: DataFrame,
    on: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join like :func:`skew_safe_join` to a table known to be too large to broadcast.

    Only hot keys (including null) with over half a task's share of the facts are salted, so there
    are at most twice as many as there are tasks. Adaptive query execution would miss them: it uses
    compressed size, and duplicate rows compress to almost nothing. Detecting them requires a scan
    of the facts' join keys, unless ``counts`` already provides the ``count`` per key.
    """
    if counts is None:
        counts = materialize(facts.groupBy(*on).count())
    key_hash = join_key_hash(facts, large_df, on)
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    salt_buckets = F.ceil(
        2 * num_partitions * (F.col("count") / counts.agg(F.sum("count")).scalar())
    )
    hot_keys_df = counts.select(
        key_hash.alias("_hot"), salt_buckets.alias("_ways")
    ).filter("_ways > 1")
    hot_keys_df = F.broadcast(
        materialize(hot_keys_df.groupBy("_hot").agg(F.max("_ways").alias("_ways")))
    )
    facts, large_df = (
        df.join(hot_keys_df, key_hash == F.col("_hot"), "left").fillna(1, "_ways")
        for df in (facts, large_df)
    )
    salted_df = facts.withColumn("_salt", F.spark_partition_id() % F.col("_ways"))
    replicated_df = large_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    )
    salted_df, replicated_df = (
        df.drop("_hot", "_ways") for df in (salted_df, replicated_df)
    )
    return _join(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how, condition
    ).drop("_salt")


def join_key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Return a 64-bit join key hash that matches across both tables, even if key types differ."""
    common_schema = left.select(*on).union(right.select(*on)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return facts.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_dimension(
    facts: DataFrame, foreign_key: str, dimension: DataFrame, key: str
) -> DataFrame:
    """Return the facts whose ``foreign_key`` matches a ``key`` in the dimension."""
    return skew_safe_join(
        facts, dimension.select(key).toDF(foreign_key), [foreign_key], "left_semi"
    )


def with_match_flag(
    facts: DataFrame, foreign_key: str, dimension: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``foreign_key`` matches a ``key`` in the dimension.

    Duplicate dimension keys do not duplicate fact rows.
    """
    keys_df = (
        dimension.select(key)
        .distinct()
        .toDF(foreign_key)
        .withColumn(flag_col, F.lit(True))
    )
    return skew_safe_join(facts, keys_df, [foreign_key], "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def lookup(
    facts: DataFrame, foreign_key: str, dimension: DataFrame, key: str, prefix: str = ""
) -> DataFrame:
    """Left join the dimension's attributes, prefixed to distinguish role-playing dimensions."""
    renamed_cols = [
        foreign_key if name == key else prefix + name for name in dimension.columns
    ]
    return skew_safe_join(facts, dimension.toDF(*renamed_cols), [foreign_key], "left")


def join_stats(
    dimension: DataFrame, keys: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Left join metrics that have one row per key, filling unmatched dimension rows with zeros."""
    metric_cols = [name for name in stats_df.columns if name not in keys]
    return dimension.join(stats_df, list(keys), "left").fillna(0, subset=metric_cols)


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using null-safe equality."""
    existing_keys_df = existing_df.select(F.struct(*keys).alias("_taken")).distinct()
    return df.join(existing_keys_df, F.struct(*keys) == F.col("_taken"), "left_anti")


def prune_to_candidate_matches(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
) -> DataFrame:
    """Prune a large table to a superset of the rows that share a key with ``incoming_df``.

    Only the partitions present in ``incoming_df`` are read. If it is small enough, its key hashes
    are also broadcast, to avoid shuffling the non-matching rows in those partitions.
    """
    candidates_df = filter_by_values(existing_df, partition_col, incoming_df)
    if incoming_df.count() > BROADCAST_HASHES:
        return candidates_df
    hashes_df = incoming_df.select(F.xxhash64(*keys).alias("_hash"))
    return candidates_df.join(
        F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
    )


def filter_by_values(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value, including null, also appears in ``reference_df``.

    A short list of values becomes an IN filter, which enables partition pruning. A long list
    uses a semi join.
    """
    values_df = reference_df.select(column).distinct()
    # Collect values as strings: dates before 1583 do not round-trip through Python objects.
    literals = [
        row[0]
        for row in values_df.select(F.col(column).cast("string")).take(
            LITERAL_VALUES + 1
        )
    ]
    if len(literals) <= LITERAL_VALUES:
        data_type = values_df.schema[column].dataType
        predicate = F.col(column).isin(
            [F.lit(value).cast(data_type) for value in literals if value is not None]
        )
        return df.filter(
            predicate | F.isnull(column) if None in literals else predicate
        )
    null_safe_key = F.struct(column).alias("_value")
    matched_df = skew_safe_join(
        df.select("*", null_safe_key),
        values_df.select(null_safe_key),
        ["_value"],
        "left_semi",
    )
    return matched_df.drop("_value")
