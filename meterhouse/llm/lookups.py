"""Skew-aware joins against lookup tables that grow with the corpus."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import can_broadcast, salted_join, join_key_hash
from meterhouse.session import get_plan_size_bytes
from meterhouse.sources.scratch import materialize

# A Parquet table of ids and hashes of this size expands to tens of megabytes in memory.
BROADCAST_BYTES = 4 * 1024 * 1024

# Maximum number of 64-bit words in the Bloom filter. Each key sets a few bits in a single word.
# The false positive rate is about 1% at five keys per word, and about a third at full capacity.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4
_KEYS_PER_FULL_WORD = 24


def is_broadcastable(df: DataFrame) -> bool:
    """Check that a materialized table is small enough to broadcast, on disk and in memory."""
    return get_plan_size_bytes(df) <= BROADCAST_BYTES and can_broadcast(df)


def broadcast_or_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Broadcast join a small materialized lookup table, or else salt the hot keys of ``fact_df``.

    ``count`` optionally names the lookup column that holds the number of fact rows per key.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    key_counts_df = lookup_df.selectExpr(key, f"{count} AS count") if count else None
    return salted_join(fact_df, lookup_df, [key], key_counts_df, how)


def join_with_bloom_filter(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`broadcast_or_salted_join`, for mostly unmatched facts that are costly to shuffle.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
    and only the fact rows that pass it are shuffled. The filter is skipped if the lookup table
    exceeds its capacity.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    if lookup_df.count() > FILTER_WORDS * _KEYS_PER_FULL_WORD:
        return salted_join(fact_df, lookup_df, [key], how=how)
    candidate_df, unmatched_df = split_by_bloom_filter(fact_df, lookup_df, key)
    joined_df = salted_join(materialize(candidate_df), lookup_df, [key], how=how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    fact_df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split fact rows into possible matches and definite non-matches, without shuffling them."""
    key_hash = join_key_hash(fact_df, lookup_df, [key])
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS
    positions = (
        F.shiftrightunsigned(key_hash, 6 * n) % 64 for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined_df = fact_df.join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def join_wide(wide_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join wide rows on a unique key, avoiding a shuffle if the materialized lookup is small."""
    return wide_df.join(
        (
            F.broadcast(lookup_df)
            if is_broadcastable(lookup_df)
            else lookup_df.hint("merge")
        ),
        key,
    )


def enrich_with_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, count: str | None = None
) -> DataFrame:
    """Materialize a lookup table so that its size is known, then inner join it to ``fact_df``."""
    return broadcast_or_salted_join(fact_df, materialize(lookup_df), key, count=count)
