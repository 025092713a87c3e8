"""A hash-partitioned count table over a corpus, joined back to the keys that were counted.

In SQL this is ``keys JOIN (SELECT key, sum(count) FROM keys GROUP BY key) USING (key)``. However,
a corpus has several keys per word, so one Spark row per key would shuffle many times the corpus
size. Instead, each block pre-aggregates its keys and emits one row per *shard* of the table. Each
shard is aggregated and joined in one task, and returns only counts, not keys, to each block.

Pre-aggregation also limits skew: even a hot key is sent to its shard only once per block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    unique_with_counts,
    dense_ranks,
    from_varints,
    run_start_mask,
    run_offsets,
    to_varints,
)
from meterhouse.llm.blocks import Block, join_shard_responses, map_blocks
from meterhouse.session import get_shuffle_partitions

# Number of bits that identify a key within a shard. There is one shard per block, so the collision
# rate stays at a few keys per million regardless of corpus size.
FINGERPRINT_BITS = 39

_MAX_SHARDS = 1 << (63 - FINGERPRINT_BITS)
_SHARD_REQUEST_SCHEMA = "shard int, block long, gaps binary, counts binary"


def with_key_counts(
    blocks: DataFrame,
    extract_keys: Callable[[Block], np.ndarray],
    reference_blocks: DataFrame | None = None,
) -> DataFrame:
    """Join each block to the counts of its 64-bit hashed keys, for :func:`lookup_key_counts`.

    Keys are counted over ``reference_blocks`` if given, and otherwise over all ``blocks``.
    """
    num_blocks = blocks.count() + (
        0 if reference_blocks is None else reference_blocks.count()
    )
    num_shards = min(
        _MAX_SHARDS, max(num_blocks, get_shuffle_partitions(blocks.sparkSession))
    )

    def build_requests(
        source: DataFrame, include_counts: bool, needs_response: bool
    ) -> DataFrame:
        def emit_requests(block: Block) -> Iterator[dict]:
            yield _build_shard_requests(
                extract_keys(block),
                num_shards,
                include_counts,
                block.number if needs_response else None,
            )

        return map_blocks(source, emit_requests, _SHARD_REQUEST_SCHEMA)

    requests = build_requests(
        blocks, include_counts=reference_blocks is None, needs_response=True
    )
    if reference_blocks is not None:
        requests = requests.union(
            build_requests(reference_blocks, include_counts=True, needs_response=False)
        )
    responses = requests.groupBy("shard").applyInArrow(
        _join_shard, "shard int, block long, reply binary"
    )
    return join_shard_responses(blocks, responses, "key_counts").withColumn(
        "shards", F.lit(num_shards)
    )


def lookup_key_counts(block: Block, keys: np.ndarray) -> np.ndarray:
    """Return the counts of the block's ``keys``. Collisions can overcount but never undercount."""
    totals, _ = from_varints(block.row["key_counts"].values)
    return totals.view(np.int64)[
        dense_ranks(_fingerprints(keys, block.row["shards"].as_py()))
    ]


def _fingerprints(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return keys % np.uint64(num_shards << FINGERPRINT_BITS)


def _build_shard_requests(
    keys: np.ndarray, num_shards: int, include_counts: bool, block_id: int | None
) -> dict:
    """Build one row per shard with its sorted, delta-encoded keys and their counts."""
    unique_keys, counts = unique_with_counts(_fingerprints(keys, num_shards))
    shard_ids = (unique_keys >> np.uint64(FINGERPRINT_BITS)).astype(np.int32)
    offsets = run_offsets(run_start_mask(shard_ids))
    deltas = np.diff(unique_keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = unique_keys[offsets[:-1]]
    return {
        "shard": shard_ids[offsets[:-1]],
        "block": pa.repeat(pa.scalar(block_id, pa.int64()), len(offsets) - 1),
        "gaps": to_varints(deltas, offsets),
        "counts": to_varints(counts * include_counts, offsets),
    }


def _join_shard(parcels: pa.Table) -> pa.Table:
    """Aggregate one shard's counts and return the totals for each requesting block's keys."""
    deltas, offsets = from_varints(parcels["gaps"].combine_chunks())
    keys = np.cumsum(deltas)
    keys -= np.repeat(keys[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
    key_indices = dense_ranks(keys)
    totals = np.zeros(key_indices.max() + 1, np.uint64)
    np.add.at(totals, key_indices, from_varints(parcels["counts"].combine_chunks())[0])
    responses = to_varints(totals[key_indices], offsets)
    return (
        parcels.select(["shard", "block"]).append_column("reply", responses).drop_null()
    )
