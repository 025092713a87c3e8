"""Pack a corpus into blocks (rows of a few megabytes each) for multi-pass operators.

Block size is bounded regardless of the ids and texts. Blocks are materialized in shared storage,
so every pass and every task retry sees the same documents in the same positions.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    to_binary_array,
    flatten_binary,
    to_list_array,
    iter_chunk_ranges,
)
from meterhouse.llm.tasks import (
    MEGABYTE,
    limit_arrow_batch_size,
    iter_with_memory_release,
    encode_utf8,
)
from meterhouse.sources.scratch import materialize

BLOCK_BYTES = 8 * MEGABYTE

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 64
_ROWS_PER_TASK = 1 << 36
_COMPRESSION_LEVEL = 6
_SCHEMA = "block long, doc_ids array<long>, bounds array<long>, data binary"


class Block(NamedTuple):
    """A batch of documents and its source ``row``, including any joined columns.

    The documents have consecutive, globally unique indices starting at ``number``.
    """

    number: int
    doc_ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray
    row: pa.StructScalar

    @property
    def texts(self) -> pa.Array:
        return to_binary_array(self.data, self.bounds)


def materialize_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into blocks with no shuffle. Oversized texts get one each."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() * _ROWS_PER_TASK
        for batch in _rebatch(iter_with_memory_release(batches), block_bytes):
            data, offsets = flatten_binary(batch["text"])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": to_list_array(
                        batch["doc_id"], np.array([0, len(batch)])
                    ),
                    "bounds": to_list_array(offsets, np.array([0, len(offsets)])),
                    "data": [zstandard.compress(data, _COMPRESSION_LEVEL)],
                }
            )
            block_id += len(batch)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return materialize(texts.mapInArrow(pack_blocks, _SCHEMA))


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block. It must yield output batches as dicts of columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_with_memory_release(
            row for batch in batches for row in batch.to_struct_array()
        ):
            data = np.frombuffer(
                zstandard.decompress(row["data"].as_buffer()), np.uint8
            )
            offsets = row["bounds"].values.to_numpy()
            block = Block(
                row["block"].as_py(), row["doc_ids"].values, data, offsets, row
            )
            yield from map(pa.record_batch, func(block))

    return blocks.mapInArrow(map_partition, schema)


def join_shard_responses(
    blocks: DataFrame, responses: DataFrame, output_col: str
) -> DataFrame:
    """Join each block's ``reply`` values, ordered by ``shard``, as the array ``output_col``.

    A shard responds only to the block's own requests, so the array is bounded by the block size.
    """
    sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "reply")))
    by_block = responses.groupBy("block").agg(
        sorted_responses["reply"].alias(output_col)
    )
    joined = blocks.join(by_block.hint("merge"), "block", "left")
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def _rebatch(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Repack rows into batches filled up to ``max_bytes``."""
    pending, free_bytes = [], max_bytes
    for batch in batches:
        offsets = flatten_binary(batch["text"])[1] + _ROW_BYTES * np.arange(
            len(batch) + 1
        )
        split_idx = max(0, int(np.searchsorted(offsets, free_bytes, "right")) - 1)
        if split_idx:
            pending = [*pending, batch[:split_idx]]
            free_bytes = free_bytes - offsets[split_idx]
        batch = batch[split_idx:]
        offsets = offsets[split_idx:]
        for start, end in iter_chunk_ranges(offsets, max_bytes):
            if pending:
                yield pa.concat_batches(pending)
            pending = [batch[start:end]]
            free_bytes = max_bytes - (offsets[end] - offsets[start])
    if pending:
        yield pa.concat_batches(pending)
