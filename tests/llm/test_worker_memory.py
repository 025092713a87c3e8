import mmap
import random
import tracemalloc
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm.arrays import from_varints, to_varints
from meterhouse.llm.blocks import map_blocks, materialize_blocks
from meterhouse.llm.tasks import MEGABYTE, chunked_udf, encode_utf8
from meterhouse.llm.vocabulary import PACKED_ID_DTYPE, WordCache
from meterhouse.llm.words import split_words
from tests.llm.corpora import make_documents_df


def make_memory_fragmenting_step():
    """Build a step that frees about 128 MB between retained arrays and returns its starting RSS."""
    retained_arrays = []

    def step():
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        retained_arrays.append(
            [np.ones(1 << 16, np.uint8) for _ in range(2048)][127::128]
        )
        return rss_bytes

    return step


def test_freed_memory_is_released_to_os_after_each_block(spark):
    step = make_memory_fragmenting_step()
    blocks_df = materialize_blocks(
        make_documents_df(spark, [(1, "a"), (2, "b")]), 1
    ).coalesce(1)
    first, second = map_blocks(
        blocks_df, lambda _: [{"used": [step()]}], "used long"
    ).collect()
    assert second.used - first.used < 32 * MEGABYTE


def test_freed_memory_is_released_to_os_after_each_batch(spark):
    step = make_memory_fragmenting_step()
    rss_col = chunked_udf(lambda _: pa.array([step()]), "long")(
        encode_utf8("text")
    ).alias("used")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        first, second = (
            make_documents_df(spark, [(1, "a"), (2, "b")])
            .coalesce(1)
            .select(rss_col)
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert second.used - first.used < 32 * MEGABYTE


@pytest.mark.parametrize("own_limit", [None, MEGABYTE])
def test_arrow_batches_respect_byte_limit(spark, own_limit):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'a') AS text"
    )
    spark.conf.unset(config_key)
    try:
        if own_limit:
            spark.conf.set(config_key, own_limit)
        batch_size_udf = chunked_udf(
            lambda batch: pa.array([batch.nbytes] * len(batch)), "long", 1 << 30
        )
        batch_sizes = [
            row[0]
            for row in texts_df.select(batch_size_udf(encode_utf8("text"))).collect()
        ]
    finally:
        spark.conf.unset(config_key)
    assert len(batch_sizes) == 2000 and max(batch_sizes) < 1.1 * (
        own_limit or 4 * MEGABYTE
    )


def test_varint_encoding_peak_memory_is_below_input_size():
    values = np.arange(1_000_000, dtype=np.uint64) << 16
    offsets = np.arange(101) * 10_000
    tracemalloc.start()
    try:
        packed = to_varints(values, offsets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < values.nbytes
    assert all(map(np.array_equal, from_varints(packed), (values, offsets)))


def first_bytes(words):
    packed = (
        np.array(list(word[:3]), PACKED_ID_DTYPE).tobytes()
        for word in words.to_pylist()
    )
    return pa.array(packed, pa.binary())


def make_numeric_words(start, count):
    return split_words(pa.array([" ".join(map(str, range(start, start + count)))]))


def test_word_cache_has_low_memory_overhead_per_entry():
    cache = WordCache()
    cache.encode(make_numeric_words(0, 10), first_bytes)
    tracemalloc.start()
    try:
        initial_arrow_bytes = pa.total_allocated_bytes()
        for start in range(100_000, 150_000, 10_000):
            cache.encode(make_numeric_words(start, 10_000), first_bytes)
        used_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert used_bytes / 50_000 < 50
    assert cache.get(make_numeric_words(100_000, 50_000).distinct).null_count < 1000


@pytest.mark.parametrize("capacity", [0, 4000, 40_000, MEGABYTE])
def test_ids_are_correct_with_hash_collisions_and_full_cache(capacity):
    rng, cache = random.Random(1), WordCache(capacity)
    for count in [0, *[20] * 30, 0, 1]:
        texts = [[str(rng.randrange(600)) for _ in range(n)] for n in range(count)]
        words = split_words(pa.array(map(" ".join, texts), pa.string()))
        ids, offsets = cache.encode(words, first_bytes)
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [list("".join(text).encode()) for text in texts]
