"""Compressed storage for a tokenized corpus, with random access to individual documents.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so they all
share a dictionary trained on serialized token id arrays. A store is a folder of three Parquet tables:

``dictionary``
    A single row with the dictionary, its SHA-256, the tokenizer's SHA-256 and the token id width.
``packs``
    The frames in ascending ``doc_id`` order, about one megabyte per row. Each row also holds the
    dictionary's hash and an ``index`` of its documents and their offsets.
``shards``
    For each task that wrote packs, the total token count of all preceding tasks.
"""

import hashlib
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from meterhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    to_list_array,
    iter_chunk_ranges,
    run_offsets,
)
from meterhouse.llm.tasks import (
    MEGABYTE,
    decode_utf8,
    chunked_udf,
    broadcast_model,
    encode_utf8,
)
from meterhouse.llm.vocabulary import PACKED_ID_DTYPE, WordCache, read_tokenizer
from meterhouse.llm.words import Words
from meterhouse.operators.joins import skew_safe_join

DICTIONARY_BYTES = 110 * 1024
COMPRESSION_LEVEL = 3

# Maximum document count and document size for the dictionary training sample.
SAMPLE_DOCUMENTS = 2_000
SHORT_DOCUMENT_BYTES = 16 * 1024

# Encoding uncached words dominates the cost, so each worker keeps a large cache.
_CACHE_BYTES = 220 * MEGABYTE
_WORDS_PER_CALL = 256
_PACK_TEXT_BYTES = 4 * MEGABYTE
_DICTIONARY_SCHEMA = (
    "dictionary binary, dictionary_sha256 string, tokenizer_sha256 string, id_bytes int"
)
_PACK_SCHEMA = """
    shard int, first_doc_id long, last_doc_id long, n_tokens long, dictionary_sha256 string,
    index array<struct<doc_id: long, start: long, n_tokens: long, offset: long, length: long>>,
    frames binary
"""
_SHARD_SCHEMA = "shard int, shard_start long"

_ASCII_SPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to a new ``folder``.

    Null text is stored as empty, and duplicate rows are preserved. Rows that share a ``doc_id``
    are stored consecutively in a deterministic order, and null ids sort last. A store is complete
    once its ``shards`` table has been written.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    serializer = _Serializer(tokenizer_json, end_id)
    serializer_bc = broadcast_model(serializer)
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))

    dictionary = _train_dictionary(texts, serializer_bc, sample_documents)
    header = (
        dictionary,
        _sha256(dictionary),
        _sha256(tokenizer_json.encode()),
        serializer.id_bytes,
    )
    header_row = spark.range(1, numPartitions=1).select(*map(F.lit, header))
    column_names = [column.split()[0] for column in _DICTIONARY_SCHEMA.split(",")]
    header_row.toDF(*column_names).write.parquet(f"{folder}/dictionary")

    # The input partition id spreads out duplicate rows, which would otherwise all go to one task.
    keyed = texts.select(
        "*", F.xxhash64("text").alias("tie"), F.spark_partition_id().alias("at")
    )
    sort_keys = (F.asc_nulls_last("doc_id"), "tie", "at")
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    packs = ordered.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, serializer_bc.value, dictionary), _PACK_SCHEMA
    )
    writer = packs.write.option("parquet.block.size", 8 * MEGABYTE)
    writer = writer.option("parquet.page.size.row.check.min", 1)
    writer.parquet(f"{folder}/packs", compression="none")

    # This unpartitioned window only processes one row per task of the write above.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = (
        spark.read.schema(_PACK_SCHEMA)
        .parquet(f"{folder}/packs")
        .groupBy("shard")
        .sum("n_tokens")
    )
    start = F.coalesce(F.sum("sum(n_tokens)").over(preceding_shards), F.lit(0))
    totals.select("shard", start.alias("shard_start")).write.parquet(f"{folder}/shards")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit integers. Given a short list of ``doc_ids``, the scan prunes
    packs by id range and only the requested frames are decompressed. Reading a pack compressed
    with a different dictionary raises an error.
    """
    header = (
        spark.read.schema(_DICTIONARY_SCHEMA).parquet(f"{folder}/dictionary").first()
    )
    dictionary = bytes(header.dictionary)
    id_dtype = np.dtype(f"<u{header.id_bytes}")
    packs = spark.read.schema(_PACK_SCHEMA).parquet(f"{folder}/packs")
    if doc_ids is not None:
        range_filters = (
            F.lit(doc_id).between(packs.first_doc_id, packs.last_doc_id)
            for doc_id in doc_ids
        )
        filtered_index = F.filter(
            "index", lambda entry: entry.doc_id.isin(list(doc_ids))
        )
        packs = packs.filter(reduce(lambda a, b: a | b, range_filters, F.lit(False)))
        packs = packs.withColumn("index", filtered_index)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    return skew_safe_join(packs, shards, ["shard"]).mapInArrow(
        lambda batches: _unpack(batches, dictionary, id_dtype),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _Serializer:
    """Serializes texts to packed token ids, with a cache so each distinct word is tokenized once."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self.id_bytes = (
            2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._memo = WordCache(_CACHE_BYTES)

        # Byte-level pre-tokenization never looks back past the last whitespace before a word, so
        # it is safe to split there. All other tokenizers receive whole texts.
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        can_split_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.split() == [token.content] and not token.rstrip
                for token in added_tokens
            )
        )
        unsafe_bytes = [
            *_ASCII_SPACE,
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
        self._opens_word = ~np.isin(np.arange(256), unsafe_bytes) & can_split_words
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            tokenizer.token_to_id(token.content): len(token.content.encode())
            for token in added_tokens
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int32
        )

    def serialize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids in the storage dtype, with the end id after each text, and their offsets."""
        ids, offsets = self._memo.encode(self._words(texts), self._encode_words)
        terminated_ids = np.insert(
            ids.astype(f"<u{self.id_bytes}"), offsets[1:], self._end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _words(self, texts: pa.Array) -> Words:
        data, offsets = flatten_binary(texts)
        is_boundary = self._cuts(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return Words.of(
            to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries: whitespace bytes that precede a word in the same text."""
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        is_boundary[offsets - 1] = False
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words, batching those that start at a boundary and splitting the ids by byte offset."""
        # Each task has one core, but tokenizers would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = flatten_binary(pa.array(decode_utf8(words), pa.string()))
        is_batch_start = ~self._cuts(data, offsets)[offsets[:-1]]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = array("I")
        batch_offsets = offsets[run_offsets(is_batch_start)]
        batch_token_ends = []
        for text in decode_utf8(to_binary_array(data, batch_offsets)):
            ids.extend(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            batch_token_ends.append(len(ids))
        ids = np.frombuffer(ids, PACKED_ID_DTYPE)
        if is_batch_start.all():
            return to_binary_array(ids, np.array([0, *batch_token_ends]))
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _train_dictionary(
    texts: DataFrame, serializer_bc: Broadcast, sample_size: int
) -> bytes:
    """Train a dictionary on a uniform sample of short documents, or return empty bytes if too few."""
    stride = max(1, -(-texts.count() // max(1, sample_size)))
    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), F.lit(stride)) == 0
    sample = texts.filter(is_sampled & (F.length("text") <= SHORT_DOCUMENT_BYTES))
    serialize_udf = chunked_udf(
        lambda batch: to_binary_array(*serializer_bc.value.serialize(batch)), "binary"
    )
    rows = (
        sample.select("text")
        .distinct()
        .limit(sample_size)
        .select(serialize_udf("text"))
        .collect()
    )
    try:
        samples = sorted(bytes(row[0]) for row in rows)
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _pack(
    batches: Iterator[pa.RecordBatch], serializer: _Serializer, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        _zstd_dictionary(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    tokens_written = 0
    for batch in batches:
        for first, last in iter_chunk_ranges(
            flatten_binary(batch["text"])[1], _PACK_TEXT_BYTES
        ):
            doc_ids = batch["doc_id"][first:last]
            ids, token_offsets = serializer.serialize(batch["text"][first:last])
            frames = [
                compressor.compress(ids[start:end])
                for start, end in pairwise(token_offsets)
            ]
            frame_offsets = lengths_to_offsets([len(frame) for frame in frames])
            entries = {
                "doc_id": doc_ids,
                "start": tokens_written + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
                "offset": frame_offsets[:-1],
                "length": np.diff(frame_offsets),
            }
            index = pa.record_batch(entries).to_struct_array()
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
                    "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
                    "n_tokens": [len(ids)],
                    "dictionary_sha256": [_sha256(dictionary)],
                    "index": to_list_array(index, np.array([0, len(index)])),
                    "frames": [b"".join(frames)],
                }
            )
            tokens_written += len(ids)


def _unpack(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(_zstd_dictionary(dictionary))
    expected_sha256 = _sha256(dictionary)
    for batch in batches:
        for pack in batch.to_struct_array():
            if pack["dictionary_sha256"].as_py() != expected_sha256:
                raise ValueError(
                    "a pack was compressed with another dictionary than the store's"
                )
            doc_id, start, n_tokens, offset, length = pack["index"].values.flatten()
            frames = memoryview(pack["frames"].as_buffer())
            frame_locations = zip(offset.to_pylist(), length.to_pylist())
            documents = [
                decompressor.decompress(frames[pos : pos + size])
                for pos, size in frame_locations
            ]
            ids = np.frombuffer(b"".join(documents), id_dtype).astype(PACKED_ID_DTYPE)
            token_offsets = lengths_to_offsets(
                [len(doc) // id_dtype.itemsize for doc in documents]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "start": pc.add(start, pack["shard_start"]),
                    "n_tokens": n_tokens,
                    "ids": to_binary_array(ids, token_offsets),
                }
            )
