"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* (minimizer) is
the minimum hash of the shorter substrings within it, so equal windows always share an anchor and
adjacent windows usually do.

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a repeat.
2. Shard the remaining windows by anchor, combining adjacent windows into one *piece* of text.
3. In each shard, sort the suffixes of the pieces so that equal windows are adjacent, and report to
   each block which of its windows occur in an earlier document.
4. In each block, remove the bytes covered by those windows.

Duplicates do not skew the shards, since a block sends each distinct piece once. Nor does a hot
anchor that occurs in many different contexts: its windows are sharded individually by content hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from meterhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    from_varints,
    to_list_array,
    merge_intervals,
    mix64,
    run_start_mask,
    parent_indices,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
    to_varints,
)
from meterhouse.llm.blocks import (
    BLOCK_BYTES,
    Block,
    join_shard_responses,
    map_blocks,
    materialize_blocks,
)
from meterhouse.llm.counting import lookup_key_counts, with_key_counts
from meterhouse.llm.suffix_array import QGRAM, group_equal_windows, qgrams

WINDOW_BYTES = 50
HOT_ANCHOR_COUNT = 20_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECE_WINDOWS = 1 << 12
_CHUNK_SIZE = 1 << 15
# Each shard is bucketed by anchor, and its buckets are sorted in batches of about _SORT_BYTES.
_BUCKETS_PER_SHARD = 1 << 7
_SORT_BYTES = 1 << 17

_SHARD_REQUEST_SCHEMA = (
    "shard int, block long, doc_ids binary, places binary, pieces binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Pieces(NamedTuple):
    """Runs of consecutive windows in a block, each with the hash used as its shard key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> "_Pieces":
        return _Pieces(
            self.starts[selection], self.windows[selection], self.keys[selection]
        )


class _DuplicatePieces(NamedTuple):
    """Duplicate pieces in a block, and whether each one's original is in an earlier document."""

    pieces: _Pieces
    original_starts: np.ndarray
    is_later: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept``
    bytes, which may end mid-character. Substrings are matched against the original input and never
    cross document boundaries. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    ``block_bytes`` and ``hot_count`` only affect how the work is partitioned.
    """
    if length < QGRAM:
        raise ValueError(f"repeats must be at least {QGRAM} bytes long")

    def build_requests(block: Block) -> Iterator[dict]:
        return _build_shard_requests(
            block, _distinct_pieces(block, length, hot_count)[0], length
        )

    def search(requests: pa.Table) -> pa.Table:
        return _search_shard(requests, length)

    def remove_repeats(block: Block) -> Iterator[dict]:
        duplicates = _distinct_pieces(block, length, hot_count)[1]
        yield _remove_spans(block, _repeated_windows(block, duplicates), length)

    blocks = with_key_counts(
        materialize_blocks(docs, block_bytes),
        lambda b: _split_by_anchor(b, length).keys,
    )
    requests = map_blocks(blocks, build_requests, _SHARD_REQUEST_SCHEMA)
    responses = requests.groupBy("shard").applyInArrow(
        search, "shard int, block long, reply binary"
    )
    return map_blocks(
        join_shard_responses(blocks, responses, "repeats"),
        remove_repeats,
        _RESULT_SCHEMA,
    )


def _split_by_anchor(block: Block, length: int) -> _Pieces:
    """Split the windows of the block's documents into runs that share an anchor."""
    window_counts = (np.diff(block.bounds) - length + 1).clip(min=0)
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    is_window = _coverage_mask(
        block.bounds[:-1], block.bounds[:-1] + window_counts * has_id, len(block.data)
    )
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(block.data) - length + 1, _CHUNK_SIZE):
        anchors = _anchor_hashes(
            block.data[offset : offset + _CHUNK_SIZE + length - 1], length
        )
        is_valid = is_window[offset : offset + len(anchors)]
        is_run_start = run_start_mask(anchors) | run_start_mask(is_valid)
        is_run_start[::_PIECE_WINDOWS] = True
        runs = run_offsets(is_run_start)
        valid_runs = np.flatnonzero(is_valid[runs[:-1]])
        chunks.append(
            (
                offset + runs[valid_runs],
                np.diff(runs)[valid_runs],
                mix64(anchors[runs[valid_runs]]),
            )
        )
    return _Pieces(*map(np.concatenate, zip(*chunks)))


def _anchor_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    width = QGRAM * max(1, length // (2 * QGRAM))
    grams = qgrams(data)
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, QGRAM):
        hashes ^= grams[offset : offset + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
    span = 1
    while step := min(span, length - width + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _distinct_pieces(
    block: Block, length: int, hot_count: int
) -> tuple[_Pieces, list[_DuplicatePieces]]:
    """Return the pieces to send to the shards, and the duplicates that reuse their results."""
    pieces = _split_by_anchor(block, length)
    counts = lookup_key_counts(block, pieces.keys)
    is_hot = counts > hot_count
    regular, regular_duplicates = _deduplicate_pieces(
        block, pieces.take((counts > 1) & ~is_hot), length
    )
    hot, hot_duplicates = _deduplicate_pieces(block, pieces.take(is_hot), length)

    starts = concat_ranges(hot.starts, hot.windows)
    data = memoryview(block.data)
    hashes = (
        xxhash.xxh3_64_intdigest(data[start : start + length]) for start in starts
    )
    hot_windows = _Pieces(
        starts, np.ones_like(starts), np.fromiter(hashes, np.uint64, len(starts))
    )
    hot_windows, window_duplicates = _deduplicate_pieces(block, hot_windows, length)
    distinct = _Pieces(*map(np.concatenate, zip(regular, hot_windows)))
    return distinct, [regular_duplicates, window_duplicates, hot_duplicates]


def _deduplicate_pieces(
    block: Block, pieces: _Pieces, length: int
) -> tuple[_Pieces, _DuplicatePieces]:
    """Split pieces into originals and duplicates by content, preferring the earliest document."""
    pieces = pieces.take(np.argsort(pieces.keys))
    doc_ids = _doc_ids_at(block, pieces.starts)
    original_indices = np.empty(len(doc_ids), np.int64)
    key_offsets = run_offsets(run_start_mask(pieces.keys))
    for first, last in iter_chunk_ranges(key_offsets, _CHUNK_SIZE):
        indices = np.arange(key_offsets[first], key_offsets[last])
        indices = indices[np.lexsort((pieces.starts[indices], doc_ids[indices]))]
        codes = (
            _extract_piece_bytes(block, pieces.take(indices), length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        original_indices[indices] = indices[
            run_start_mask(np.maximum.accumulate(codes))
        ][codes]
    is_duplicate = original_indices != np.arange(len(original_indices))
    sources = original_indices[is_duplicate]
    is_later = doc_ids[sources] < doc_ids[is_duplicate]
    return pieces.take(~is_duplicate), _DuplicatePieces(
        pieces.take(is_duplicate), pieces.starts[sources], is_later
    )


def _extract_piece_bytes(block: Block, pieces: _Pieces, length: int) -> pa.Array:
    sizes = pieces.windows + length - 1
    starts = pieces.starts.tolist()
    data = memoryview(block.data)
    joined = b"".join(
        [data[start : start + size] for start, size in zip(starts, sizes.tolist())]
    )
    return to_binary_array(np.frombuffer(joined, np.uint8), lengths_to_offsets(sizes))


def _doc_indices_at(block: Block, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.bounds, positions, "right") - 1


def _doc_ids_at(block: Block, positions: np.ndarray) -> np.ndarray:
    return block.doc_ids.fill_null(0).to_numpy()[_doc_indices_at(block, positions)]


def _build_shard_requests(block: Block, pieces: _Pieces, length: int) -> Iterator[dict]:
    """Build one row per shard with each piece's bytes, document id, start, window count and bucket."""
    buckets = (
        pieces.keys % np.uint64(block.row["shards"].as_py() * _BUCKETS_PER_SHARD)
    ).astype(np.int64)
    order = np.lexsort((pieces.starts, buckets // _BUCKETS_PER_SHARD))
    pieces, (shards, buckets) = pieces.take(order), np.divmod(
        buckets[order], _BUCKETS_PER_SHARD
    )
    shard_offsets = run_offsets(run_start_mask(shards))
    for first, last in iter_chunk_ranges(shard_offsets, _CHUNK_SIZE):
        indices = np.arange(shard_offsets[first], shard_offsets[last])
        chunk = pieces.take(indices)
        offsets = shard_offsets[first : last + 1] - shard_offsets[first]
        data, text_offsets = flatten_binary(_extract_piece_bytes(block, chunk, length))
        locations = np.column_stack([chunk.starts, chunk.windows, buckets[indices]])
        yield {
            "shard": shards[shard_offsets[first:last]].astype(np.int32),
            "block": np.full(last - first, block.number),
            "doc_ids": to_binary_array(_doc_ids_at(block, chunk.starts), offsets),
            "places": to_varints(locations.ravel(), 3 * offsets),
            "pieces": to_binary_array(data, text_offsets[offsets]),
        }


def _search_shard(requests: pa.Table, length: int) -> pa.Table:
    """Return, per block, the start and length of each run of windows seen in an earlier document."""
    locations, request_offsets = from_varints(requests["places"].combine_chunks())
    starts, window_counts, buckets = locations.astype(np.int64).reshape(-1, 3).T
    blocks = requests["block"].to_numpy()[parent_indices(request_offsets // 3)]
    doc_ids = flatten_binary(requests["doc_ids"].combine_chunks())[0].view(np.int64)
    data = flatten_binary(requests["pieces"].combine_chunks())[0]
    texts = to_binary_array(data, lengths_to_offsets(window_counts + length - 1))

    order = np.argsort(buckets)
    bucket_offsets = run_offsets(run_start_mask(buckets[order]))
    matches = []
    for first, last in iter_chunk_ranges(
        lengths_to_offsets(window_counts[order] + length - 1)[bucket_offsets],
        _SORT_BYTES,
    ):
        indices = order[bucket_offsets[first] : bucket_offsets[last]]
        is_repeat = _occurs_in_earlier_doc(
            texts.take(indices), doc_ids[indices], length
        )
        piece_indices = np.repeat(indices, window_counts[indices])
        runs = run_offsets(run_start_mask(is_repeat) | run_start_mask(piece_indices))
        repeat_runs = np.flatnonzero(is_repeat[runs[:-1]])
        run_starts = concat_ranges(starts[indices], window_counts[indices])[
            runs[repeat_runs]
        ]
        matches.append(
            np.column_stack(
                [
                    blocks[piece_indices[runs[repeat_runs]]],
                    run_starts,
                    np.diff(runs)[repeat_runs],
                ]
            )
        )

    matches = np.concatenate(matches)
    matches = matches[np.argsort(matches[:, 0])]
    block_offsets = run_offsets(run_start_mask(matches[:, 0]))
    return pa.table(
        {
            "shard": pa.repeat(requests["shard"][0], len(block_offsets) - 1),
            "block": matches[block_offsets[:-1], 0],
            "reply": to_varints(matches[:, 1:].ravel(), 2 * block_offsets),
        }
    )


def _occurs_in_earlier_doc(
    texts: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows in ``texts`` that also occur under a smaller document id."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = flatten_binary(encoded.dictionary)
    window_counts = np.diff(offsets) - length + 1
    min_doc_ids = np.full(len(window_counts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)

    is_window = _coverage_mask(offsets[:-1], offsets[:-1] + window_counts, len(data))
    starts, group_offsets = group_equal_windows(data, is_window, length)
    earliest = np.repeat(min_doc_ids, np.diff(offsets))
    earliest[starts] = np.repeat(
        np.minimum.reduceat(earliest[starts], group_offsets[:-1]),
        np.diff(group_offsets),
    )
    return earliest[concat_ranges(offsets[codes], window_counts[codes])] < np.repeat(
        doc_ids, window_counts[codes]
    )


def _repeated_windows(block: Block, duplicates: list[_DuplicatePieces]) -> np.ndarray:
    """Return a mask of the block positions whose window occurs in an earlier document."""
    starts, window_counts = (
        from_varints(block.row["repeats"].values)[0].view(np.int64).reshape(-1, 2).T
    )
    is_repeat = _coverage_mask(
        *merge_intervals(starts, starts + window_counts), len(block.data)
    )
    for pieces, original_starts, is_later in duplicates:
        for first, last in iter_chunk_ranges(
            lengths_to_offsets(pieces.windows), _SORT_BYTES
        ):
            window_counts = pieces.windows[first:last]
            inherited = is_repeat[
                concat_ranges(original_starts[first:last], window_counts)
            ]
            inherited |= np.repeat(is_later[first:last], window_counts)
            is_repeat[concat_ranges(pieces.starts[first:last], window_counts)] = (
                inherited
            )
    return is_repeat


def _remove_spans(block: Block, is_repeat: np.ndarray, length: int) -> dict:
    runs = run_offsets(run_start_mask(is_repeat))
    repeat_runs = np.flatnonzero(is_repeat[runs[:-1]])
    # Shift each document by its index so that spans do not merge across document boundaries.
    shift = _doc_indices_at(block, runs[repeat_runs])
    starts, ends = merge_intervals(
        runs[repeat_runs] + shift, runs[repeat_runs + 1] + length - 1 + shift
    )
    span_offsets = np.searchsorted(starts, block.bounds + np.arange(len(block.bounds)))
    doc_indices = parent_indices(span_offsets)
    starts = starts - doc_indices
    ends = ends - doc_indices

    kept_bytes = block.data[~_coverage_mask(starts, ends, len(block.data))]
    spans = {
        "start": starts - block.bounds[doc_indices],
        "end": ends - block.bounds[doc_indices],
    }
    return {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.bounds),
        "spans": to_list_array(pa.record_batch(spans).to_struct_array(), span_offsets),
        "kept": to_binary_array(
            kept_bytes, block.bounds - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the intervals, which must be sorted and disjoint."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
