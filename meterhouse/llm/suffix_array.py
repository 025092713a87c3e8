"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from meterhouse.llm.arrays import run_start_mask, iter_chunk_ranges, run_offsets

# Prefix length in bytes for the initial bucketing of suffixes. A prefix fits in one uint64.
QGRAM = 8

_SUFFIXES_PER_BATCH = 1 << 14


def qgrams(data: np.ndarray) -> np.ndarray:
    """Encode the zero-padded q-gram at each position as an order-preserving integer."""
    padded = np.append(data, np.zeros(QGRAM, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Each suffix has a pointer to its bucket. Suffixes in a bucket share their first ``offset``
    bytes, so sorting them by the pointers of the suffixes ``offset`` positions later splits the
    bucket into smaller ones. Pointers are updated after each batch of buckets, so later batches
    and rounds benefit from all earlier refinements.
    """
    grams = qgrams(data)
    suffixes = np.argsort(grams)
    is_bucket_start = run_start_mask(grams[suffixes])
    slots = np.arange(len(data))
    # The extra entry is a sentinel for the empty suffix, which sorts first.
    pointers = np.full(len(data) + 1, -1)
    pointers[suffixes] = _bucket_start_slots(slots, is_bucket_start)

    offset = QGRAM
    while offset < depth and len(
        slots := _non_singleton_slots(slots, is_bucket_start[slots])
    ):
        bucket_offsets = run_offsets(is_bucket_start[slots])
        for first, last in iter_chunk_ranges(bucket_offsets, _SUFFIXES_PER_BATCH):
            batch_slots = slots[bucket_offsets[first] : bucket_offsets[last]]
            members = suffixes[batch_slots]
            keys = pointers[members] * len(pointers) + pointers.take(
                members + offset, mode="clip"
            )
            order = np.argsort(keys)
            suffixes[batch_slots] = members = members[order]
            is_bucket_start[batch_slots] = is_refined_start = run_start_mask(
                keys[order]
            )
            pointers[members] = _bucket_start_slots(batch_slots, is_refined_start)
        offset *= 2
    return suffixes


def group_equal_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected starts in suffix order, and offsets grouping equal ``length``-byte windows."""
    suffixes = sort_suffixes(data, length)
    starts = suffixes[is_start[suffixes]]
    grams = qgrams(data)
    matches = np.arange(1, len(starts))
    for offset in (length - QGRAM, *range(0, length - QGRAM, QGRAM)):
        matches = matches[
            grams[starts[matches] + offset] == grams[starts[matches - 1] + offset]
        ]
    is_group_start = np.ones(len(starts), bool)
    is_group_start[matches] = False
    return starts, run_offsets(is_group_start)


def _bucket_start_slots(slots: np.ndarray, is_bucket_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(slots * is_bucket_start)


def _non_singleton_slots(slots: np.ndarray, is_bucket_start: np.ndarray) -> np.ndarray:
    return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]
