"""Shared utilities for token encoders: loading tokenizer files and caching token ids per word."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterhouse.llm.arrays import flatten_binary
from meterhouse.llm.words import Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PACKED_ID_DTYPE = np.dtype("<u4")

# Enough for about 700,000 words per Python worker.
_CACHE_BYTES = 40 << 20
# Each slot is four bytes, so the hash table uses a quarter of the cache capacity.
_CAPACITY_PER_SLOT = 16


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    folder = "" if os.path.dirname(path) else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    return Path(folder, path).read_text(encoding="utf-8")


class WordCache:
    """Per-worker cache mapping words to token ids, cleared when it is full.

    Words and ids are stored in contiguous buffers, as Python objects would use several times the
    memory. The hash table is direct-mapped, so a word evicted by a collision is encoded again.
    """

    def __init__(self, capacity: int = _CACHE_BYTES):
        self._capacity = capacity
        self._start_afresh(slots=1)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, or null on a cache miss."""
        return self._look_up(words, self._slots_of(words))

    def encode(
        self, words: Words, encode_uncached: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets. ``encode_uncached`` packs ids for cache misses."""
        used_bytes = self._entries.nbytes + self._words.nbytes + self._ids.nbytes
        # Allocate the hash table lazily so that it is not included in the broadcast.
        if not self._words or used_bytes > self._capacity:
            self._start_afresh(slots=1 + self._capacity // _CAPACITY_PER_SLOT)
        slots = self._slots_of(words.distinct)
        cached_ids = self._look_up(words.distinct, slots)
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_words = words.distinct.filter(is_miss)
        new_ids = encode_uncached(new_words).cast(cached_ids.type)
        first_new_entry = len(self._words)
        self._words.extend(new_words)
        self._ids.extend(new_ids)
        self._entries[slots[is_miss]] = np.arange(first_new_entry, len(self._words))
        data, offsets = flatten_binary(
            pc.replace_with_mask(cached_ids, is_miss, new_ids).take(words.indices)
        )
        return (
            data.view(PACKED_ID_DTYPE),
            offsets[words.bounds] // PACKED_ID_DTYPE.itemsize,
        )

    def _start_afresh(self, slots: int) -> None:
        self._words, self._ids = _BinaryColumnBuffer(), _BinaryColumnBuffer()
        self._entries = np.full(slots, -1, np.int32)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.uint64, len(words)) % np.uint64(
            len(self._entries)
        )

    def _look_up(self, words: pa.Array, slots: np.ndarray) -> pa.Array:
        entries = pa.array(indices := self._entries[slots], mask=indices < 0)
        is_hit = pc.equal(self._words.take(entries), words)
        return self._ids.take(pc.if_else(is_hit, entries, None))


class _BinaryColumnBuffer:
    """An append-only binary column that grows in place."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._bounds.itemsize * len(self._bounds)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_binary(values)
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.data

    def take(self, indices: pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )
