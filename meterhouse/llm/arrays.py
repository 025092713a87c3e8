"""NumPy helpers for ragged arrays.

A ragged array is flat values plus *offsets*: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_VARINTS_PER_CHUNK = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash with full avalanche, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    offsets = run_offsets(run_start_mask(values))
    return values[offsets[:-1]], np.diff(offsets)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based, ascending dense rank of each value."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(run_start_mask(values[order]), dtype=np.int32) - 1
    return ranks


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_size`` elements. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's non-negative integers as one binary value of base-128 varints."""
    chunks = (
        offsets[start : end + 1]
        for start, end in iter_chunk_ranges(offsets, _VARINTS_PER_CHUNK)
    )
    encoded = [
        _encode_varint_chunk(values[chunk[0] : chunk[-1]], chunk - chunk[0])
        for chunk in chunks
    ]
    return pa.concat_arrays([pa.array([], pa.binary()), *encoded])


def _encode_varint_chunk(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    values = values.astype(np.uint64, copy=False)
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), max_bytes), np.uint8)
    byte_mask = np.ones(encoded.shape, bool)
    lengths = np.ones(len(values), np.uint8)
    for byte_idx in range(max_bytes):
        payload = values.astype(np.uint8) & 0x7F
        values = values >> np.uint64(7)
        has_more = values > 0
        encoded[:, byte_idx] = payload | (has_more.view(np.uint8) << 7)
        if byte_idx + 1 < max_bytes:
            byte_mask[:, byte_idx + 1] = has_more
            lengths += has_more
    return to_binary_array(encoded[byte_mask], lengths_to_offsets(lengths)[offsets])


def from_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_varints` into values and offsets."""
    data, byte_offsets = flatten_binary(column)
    last_byte_idx = np.flatnonzero(data < 0x80)
    lengths = np.diff(last_byte_idx, prepend=-1)
    values = data[last_byte_idx].astype(np.uint64)
    for lookback in range(1, lengths.max(initial=0)):
        payload = data.take(last_byte_idx - lookback, mode="clip") & 0x7F
        values = np.where(
            lengths > lookback, (values << np.uint64(7)) | payload, values
        )
    return values, np.searchsorted(last_byte_idx, byte_offsets)
