"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share one.

Sets are grouped into size bands, within which a Jaccard threshold bounds the Hamming distance
between two sets. The hashed elements are split into *partitions*, and each partition into *cells*.
A set has one signature per cell: a hash of its elements in the other cells of that partition.
Changing every signature of a partition takes at least two differing elements, and the number of
partitions exceeds half the maximum distance between similar sets.

The partition count is 1.5 times that minimum. A set therefore needs only a subset of its
signatures, and can drop those that are frequent because of boilerplate or empty cells.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from meterhouse.llm.arrays import (
    lengths_to_offsets,
    mix64,
    iter_chunk_ranges,
    concat_ranges,
)

CELLS = 3
SPARE = Fraction(3, 2)

_ELEMENTS_PER_CHUNK = 1 << 16
_TIE_BITS = np.uint64(32)


class Signatures(NamedTuple):
    """Signatures for a batch of sets. Each set has an *entry* for each of its one or two bands."""

    values: np.ndarray
    bounds: np.ndarray
    set_of_entry: np.ndarray
    max_differences: np.ndarray

    def needed(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the signatures needed as join keys, given their corpus frequencies.

        This is prefix filtering: each entry selects its rarest signatures until a similar set
        cannot differ in all of them, so two similar sets both select their rarest shared signature.
        Changing a partition's first signature takes one difference, and its last takes one more.
        """
        sort_keys = (
            counts.clip(max=2**31).astype(np.uint64) << _TIE_BITS
            | self.values >> _TIE_BITS
        )
        cell_keys = [sort_keys[cell::CELLS] for cell in range(CELLS)]
        min_max_keys = np.column_stack(
            [np.minimum.reduce(cell_keys), np.maximum.reduce(cell_keys)]
        )
        offsets = (self.bounds // CELLS).tolist()
        cutoffs = [
            np.partition(min_max_keys[start:end], max_diff, axis=None)[max_diff]
            for start, end, max_diff in zip(
                offsets, offsets[1:], self.max_differences.tolist()
            )
        ]
        in_prefix = sort_keys <= np.repeat(
            np.array(cutoffs, np.uint64), np.diff(self.bounds)
        )
        return in_prefix & (counts > 1)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Signatures:
    """Compute signatures for sets of 64-bit hashes, skipping sets too small to match inexactly.

    Two sets are compared in the band of the larger one, so each set is assigned to its own band
    and to that of the largest set that could be similar to it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.diff(offsets)
    max_match_sizes = sizes * denominator // numerator
    band_limits = _band_upper_bounds(max_match_sizes.max(initial=0), threshold)

    bands = np.searchsorted(band_limits, np.column_stack([sizes, max_match_sizes]))
    combined_sizes = sizes[:, None] + np.minimum(
        max_match_sizes[:, None], band_limits[bands]
    )
    max_diffs = combined_sizes * (denominator - numerator) // (denominator + numerator)
    has_entry = max_diffs > 0
    has_entry[:, 1] &= bands[:, 1] > bands[:, 0]
    set_indices = np.nonzero(has_entry)[0]
    entry_bands = bands[has_entry]

    band_max_diffs = (
        2
        * band_limits[entry_bands]
        * (denominator - numerator)
        // (denominator + numerator)
    )
    cell_counts = CELLS * -(
        -(band_max_diffs + 1) * SPARE.numerator // (2 * SPARE.denominator)
    )
    cell_offsets = lengths_to_offsets(cell_counts)
    cell_sums = np.zeros(cell_offsets[-1], np.uint64)
    for start, end in iter_chunk_ranges(
        lengths_to_offsets(sizes[set_indices]), _ELEMENTS_PER_CHUNK
    ):
        lengths = sizes[set_indices[start:end]]
        hashes = elements[concat_ranges(offsets[set_indices[start:end]], lengths)]
        fraction = (hashes >> np.uint64(33)).view(np.int64)
        cell = fraction * np.repeat(cell_counts[start:end], lengths) >> 31
        np.add.at(cell_sums, cell + np.repeat(cell_offsets[start:end], lengths), hashes)

    leave_one_out_sums = (
        np.repeat(sum(cell_sums[i::CELLS] for i in range(CELLS)), CELLS) - cell_sums
    )
    values = mix64(
        leave_one_out_sums
        + mix64(concat_ranges(entry_bands << 32, cell_counts).view(np.uint64))
    )
    return Signatures(values, cell_offsets, set_indices, max_diffs[has_entry])


def _band_upper_bounds(size: int, threshold: Fraction) -> np.ndarray:
    """Return band upper bounds covering ``size``. Similar sets are at most one band apart."""
    upper_bounds = [0]
    while upper_bounds[-1] < size:
        upper_bounds.append(
            (upper_bounds[-1] + 1) * threshold.denominator // threshold.numerator
        )
    return np.array(upper_bounds)
