"""Connected components of the Jaccard similarity graph within arbitrarily large groups of sets.

Each group is partitioned into *slices* of bounded size. A task compares a *tile* of two slices and
emits a spanning forest instead of all matching pairs. Members outside a group's largest component
are its *outliers*, and any edge that could still merge two components has an outlier at one end.

1. Compare a chain of overlapping tiles. This fully resolves small groups and connects most of a
   large, dense group.
2. Compare the outliers with a few high-degree *hubs*. This connects near-duplicates that are
   similar to their original but not to each other.
3. Prune outliers with too many unique shingles to match any other member, such as pages that fill
   in the same template differently.
4. Compare the remaining outliers with all members. This is the only superlinear step.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    lengths_to_offsets,
    dense_ranks,
    flatten_binary,
    to_list_array,
    parent_indices,
)
from meterhouse.llm.components import connected_components, with_component
from meterhouse.llm.lookups import enrich_with_lookup, join_wide
from meterhouse.llm.tasks import chunked_udf
from meterhouse.sources.scratch import materialize

# Target number of sets per slice. A slice holds fewer if the sets are large.
SLICE_SETS = 256
_SLICE_SHINGLES = 1 << 19
_MATRIX_COLUMNS = 2048
_HUBS = 8


def cluster_within_groups(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Return the :func:`connected_components` of all similar pairs within each group.

    ``members`` has ``group``, ``node`` and the ``size`` of the node's set. ``sets`` has each
    ``node`` with its ``shingles``, a binary value of packed, distinct 64-bit hashes.
    """
    partitioner = _TilePartitioner(sets, threshold, slice_sets)
    members = partitioner.sliced(members)
    forest = materialize(partitioner.along_chain(members))
    components = connected_components(forest.select("a", "b"))
    large_groups = members.filter("slices > 2")
    if large_groups.isEmpty():
        return components

    all_members = materialize(with_component(large_groups, components))
    outliers = _outside_largest_component(all_members)
    if partitioner.exceed_a_slice(outliers):
        components = _merge_components(
            components, partitioner.across(_select_hubs(all_members, forest), outliers)
        )
        all_members = materialize(
            with_component(all_members.drop("component"), components)
        )
        outliers = partitioner.without_loners(
            _outside_largest_component(all_members), all_members
        )
    return (
        components
        if outliers.isEmpty()
        else _merge_components(components, partitioner.across(outliers, all_members))
    )


class _TilePartitioner:
    """Partitions each group's members into tiles and finds the similarity edges within each tile."""

    def __init__(self, sets: DataFrame, threshold: Fraction, slice_sets: int):
        self._sets = sets
        self._threshold = threshold
        self._slice_sets = slice_sets
        slice_fraction = F.least(F.lit(1.0), F.col("size") / _SLICE_SHINGLES)
        self._weight = F.greatest(F.lit(1), F.ceil(slice_sets * slice_fraction))

    def sliced(self, members: DataFrame) -> DataFrame:
        """Add the group's slice count (``slices``) and minimum set size (``smallest``) to each row."""
        group_stats = members.groupBy("group").agg(self._slices(), F.min("size"))
        return enrich_with_lookup(
            members, group_stats.toDF("group", "slices", "smallest"), "group"
        )

    def exceed_a_slice(self, members: DataFrame) -> bool:
        slice_counts = members.groupBy("group").agg(self._slices().alias("needed"))
        return not slice_counts.filter("needed > 1").isEmpty()

    def along_chain(self, members: DataFrame) -> DataFrame:
        """Compare slices i and i + 1 in tile i, which is exhaustive for groups of up to two slices."""
        slice_id = _hash_slice_id("slices")
        last_tile = F.col("slices") - 2
        tiles = F.array(
            F.greatest(slice_id - 1, F.lit(0)),
            F.greatest(F.least(slice_id, last_tile), F.lit(0)),
        )
        assignments = members.withColumn("tile", F.explode(F.array_distinct(tiles)))
        assignments = assignments.withColumns(
            {"component": F.col("node"), "is_probe": F.lit(True)}
        )
        return self._compare(assignments, "tile")

    def across(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare slice i of a group's probes with slice j of its candidates in tile (i, j)."""
        is_probe = F.col("is_probe")
        combined = probes.withColumn("is_probe", F.lit(True))
        combined = combined.unionByName(candidates.withColumn("is_probe", F.lit(False)))
        grids = combined.groupBy("group").agg(
            self._slices(is_probe), self._slices(~is_probe)
        )
        assignments = enrich_with_lookup(
            combined, grids.toDF("group", "height", "width").dropna(), "group"
        )
        for axis, slice_count_col, is_partitioned in (
            ("i", "height", is_probe),
            ("j", "width", ~is_probe),
        ):
            all_slice_ids = F.sequence(F.lit(0), F.col(slice_count_col) - 1)
            slice_ids = F.when(
                is_partitioned, F.array(_hash_slice_id(slice_count_col))
            ).otherwise(all_slice_ids)
            assignments = assignments.withColumn(axis, F.explode(slice_ids))
        return self._compare(assignments, "i", "j")

    def without_loners(self, outliers: DataFrame, all_members: DataFrame) -> DataFrame:
        """Keep outliers that would meet the threshold if one member had all their shared shingles."""
        shingle = F.explode(
            chunked_udf(_unpack_shingles, "array<long>")("shingles")
        ).alias("shingle")
        unique_counts = (
            join_wide(self._sets, all_members, "node")
            .select("group", "node", shingle)
            .groupBy("group", "shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("group", "node")
            .agg(F.count("*").alias("private"))
        )
        max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
        may_match = _meets_jaccard_threshold(
            max_overlap,
            F.col("size") + F.greatest("smallest", max_overlap),
            self._threshold,
        )
        with_counts = outliers.join(unique_counts, ["group", "node"], "left")
        return materialize(with_counts.filter(may_match).drop("private"))

    def _slices(self, condition: Column | None = None) -> Column:
        weight = self._weight if condition is None else F.when(condition, self._weight)
        return F.ceil(F.sum(weight) / self._slice_sets)

    def _compare(self, assignments: DataFrame, *tile_cols: str) -> DataFrame:
        threshold = self._threshold
        assignments = materialize(
            assignments.select("group", *tile_cols, "node", "component", "is_probe")
        )
        tiles = join_wide(self._sets, assignments, "node").groupBy("group", *tile_cols)
        return tiles.applyInArrow(
            lambda sets: _link_tile(sets, threshold),
            "group long, a long, b long, degree long",
        )


def _hash_slice_id(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(slice_count_col))


def _outside_largest_component(members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy("group", "component").count()
    largest = component_sizes.groupBy("group").agg(
        F.max_by("component", "count").alias("largest")
    )
    outliers = enrich_with_lookup(members, largest, "group").filter(
        "component <> largest"
    )
    return materialize(outliers.drop("largest"))


def _select_hubs(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Select a few members per group, including the one with the highest degree in any tile."""
    buckets = forest.groupBy("group", F.pmod(F.xxhash64("a"), F.lit(_HUBS)))
    hubs = buckets.agg(F.max_by("a", F.struct("degree", "a")).alias("node"))
    return materialize(members.join(hubs, ["group", "node"], "left_semi"))


def _merge_components(components: DataFrame, forest: DataFrame) -> DataFrame:
    return connected_components(components.union(forest.select("a", "b")))


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold: Fraction
) -> T:
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (denominator + numerator) >= numerator * size_sum


def _unpack_shingles(shingles: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_binary(shingles)
    return to_list_array(data.view(np.int64), byte_offsets // 8)


def _link_tile(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a tile's probes with all its sets and return a spanning forest.

    Each component ``a`` is linked to the smallest component id ``b`` connected to it. ``degree``
    is the degree of the set that produced the row. The highest-degree set is always emitted.
    """
    data, byte_offsets = flatten_binary(sets["shingles"].combine_chunks())
    offsets = byte_offsets // 8
    probes = np.flatnonzero(sets["is_probe"].to_numpy())
    sizes = np.diff(offsets)
    component = sets["component"].to_numpy()
    overlap = _intersection_sizes(data.view(np.uint64), offsets, probes)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[probes] = _meets_jaccard_threshold(
        overlap, sizes[probes, None] + sizes, threshold
    )
    adjacency |= adjacency.T

    degree = np.count_nonzero(adjacency, axis=1)
    min_component = component.copy()
    unvisited = degree > 0
    for seed in np.argsort(component):
        frontier = [seed] if unvisited[seed] else []
        while len(frontier):
            min_component[frontier], unvisited[frontier] = component[seed], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    should_emit = min_component < component
    should_emit[degree.argmax()] = True
    forest = pa.table(
        {"group": sets["group"], "a": component, "b": min_component, "degree": degree}
    )
    return forest.filter(should_emit)


def _intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each probe with each set by multiplying 0/1 matrices."""
    ranks = dense_ranks(elements)
    is_shared_rank = np.bincount(ranks) > 1
    is_shared = is_shared_rank[ranks]
    rows = parent_indices(offsets)[is_shared]
    columns = lengths_to_offsets(is_shared_rank)[ranks[is_shared]]
    n_columns = np.count_nonzero(is_shared_rank)
    n_sets = len(offsets) - 1
    overlaps = np.zeros((len(probes), n_sets))
    for first in range(0, n_columns, _MATRIX_COLUMNS):
        matrix = np.zeros((n_sets, min(_MATRIX_COLUMNS, n_columns - first)), np.float32)
        in_chunk = (columns >= first) & (columns < first + _MATRIX_COLUMNS)
        matrix[rows[in_chunk], columns[in_chunk] - first] = 1
        overlaps += matrix[probes] @ matrix.T
    return overlaps
