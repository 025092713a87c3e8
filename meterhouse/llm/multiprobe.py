"""Multiprobe p-stable LSH (Lv et al., 2007) for maximum inner product search.

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product minimizes
the distance. Each hash function projects a point onto a Gaussian direction and quantizes the result
into slots. A combination of slots identifies a bucket in a table. A query probes its own bucket and
then perturbed buckets, most likely first, until any point as close as its k-th result would have
been found with high probability.
"""

import math
from typing import NamedTuple

import numpy as np

from meterhouse.llm.arrays import run_start_mask, concat_ranges, run_offsets

# Number of indexed points whose nearest neighbour distances are sampled to set the slot width.
WIDTH_SAMPLE = 32

_INITIAL_PROBES = 4
_MIN_RADIUS = 0.05
_GRID = np.linspace(0, 8, 801)
_NORMAL_TAIL = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in _GRID])


class LshParams(NamedTuple):
    """LSH index parameters. ``slot_width`` is a multiple of the typical neighbour distance."""

    tables: int = 24
    hashes: int = 8
    slot_width: float = 2.0
    success: float = 0.95
    max_probes: int = 512
    seed: int = 0


class MultiprobeIndex:
    """A multiprobe LSH index over finite, non-zero vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, lsh_params: LshParams
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._hashing = lsh_params
        scaled = _scale_to_unit_ball(vectors)
        extra_coord = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))
        points = np.column_stack([scaled, extra_coord])
        self._scaled = scaled.astype(np.float32)

        rng = np.random.default_rng(lsh_params.seed)
        shape = (lsh_params.tables, lsh_params.hashes)
        self._width = lsh_params.slot_width * self._typical_radius()
        self._directions = rng.standard_normal((*shape, points.shape[1])) / self._width
        self._offsets = rng.random(shape)
        self._slot_keys = rng.integers(-(2**62), 2**62, shape)
        self._perturbations = _perturbations(lsh_params.hashes, lsh_params.max_probes)

        tables = enumerate(zip(self._directions, self._offsets, self._slot_keys))
        keys = np.concatenate(
            [
                np.floor(points @ directions.T + offsets).astype(np.int64) @ slot_keys
                + table
                for table, (directions, offsets, slot_keys) in tables
            ]
        )
        order = np.argsort(keys)
        self._members = order % len(points)
        self._bounds = run_offsets(run_start_mask(keys[order]))
        self._keys = keys[order[self._bounds[:-1]]]

    def search(
        self, query: np.ndarray, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k candidates' ids and exact inner products, omitting ``exclude_id``."""
        rows, similarities = self.candidates(query, exclude_id)
        if len(rows) > self._k:
            tolerance = 4 * len(query) * np.finfo(np.float32).eps
            rows = rows[
                similarities
                >= np.partition(similarities, -self._k)[-self._k] - tolerance
            ]
        # Sum sequentially so that identical vectors get identical scores regardless of position.
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((self._ids[rows], -scores))[: self._k]
        return self._ids[rows[top_k]], scores[top_k]

    def candidates(
        self, query: np.ndarray, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in all probed buckets and their similarities on the sphere.

        Falls back to a full scan if the last probe does not reach the target success probability.
        """
        unit_query = _scale_to_unit_ball(query[None])[0].astype(np.float32)
        slots, fractions = np.divmod(
            self._directions[..., :-1] @ unit_query + self._offsets, 1
        )
        base_keys = (slots.astype(np.int64) * self._slot_keys).sum(axis=1) + np.arange(
            len(slots)
        )
        gaps, key_deltas = np.hstack([fractions, 1 - fractions]), np.hstack(
            [-self._slot_keys, self._slot_keys]
        )
        gap_order = np.argsort(gaps, axis=1)
        gaps, key_deltas = (
            np.take_along_axis(arr, gap_order, axis=1) for arr in (gaps, key_deltas)
        )

        seen = self._ids == exclude_id
        rows = np.empty(0, np.int64)
        similarities = np.empty(0, np.float32)
        num_probes = 0
        while num_probes < len(self._perturbations):
            probes = self._perturbations[
                num_probes : max(_INITIAL_PROBES, num_probes * 3 // 2)
            ]
            new_rows = np.flatnonzero(
                self._in_buckets((probes @ key_deltas.T + base_keys).ravel()) & ~seen
            )
            seen[new_rows], num_probes = True, num_probes + len(probes)
            rows = np.append(rows, new_rows)
            similarities = np.append(
                similarities, self._scaled.take(new_rows, axis=0) @ unit_query
            )
            if len(rows) >= self._k:
                radius = _similarity_to_distance(
                    np.partition(similarities, -self._k)[-self._k]
                )
                if self._success(gaps, num_probes, radius) >= self._hashing.success:
                    return rows, similarities
        unseen_rows = np.flatnonzero(~seen)
        return np.append(rows, unseen_rows), np.append(
            similarities, self._scaled[unseen_rows] @ unit_query
        )

    def _in_buckets(self, keys: np.ndarray) -> np.ndarray:
        keys = np.sort(keys)
        buckets = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        buckets = buckets[self._keys[buckets] == keys]
        starts = self._bounds[buckets]
        is_member = np.zeros(len(self._ids), bool)
        is_member[
            self._members[concat_ranges(starts, self._bounds[buckets + 1] - starts)]
        ] = True
        return is_member

    def _success(self, gaps: np.ndarray, num_probes: int, radius: float) -> float:
        """Return the probability that ``num_probes`` probes per table hit a point at ``radius``."""
        scale = self._width / max(radius, 1e-6)
        p_cross, p_overshoot = (
            np.interp((gaps + x) * scale, _GRID, _NORMAL_TAIL) for x in (0, 1)
        )
        log_p_same = np.log(1 - p_cross - p_cross[:, ::-1])
        log_odds = np.log((p_cross - p_overshoot).clip(min=1e-300)) - log_p_same
        p_bucket = np.exp(
            self._perturbations[:num_probes] @ log_odds.T + log_p_same.sum(axis=1) / 2
        )
        return 1 - np.prod(1 - p_bucket.sum(axis=0))

    def _typical_radius(self) -> float:
        sample = self._vectors[:: -(-len(self._vectors) // WIDTH_SAMPLE)]
        unit_vectors = np.vstack(
            [_scale_to_unit_ball(vector[None]) for vector in sample]
        )
        similarities = np.sort(unit_vectors @ self._scaled.T, axis=1)[
            :, -min(self._k + 1, len(self._ids))
        ]
        return max(
            _MIN_RADIUS, _similarity_to_distance(np.quantile(similarities, 0.25))
        )


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor so that the largest norm is one."""
    vectors = vectors / np.abs(vectors).max()
    return vectors / np.linalg.norm(vectors, axis=1).max()


def _similarity_to_distance(similarity: float) -> float:
    return math.sqrt(max(0.0, 2 - 2 * float(similarity)))


def _perturbations(num_hashes: int, max_probes: int) -> np.ndarray:
    """Return the most likely perturbation sets as 0/1 rows over slot boundaries, nearest first.

    Sets are ordered by the expected sum of squared boundary distances, which is independent of the
    query. Each hash keeps its slot, crosses its nearer boundary, or crosses its farther one.
    """
    rank = np.arange(1, num_hashes + 1)
    near_sq_dist = rank * (rank + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    far_sq_dist = 1 - rank / (num_hashes + 1) + near_sq_dist
    moves = np.indices([3] * num_hashes, np.int8).reshape(num_hashes, -1).T
    is_crossed = np.hstack([moves == 1, (moves == 2)[:, ::-1]])
    order = np.argsort(
        is_crossed @ np.append(near_sq_dist, far_sq_dist[::-1]), kind="stable"
    )
    return is_crossed[order[:max_probes]].astype(np.int64)
