"""A k-d tree for spatial partitioning, and nearest-neighbour search within a single cell."""

from collections.abc import Iterator
from typing import Self

import numpy as np

BLOCK_ROWS = 48
PAIRS_PER_STEP = 256
POINTS_PER_STEP = 256

# Widens a search radius just enough that rounding error cannot exclude a tied neighbour.
DISTANCE_SAFETY_FACTOR = 1 + 1e-9
# Bounds the rounding error of a matrix-product distance, relative to the two squared norms.
DOT_PRODUCT_TOLERANCE = 1e-13


class SpacePartition:
    """A k-d tree whose axis-aligned splits divide all of space into leaves with few points each."""

    def __init__(self, points: np.ndarray, most: int, least: int):
        """Split until a leaf has at most ``most`` points, never leaving fewer than ``least``."""
        self.cuts: dict[int, tuple[int, float, int]] = {}
        self.size = 1
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) > most and (
                split := _find_median_split(points, indices, least)
            ):
                axis, threshold = split
                is_left = points[indices, axis] <= threshold
                self.cuts[node] = (axis, threshold, self.size)
                stack += [
                    (self.size, indices[is_left]),
                    (self.size + 1, indices[~is_left]),
                ]
                self.size += 2

    def refine(self, leaf: int, subtree: Self) -> None:
        """Subdivide a leaf using the splits of another tree."""
        offset = self.size - 1
        for node, (axis, threshold, left_child) in subtree.cuts.items():
            self.cuts[node + offset if node else leaf] = (
                axis,
                threshold,
                left_child + offset,
            )
        self.size += subtree.size - 1

    def parts(self) -> list[int]:
        """Return the ids of the leaf nodes."""
        return [node for node in range(self.size) if node not in self.cuts]

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points whose search radius may overlap it."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self.cuts:
                yield node, indices
                continue
            axis, threshold, left_child = self.cuts[node]
            offset = points[indices, axis] - threshold
            radius = radii[indices]
            children = [
                (left_child, indices[offset <= radius]),
                (left_child + 1, indices[offset > -radius]),
            ]
            stack += [child for child in children if len(child[1])]

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points it contains."""
        return self.reach(points, np.zeros(len(points)))


class CellSearch:
    """Nearest-neighbour search among one cell's members. All distances are squared."""

    def __init__(self, members: np.ndarray, k: int):
        self.members = members
        self.k = k
        self.partition = SpacePartition(
            members, most=max(BLOCK_ROWS, 2 * k + 2), least=k + 1
        )
        self.blocks = dict(self.partition.homes(members))

    def bounds(self) -> np.ndarray:
        """Return an upper bound on each member's k-th neighbour distance, from its own block."""
        bounds = np.full(len(self.members), np.inf)
        for block in self.blocks.values():
            if len(block) > self.k:
                _, upper = compute_distance_bounds(
                    self.members[block], self.members[block]
                )
                bounds[block] = np.partition(upper, self.k, axis=1)[:, self.k]
        return bounds

    def nearest(
        self, points: np.ndarray, bounds: np.ndarray, exclude_self: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten the result of :meth:`best` into point indices, member indices and distances."""
        indices, distances = self.best(points, bounds, exclude_self)
        in_range = np.isfinite(distances) & (
            distances <= bounds[:, None] * DISTANCE_SAFETY_FACTOR
        )
        return np.nonzero(in_range)[0], indices[in_range], distances[in_range]

    def best(
        self, points: np.ndarray, bounds: np.ndarray, exclude_self: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's k nearest members within its bound, and their distances.

        Missing neighbours have infinite distance. Ties are broken by the lower member index. Set
        ``exclude_self`` only when ``points`` are the members themselves, in the same order.
        """
        best_distances = np.full((len(points), self.k), np.inf)
        best_indices = np.zeros(best_distances.shape, dtype=np.int64)
        for leaf, queries in self.partition.reach(
            points, np.sqrt(bounds) * DISTANCE_SAFETY_FACTOR
        ):
            block = self.blocks[leaf]
            lower, upper = compute_distance_bounds(points[queries], self.members[block])
            eligible = (queries[:, None] != block) | (not exclude_self)
            known_bounds = np.hstack(
                [best_distances[queries], np.where(eligible, upper, np.inf)]
            )
            cutoff = np.minimum(
                bounds[queries], np.partition(known_bounds, self.k - 1)[:, self.k - 1]
            )
            is_candidate = eligible & (
                lower <= cutoff[:, None] * DISTANCE_SAFETY_FACTOR
            )
            active = queries[is_candidate.any(axis=1)]
            is_candidate = is_candidate[is_candidate.any(axis=1)]

            (rows, columns), distances = np.nonzero(is_candidate), np.full(
                is_candidate.shape, np.inf
            )
            distances[is_candidate] = compute_squared_distances(
                points, active[rows], self.members, block[columns]
            )
            indices = np.hstack(
                [best_indices[active], np.broadcast_to(block, distances.shape)]
            )
            distances = np.hstack([best_distances[active], distances])
            order = np.lexsort((indices, distances))[:, : self.k]
            best_distances[active] = np.take_along_axis(distances, order, axis=1)
            best_indices[active] = np.take_along_axis(indices, order, axis=1)
        return best_indices, best_distances


def find_nearest_candidates(
    points: np.ndarray, query_indices: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` nearest distinct points in each query's row of ``candidates``, excluding itself.

    Returns the neighbour count per query, then the flattened indices and squared distances.
    """
    candidates = np.sort(candidates)
    rows, columns = np.nonzero(
        (np.diff(candidates, prepend=-1) > 0) & (candidates != query_indices[:, None])
    )
    indices = candidates[rows, columns]
    sq_distances = compute_squared_distances(
        points, query_indices[rows], points, indices
    )
    top_k = np.lexsort((sq_distances, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return (
        np.bincount(rows[top_k], minlength=len(query_indices)),
        indices[top_k],
        sq_distances[top_k],
    )


def compute_distance_bounds(
    points: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on pairwise squared distances, allowing for rounding error."""
    points = points - members[0]
    members = members - members[0]
    sq_norm_sums = np.einsum("rf,rf->r", points, points)[:, None] + np.square(
        members
    ).sum(axis=1)
    approx = sq_norm_sums - 2 * (points @ members.T)
    return (
        approx - DOT_PRODUCT_TOLERANCE * sq_norm_sums,
        approx + DOT_PRODUCT_TOLERANCE * sq_norm_sums,
    )


def compute_squared_distances(
    points: np.ndarray,
    point_indices: np.ndarray,
    members: np.ndarray,
    member_indices: np.ndarray,
) -> np.ndarray:
    """Compute each pair's squared distance, subtracting first to stay precise with epoch values."""
    sq_distances = np.empty(len(point_indices))
    for start in range(0, len(point_indices), PAIRS_PER_STEP):
        chunk = slice(start, start + PAIRS_PER_STEP)
        diffs = points[point_indices[chunk]]
        diffs -= members[member_indices[chunk]]
        sq_distances[chunk] = np.square(diffs, out=diffs).sum(axis=1)
    return sq_distances


def _find_median_split(
    points: np.ndarray, indices: np.ndarray, least: int
) -> tuple[int, float] | None:
    """Return the widest splittable axis and a threshold between distinct values near its median."""
    low, high = np.inf, -np.inf
    for start in range(0, len(indices), POINTS_PER_STEP):
        chunk = points[indices[start : start + POINTS_PER_STEP]]
        low = np.minimum(low, chunk.min(axis=0))
        high = np.maximum(high, chunk.max(axis=0))
    widths = high - low
    for axis in np.argsort(-widths, kind="stable")[: np.count_nonzero(widths)]:
        values = np.sort(points[indices, axis])
        boundaries = np.flatnonzero(values[1:] > values[:-1]) + 1
        boundaries = boundaries[
            (boundaries >= least) & (boundaries <= len(values) - least)
        ]
        if len(boundaries):
            split_index = boundaries[np.abs(2 * boundaries - len(values)).argmin()]
            midpoint = (values[split_index - 1] + values[split_index]) / 2
            return int(axis), float(
                midpoint if midpoint < values[split_index] else values[split_index - 1]
            )
    return None
