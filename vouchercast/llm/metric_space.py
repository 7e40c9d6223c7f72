"""Voronoi partitioning with boundary windows and exact set matching under the Jaccard distance.

The partitioning follows Quickjoin (Jacox and Samet, 2008) and MRSimJoin (Silva and Reed, 2012).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from vouchercast.llm.arrays import (
    KeyGroups,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)
from vouchercast.llm.words import combine_hashes

NUM_PIVOTS = 8
# Widens boundary windows so that floating-point error in distances can never narrow them.
DISTANCE_TOLERANCE = 1e-9
# A split is accepted if its cells contain at most this fraction of the region's pairs.
MAX_SPLIT_PAIR_RATIO = 0.8

# Cells and their windows extend this far from their pivot, just below the distance of unrelated sets.
_UNRELATED_DISTANCE = 0.9
_MAX_BRUTE_FORCE_SETS = 16
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SetCollection:
    """Distinct sets. Elements unique to one set are not stored but are included in ``sizes``."""

    elements: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def read(cls, shingles: pa.Array, sizes: pa.Array) -> Self:
        """Create a view over a binary column of hashes sorted in ascending order."""
        return cls(*from_binary_array(shingles, np.uint64), np.asarray(sizes))

    def __len__(self) -> int:
        return len(self.counts)

    def take(self, rows: np.ndarray) -> Self:
        """Select the sets at the given row indices."""
        indices = concat_ranges(
            lengths_to_offsets(self.counts)[rows], self.counts[rows]
        )
        return type(self)(self.elements[indices], self.counts[rows], self.sizes[rows])

    def distances(self, pivot: Self, is_pivot: np.ndarray) -> np.ndarray:
        """Return each set's Jaccard distance to ``pivot``; ``is_pivot`` marks the pivot's own row."""
        candidates = pivot.elements.take(
            np.searchsorted(pivot.elements, self.elements), mode="clip"
        )
        overlap = row_sums(candidates == self.elements, self.counts)
        return np.where(
            is_pivot, 0.0, 1 - overlap / (self.sizes + pivot.sizes - overlap)
        )

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. The diagonal is undefined."""
        row_indices = lengths_to_row_indices(self.counts)
        by_element = KeyGroups(self.elements)
        # Collapse elements that occur in exactly the same sets into one weighted column.
        signatures = by_element.reduce(
            np.add, combine_hashes(row_indices.astype(np.uint64), np.uint64(1))
        )
        is_shared = by_element.sizes > 1
        by_signature = KeyGroups(signatures[is_shared])
        weights = by_signature.sizes.astype(
            np.float32 if self.sizes.max() < 1 << 24 else np.float64
        )
        col_indices = np.full(len(signatures), -1)
        col_indices[is_shared] = by_signature.spread(np.arange(len(weights)))
        col_indices = by_element.spread(col_indices)

        overlaps = np.zeros((len(self), len(self)), weights.dtype)
        block_width = _MAX_MATRIX_CELLS // len(self)
        for start in range(0, len(weights), block_width):
            block_weights = weights[start : start + block_width]
            in_block = (col_indices >= start) & (col_indices < start + block_width)
            incidence = np.zeros((len(self), len(block_weights)), weights.dtype)
            incidence[row_indices[in_block], col_indices[in_block] - start] = 1
            overlaps += (incidence * block_weights) @ incidence.T
        return overlaps


def assign_voronoi_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a cell membership mask from row-to-pivot distances. The last column is the outer cell.

    Each row is assigned to its nearest pivot. By the triangle inequality, it can only match rows in
    another cell if that cell's pivot is at most ``2 * radius`` further away. Such boundary rows are
    replicated in one direction only, into the lower-indexed cell. Rows far from all pivots go to the
    outer cell, whose window is one radius wide. Any two rows within ``radius`` of each other
    therefore share at least one cell.
    """
    nearest_pivot = distances.argmin(axis=1)
    min_distance = distances.min(axis=1)
    cell_radius = max(_UNRELATED_DISTANCE - radius, radius)
    in_window = (
        distances
        <= (
            np.minimum(min_distance + radius, cell_radius) + radius + DISTANCE_TOLERANCE
        )[:, None]
    )
    in_cell = in_window & (np.arange(distances.shape[1]) <= nearest_pivot[:, None])
    return np.column_stack(
        [
            in_cell & (min_distance <= cell_radius)[:, None],
            min_distance > cell_radius - radius - DISTANCE_TOLERANCE,
        ]
    )


def build_adjacency_matrix(sets: SetCollection, threshold_percent: int) -> np.ndarray:
    """Flag pairs with Jaccard similarity of at least ``threshold_percent``, partitioning recursively."""
    cells = (
        _split(sets, 1 - threshold_percent / 100)
        if len(sets) > _MAX_BRUTE_FORCE_SETS
        else None
    )
    if cells is None:
        # Test 100 * overlap >= threshold_percent * (size_a + size_b - overlap) in exact arithmetic.
        lhs = sets.intersections().astype(np.int64)
        lhs *= 100 + threshold_percent
        lhs -= threshold_percent * sets.sizes[:, None]
        adjacency = lhs >= threshold_percent * sets.sizes
        np.fill_diagonal(adjacency, False)
        return adjacency
    adjacency = np.zeros((len(sets), len(sets)), bool)
    for rows in cells:
        adjacency[np.ix_(rows, rows)] = build_adjacency_matrix(
            sets.take(rows), threshold_percent
        )
    return adjacency


def _split(sets: SetCollection, radius: float) -> list[np.ndarray] | None:
    """Return the row indices of each Voronoi cell, or None if splitting prunes too few pairs."""
    rows, pivot_distances = np.arange(len(sets)), []
    for row in np.linspace(0, len(sets) - 1, NUM_PIVOTS, dtype=int):
        if all(distances[row] > 2 * radius for distances in pivot_distances):
            pivot_distances.append(
                sets.distances(sets.take(rows[row : row + 1]), rows == row)
            )
    membership = assign_voronoi_cells(np.column_stack(pivot_distances), radius)
    cells = [np.flatnonzero(cell) for cell in membership.T if cell.sum() > 1]
    n_pairs = sum(len(cell) ** 2 for cell in cells)
    return cells if n_pairs <= MAX_SPLIT_PAIR_RATIO * len(sets) ** 2 else None


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
