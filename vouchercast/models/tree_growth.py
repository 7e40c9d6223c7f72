"""NumPy routines for training many decision trees level by level on binned features.

The algorithm follows MLlib: Poisson bootstrap weights, a random feature subset per node, and the
split with the largest impurity decrease. Every random draw is a hash of the relevant node or row,
so a tree is identical regardless of where its nodes are split.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np

from vouchercast.layout import SEED
from vouchercast.models.candidates import MAX_BINS, MAX_TREE_DEPTH, Candidate

# Lookup table of Poisson(1) samples, indexed by 16 random bits.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
# A packed count stores the label 0 weight in this many low bits and the label 1 weight above them.
_LABEL_COUNT_BITS = 26
# Candidate features are evaluated in batches whose histograms have at most this many cells.
CELLS_PER_STEP = 65_536


@dataclass(frozen=True)
class ForestSpec:
    """A forest trained once on the ``rows`` outside a fold and evaluated at each of ``depths``."""

    target: str
    fold: int
    rows: int
    width: int
    trees: int
    bootstrap: bool
    max_features: int
    criterion: str
    depths: tuple[int, ...]

    @classmethod
    def of(
        cls,
        target: str,
        fold: int,
        num_rows: int,
        num_features: int,
        candidates: list[Candidate],
    ) -> Self:
        """Build a shared spec for candidates that differ only in maximum depth."""
        template = candidates[0]
        depths = tuple(
            sorted(
                {min(candidate.max_depth, MAX_TREE_DEPTH) for candidate in candidates}
            )
        )
        return cls(
            target,
            fold,
            num_rows,
            num_features,
            trees=template.trees or 1,
            bootstrap=template.family == "rf",
            max_features=template.max_features or num_features,
            criterion=template.criterion,
            depths=depths,
        )

    def weights(self, tree_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return the sample weight of each row in each tree."""
        if not self.bootstrap:
            return np.ones((len(tree_ids), len(row_ids)), np.uint8)
        return draw_bootstrap_weights(tree_ids, row_ids)


class TreeNodes(NamedTuple):
    """Tree nodes in columnar form.

    ``shares`` holds, per depth limit, the label 1 probability for rows that end at the node.
    """

    tree: np.ndarray
    seed: np.ndarray
    depth: np.ndarray
    weight: np.ndarray
    final: np.ndarray
    shares: np.ndarray

    @classmethod
    def roots(cls, spec: ForestSpec) -> Self:
        """Create the root node of each tree in the forest."""
        tree_ids = np.arange(spec.trees)
        depth = np.zeros_like(tree_ids)
        is_leaf = np.zeros_like(tree_ids, dtype=bool)
        weight = np.full_like(tree_ids, spec.rows)
        probabilities = np.zeros((len(tree_ids), len(spec.depths)))
        return cls(
            tree_ids, _root_seeds(tree_ids), depth, weight, is_leaf, probabilities
        )

    def take(self, indices: np.ndarray | slice) -> Self:
        """Select nodes by index array or slice."""
        if isinstance(indices, slice):
            return type(self)(*(column[indices] for column in self))
        return type(self)(*(column.take(indices, axis=0) for column in self))


class NodeSplits(NamedTuple):
    """One split per node: a row goes right if its bin for ``feature`` exceeds ``cut``.

    ``counts`` holds the weight by side and label. A node without a split sends all rows left.
    """

    feature: np.ndarray
    cut: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True, eq=False)
class SparseHistograms:
    """Nonzero histogram cells, whose number is bounded by the partition's row count."""

    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> Self:
        """Keep the nonzero cells, storing their counts in the smallest integer dtype that fits."""
        cells = np.flatnonzero(dense)
        count_dtype = np.min_scalar_type(int(dense.max(initial=0)))
        return cls(cells.astype(np.int32), dense.ravel()[cells].astype(count_dtype))

    def __add__(self, other: Self) -> Self:
        cells = np.append(self.cells, other.cells)
        counts = np.append(self.counts, other.counts)
        return self.of(np.bincount(cells, counts))

    def dense(self, split_features: np.ndarray) -> np.ndarray:
        """Return the dense histograms for the given candidate features."""
        flat_counts = np.bincount(
            self.cells, self.counts, split_features.size * MAX_BINS * 2
        )
        return flat_counts.reshape(len(split_features), -1, 2)


class TreeBuilder:
    """Builds trees level by level.

    Leaves and nodes weighing at most ``park_weight`` are *parked*: this builder stops splitting
    them. A *slot* identifies a row's node: ``i >= 0`` is the i-th open node of a level, and ``~i``
    is the i-th parked node.
    """

    def __init__(self, spec: ForestSpec, roots: TreeNodes, park_weight: float):
        self.planting = spec
        self._park_weight = park_weight
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._parked: list[TreeNodes] = []
        self.root_slots = self._admit(roots)

    @property
    def node_count(self) -> int:
        """The total number of nodes created so far."""
        return len(self.root_slots) + sum(len(slots) for _, _, slots in self.levels)

    def parked(self) -> TreeNodes:
        """Return all nodes parked so far."""
        return TreeNodes(*map(np.concatenate, zip(*self._parked)))

    def advance(
        self, splits: NodeSplits, expand_mask: np.ndarray | None = None
    ) -> None:
        """Replace the open nodes with their children. Any outside ``expand_mask`` become leaves."""
        parents = TreeNodes(*(column.repeat(2, axis=0) for column in self.open))
        negatives, positives = splits.counts.reshape(-1, 2).T
        is_split = np.repeat(splits.cut < MAX_BINS, 2)
        depth = parents.depth + is_split
        weight = negatives + positives
        positive_rate = positives / np.maximum(weight, 1)
        for probabilities, max_depth in zip(parents.shares.T, self.planting.depths):
            np.copyto(probabilities, positive_rate, where=depth <= max_depth)
        is_leaf = (
            ~is_split
            | (negatives * positives == 0)
            | (depth >= max(self.planting.depths))
        )
        if expand_mask is not None:
            is_leaf |= ~expand_mask
        seed = ~parents.seed
        seed[1::2] += np.uint64(1)
        slots = self._admit(
            TreeNodes(
                parents.tree, _splitmix64(seed), depth, weight, is_leaf, parents.shares
            )
        )
        self.levels.append((splits.feature, splits.cut, slots))

    def descend(
        self, level: int, node_ids: np.ndarray, bins: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Route ``rows`` of ``bins`` from a level's open nodes to the slots of their children."""
        feature, threshold, slots = self.levels[level]
        return pick(slots, route_to_children(feature, threshold, node_ids, bins, rows))

    def _admit(self, nodes: TreeNodes) -> np.ndarray:
        is_open = ~nodes.final & (nodes.weight > self._park_weight)
        parked_offset = sum(len(parked.tree) for parked in self._parked)
        self.open = nodes.take(np.flatnonzero(is_open))
        self._parked.append(nodes.take(np.flatnonzero(~is_open)))
        return np.where(
            is_open, np.cumsum(is_open) - 1, -parked_offset - np.cumsum(~is_open)
        )


def pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Gather values at flat indices known to be valid. Bounds checking would double the cost."""
    return values.take(positions, mode="wrap")


def route_to_children(
    feature: np.ndarray,
    threshold: np.ndarray,
    node_ids: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return each row's child index: from node ``i``, ``2i`` for left and ``2i + 1`` for right."""
    indices = pick(feature, node_ids)
    indices += rows * bins.shape[1]
    goes_right = pick(bins, indices) > pick(threshold, node_ids)
    return np.add(np.add(node_ids, node_ids, out=indices), goes_right, out=indices)


def draw_bootstrap_weights(tree_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Draw Poisson(1) sample weights with shape (trees, rows)."""
    hashes = _splitmix64(
        _root_seeds(tree_ids)[:, None] + _splitmix64(row_ids.astype(np.uint64))
    )
    return pick(_POISSON_LOOKUP, (hashes >> np.uint64(48)).view(np.int64))


def sample_split_features(spec: ForestSpec, nodes: TreeNodes) -> np.ndarray:
    """Sample the candidate split features of each node, with shape (candidates, nodes)."""
    sort_keys = _splitmix64(
        nodes.seed[:, None] + np.arange(spec.width, dtype=np.uint64)
    )
    return np.ascontiguousarray(np.argsort(sort_keys, axis=1).T[: spec.max_features])


def iter_histograms(
    split_features: np.ndarray,
    node_ids: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield one histogram per candidate feature, summing row weights by node, bin and label."""
    base_cells = node_ids * (2 * MAX_BINS) + labels
    row_offsets = rows * bins.shape[1]
    weights = weights.astype(float)
    for feature in split_features:
        cells = base_cells + 2 * pick(bins, row_offsets + pick(feature, node_ids))
        yield np.bincount(cells, weights, len(feature) * MAX_BINS * 2).reshape(-1, 2)


def find_best_splits(
    spec: ForestSpec, split_features: np.ndarray, histograms: Iterable[np.ndarray]
) -> NodeSplits:
    """Find each node's best split from its histograms, evaluating only non-empty bins."""
    node_count = split_features.shape[1]
    histograms = iter(histograms)
    first_histogram = next(histograms)
    negatives, positives = (
        by_bin.reshape(-1, MAX_BINS).sum(axis=1) for by_bin in first_histogram.T
    )
    min_impurity = _weighted_impurity(spec.criterion, negatives, positives) - 1e-9 * (
        negatives + positives
    )
    feature = np.zeros(node_count, np.intp)
    threshold = np.full(node_count, MAX_BINS, np.uint8)
    left = np.stack([negatives, positives], axis=1)
    for candidate, histogram in zip(
        split_features, chain([first_histogram], histograms)
    ):
        nonempty = np.flatnonzero(histogram[:, 0] + histogram[:, 1] > 0)
        node_ids = nonempty // MAX_BINS
        left_negatives = (
            np.cumsum(histogram[:, 0][nonempty])
            - (np.cumsum(negatives) - negatives)[node_ids]
        )
        left_positives = (
            np.cumsum(histogram[:, 1][nonempty])
            - (np.cumsum(positives) - positives)[node_ids]
        )
        right_negatives = negatives[node_ids] - left_negatives
        right_positives = positives[node_ids] - left_positives
        impurity = _weighted_impurity(spec.criterion, left_negatives, left_positives)
        impurity += _weighted_impurity(spec.criterion, right_negatives, right_positives)
        best = _update_min_impurity(min_impurity, node_ids, impurity)
        improved = node_ids[best]
        feature[improved], threshold[improved] = (
            candidate[improved],
            nonempty[best] % MAX_BINS,
        )
        left[improved, 0], left[improved, 1] = (
            left_negatives[best],
            left_positives[best],
        )
    right = np.stack([negatives, positives], axis=1) - left
    return NodeSplits(feature, threshold, np.stack([left, right], axis=1))


def pack_label_counts(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bit-pack each row's weight by label, so that a single sum accumulates both labels."""
    return (
        weights.astype(np.int64) << _LABEL_COUNT_BITS * labels.astype(np.int64)
    ).astype(float)


def find_small_node_splits(
    spec: ForestSpec,
    split_features: np.ndarray,
    node_ids: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    packed_counts: np.ndarray,
) -> NodeSplits:
    """Find the same splits as :func:`find_best_splits` for nodes whose ``rows`` are all local.

    These nodes have small total weights, so both labels fit in one packed histogram and logarithms
    can come from a lookup table.
    """
    base_cells = node_ids * MAX_BINS
    row_offsets = rows * bins.shape[1]

    def build_histogram(candidate: np.ndarray) -> np.ndarray:
        indices = pick(candidate, node_ids)
        indices += row_offsets
        np.add(base_cells, pick(bins, indices), out=indices)
        return np.bincount(indices, packed_counts, len(candidate) * MAX_BINS).reshape(
            -1, MAX_BINS
        )

    batch_size = max(1, CELLS_PER_STEP // (split_features.shape[1] * MAX_BINS))
    feature_batches = np.split(
        split_features, range(batch_size, len(split_features), batch_size)
    )
    batches = (
        (batch.T, np.hstack(list(map(build_histogram, batch))).ravel())
        for batch in feature_batches
    )
    return _find_splits_from_packed_counts(
        spec, np.bincount(node_ids, packed_counts, split_features.shape[1]), batches
    )


class PackedHistograms(NamedTuple):
    """Packed counts of small nodes by node, feature and bin, including unsampled features.

    This enables histogram subtraction: only the smaller child is counted, and its sibling is the
    parent minus that child. ``places`` holds the index of each open node in ``sums``.
    """

    sums: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        node_count: int,
        node_ids: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        packed_counts: np.ndarray,
    ) -> Self:
        """Build per-node histograms from the given ``rows`` of ``bins``."""
        sums = np.empty((node_count, bins.shape[1], MAX_BINS))
        return cls(
            _fill_histograms(sums, node_ids, bins, rows, packed_counts),
            np.arange(node_count),
        )

    def splits(self, spec: ForestSpec, split_features: np.ndarray) -> NodeSplits:
        """Find the same splits as :func:`find_small_node_splits`."""
        indices = self.places[:, None] * self.sums.shape[1] + split_features.T
        histograms = self.sums.reshape(-1, MAX_BINS).take(indices, axis=0)
        return _find_splits_from_packed_counts(
            spec, histograms[:, 0].sum(axis=1), [(split_features.T, histograms.ravel())]
        )

    def of_children(
        self,
        slots: np.ndarray,
        splits: NodeSplits,
        child_ids: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        packed_counts: np.ndarray,
    ) -> Self:
        """Build histograms for the children with open ``slots``, given each row's child index."""
        left, right = splits.counts.sum(axis=2).T
        is_smaller = np.stack([left <= right, left > right], axis=1).ravel()
        selected = np.flatnonzero(pick(is_smaller, child_ids))
        node_ids = pick(child_ids, selected) >> 1
        rows = pick(rows, selected)
        packed_counts = pick(packed_counts, selected)
        larger, smaller = child_sums = np.empty((2, len(left), *self.sums.shape[1:]))
        self.sums.take(self.places, axis=0, out=larger, mode="clip")
        larger -= _fill_histograms(smaller, node_ids, bins, rows, packed_counts)
        open_children = np.flatnonzero(slots >= 0)
        indices = open_children // 2 + len(left) * is_smaller[open_children]
        return type(self)(child_sums.reshape(-1, *self.sums.shape[1:]), indices)


def _fill_histograms(
    sums: np.ndarray,
    node_ids: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    packed_counts: np.ndarray,
) -> np.ndarray:
    """Fill ``sums``, of shape (nodes, features, bins), with the packed counts of ``rows``."""
    base_cells = node_ids * MAX_BINS
    row_offsets = rows * bins.shape[1]
    for feature, histogram in enumerate(sums.swapaxes(0, 1)):
        cells = base_cells + pick(bins.ravel()[feature:], row_offsets)
        histogram[:] = np.bincount(cells, packed_counts, histogram.size).reshape(
            histogram.shape
        )
    return sums


def _find_splits_from_packed_counts(
    spec: ForestSpec,
    totals: np.ndarray,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> NodeSplits:
    """Find each node's best split across ``batches`` of candidate features.

    Each batch pairs feature indices of shape (nodes, candidates) with packed counts flattened from
    shape (nodes, candidates, bins).
    """
    totals = totals.astype(np.int64)
    weights = np.add(*_unpack_label_counts(totals))
    weight_range = np.arange(weights.max() + 1.0).clip(min=1)
    x_log_x = partial(pick, weight_range * np.log(weight_range))

    def compute_impurity(packed_counts: np.ndarray) -> np.ndarray:
        negatives, positives = _unpack_label_counts(packed_counts)
        if spec.criterion == "gini":
            return _weighted_impurity("gini", negatives, positives)
        return x_log_x(negatives + positives) - x_log_x(negatives) - x_log_x(positives)

    min_impurity = compute_impurity(totals) - 1e-9 * weights
    left = totals.copy()
    feature = np.zeros(len(totals), np.intp)
    threshold = np.full(len(totals), MAX_BINS, np.uint8)
    for candidates, histogram in batches:
        nonempty = np.flatnonzero(histogram > 0)
        candidate_totals = totals.repeat(candidates.shape[1])
        bin_cumsum = np.cumsum(pick(histogram, nonempty).astype(np.int64))
        total_cumsum = np.cumsum(candidate_totals)
        right_counts = pick(total_cumsum, nonempty // MAX_BINS) - bin_cumsum
        # Skip each feature's last non-empty bin, which cannot split the node. In small nodes,
        # these make up a third of the non-empty bins.
        valid = np.flatnonzero(right_counts > 0)
        nonempty = pick(nonempty, valid)
        right_counts = pick(right_counts, valid)
        node_ids = nonempty // (MAX_BINS * candidates.shape[1])
        left_counts = pick(totals, node_ids) - right_counts
        impurity = compute_impurity(left_counts) + compute_impurity(right_counts)
        best = _update_min_impurity(min_impurity, node_ids, impurity)
        improved, cells = node_ids[best], nonempty[best]
        feature[improved], threshold[improved] = (
            pick(candidates, cells // MAX_BINS),
            cells % MAX_BINS,
        )
        left[improved] = left_counts[best]
    child_counts = np.stack([left, totals - left], axis=1)
    return NodeSplits(
        feature,
        threshold,
        np.stack(_unpack_label_counts(child_counts), axis=2, dtype=float),
    )


def _unpack_label_counts(packed_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        packed_counts & (1 << _LABEL_COUNT_BITS) - 1,
        packed_counts >> _LABEL_COUNT_BITS,
    )


def _update_min_impurity(
    min_impurity: np.ndarray, node_ids: np.ndarray, impurity: np.ndarray
) -> np.ndarray:
    """Update ``min_impurity`` in place and return each improved node's first best split index."""
    improved = np.flatnonzero(impurity < pick(min_impurity, node_ids))
    node_ids = pick(node_ids, improved)
    impurity = pick(impurity, improved)
    np.minimum.at(min_impurity, node_ids, impurity)
    best = np.flatnonzero(impurity == pick(min_impurity, node_ids))
    node_ids = pick(node_ids, best)
    is_first = np.ones(len(best), bool)
    is_first[1:] = node_ids[1:] > node_ids[:-1]
    return pick(improved, best[is_first])


def _weighted_impurity(
    criterion: str, negatives: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Return the impurity of each set of rows, multiplied by its total weight."""
    weight = np.maximum(negatives + positives, 1)
    if criterion == "gini":
        return 2 * negatives * positives / weight
    negatives = np.maximum(negatives, 1)
    positives = np.maximum(positives, 1)
    return (
        weight * np.log(weight)
        - negatives * np.log(negatives)
        - positives * np.log(positives)
    )


def _root_seeds(tree_ids: np.ndarray) -> np.ndarray:
    return _splitmix64(tree_ids.astype(np.uint64) + np.uint64(SEED << 32))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values with SplitMix64 (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
