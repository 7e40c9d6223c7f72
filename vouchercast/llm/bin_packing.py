"""Best-fit decreasing bin packing, and lower bounds that can prove a packing optimal."""

from bisect import bisect_left, insort

import numpy as np

MANY_COPIES_THRESHOLD = 8

_ROUNDING_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int, is_copy: np.ndarray | bool = False
) -> np.ndarray:
    """Return each item's bin ID, placing items longest first into the fullest bin that fits them.

    ``is_copy`` marks an item as a duplicate of the previous one; copies never share a bin.
    Items with at least ``MANY_COPIES_THRESHOLD`` copies are placed first, since too few bins
    would have capacity for them at the end.
    """
    is_copy = np.broadcast_to(is_copy, len(lengths))
    group_ids = np.cumsum(~is_copy)
    order = np.lexsort(
        (-lengths, np.bincount(group_ids)[group_ids] < MANY_COPIES_THRESHOLD)
    )
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    assignments, num_bins, excluded_bins = [], 0, []
    for length, item_is_copy in zip(
        lengths[order].tolist(), is_copy[order].tolist(), strict=True
    ):
        while excluded_bins and not item_is_copy:
            bin_id, free_space = excluded_bins.pop()
            if free_space not in bins_by_free_space:
                insort(free_spaces, free_space)
            bins_by_free_space.setdefault(free_space, []).append(bin_id)
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[index]
        assignments.append(bin_id)
        excluded_bins.append((bin_id, free_space - length))
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function resizes items so that any set that fits in one bin still does; the
    resized total is then a lower bound. Each candidate function drops items below a threshold and
    rounds up to a full bin those that leave less free space than the threshold. It then optionally
    rounds sizes to multiples of ``1 / k``.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    thresholds = np.unique(np.concatenate([[0], sizes, capacity - sizes + 1]))
    thresholds = thresholds[2 * thresholds <= capacity + 1]
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, side="right")
    num_full_bins = len(lengths) - np.append(0, np.cumsum(counts))[high]

    def compute_bound(resized: np.ndarray, bin_size: int) -> int:
        prefix_sums = np.append(0, np.cumsum(resized * counts))
        return int(
            (num_full_bins - (prefix_sums[low] - prefix_sums[high]) // bin_size).max()
        )

    bounds = [compute_bound(sizes, capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotients, remainders = np.divmod(sizes * (k + 1), capacity)
        bounds.append(
            compute_bound(
                np.where(remainders == 0, sizes * k, quotients * capacity), capacity * k
            )
        )
    return max(bounds)
