"""Bin packing for one bounded partition within a task, with a lower bound to assess the result."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from timbrel.llm.ragged import lengths_to_offsets

_STAIRCASES = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first, each into the fullest bin that has room for it.

    Returns each item's zero-based bin index and its offset within that bin.
    """
    bins = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    n_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms lengths so that items that fit in one bin still fit, so the
    transformed total bounds the bin count. This tries the identity and the staircase functions of
    Fekete and Schepers (2001). Each is applied after dropping items shorter than a threshold and
    rounding up to a full bin any item that leaves less free space than that threshold.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    low = sizes.searchsorted(thresholds)
    high = sizes.searchsorted(capacity - thresholds, "right")
    n_large_items = len(lengths) - lengths_to_offsets(counts)[high]

    def compute_bound(weights: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(weights * counts)
        return int(
            np.max(
                n_large_items
                - (prefix_sums[low] - prefix_sums[high]) // scaled_capacity
            )
        )

    best_bound = compute_bound(sizes, capacity)
    for steps in range(1, _STAIRCASES + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        weights = np.where(remainder == 0, sizes * steps, quotient * capacity)
        best_bound = max(best_bound, compute_bound(weights, capacity * steps))
    return best_bound
