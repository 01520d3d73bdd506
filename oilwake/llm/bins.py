"""Bin packing within a single task: best-fit decreasing and a lower bound on the bin count."""

import bisect
from collections import defaultdict

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the fullest bin that fits. Return bin IDs and offsets."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if (idx := bisect.bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[idx]
        else:
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if remaining := free_size - length:
            if not bins_by_free_size[remaining]:
                bisect.insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function transforms the lengths so that any items that fit in a bin still fit,
    which makes the transformed total a valid bound too. This returns the tightest bound over the
    staircase functions of Fekete and Schepers (2001), each composed with every threshold that
    rounds the shortest items down to zero and the longest up to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def apply_staircase(num_steps: int) -> np.ndarray:
        quotient, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        return np.where(remainder == 0, num_steps * sizes, quotient * capacity)

    def compute_bound(transformed_sizes: np.ndarray) -> int:
        prefix_sums = np.cumsum(transformed_sizes * counts)
        mid_range_totals = (
            prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        )
        return int(
            np.max(full_bins - (-mid_range_totals // transformed_sizes[capacity]))
        )

    return max(
        map(
            compute_bound,
            [sizes, *map(apply_staircase, range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1))],
        )
    )
