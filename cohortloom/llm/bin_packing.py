"""Bin packing within a single partition, and a lower bound on the number of bins needed."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

ROUNDING_STEPS = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items longest first in the bin where they leave the least free capacity."""
    bin_ids = np.empty(len(lengths), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        index = bisect_left(free_capacities, length)
        if index == len(free_capacities):
            free_capacity = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
        bin_ids[item] = bin_id
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function maps lengths so that items that fit in a bin still fit, making the mapped total a bound.
    This uses two families from Fekete and Schepers (2001). The first drops items below a cutoff and counts an item as a
    full bin if it leaves less free capacity than the cutoff. The second rounds down to multiples of ``1 / k``.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    cum_sizes, cum_counts = (
        np.concatenate([[0], np.cumsum(values)]) for values in (sizes * counts, counts)
    )
    cutoffs = np.arange((capacity + 1) // 2 + 1)
    small_end = np.searchsorted(sizes, cutoffs)
    large_start = np.searchsorted(sizes, capacity - cutoffs, side="right")
    totals = [
        (
            (
                cum_sizes[large_start]
                - cum_sizes[small_end]
                + (cum_counts[-1] - cum_counts[large_start]) * capacity
            ).max(),
            capacity,
        )
    ]
    for k in range(1, ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        totals.append(
            (
                np.where(remainder == 0, sizes * k, quotient * capacity) @ counts,
                capacity * k,
            )
        )
    return int(max(-(-total // scaled_capacity) for total, scaled_capacity in totals))
