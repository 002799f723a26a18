"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Items of equal length are interchangeable, so a plan is a list of patterns, each with a bin count. The size of the plan
and the cost of computing it depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern shared by ``bins`` identical bins. ``runs`` lists its (length, item count) pairs."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def _find_dominant_lengths(
    counts: np.ndarray, free_space: int
) -> tuple[int, ...] | None:
    """Find up to two lengths that dominate all other ways to fill ``free_space`` from ``counts``; None if unprovable.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one item of A. Swapping them
    never makes a packing worse, so some optimal packing contains the dominant set (Martello, Toth 1990).
    """
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return ()
    longest = int(lengths[-1])
    shortest = np.repeat(lengths[:3], counts[lengths[:3]].clip(max=3))[:3]
    max_items = np.count_nonzero(np.cumsum(shortest) <= free_space)
    if longest == free_space or max_items == 1:
        return (longest,)
    if max_items > 2:
        return None
    # At most two items fit, so it is enough to pair each item with the longest preceding item that fits alongside it.
    items = np.repeat(lengths, counts[lengths].clip(max=2))
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    longer = items[pair_indices >= 0]
    shorter = items[pair_indices[pair_indices >= 0]]
    exceeds_longest = longer + shorter > longest
    if not exceeds_longest.any():
        return (longest,)
    if pair_indices[-1] >= 0 and shorter[exceeds_longest].max() <= shorter[-1]:
        return longest, int(shorter[-1])
    return None


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Return patterns that belong to some optimal packing, and the counts of the remaining items.

    ``counts`` is indexed by length, up to the capacity. A dominant set stays dominant when other items are removed, so
    it is applied until its items run out. This may make other sets dominant, so passes repeat until convergence.
    """
    counts = counts.copy()
    fixed = []
    prev_n_fixed = -1
    while len(fixed) > prev_n_fixed:
        prev_n_fixed = len(fixed)
        for length in map(int, np.flatnonzero(counts)[::-1]):
            while counts[length]:
                counts[length] -= 1
                dominant_lengths = _find_dominant_lengths(
                    counts, len(counts) - 1 - length
                )
                counts[length] += 1
                if dominant_lengths is None:
                    break
                lengths, n_per_bin = np.unique(
                    [length, *dominant_lengths], return_counts=True
                )
                n_bins = int((counts[lengths] // n_per_bin).min())
                counts[lengths] -= n_bins * n_per_bin
                fixed.append(
                    Pattern(
                        tuple(
                            zip(
                                lengths[::-1].tolist(),
                                n_per_bin[::-1].tolist(),
                                strict=True,
                            )
                        ),
                        n_bins,
                    )
                )
    return fixed, counts


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are filled as a group."""
    # Bin groups sorted by free space; the last entry is the pool of empty bins.
    groups = [(len(counts) - 1, Pattern((), int(counts.sum())))]
    for length in map(int, np.flatnonzero(counts)[::-1]):
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, pattern = groups.pop(
                bisect_left(groups, length, key=lambda group: group[0])
            )
            n_per_bin = min(free_space // length, n_remaining)
            n_bins = min(pattern.bins, n_remaining // n_per_bin)
            n_remaining -= n_bins * n_per_bin
            insort(
                groups,
                (
                    free_space - n_per_bin * length,
                    Pattern((*pattern.runs, (length, n_per_bin)), n_bins),
                ),
            )
            if n_bins < pattern.bins:
                insort(
                    groups, (free_space, Pattern(pattern.runs, pattern.bins - n_bins))
                )
    return [pattern for _, pattern in groups if pattern.runs]


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], list[Pattern]]:
    """Return the dominance-reduction patterns and the best-fit patterns for lengths from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed, remaining_counts = reduce_by_dominance(counts)
    return fixed, best_fit_decreasing(remaining_counts)
