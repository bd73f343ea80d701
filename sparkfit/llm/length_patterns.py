"""Plan sequence packing from a length histogram by non-negative least squares (Krell et al., 2021).

A pattern is up to three lengths that fill a sequence exactly. Each pattern's repeat count is fitted
to the histogram and rounded. The residual histogram is refitted, and the final remainder is packed
with best-fit decreasing. The plan's size depends on the sequence capacity, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

NUM_FIT_ROUNDS = 4
ITERATIONS = 150

PackingPlan = Counter[tuple[int, ...]]


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all non-increasing length triples that sum to the capacity, one per column.

    Each length is either present in the histogram or 0.
    """
    capacity = len(histogram) - 1
    is_available = histogram > 0
    is_available[0] = True
    lengths = np.flatnonzero(is_available)[::-1].astype(np.int32)
    longest = lengths[:, None]
    middle = lengths[None, :]
    remainder = capacity - longest - middle
    rows, cols = np.nonzero(
        (middle <= longest) & (remainder <= middle) & (remainder >= 0)
    )
    patterns = np.stack([lengths[rows], lengths[cols], remainder[rows, cols]]).astype(
        np.intp
    )
    return np.ascontiguousarray(patterns[:, is_available[patterns[2]]])


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that best approximate the length histogram.

    Squared errors are weighted by inverse count so that rare lengths are not heavily
    over-allocated. Multiplicative updates keep the counts non-negative and never increase the error.
    """
    inverse_counts = np.append(0, 1 / np.maximum(histogram[1:], 1))
    pattern_sizes = np.count_nonzero(patterns, axis=0)
    repeats = np.ones(patterns.shape[1])
    for _ in range(ITERATIONS):
        usage = (
            sum(np.bincount(row, repeats, len(histogram)) for row in patterns)
            * inverse_counts
        )
        repeats *= pattern_sizes / sum(usage.take(row) for row in patterns)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, batching equal-length chunks and identical sequences."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(pattern: tuple[int, ...], free_space: int, count: int) -> None:
        if count:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, count))

    add_bins((), capacity, int(histogram.sum()))
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            pattern, count = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_spaces.remove(free_space)
            per_bin = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_bin)
            add_bins(
                pattern + (length,) * per_bin, free_space - per_bin * length, num_filled
            )
            add_bins(pattern, free_space, count - num_filled)
            remaining -= num_filled * per_bin
    plan: PackingPlan = Counter()
    for pattern, count in (
        entry for bins in bins_by_free_space.values() for entry in bins if entry[0]
    ):
        plan[pattern] += count
    return plan


def plan_patterns(histogram: np.ndarray) -> PackingPlan:
    """Return patterns and repeat counts that pack exactly ``histogram[n]`` chunks of each length n.

    The histogram's last index is the capacity, and its first entry must be 0.
    """
    plan: PackingPlan = Counter()
    residual = histogram.tolist()
    for _ in range(NUM_FIT_ROUNDS):
        patterns = enumerate_full_patterns(np.array(residual))
        # Round the cumulative sum so the fractional counts of many rare patterns are not lost.
        cumulative = np.floor(
            np.cumsum(fit_repeat_counts(patterns, np.array(residual))) + 0.5
        )
        repeats = np.diff(cumulative, prepend=0).astype(np.int64)
        for lengths, target in zip(
            patterns.T[repeats > 0].tolist(), repeats[repeats > 0].tolist()
        ):
            pattern = tuple(length for length in lengths if length)
            count = min(
                target,
                *(residual[length] // pattern.count(length) for length in pattern),
            )
            plan[pattern] += count
            for length in pattern:
                residual[length] -= count
    return plan + best_fit_decreasing(np.array(residual))
