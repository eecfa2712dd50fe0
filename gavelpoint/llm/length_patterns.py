"""Plan sequence packing from a histogram of item lengths.

Implements the non-negative least squares packing of Krell et al., "Efficient sequence packing
without cross-contamination" (2021). Runtime and output size depend on the sequence capacity,
not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

NUM_SWEEPS = 12
# Maximum number of equal-length items that a pattern combines with one item of another length.
MAX_EQUAL_PIECES = 8


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per length pattern, packing every item exactly once.

    ``histogram[n]`` is the number of items of length ``n``. The last index is the capacity.
    """
    remaining, plan = histogram.tolist(), Counter()
    for pattern, repeats in sorted(
        fit_repeat_counts(histogram).items(), key=lambda item: -item[1]
    ):
        count = min(
            round(repeats), *(remaining[n] // pattern.count(n) for n in pattern)
        )
        for length in pattern:
            remaining[length] -= count
        plan[pattern] = count
    return plan + best_fit_decreasing(remaining)


def fit_repeat_counts(
    histogram: np.ndarray, num_sweeps: int = NUM_SWEEPS
) -> dict[Pattern, float]:
    """Fit non-negative pattern repeat counts that approximately reproduce ``histogram``.

    A pattern fills a sequence exactly, either with up to three arbitrary lengths or with one item
    plus several equal-length items, which accommodates very common lengths. The squared error is
    measured in tokens and normalized by each length's count, so long and rare items, which are the
    hardest to pack, get the most weight. It is minimized by coordinate descent. Each sweep adds the
    steepest-gradient pattern for each longest-item length, then refits the active patterns. This
    keeps the solution sparse, so that the counts are not lost to rounding.
    """
    capacity = len(histogram) - 1
    weights = [
        length**2 / max(count, 1) for length, count in enumerate(histogram.tolist())
    ]
    # Weighted residual per length (-1/2 times the error gradient). Length 0 is an unused slot.
    residuals = np.where(histogram > 0, histogram * np.array(weights, float), -np.inf)
    residuals[0] = 0
    repeats: dict[Pattern, float] = {}

    def update_repeat_count(pattern: Pattern) -> None:
        old_count = repeats.pop(pattern, 0.0)
        curvature = sum(weights[length] * pattern.count(length) for length in pattern)
        step = max(-old_count, sum(map(residuals.item, pattern)) / curvature)
        for length in pattern:
            residuals[length] -= step * weights[length]
        if old_count + step > 0:
            repeats[pattern] = old_count + step

    longest_lengths = [
        n for n in range(capacity, 0, -1) if histogram[n] and 3 * n >= capacity
    ]
    repeated_length_patterns = [
        (capacity - count * length, *[length] * count)
        for count in range(3, MAX_EQUAL_PIECES + 1)
        for length in range(1, (capacity - 1) // count + 1)
        if histogram[length] and histogram[capacity - count * length]
    ]
    for _ in range(num_sweeps):
        for longest in longest_lengths:
            free_space = capacity - longest
            middle_lengths = np.arange(
                min(longest, free_space), (free_space - 1) // 2, -1
            )
            slopes = residuals[middle_lengths] + residuals[free_space - middle_lengths]
            if slopes.max() > 0:
                middle = int(middle_lengths[slopes.argmax()])
                update_repeat_count(
                    tuple(filter(None, (longest, middle, free_space - middle)))
                )
        for pattern in [*repeated_length_patterns, *repeats]:
            update_repeat_count(pattern)
    return repeats


def best_fit_decreasing(histogram: list[int]) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing on a histogram, filling identical sequences as a group."""
    capacity = len(histogram) - 1
    # Groups of (free space, pattern, sequence count), sorted by ascending free space. The last
    # group provides enough empty sequences for all items.
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, pattern, count - num_filled))
    plan = Counter()
    for _, pattern, count in groups:
        plan[pattern] += count if pattern else 0
    return +plan
