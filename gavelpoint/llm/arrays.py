"""NumPy helpers for ragged arrays: variable-length runs stored contiguously in a flat array.

Run ``i`` is the slice ``bounds[i]:bounds[i + 1]`` and may be empty.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_runs(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run to a float with ``ufunc`` (sum by default). Empty runs yield 0."""
    reduced = np.zeros(len(bounds) - 1)
    is_nonempty = bounds[:-1] < bounds[1:]
    reduced[is_nonempty] = ufunc.reduceat(values, bounds[:-1][is_nonempty], dtype=float)
    return reduced


def batch_slices(lengths: Sequence[int] | np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of runs totalling at most ``max_size`` elements; a longer run gets its own."""
    bounds, start = lengths_to_bounds(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


class SubstringHashes:
    """Polynomial rolling hash that evaluates any substring of ``symbols`` in constant time."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        powers = np.cumprod(np.full(size - 1, GOLDEN_GAMMA, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(powers * symbols + powers, out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])
