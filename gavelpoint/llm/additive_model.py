"""A generalized additive model with pairwise interactions, fitted by cyclic boosting.

See Lou et al., "Accurate intelligible models with pairwise interactions" (2013). Features are
binned, and each boosting cycle fits one shallow tree per feature in turn and adds it to that
feature's lookup table. The feature pairs that best explain the residuals are then boosted in the
same way. A prediction is a sum of table lookups, so each term can be interpreted independently.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from gavelpoint.llm.arrays import sigmoid

SINGLE_BINS, PAIR_BINS = 128, 16
# L2 regularization added to each leaf's Hessian sum; shrinks leaves with few samples.
LEAF_PENALTY = 5.0
MAX_LEAF = 4.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds by bin, with one ``table`` axis and ``edges`` array per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            edges.searchsorted(rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are the intercept plus one table lookup per term."""

    intercept: float
    terms: list[Term]

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions for each row, with one column per term."""
        return np.column_stack(
            [term.table.take(term.cells(rows)) for term in self.terms]
        )

    def probabilities(self, contributions: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``contributions``."""
        return sigmoid(self.intercept + contributions.sum(axis=1))


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    *,
    cycles: int = 80,
    pairs: int = 8,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a model to 0/1 ``labels`` with logistic loss. With no training rows, it predicts 0.5."""
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    logits = np.full(len(rows), intercept)

    def compute_derivatives() -> np.ndarray:
        probs = sigmoid(logits)
        return weights * np.array([labels - probs, probs * (1 - probs)])

    def boost(terms: list[Term]) -> None:
        term_cells = [(term, term.cells(rows)) for term in terms]
        for _ in range(cycles):
            for term, cells in term_cells:
                step = learning_rate * _fit_tree(
                    _histogram(term, cells, compute_derivatives()), depth=2
                )
                term.table[...] += step
                logits[:] += step.take(cells)

    main_effects = _init_terms(rows, 1, SINGLE_BINS)
    boost(main_effects)
    derivatives = compute_derivatives()
    top_interactions = sorted(
        _init_terms(rows, 2, PAIR_BINS),
        key=lambda term: -_quadrant_gains(
            _histogram(term, term.cells(rows), derivatives)
        ).max(),
    )[:pairs]
    boost(top_interactions)
    return AdditiveModel(intercept, main_effects + top_interactions)


def _init_terms(rows: np.ndarray, order: int, num_bins: int) -> list[Term]:
    """Create a zero-initialized term for every combination of ``order`` features."""
    edges = [_quantile_bin_edges(column, num_bins) for column in rows.T]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
        )
    )
    lower_idx = (
        np.unique(np.minimum(lower_idx, len(distinct) - 2))
        if len(distinct) > 1
        else lower_idx[:0]
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _histogram(term: Term, cells: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
    """Sum the negative gradients and the Hessians of the loss in each cell of the term."""
    sums = [np.bincount(cells, values, term.table.size) for values in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting a pairwise table into four quadrants after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of the given depth and return its Newton step for each cell.

    A pairwise term's first split uses lookahead, since no single split may reveal an interaction.
    """
    shape = histogram.shape[1:]
    total = histogram.reshape(2, -1).sum(axis=1)
    splits = []
    for axis in (axis for axis in range(len(shape)) if depth and shape[axis] > 1):
        axis_hist = np.moveaxis(histogram, axis + 1, 1).reshape(2, shape[axis], -1)
        gains = _quadrant_gains(
            axis_hist if depth > 1 else axis_hist.sum(axis=2, keepdims=True)
        )
        gains = gains[:-1].max(axis=1)
        splits.append((gains.max(), axis, gains.argmax() + 1))
    if not splits:
        return np.full(
            shape, np.clip(total[0] / (total[1] + LEAF_PENALTY), -MAX_LEAF, MAX_LEAF)
        )
    _, axis, split_idx = max(splits)
    children = np.split(histogram, [split_idx], axis + 1)
    return np.concatenate([_fit_tree(child, depth - 1) for child in children], axis)
