"""A linear-chain conditional random field with two tags: outside a span (0) and inside one (1).

With two tags, and chains that start and end outside, the transition weights reduce to a bias and a
single ``coupling`` weight for each adjacent pair of inside tokens. The unnormalized probability of
a tag sequence is ``exp(sum of inside token scores + coupling * number of adjacent inside pairs)``.

Chains are concatenated into one flat array. The forward and backward passes are prefix products of
2 x 2 transfer matrices, computed with a parallel prefix scan to avoid looping over tokens.
"""

from dataclasses import dataclass

import numpy as np

from gavelpoint.llm.optimize import minimize

MAX_SCORE = 40


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: token feature weights, the inside-tag bias and the coupling weight."""

    weights: np.ndarray
    bias: float
    coupling: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the inside-tag emission score of each token (one per column of ``features``)."""
        raw_scores = self.weights.take(features).sum(axis=0, dtype=float) + self.bias
        return raw_scores.clip(-MAX_SCORE, MAX_SCORE)

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of the inside tag, given its whole chain."""
        return forward_backward(self.scores(features), self.coupling, bounds)[0]


def forward_backward(
    scores: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-token P(inside), P(current and previous inside) and ``log Z`` contribution."""
    emission = np.exp(scores)
    transition = np.exp(coupling * _is_linked(bounds))
    forward = _forward_odds(emission, transition[:-1])
    backward = _forward_odds(emission[::-1], transition[:0:-1])[::-1]
    odds = forward * backward / emission
    marginals = odds / (1 + odds)
    prev_odds = transition[:-1] * np.roll(forward, 1) * _is_linked(bounds)[:-1]
    return marginals, marginals * prev_odds / (1 + prev_odds), np.log1p(forward)


def fit_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    chain_weights: np.ndarray,
    feature_count: int,
    penalty: float = 1.0,
    steps: int = 60,
) -> ChainCrf:
    """Fit a CRF by maximizing the weighted log-likelihood of ``tags`` with an L2 ``penalty``."""
    feature_ids, feature_idx = np.unique(features, return_inverse=True)
    feature_idx, token_weights = feature_idx.reshape(features.shape), np.repeat(
        chain_weights, np.diff(bounds)
    )
    inside_pairs = tags * np.roll(tags, 1) * _is_linked(bounds)[:-1]
    base_bias = np.log(
        ((token_weights * tags).sum() + 0.01) / (token_weights.sum() + 100)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = ChainCrf(params[2:], base_bias + params[0], params[1]).scores(
            feature_idx
        )
        marginals, pair_marginals, log_z = forward_backward(scores, params[1], bounds)
        loss = (
            token_weights * (log_z - tags * scores - params[1] * inside_pairs)
        ).sum()
        errors = token_weights * (marginals - tags)
        feature_grads = sum(
            np.bincount(row, errors, len(feature_ids)) for row in feature_idx
        )
        gradient = np.r_[
            errors.sum(),
            (token_weights * (pair_marginals - inside_pairs)).sum(),
            feature_grads,
        ]
        return loss + penalty / 2 * (params * params).sum(), gradient + penalty * params

    best_params = minimize(objective, np.zeros(len(feature_ids) + 2), steps)
    weights = np.zeros(feature_count, np.float32)
    weights[feature_ids] = best_params[2:]
    return ChainCrf(weights, float(base_bias + best_params[0]), float(best_params[1]))


def _is_linked(bounds: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that continue the previous token's chain, plus a trailing False."""
    linked = np.ones(bounds[-1] + 1, bool)
    linked[bounds] = False
    return linked


def _forward_odds(emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return each token's odds of the inside tag, given only the tokens up to and including it."""
    transfer_matrices = np.ones((2, 2, len(emission)))
    transfer_matrices[1] = emission, emission * transition
    products = _prefix_products(transfer_matrices)
    return products[1, 0] / products[0, 0]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products in place, each up to a scale factor."""
    count = matrices.shape[-1]
    if count > 1:
        pairs = _prefix_products(
            _normalized_product(matrices[..., 1::2], matrices[..., :-1:2])
        )
        matrices[..., 2::2] = _normalized_product(
            matrices[..., 2::2], pairs[..., : (count - 1) // 2]
        )
        matrices[..., 1::2] = pairs
    return matrices


def _normalized_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product[0, 0]
