"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from lakewright.llm.training import sigmoid

SINGLE_BINS, PAIR_BINS = 256, 32
TREE_DEPTH = 2
LEARNING_RATE = 0.1
# L2 regularisation added to a leaf's Hessian sum, so leaves with little support stay near zero.
LEAF_PENALTY = 1.0


@dataclass
class Term:
    """A lookup table of log-odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """Models log-odds as an intercept plus one table lookup per term."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(values)]
        return sigmoid(logits)


def fit_additive(
    values: np.ndarray, labels: np.ndarray, n_rounds: int, n_pairs: int
) -> AdditiveModel:
    """Fit main effects, then the ``n_pairs`` interactions that best explain the residuals."""
    n_positive = labels.sum()
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept, [])
    logits = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_compute_bin_edges(col, n_bins) for col in values.T]
        for n_bins in (SINGLE_BINS, PAIR_BINS)
    )
    main_effects = [
        _init_term((feature,), main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_effects, values, labels, logits, n_rounds)

    def compute_gain(term: Term) -> float:
        gradients, hessians = _compute_histograms(
            term, term.cells(values), labels, logits
        )
        return float((gradients * _fit_tree(gradients, hessians, TREE_DEPTH)).sum())

    candidates = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[:n_pairs]
    _boost(interactions, values, labels, logits, n_rounds)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent observed values."""
    unique_values = np.unique(column)
    quantiles = np.quantile(column, np.arange(n_bins) / n_bins, method="lower")
    lower_idx = np.unique(
        np.searchsorted(unique_values, quantiles[quantiles < unique_values[-1]])
    )
    return (unique_values[lower_idx] + unique_values[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = [bin_edges[feature] for feature in features]
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    n_rounds: int,
) -> None:
    """Fit one shallow tree per term per round, updating the tables and ``logits`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(n_rounds):
        for term, cells in zip(terms, cells_by_term):
            update = LEARNING_RATE * _fit_tree(
                *_compute_histograms(term, cells, labels, logits), TREE_DEPTH
            )
            term.table += update
            logits += update.ravel()[cells]


def _compute_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and the negative Hessian of the log-likelihood in each cell."""
    probs = sigmoid(logits)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to the histograms and return the Newton step for each cell."""
    axes = [axis for axis, size in enumerate(gradients.shape) if size > 1]
    if not depth or not axes:
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + LEAF_PENALTY)
        )
    candidate_splits = []
    for axis in axes:
        other_axes = tuple(other for other in range(gradients.ndim) if other != axis)
        cum_grad = gradients.sum(other_axes).cumsum()
        cum_hess = hessians.sum(other_axes).cumsum()
        gains = cum_grad[:-1] ** 2 / (cum_hess[:-1] + LEAF_PENALTY)
        gains += (cum_grad[-1] - cum_grad[:-1]) ** 2 / (
            cum_hess[-1] - cum_hess[:-1] + LEAF_PENALTY
        )
        candidate_splits.append((gains.max(), axis, gains.argmax() + 1))
    _, axis, split_idx = max(candidate_splits)
    children = zip(
        np.split(gradients, [split_idx], axis), np.split(hessians, [split_idx], axis)
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)
