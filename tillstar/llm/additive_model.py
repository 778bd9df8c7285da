"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). The model is
a set of lookup tables, each indexed by the bins of one or two features. Cyclic gradient boosting
adds a shallow tree to each table in turn, so that no feature absorbs the effect of another.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_QUANTILE_EDGES = 24
_EVEN_EDGES = 24
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
_LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and log-odds ``tables`` by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of ``features``."""
        bins = _to_bins(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, *, pairs: int = 8, cycles: int = 40
) -> AdditiveModel:
    """Fit the main effects, then the ``pairs`` interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel([], intercept, {})
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _to_bins(features, edges)
    log_odds = np.full(len(labels), intercept)
    tables: dict[Term, np.ndarray] = {}

    def fit_next_tree(term: Term) -> tuple[np.ndarray, np.ndarray, float]:
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = logistic(log_odds)
        residual, hessian = (
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        tree = _fit_shallow_tree(residual, hessian, _TREE_DEPTH)
        return tree, cells, float((tree * residual).sum())

    def boost(terms: list[Term]) -> None:
        for term in terms * cycles:
            tree, cells, _ = fit_next_tree(term)
            tables[term] = tables.get(term, 0) + _LEARNING_RATE * tree
            log_odds[:] += _LEARNING_RATE * tree.ravel()[cells]

    boost([(feature,) for feature in range(len(edges))])
    gains = {
        pair: fit_next_tree(pair)[2] for pair in combinations(range(len(edges)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges for the gaps between them."""
    quantiles = np.quantile(
        values, np.linspace(0, 1, _QUANTILE_EDGES + 2)[1:-1], method="midpoint"
    )
    return np.union1d(
        quantiles, np.linspace(values.min(), values.max(), _EVEN_EDGES + 2)[1:-1]
    )


def _to_bins(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _fit_shallow_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree with Newton-step leaves to a histogram and return each cell's leaf value."""
    axes = [axis for axis, size in enumerate(residual.shape) if size > 1]
    if not depth or not axes:
        return np.full(residual.shape, residual.sum() / (hessian.sum() + _LEAF_PENALTY))
    _, split, axis = max(
        (*_find_best_split(residual, hessian, axis, depth), axis) for axis in axes
    )
    children = zip(np.split(residual, [split], axis), np.split(hessian, [split], axis))
    return np.concatenate(
        [_fit_shallow_tree(*child, depth - 1) for child in children], axis
    )


def _find_best_split(
    residual: np.ndarray, hessian: np.ndarray, axis: int, depth: int
) -> tuple[float, int]:
    """Return the gain and index of the best split on ``axis``, taking the middle one on ties.

    An interaction may not be visible in either feature alone, so if the depth allows another
    split, each candidate is scored jointly with the best split on the other axis.
    """
    stats = np.moveaxis(np.stack([residual, hessian]), axis + 1, 1)
    grid = stats.reshape(2, residual.shape[axis], -1)
    cumsums = (grid if depth > 1 else grid.sum(2, keepdims=True)).cumsum(1).cumsum(2)
    left = cumsums[:, :-1]
    right = cumsums[:, -1:] - cumsums[:, :-1]
    leaves = (left, right, left[..., -1:] - left, right[..., -1:] - right)
    gains = sum(leaf[0] ** 2 / (leaf[1] + _LEAF_PENALTY) for leaf in leaves).max(axis=1)
    best_splits = np.flatnonzero(gains >= gains.max() * (1 - 1e-9))
    return float(gains.max()), int(best_splits[len(best_splits) // 2]) + 1
