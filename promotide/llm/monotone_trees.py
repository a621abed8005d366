"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. Leaf values are Newton steps regularized by ``l2``."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 128


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves to ``child`` if its ``feature`` is at most ``threshold``, otherwise to ``child + 1``. Leaves point
    to themselves and have an infinite threshold, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Select fewer than ``bins`` midpoints between adjacent distinct values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < bins:
        return midpoints
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    quantiles = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), bins - len(widest_gaps) + 1)[1:-1],
    )
    return midpoints[np.union1d(widest_gaps, np.minimum(quantiles, len(midpoints) - 1))]


def _find_best_split(
    histograms: np.ndarray,
    constraints: np.ndarray,
    lower: float,
    upper: float,
    params: Boosting,
) -> tuple[int, int, float] | None:
    """Return the best split as (feature, last left bin, mean child value), or None if no valid split reduces loss.

    ``histograms`` holds gradient sums, Hessian sums and row counts by feature and bin.
    """

    def compute_value_and_loss(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(-sums[0] / (sums[1] + params.l2), lower, upper)
        return value, value * (sums[0] + value * (sums[1] + params.l2) / 2)

    left = histograms.cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    (left_value, left_loss), (right_value, right_loss) = compute_value_and_loss(
        left
    ), compute_value_and_loss(right)
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    is_valid &= constraints[:, None] * (right_value - left_value) >= 0
    gain = np.where(
        is_valid, compute_value_and_loss(parent)[1] - left_loss - right_loss, 0
    )
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-6
        else None
    )


def fit_trees(
    features: np.ndarray, labels: np.ndarray, constraints: np.ndarray, params: Boosting
) -> FlatTrees:
    """Fit gradient-boosted trees with logistic loss and per-feature monotonic constraints.

    A constraint of 1 makes the score non-decreasing in that feature, and -1 makes it non-increasing.
    A split on a constrained feature must order its child values accordingly, and their mean bounds
    all descendant leaves, so the constraint holds for all inputs, not just the training rows.
    """
    num_features = features.shape[1]
    thresholds = [_compute_bin_thresholds(column, params.bins) for column in features.T]
    binned = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T)
        ]
    )
    flat_bins = binned + np.arange(num_features) * params.bins
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    roots, nodes = [], []
    for _ in range(params.trees):
        probs = _sigmoid(log_odds)
        stats = np.stack([probs - labels, probs * (1 - probs), np.ones(len(labels))])
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), 0, -np.inf, np.inf)]
        while stack:
            node, rows, depth, lower, upper = stack.pop()
            split = None
            if depth < params.depth:
                node_bins = flat_bins[rows].ravel()
                sums = [
                    np.bincount(
                        node_bins,
                        np.repeat(stat[rows], num_features),
                        num_features * params.bins,
                    )
                    for stat in stats
                ]
                split = _find_best_split(
                    np.reshape(sums, (3, num_features, -1)),
                    constraints,
                    lower,
                    upper,
                    params,
                )
            if split is None:
                gradient, hessian, _ = stats[:, rows].sum(axis=1)
                leaf_value = params.learning_rate * np.clip(
                    -gradient / (hessian + params.l2), lower, upper
                )
                log_odds[rows] += leaf_value
                nodes[node] = (0, np.inf, node, leaf_value)
                continue
            feature, last_bin, midpoint = split
            goes_left = binned[rows, feature] <= last_bin
            bounds = {0: (lower, upper), -1: (lower, midpoint), 1: (midpoint, upper)}
            nodes[node] = (feature, thresholds[feature][last_bin], len(nodes), 0.0)
            stack.append(
                (len(nodes), rows[goes_left], depth + 1, *bounds[-constraints[feature]])
            )
            stack.append(
                (
                    len(nodes) + 1,
                    rows[~goes_left],
                    depth + 1,
                    *bounds[constraints[feature]],
                )
            )
            nodes += [None, None]
    return FlatTrees(np.array(roots), *map(np.array, zip(*nodes)), params.depth, bias)
