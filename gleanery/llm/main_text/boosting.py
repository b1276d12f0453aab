"""Gradient-boosted decision trees with logistic loss for small-integer features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gleanery.llm.linear import sigmoid

_FEATURE_FRACTION = 0.4
_SHRINKAGE = 0.3
_L2_PENALTY = 3.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Each level holds its nodes' split features and thresholds; values <= threshold go left."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample (column) in ``features``."""
        nodes = np.zeros(features.shape[1], np.int64)
        for level in self.levels:
            nodes = _route_to_children(features, nodes, *level)
        return self.leaves[nodes]


def predict_log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's log-odds of a positive label for each sample (column) in ``features``."""
    return sum((tree.predict(features) for tree in trees), np.zeros(features.shape[1]))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    rows_per_tree: int,
    n_trees: int = 100,
    depth: int = 6,
) -> list[Tree]:
    """Fit trees sequentially, each on a random feature subset and about ``rows_per_tree`` rows sampled by residual size."""
    rng = np.random.default_rng(0)
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        predicted = sigmoid(margins)
        residuals = labels - predicted
        sample_probs = np.minimum(
            1,
            (np.abs(residuals) + 1e-4)
            * rows_per_tree
            / (np.abs(residuals) + 1e-4).sum(),
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(features))[
            : max(2, round(_FEATURE_FRACTION * len(features)))
        ]
        hessians = predicted[rows] * (1 - predicted[rows])
        tree = _grow_tree(
            features[np.ix_(feature_subset, rows)],
            residuals[rows] / sample_probs[rows],
            hessians / sample_probs[rows],
            depth,
        )
        trees.append(
            Tree(
                [
                    (feature_subset[split_features], thresholds)
                    for split_features, thresholds in tree.levels
                ],
                tree.leaves,
            )
        )
        margins += trees[-1].predict(features)
    return trees


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Grow a tree level by level, using histograms to choose the highest-gain split for each node."""
    n_bins = int(features.max(initial=0)) + 1
    nodes = np.zeros(len(residuals), np.int64)
    levels = []
    for n_nodes in 2 ** np.arange(depth):
        bin_indices = features + nodes * n_bins
        cum_residual, cum_hessian = (
            np.array(
                [np.bincount(row, weights, n_nodes * n_bins) for row in bin_indices]
            )
            .reshape(-1, n_nodes, n_bins)
            .cumsum(2)
            for weights in (residuals, hessians)
        )
        gains = cum_residual**2 / (cum_hessian + _L2_PENALTY)
        gains += (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
        )
        levels.append(
            np.divmod(
                gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), n_bins
            )
        )
        nodes = _route_to_children(features, nodes, *levels[-1])
    leaf_values = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY
    )
    return Tree(levels, _SHRINKAGE * leaf_values.clip(-4, 4))


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    values = features.take(
        (split_features * len(nodes)).take(nodes) + np.arange(len(nodes))
    )
    return 2 * nodes + (values > thresholds.take(nodes))
