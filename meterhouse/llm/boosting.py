"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

BINS = 64


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 2.0
    min_child_weight: float = 0.25
    feature_share: float = 0.5
    seed: int = 0


class GradientBoostedTrees(NamedTuple):
    """Complete binary trees stored contiguously. Node ``i`` has children ``2i+1`` and ``2i+2``.

    A node that does not split has an infinite threshold, so all rows reach the same depth.
    """

    bias: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        roots = np.arange(0, len(self.value), 2 ** (self.depth + 1) - 1)
        node = np.zeros((len(rows), len(roots)), np.int64)
        for _ in range(self.depth):
            idx = roots + node
            goes_right = (
                np.take_along_axis(rows, self.feature[idx], axis=1)
                > self.threshold[idx]
            )
            node = 2 * node + 1 + goes_right
        return _logistic(self.bias + self.value[roots + node].sum(axis=1))


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit trees by Newton boosting on log loss. With no training rows, the model predicts 0.5."""
    shape = (params.trees if len(rows) else 0, 2 ** (params.depth + 1) - 1)
    feature = np.zeros(shape, np.int64)
    threshold = np.full(shape, np.inf)
    value = np.zeros(shape)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    rng = np.random.default_rng(params.seed)
    features_per_tree = max(1, round(params.feature_share * len(bins)))
    margin = np.full(len(rows), bias)
    row_idx = np.arange(len(rows))

    for tree in range(shape[0]):
        prob = _logistic(margin)
        gradient, hessian = prob - labels, prob * (1 - prob)
        sampled_features = rng.choice(len(bins), features_per_tree, replace=False)
        node = np.zeros(len(rows), np.int64)
        for level in range(params.depth):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            hist_idx = (node - nodes.start) * BINS + bins[sampled_features]
            histograms = [
                _histograms(hist_idx, stat, 2**level) for stat in (gradient, hessian)
            ]
            split_feature, split_bin = _best_splits(*histograms, params)
            feature[tree, nodes] = sampled_features[split_feature]
            threshold[tree, nodes] = edges[sampled_features[split_feature], split_bin]
            node = (
                2 * node
                + 1
                + (rows[row_idx, feature[tree, node]] > threshold[tree, node])
            )
        grad_sum, hess_sum = (
            np.bincount(node, stat, shape[1]) for stat in (gradient, hessian)
        )
        value[tree] = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margin += value[tree, node]
    return GradientBoostedTrees(
        bias, params.depth, feature.ravel(), threshold.ravel(), value.ravel()
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, the midpoint of two adjacent values. The last edge is infinite.

    Most edges follow the quantiles. The rest are placed in the widest gaps, which separate rare
    groups of rows better than quantiles do.
    """
    values = np.unique(column)
    edges = np.full(BINS, np.inf)
    if len(values) > 1:
        quantiles = np.quantile(
            column, np.linspace(0, 1, BINS * 3 // 4), method="lower"
        )
        widest_gaps = np.argsort(-np.diff(values), kind="stable")[: BINS // 4 - 1]
        idx = np.union1d(
            np.searchsorted(values, quantiles).clip(max=len(values) - 2), widest_gaps
        )
        edges[: len(idx)] = (values[idx] + values[idx + 1]) / 2
    return edges


def _histograms(hist_idx: np.ndarray, weights: np.ndarray, n_nodes: int) -> np.ndarray:
    """Sum the weights by node, feature and bin."""
    sums = [
        np.bincount(idx, weights, n_nodes * BINS).reshape(n_nodes, BINS)
        for idx in hist_idx
    ]
    return np.stack(sums, axis=1)


def _best_splits(
    gradients: np.ndarray, hessians: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin (the final bin if no gain)."""
    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    grad_sum = left_grad[..., -1:]
    hess_sum = left_hess[..., -1:]
    gain = (
        left_grad**2 / (left_hess + params.l2)
        + (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + params.l2)
        - grad_sum**2 / (hess_sum + params.l2)
    )
    gain[np.minimum(left_hess, hess_sum - left_hess) < params.min_child_weight] = 0
    gain = gain.reshape(len(gain), -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), BINS)
    return split_feature, np.where(gain.max(axis=1) > 1e-9, split_bin, BINS - 1)
