"""Gradient-boosted trees for binary classification, small enough to ship with every task."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_L2_PENALTY = 1.0
_FEATURE_SHARE = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order; a row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of the feature matrix."""
        n_leaves = self.leaves.shape[1]
        values = X.ravel()
        row_offsets = np.arange(len(X)) * X.shape[1]
        total = np.zeros(len(X))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.ones(len(X), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - n_leaves]
        return total


def fit_boosted_trees(
    X: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees that minimise the logistic loss, using Newton steps and histogram-based splits.

    Each tree is trained on a random half of the features to avoid relying on any single one.
    """
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, _N_BINS, endpoint=False)[:-1]
    edges = np.quantile(X, quantiles, axis=0, method="lower").T
    edges = np.column_stack([edges, np.full(len(edges), np.inf, edges.dtype)])
    bins = np.array(list(map(np.searchsorted, edges, X.T)), np.uint8)
    shape = (n_trees, 2**depth)
    row_indices = np.arange(len(X))
    trees = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, X.dtype), np.zeros(shape)
    )
    log_odds = np.zeros(len(X))
    for features, thresholds, leaves in zip(trees.features, trees.cuts, trees.leaves):
        probs = 1 / (1 + np.exp(-log_odds))
        derivatives = (labels - probs, probs * (1 - probs))
        sampled_features = rng.permutation(len(bins))[
            : int(np.ceil(_FEATURE_SHARE * len(bins)))
        ]
        nodes = np.zeros(len(X), np.int64)
        for width in 2 ** np.arange(depth):
            best_idx, last_left_bin = _find_best_splits(
                bins[sampled_features], nodes, width, derivatives
            )
            features[width : 2 * width] = split_features = sampled_features[best_idx]
            thresholds[width : 2 * width] = edges[split_features, last_left_bin]
            nodes = 2 * nodes + (
                bins[split_features[nodes], row_indices] > last_left_bin[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, weights, len(leaves)) for weights in derivatives
        )
        leaves[:] = learning_rate * gradient / (hessian + _L2_PENALTY)
        log_odds += leaves[nodes]
    return trees


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left bin of each node's highest-gain split."""
    bin_indices = [nodes * _N_BINS + column for column in bins]
    sums = [
        [np.bincount(idx, weights, n_nodes * _N_BINS) for idx in bin_indices]
        for weights in derivatives
    ]
    left = np.reshape(sums, (2, len(bins), n_nodes, _N_BINS)).cumsum(axis=3)
    right = left[..., -1:] - left
    gains = sum(
        gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in (left, right)
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _N_BINS
    )
