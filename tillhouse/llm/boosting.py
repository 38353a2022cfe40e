"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array, with the children of node ``n`` at ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its feature value exceeds the node's threshold. ``leaves`` holds log-odds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1. Traversal is level by level, vectorized over rows and trees."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss. ``l2`` regularizes leaf weights; split gain must exceed ``least_gain``."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    least_gain: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Train on a matrix of finite feature values and 0/1 labels. With no samples, the model always predicts 0.5."""
        features = np.zeros((self.trees, 2**self.depth - 1), np.int64)
        thresholds = np.full(features.shape, np.inf)
        leaves = np.zeros((self.trees, 2**self.depth))
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = np.array([self._bin_edges(values) for values in samples.T])
        binned = np.array(list(map(np.searchsorted, edges, samples.T)))

        log_odds = np.full(len(labels), bias)
        for tree in range(self.trees):
            probabilities = _sigmoid(log_odds)
            derivatives = (probabilities - labels, probabilities * (1 - probabilities))
            nodes = np.zeros(len(labels), np.int64)
            for num_nodes in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    binned, nodes, num_nodes, derivatives
                )
                level = slice(num_nodes - 1, 2 * num_nodes - 1)
                features[tree, level], thresholds[tree, level] = (
                    feature,
                    edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
                )
            gradient, hessian = (
                np.bincount(nodes, values, 2**self.depth) for values in derivatives
            )
            leaves[tree] = -self.learning_rate * gradient / (hessian + self.l2)
            log_odds += leaves[tree, nodes]
        return TreeEnsemble(features, thresholds, leaves, bias)

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Compute each bin's upper edge: the midpoint between a quantile and the next larger value, or infinity."""
        sorted_values = np.append(np.sort(values), np.inf)
        quantiles = sorted_values[
            np.arange(1, self.bins + 1) * len(values) // self.bins
        ]
        return (
            quantiles
            + sorted_values[np.searchsorted(sorted_values[:-1], quantiles, "right")]
        ) / 2

    def _best_splits(
        self, binned: np.ndarray, nodes: np.ndarray, num_nodes: int, derivatives: tuple
    ) -> tuple:
        """Return the split feature and highest left bin per node in a level, or the last bin if the gain is too low."""
        histograms = np.zeros((2, num_nodes, len(binned), self.bins))
        for feature, bins in enumerate(binned):
            flat_indices = nodes * self.bins + bins
            for histogram, values in zip(histograms, derivatives):
                histogram[:, feature] = np.bincount(
                    flat_indices, values, num_nodes * self.bins
                ).reshape(num_nodes, -1)
        left = histograms.cumsum(axis=3)
        parent = left[..., -1:]
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + self.l2) for sums in (left, parent - left, parent)
        )
        gains = (left_score + right_score - parent_score).reshape(num_nodes, -1)
        return np.divmod(
            np.where(
                gains.max(axis=1) > self.least_gain, gains.argmax(axis=1), self.bins - 1
            ),
            self.bins,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
