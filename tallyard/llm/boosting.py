"""Histogram-based gradient-boosted decision trees for binary classification.

Features are discretized once into at most 256 bins. The best split for each node in a level is then
found from per-bin sums of the loss gradients and Hessians (Ke et al., "LightGBM", 2017).
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

N_BINS = 256


@dataclass(frozen=True)
class Forest:
    """An ensemble of equal-depth complete binary trees, each stored as a row of the three arrays.

    Node ``i`` branches to ``2i + 2`` if its feature exceeds its threshold, and otherwise to
    ``2i + 1``. A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training a :class:`Forest`."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 0.3
    """L2 regularization strength. Shrinks the values of leaves with few samples."""

    min_gain: float = 0.1
    """Minimum reduction in logistic loss required to split a node."""

    feature_share: float = 0.4
    """Fraction of features randomly sampled per tree, so that no single feature dominates."""

    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train on labels in [0, 1]. With no training samples, the model always predicts 0.5."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.array(
            [bounds.searchsorted(column) for bounds, column in zip(edges, samples.T)]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        logits = np.full(len(samples), bias)
        rng, trees = np.random.default_rng(self.seed), []
        for _ in range(self.n_trees):
            feature_subset = rng.permutation(len(bins))[
                : ceil(self.feature_share * len(bins))
            ]
            probabilities = _sigmoid(logits)
            gradients = probabilities - labels
            hessians = probabilities * (1 - probabilities)
            features, split_bins, leaf_indices = self._grow(
                bins[feature_subset], gradients, hessians
            )
            grad_sum = np.bincount(leaf_indices, gradients, 2**self.depth)
            hess_sum = np.bincount(leaf_indices, hessians, 2**self.depth)
            leaves = -self.learning_rate * grad_sum / (hess_sum + self.ridge)
            logits += leaves[leaf_indices]
            trees.append(
                (
                    feature_subset[features],
                    edges[feature_subset[features], split_bins],
                    leaves,
                )
            )
        return Forest(bias, *map(np.array, zip(*trees)))

    def _grow(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow a tree. Return each split's feature and highest left bin, and each sample's leaf."""
        sample_indices = np.arange(bins.shape[1])
        nodes = np.zeros_like(sample_indices)
        splits = []
        for level in range(self.depth):
            node_bins = bins + nodes * N_BINS
            grad_left, hess_left = (
                _cumulative_histograms(node_bins, x, 2**level)
                for x in (gradients, hessians)
            )
            grad_sum = grad_left[..., -1:]
            hess_sum = hess_left[..., -1:]
            gains = self._merit(grad_left, hess_left) + self._merit(
                grad_sum - grad_left, hess_sum - hess_left
            )
            gains = (gains - self._merit(grad_sum, hess_sum)).reshape(2**level, -1)
            best_splits = np.where(
                gains.max(axis=1) > self.min_gain, gains.argmax(axis=1), N_BINS - 1
            )
            features, split_bins = np.divmod(best_splits, N_BINS)
            splits.append((features, split_bins))
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        features, split_bins = map(np.concatenate, zip(*splits))
        return features, split_bins, nodes

    def _merit(self, grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        """Return the loss reduction for a leaf with the given gradient and Hessian sums."""
        return grad_sum**2 / (hess_sum + self.ridge) / 2


def _cumulative_histograms(
    node_bins: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return cumulative sums of ``values`` over bins, indexed by node, feature and bin."""
    histograms = np.array(
        [np.bincount(column, values, n_nodes * N_BINS) for column in node_bins]
    )
    return (
        histograms.reshape(len(node_bins), n_nodes, N_BINS)
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: half at quantiles, half in the widest gaps between values.

    Quantiles alone would seldom separate a rare class of documents exactly from the rest.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = counts.cumsum().searchsorted(
        np.linspace(0, len(values), N_BINS // 2 - 1)
    )
    widest_gaps = np.diff(distinct).argsort(kind="stable")[-(N_BINS // 2) :]
    cut_indices = np.union1d(quantiles[quantiles < len(distinct) - 1], widest_gaps)
    edges = np.full(N_BINS, np.inf)
    edges[: len(cut_indices)] = (distinct[cut_indices] + distinct[cut_indices + 1]) / 2
    return edges


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
