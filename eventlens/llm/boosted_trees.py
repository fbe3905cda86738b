"""Gradient-boosted trees for binary classification, grown level by level on binned features.

Each tree takes a Newton step on the logistic loss of a random subsample of the rows (Friedman,
"Stochastic gradient boosting", 2002; Chen and Guestrin, "XGBoost", KDD 2016).
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_BINS = 32
_SHRINKAGE = 0.3
_LEAF_PENALTY = 1.0
_ROWS_PER_TREE = 12_000


class Tree(NamedTuple):
    """An array-backed decision tree.

    Node ``n`` routes a row to ``2n + 2`` if its feature exceeds the threshold, else to ``2n + 1``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.zeros(len(rows), np.intp)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (rows.take(row_offsets + self.features[node]) > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of ``trees`` whose predictions sum to the log-odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, seed: int
    ) -> Self:
        """Fit the ensemble to a feature matrix with one row per label."""
        bin_edges = np.quantile(
            rows, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        bins = np.array(list(map(np.searchsorted, bin_edges, rows.T)), np.uint8)
        rng = np.random.default_rng(seed)
        log_odds = np.zeros(len(rows))
        trees = []
        for _ in range(n_trees):
            subsample = rng.permutation(len(rows))[:_ROWS_PER_TREE]
            p = 1 / (1 + np.exp(-log_odds[subsample]))
            residuals = labels[subsample] - p
            hessians = p * (1 - p)
            trees.append(
                _grow_tree(
                    bins.take(subsample, axis=1), bin_edges, residuals, hessians, depth
                )
            )
            log_odds += trees[-1].predict(rows)
        return cls(trees)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row."""
        return sum(tree.predict(rows) for tree in self.trees)


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level using each node's best split. ``bins`` has one row per feature."""
    node, features, thresholds = np.zeros(len(residuals), np.intp), [], []
    for n_nodes in 2 ** np.arange(depth):
        hist_indices = node * _BINS + bins
        g, h = (
            _cumulative_histograms(hist_indices, values, n_nodes)
            for values in (residuals, hessians)
        )
        g_right = g[..., -1:] - g
        h_right = h[..., -1:] - h
        gain = g**2 / (h + _LEAF_PENALTY) + g_right**2 / (h_right + _LEAF_PENALTY)
        feature, split_bin = np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)
        features.append(feature)
        thresholds.append(bin_edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])
    g, h = (np.bincount(node, values, 2**depth) for values in (residuals, hessians))
    leaves = _SHRINKAGE * g / (h + _LEAF_PENALTY)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


def _cumulative_histograms(
    hist_indices: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return cumulative sums of ``values`` over bins, indexed by node, feature and bin."""
    histograms = np.array(
        [np.bincount(indices, values, n_nodes * _BINS) for indices in hist_indices]
    )
    return (
        histograms.reshape(len(hist_indices), n_nodes, _BINS)
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )
