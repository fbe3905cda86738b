"""An isolation forest (Liu, Ting and Zhou, "Isolation forest", ICDM 2008).

Outliers take fewer random splits to isolate than inliers. As in SCiForest by the same authors,
a row far outside a node's training range is isolated at that node.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Trees stored as (tree, node) arrays; node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A row goes right if its ``feature`` value is at least ``split``, and is isolated if the value
    is outside ``[low, high]``. Leaves have an empty range, so traversal always stops there and
    adds the expected ``remaining`` path length.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    remaining: np.ndarray
    sample_size: int

    @classmethod
    def grow(cls, rows: np.ndarray, n_trees: int, sample_size: int, seed: int) -> Self:
        """Fit each tree on an independent random sample of ``rows``."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(rows))
        shape = n_trees, 2 ** (math.ceil(math.log2(max(sample_size, 1))) + 1) - 1
        leaf_defaults = (
            np.full(shape, value) for value in (0, 0.0, np.inf, -np.inf, 0.0)
        )
        forest = cls(*leaf_defaults, sample_size)
        for tree in range(n_trees):
            forest._grow_node(
                tree, 0, rows[rng.permutation(len(rows))[:sample_size]], rng
            )
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score in [0, 1] for each row. Inliers score about 0.5 or less."""
        n_trees, n_nodes = self.feature.shape
        path_lengths = np.zeros(len(rows))
        row, tree = np.divmod(np.arange(len(rows) * n_trees), n_trees)
        node = np.zeros(len(row), np.intp)
        for depth in range(n_nodes.bit_length()):
            flat_index = tree * n_nodes + node
            value = rows[row, self.feature.take(flat_index)]
            in_range = (self.low.take(flat_index) <= value) & (
                value <= self.high.take(flat_index)
            )
            terminal_lengths = depth + self.remaining.take(flat_index[~in_range])
            path_lengths += np.bincount(row[~in_range], terminal_lengths, len(rows))
            node = 2 * node + 1 + (value >= self.split.take(flat_index))
            row = row[in_range]
            tree = tree[in_range]
            node = node[in_range]
        return 2.0 ** (-path_lengths / n_trees / max(_mean_depth(self.sample_size), 1))

    def _grow_node(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        candidate_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if not len(candidate_features) or 2 * node + 1 >= self.feature.shape[1]:
            self.remaining[tree, node] = _mean_depth(len(rows))
            return
        feature = rng.choice(candidate_features)
        values = rows[:, feature]
        min_value, span = values.min(), np.ptp(values)
        threshold = min_value + span * rng.random()
        self.feature[tree, node], self.split[tree, node] = feature, threshold
        self.low[tree, node], self.high[tree, node] = (
            min_value - span,
            min_value + 2 * span,
        )
        self.remaining[tree, node] = 1
        self._grow_node(tree, 2 * node + 1, rows[values < threshold], rng)
        self._grow_node(tree, 2 * node + 2, rows[values >= threshold], rng)


def _mean_depth(n_rows: int) -> float:
    """Return the mean leaf depth of a random binary tree with ``n_rows`` leaves."""
    return 2 * sum(1 / n for n in range(2, n_rows + 1))
