"""Histogram gradient-boosted trees for a binary label, in numpy.

Trees have a fixed depth and lie flattened in arrays (node ``i`` has the children
``2i + 1`` and ``2i + 2``), so a batch of rows walks down all of them level by level
without a branch per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    value: np.ndarray  # (trees, leaves)
    start: float  # log-odds before the first tree

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        odds = np.full(len(features), self.start)
        rows, inner = np.arange(len(features)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            odds += value[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit(features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, penalty: float = 5.0, least_rows: float = 20.0) -> TreeEnsemble:
    """Fit an ensemble on log-loss; splits are searched over quantile histograms."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.column_stack([np.searchsorted(edge, column, side="left") for edge, column in zip(edges, features.T)])
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    odds = np.full(len(labels), start)
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            cut = np.full(width, bins)  # no split: every row goes left
            for column, edge in enumerate(edges):
                if not len(edge):
                    continue
                cell = (node - first) * bins + binned[:, column]
                sums = [np.bincount(cell, weights, width * bins).reshape(width, bins)
                        for weights in (slope, bend, None)]
                left = [np.cumsum(x, axis=1)[:, :len(edge)] for x in sums]
                whole = [x.sum(axis=1, keepdims=True) for x in sums]
                gain = (left[0] ** 2 / (left[1] + penalty)
                        + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + penalty)
                        - whole[0] ** 2 / (whole[1] + penalty))
                gain[(left[2] < least_rows) | (whole[2] - left[2] < least_rows)] = 0
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better], cut[better] = gain[better, at[better]], at[better]
                feature[tree, first + better] = column
                threshold[tree, first + better] = edge[at[better]]
            chosen = feature[tree, node]
            node = 2 * node + 1 + (binned[np.arange(len(node)), chosen] > cut[node - first])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + penalty)
        odds += value[tree][leaf]
    return TreeEnsemble(feature, threshold, value, start)
