"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into at most 64 bins. Every tree has the same depth, so a
forest is four rectangular arrays and all rows walk down it together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """``feature`` and ``cut`` per inner node, ``value`` per leaf, one row per tree; and the bias."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    bias: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row of features."""
        score = np.full(len(rows), self.bias)
        inner = self.feature.shape[1]
        everyone = np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[everyone, feature[node]] > cut[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    least_weight: float = 1.0,
    penalty: float = 1.0,
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, j], np.arange(1, BINS) / BINS)) if n else np.zeros(0) for j in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    flat = binned + np.arange(width) * BINS
    share = (labels.sum() + 1) / (n + 2)
    bias = float(np.log(share / (1 - share)))
    score = np.full(n, bias)
    inner = 2**depth - 1
    forest = Forest(
        np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), bias
    )
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * BINS) + flat).ravel()
            size = count * width * BINS
            sums = [
                np.cumsum(np.bincount(cell, np.repeat(x, width), size).reshape(count, width, BINS), axis=2)
                for x in (gradient, weight)
            ]
            (left, left_weight), (total, all_weight) = sums, (x[:, :, -1:] for x in sums)
            right, right_weight = total - left, all_weight - left_weight
            gain = left**2 / (left_weight + penalty) + right**2 / (right_weight + penalty)
            gain = np.where((left_weight >= least_weight) & (right_weight >= least_weight), gain, -np.inf)
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, at in enumerate(best):
                feature, bin_ = divmod(int(at), BINS)
                if np.isfinite(gain[k, feature, bin_]) and bin_ < len(edges[feature]):
                    forest.feature[tree, first + k] = feature
                    forest.cut[tree, first + k] = edges[feature][bin_]
            node = 2 * node + 1 + (rows[np.arange(n), forest.feature[tree, node]] > forest.cut[tree, node])
        leaf = node - inner
        sums = [np.bincount(leaf, x, inner + 1) for x in (gradient, weight)]
        forest.value[tree] = rate * sums[0] / (sums[1] + penalty)
        score += forest.value[tree][leaf]
    return forest
