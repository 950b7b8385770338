"""Histogram gradient-boosted trees for a yes/no label, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, LEAF_PENALTY = 0.15, 5.0


class Forest(NamedTuple):
    """Complete trees as flat arrays: children of node ``i`` are ``2i+1`` and ``2i+2``.

    ``feature`` and ``threshold`` have a row for each tree and a column for
    each inner node; ``leaf`` has a column for each leaf.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all rows and trees moving down one level at a time."""
        trees = np.arange(len(self.feature))
        at = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            right = rows[at, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.bias + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost depth-limited trees on the logistic loss.

    Features are binned at quantiles once; each level of a tree then needs
    only gradient sums by node and bin.  Without rows every probability is 0.
    """
    width = rows.shape[1]
    inner = (1 << DEPTH) - 1
    feature = np.zeros((TREES, inner), np.int64)
    threshold = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    if not len(rows):
        return Forest(-99.0, feature, threshold, leaf)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    bias = float(np.log(share / (1 - share)))
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)], axis=1)
    total = np.full(len(rows), bias)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            nodes, first = 1 << level, (1 << level) - 1
            sums = np.empty((2, width, nodes, BINS))
            for f in range(width):
                cell = (node - first) * BINS + binned[:, f]
                for k, values in enumerate((gradient, curvature)):
                    sums[k, f] = np.bincount(cell, values, nodes * BINS).reshape(nodes, BINS)
            g, h = sums.cumsum(axis=-1)
            whole_g, whole_h = g[..., -1:], h[..., -1:]
            gain = g ** 2 / (h + LEAF_PENALTY) + (whole_g - g) ** 2 / (whole_h - h + LEAF_PENALTY)
            gain = (gain - whole_g ** 2 / (whole_h + LEAF_PENALTY))[..., :-1].transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(nodes), best] > 1e-9
            f, cut = np.divmod(best, BINS - 1)
            feature[tree, first:first + nodes] = f
            threshold[tree, first:first + nodes] = np.where(split, edges[cut, f], np.inf)
            here = node - first
            node = 2 * node + 1 + (rows[np.arange(len(rows)), f[here]] > threshold[tree, node])
        g, h = (np.bincount(node - inner, values, inner + 1) for values in (gradient, curvature))
        leaf[tree] = LEARNING_RATE * g / (h + LEAF_PENALTY)
        total += leaf[tree][node - inner]
    return Forest(bias, feature, threshold, leaf)
