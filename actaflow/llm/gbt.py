"""Histogram gradient-boosted trees for a yes/no label, in numpy.

Training bins every feature by quantiles and grows each tree level by level
from histograms of gradients.  Every tree is complete, so a forest is three
plain arrays, and scoring walks all rows down a tree at once by indexing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of equal depth; node i has children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; rows with a value over the cut go right
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
          smooth: float = 1.0) -> Trees:
    """Boosted trees for labels ``y`` (0 or 1).  Without rows, or with one
    label only, every score is the smoothed share of label 1."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return Trees(base, feature[:0], cut[:0], leaf[:0])
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
    total = np.full(len(y), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            start, width = 2 ** level - 1, 2 ** level
            place = (node - start) * bins
            best = np.zeros(width)
            for f, edges in enumerate(cuts):
                at = place + binned[:, f]
                g = np.bincount(at, slope, width * bins).reshape(width, bins)
                h = np.bincount(at, weight, width * bins).reshape(width, bins)
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                right_g, right_h = left_g[:, -1:] - left_g, left_h[:, -1:] - left_h
                gain = (left_g ** 2 / (left_h + smooth) + right_g ** 2 / (right_h + smooth)
                        - left_g[:, -1:] ** 2 / (left_h[:, -1:] + smooth))[:, :len(edges)]
                top = gain.argmax(1)
                for n in np.flatnonzero(gain[np.arange(width), top] > best + 1e-9):
                    best[n] = gain[n, top[n]]
                    feature[t, start + n], cut[t, start + n] = f, edges[top[n]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > cut[t, node])
        out = node - inner
        g, h = np.bincount(out, slope, inner + 1), np.bincount(out, weight, inner + 1)
        leaf[t] = rate * g / (h + smooth)
        total += leaf[t, out]
    return Trees(base, feature, cut, leaf)
