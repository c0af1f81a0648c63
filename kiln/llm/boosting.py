"""Small gradient-boosted trees for scoring candidates inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """Complete binary trees of equal depth: split features and limits by level order, then leaves."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        score, row = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            score += leaf[node - inner] if len(x) else 0
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3,
              ridge: float = 1.0) -> BoostedTrees:
    """Boost on the logistic loss, with second-order gains and splits at up to 31 quantiles a feature."""
    inner = 2**depth - 1
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1], method="lower")) for c in x.T]
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
    p = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(p / (1 - p)))
    score, trees = np.full(len(x), start), []
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-score))
        grad, curve = y - q, q * (1 - q)
        node, feature, limit = np.zeros(len(x), int), np.zeros(inner, int), np.full(inner, np.inf)
        for n in range(inner):
            at = np.flatnonzero(node == n)
            best = 1e-6
            for f, cut in enumerate(cuts):
                g = np.bincount(bins[f, at], grad[at], len(cut) + 1).cumsum()
                h = np.bincount(bins[f, at], curve[at], len(cut) + 1).cumsum()
                gain = g[:-1]**2 / (h[:-1] + ridge) + (g[-1] - g[:-1])**2 / (h[-1] - h[:-1] + ridge) - g[-1]**2 / (h[-1] + ridge)
                if len(gain) and gain.max() > best:
                    best, feature[n], limit[n] = gain.max(), f, cut[gain.argmax()]
            node[at] = 2 * n + 1 + (x[at, feature[n]] > limit[n])
        leaf = rate * np.bincount(node - inner, grad, inner + 1) / (np.bincount(node - inner, curve, inner + 1) + ridge)
        score += leaf[node - inner]
        trees.append((feature, limit, leaf))
    return BoostedTrees(start, *(np.stack(part) for part in zip(*trees, strict=True)))
