"""A small gradient-boosted tree classifier for a bounded sample of rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Binary classifier of depth-limited trees, fitted to the log loss.

    Features are binned at quantiles; each level of a tree picks, per node,
    the cut with the highest gain.  ``fit`` keeps the whole sample in memory.
    """

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    least_rows: float = 1.0
    start: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    trees: list[tuple] = field(default_factory=list)

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(self.cuts)], axis=1)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
        binned = self._binned(rows)
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(rows), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            gradient, weight = labels - chance, chance * (1 - chance)
            node, splits = np.zeros(len(rows), dtype=np.int64), []
            for level in range(self.depth):
                splits.append(self._best_cuts(binned, node, 1 << level, gradient, weight))
                feature, cut = splits[-1]
                node = 2 * node + (binned[np.arange(len(rows)), feature[node]] > cut[node])
            size = 1 << self.depth
            leaf = self.rate * np.bincount(node, gradient, size) / (np.bincount(node, weight, size) + self.least_rows)
            self.trees.append((splits, leaf))
            score += leaf[node]
        return self

    def _best_cuts(self, binned, node, size, gradient, weight) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(size, -np.inf)
        feature, cut = np.zeros(size, dtype=np.int64), np.full(size, BINS)
        for f in range(binned.shape[1]):
            at = node * BINS + binned[:, f]
            g = np.bincount(at, gradient, size * BINS).reshape(size, BINS).cumsum(axis=1)
            h = np.bincount(at, weight, size * BINS).reshape(size, BINS).cumsum(axis=1)
            g_all, h_all = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + self.least_rows) + (g_all - g) ** 2 / (h_all - h + self.least_rows)
            top = gain.argmax(axis=1)
            better = gain[np.arange(size), top] > best + 1e-12
            best = np.where(better, gain[np.arange(size), top], best)
            feature, cut = np.where(better, f, feature), np.where(better, top, cut)
        return feature, cut

    def probability(self, rows: np.ndarray) -> np.ndarray:
        binned = self._binned(rows)
        score = np.full(len(rows), self.start)
        for splits, leaf in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for feature, cut in splits:
                node = 2 * node + (binned[np.arange(len(rows)), feature[node]] > cut[node])
            score += leaf[node]
        return 1 / (1 + np.exp(-score))
