"""Isolation forest: rows that random splits single out early are unusual."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EULER = 0.5772156649015329


def average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree over ``n`` rows."""
    n = np.asarray(n, float)
    safe = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(safe - 1) + _EULER) - 2 * (safe - 1) / safe, (n == 2).astype(float))


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays of shape (trees, nodes); the children of node i are 2i+1 and 2i+2.

    A leaf has feature -1 and ``depth`` holds the expected path length of rows that end there.
    """

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    sample: int

    @staticmethod
    def fit(rows: np.ndarray, trees: int = 200, sample: int = 128, seed: int = 7) -> IsolationForest:
        """Grow ``trees`` trees, each on ``sample`` rows drawn from ``rows`` (all of them if fewer)."""
        rows = np.asarray(rows, float)
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        height = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (height + 1) - 1
        feature, cut, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            grow = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])] if sample else []
            while grow:
                node, level, own = grow.pop()
                low, high = own.min(axis=0), own.max(axis=0)
                open_features = np.flatnonzero(high > low)
                if level == height or len(own) < 2 or not len(open_features):
                    depth[tree, node] = level + average_path(len(own))
                    continue
                f = rng.choice(open_features)
                at = rng.uniform(low[f], high[f])
                feature[tree, node], cut[tree, node] = f, at
                left = own[:, f] <= at
                grow += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
        return IsolationForest(feature, cut, depth, sample)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1; about 0.5 for ordinary rows."""
        rows = np.asarray(rows, float)
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[every, f] > cut[node]))
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / max(float(average_path(self.sample)), 1e-9))
