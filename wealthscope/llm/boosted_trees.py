"""Histogram gradient-boosted trees for a yes/no label, scored without recursion.

Values are cut into quantile bins once; each tree level then needs only the sums of
gradients and curvatures per node, feature and bin.  A fitted model is three arrays,
each tree a complete binary tree in heap order (children of node i at 2i+1 and 2i+2),
so scoring moves all rows through all trees one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right where value > threshold
    leaf: np.ndarray  # trees x leaves, in log-odds

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 per row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        depth = int(self.leaf.shape[1]).bit_length() - 1
        for _ in range(depth):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        odds = self.base + self.leaf[trees, node - (self.leaf.shape[1] - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 5.0
) -> Trees:
    """Fit on rows ``x`` with labels 0 or 1.  Without rows, or with one label only,
    the model scores every row alike: 0.5, or a value near that label."""
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if not n or y.min() == y.max():
        return Trees(base, feature, threshold, leaf)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    odds = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            here, width_at = (1 << level) - 1, 1 << level
            best = np.zeros(width_at)
            for f, cut in enumerate(cuts):
                if not len(cut):
                    continue
                place = (node - here) * bins + binned[:, f]
                g, h = (np.bincount(place, w, width_at * bins).reshape(width_at, bins).cumsum(axis=1) for w in (slope, curve))
                gl, hl, ga, ha = g[:, : len(cut)], h[:, : len(cut)], g[:, -1:], h[:, -1:]
                gain = gl**2 / (hl + ridge) + (ga - gl) ** 2 / (ha - hl + ridge) - ga**2 / (ha + ridge)
                at = gain.argmax(axis=1)
                top = gain[np.arange(width_at), at]
                better = np.flatnonzero(top > best + 1e-9)
                best[better] = top[better]
                feature[t, here + better], threshold[t, here + better] = f, cut[at[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + ridge)
        odds += leaf[t, at]
    return Trees(base, feature, threshold, leaf)
