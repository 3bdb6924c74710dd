"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays.

Every tree is complete: node i has children 2i + 1 and 2i + 2, so scoring is a
few vectorised steps over all rows and trees. A node that needs no split sends
all rows left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray  # trees by inner nodes
    threshold: np.ndarray  # trees by inner nodes; larger values go right
    leaf: np.ndarray  # trees by leaves
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        tree, row = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.base + self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def _leaf(gradient, weight, low, high):
    return np.clip(-gradient / (weight + 1.0), low, high)


def fit_trees(
    x: np.ndarray, y: np.ndarray, directions: tuple[int, ...], *, trees: int = 60, depth: int = 3, bins: int = 32, rate: float = 0.2
) -> Trees:
    """Trees for the log-odds of ``y`` (0 or 1) given the features ``x``.

    A feature with direction 1 may only raise the result as it grows, one with -1
    only lower it, one with 0 is free.
    """
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, bins) / bins)) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    sign = np.array(directions)[None, :, None]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(n, base)
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            nodes = 2**level
            g, h = (
                np.stack([np.bincount(node * bins + binned[:, f], v, nodes * bins).reshape(nodes, bins) for f in range(width)], axis=1)
                for v in (gradient, weight)
            )
            g_left, h_left = g.cumsum(axis=2), h.cumsum(axis=2)
            g_all, h_all = g_left[:, :, -1:], h_left[:, :, -1:]
            limits = low[:, None, None], high[:, None, None]
            left, right = _leaf(g_left, h_left, *limits), _leaf(g_all - g_left, h_all - h_left, *limits)
            gain = g_left**2 / (h_left + 1) + (g_all - g_left) ** 2 / (h_all - h_left + 1) - g_all**2 / (h_all + 1)
            allowed = (h_left > 1) & (h_all - h_left > 1) & ((right - left) * sign >= 0)
            for f, e in enumerate(edges):
                allowed[:, f, len(e) :] = False
            gain = np.where(allowed, gain, 0).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            f, cut = best // bins, best % bins
            split = gain[np.arange(nodes), best] > 1e-6
            at = np.arange(nodes)
            feature[tree, nodes - 1 : 2 * nodes - 1] = np.where(split, f, 0)
            threshold[tree, nodes - 1 : 2 * nodes - 1] = [edges[a][b] if s else np.inf for a, b, s in zip(f, cut, split, strict=True)]
            middle = (left[at, f, cut] + right[at, f, cut]) / 2
            way = np.where(split, np.array(directions)[f], 0)
            low = np.stack([np.where(way < 0, middle, low), np.where(way > 0, middle, low)], axis=1).ravel()
            high = np.stack([np.where(way > 0, middle, high), np.where(way < 0, middle, high)], axis=1).ravel()
            node = 2 * node + (split[node] & (binned[np.arange(n), f[node]] > cut[node]))
        g, h = (np.bincount(node, v, inner + 1) for v in (gradient, weight))
        leaves[tree] = rate * _leaf(g, h, low, high)
        margin += leaves[tree][node]
    return Trees(feature, threshold, leaves, base)
