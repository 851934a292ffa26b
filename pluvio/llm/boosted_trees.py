"""Gradient-boosted decision trees for two classes, kept as flat numpy arrays.

All trees are complete and of one depth, so a node's children are found by
arithmetic and a whole batch of rows walks each tree in ``depth`` array steps.
A monotonic constraint of +1 (-1) on a feature means that raising it alone
never lowers (raises) the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right above it
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(grad, hess, low, high, signs, l2):
    """For each node the feature and bin with the largest gain, from histograms
    (nodes x features x bins), and the values of both sides there."""
    gl, hl = np.cumsum(grad, 2), np.cumsum(hess, 2)
    gr, hr = gl[:, :, -1:] - gl, hl[:, :, -1:] - hl
    bound = lambda g, h: np.clip(-g / (h + l2), low[:, None, None], high[:, None, None])
    worth = lambda g, h, w: -(g * w + 0.5 * (h + l2) * w * w)
    wl, wr = bound(gl, hl), bound(gr, hr)
    g, h = gl[:, :, -1:], hl[:, :, -1:]
    gain = worth(gl, hl, wl) + worth(gr, hr, wr) - worth(g, h, bound(g, h))
    gain[(signs[None, :, None] * (wr - wl) < 0) | (hl < 1e-3) | (hr < 1e-3)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(1)
    feature, cut = np.unravel_index(best, gain.shape[1:])
    nodes = np.arange(len(gain))
    return flat[nodes, best], feature, cut, wl[nodes, feature, cut], wr[nodes, feature, cut]


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64, l2: float = 2.0) -> BoostedTrees:
    """Fit to labels 0 and 1. With one class only, or no rows, the score is constant."""
    signs = np.asarray(signs)
    n, width = x.shape if x.ndim == 2 else (0, len(signs))
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(feature[:0], threshold[:0], leaf[:0], base)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)  # a value equal to an edge goes left of it
    place = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(width)], 1)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high, value = np.array([-np.inf]), np.array([np.inf]), np.zeros(1)
        for level in range(depth):
            count, first = 2**level, 2**level - 1
            histogram = lambda v: np.stack(
                [np.bincount(node * bins + place[:, f], v, count * bins).reshape(count, bins) for f in range(width)], 1
            )
            gain, best, cut, left, right = _best_splits(histogram(grad), histogram(hess), low, high, signs, l2)
            split = gain > 1e-6
            whole = np.clip(-np.bincount(node, grad, count) / (np.bincount(node, hess, count) + l2), low, high)
            left, right = np.where(split, left, whole), np.where(split, right, whole)
            feature[t, first : first + count] = np.where(split, best, 0)
            at = edges[np.minimum(cut, bins - 2), best]
            threshold[t, first : first + count] = np.where(split, at, np.inf)
            goes_right = split[node] & (place[np.arange(n), best[node]] > cut[node])
            node = 2 * node + goes_right
            middle, sign = (left + right) / 2, np.where(split, signs[best], 0)
            low = np.stack([np.where(sign < 0, np.maximum(low, middle), low), np.where(sign > 0, np.maximum(low, middle), low)], 1).ravel()
            high = np.stack([np.where(sign > 0, np.minimum(high, middle), high), np.where(sign < 0, np.minimum(high, middle), high)], 1).ravel()
            value = np.stack([left, right], 1).ravel()
        leaf[t] = rate * value
        total += leaf[t][node]
    return BoostedTrees(feature, threshold, leaf, base)
