"""Gradient-boosted trees for one probability, fitted and scored in numpy.

Trees are kept flattened in node arrays, so that a batch of rows is scored by all trees at
once. A feature may be constrained to only raise (+1) or only lower (-1) the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Node arrays of all trees: a row at node i goes to ``low[i]`` when its value of
    ``feature[i]`` is at most ``cut[i]``, else to ``high[i]``; a leaf leads to itself."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        if len(self.roots) and len(x):
            at = np.tile(self.roots, (len(x), 1))
            rows = np.arange(len(x))[:, None]
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.cut[at], self.low[at], self.high[at])
            total += self.value[at].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3,
               rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least: float = 2.0) -> Forest:
    """Fit to rows ``x`` and labels ``y`` (0 or 1) by second-order boosting of the log loss.

    Splits are taken among ``bins`` quantiles of each feature. ``least`` is the smallest sum
    of second derivatives in a leaf. Without rows the forest answers 0.5; with one class only,
    it has no trees and answers the smoothed share of that class.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(np.unique(y)) < 2:
        trees = 0
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if trees else []
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1) if trees else None
    width = bins + 1
    total = np.full(len(y), base)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, left: int, floor: float, roof: float) -> int:
        def best(gs, hs):
            return np.clip(-gs / (hs + ridge), floor, roof)

        def gain(gs, hs, v):
            return -(gs * v + 0.5 * (hs + ridge) * v * v)

        i = len(nodes)
        sum_g, sum_h = g[rows].sum(), h[rows].sum()
        here = float(best(sum_g, sum_h))
        nodes.append([0, 0.0, i, i, here * rate])
        found = None
        if left:
            keys = binned[rows] + np.arange(x.shape[1]) * width
            shape = (x.shape[1], width)
            of = lambda v: np.bincount(keys.ravel(), np.repeat(v[rows], x.shape[1]), shape[0] * width)
            low_g, low_h = (np.cumsum(of(v).reshape(shape), axis=1)[:, :-1] for v in (g, h))
            low, high = best(low_g, low_h), best(sum_g - low_g, sum_h - low_h)
            won = gain(low_g, low_h, low) + gain(sum_g - low_g, sum_h - low_h, high) - gain(sum_g, sum_h, here)
            won[(low_h < least) | (sum_h - low_h < least)] = -np.inf
            won[(high - low) * monotonic[:, None] < 0] = -np.inf
            f, b = np.unravel_index(int(np.argmax(won)), won.shape)
            if won[f, b] > 1e-6:
                found = f, b, (low[f, b] + high[f, b]) / 2
        if found is None:
            total[rows] += here * rate
            return i
        f, b, middle = found
        below = binned[rows, f] <= b
        low_limits = high_limits = (floor, roof)
        if monotonic[f] > 0:
            low_limits, high_limits = (floor, middle), (middle, roof)
        elif monotonic[f] < 0:
            low_limits, high_limits = (middle, roof), (floor, middle)
        nodes[i][:2] = [f, cuts[f][b]]
        nodes[i][2] = grow(rows[below], g, h, left - 1, *low_limits)
        nodes[i][3] = grow(rows[~below], g, h, left - 1, *high_limits)
        return i

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), depth, -np.inf, np.inf))
    flat = np.array(nodes, dtype=float).reshape(-1, 5)
    whole = flat[:, [0, 2, 3]].astype(np.int64)
    return Forest(base, depth, np.array(roots, dtype=np.int64), whole[:, 0], flat[:, 1], whole[:, 1], whole[:, 2], flat[:, 4])
