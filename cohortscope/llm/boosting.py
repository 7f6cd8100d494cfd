"""Gradient-boosted trees for two classes, over a bounded sample in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: split feature and bound per inner node, value per leaf.

    They add to what is believed beforehand: ``prior`` times the first feature.
    """

    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray
    start: float
    prior: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = self.start + self.prior * x[:, 0] if len(x) else np.zeros(0)
        rows = np.arange(len(x))
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves, strict=True):
            at = np.zeros(len(x), dtype=np.int64)
            while len(at) and at[0] < len(features):
                at = 2 * at + 1 + (x[rows, features[at]] > bounds[at])
            out += leaves[at - len(features)]
        return out


def boosted(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32,
            prior: float = 0.0) -> Trees:
    """Fit to features ``x`` and labels ``y`` (0 or 1) by Newton steps on the logistic loss."""
    share = min(max(float(y.mean()), 0.01), 0.99) if len(y) else 0.5
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start, prior)
    if not len(y):
        return out
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], axis=1)
    guess = start + prior * x[:, 0]
    for t in range(trees):
        p = 1 / (1 + np.exp(-guess))
        slope, curve = y - p, p * (1 - p) + 1e-6
        at = np.zeros(len(y), dtype=np.int64)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best = 1e-6
            for f, cut in enumerate(cuts):
                g = np.cumsum(np.bincount(binned[here, f], slope[here], len(cut) + 1))
                h = np.cumsum(np.bincount(binned[here, f], curve[here], len(cut) + 1))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                i = int(gain[:-1].argmax()) if len(cut) else 0
                if len(cut) and gain[i] > best:
                    best, out.features[t, node], out.bounds[t, node] = gain[i], f, cut[i]
            at[here] = 2 * node + 1 + (x[here, out.features[t, node]] > out.bounds[t, node])
        leaf = at - inner
        out.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        guess += out.leaves[t][leaf]
    return out
