"""Small gradient-boosted trees in NumPy for scoring inside tasks.

All nodes of one depth share a split, so a tree is a few thresholds and a table
of leaf values, and a row's leaf is the number that its comparisons spell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``splits`` holds (feature, threshold) per depth and tree, ``leaves`` the values."""

    base: float
    splits: list[list[tuple[int, float]]]
    leaves: list[np.ndarray]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        out = np.full(len(rows), self.base, np.float32)
        for splits, values in zip(self.splits, self.leaves):
            leaf = np.zeros(len(rows), np.int64)
            for feature, threshold in splits:
                leaf = leaf * 2 + (columns[feature] > threshold)
            out += values[leaf]
        return out


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3, bins: int = 24, ridge: float = 1.0) -> BoostedTrees:
    """Fits logistic loss by Newton steps over binned features."""
    label = labels.astype(float)
    share = min(max(label.mean(), 1e-3), 1 - 1e-3)
    cuts = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in rows.T]
    binned = [np.searchsorted(cut, column, "left") for cut, column in zip(cuts, rows.T)]
    model = BoostedTrees(float(np.log(share / (1 - share))), [], [])
    logit = np.full(len(label), model.base)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-logit))
        slope, curve = label - chance, chance * (1 - chance)
        leaf, splits = np.zeros(len(label), np.int64), []
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for feature, column in enumerate(binned):
                where, shape = leaf * bins + column, (2**level, bins)
                g = np.bincount(where, slope, 2**level * bins).reshape(shape).cumsum(axis=1)
                h = np.bincount(where, curve, 2**level * bins).reshape(shape).cumsum(axis=1)
                gain = (g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)).sum(axis=0)
                gain = gain[: len(cuts[feature])]
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), feature, int(gain.argmax()))
            _, feature, at = best
            splits.append((feature, float(cuts[feature][at])))
            leaf = leaf * 2 + (binned[feature] > at)
        g, h = np.bincount(leaf, slope, 2**depth), np.bincount(leaf, curve, 2**depth)
        values = (rate * g / (h + ridge)).astype(np.float32)
        model.splits.append(splits)
        model.leaves.append(values)
        logit += values[leaf]
    return model
