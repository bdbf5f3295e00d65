"""Gradient-boosted oblivious trees: all nodes at a level share one split, so scoring is a few array comparisons."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 16
_L2_REGULARIZATION = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with split ``features`` and ``thresholds`` per (tree, level) and ``leaves`` values per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample. ``columns`` has shape (features, samples)."""
        margins = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            leaf = np.zeros(columns.shape[1], np.uint8)
            for feature, threshold in zip(features, thresholds, strict=True):
                leaf += leaf + (columns[feature] > threshold)
            margins += leaves.take(leaf)
        return margins


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Compute a feature's bin edges: midpoints between distinct values if there are few, else between quantiles."""
    levels = np.unique(values)
    if len(levels) > _BINS:
        levels = np.unique(
            [
                levels[0],
                *np.quantile(values[values > levels[0]], np.linspace(0, 1, _BINS - 1)),
            ]
        )
    return np.append(
        (levels[1:] + levels[:-1]) / 2, np.full(_BINS - len(levels) + 1, np.inf)
    ).astype(np.float32)


def _find_best_split(
    bin_ids: np.ndarray, weights: list[np.ndarray], shape: tuple[int, int, int]
) -> tuple[int, int]:
    """Return the (feature, bin) split with the highest gain across all leaves. ``shape`` is (leaves, features, bins)."""
    grad, hess = (
        np.bincount(bin_ids.ravel(), w, np.prod(shape)).reshape(shape).cumsum(axis=2)
        for w in weights
    )
    gain = grad**2 / (hess + _L2_REGULARIZATION) + (grad[..., -1:] - grad) ** 2 / (
        hess[..., -1:] - hess + _L2_REGULARIZATION
    )
    return np.unravel_index(gain.sum(axis=0).argmax(), shape[1:])


def fit_boosted_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    trees: int = 150,
    depth: int = 6,
    learning_rate: float = 0.3,
    rows_per_tree: int = 3000,
    seed: int = 42,
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting. Each tree selects splits on rows sampled by gradient magnitude."""
    rng = np.random.default_rng(seed)
    edges = np.array([_bin_thresholds(values) for values in columns])
    bins = np.column_stack(list(map(np.searchsorted, edges, columns))).astype(np.uint8)
    splits_shape = (trees, depth)
    model = BoostedTrees(
        np.zeros(splits_shape, int),
        np.zeros(splits_shape, np.float32),
        np.zeros((trees, 2**depth)),
    )
    margins = np.zeros(len(labels))
    for tree in range(trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            np.abs(residuals) * (rows_per_tree / np.abs(residuals).sum()), 1
        )
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        bin_ids = bins[sample] + _BINS * np.arange(len(columns))
        weights = [
            np.repeat(values[sample] / sample_probs[sample], len(columns))
            for values in (residuals, hessians)
        ]
        leaf = np.zeros(len(labels), int)
        for level in range(depth):
            feature, split = _find_best_split(
                bin_ids + leaf[sample, None] * edges.size,
                weights,
                (2**level, *edges.shape),
            )
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                edges[feature, split],
            )
            leaf += leaf + (columns[feature] > edges[feature, split])
        residual_sums, hessian_sums = (
            np.bincount(leaf, values, 2**depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        margins += model.leaves[tree][leaf]
    return model
