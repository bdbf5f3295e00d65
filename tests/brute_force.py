"""Brute-force reference implementations for validating the Spark metrics and models on small inputs."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def hash_bucket(key: object) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100


def sort_by_frequency_desc(values: Iterable[str]) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def design(
    rows: Sequence[Mapping],
    train_rows: Sequence[Mapping],
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
):
    """Build the design matrix for ``rows``, one-hot encoding with the categories in ``train_rows``."""
    categories = [
        (name, value)
        for name in categorical_cols
        for value in sort_by_frequency_desc(row[name] for row in train_rows)
    ]
    vectors = [
        [row[name] == value for name, value in categories]
        + [row[name] for name in numeric_cols]
        for row in rows
    ]
    return np.array(vectors, float)


def auc(is_positive: Sequence[bool], scores: Sequence[float]) -> float | None:
    """Compute the area under the ROC curve by comparing every positive-negative pair."""
    is_positive = np.array(is_positive, bool)
    scores = np.array(scores, float)
    margins = scores[is_positive, None] - scores[~is_positive]
    return float((np.sign(margins) + 1).mean() / 2) if margins.size else None


def silhouette(points, labels: Sequence) -> float | None:
    """Compute the mean silhouette score from all pairwise squared Euclidean distances."""
    points, labels = np.array(points, float), np.array(labels, object)
    cluster_masks = {label: labels == label for label in set(labels)}
    if len(cluster_masks) < 2:
        return None
    scores = []
    for point, point_label in zip(points, labels):
        distances = ((points - point) ** 2).sum(axis=1)
        num_peers = cluster_masks[point_label].sum() - 1
        intra_dist = distances[cluster_masks[point_label]].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_peers and intra_dist != inter_dist
            else 0.0
        )
    return float(np.mean(scores))


def sum_of_squares(points) -> float:
    """Return the sum of squared distances to the mean."""
    points = np.array(points, float)
    return float(((points - points.mean(axis=0)) ** 2).sum())


def unexplained_variance_ratio(points, labels: Sequence) -> float:
    """Return the within-cluster sum of squares divided by the total sum of squares."""
    points, labels = np.array(points, float), np.array(labels)
    return sum(
        sum_of_squares(points[labels == label]) for label in set(labels)
    ) / sum_of_squares(points)


def standardize(points):
    points = np.array(points, float)
    return (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)


def find_nearest_centroids(points, centroids):
    """Return the index of each point's nearest centroid and the squared distance to it."""
    distances = np.stack(
        [
            ((np.array(points, float) - centroid) ** 2).sum(axis=1)
            for centroid in centroids
        ],
        axis=1,
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def _softmax(features, weights):
    logits = np.column_stack([np.zeros(len(features)), features @ weights])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def maximum_likelihood_probabilities(x_train, y_train: Sequence[int], x_test):
    """Fit a logistic regression with Newton's method and return the class probabilities for ``x_test``."""
    mean = x_train.mean(axis=0)
    std = x_train.std(axis=0).clip(min=1e-12)
    x_train, x_test = (
        np.column_stack([np.ones(len(x)), (x - mean) / std]) for x in (x_train, x_test)
    )
    targets = np.eye(max(y_train) + 1)[list(y_train)][:, 1:]
    weights = np.zeros((x_train.shape[1], targets.shape[1]))
    for _ in range(40):
        probs = _softmax(x_train, weights)[:, 1:]
        curvature = probs[:, :, None] * (np.eye(targets.shape[1]) - probs[:, None, :])
        hessian = np.einsum(
            "ni,nj,nab->iajb", x_train, x_train, curvature, optimize=True
        ).reshape(weights.size, -1)
        step = np.linalg.solve(
            hessian + 1e-6 * np.eye(weights.size),
            (x_train.T @ (targets - probs)).ravel(),
        )
        weights += step.reshape(weights.shape) / max(1.0, np.abs(step).max())
    return _softmax(x_test, weights)
