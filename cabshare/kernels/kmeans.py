"""Weighted k-means on a compact summary of the data."""

import numpy as np

_SEED_TRIALS = 8
_MAX_ITERATIONS = 100


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, float]:
    """Return up to ``k`` centres and their cost for distinct ``points``, using greedy k-means++."""
    if len(points) <= k:
        return points, 0.0
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    min_sq_dist = _squared_distances(points, centres)[:, 0]
    while len(centres) < k:
        probabilities = weights * min_sq_dist / (weights @ min_sq_dist)
        candidates = points[rng.choice(len(points), _SEED_TRIALS, p=probabilities)]
        candidate_sq_dist = np.minimum(
            _squared_distances(points, candidates), min_sq_dist[:, None]
        )
        best = np.argmin(weights @ candidate_sq_dist)
        centres = np.vstack([centres, candidates[best]])
        min_sq_dist = candidate_sq_dist[:, best]

    for _ in range(_MAX_ITERATIONS):
        sq_dist = _squared_distances(points, centres)
        labels = sq_dist.argmin(axis=1)
        cluster_weights = np.bincount(labels, weights, k)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, weights * coords, k) for coords in points.T]
        )
        means = np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres, float(weights @ sq_dist.min(axis=1))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - centres[:, axis]) ** 2
        for axis in range(points.shape[1])
    )
