"""Exact nearest-centroid search for integer vectors, using equal-average equal-variance pruning.

With ``d`` dimensions, means ``m`` and deviations ``v`` (the norm of the mean-centred vector), the squared distance
between a vector and a centroid is at least ``d (m - m')² + (v - v')²`` (Baek, Jeon and Sung, "A fast encoding
algorithm for vector quantization", IEEE Signal Processing Letters 4, 1997). Centroids are sorted by mean and visited
outward from the vector's mean. The scan ends when the first term alone exceeds the best distance so far, and a centroid
is pruned when the sum of both terms does. Exact integer distances are computed only for the remaining centroids.
"""

from typing import NamedTuple

import numpy as np

# Means and deviations are floats. Their gaps are reduced by this fraction of the vectors' magnitude, which far exceeds
# any rounding error, so a lower bound never prunes the nearest centroid or one that ties with it.
_ROUNDING_MARGIN = 1e-9


class NearestCentroidResult(NamedTuple):
    """Per vector: the index of its nearest centroid, the squared distance, and the number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: np.ndarray


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> NearestCentroidResult:
    """Find each vector's nearest centroid in one vectorized outward scan. Ties go to the lowest centroid index.

    Distances are 64-bit integers when they cannot overflow, and Python integers otherwise.
    """
    n_vectors, n_dims = vectors.shape
    max_diff = max_abs(vectors) + max_abs(centroids)
    exact_dtype = np.int64 if n_dims * max_diff**2 < 2**63 else object
    margin = _ROUNDING_MARGIN * max_diff * n_dims**0.5
    (means, deviations), (centroid_means, centroid_deviations) = _compute_moments(
        vectors
    ), _compute_moments(centroids)
    by_mean = np.argsort(centroid_means, kind="stable")
    # Infinite sentinels make a scan that reaches either end continue in the other direction.
    padded_means = np.concatenate([[-np.inf], centroid_means[by_mean], [np.inf]])
    right = np.searchsorted(padded_means, means)
    left = right - 1

    best = NearestCentroidResult(
        np.full(n_vectors, -1),
        np.zeros(n_vectors, exact_dtype),
        np.zeros(n_vectors, np.int64),
    )
    upper_bounds = np.full(n_vectors, np.inf)
    active = np.arange(n_vectors)
    for _ in centroids:
        left_gaps = means[active] - padded_means[left[active]]
        right_gaps = padded_means[right[active]] - means[active]
        mean_bounds = np.maximum(np.minimum(left_gaps, right_gaps) - margin, 0) ** 2
        is_active = mean_bounds <= upper_bounds[active]
        active = active[is_active]
        mean_bounds = mean_bounds[is_active]
        moves_left = (left_gaps <= right_gaps)[is_active]
        if not len(active):
            break
        centroid_ids = by_mean[np.where(moves_left, left[active], right[active]) - 1]
        left[active] -= moves_left
        right[active] += ~moves_left

        deviation_gaps = np.maximum(
            np.abs(deviations[active] - centroid_deviations[centroid_ids]) - margin, 0
        )
        is_candidate = mean_bounds + deviation_gaps**2 <= upper_bounds[active]
        rows = active[is_candidate]
        clusters = centroid_ids[is_candidate]
        differences = vectors[rows].astype(exact_dtype, copy=False) - centroids[
            clusters
        ].astype(exact_dtype, copy=False)
        distances = (differences * differences).sum(axis=1)
        wins_tie = (distances == best.distance[rows]) & (clusters < best.cluster[rows])
        is_better = (
            (best.n_measured[rows] == 0) | (distances < best.distance[rows]) | wins_tie
        )
        best.n_measured[rows] += 1
        best.cluster[rows[is_better]] = clusters[is_better]
        best.distance[rows[is_better]] = upper_bounds[rows[is_better]] = distances[
            is_better
        ]
    return best


def max_abs(integers: np.ndarray) -> int:
    """Return the maximum absolute value."""
    return max(int(integers.max(initial=0)), -int(integers.min(initial=0)))


def _compute_moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's mean, scaled by ``sqrt(d)`` so that gaps are Euclidean distances, and its deviation."""
    values = vectors.astype(np.float64)
    means = values.mean(axis=1)
    return means * values.shape[1] ** 0.5, np.linalg.norm(
        values - means[:, None], axis=1
    )
