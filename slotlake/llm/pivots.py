"""Exact nearest-centroid search that prunes most distance computations with Ptolemy's inequality.

For any points x, c and pivots p, q in a Euclidean space,

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q).

Each vector's pivot distances are computed once. A lower bound then costs two multiplications per
pivot pair, regardless of dimension (Hetland, "Ptolemaic Indexing", 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A distance is the rounded square root of a rounded integer, and each bound adds a few more
# rounding errors of 2**-53. Subtracting this fraction of the products prevents overestimation.
_FLOAT_TOLERANCE = 2.0**-46
# Number of nearest pivots used to bound each centroid. Each is paired with every other pivot.
_NUM_ANCHORS = 2


def to_overflow_safe_dtype(vectors: np.ndarray) -> np.ndarray:
    """Cast integer ``vectors`` to the narrowest dtype in which squared distances can't overflow."""
    max_abs = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
    max_sq_distance = 4 * max_abs**2 * vectors.shape[1]
    dtype = (
        np.int32
        if max_sq_distance < 2**31
        else np.int64 if max_sq_distance < 2**63 else object
    )
    return vectors.astype(dtype, copy=False)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared distances from ``vectors`` to one vector, or row-wise to ``others``.

    ``vectors`` must already be cast with :func:`to_overflow_safe_dtype`.
    """
    diffs = vectors - others
    return np.einsum("ij,ij->i", diffs, diffs)


@dataclass(frozen=True)
class ClusterAssignment:
    """Each vector's ``cluster`` and squared ``distance``, and the number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    computed: int


class PivotIndex:
    """An index of fixed integer pivots. Their choice affects pruning, but never the result."""

    def __init__(self, points: np.ndarray) -> None:
        self._points = to_overflow_safe_dtype(np.unique(points, axis=0))
        self._between = self.distances(self._points)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to each pivot, for the caller to cache."""
        vectors = to_overflow_safe_dtype(vectors)
        sq_distances = [squared_distances(vectors, point) for point in self._points]
        return np.sqrt(np.stack(sq_distances, axis=1).astype(np.float64))

    def lower_bounds(
        self, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the squared distance between each vector and each centroid."""
        bounds = np.zeros((len(centroids), len(pivot_distances)))
        by_pivot = pivot_distances.T.copy()
        for bound, centroid_distances in zip(bounds, self.distances(centroids)):
            for anchor in np.argsort(centroid_distances)[:_NUM_ANCHORS]:
                for pivot in np.flatnonzero(self._between[anchor]):
                    scaled = centroid_distances / self._between[anchor, pivot]
                    term_a = by_pivot[anchor] * scaled[pivot]
                    term_b = by_pivot[pivot] * scaled[anchor]
                    np.maximum(
                        bound,
                        np.abs(term_a - term_b) - _FLOAT_TOLERANCE * (term_a + term_b),
                        out=bound,
                    )
        return bounds.T**2 * (1 - _FLOAT_TOLERANCE)

    def nearest(
        self, vectors: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> ClusterAssignment:
        """Assign each vector to its nearest centroid, breaking ties by lowest index.

        The centroid with the smallest lower bound is evaluated first. Any other centroid is pruned
        if its bound exceeds the best distance so far.
        """
        bounds = self.lower_bounds(pivot_distances, centroids)
        vectors = to_overflow_safe_dtype(vectors)
        centroids = to_overflow_safe_dtype(centroids)
        initial_cluster = bounds.argmin(axis=1)
        cluster = initial_cluster.copy()
        num_computed = len(vectors)
        min_dists = squared_distances(vectors, centroids[initial_cluster])
        for cluster_id, centroid in enumerate(centroids):
            is_candidate = (bounds[:, cluster_id] <= min_dists.astype(np.float64)) & (
                initial_cluster != cluster_id
            )
            rows = np.flatnonzero(is_candidate)
            dists = squared_distances(vectors[rows], centroid)
            is_better = (dists < min_dists[rows]) | (
                (dists == min_dists[rows]) & (cluster_id < cluster[rows])
            )
            cluster[rows[is_better]], min_dists[rows[is_better]] = (
                cluster_id,
                dists[is_better],
            )
            num_computed += len(rows)
        return ClusterAssignment(
            cluster,
            min_dists.astype(np.promote_types(min_dists.dtype, np.int64)),
            num_computed,
        )
