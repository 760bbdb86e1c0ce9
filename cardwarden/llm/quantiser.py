"""IVF-PQ: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 64
KMEANS_ITERATIONS = 10

# Approximate number of point-to-centroid distances computed per batch.
MAX_PAIRS_PER_BATCH = 1 << 21

# Stops rounding error from excluding a list whose centroid nearly equals the assigned centroid.
ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids (``centres``) and per-subspace residual ``codebooks`` for unit vectors.

    Vectors of a different dimension are truncated or zero-padded, which never increases distances.
    """

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> Quantiser:
        num_subspaces = -(-sample.shape[1] // SUBSPACE_DIMENSIONS)
        points = _pad_or_truncate(sample, num_subspaces * SUBSPACE_DIMENSIONS)
        centroids = _fit_kmeans(points, num_lists)
        residuals = points - centroids[_find_nearest_centroids(points, centroids)[:, 0]]
        return cls(
            centroids,
            np.stack(
                [
                    _fit_kmeans(subspace, CODEWORDS)
                    for subspace in _split_subspaces(residuals)
                ]
            ),
        )

    def encode(
        self, vectors: np.ndarray, num_probes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest lists, PQ codes in the first list and quantisation error."""
        points = _pad_or_truncate(vectors, self.centres.shape[1])
        nearest_lists = _find_nearest_centroids(points, self.centres, num_probes)
        subspaces = _split_subspaces(points - self.centres[nearest_lists[:, 0]])
        codes = np.stack(
            [
                _find_nearest_centroids(*pair)[:, 0]
                for pair in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            nearest_lists,
            codes.T.astype(np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def lists_to_probe(
        self, vectors: np.ndarray, nearest_lists: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a (vector, list) mask of ``nearest_lists`` plus those needed to cover ``radius``.

        Members of two lists lie on opposite sides of the hyperplane halfway between the centroids.
        If two are within ``radius``, one is within ``radius / 2`` of it and probes the other list.
        """
        centroids = self.centres.astype(np.float64)
        sq_norms = (centroids**2).sum(axis=1)
        assigned = nearest_lists[:, :1]
        relative_dists = (
            sq_norms / 2 - _pad_or_truncate(vectors, centroids.shape[1]) @ centroids.T
        )
        relative_dists -= np.take_along_axis(relative_dists, assigned, axis=1)
        centroid_dists = np.sqrt(
            np.maximum(
                sq_norms[assigned]
                + sq_norms
                - 2 * centroids[assigned[:, 0]] @ centroids.T,
                0,
            )
        )
        probe_mask = relative_dists <= radius / 2 * centroid_dists + ROUNDING_TOLERANCE
        np.put_along_axis(probe_mask, nearest_lists, True, axis=1)
        return probe_mask

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact queries to one list's codes via lookup tables."""
        residuals = (
            _pad_or_truncate(queries, self.centres.shape[1]) - self.centres[list_id]
        )
        sq_dists = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subspace, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(axis=1)[
                :, None
            ] - 2 * codebook @ subspace.T
            sq_dists += lookup_table[subspace_codes]
        return np.sqrt(np.maximum(sq_dists, 0)).T


def _pad_or_truncate(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    padding = max(dimensions - vectors.shape[1], 0)
    return np.pad(vectors[:, :dimensions].astype(np.float32), [(0, 0), (0, padding)])


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    """Split points into subvectors, with shape (subspaces, points, SUBSPACE_DIMENSIONS)."""
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indexes of each point's ``k`` nearest centroids, nearest first."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    nearest = []
    for batch in np.array_split(
        points, -(-len(points) * len(centroids) // MAX_PAIRS_PER_BATCH)
    ):
        relative_dists = half_sq_norms - batch @ centroids.T
        if k == 1:
            nearest.append(relative_dists.argmin(axis=1, keepdims=True))
        else:
            nearest.append(relative_dists.argsort(axis=1)[:, :k].copy())
    return np.concatenate(nearest)


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm from the first ``k`` points. The points must be in random order."""
    centroids = points[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
