"""An inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook, and each pair of centroids defines a cell. Two codebooks
of 1,000 centroids therefore yield a million cells for only 2,000 distance computations per vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_KMEANS_ITERATIONS = 12
_CHUNK_ROWS = 2048
_CALIBRATION_PAIRS = 4096
MAX_PIVOTS = 256
_MIN_CLIQUE_ROWS = 16


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64, avoiding overflow and underflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to each centroid, minus that to its nearest centroid."""
    distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = np.unique(points[:k], axis=0)
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_excess_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _order_centroids_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursively splitting them along their first principal component."""
    if len(centroids) < 3:
        return centroids
    centred = centroids - centroids.mean(axis=0)
    projections = centred @ np.linalg.svd(centred, full_matrices=False).Vh[0]
    halves = np.split(
        centroids[projections.argsort()], [2 ** (len(centroids) - 1).bit_length() // 2]
    )
    return np.vstack([_order_centroids_by_locality(half) for half in halves])


def find_dense_clusters(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of the sample's large, dense clusters and the vectors outside them."""
    pivots = []
    is_unassigned = np.ones(len(sample), bool)
    for candidate, is_near in enumerate(sample[:MAX_PIVOTS] @ sample.T >= min_cosine):
        if (
            is_unassigned[candidate]
            and (is_near & is_unassigned).sum() >= _MIN_CLIQUE_ROWS
        ):
            pivots.append(
                normalize_rows(sample[is_near].mean(axis=0, keepdims=True))[0]
            )
            is_unassigned &= sample @ pivots[-1] < min_cosine
    return np.reshape(pivots, (-1, sample.shape[1])), sample[is_unassigned]


@dataclass(frozen=True)
class MultiIndex:
    """A fitted multi-index: codebooks, a probing margin and the centres of dense clusters.

    A vector probes every cell whose squared distance is within ``slack`` of its nearest cell's.
    Vectors with a cosine similarity of at least ``closeness`` to the same pivot are guaranteed to
    meet the similarity threshold with each other.
    """

    codebooks: tuple[np.ndarray, ...]
    slack: float
    pivots: np.ndarray
    closeness: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, cells: int, threshold: float, recall: float
    ) -> MultiIndex:
        """Fit about ``cells`` cells to a shuffled sample of unit vectors of even dimension."""
        min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
        pivots, unclustered = find_dense_clusters(sample, min_cosine)
        # Replace each dense cluster with its pivot. Otherwise it would attract most of the
        # centroids and be fragmented into tiny cells.
        sample = np.vstack([unclustered, pivots])
        codebook_size = math.ceil(math.sqrt(cells))
        halves = np.hsplit(sample, 2)
        codebooks = tuple(
            _order_centroids_by_locality(_kmeans(half, codebook_size))
            for half in halves
        )
        index = cls(codebooks, 0.0, pivots, min_cosine)
        return replace(index, slack=index._slack_for(sample, threshold, recall))

    def _half_gaps(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(map(_excess_distances, np.hsplit(vectors, 2), self.codebooks))

    def _slack_for(self, sample: np.ndarray, threshold: float, recall: float) -> float:
        """Calibrate the slack to reach ``recall`` on the hardest pairs, those at the threshold."""
        if recall >= 1:
            return float(np.finfo(float).max)
        rng = np.random.default_rng(0)
        queries, targets = rng.choice(sample, (2, _CALIBRATION_PAIRS))
        # Rotate each query towards another sample vector, a direction in which the data varies.
        targets += 1e-3 * rng.standard_normal(targets.shape)
        orthogonal = normalize_rows(
            targets - (targets * queries).sum(axis=1, keepdims=True) * queries
        )
        neighbours = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
        pair_indices = np.arange(len(queries))
        forward_slack = 0
        reverse_slack = 0
        for query_gaps, neighbour_gaps in zip(
            self._half_gaps(queries), self._half_gaps(neighbours)
        ):
            forward_slack += query_gaps[pair_indices, neighbour_gaps.argmin(axis=1)]
            reverse_slack += neighbour_gaps[pair_indices, query_gaps.argmin(axis=1)]
        return float(np.quantile(np.minimum(forward_slack, reverse_slack), recall))

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probed cells, grouped by vector and nearest first, and the count per vector.

        Implements the multi-sequence algorithm, advancing all vectors by one step per iteration.
        With the centroids of both halves sorted by distance, the probed cells form a prefix of each
        grid row, so the nearest unprobed cell always directly follows one of those prefixes.
        """
        gaps = self._half_gaps(vectors)
        first_order, second_order = (half.argsort(axis=1) for half in gaps)
        first_gaps, second_gaps = (np.sort(half, axis=1) for half in gaps)
        second_gaps = np.pad(second_gaps, ((0, 0), (0, 1)), constant_values=np.inf)
        cursors = np.zeros(first_gaps.shape, np.intp)
        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            rows = slice(len(vector_indices) + 1)
            frontier = (
                first_gaps[active, rows]
                + second_gaps[active[:, None], cursors[active, rows]]
            )
            within_slack = frontier.min(axis=1) <= self.slack
            active = active[within_slack]
            row = frontier.argmin(axis=1)[within_slack]
            column = second_order[active, cursors[active, row]]
            vector_indices.append(active)
            cells.append(first_order[active, row] * len(self.codebooks[1]) + column)
            cursors[active, row] += 1
        vector_indices = np.concatenate(vector_indices)
        cells = np.concatenate(cells)
        return cells[np.argsort(vector_indices, kind="stable")], np.bincount(
            vector_indices
        )

    def cliques(self, vectors: np.ndarray) -> np.ma.MaskedArray:
        """Return the index of the first pivot close to each vector, masked if there is none."""
        is_close = np.pad(vectors @ self.pivots.T >= self.closeness, ((0, 0), (0, 1)))
        return np.ma.masked_array(is_close.argmax(axis=1), ~is_close.any(axis=1))
