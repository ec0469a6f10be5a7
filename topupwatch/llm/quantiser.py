"""Product quantisation of unit vectors with inverted lists (Jégou, Douze and Schmid, TPAMI 2011).

Each vector is assigned to the inverted list of its nearest coarse centroid. Its *residual* is split
into subspaces, and each subvector is encoded as the one-byte index of its nearest codeword.

A coarse centroid is the sum of two learnt vectors, so a sample large enough to train a thousand of each
yields a million lists (Babenko and Lempitsky, "Efficient indexing of billion-scale datasets", CVPR 2016).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_EXAMPLES_PER_CENTROID = 16
_CODEWORDS = 256
_CODEBOOK_EXAMPLES = 32 * _CODEWORDS
_ITERATIONS = 8
_DISTANCES_PER_BLOCK = 2**20
_ROUNDING_TOLERANCE = 1e-6


class CoarseCentroids:
    """Two-level coarse centroids. List ``i * len(shifts) + j`` has centroid ``anchors[i] + shifts[j]``."""

    def __init__(self, anchors: np.ndarray, shifts: np.ndarray):
        anchors = anchors.astype(np.float64)
        shifts = shifts.astype(np.float64)
        self.count = len(anchors) * len(shifts)
        self.width = anchors.shape[1]
        self._anchors, self._shifts = anchors, shifts
        self._squares = (
            (anchors**2).sum(axis=1, keepdims=True)
            + 2 * anchors @ shifts.T
            + (shifts**2).sum(axis=1)
        )

    def of(self, lists: np.ndarray | int) -> np.ndarray:
        """Return the centroids of the given lists."""
        anchor_idx, shift_idx = np.divmod(lists, len(self._shifts))
        return self._anchors[anchor_idx] + self._shifts[shift_idx]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ``k`` nearest lists for each vector, sorted by distance."""
        results = []
        for block in _iter_block_slices(len(vectors), self.count):
            distances = self._distances(vectors[block])
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            results.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
                )
            )
        return np.concatenate(results)

    def probes(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and a bitmask of the lists to probe.

        A list is probed if its boundary with the assigned list is within ``margin`` of the vector. That
        boundary is the hyperplane halfway between their centroids. The assigned list's bit is always set.
        """
        assignments, bitmasks = [], []
        for block in _iter_block_slices(len(vectors), self.count):
            distances = self._distances(vectors[block])
            assigned = distances.argmin(axis=1)
            centroid_dists = np.sqrt(
                (
                    self._distances(self.of(assigned))
                    + self._squares.ravel()[assigned, None]
                ).clip(0)
            )
            excess = distances - distances.min(axis=1, keepdims=True)
            assignments.append(assigned)
            bitmasks.append(
                np.packbits(
                    excess <= 2 * margin * centroid_dists + _ROUNDING_TOLERANCE, axis=1
                )
            )
        return np.concatenate(assignments), np.concatenate(bitmasks)

    def reaches(
        self,
        vectors: np.ndarray,
        assignments: np.ndarray,
        lists: np.ndarray,
        margin: float,
    ) -> np.ndarray:
        """Return whether each vector is within ``margin`` of its assigned list's boundary with any of ``lists``."""
        list_ids, inverse = np.unique(assignments, return_inverse=True)
        centroids = self.of(list_ids)
        targets = self.of(lists)
        centroid_dists = np.sqrt(
            (
                _distances(centroids, targets)
                + (centroids**2).sum(axis=1, keepdims=True)
            ).clip(0)
        )
        excess = _distances(vectors, targets) - np.take_along_axis(
            _distances(vectors, centroids), inverse[:, None], 1
        )
        return (
            excess <= 2 * margin * centroid_dists[inverse] + _ROUNDING_TOLERANCE
        ).any(axis=1)

    def _distances(self, vectors: np.ndarray) -> np.ndarray:
        dot_products = (vectors @ self._anchors.T)[:, :, None] + (
            vectors @ self._shifts.T
        )[:, None]
        return (self._squares - 2 * dot_products).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids, one codebook per subspace, and the ``radius`` within which every pair must be compared."""

    centres: CoarseCentroids
    codebooks: np.ndarray
    radius: float

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and its probe bitmask for :func:`is_probed`.

        Vectors in different lists lie on opposite sides of the boundary between those lists. If they are
        within ``radius`` of each other, at least one is within ``radius / 2`` of the boundary and probes
        the other's list, regardless of the data distribution.
        """
        return self.centres.probes(vectors, self.radius / 2)

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the residual codes and the reconstruction error of each vector."""
        residuals = self._residual_parts(vectors, lists)
        codes = np.array(
            [
                _find_nearest_centroids(part, codebook)
                for part, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def asymmetric_distances(
        self, codes: np.ndarray, queries: np.ndarray, lists: np.ndarray | int
    ) -> np.ndarray:
        """Return squared distances from the encoded vectors in ``lists`` (rows) to exact queries (columns).

        Vectors are decoded by codebook lookup, then one matrix multiplication sums over all subspaces.
        """
        subspaces, codewords, subspace_dim = self.codebooks.shape
        residuals = self.codebooks.reshape(-1, subspace_dim).take(
            codes + codewords * np.arange(subspaces), axis=0
        )
        left, right = (
            np.ones((len(rows), subspaces * subspace_dim + 2), np.float32)
            for rows in (codes, queries)
        )
        left[:, 2:], right[:, 2:] = (
            residuals.reshape(len(codes), -1) + self.centres.of(lists),
            queries,
        )
        left[:, 0], right[:, 1] = (
            np.einsum("vd,vd->v", side[:, 2:], side[:, 2:]) for side in (left, right)
        )
        left[:, 2:] *= -2
        return left @ right.T

    def _residual_parts(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> np.ndarray:
        return _split_subspaces(
            (vectors - self.centres.of(lists)).astype(np.float32), len(self.codebooks)
        )


def is_probed(bitmasks: np.ndarray, lists: np.ndarray | int) -> np.ndarray:
    """Return whether each vector (rows) probes each of ``lists`` (columns), given its probe bitmask."""
    return bitmasks[:, lists >> 3] & np.uint8(128 >> (lists & 7)) > 0


def fit_quantiser(
    sample: np.ndarray, lists: int, subspaces: int, cosine: float
) -> Quantiser:
    """Fit a quantiser on shuffled unit vectors whose dimension is a multiple of ``subspaces``.

    Every pair with a similarity of at least ``cosine`` is guaranteed to be compared; the sample only
    affects the number of extra candidate pairs. The number of inverted lists is approximately ``lists``,
    capped at ``(len(sample) // 16) ** 2``.
    """
    sample = sample.astype(np.float32)
    max_centroids = max(len(sample) // _EXAMPLES_PER_CENTROID, 1)
    num_shifts = min(math.ceil(lists / max_centroids), max_centroids)
    anchors = _fit_k_means(sample, min(math.ceil(lists / num_shifts), max_centroids))
    centroids = CoarseCentroids(
        anchors,
        _fit_k_means(
            sample - anchors[_find_nearest_centroids(sample, anchors)], num_shifts
        ),
    )
    examples = sample[-_CODEBOOK_EXAMPLES:]
    residuals = (examples - centroids.of(centroids.nearest(examples, 1)[:, 0])).astype(
        np.float32
    )
    codebooks = np.array(
        [
            _fit_k_means(part, _CODEWORDS)
            for part in _split_subspaces(residuals, subspaces)
        ]
    )
    return Quantiser(centroids, codebooks, math.sqrt(2 - 2 * cosine))


def _split_subspaces(vectors: np.ndarray, num_subspaces: int) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), num_subspaces, -1).swapaxes(0, 1)
    )


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each vector's squared norm."""
    return (centroids**2).sum(axis=1) - vectors @ (2 * centroids).T


def _iter_block_slices(num_rows: int, num_centroids: int) -> Iterator[slice]:
    """Yield row slices small enough for each block's distance matrix to fit in memory."""
    block_size = max(_DISTANCES_PER_BLOCK // num_centroids, 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = _iter_block_slices(len(vectors), len(centroids))
    return np.concatenate(
        [_distances(vectors[block], centroids).argmin(axis=1) for block in blocks]
    )


def _fit_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    centroids = vectors[:k].copy()
    for _ in range(_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
