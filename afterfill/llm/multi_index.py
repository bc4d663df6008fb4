"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own k-means codebook. A cell is a pair of codewords, so two small codebooks
give a fine grid. The multi-sequence algorithm visits cells in order of distance without sorting the whole grid.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

_CALIBRATION_QUERIES = 4000
_DENSE_CLUSTER_CANDIDATES = 512
_EPSILON = 1e-9


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first (``front``) and second (``back``) half of each vector."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> "MultiIndex":
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_k_means(half, min(n_codewords, len(sample))) for half in halves))

    @property
    def width(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the nearest cell of every vector, then the second nearest, and so on through the whole grid.

        With both codebooks sorted by distance, the frontier holds the nearest unvisited column of each grid row. The
        next cell is the frontier entry with the smallest distance.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _relative_squared_distances(half, codebook)
            for half, codebook in zip(halves, (self.front, self.back))
        ]
        front_codes, back_codes = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        front_dists, back_dists = (np.sort(dists, axis=1) for dists in distances)
        back_dists = np.column_stack([back_dists, np.full(len(vectors), np.inf)])
        vector_ids = np.arange(len(vectors))
        next_columns = np.zeros(front_dists.shape, np.int64)
        frontier = front_dists + back_dists[:, :1]
        for _ in range(len(self.front) * len(self.back)):
            row = frontier.argmin(axis=1)
            column = next_columns[vector_ids, row]
            yield front_codes[vector_ids, row] * len(self.back) + back_codes[
                vector_ids, column
            ]
            next_columns[vector_ids, row] = column + 1
            frontier[vector_ids, row] = (
                front_dists[vector_ids, row] + back_dists[vector_ids, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        return np.column_stack(list(islice(self.traverse(vectors), n_cells)))

    def cells_for_recall(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many cells a search must probe to reach ``recall`` for neighbours at exactly ``cosine``.

        Neighbours at the threshold are the worst case. They are synthesised by rotating sample vectors towards each
        other, which follows the data distribution, and in random directions. Both sets must reach the target recall.
        """
        rng = np.random.default_rng(0)
        queries, targets = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_QUERIES))
        ]
        noise = rng.normal(size=queries.shape)
        neighbour_cells = []
        for direction in (targets + 1e-6 * noise, noise):
            orthogonal = normalise_rows(
                direction - queries * (direction * queries).sum(axis=1, keepdims=True)
            )
            neighbour_cells.append(
                next(
                    self.traverse(
                        cosine * queries + np.sqrt(1 - cosine**2) * orthogonal
                    )
                )
            )
        is_found = np.zeros((len(neighbour_cells), len(queries)), bool)
        n_cells = 0
        for n_cells, cells in enumerate(self.traverse(queries), 1):
            is_found |= cells == neighbour_cells
            if is_found.mean(axis=1).min() >= recall:
                break
        return n_cells


@dataclass(frozen=True)
class Crowds:
    """Centroids of large, dense clusters of vectors, which would otherwise cause skew in their cells.

    By the triangle inequality, vectors within half the threshold angle of a centroid (cosine ``inner``) all match each
    other, and none of them matches a vector more than 1.5 times that angle from the centroid (cosine ``outer``).
    """

    centres: np.ndarray
    inner: float
    outer: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float, min_members: float) -> "Crowds":
        angle = np.arccos(threshold)
        centroids = []
        is_unassigned = np.ones(len(sample), bool)
        inner = np.cos(angle / 2) + _EPSILON
        outer = np.cos(min(1.5 * angle, np.pi)) - _EPSILON
        for candidates in np.array_split(sample[:_DENSE_CLUSTER_CANDIDATES], 8):
            for is_near in candidates @ sample.T >= inner:
                if (is_near & is_unassigned).sum() >= min_members:
                    centroids.extend(
                        normalise_rows(
                            sample[is_near & is_unassigned].sum(axis=0, keepdims=True)
                        )
                    )
                    is_unassigned &= ~is_near & (sample @ centroids[-1] < inner)
        return cls(np.reshape(centroids, (-1, sample.shape[1])), inner, outer)

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two vector-by-cluster masks: members (at most one cluster each) and non-members within ``outer``."""
        cosines = vectors @ self.centres.T
        is_member = (cosines >= self.inner) & (
            (cosines >= self.inner).cumsum(axis=1) == 1
        )
        return is_member, (cosines >= self.outer) & ~is_member


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert lists to zero-padded float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def normalise_rows(rows: np.ndarray, width: int | None = None) -> np.ndarray:
    """L2-normalise the rows, first truncating or padding them to ``width`` if given. Zero rows stay zero."""
    if width:
        rows = np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(
    points: np.ndarray, n_codewords: int, n_iterations: int = 12
) -> np.ndarray:
    codebook = points[:n_codewords].copy()
    for _ in range(n_iterations):
        chunks = np.array_split(points, len(points) // 2048 + 1)
        nearest = np.concatenate(
            [
                _relative_squared_distances(chunk, codebook).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=n_codewords)
        np.add.at(sums, nearest, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook
