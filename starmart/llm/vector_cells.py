"""Partition vectors into cells with spherical k-means, and find the dense cores of very large duplicate clusters."""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from starmart.llm.batches import lengths_to_offsets
from starmart.llm.sampling import sample_rows

MAX_PRODUCTS_PER_BATCH = 1 << 19
MAX_CORES = 256
# A task compares two blocks at a time. This many float64 values take 16 MB.
MAX_VALUES_PER_BLOCK = 1 << 21

_SAMPLES_PER_CELL = 32
_ITERATIONS = 8
# Sample size for estimating cell overlap. The estimate affects only the search cost.
_OVERLAP_SAMPLE_SIZE = 4096
# Split a large single-cell table into at least this many blocks so that it is processed in parallel.
_MIN_BLOCKS = 8
# Sample size for core detection, and the minimum number of sampled vectors per core.
_SEARCHED_FOR_CORES = 4096
_MIN_SAMPLED_IN_CORE = 8
# Angular tolerance, well above floating-point rounding error.
_EPSILON = 1e-6


class CellIndex(NamedTuple):
    """Index of unit-norm cell ``centroids`` and core ``pivots`` for matching vectors within the angle ``reach``.

    A core contains the vectors within ``reach / 2`` of its pivot, so they all match one another. Its shell contains
    the non-core vectors within ``1.5 * reach``, the only ones that could match a core member. Pivots are more than
    ``2 * reach`` apart, so no match spans two cores. ``n_rows`` is the number of indexed vectors, all of the same
    dimension, and ``overlap`` is the average number of cells within ``reach / 2`` of a vector.
    """

    centroids: np.ndarray
    pivots: np.ndarray
    reach: float
    n_rows: int
    overlap: int = 1

    def block_rows(self, probes: int, min_rows: int) -> int:
        """Return a block size that fits an average cell, as far as ``MAX_VALUES_PER_BLOCK`` allows.

        A vector is shuffled once per block of its cell, and cells grow with the table, so block size must grow too.
        """
        n_cells, dim = self.centroids.shape
        return max(
            min_rows,
            min(
                probes * self.n_rows // max(n_cells, _MIN_BLOCKS),
                MAX_VALUES_PER_BLOCK // dim,
            ),
        )

    def place(self, vectors: pa.Array, probes: int | None) -> list[pa.Array]:
        """Return each vector's cell ids, core id (null if none) and shell ids.

        A vector is assigned to all cells within ``reach / 2`` or, if ``probes`` is set, to that many nearest centroids.
        """
        unit_vectors = to_normalized_matrix(vectors, self.centroids.shape[1])
        if probes is None:
            cells = pa.concat_arrays(
                [
                    _mask_to_indices(mask)
                    for mask in _iter_candidate_cell_masks(
                        unit_vectors, self.centroids, self.reach
                    )
                ]
            )
        else:
            nearest = _find_nearest_centroids(
                unit_vectors, self.centroids, min(probes, len(self.centroids))
            )
            cells = pa.ListArray.from_arrays(
                np.arange(len(nearest) + 1) * nearest.shape[1], nearest.ravel()
            )
        angles = np.arccos(np.clip(unit_vectors @ self.pivots.T, -1, 1))
        in_core = angles < self.reach / 2 - _EPSILON
        in_shell = (angles < 1.5 * self.reach + _EPSILON) & ~in_core.any(
            axis=1, keepdims=True
        )
        return [
            cells,
            pa.array(in_core @ np.arange(len(self.pivots)), mask=~in_core.any(axis=1)),
            _mask_to_indices(in_shell),
        ]


def fit_cell_indexes(
    vectors: DataFrame,
    min_cosine: float,
    min_core_rows: int,
    max_sample_values: int,
    exact: bool,
) -> dict[int, CellIndex]:
    """Fit one index per vector dimension that has at least ``min_core_rows`` rows.

    The training samples share a budget of ``max_sample_values``. An ``exact`` search falls back to a single cell if
    the fitted cells overlap too much to prune half of all pairs.
    """
    counts = vectors.groupBy(size("vector").alias("length")).count()
    row_counts = dict(counts.filter(col("count") >= min_core_rows).collect())
    target_sample_sizes = {
        dim: math.isqrt(n_rows) * _SAMPLES_PER_CELL
        for dim, n_rows in row_counts.items()
    }
    n_values = sum(
        dim * sample_size for dim, sample_size in target_sample_sizes.items()
    )
    indexes = {}
    for dim, n_rows in row_counts.items():
        n_samples = max(
            1, target_sample_sizes[dim] * min(n_values, max_sample_values) // n_values
        )
        sample = sample_rows(
            vectors.filter(size("vector") == dim), n_samples, n_rows
        ).toArrow()
        points = to_normalized_matrix(sample["vector"].combine_chunks(), dim).astype(
            np.float32
        )
        indexes[dim] = _fit(points, n_rows, min_cosine, min_core_rows, exact)
    return indexes


def place_by_length(
    vectors: pa.Array, indexes: Mapping[int, CellIndex], probes: int | None
) -> list[pa.Array]:
    """Apply :meth:`CellIndex.place` using the index for each vector's dimension, or a single cell if there is none."""
    dims = vectors.value_lengths().to_numpy()
    assignments = []
    for dim in np.unique(dims):
        index = indexes.get(dim) or CellIndex(np.eye(1, dim), np.empty((0, dim)), 0, 0)
        assignments.append(index.place(vectors.filter(dims == dim), probes))
    original_order = np.argsort(np.argsort(dims, kind="stable"))
    return [
        pa.concat_arrays(column).take(original_order)
        for column in zip(*assignments, strict=True)
    ]


def _fit(
    points: np.ndarray, n_rows: int, min_cosine: float, min_core_rows: int, exact: bool
) -> CellIndex:
    max_angle = math.acos(min_cosine)
    centroids = _deduplicate_centroids(
        _spherical_k_means(points, min(math.isqrt(n_rows), math.ceil(len(points) / 4))),
        min_cosine,
    )
    pivots = _find_pivots(
        points[:_SEARCHED_FOR_CORES], max_angle, min_core_rows / n_rows
    )
    sample = points[:_OVERLAP_SAMPLE_SIZE]
    cell_fractions = sum(
        mask.sum(axis=0)
        for mask in _iter_candidate_cell_masks(sample, centroids, max_angle)
    ) / len(sample)
    if exact and cell_fractions @ cell_fractions > 0.5:
        return CellIndex(centroids[:1], pivots, max_angle, n_rows)
    return CellIndex(
        centroids, pivots, max_angle, n_rows, math.ceil(cell_fractions.sum())
    )


def _spherical_k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop near-duplicate centroids so that a dense cluster is not compared redundantly in many cells."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < min_cosine
    return centroids[keep_mask]


def _iter_candidate_cell_masks(
    points: np.ndarray, centroids: np.ndarray, max_angle: float
) -> Iterator[np.ndarray]:
    """Yield a point-by-cell mask of candidate cells for each batch of points.

    A cell is a candidate if its boundary with the point's own cell is within ``max_angle / 2`` of the point. The
    midpoint of two matching vectors is within that angle of both, so the cell containing it is a candidate for both.
    """
    centroids = centroids.astype(np.float64)
    squared_norms = (centroids**2).sum(axis=1)
    batch_size = MAX_PRODUCTS_PER_BATCH // len(centroids) + 1
    for start in range(0, len(points), batch_size):
        cosines = points[start : start + batch_size] @ centroids.T
        nearest = cosines.argmax(axis=1)
        distances = np.sqrt(
            np.maximum(
                squared_norms[nearest, None]
                + squared_norms
                - 2 * centroids[nearest] @ centroids.T,
                0,
            )
        )
        yield cosines.max(axis=1, keepdims=True) - cosines <= math.sin(
            max_angle / 2
        ) * distances + _EPSILON


def _mask_to_indices(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true entries in each row."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1]
    )


def _find_pivots(
    points: np.ndarray, max_angle: float, min_fraction: float
) -> np.ndarray:
    """Return well-separated mean directions of clusters with at least ``min_fraction`` of the points, largest first."""
    batches = np.array_split(points, len(points) ** 2 // MAX_PRODUCTS_PER_BATCH + 1)
    is_neighbor = np.concatenate(
        [batch @ points.T >= math.cos(max_angle / math.sqrt(2)) for batch in batches]
    )
    neighbor_counts = is_neighbor.sum(axis=1)
    pivots = np.zeros((0, points.shape[1]))
    for i in np.argsort(-neighbor_counts, kind="stable"):
        if (
            neighbor_counts[i] < max(min_fraction * len(points), _MIN_SAMPLED_IN_CORE)
            or len(pivots) == MAX_CORES
        ):
            break
        if (pivots @ points[i] < math.cos(2 * max_angle)).all():
            pivot = points[is_neighbor[i]].mean(axis=0, dtype=np.float64)
            pivot /= np.linalg.norm(pivot)
            if (pivots @ pivot < math.cos(2 * max_angle)).all():
                pivots = np.vstack([pivots, pivot])
    return pivots


def to_normalized_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert complete vectors of dimension ``dim`` to a matrix of L2-normalized rows. Zero vectors are unchanged."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dim)
    # Dividing by the largest component first keeps the squares from overflowing.
    for norm_order in (np.inf, 2):
        scale = np.linalg.norm(matrix, norm_order, axis=1, keepdims=True)
        np.divide(matrix, scale, out=matrix, where=scale > 0)
    return matrix


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` centroids with the highest cosine similarity to each point."""
    batch_size = MAX_PRODUCTS_PER_BATCH // len(centroids) + 1
    cosine_batches = (
        points[start : start + batch_size].astype(np.float32) @ centroids.T
        for start in range(0, len(points), batch_size)
    )
    return np.concatenate(
        [
            np.argpartition(cosines, -k, axis=1)[:, -k:].copy()
            for cosines in cosine_batches
        ]
    )
