"""Clustering of vectors into cells by direction, and nearest-cell lookup."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffmill.llm.batches import list_array_to_matrix

CLUSTERING_ITERATIONS = 8
DOT_PRODUCTS_PER_BATCH = 1 << 22


class Cells(NamedTuple):
    """Cell ids and their centroid matrix, keyed by vector dimension."""

    by_width: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, sample: pa.ChunkedArray, n_cells: int) -> "Cells":
        """Cluster vectors with spherical k-means. The sample must be in random order."""
        by_dimension = {}
        for _, vectors in _group_by_dimension(sample):
            points = _l2_normalize(vectors).astype(np.float32)
            centroids = points[: -(-n_cells * len(points) // len(sample))]
            for _ in range(CLUSTERING_ITERATIONS):
                sums = centroids.copy()
                np.add.at(
                    sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points
                )
                centroids = _l2_normalize(sums)
            by_dimension[points.shape[1]] = (np.arange(len(centroids)), centroids)
        return cls(by_dimension)

    @classmethod
    def of(cls, cell_ids: np.ndarray, centroids: pa.ChunkedArray) -> "Cells":
        """Build cells from existing ids and centroids."""
        return cls(
            {
                matrix.shape[1]: (cell_ids[rows], matrix)
                for rows, matrix in _group_by_dimension(centroids)
            }
        )

    def nearest(
        self, vectors: pa.Array | pa.ChunkedArray, count: int
    ) -> list[np.ndarray]:
        """Return up to ``count`` same-dimension cells per vector, by descending inner product."""
        nearest_ids = [np.zeros(0, np.int32)] * len(vectors)
        for rows, matrix in _group_by_dimension(vectors):
            if matrix.shape[1] in self.by_width:
                cell_ids, centroids = self.by_width[matrix.shape[1]]
                for row, indices in zip(
                    rows,
                    _find_nearest_centroids(_l2_normalize(matrix), centroids, count),
                ):
                    nearest_ids[row] = cell_ids[indices].astype(np.int32)
        return nearest_ids

    def nearest_to(self, vector_col: str, count: int) -> Column:
        """Apply :meth:`nearest` to a vector column."""

        @F.arrow_udf("array<int>")
        def nearest_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(self.nearest(vectors, count), pa.list_(pa.int32()))

        return nearest_cells(vector_col)


def compute_centroid(vectors: np.ndarray) -> np.ndarray:
    """Return the vector with the mean direction and mean L2 norm of ``vectors``."""
    directions = _l2_normalize(vectors)
    return (
        _l2_normalize(directions.sum(axis=0))
        * (vectors * directions).sum(axis=1).mean()
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, list_array_to_matrix(vectors.take(rows))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(vectors.dtype).tiny
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=-1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), tiny)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    def top_k_indices(dot_products: np.ndarray) -> np.ndarray:
        if count == 1:
            return dot_products.argmax(axis=1, keepdims=True)
        return np.argsort(-dot_products, axis=1, kind="stable")[:, :count].copy()

    chunks = np.array_split(
        points, len(points) * len(centroids) // DOT_PRODUCTS_PER_BATCH + 1
    )
    return np.concatenate([top_k_indices(chunk @ centroids.T) for chunk in chunks])
