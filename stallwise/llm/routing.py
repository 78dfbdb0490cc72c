"""Clustering of vectors into cells by cosine similarity, used to assign rows to shards and route queries to a few.

Centroids are fitted by spherical k-means (Dhillon and Modha, 2001) on a bounded sample, with at most one centroid per
16 sampled vectors. This keeps them small enough to send to every task, regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from stallwise.llm.batches import slice_by_size

_MIN_SAMPLES_PER_CELL = 16
_MAX_SAMPLES_PER_CELL = 256
_KMEANS_ITERATIONS = 8
_MAX_PRODUCTS_PER_CHUNK = 1 << 22


class Cells(NamedTuple):
    """Cell ids, unit-norm centroids and row counts for the vectors of one dimension."""

    numbers: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def around(cls, centroids: np.ndarray) -> Cells:
        return cls(
            np.arange(len(centroids), dtype=np.int32),
            centroids,
            np.ones(len(centroids), np.int64),
        )

    def ranked(
        self, points: np.ndarray, probes: int, rows: int
    ) -> Iterator[np.ndarray]:
        """Yield each point's ``probes`` nearest cells in order, adding more if they hold fewer than ``rows`` rows."""
        max_cells = min(max(probes, rows), len(self.centres))
        for chunk in slice_by_size(
            np.full(len(points), len(self.centres)), _MAX_PRODUCTS_PER_CHUNK
        ):
            distances = -points[chunk] @ self.centres.T
            best = np.argpartition(distances, max_cells - 1, axis=1)[:, :max_cells]
            best = np.take_along_axis(
                best,
                np.take_along_axis(distances, best, axis=1).argsort(axis=1),
                axis=1,
            )
            preceding_rows = np.cumsum(self.sizes[best], axis=1) - self.sizes[best]
            counts = np.maximum((preceding_rows < rows).sum(axis=1), probes)
            yield from (
                cell_ids[:count] for cell_ids, count in zip(self.numbers[best], counts)
            )


def fit_cells(
    vectors: DataFrame, cell_size: int, max_sample_values: int
) -> dict[int, Cells]:
    """Fit cells of about ``cell_size`` rows for each ``dimension`` that has enough rows for more than one cell.

    At most ``max_sample_values`` vector components are collected in total. If that sample is too small for the target
    number of cells, fewer and larger cells are fitted.
    """
    counts = dict(vectors.groupBy("dimension").count().collect())
    cells_by_dimension = {}
    for dimension, count in counts.items():
        max_samples = min(
            count, max_sample_values * count // sum(counts.values()) // dimension
        )
        n_cells = min(
            math.ceil(count / cell_size), max_samples // _MIN_SAMPLES_PER_CELL
        )
        if n_cells > 1:
            sample_size = min(max_samples, n_cells * _MAX_SAMPLES_PER_CELL)
            sample = draw(
                vectors.filter(f"dimension = {dimension}"), count, sample_size
            ).toArrow()
            if len(sample):
                cells_by_dimension[dimension] = _k_means(
                    _l2_normalize(as_matrix(sample["vector"])), n_cells
                )
    return cells_by_dimension


def draw(vectors: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` of the ``n_rows`` input rows deterministically, regardless of partitioning."""
    row_hash = xxhash64(lit("sample"), "id", "vector")
    return (
        vectors.filter(pmod(row_hash, lit(max(n_rows, 1))) < 2 * sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def nearest_cells(cells: Mapping[int, Cells], probes: int = 1, rows: int = 1) -> Column:
    """Apply ``Cells.ranked`` to the ``vector`` column. Vectors whose dimension has no fitted cells go to cell 0."""

    @arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        routes = [np.zeros(1, np.int32)] * len(vectors)
        for dimension in cells.keys() & set(lengths.tolist()):
            indices = np.flatnonzero(lengths == dimension)
            points = _l2_normalize(as_matrix(pa.chunked_array([vectors.take(indices)])))
            for index, cell_ids in zip(
                indices, cells[dimension].ranked(points, probes, rows)
            ):
                routes[index] = cell_ids
        return pa.array(routes, pa.list_(pa.int32()))

    return route("vector")


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _k_means(points: np.ndarray, n_clusters: int) -> Cells:
    """Run spherical k-means, deduplicating points first so that a frequent vector does not attract many centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    cells = Cells.around(points[:n_clusters])
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(cells.centres)
        np.add.at(sums, np.concatenate(list(cells.ranked(points, 1, 1))), points)
        cells = Cells.around(
            _l2_normalize(
                np.where(sums.any(axis=1, keepdims=True), sums, cells.centres)
            )
        )
    return cells


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    rescaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)).astype(
        np.float32
    )
