"""Partition the unit sphere into cells with spherical k-means and find the cells that may hold a vector's neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from shoalmark.llm.batches import to_list_array, sizes_to_offsets

# Maximum number of similarities a task computes in one matrix multiplication.
MAX_MATMUL_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity search settings. Two vectors match if their cosine similarity is at least ``threshold``.

    One cell is created per ``cell_size`` vectors, capped so that the centroid matrix has at most
    ``centroid_values`` elements. Centroids are fitted in ``iterations`` steps on about ``samples_per_cell``
    sampled vectors each. Cells larger than ``overfull * cell_size`` are split by the same method.
    Regardless of its final size, each cell is compared in blocks of ``block_size``.

    If two matching vectors are in different cells, one lies within half their distance of the boundary.
    Vectors are replicated across boundaries within ``reach`` times that bound, so ``reach=1`` guarantees
    full recall.
    """

    threshold: float = 0.98
    reach: float = 0.6
    cell_size: int = 1024
    centroid_values: int = 1 << 23
    samples_per_cell: int = 64
    iterations: int = 4
    block_size: int = 1024
    seed: int = 0
    overfull: int = 8

    @property
    def margin(self) -> float:
        """Maximum distance from a home cell boundary at which a vector is replicated to the adjacent cell."""
        return self.reach * math.sqrt(2 - 2 * self.threshold) / 2

    @property
    def visitor_margin(self) -> float:
        """Subcell boundary margin for replicas, where the bound is the full match distance rather than half."""
        return 2 * self.margin

    def is_central(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Flag vectors within half the threshold angle of their centroid. Within a cell, these all match each other."""
        return (vectors * centroids).sum(axis=1) > math.sqrt(
            (1 + self.threshold) / 2
        ) + 1e-12


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero embeddings of equal dimension to a matrix of L2-normalised rows."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(
    sample: DataFrame, num_cells: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit centroids to the ``embedding`` column with Lloyd's algorithm, initialised from rows sampled by hash.

    Only centroids are collected to the driver.
    """
    initial_rows = sample.orderBy(xxhash64(lit(seed + 1), "vec_id"), "vec_id").limit(
        num_cells
    )
    centroids = to_unit_vectors(initial_rows.select("embedding").toArrow()["embedding"])
    for _ in range(iterations if len(centroids) > 1 else 0):
        centroids = update_centroids(centroids, _sum_vectors_by_cell(sample, centroids))
    return centroids


def update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each cell's normalised vector sum as its new centroid. Empty cells keep their current centroid."""
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier one is at least ``threshold``.

    Keeping them would only split a cluster of near duplicates across cells.
    """
    chunk_size = max(1, MAX_MATMUL_ELEMENTS // len(centroids))
    duplicate_masks = [
        np.tril(
            centroids[start : start + chunk_size] @ centroids.T >= threshold, start - 1
        ).any(axis=1)
        for start in range(0, len(centroids), chunk_size)
    ]
    return centroids[~np.concatenate(duplicate_masks)]


def find_nearby_cells(
    vectors: np.ndarray, centroids: np.ndarray, margin: float | np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each vector's home (nearest) cell and a list of its nearby cells.

    The list includes the home cell and every cell whose boundary with it is within ``margin`` of the vector.
    """
    home_cells, counts, nearby_cells = [], [], []
    margins = np.broadcast_to(margin, len(vectors))[:, None]
    for chunk, chunk_margins in zip(
        _split_into_chunks(vectors, len(centroids)),
        _split_into_chunks(margins, len(centroids)),
    ):
        similarities = chunk @ centroids.T
        nearest = similarities.argmax(axis=1)
        distances = np.sqrt(np.maximum(2 - 2 * centroids[nearest] @ centroids.T, 0))
        is_nearby = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= chunk_margins * distances + 1e-12
        )
        home_cells.append(nearest)
        counts.append(is_nearby.sum(axis=1))
        nearby_cells.append(np.nonzero(is_nearby)[1])
    return np.concatenate(home_cells), to_list_array(
        np.concatenate(nearby_cells), sizes_to_offsets(np.concatenate(counts))
    )


def _split_into_chunks(vectors: np.ndarray, num_cells: int) -> list[np.ndarray]:
    return np.array_split(
        vectors, min(len(vectors), 1 + len(vectors) * num_cells // MAX_MATMUL_ELEMENTS)
    )


def _sum_vectors_by_cell(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum each cell's vectors, using fixed-point arithmetic so the result is independent of summation order."""
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(broadcast_centroids.value.shape, np.int64)
        for batch in batches:
            for chunk in _split_into_chunks(
                to_unit_vectors(batch["embedding"]), len(sums)
            ):
                np.add.at(
                    sums,
                    (chunk @ broadcast_centroids.value.T).argmax(axis=1),
                    (chunk * 2**30).astype(np.int64),
                )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "part": sums.ravel()[nonzero_indices]}
        )

    partial_sums = sample.select("embedding").mapInArrow(
        sum_partition, "place long, part long"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    broadcast_centroids.destroy()
    sums = np.zeros(centroids.size)
    sums[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return sums.reshape(centroids.shape)
