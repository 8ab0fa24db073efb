"""Compress embeddings to a few bytes each using product quantisation in exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid
in its subspace's codebook, found with a ``neighbour_tree``. Codebooks are trained on all vectors. Vectors
are never shuffled: each task emits one partial sum per centroid, and only the codebooks pass through the
driver. Integer sums are order-independent, so the codes are identical on any cluster.

Codebooks are stored as one integer array of shape (subspaces, centroids, subvector dimension).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    floor,
    forall,
    size,
    transform,
)

from shoalmark.functions.numbers import finite_or_null
from shoalmark.llm.batches import to_binary_array, to_byte_buffer, to_list_array
from shoalmark.llm.neighbour_tree import Node, NearestNeighbourSearch, build_tree

# Fixed-point scale: components are quantised to integer multiples of 1 / SCALE.
SCALE = 1024
MAX_COMPONENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """K-means settings: ``rounds`` iterations in each of ``parts`` subspaces.

    ``entries`` is the number of centroids per codebook, capped at 256 so that an index fits in one byte.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "A code needs at least one part, and from 1 to 256 entries for each"
            )


def quantize_embeddings(embeddings_df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id``, ``label`` and integer ``components``, quantising each component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    All other rows are kept, including duplicates and empty vectors.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = col("vec_id").isNotNull() & forall(
        vector, lambda x: finite_or_null(x).isNotNull()
    )
    components = transform(vector, lambda x: floor(x * scale))
    return embeddings_df.filter(is_valid).select(
        col("vec_id").cast("long"), "label", components.alias("components")
    )


def train_codebooks(
    vectors_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train one codebook per subspace by running k-means on the output of ``quantize_embeddings``.

    Centroids are initialised from the vectors with the smallest ids, with ties broken by components.
    Each iteration sets a centroid to the floored mean of its assigned subvectors; an empty cluster keeps
    its centroid. With fewer vectors than centroids the codebooks are shorter, and with none they are empty.

    Vectors are zero-padded to the maximum length, rounded up to a multiple of the number of subspaces.
    ``vectors_df`` is scanned once per iteration, so pass a materialised table.
    """
    # Find the id cutoff first; otherwise every partition would send its own top vectors to the driver.
    max_seed_id = (
        vectors_df.select("vec_id")
        .orderBy("vec_id")
        .limit(config.entries)
        .agg(F.max("vec_id"))
        .first()[0]
    )
    candidates_df = vectors_df.filter(col("vec_id") <= max_seed_id).select(
        "vec_id", "components"
    )
    seed_rows = candidates_df.orderBy("vec_id", "components").take(config.entries)
    subvector_dim = max(
        1, math.ceil(_validate_and_get_dimension(vectors_df) / config.parts)
    )
    initial_centroids = _split_subvectors(
        pa.array([row.components for row in seed_rows], pa.list_(pa.int64())),
        config.parts,
        subvector_dim,
    )
    codebooks = np.array(initial_centroids)
    for _ in range(config.rounds if seed_rows else 0):
        codebooks = _update_centroids(vectors_df, codebooks)
    return codebooks


def encode_vectors(vectors_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Encode the output of ``quantize_embeddings``, returning ``vec_id``, ``label``, ``code`` and squared ``error``.

    A code has one byte per subspace: the index of the nearest centroid, with ties going to the lowest index.
    Vectors need not come from the training set, but must not exceed the codebooks' total dimension.
    """
    n_subspaces, _, subvector_dim = codebooks.shape
    if (
        _validate_and_get_dimension(
            vectors_df,
            int(np.abs(codebooks).max(initial=0)),
            n_subspaces * subvector_dim,
        )
        > n_subspaces * subvector_dim
    ):
        raise ValueError(
            f"These codebooks take vectors of up to {n_subspaces * subvector_dim} components"
        )
    broadcast_trees = _broadcast_search_trees(vectors_df, codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, searches in _search_batches(
            batches, broadcast_trees.value, subvector_dim
        ):
            codes = np.column_stack([search.indexes for search in searches]).astype(
                np.uint8
            )
            yield (
                batch.drop_columns("components")
                .append_column(
                    "code", to_binary_array(codes, np.arange(len(codes) + 1))
                )
                .append_column(
                    "error", pa.array(sum(search.squares for search in searches))
                )
            )

    schema = f"{vectors_df.select('vec_id', 'label').schema.toDDL()}, code binary, error long"
    return vectors_df.select("vec_id", "label", "components").mapInArrow(encode, schema)


def decode_vectors(
    codes_df: DataFrame, codebooks: np.ndarray, scale: int = SCALE
) -> DataFrame:
    """Return the ``vec_id`` and reconstructed ``embedding`` for each code."""
    n_subspaces, _, subvector_dim = codebooks.shape

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centroids = codebooks[
                np.arange(n_subspaces),
                to_byte_buffer(batch["code"])[0].reshape(-1, n_subspaces),
            ]
            embeddings = to_list_array(
                centroids.ravel() / scale,
                np.arange(len(batch) + 1) * n_subspaces * subvector_dim,
            )
            yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": embeddings})

    return codes_df.select("vec_id", "code").mapInArrow(
        decode, "vec_id long, embedding array<double>"
    )


def _update_centroids(vectors_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated codebooks."""
    broadcast_trees = _broadcast_search_trees(vectors_df, codebooks)
    shape = codebooks.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        counts = np.zeros(shape, np.int64)
        for _, searches in _search_batches(batches, broadcast_trees.value, shape[2]):
            for subspace, search in enumerate(searches):
                np.add.at(sums[subspace], search.indexes, search.queries)
                counts[subspace] += np.bincount(search.indexes, minlength=shape[1])[
                    :, None
                ]
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "total": sums.flat[flat_indices],
                "members": counts.flat[flat_indices],
            }
        )

    partial_sums_df = vectors_df.select("components").mapInArrow(
        compute_partial_sums, "cell long, total long, members long"
    )
    totals_df = partial_sums_df.groupBy("cell").agg(
        F.sum(col("total").cast("decimal(38, 0)")), F.sum("members")
    )
    updated_codebooks = codebooks.copy()
    # Safe to collect: there is at most one row per element of the codebook array.
    for flat_index, total, cluster_size in totals_df.collect():
        updated_codebooks.flat[flat_index] = int(total) // cluster_size
    return updated_codebooks


def _validate_and_get_dimension(
    vectors_df: DataFrame, magnitude: int = 0, dimension: int = 0
) -> int:
    """Return the maximum vector length (at least ``dimension``), raising if a squared distance could overflow int64."""
    agg_exprs = (
        F.max(size("components")),
        F.min(array_min("components")),
        F.max(array_max("components")),
    )
    max_length, min_value, max_value = (
        value or 0 for value in vectors_df.agg(*agg_exprs).first()
    )
    dimension = max(dimension, max_length)
    magnitude = max(magnitude, -min_value, max_value)
    if dimension * (2 * magnitude) ** 2 >= 2**63:
        raise ValueError(
            f"Components of up to {magnitude} overflow a 64-bit squared distance; use a smaller scale"
        )
    return dimension


def _broadcast_search_trees(vectors_df: DataFrame, codebooks: np.ndarray) -> Broadcast:
    """Broadcast one search tree per codebook. Each holds at most 256 centroids regardless of input size."""
    return vectors_df.sparkSession.sparkContext.broadcast(
        [build_tree(centroids) for centroids in codebooks]
    )


def _search_batches(
    batches: Iterable[pa.RecordBatch], trees: list[Node], subvector_dim: int
) -> Iterator[tuple[pa.RecordBatch, list[NearestNeighbourSearch]]]:
    """Yield bounded-size chunks of each batch, with one nearest-neighbour search per subspace."""
    chunk_size = max(1, MAX_COMPONENTS_PER_BATCH // (len(trees) * subvector_dim))
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            yield chunk, list(
                map(
                    NearestNeighbourSearch,
                    trees,
                    _split_subvectors(chunk["components"], len(trees), subvector_dim),
                )
            )


def _split_subvectors(
    vectors: pa.ListArray, n_subspaces: int, subvector_dim: int
) -> list[np.ndarray]:
    """Zero-pad the vectors and split them into one matrix per subspace, with one row per vector."""
    padded = np.zeros((len(vectors), n_subspaces * subvector_dim), np.int64)
    padded[
        np.arange(n_subspaces * subvector_dim)
        < vectors.value_lengths().to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return [
        np.ascontiguousarray(subvectors)
        for subvectors in np.hsplit(padded, n_subspaces)
    ]
