"""Split oversized cells with hierarchical k-means to keep cells small as the number of vectors grows.

Top-level centroids are broadcast, which limits their number. Subcell centroids are fitted on a
bounded sample in a single task and replicated only to the blocks of the parent cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoalmark.llm.batches import to_list_array, mix_hash64
from shoalmark.llm.cells import (
    CosineSearchConfig,
    deduplicate_centroids,
    update_centroids,
    find_nearby_cells,
    to_unit_vectors,
)
from shoalmark.operators.joins import broadcast_if_small, prepare_for_skew_join
from shoalmark.sources import Saver

MAX_SUBCELLS = 64


def split_oversized_cells(
    assignments: DataFrame, search: CosineSearchConfig, save: Saver
) -> DataFrame:
    """Split oversized cells level by level, updating each vector's ``home``, ``cells`` and ``central``.

    A cell is not split if it is so dense that splitting would not halve its number of candidate pairs.
    """
    while (oversized_cells := save(_find_oversized_cells(assignments, search))).count():
        splits = save(_fit_subcell_centroids(assignments, oversized_cells, search))
        if not splits.count():
            break
        assignments = save(
            _apply_reassignments(
                assignments, _compute_reassignments(assignments, splits, search)
            )
        )
    return assignments


def _find_oversized_cells(
    assignments: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Find cells above the size limit. Central vectors do not count, as they are never compared with each other."""
    is_home_cell = col("cell") == col("home")
    return (
        assignments.select("home", "central", explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(
            count_if(is_home_cell).alias("residents"),
            count_if(is_home_cell & ~col("central")).alias("scattered"),
            ceil(count("*") / search.block_size).alias("blocks"),
        )
        .filter(col("scattered") > search.overfull * search.cell_size)
        .withColumn(
            "pieces",
            least(ceil(col("residents") / search.cell_size), lit(MAX_SUBCELLS)),
        )
    )


def _fit_subcell_centroids(
    assignments: DataFrame, oversized_cells: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Return the serialised subcell ``centroids`` and the number of ``blocks`` for each ``cell`` worth splitting."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(sample.sort_by("draw")["embedding"])
        centroids = vectors[: sample["pieces"][0].as_py()]
        for _ in range(search.iterations):
            sums = np.zeros_like(centroids)
            np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
            centroids = update_centroids(centroids, sums)
        centroids = deduplicate_centroids(centroids, search.threshold)
        sizes = np.bincount(
            find_nearby_cells(vectors, centroids, search.margin)[1].flatten().to_numpy()
        )
        split = sample.select(["cell", "blocks"])[:1].append_column(
            "centroids", pa.array([centroids.tobytes()])
        )
        return split if 2 * sizes @ sizes < len(vectors) ** 2 else split[:0]

    sample_modulus = greatest(
        floor(col("residents") / (col("pieces") * search.samples_per_cell)), lit(1)
    )
    samples = (
        assignments.select("vec_id", "embedding", col("home").alias("cell"))
        .join(broadcast_if_small(oversized_cells), "cell")
        .withColumn("draw", xxhash64(lit(search.seed), "cell", "vec_id"))
        .filter(pmod("draw", sample_modulus) == 0)
    )
    return (
        prepare_for_skew_join(samples)
        .groupBy("cell")
        .applyInArrow(fit_cell, "cell long, blocks long, centroids binary")
    )


def _compute_reassignments(
    assignments: DataFrame, splits: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Assign each member of a split cell (``divided``) to its subcells (``entered``).

    Vectors whose home cell was split also get a new home cell.
    """

    def reassign_block(block: pa.Table, split: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        vectors = to_unit_vectors(block["embedding"])
        cell = split["cell"].to_numpy()
        centroids = np.frombuffer(split["centroids"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        subcell_ids = mix_hash64(
            mix_hash64(cell.view(np.uint64))
            + np.arange(1, len(centroids) + 1, dtype=np.uint64)
        )
        subcell_ids = subcell_ids.view(np.int64)
        is_replica = block["home"].to_numpy() != cell
        home_cells, nearby_cells = find_nearby_cells(
            vectors,
            centroids,
            np.where(is_replica, search.visitor_margin, search.margin),
        )
        return pa.table(
            {
                "vec_id": block["vec_id"],
                "divided": block["cell"],
                "entered": to_list_array(
                    subcell_ids[nearby_cells.flatten().to_numpy()],
                    nearby_cells.offsets.to_numpy(),
                ),
                "new_home": pa.array(subcell_ids[home_cells], mask=is_replica),
                "new_central": pa.array(
                    search.is_central(vectors, centroids[home_cells]), mask=is_replica
                ),
            }
        )

    members = (
        assignments.select(
            "vec_id", "embedding", "home", explode("cells").alias("cell")
        )
        .join(broadcast_if_small(splits.select("cell", "blocks")), "cell")
        .withColumn("block", pmod(xxhash64("vec_id"), "blocks"))
        .drop("blocks")
    )
    block = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    centroids = splits.select("cell", "centroids", block)
    return (
        members.groupBy("cell", "block")
        .cogroup(centroids.groupBy("cell", "block"))
        .applyInArrow(
            reassign_block,
            "vec_id long, divided long, entered array<long>, new_home long, new_central boolean",
        )
    )


def _apply_reassignments(assignments: DataFrame, reassignments: DataFrame) -> DataFrame:
    updates = reassignments.groupBy("vec_id").agg(
        collect_list("divided").alias("divided"),
        flatten(collect_list("entered")).alias("entered"),
        F.max("new_home").alias("new_home"),
        F.max("new_central").alias("new_central"),
    )
    updated_cols = {
        "home": coalesce("new_home", "home"),
        "cells": coalesce(concat(array_except("cells", "divided"), "entered"), "cells"),
        "central": coalesce("new_central", "central"),
    }
    return (
        assignments.join(updates, "vec_id", "left")
        .withColumns(updated_cols)
        .select(assignments.columns)
    )
