"""Find near-duplicate embeddings using k-means cells and blocked cosine similarity, keeping one per group.

Each vector is assigned to its nearest (*home*) cell and replicated to cells with a nearby boundary.
Vectors in their home cell are compared with all members of that cell, one *tile* (a pair of bounded
blocks) at a time. Each tile emits match counts and a spanning forest rather than individual pairs.
Identical vectors are deduplicated first and weighted by their count. A large group of vectors close to
a centroid forms a *clique* (the ``clump`` column), whose matches are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.numbers import zero_if_null
from shoalmark.llm.cell_division import split_oversized_cells
from shoalmark.llm.cells import (
    CosineSearchConfig,
    deduplicate_centroids,
    fit_centroids,
    find_nearby_cells,
    to_unit_vectors,
)
from shoalmark.llm.components import connected_components
from shoalmark.operators.joins import broadcast_if_small, prepare_for_skew_join
from shoalmark.sources import Saver, materialize, working_tables

CELL_ASSIGNMENT_COLUMNS = ("home", "cells", "central")
TILE_KEY = ("label", "cell", "low", "high")


def find_similar_vectors(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per ``vec_id`` with its match count (``n_links``), the smallest id in its component
    (``component_id``), and whether it is the component's representative (``kept``).

    Only vectors with the same ``label`` and dimension are compared, in double precision. A vector has no
    matches if it is null, empty or zero, contains a null or non-finite element, or has a null label.
    Duplicate rows count as one vector. Rows with a null id are dropped, and other columns are ignored.
    """
    rows = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), "label", "embedding"
    )
    digest = struct(
        *(
            xxhash64(lit(salt), "label", "embedding").alias(salt)
            for salt in ("first", "second")
        )
    )
    valid_df = rows.filter(
        col("label").isNotNull() & _is_finite_nonzero(col("embedding"))
    ).withColumn("digest", digest)
    with working_tables(embeddings.sparkSession) as save:
        digests = save(valid_df.groupBy("vec_id").agg(F.min("digest").alias("digest")))
        canonical_ids = save(
            digests.groupBy("digest").agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
        )
        vectors = save(
            valid_df.drop("vec_id")
            .dropDuplicates(["digest"])
            .join(canonical_ids, "digest")
            .drop("digest")
        )
        assignments = split_oversized_cells(
            save(_assign_cells(vectors, search, save)), search, save
        )
        members = _members(assignments, search.block_size)
        edges = save(
            _compare_within_tiles(
                _replicate_to_tiles(members), search.threshold
            ).unionByName(_build_clique_edges(members))
        )
        roots = connected_components(
            edges.filter("node != root").select("node", "root"), save
        )
        match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = materialize(
            digests.join(canonical_ids.withColumnRenamed("vec_id", "node"), "digest")
            .join(
                prepare_for_skew_join(match_counts.join(roots, "node", "left")),
                "node",
                "left",
            )
            .select(
                "vec_id",
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("root", "node").alias("component_id"),
            )
        )
    component_id = coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id")
        .distinct()
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _assign_cells(
    vectors: DataFrame, search: CosineSearchConfig, save: Saver
) -> DataFrame:
    """Add each vector's ``home`` cell, all its assigned ``cells``, and a ``central`` flag.

    A vector is central if it is within half the threshold angle of its centroid. Vectors that do not
    have the most common dimension are initially assigned to one cell per dimension.
    """
    vector_dim = size("embedding")
    fallback_cell = -vector_dim.cast("long")
    fallback_df = vectors.withColumns(
        {"home": fallback_cell, "cells": array(fallback_cell), "central": lit(False)}
    )
    most_common = (
        vectors.groupBy(vector_dim.alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return fallback_df
    common_dim, count = most_common
    common_dim_df = vectors.filter(vector_dim == common_dim)
    num_cells = max(
        1,
        min(math.ceil(count / search.cell_size), search.centroid_values // common_dim),
    )
    sample_modulus = max(1, count // max(num_cells * search.samples_per_cell, 1000))
    sample = save(
        common_dim_df.filter(
            pmod(xxhash64(lit(search.seed), "vec_id"), lit(sample_modulus)) == 0
        )
    )
    centroids = deduplicate_centroids(
        fit_centroids(sample, num_cells, search.iterations, search.seed),
        search.threshold,
    )
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_unit_vectors(batch["embedding"])
            home_cells, nearby_cells = find_nearby_cells(
                unit_vectors, broadcast_centroids.value, search.margin
            )
            is_central = search.is_central(
                unit_vectors, broadcast_centroids.value[home_cells]
            )
            yield pa.record_batch(
                [*batch.columns, home_cells, nearby_cells, is_central],
                [*batch.schema.names, *CELL_ASSIGNMENT_COLUMNS],
            )

    assignments = common_dim_df.mapInArrow(
        assign_partition,
        f"{common_dim_df.schema.toDDL()}, home long, cells array<long>, central boolean",
    )
    return assignments.unionByName(fallback_df.filter(vector_dim != common_dim))


def _members(vectors: DataFrame, block_size: int) -> DataFrame:
    """Return one row per vector and ``cell``, with any clique statistics (``clump``) and the non-clique ``blocks`` count."""
    is_central = col("central") & (col("cell") == col("home"))
    members = vectors.withColumn("cell", explode("cells")).withColumn(
        "central", is_central
    )
    clique_stats = struct(
        count_if("central").alias("size"),
        ceil(count_if("central") / block_size).alias("blocks"),
        total("copies", col("central")).alias("copies"),
        F.min(when(col("central"), col("vec_id"))).alias("first"),
    )
    large_cells = (
        members.groupBy("label", "cell")
        .agg(
            F.count("*").alias("size"),
            when(count_if("central") > block_size, clique_stats).alias("clump"),
        )
        .filter(col("size") > block_size)
        .select(
            "label",
            "cell",
            "clump",
            ceil((col("size") - zero_if_null("clump.size")) / block_size).alias(
                "blocks"
            ),
        )
    )
    return members.join(
        broadcast_if_small(materialize(large_cells)), ["label", "cell"], "left"
    ).withColumns(
        {
            "blocks": greatest("blocks", lit(1)),
            "in_clump": col("central") & col("clump").isNotNull(),
        }
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block.

    Clique blocks are numbered last and are never paired with each other.
    """
    num_blocks = col("blocks")
    in_clique = col("in_clump")
    id_hash = xxhash64("vec_id")
    block = when(in_clique, num_blocks + pmod(id_hash, col("clump.blocks"))).otherwise(
        pmod(id_hash, num_blocks)
    )
    num_partners = when(in_clique, num_blocks).otherwise(
        num_blocks + zero_if_null("clump.blocks")
    )
    return (
        members.select(
            "*",
            block.alias("block"),
            explode(sequence(lit(0), num_partners - 1)).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("clump")
        .repartition(*TILE_KEY)
    )


def _build_clique_edges(members: DataFrame) -> DataFrame:
    match_count = (col("clump.copies") - col("copies")).alias("links")
    return members.filter("in_clump").select(
        col("vec_id").alias("node"), match_count, col("clump.first").alias("root")
    )


def _compare_within_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        adjacency = _build_adjacency_matrix(tile, threshold)
        ids = tile["vec_id"].to_numpy()
        matched_rows = np.flatnonzero(adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(matched_rows, matched_rows)]
        match_counts = np.einsum(
            "ij,j->i", adjacency, tile["copies"].to_numpy()[matched_rows]
        )
        return pa.table(
            {
                "node": ids[matched_rows],
                "links": match_counts,
                "root": ids[matched_rows[_find_component_roots(adjacency)]],
            }
        )

    return tiles.groupBy(*TILE_KEY).applyInArrow(
        compare_tile, "node long, links long, root long"
    )


def _build_adjacency_matrix(tile: pa.Table, threshold: float) -> np.ndarray:
    """Build the symmetric adjacency matrix of this tile's matches. Each match is counted in only one tile."""
    vectors = to_unit_vectors(tile["embedding"])
    cell = tile["cell"][0].as_py()
    home_cells, blocks, partner_blocks = (
        tile[name].to_numpy() for name in ("home", "block", "partner")
    )
    home_rows = np.flatnonzero(home_cells == cell)
    is_match = (vectors[home_rows] @ vectors.T >= threshold) & (
        partner_blocks[home_rows, None] == blocks
    )

    # Vectors replicated to each other's home cells are compared twice, so count them only in the lower-numbered cell.
    cell_lists = tile["cells"].combine_chunks().take(home_rows)
    row_indices = pc.list_parent_indices(cell_lists).to_numpy()
    cell_ids = cell_lists.flatten().to_numpy()
    for lower_cell in np.unique(home_cells[(home_cells < cell) & is_match.any(axis=0)]):
        is_match[
            np.ix_(row_indices[cell_ids == lower_cell], home_cells == lower_cell)
        ] = False

    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    adjacency[home_rows] = is_match
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of a symmetric adjacency matrix to the lowest index in its component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
