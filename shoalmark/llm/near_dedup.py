"""Detect near duplicates with weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity.

Documents whose signatures match in a band share an LSH *bucket*. A bucket can hold a third of the corpus,
so its candidate pairs are never materialized. Instead, documents are partitioned into *blocks* of bounded
size that co-locate similar documents. Each task verifies a *tile*, a block plus a bounded number of *probe*
documents from other blocks, and returns a spanning forest.

The first pass probes each block with the pivots of its buckets, which connects most clusters. The second
pass exactly resolves buckets that still span several clusters, probing with the members outside the largest
one. When those are numerous, as with templated pages, they probe only blocks that share one of their rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shoalmark.llm.batches import (
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    ranges,
    select_valid_texts,
)
from shoalmark.llm.components import connected_components
from shoalmark.llm.selection import filter_by_decisions, deduplicate_by_id
from shoalmark.llm.shingles import build_shingle_vectors
from shoalmark.llm.weighted_sampling import WeightedSampler, hash_bands
from shoalmark.operators.joins import prepare_for_skew_join
from shoalmark.sources import Saver, materialize, shuffles_released, working_tables

# Prevents floating-point rounding from rejecting a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9

# A bucket is hot if probing all its blocks with every member outside its largest cluster exceeds this many probes per member.
PROBES_PER_MEMBER = 2


@dataclass(frozen=True)
class NearDedupConfig:
    """Texts are near duplicates if their similarity over shingles of ``words`` words is at least ``threshold``.

    With 20 ``bands`` of 6 ``rows``, a pair with similarity 0.8 becomes a candidate with probability 0.998.
    One UDF call vectorizes ``chunk_bytes`` of text or verifies twice ``block_bytes`` of vectors.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 20
    rows: int = 6
    seed: int = 0
    chunk_bytes: int = 4 << 20
    block_bytes: int = 1 << 20


def find_near_duplicates(
    documents: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, cluster (``class_id``) and ``kept`` flag.

    A cluster is a connected component of verified pairs. Its id is its smallest document id, and that document
    is kept. Null, empty and blank texts form one cluster. Duplicate rows count as a single document.
    """
    spark = documents.sparkSession
    texts = select_valid_texts(documents)
    with shuffles_released(spark), working_tables(spark) as save:
        # The fraction of a document's weight shared with any other document is an upper bound on its similarity.
        vectors = build_shingle_vectors(
            texts,
            search.words,
            search.chunk_bytes,
            search.threshold - ROUNDING_TOLERANCE,
        )
        vectors = save(
            vectors.withColumn(
                "digest", unhex(sha2(concat("shingles", "weights"), 256))
            )
        )

        canonical_ids = vectors.groupBy("digest").agg(F.min("doc_id").alias("node"))
        nodes = save(
            vectors.join(prepare_for_skew_join(canonical_ids), "digest").select(
                "doc_id", "node"
            )
        )
        signatures = save(
            _compute_signatures(vectors, search).join(
                nodes.filter("doc_id = node"), "doc_id", "left_semi"
            )
        )
        roots = _cluster_candidates(signatures, vectors, search, save)
        clusters = nodes.join(roots, "node", "left").select(
            "doc_id", coalesce("root", "node").alias("class_id")
        )
        clusters = materialize(clusters)
    cluster_id = coalesce("class_id", "doc_id")
    return (
        texts.select("doc_id")
        .distinct()
        .join(clusters, "doc_id", "left")
        .select(
            "doc_id",
            cluster_id.alias("class_id"),
            (cluster_id == col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per cluster, preserving all columns. If an id has several texts, keep the longest."""
    return deduplicate_by_id(
        filter_by_decisions(documents, find_near_duplicates(documents, search))
    )


def _compute_signatures(vectors: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Compute each document's LSH ``buckets`` and replace its vector with its ``size`` in bytes."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(search.bands * search.rows, search.seed)
        for batch in batches:
            shingles, weights, offsets = _unpack_vectors(batch)
            vectors = zip(
                np.split(shingles, offsets[1:-1]), np.split(weights, offsets[1:-1])
            )
            keys = hash_bands(
                np.array([sampler.signature(*vector) for vector in vectors]),
                search.bands,
            )
            sizes = (
                np.diff(offsets) * (shingles.itemsize + weights.itemsize)
                + keys[0].nbytes
            )
            yield (
                batch.select(["doc_id", "digest", "shared"])
                .append_column("size", pa.array(sizes))
                .append_column(
                    "buckets",
                    to_list_array(keys.ravel(), np.arange(len(offsets)) * search.bands),
                )
            )

    return vectors.mapInArrow(
        hash_batches,
        "doc_id long, digest binary, shared double, size long, buckets array<long>",
    )


def _cluster_candidates(
    signatures: DataFrame, vectors: DataFrame, search: NearDedupConfig, save: Saver
) -> DataFrame:
    """Compute connected components over all pairs that share a bucket and pass verification."""
    # Pivot on the member with the highest fraction of shared weight, as it is the most likely to match the others.
    entries = signatures.select(
        "doc_id",
        struct(-col("shared"), "doc_id").alias("centrality"),
        explode("buckets").alias("bucket"),
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("centrality").alias("pivot"), count("*").alias("members")
    )
    members = save(
        entries.join(
            prepare_for_skew_join(pivots.filter("members > 1")), "bucket"
        ).select("bucket", "doc_id", "pivot")
    )
    doc_blocks = save(_assign_blocks(signatures, members, search.block_bytes))
    members = save(members.join(doc_blocks.select("doc_id", "block"), "doc_id"))

    pivot_probes = save(
        _find_blocks_to_probe(members.filter("doc_id = pivot.doc_id"), members)
    )
    singletons = doc_blocks.withColumn("label", col("doc_id"))
    tiles = save(
        _build_tiles(singletons, pivot_probes, search.block_bytes, visited_only=False)
    )
    roots = connected_components(_verify(tiles, vectors, search), save)

    remaining_probes = save(
        _plan_remaining_probes(
            save(_with_cluster_labels(members, roots)), vectors, search, save
        ).subtract(pivot_probes)
    )
    if not remaining_probes.count():
        return roots
    tiles = save(
        _build_tiles(
            _with_cluster_labels(doc_blocks, roots),
            remaining_probes,
            search.block_bytes,
            visited_only=True,
        )
    )
    edges = save(_verify(tiles, vectors, search))
    return (
        connected_components(roots.unionByName(edges), save) if edges.count() else roots
    )


def _plan_remaining_probes(
    members: DataFrame, vectors: DataFrame, search: NearDedupConfig, save: Saver
) -> DataFrame:
    """Plan probes that cover every pair of similar bucket members still in different clusters."""
    unresolved = save(_exclude_largest_cluster(members))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("members"), count_distinct("block").alias("blocks")
    )
    costs = unresolved.groupBy("bucket").count().join(bucket_stats, "bucket")
    hot_buckets = save(
        costs.filter(col("count") > PROBES_PER_MEMBER * col("members") / col("blocks"))
    )
    probes = _find_blocks_to_probe(
        unresolved.join(hot_buckets, "bucket", "left_anti"), members
    )
    if not hot_buckets.count():
        return probes
    hot_bucket_docs = (
        members.join(hot_buckets, "bucket", "left_semi")
        .select("doc_id", "block", "label")
        .distinct()
    )
    shingle_index = save(
        _index_by_rare_shingle(
            hot_bucket_docs.join(vectors, "doc_id"),
            search.threshold - ROUNDING_TOLERANCE,
        )
    )
    return probes.union(
        _find_blocks_to_probe(_exclude_largest_cluster(shingle_index), shingle_index)
    )


def _index_by_rare_shingle(documents: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index on every shingle that could be the rarest one a document shares with a near duplicate.

    A pair's overlap is at most that shingle's suffix weight (``onward``) and must reach threshold / (1 + threshold)
    of their combined weight. An entry is pruned if it misses this bound even when paired with the lowest-weight
    document containing the shingle.
    """
    entries = documents.select("doc_id", "block", "label", "total", inline("rare"))
    min_totals = entries.groupBy("shingle").agg(F.min("total").alias("lightest"))
    return (
        entries.join(prepare_for_skew_join(min_totals), "shingle")
        .filter(
            col("onward")
            >= threshold / (1 + threshold) * (col("total") + col("lightest"))
        )
        .select(col("shingle").alias("bucket"), "doc_id", "block", "label")
    )


def _assign_blocks(
    signatures: DataFrame, members: DataFrame, block_bytes: int
) -> DataFrame:
    """Group documents by their best pivot and split each group into blocks of about ``block_bytes``."""
    best_pivots = members.groupBy("doc_id").agg(
        F.min("pivot")["doc_id"].alias("family")
    )
    partitioned = _partition_by_size(
        signatures.join(best_pivots, "doc_id"), "family", block_bytes
    )
    return partitioned.select(
        "doc_id", xxhash64("family", "part").alias("block"), "digest", "size", "buckets"
    )


def _partition_by_size(rows: DataFrame, key: str, partition_bytes: int) -> DataFrame:
    """Add a ``part`` column that hashes each key's documents into partitions of about ``partition_bytes``."""
    partition_counts = rows.groupBy(key).agg(
        ceil(F.sum("size") / partition_bytes).alias("parts")
    )
    partition_id = pmod(xxhash64(key, "doc_id"), col("parts"))
    return rows.join(prepare_for_skew_join(partition_counts), key).select(
        *rows.columns, partition_id.alias("part")
    )


def _find_blocks_to_probe(probe_docs: DataFrame, members: DataFrame) -> DataFrame:
    """For each probe document, find the other blocks that contain members of its buckets."""
    blocks = members.select("bucket", "block").distinct()
    candidates = probe_docs.withColumnRenamed("block", "own_block").join(
        prepare_for_skew_join(blocks), "bucket"
    )
    return candidates.filter("block != own_block").select("doc_id", "block").distinct()


def _build_tiles(
    documents: DataFrame, probes: DataFrame, block_bytes: int, visited_only: bool
) -> DataFrame:
    """Build tiles keyed by (``block``, ``part``), each with all the block's members and one partition of its probes."""
    probe_docs = _partition_by_size(
        probes.join(documents.drop("block"), "doc_id"), "block", block_bytes
    )
    tile_keys = prepare_for_skew_join(probe_docs.select("block", "part").distinct())
    block_docs = documents.join(
        tile_keys, "block", "inner" if visited_only else "left"
    ).fillna(0, "part")
    return block_docs.unionByName(probe_docs)


def _with_cluster_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", coalesce("root", "doc_id")).drop("root")


def _exclude_largest_cluster(members: DataFrame) -> DataFrame:
    """Return the members outside their bucket's largest cluster."""
    cluster_sizes = members.groupBy("bucket", "label").count()
    largest = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    return members.join(prepare_for_skew_join(largest), "bucket").filter(
        "label != largest"
    )


def _verify(tiles: DataFrame, vectors: DataFrame, search: NearDedupConfig) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        initial_labels = tile["label"].to_numpy()
        edges = np.unique(
            np.stack([initial_labels, _merge_similar(tile, search)]), axis=1
        )
        nodes, roots = edges[:, edges[0] != edges[1]]
        return pa.table({"node": nodes, "root": roots})

    distinct_vectors = vectors.select("digest", "shingles", "weights").dropDuplicates(
        ["digest"]
    )
    return (
        tiles.join(distinct_vectors, "digest")
        .groupBy("block", "part")
        .applyInArrow(verify_tile, "node long, root long")
    )


def _merge_similar(tile: pa.Table, search: NearDedupConfig) -> np.ndarray:
    """Return a tile's cluster labels after merging similar documents, skipping pairs that are already connected."""
    shingles, weights, offsets = _unpack_vectors(tile)
    vocabulary, feature_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    totals = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, search.bands)
    )
    labels = tile["label"].to_numpy().copy()
    dense_weights = np.zeros(len(vocabulary), np.float32)
    for row in range(len(labels) - 1):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        candidate_positions = ranges(offsets[candidates], sizes[candidates])
        dense_weights[feature_ids[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense_weights[feature_ids[candidate_positions]],
            weights[candidate_positions],
        )
        dense_weights[feature_ids[row_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        matches = candidates[
            overlap
            >= (search.threshold - ROUNDING_TOLERANCE)
            * (totals[row] + totals[candidates] - overlap)
        ]
        labels_to_merge = np.append(labels[matches], labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _unpack_vectors(
    vectors: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles, offsets = to_byte_buffer(vectors["shingles"])
    return (
        shingles.view(np.uint64),
        to_byte_buffer(vectors["weights"])[0].view(np.float32),
        offsets // 8,
    )
