"""Tests for near-duplicate detection on embeddings."""

import math
from collections import Counter

import numpy as np
import pytest

from shoalmark.llm.cell_division import split_oversized_cells
from shoalmark.llm.cells import CosineSearchConfig
from shoalmark.llm.embedding_dedup import find_similar_vectors
from shoalmark.llm.queries import embedding_duplicates
from shoalmark.sources import materialize
from tests.support import collect_by_key, collect_records, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(count, dimensions, noise):
    """Generate labelled vectors with many pairs near the similarity threshold. About a third share one cluster."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(count // 6, dimensions))
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(0, len(centres), count)
    )
    return centres[cluster_ids] + noise * rng.normal(
        size=(count, dimensions)
    ), rng.integers(0, 2, count)


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    while (
        (propagated := np.where(adjacency, components, len(vectors)).min(axis=1))
        != components
    ).any():
        components = propagated
    return adjacency.sum(axis=1) - 1, components


def search(spark, vectors, labels, settings):
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    result = find_similar_vectors(embeddings_df, settings).toArrow().sort_by("vec_id")
    return result["n_links"].to_numpy(), result["component_id"].to_numpy()


def test_full_reach_matches_brute_force_across_cells_and_blocks(spark):
    vectors, labels = generate_clustered_vectors(900, 5, noise=0.15)
    vectors[800:] = vectors[:4].repeat(25, axis=0)
    actual = search(
        spark,
        vectors,
        labels,
        CosineSearchConfig(reach=1, cell_size=20, block_size=40, iterations=2),
    )
    np.testing.assert_array_equal(actual, brute_force_dedup(vectors, labels))


@pytest.mark.parametrize("noise", [0.001, 0.1])
def test_large_cluster_and_its_neighbours_match_brute_force(spark, noise):
    vectors, labels = generate_clustered_vectors(1200, 16, noise)
    vectors[:20] = vectors[20:40]
    actual = search(
        spark,
        vectors,
        labels,
        CosineSearchConfig(reach=1, cell_size=60, block_size=25, iterations=2),
    )
    np.testing.assert_array_equal(actual, brute_force_dedup(vectors, labels))


def test_default_reach_has_high_recall_and_no_false_positives(spark):
    vectors, labels = generate_clustered_vectors(3000, 64, noise=0.14)
    actual, _ = search(
        spark, vectors, labels, CosineSearchConfig(cell_size=16, iterations=2)
    )
    expected, _ = brute_force_dedup(vectors, labels)
    low_degree = expected < 10
    assert (actual <= expected).all() and actual[low_degree].sum() >= 0.99 * expected[
        low_degree
    ].sum() > 0


def test_full_reach_matches_brute_force_when_cells_are_split(spark):
    vectors, labels = generate_clustered_vectors(1500, 5, noise=0.15)
    few_centroids = CosineSearchConfig(
        reach=1,
        cell_size=10,
        centroid_values=15,
        overfull=2,
        block_size=200,
        iterations=2,
    )
    np.testing.assert_array_equal(
        search(spark, vectors, labels, few_centroids),
        brute_force_dedup(vectors, labels),
    )


def test_default_reach_has_high_recall_when_cells_are_split(spark):
    vectors, labels = generate_clustered_vectors(3000, 64, noise=0.14)
    actual, _ = search(
        spark,
        vectors,
        labels,
        CosineSearchConfig(cell_size=16, centroid_values=256, iterations=2),
    )
    expected, _ = brute_force_dedup(vectors, labels)
    low_degree = expected < 10
    assert (actual <= expected).all() and actual[low_degree].sum() >= 0.99 * expected[
        low_degree
    ].sum() > 0


def count_vectors_per_cell(spark, vectors):
    embeddings_df = table(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    single_cell_df = embeddings_df.selectExpr(
        "*", "0L AS home", "array(0L) AS cells", "false AS central"
    )
    assignments = collect_records(
        split_oversized_cells(
            single_cell_df, CosineSearchConfig(cell_size=4), materialize
        )
    )
    assert len(assignments) == len(vectors) and all(
        row["home"] in row["cells"] for row in assignments
    )
    return Counter(row["home"] for row in assignments)


def test_cell_of_scattered_vectors_is_split_recursively(spark):
    assert (
        max(
            count_vectors_per_cell(
                spark, np.random.default_rng(0).normal(size=(5000, 8))
            ).values()
        )
        <= 32
    )


def test_dense_cell_is_not_split(spark):
    assert count_vectors_per_cell(
        spark, 1 + 0.1 * np.random.default_rng(0).normal(size=(500, 8))
    ) == {0: 500}


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1, 1], None),
        (21, [1, 1], None),
    ]
    rows += [
        (30, [1, 1], 0),
        (30, [1, 1], 0),
        (31, [1e300, 1e300], 0),
        (32, [1e-300, 1e-300], 0),
        (33, [1, 1], 1),
    ]
    rows += [(40, [1, 1, 0], 0), (41, [2, 2, 0], 0), (None, [1, 1], 0)]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS cell", "2 AS copies", "3 AS kept"
    )
    actual = {
        key: tuple(row.values())[1:]
        for key, row in collect_by_key(
            find_similar_vectors(embeddings_df), "vec_id"
        ).items()
    }
    singletons = {vec_id: (0, vec_id, True) for vec_id in [*range(12), 20, 21, 33]}
    linked = {
        30: (2, 30, True),
        31: (2, 30, False),
        32: (2, 30, False),
        40: (1, 40, True),
        41: (1, 40, False),
    }
    assert actual == singletons | linked


def test_report_links_pairs_at_threshold_but_not_below(spark, tmp_path):
    # The second vector has norm 50, so its cosine similarity to the first is 49 / 50.
    rows = [
        (1, [1, 0, 0, 0], 0),
        (2, [49, 9, 3, 3], 0),
        (3, [1, 0, 0, 0], 1),
        (4, [49 - 1e-9, 9, 3, 3], 1),
    ]
    table(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = collect_by_key(
        embedding_duplicates(spark, str(tmp_path), reach=1),
        "vec_id",
        value="component_id",
    )
    assert actual == {1: 1, 2: 1, 3: 3, 4: 4}


def test_empty_table(spark):
    assert (
        collect_records(find_similar_vectors(table(spark, EMBEDDINGS_SCHEMA, []))) == []
    )
