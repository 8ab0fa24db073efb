"""Tests for product quantization and its nearest-neighbour search tree, checked against brute-force search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from shoalmark.llm.neighbour_tree import NearestNeighbourSearch, build_tree
from shoalmark.llm.queries import embedding_codes
from shoalmark.llm.vector_codes import (
    TrainingConfig,
    decode_vectors,
    encode_vectors,
    quantize_embeddings,
    train_codebooks,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_by_key,
    query,
    collect_records,
    table,
)


def make_vectors_df(spark, rows):
    df = table(
        spark, "vec_id long, embedding array<double>, label int", rows
    ).repartition(3)
    return quantize_embeddings(
        df.withColumns({name: lit("extra") for name in ("components", "code", "error")})
    )


def nearest(entries, points):
    squared_distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def brute_force_quantize(embeddings, config):
    """Return the reference codebooks, codes and quantization errors. Embeddings must be sorted by id."""
    subspaces = np.hsplit(
        np.floor(1024 * np.array(embeddings)).astype(np.int64), config.parts
    )
    codebooks = np.array([subvectors[: config.entries] for subvectors in subspaces])
    for subvectors, centroids in zip(subspaces, codebooks):
        for _ in range(config.rounds):
            assignments, _ = nearest(centroids, subvectors)
            for cluster, cluster_size in Counter(assignments).items():
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0) // cluster_size
                )
    indexes, squared_distances = zip(*map(nearest, codebooks, subspaces))
    return (
        codebooks,
        [bytes(code) for code in np.array(indexes).T.tolist()],
        sum(squared_distances).tolist(),
    )


@settings(deadline=None, max_examples=150)
@given(
    st.data(),
    st.integers(1, 4),
    st.sampled_from([1, 7, 10**8 + 1]),
    st.sampled_from([1, 3, 16]),
)
def test_tree_finds_nearest_entry_and_breaks_ties_by_lowest_index(
    data, n_dims, spacing, leaf_entries
):
    shapes = st.tuples(st.integers(1, 90), st.just(n_dims))
    points = arrays(np.int64, shapes, elements=st.integers(-4, 4), fill=st.nothing())
    entries = spacing * data.draw(points)
    queries = spacing * data.draw(points)
    search = NearestNeighbourSearch(build_tree(entries, leaf_entries), queries)
    assert np.array_equal([search.indexes, search.squares], nearest(entries, queries))


def test_tree_distinguishes_distances_equal_in_double_precision():
    large_distance = 10**9
    entries = np.array(
        [
            [large_distance, 1],
            [-large_distance, 1],
            [1, large_distance],
            [0, -large_distance],
            [large_distance, 0],
        ]
    )
    assert math.sqrt(large_distance**2 + 1) == large_distance
    search = NearestNeighbourSearch(
        build_tree(entries, leaf_entries=1), np.zeros((1, 2), np.int64)
    )
    assert (search.indexes[0], search.squares[0]) == (3, large_distance**2)


def test_tree_prunes_most_entries_on_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (12, 16))
    entries, queries = (
        centres[np.arange(n) % 12] + rng.integers(-40, 40, (n, 16)) for n in (256, 500)
    )
    search = NearestNeighbourSearch(build_tree(entries), queries)
    assert np.array_equal([search.indexes, search.squares], nearest(entries, queries))
    assert search.measured < 0.2 * len(entries) * len(queries)


def test_codes_match_brute_force_with_duplicate_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    config = TrainingConfig(parts=2, entries=40, rounds=3)
    repeated_embedding = [0.5, -0.25, 0.0, -1e-9, 0.125, 0.3]
    valid_rows = [
        (
            3 * n - 50,
            repeated_embedding if n % 3 == 0 else rng.normal(0, 0.004, 6).tolist(),
        )
        for n in range(300)
    ]
    valid_rows = sorted([*valid_rows, valid_rows[1], (valid_rows[2][0], [-0.01] * 6)])
    invalid_rows = [
        (-98, [invalid_value, *repeated_embedding[1:]])
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors_df = make_vectors_df(
        spark,
        [(-99, None), (None, repeated_embedding), *invalid_rows, *valid_rows[::-1]],
    )

    expected_codebooks, codes, errors = brute_force_quantize(
        [embedding for _, embedding in valid_rows], config
    )
    trained_codebooks = train_codebooks(vectors_df, config)
    assert np.array_equal(trained_codebooks, expected_codebooks)
    actual = [
        (row["vec_id"], row["code"], row["error"])
        for row in collect_records(encode_vectors(vectors_df, trained_codebooks))
    ]
    assert sorted(actual) == sorted(
        zip((vec_id for vec_id, _ in valid_rows), codes, errors)
    )


def test_few_variable_length_vectors_are_padded_and_decode_exactly(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [0.5, -0.25, 2.0, 1.0, -3.0]), (2, [-0.0001]), (3, [])]
    )
    codebooks = train_codebooks(vectors_df, TrainingConfig(rounds=1))
    assert codebooks.shape == (4, 3, 2)
    decoded = collect_by_key(
        decode_vectors(encode_vectors(vectors_df, codebooks), codebooks),
        "vec_id",
        value="embedding",
    )
    assert decoded == {
        1: [0.5, -0.25, 2, 1, -3, 0, 0, 0],
        2: [-1 / 1024, *[0] * 7],
        3: [0] * 8,
    }
    with pytest.raises(ValueError, match="up to 8 components"):
        encode_vectors(make_vectors_df(spark, [(4, [0.0] * 9)]), codebooks)


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        train_codebooks(make_vectors_df(spark, [(1, [1e30, 0.0, 0.0, 0.0])]))


def test_empty_table(spark):
    vectors_df = make_vectors_df(spark, [])
    codebooks = train_codebooks(vectors_df)
    assert (
        codebooks.size == 0
        and collect_records(encode_vectors(vectors_df, codebooks)) == []
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_matches_brute_force(spark, name):
    folder = get_data_folder(name)
    if not folder.exists():
        pytest.skip(f"There is no folder {name} of test tables")
    rows = query(folder, "FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id")
    rows = [row for row in rows if None not in row["embedding"]]
    codebooks, codes, errors = brute_force_quantize(
        [row["embedding"] for row in rows], TrainingConfig()
    )
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.ravel().tolist()).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    columns = ("vec_id", "code", "error", "label_error", "codebooks_sha256")
    expected = [
        dict(
            zip(
                columns,
                (
                    row["vec_id"],
                    code.hex(),
                    error,
                    error_by_label[row["label"]],
                    digest,
                ),
            )
        )
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_same_rows(collect_records(embedding_codes(spark, str(folder))), expected)
