"""Tests for TF-IDF shingles, consistent weighted sampling and near-duplicate classes."""

import math
import random
from collections import Counter
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest

from shoalmark.llm import near_dedup
from shoalmark.llm.batches import select_valid_texts
from shoalmark.llm.components import connected_components
from shoalmark.llm.frequencies import Census
from shoalmark.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shoalmark.llm.queries import near_duplicates
from shoalmark.llm.shingles import build_shingle_vectors
from shoalmark.llm.weighted_sampling import WeightedSampler
from shoalmark.sources import working_tables
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text
from tests.support import collect_by_key, collect_records, table


def compute_tf_idf(rows):
    term_freqs = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        term_freqs[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    return {
        doc_id: Counter(
            {
                key: tf * (1 + math.log(len(rows) / doc_freqs[key], len(rows)))
                for key, tf in counts.items()
            }
        )
        for doc_id, counts in term_freqs.items()
    }


def brute_force_dedup(rows):
    vectors = compute_tf_idf(rows)
    classes = {doc_id: doc_id for doc_id in vectors}
    for a, b in combinations(vectors, 2):
        if (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total():
            low, high = sorted((classes[a], classes[b]))
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return classes


@pytest.mark.parametrize("fan_out", [100, 3], ids=["directly", "through relays"])
def test_tf_idf_weights_use_global_document_frequencies(spark, monkeypatch, fan_out):
    monkeypatch.setattr(
        "shoalmark.llm.shingles.Census", partial(Census, fan_out=fan_out)
    )
    texts = [
        None,
        " ",
        "Two  words",
        "two words\n",
        "a b c d e " * 9,
        *(replace_random_words(generate_text(1, 50), n, 2) for n in range(20)),
    ]
    rows = list(enumerate(texts))
    actual = collect_by_key(
        build_shingle_vectors(
            select_valid_texts(make_documents_df(spark, rows)), 5, chunk_bytes=1000
        ),
        "doc_id",
        value="weights",
    )
    for doc_id, vector in compute_tf_idf(rows).items():
        assert sorted(np.frombuffer(actual[doc_id], np.float32)) == pytest.approx(
            sorted(vector.values())
        )


def test_signature_match_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(2000, seed=0)
    features = np.sort(rng.integers(0, 2**64, 700, np.uint64))
    weights_a = rng.uniform(1, 9, 700).astype(np.float32)
    for weights_b in (weights_a, 2 * weights_a, rng.permutation(weights_a)):
        match_rate = np.mean(
            sampler.signature(features, weights_a)
            == sampler.signature(features, weights_b)
        )
        assert match_rate == pytest.approx(
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum(),
            abs=0.04,
        )


def test_classes_spanning_many_blocks_match_brute_force(spark):
    edit_chain = [generate_text(2, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 500 + step, 3))
    texts = [
        *(None, "", " \n", "one", "ONE", "two", *edit_chain),
        *(
            replace_random_words(generate_text(3, 200), seed, 1 + seed % 5)
            for seed in range(50)
        ),
        *(
            " ".join([generate_text(4, 150), generate_text(10 + seed // 2, 25)])
            for seed in range(16)
        ),
        *(generate_text(100 + seed, 80) for seed in range(10)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    config = NearDedupConfig(bands=40, rows=4, chunk_bytes=20_000, block_bytes=8000)
    actual = collect_by_key(
        find_near_duplicates(make_documents_df(spark, rows), config), "doc_id"
    )
    assert {
        doc_id: row["class_id"] for doc_id, row in actual.items()
    } == brute_force_dedup(rows)
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in actual.items()
    )


def make_templated_pages(count):
    """Return pages with a common 150-word template, a passage shared with one other page, and one unique word."""
    suffixes = [
        f"{generate_text(1000 + n // 2, 12 + n // 2 % 2 * 13)} page{n}"
        for n in range(count)
    ]
    return list(enumerate(f"{generate_text(7, 150)} {suffix}" for suffix in suffixes))


def test_templated_pages_are_paired_with_few_verification_rows(spark, monkeypatch):
    rows = make_templated_pages(600)
    tile_row_counts = []
    original_verify = near_dedup._verify
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_verify(tiles_df, *args),
    )
    actual = collect_by_key(
        find_near_duplicates(
            make_documents_df(spark, rows), NearDedupConfig(block_bytes=30_000)
        ),
        "doc_id",
        value="class_id",
    )
    assert actual == {doc_id: doc_id - doc_id % 2 for doc_id, _ in rows}
    # There are over 40 blocks, and nearly every page shares an LSH bucket with a page in each block.
    assert tile_row_counts[-1] < 4 * len(rows)


def test_report_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    originals = [generate_text(seed, 130 + seed % 30) for seed in range(300)]
    rows = list(
        enumerate(
            [
                *originals,
                *(
                    replace_random_words(text, seed, 3)
                    for seed, text in enumerate(originals)
                ),
            ]
        )
    )
    vectors = compute_tf_idf(rows)
    pairs = [(vectors[n], vectors[300 + n]) for n in range(300)]
    similarity = {
        n: (a & b).total() / (a | b).total() for n, (a, b) in enumerate(pairs)
    }
    expected = {n for n, value in similarity.items() if value >= 0.8}
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row["class_id"]
        for row in collect_records(near_duplicates(spark, str(tmp_path)))
        if not row["kept"]
    }
    assert sum(similarity[n] < 0.82 for n in expected) > 100 and len(expected) < 280
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_compares_long_texts_in_full_and_deduplicates_identical_rows(spark):
    long_text = generate_text(5, 30_000)
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text, 1, 100)),
        (3, long_text[:100_000] + generate_text(6, 15_000)),
    ]
    rows += [(4, "x"), (4, "x"), (None, "y")]
    documents_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert sorted(row["doc_id"] for row in collect_records(deduped_df)) == [1, 3, 4]


def test_empty_table(spark):
    assert collect_records(find_near_duplicates(make_documents_df(spark, []))) == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        sorted(edge, reverse=True)
        for edge in [*pairwise(path), *((200, leaf) for leaf in range(100, 130))]
    ]
    with working_tables(spark) as save:
        roots = collect_by_key(
            connected_components(table(spark, "node long, root long", edges), save),
            "node",
            value="root",
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
