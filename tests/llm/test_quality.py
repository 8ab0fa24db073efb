"""Bradley-Terry quality ranking. The junk texts are made up for the test."""

import numpy as np
import pytest

from shoalmark.llm.quality import (
    RankingConfig,
    drop_low_quality,
    fit_preference_weights,
    score_quality,
)
from shoalmark.llm.queries import quality_scores
from shoalmark.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import get_data_folder, collect_by_key, query, collect_records, table

HIGH_QUALITY_DOCS = [(seed, generate_text(seed, 20 + seed)) for seed in range(60)]
LOW_QUALITY_DOCS = [
    (100 + seed, generate_text(seed, 20 + 3 * seed).upper().replace(" ", "!! "))
    for seed in range(20)
]


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def make_partial_labels(spark):
    label_rows = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in (HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    return labels(
        spark,
        [*label_rows, label_rows[0], (1, None), (3, 0), (3, 1), (None, 0), (999, 0)],
    )


def test_extracts_features_from_short_texts(spark):
    actual = collect_by_key(
        extract_text_features(
            make_documents_df(
                spark, enumerate([None, " ", "BUY BUY | x#\nBUY BUY | x#"])
            )
        ),
        "doc_id",
    )
    assert actual[0]["features"] == actual[1]["features"] == [0] * len(FEATURES)
    features = dict(zip(FEATURES, actual[2]["features"]))
    assert [
        features[name] for name in ("shouted_words", "bare_symbols", "doubled_words")
    ] == [0.5, 0.25, 0.25]
    assert [
        features[f"repeated_{unit}"] for unit in ("words", "word_pairs", "lines")
    ] == [5 / 8, 3 / 8, 0.5]


def test_fit_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.7, 0.0])
    features = rng.normal(size=(300, 3))
    pairs = rng.integers(0, 300, (8000, 2))
    swap_mask = (
        features[pairs[:, 0]] - features[pairs[:, 1]]
    ) @ true_weights < rng.logistic(size=len(pairs))
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    weights = fit_preference_weights(
        table(
            spark, "doc_id long, features array<double>", enumerate(features.tolist())
        ),
        table(spark, "winner_id long, loser_id long", pairs.tolist()),
    )
    assert weights == pytest.approx(true_weights, abs=0.08)


def test_fit_regularised_loss_is_no_worse_than_grid_search(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(30, 2)) * [1, 3]
    pairs = rng.integers(0, 30, (60, 2))
    differences = features[pairs[:, 0]] - features[pairs[:, 1]]

    def compute_loss(weights):
        l2_penalty = np.square(weights) @ np.square(differences).mean(axis=0) / 2
        return np.log1p(np.exp(-weights @ differences.T)).sum(axis=-1) + l2_penalty

    weights = fit_preference_weights(
        table(
            spark, "doc_id long, features array<double>", enumerate(features.tolist())
        ),
        table(spark, "winner_id long, loser_id long", pairs.tolist()),
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 401)] * 2), axis=-1)
    assert compute_loss(np.array(weights)) <= compute_loss(grid).min()


def test_threshold_minimises_misclassification_cost_on_noisy_labels(spark):
    noisy_labels = [
        (doc_id, int((doc_id < 100) != (doc_id % 9 == 0)))
        for doc_id, _ in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    ]
    scores = collect_by_key(
        score_quality(
            make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
            labels(spark, noisy_labels),
        ),
        "doc_id",
    )

    def compute_cost(is_accepted):
        return sum(
            (
                7 * (not is_accepted(scores[doc_id]))
                if label
                else 3 * is_accepted(scores[doc_id])
            )
            for doc_id, label in noisy_labels
        )

    thresholds = [np.floor(256 * row["strength"]) / 256 for row in scores.values()]
    assert compute_cost(lambda row: row["accepted"]) == min(
        compute_cost(lambda row: row["strength"] >= threshold)
        for threshold in thresholds
    )


def test_filter_keeps_high_quality_documents_and_all_columns(spark):
    extra_rows = [(500, generate_text(500, 50_000)), HIGH_QUALITY_DOCS[5]]
    documents = make_documents_df(
        spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, *extra_rows, (None, "no id")]
    )
    filtered = drop_low_quality(documents, make_partial_labels(spark))
    assert filtered.columns == documents.columns
    assert sorted(row["doc_id"] for row in collect_records(filtered)) == sorted(
        doc_id for doc_id, _ in HIGH_QUALITY_DOCS + extra_rows
    )


def test_rejects_configured_fraction_of_corpus(spark):
    documents = make_documents_df(
        spark, [*HIGH_QUALITY_DOCS[:58], *LOW_QUALITY_DOCS, (600, None), (601, "")]
    )
    scores = collect_by_key(
        score_quality(
            documents, make_partial_labels(spark), RankingConfig(reject_share=0.1)
        ),
        "doc_id",
    )
    assert sum(not row["accepted"] for row in scores.values()) == 8
    assert 0 <= scores[600]["score"] == scores[601]["score"] <= 1


def test_accepts_all_documents_without_preference_pairs(spark):
    scores = collect_records(
        score_quality(
            make_documents_df(spark, LOW_QUALITY_DOCS), labels(spark, [(100, 0)])
        )
    )
    assert [row["accepted"] for row in scores] == [True] * 20


def test_empty_table(spark):
    assert (
        collect_records(score_quality(make_documents_df(spark, []), labels(spark, [])))
        == []
    )


def test_predicts_held_out_labels(spark):
    folder = get_data_folder("sf0.01")
    scores = collect_by_key(quality_scores(spark, str(folder)), "doc_id")
    held_out = [
        row for row in query(folder, "FROM labels") if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        > 0.97
    )
