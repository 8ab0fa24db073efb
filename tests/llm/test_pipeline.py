"""The whole pipeline. The junk texts and the credential are made up for the test."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_manifest_covers,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_records, table


def write_source(spark, folder, documents, labels):
    make_documents_df(spark, documents).write.parquet(str(folder / "documents.parquet"))
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = {seed: generate_text(seed, 100 + seed) for seed in range(40)} | {
        40: generate_text(40, 20_000),
        41: None,
    }
    low_quality = {
        100 + seed: generate_text(seed, 100 + 2 * seed).replace(" ", "$$$ ")
        for seed in range(20)
    }
    duplicates = [
        (200, clean[1]),
        (201, replace_random_words(clean[39], 0, 1)),
        (202, ""),
        (2, clean[2]),
        (None, generate_text(99, 100)),
    ]
    row_with_secret = (300, generate_text(300, 120) + " password=abcdefgh1")
    labels = [
        *((doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality]),
        (202, 1),
        (None, None),
    ]
    source = write_source(
        spark,
        tmp_path,
        [*clean.items(), *low_quality.items(), *duplicates, row_with_secret],
        labels,
    )

    expected = clean | {300: generate_text(300, 120) + " password=<SECRET>"}
    packed = assert_manifest_covers(
        collect_records(corpus_pipeline.run(spark, source)), expected
    )
    corpus_pipeline.write_sequences(spark, source, str(tmp_path / "out"))
    sequences = collect_records(
        spark.read.parquet(str(tmp_path / "out")).orderBy("sequence_id")
    )
    assert b"".join(row["ids"] for row in sequences) == packed.ljust(
        4 * 2048 * len(sequences), b"\0"
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, "same length", None, "web", 11),
    (4, "same\tlength", "en", None, 11),
    *[(5, "a repeated row", "en", "web", None)] * 2,
    (6, generate_text(6, 30_000), "en", "web", -1),
    (None, "no id", "en", "web", 5),
]
EXPECTED_EDGE_CASE_IDS = {
    "quality_filter": [1, 2, 3, 4, 5, 5, 6],
    "exact_dedup": [1, 3, 5, 6],
    "near_dedup": [1, 3, 5, 6],
    "secret_scan": [1, 2, 3, 4, 5, 5, 6],
}


def make_edge_case_documents(spark):
    documents = table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        EDGE_CASE_ROWS,
    )
    conflicting_columns = (
        "document",
        "cut",
        "masked",
        "repaired",
        "keep_id",
        "class_id",
        "accepted",
        "piece",
        "offset",
        "a.b",
    )
    return documents.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in conflicting_columns)
    )


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(spark, tmp_path, name):
    documents = make_edge_case_documents(spark)
    filtered = dict(corpus_pipeline.STAGES)[name](
        spark, documents, write_source(spark, tmp_path, [], [])
    )
    input_by_id = {row["doc_id"]: row for row in collect_records(documents)}
    assert filtered.dtypes == documents.dtypes
    assert sorted(collect_records(filtered), key=lambda row: row["doc_id"]) == [
        input_by_id[doc_id] for doc_id in EXPECTED_EDGE_CASE_IDS[name]
    ]


def test_packing_includes_all_edge_case_rows_with_non_null_id(spark, tmp_path):
    segments = collect_records(
        corpus_pipeline.pack_sequences(
            spark, make_edge_case_documents(spark), str(tmp_path)
        )
    )
    first_segments = sorted(
        (row["doc_id"], row["doc_tokens"]) for row in segments if row["start"] == 0
    )
    assert [doc_id for doc_id, _ in first_segments] == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
    ] and first_segments[:2] == [(1, 1), (2, 1)]
    assert sum(row["length"] for row in segments) == sum(
        token_count for _, token_count in first_segments
    )


def test_empty_table(spark, tmp_path):
    assert (
        collect_records(
            corpus_pipeline.run(spark, write_source(spark, tmp_path, [], []))
        )
        == []
    )
