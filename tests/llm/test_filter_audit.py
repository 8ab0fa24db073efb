"""Tests for the filter audit on synthetic documents, against a reference that applies the filters sequentially."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoalmark.llm.filter_audit import (
    FILTER_INTERACTIONS_SQL,
    FilterSet,
    audit_filter_orders,
    count_filter_failures,
)
from shoalmark.llm.queries import filter_interactions
from shoalmark.sources import Workspace, load
from shoalmark.sources.keyed import KeyedTable
from shoalmark.streaming.feeds import read_table_stream
from tests.llm.corpora import generate_text
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_data_folder,
    collect_by_key,
    query,
    collect_records,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string, part int, mask int, words int, digest int, good int, toxic int"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_stream_files(source_dir, *files, labels=()):
    """Append Parquet files of (id, source, text) rows, with increasing mtimes so a stream reads them in order."""
    folder = source_dir / "documents.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, labels), source_dir / "labels.parquet"
    )
    for index, rows in enumerate(files, start=len(list(folder.iterdir()))):
        path = folder / f"part-{index}.parquet"
        pq.write_table(
            make_arrow_table(
                DOCUMENTS_SCHEMA, [(*row, 1, 1, 1, 1, 1, 1) for row in rows]
            ),
            path,
        )
        os.utime(path, (1_700_000_000 + index,) * 2)
    return str(source_dir)


def brute_force_audit(rows, labels=()):
    rows = [
        (doc_id, source or "", text or "")
        for doc_id, source, text in rows
        if doc_id is not None
    ]
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} for index in (1, 2)
    )

    def get_failed_filters(doc_id, text):
        words = re.findall(r"[^ \t-\r]+", text)
        outcomes = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            any(
                other_id < doc_id and other_text == text
                for other_id, _, other_text in rows
            ),
        )
        return {filter_id for filter_id, fails in zip("ABCDE", outcomes) if fails}

    report, shapley = [], Counter()
    for part in {source for _, source, _ in rows}:
        documents = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, source, text in rows
            if source == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = documents
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    document for document in remaining if filter_id not in document[1]
                ]
                shapley[part, filter_id] += len(removed)
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(filter_id in failed for _, failed in documents)
                    - len(removed),
                    "unique_fails": sum(
                        failed == {filter_id} for _, failed in documents
                    ),
                    "good_lost": sum(doc_id in good_ids for doc_id in removed),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed),
                }
                report.append(
                    {"part": part, "filter_order": order, "step": step, **counts}
                )
    return [
        {**row, "shapley": shapley[row["part"], row["filter_order"][row["step"] - 1]]}
        for row in report
    ]


def make_borderline_texts():
    """Return texts on each side of every filter threshold, plus some that fail several filters."""
    distinct_words = [f"w{i}" for i in range(100)]
    return [
        *(
            None,
            "",
            " \v",
            "A #",
            "A A A A |",
            generate_text(1, 60),
            generate_text(1, 60) + " ",
            generate_text(2, 40_000),
        ),
        *("\t".join(distinct_words[:count]) for count in (49, 50)),
        " ".join(distinct_words),
        *(
            " ".join(distinct_words[:count] + ["w0"] * (100 - count))
            for count in (64, 65)
        ),
        " ".join(distinct_words[:64] + ["W0"] * 36),
        *("A" + "\U0001f600" * count for count in (18, 19)),
        "ÉÉÉ",
        *(f"{generate_text(3, 55)}\n{symbol}" for symbol in "#$%&*|'"),
    ]


@pytest.mark.parametrize("arrival", ["descending", "shuffled"])
def test_report_matches_brute_force_regardless_of_arrival_order(
    spark, tmp_path, as_if_large, arrival
):
    rng = random.Random(0)
    texts = make_borderline_texts() * 3 + [generate_text(4, 70)] * 40
    rng.shuffle(texts)
    sources = ["web", "web", "books", "", None]
    rows = [(i - 5, rng.choice(sources), text) for i, text in enumerate(texts)]
    rows += [
        *rows[:9],
        (rows[0][0], "other", rows[0][2]),
        (rows[1][0], "web", "a second text"),
    ]
    labels = [
        (rng.randrange(120), *rng.choices([0, 1, None], k=2)) for _ in range(90)
    ] + [(None, 1, 1)]
    rows.sort(key=lambda row: -row[0] if arrival == "descending" else rng.random())
    rows.append((None, "nameless", "no id"))
    source_dir = write_stream_files(
        tmp_path, rows[:40], rows[40:80], [], rows[80:], labels=labels
    )
    assert_same_rows(
        collect_records(filter_interactions(spark, source_dir)),
        brute_force_audit(rows, labels),
    )


def test_late_duplicate_with_smaller_id_retracts_previous_mask(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "state"))
    filters = FilterSet({"Q": lambda text, words: text.endswith("?")}, copies="X")

    def ingest_and_count(*rows):
        source_dir = write_stream_files(tmp_path / "crawl", rows, labels=[(7, 1, 0)])
        stream = read_table_stream(spark, source_dir, "documents", batches=1)
        return count_filter_failures(
            stream, load(spark, source_dir, "labels"), workspace, filters
        )

    assert sorted(
        map(tuple, ingest_and_count((7, "web", "why?"), (8, "web", "so")).collect())
    ) == [
        ("web", 0, 1, 0, 0),
        ("web", 1, 1, 1, 0),
    ]
    updated_counts_df = ingest_and_count((3, "books", "why?"), (9, "books", "so"))
    assert sorted(map(tuple, updated_counts_df.collect())) == [
        ("books", 1, 1, 0, 0),
        ("books", 2, 1, 0, 0),
        ("web", 0, 1, 0, 0),
        ("web", 3, 1, 1, 0),
    ]
    good_lost = collect_by_key(
        audit_filter_orders(updated_counts_df, filters).filter("part = 'web'"),
        "filter_order",
        "step",
        value="good_lost",
    )
    assert good_lost == {("QX", 1): 1, ("QX", 2): 0, ("XQ", 1): 1, ("XQ", 2): 0}


def test_batch_retry_is_idempotent_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    files = (
        [(9, "a", "same"), (8, "a", "other")],
        [(5, "b", "same")],
        [(1, "a", "same"), (6, "b", "same")],
    )
    source_dir = write_stream_files(tmp_path / "crawl", *files)
    state_dir = str(tmp_path / "state")
    original_merge = KeyedTable.merge

    def failing_merge(table, load_id, rows):
        if (table.name, load_id) == ("text_holders", 1):
            raise OSError("a failure made up for the test")
        original_merge(table, load_id, rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(KeyedTable, "merge", failing_merge)
        filter_interactions(spark, source_dir, state_dir)
    expected = brute_force_audit([row for rows in files for row in rows])
    assert_same_rows(
        collect_records(filter_interactions(spark, source_dir, state_dir)), expected
    )


def test_empty_table(spark, tmp_path):
    assert (
        collect_records(filter_interactions(spark, write_stream_files(tmp_path, [])))
        == []
    )


def test_report_on_single_file_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_same_rows(
        collect_records(filter_interactions(spark, str(folder))),
        query(folder, FILTER_INTERACTIONS_SQL),
    )
