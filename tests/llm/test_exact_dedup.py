"""Tests for sort-based exact deduplication."""

import hashlib
import re

import pytest

from shoalmark.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shoalmark.llm.queries import exact_duplicates
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    get_data_folder,
    group_by_key,
    query,
    collect_records,
)

LONG_TEXT = generate_text(0, 60_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\r\n\v\f",
            "a b",
            "ab",
            "a  b",
            "a\t\tb",
            "a b",
            "AB",
            LONG_TEXT,
            f"{LONG_TEXT} ",
            f"{LONG_TEXT}x",
        ]
    ),
    *((100 + i, "one hot text" + " " * (i % 7)) for i in range(300)),
    *((-1 - i, f"a shared beginning, then {i}") for i in range(200)),
]


def brute_force_dedup(rows):
    documents = [
        {
            "doc_id": doc_id,
            "size": len(text or ""),
            "content": re.sub(r"[\x20\x09-\x0d]", "", text or ""),
        }
        for doc_id, text in rows
    ]
    for content, group in group_by_key(documents, "content").items():
        canonical = min(group, key=lambda row: (-row["size"], row["doc_id"]))
        for row in group:
            yield {
                "doc_id": row["doc_id"],
                "keep_id": canonical["doc_id"],
                "group_size": len(group),
                "kept": row is canonical,
                "text_sha256": hashlib.sha256(content.encode()).hexdigest(),
            }


@pytest.mark.parametrize("ranges", [1, 40])
def test_groups_duplicates_across_range_partitions(spark, ranges):
    rows = [*ROWS, (900, "twice"), (900, "twice")]
    actual = collect_records(
        find_exact_duplicates(
            make_documents_df(spark, [*rows, (None, "ab")]), ranges=ranges
        )
    )
    assert_same_rows(actual, list(brute_force_dedup(rows)))


def test_drop_exact_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    documents_df = make_documents_df(
        spark, [(1, "a b"), (2, "a  b"), (3, "c"), (3, "c"), (4, None)]
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert sorted(
        (row["doc_id"], row["text"]) for row in collect_records(deduped_df)
    ) == [(2, "a  b"), (3, "c"), (4, None)]


def test_empty_table(spark):
    assert collect_records(find_exact_duplicates(make_documents_df(spark, []))) == []


def test_report_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_same_rows(
        collect_records(exact_duplicates(spark, str(folder))),
        query(folder, EXACT_DUPLICATES_SQL),
    )
