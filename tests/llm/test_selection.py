"""Tests for filtering documents by keep/drop decisions and deduplicating by ID. The credential is synthetic."""

import re

import pytest

from shoalmark.llm.secret_scan import mask_secrets
from shoalmark.llm.selection import filter_by_decisions, deduplicate_by_id
from shoalmark.sources import bucketed_tables
from tests.llm.corpora import make_documents_df
from tests.support import collect_by_key, get_physical_plan, collect_records, table

DECISIONS_SCHEMA = "doc_id long, kept boolean"


def test_filter_drops_id_only_when_all_decisions_reject_it(spark, as_if_large):
    documents = make_documents_df(
        spark,
        [(1, "a"), (2, None), (3, ""), (3, ""), (4, "undecided"), (None, "no id")],
    )
    filtered = filter_by_decisions(
        documents,
        table(spark, DECISIONS_SCHEMA, [(1, False), (2, True), (3, True), (3, False)]),
    )
    assert filtered.dtypes == documents.dtypes
    assert sorted(row["doc_id"] for row in collect_records(filtered)) == [2, 3, 3, 4]


def test_deduplication_keeps_longest_then_lexicographically_last_text(
    spark, as_if_large
):
    rows = [
        (1, "single"),
        (2, None),
        (2, None),
        (3, "z"),
        (3, "aa"),
        (3, "ab"),
        (3, None),
        *[(4, "hot")] * 50,
    ]
    documents = (
        make_documents_df(spark, rows)
        .select("text", "kept", "doc_id")
        .withColumnRenamed("kept", "count")
    )
    deduplicated = deduplicate_by_id(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_by_key(deduplicated, "doc_id", value="text") == {
        1: "single",
        2: None,
        3: "ab",
        4: "hot",
    }


def drop_the_first(documents):
    return deduplicate_by_id(
        filter_by_decisions(
            documents, table(documents.sparkSession, DECISIONS_SCHEMA, [(1, False)])
        )
    )


@pytest.mark.parametrize(
    "step, expected",
    [
        (drop_the_first, {2: "token=abcdefgh"}),
        (mask_secrets, {1: None, 2: "token=<SECRET>"}),
    ],
)
def test_bucketed_texts_are_not_shuffled_with_large_decision_table(
    spark, as_if_large, step, expected
):
    with bucketed_tables(spark, "doc_id") as save_bucketed:
        result = step(
            save_bucketed(make_documents_df(spark, [(1, None), (2, "token=abcdefgh")]))
        )
        plan = get_physical_plan(result.repartition(3, "doc_id"))
        (shuffled_columns,) = re.findall(
            r"Exchange.*?FileScan parquet (\S*)", plan, re.DOTALL
        )
        assert shuffled_columns.startswith("[doc_id") and "text" not in shuffled_columns
        assert collect_by_key(save_bucketed(result), "doc_id", value="text") == expected
