"""Tests for source mixing on synthetic documents, against a sequential weighted fair queuing reference."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from shoalmark.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    compute_document_sizes,
    build_mixed_texts,
    schedule_mix,
    compute_source_targets,
)
from shoalmark.llm.queries import source_mix
from tests.llm.corpora import generate_text
from tests.support import (
    get_data_folder,
    group_by_key,
    collect_by_key,
    query,
    collect_records,
    table,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def documents(spark, rows):
    clashing_columns = (
        "size",
        "target",
        "weight",
        "epoch",
        "start",
        "length",
        "position",
        "largest",
        "document",
    )
    df = table(spark, "doc_id long, source string, text string", rows)
    return df.withColumns({name: lit("extra") for name in clashing_columns})


def compute_expected_targets(sizes, weights, budget, epochs=3):
    targets = {
        source: Fraction(budget * weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    while excess := sum(
        max(0, target - epochs * sizes[source]) for source, target in targets.items()
    ):
        targets = {
            source: min(target, epochs * sizes[source])
            for source, target in targets.items()
        }
        uncapped_sources = [
            source for source in targets if targets[source] < epochs * sizes[source]
        ]
        for source in uncapped_sources:
            targets[source] += excess * Fraction(
                weights[source], sum(map(weights.get, uncapped_sources))
            )
    return {source: float(target) for source, target in targets.items()}


def make_skewed_sources():
    """Return rows and weights: one source has most rows, one a huge document, and one is too small for its weight."""
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["mid"] * 90 + [None] * 60 + ["tiny"] * 4
    rows = [
        (doc_id, source, rng.randint(0, 40)) for doc_id, source in enumerate(sources)
    ]
    return [*rows, (9000, "mid", 2500)], {"hot": 1, "mid": 2, None: 1, "tiny": 3}


def mixed(spark, rows, weights, config):
    sizes_df = table(spark, DOC_SIZES_SCHEMA, rows)
    targets_df = compute_source_targets(
        sizes_df, table(spark, WEIGHTS_SCHEMA, weights.items()), config
    )
    schedule = sorted(
        collect_records(schedule_mix(sizes_df, targets_df, config)),
        key=lambda entry: entry["position"],
    )
    return collect_by_key(targets_df, "source", value="target"), schedule


def test_document_sizes_count_words_split_on_ascii_whitespace(spark):
    texts = [None, "", " \t\n\v\f\r", "one", " a\u00a0b c\x1cd  e\vf ", "w " * 300_000]
    rows = [(doc_id, "s", text) for doc_id, text in enumerate(texts)]
    edge_case_rows = [
        rows[3],
        (6, "s", "short"),
        (6, None, "the longer text"),
        (None, "s", "no id"),
    ]
    actual = collect_by_key(
        compute_document_sizes(documents(spark, [*rows, *edge_case_rows])), "doc_id"
    )
    assert [actual[doc_id]["size"] for doc_id in sorted(actual)] == [
        0,
        0,
        0,
        1,
        3,
        300_000,
        3,
    ]
    assert actual[6]["source"] is None


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, as_if_large):
    sorted_sources = ["", "B", "a", "src10", "src2", "\uffee", "\U0001f600", None]
    sizes_df = table(
        spark,
        DOC_SIZES_SCHEMA,
        [(doc_id, source, 1) for doc_id, source in enumerate(sorted_sources[::-1] * 2)],
    )
    assert collect_by_key(
        assign_cyclic_weights(sizes_df, (1, 2, 3)), "source", value="weight"
    ) == dict(zip(sorted_sources, [1, 2, 3] * 3))


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Initial targets are 200 each. Source b only exceeds its cap after redistribution raises it to 323.3.
    sizes = {
        "none": 0,
        "a": 10,
        "b": 90,
        "c": 300,
        "d": 500,
        "unlisted": 60,
        "broken": 40,
    }
    sizes_df = table(
        spark,
        DOC_SIZES_SCHEMA,
        [(doc_id, *entry) for doc_id, entry in enumerate(sizes.items())],
    )
    weights = [
        *((source, 1.0) for source in ("none", "a", "b", "c", "d")),
        ("d", 0.5),
        ("broken", math.nan),
    ]

    def collect_targets(config):
        targets = collect_by_key(
            compute_source_targets(
                sizes_df, table(spark, WEIGHTS_SCHEMA, weights), config
            ),
            "source",
            value="target",
        )
        return [targets[source] for source in sizes]

    assert collect_targets(MixtureConfig()) == [0, 30, 270, 350, 350, 0, 0]
    assert collect_targets(MixtureConfig(share=9, epochs=2)) == [
        0,
        20,
        180,
        600,
        1000,
        0,
        0,
    ]


def test_whole_document_schedule_matches_weighted_fair_queuing(spark, as_if_large):
    rows, weights = make_skewed_sources()
    targets, schedule = mixed(spark, rows, weights, MixtureConfig(whole=True, seed=5))
    epochs_df = table(
        spark,
        f"{DOC_SIZES_SCHEMA}, epoch int",
        [(*row, epoch) for row in rows if row[2] for epoch in (1, 2, 3)],
    )
    queues = group_by_key(
        collect_records(
            epochs_df.orderBy("epoch", xxhash64(lit(5), "epoch", "doc_id"))
        ),
        "source",
    )

    emitted = Counter()
    expected = []
    remaining_budget = sum(size for *_, size in rows)

    def get_virtual_finish_key(row):
        return (emitted[row["source"]] + row["size"]) / targets[row["source"]], row[
            "doc_id"
        ]

    while True:
        head = min(
            (queue[0] for queue in queues.values() if queue), key=get_virtual_finish_key
        )
        if head["size"] > remaining_budget:
            break
        expected.append((head["doc_id"], head["epoch"], head["size"], emitted.total()))
        emitted[head["source"]] += queues[head["source"]].pop(0)["size"]
        remaining_budget -= head["size"]
    assert [
        (entry["doc_id"], entry["epoch"], entry["length"], entry["position"])
        for entry in schedule
    ] == expected


def test_mix_with_truncation_meets_targets_and_stays_proportional(spark, as_if_large):
    rows, weights = make_skewed_sources()
    targets, schedule = mixed(spark, rows, weights, MixtureConfig())
    sizes = {
        source: sum(size for _, doc_source, size in rows if doc_source == source)
        for source in weights
    }
    assert targets == pytest.approx(
        compute_expected_targets(sizes, weights, sum(sizes.values()))
    )

    emitted = Counter()
    for entry in schedule:
        assert entry["position"] == emitted.total()
        emitted[entry["source"]] += entry["length"]
        assert (
            abs(emitted["hot"] / targets["hot"] - emitted[None] / targets[None])
            <= 40 / targets[None] + 1e-12
        )
    assert (
        emitted.total() == sum(sizes.values()) and emitted["tiny"] == 3 * sizes["tiny"]
    )
    assert all(
        -1 < emitted[source] - target < len(targets)
        for source, target in targets.items()
    )


def test_mix_depends_on_seed_but_not_on_partitioning_or_row_order(spark, configure):
    rows, weights = make_skewed_sources()
    baseline = mixed(spark, rows, weights, MixtureConfig())
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert mixed(spark, rows[::-1], weights, MixtureConfig()) == baseline
    assert mixed(spark, rows, weights, MixtureConfig(seed=1)) != baseline


def test_mixed_texts_follow_schedule(spark):
    rows = [
        (1, "a", " one\ntwo  three "),
        (2, "b", generate_text(2, 11)),
        (2, "b", generate_text(2, 11)),
        (3, None, None),
    ]
    documents_df = documents(spark, rows)
    sizes_df = compute_document_sizes(documents_df)
    schedule_df = schedule_mix(
        sizes_df, compute_source_targets(sizes_df, assign_cyclic_weights(sizes_df, [1]))
    )
    seven_words = " ".join(rows[1][2].split()[:7])
    texts = [
        row["text"] for row in build_mixed_texts(documents_df, schedule_df).collect()
    ]
    assert texts == [rows[0][2], rows[0][2], "one\n", f"{seven_words} "]


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", 0), (2, None, 0)]], ids=["no_documents", "no_words"]
)
def test_empty_corpus_produces_empty_schedule(spark, rows):
    targets, schedule = mixed(spark, rows, {"a": 1, None: 2}, MixtureConfig())
    assert schedule == [] and targets == {source: 0 for _, source, _ in rows}


def test_report_covers_every_document(spark):
    folder = get_data_folder("sf0.01")
    input_rows = query(folder, "SELECT doc_id, source, text FROM documents")
    doc_sizes = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        for row in input_rows
    }
    source_sizes = {
        source: sum(doc_sizes[row["doc_id"]] for row in rows)
        for source, rows in group_by_key(input_rows, "source").items()
    }
    targets = compute_expected_targets(
        source_sizes,
        {source: 1 + i % 3 for i, source in enumerate(sorted(source_sizes))},
        sum(doc_sizes.values()),
    )

    report = collect_records(source_mix(spark, str(folder)))
    assert sorted((row["doc_id"], row["size"]) for row in report) == sorted(
        doc_sizes.items()
    )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in report)
    for source, rows in group_by_key(report, "source").items():
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sum(row["taken"] for row in rows) - targets[source]) < len(targets)
