"""Tests for least-squares packing plans and sequence packing."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoalmark.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    assign_chunks_to_sequences,
)
from shoalmark.llm.packing_plan import (
    enumerate_combinations,
    fit_repeat_counts,
    plan_packs,
)
from shoalmark.llm.queries import sequence_packing
from shoalmark.llm.tokens import TextEncoder, resolve_vocabulary_path
from tests.llm.corpora import assert_manifest_covers, make_documents_df, generate_text
from tests.support import (
    get_data_folder,
    group_by_key,
    collect_by_key,
    query,
    collect_records,
    table,
)

EDGE_CASE_TEXTS = [
    "",
    " \n",
    " It's ΟΔΟΣ é ́x y\x1cz ",
    "a \x01 b\x01",
    "x<|endoftext|> 12.5 世界🙂",
    "z" * 9000,
]


def test_combinations_sum_to_window_size():
    actual = [
        tuple(row[row > 0]) for row in enumerate_combinations(np.arange(1, 7), 6, 3)
    ]
    assert sorted(actual) == sorted(
        [(6,), (5, 1), (4, 2), (3, 3), (4, 1, 1), (3, 2, 1), (2, 2, 2)]
    )
    assert enumerate_combinations(np.array([1, 3, 4]), 6, 3).tolist() == [
        [3, 3, 0],
        [4, 1, 1],
    ]


def test_fit_satisfies_nonnegative_least_squares_optimality_conditions():
    lengths = enumerate_combinations(np.arange(1, 25), 24, 3)
    histogram = np.append(0, np.random.default_rng(0).integers(0, 900, 24))
    matrix = np.array([np.bincount(row, minlength=25)[1:] for row in lengths]).T
    repeats = fit_repeat_counts(lengths, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=20))
def test_plan_uses_every_item_once(counts):
    packed_counts = Counter()
    for combination, repeats in plan_packs(np.array([0, *counts]), 3).items():
        assert sum(combination) <= len(counts)
        for length in combination:
            packed_counts[length] += repeats
    assert [packed_counts[length + 1] for length in range(len(counts))] == counts


def brute_force_min_packs(lengths, capacity):
    """Return the minimum number of packs by running next-fit bin packing on every permutation of the items."""

    def count_packs(order):
        count, remaining = 0, 0
        for length in order:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, capacity - length)
            )
        return count

    return min(map(count_packs, set(permutations(lengths))))


def test_plan_exceeds_scaled_brute_force_by_at_most_one_pack():
    rng = np.random.default_rng(1)
    for _ in range(15):
        split_points = [
            sorted(rng.choice(np.arange(1, 30), count, replace=False))
            for count in (1, 1, 2)
        ]
        lengths = [
            int(length)
            for points in split_points
            for length in np.diff([0, *points, 30])
        ]
        num_packs = sum(
            plan_packs(1000 * np.bincount(lengths, minlength=31), 3).values()
        )
        assert num_packs <= 1000 * brute_force_min_packs(lengths, 30) + 1


def test_plan_finds_a_perfect_packing():
    histogram = np.bincount([11, 5, 4, 7, 7, 6], minlength=21) * 1000
    assert sum(plan_packs(histogram, 3).values()) == 2000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_batches(name):
    tokenizer_json = resolve_vocabulary_path(name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        [""],
        [generate_text(1, 500)],
        [*EDGE_CASE_TEXTS, generate_text(1, 700)],
        [generate_text(1, 20)],
    ):
        ids, offsets = encoder.encode(pa.array(["sliced away", *texts])[1:])
        actual = [segment.tolist() for segment in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_sequences_contain_every_token_once_with_minimal_padding(spark):
    vocabulary_path = resolve_vocabulary_path("word_bpe_49k.json")
    window_size = 128
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        *(generate_text(seed, 2 + seed % 37) for seed in range(400)),
    ]
    rows = [*enumerate(texts), (7, texts[7])]
    chunks_df = tokenise_and_chunk(
        make_documents_df(spark, [*rows, (None, "no id")]),
        vocabulary_path,
        window_size,
        end_id=1,
    )
    assignments_df = assign_chunks_to_sequences(chunks_df, window_size)
    assignments = collect_records(assignments_df)
    tokenizer = Tokenizer.from_file(str(vocabulary_path))

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    assert expected == Counter(
        (row["doc_id"], row["doc_tokens"], *entry)
        for row in assignments
        for entry in enumerate(np.frombuffer(row["ids"], "<u4").tolist(), row["start"])
    )

    sequences = collect_by_key(
        assemble_sequences(assignments_df, window_size, pad_id=0),
        "sequence_id",
        value="ids",
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, chunks in group_by_key(assignments, "sequence_id").items():
        packed = b""
        for row in sorted(chunks, key=lambda row: row["offset"]):
            assert (4 * row["offset"], 4 * row["length"]) == (
                len(packed),
                len(row["ids"]),
            )
            packed += row["ids"]
        assert len(packed) <= 4 * window_size
        assert sequences[sequence_id] == (
            packed
            if len(packed).bit_count() == 1
            else packed.ljust(4 * window_size, b"\0")
        )
    assert len(sequences) == math.ceil(
        sum(row["length"] for row in assignments) / window_size
    )


@pytest.mark.parametrize(
    "count, shortest, longest, most_cuts",
    [(30_000, 5, 30, 260), (600, 1100, 1300, 352), (5000, 1, 1200, 50)],
)
def test_only_last_sequence_is_padded(
    spark, as_if_large, count, shortest, longest, most_cuts
):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, count).tolist()
    rows = [
        (doc_id, 0, length, bytes(4 * length)) for doc_id, length in enumerate(lengths)
    ]
    chunks_df = table(spark, "doc_id long, start long, length long, ids binary", rows)
    assignments = collect_records(
        assign_chunks_to_sequences(chunks_df, 2048, digest=F.length)
    )
    assert (
        all(row["ids"] == 4 * row["length"] for row in assignments)
        and count <= len(assignments) <= count + most_cuts
    )
    sequence_lengths = [
        sum(row["length"] for row in rows)
        for _, rows in sorted(group_by_key(assignments, "sequence_id").items())
    ]
    assert sequence_lengths == [2048] * (sum(lengths) // 2048) + [sum(lengths) % 2048]


def test_report_covers_every_token_in_corpus(spark):
    folder = get_data_folder("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in query(folder, "FROM documents")}
    assert_manifest_covers(collect_records(sequence_packing(spark, str(folder))), texts)


def test_empty_table(spark):
    chunks_df = tokenise_and_chunk(
        make_documents_df(spark, []),
        resolve_vocabulary_path("word_bpe_49k.json"),
        2048,
        end_id=1,
    )
    assert collect_records(assign_chunks_to_sequences(chunks_df, 2048)) == []


def test_rejects_chunk_longer_than_window(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_chunks_to_sequences(
            table(spark, "doc_id long, start long, length long", [(1, 0, 9)]), 8
        )
