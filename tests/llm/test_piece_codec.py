"""Tests for SentencePiece encoding with BPE dropout, and for decoding."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shoalmark.llm import piece_codec, piece_merges
from shoalmark.llm.batches import mix_hash64
from shoalmark.llm.piece_codec import (
    SPACE_MARK,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from shoalmark.llm.queries import dropout_encodings
from shoalmark.llm.tokens import resolve_vocabulary_path
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import get_data_folder, collect_by_key, query, collect_records, table

VOCABULARY = resolve_vocabulary_path("piece_bpe_32k.model")
TEXTS = [
    "",
    " ",
    " " * 41 + "x  ",
    "a\nb\t\0<s><0x41>",
    "naïve 世界 🙂𐍈",
    "a" * 3000,
    "thethe" * 200,
    generate_text(1, 2000),
]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(VOCABULARY))


def encode(codec, texts, dropout):
    return codec.encode(pa.array(texts), np.arange(len(texts)) << 40, dropout)


def test_ids_match_sentencepiece_without_dropout(codec, library):
    assert encode(codec, TEXTS, 0).to_pylist() == library.encode(TEXTS)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(f"the {SPACE_MARK}"), min_size=1, max_size=4),
    st.sampled_from([0, 0.3, 1]),
)
def test_arbitrary_text_round_trips(codec, texts, dropout):
    assert codec.decode(encode(codec, texts, dropout)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_sentencepiece_decodes_dropout_encodings(codec, library):
    assert library.decode(encode(codec, TEXTS[1:], 0.3).to_pylist()) == TEXTS[1:]


def test_token_count_increases_with_dropout_up_to_character_level(codec):
    text = "the information about international organisations " * 50
    counts = [len(encode(codec, [text], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)]
    assert counts == sorted(set(counts)) and counts[-1] == len(text) + 1


def test_merges_are_skipped_at_dropout_rate(codec):
    assert len(encode(codec, [" ".join("a" * 5000)], 0.2)[0]) / 5000 == pytest.approx(
        1.2, abs=0.02
    )


def brute_force_bpe_merge(processor, text, hash_key, dropout):
    """Return token IDs by repeatedly merging the highest-scoring adjacent pair not skipped by hash-based dropout."""
    symbols = dict(enumerate((" " + text).replace(" ", SPACE_MARK), start=1))

    def is_merge_allowed(position, piece_id):
        position_hash, piece_hash = mix_hash64(
            np.array([hash_key + position, piece_id + 1], np.uint64)
        ).tolist()
        return not processor.is_unknown(piece_id) and position_hash * (
            piece_hash | 1
        ) % 2**64 >> 32 >= round(dropout * 2**32)

    while True:
        pairs = [
            (processor.piece_to_id(symbols[a] + symbols[b]), a, b)
            for a, b in pairwise(symbols)
        ]
        candidates = [
            (-processor.get_score(piece_id), left, right)
            for piece_id, left, right in pairs
            if is_merge_allowed(left, piece_id)
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for symbol in symbols.values()]
        _, left, right = min(candidates)
        symbols[left] += symbols.pop(right)


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_dropout_encoding_matches_brute_force(codec, library, dropout):
    texts = [
        "the  information about international organisations",
        generate_text(3, 25),
        "the" * 90,
    ]
    expected = [
        brute_force_bpe_merge(library, text, index << 40, dropout)
        for index, text in enumerate(texts)
    ]
    assert (
        encode(codec, texts, dropout).to_pylist() == expected != library.encode(texts)
    )


def test_report_decodes_to_original_corpus(spark, library):
    folder = get_data_folder("sf0.001")
    ids_by_doc = collect_by_key(
        dropout_encodings(spark, str(folder)), "doc_id", value="ids"
    )
    texts = {row["doc_id"]: row["text"] for row in query(folder, "FROM documents")}
    assert {doc_id: library.decode(ids) for doc_id, ids in ids_by_doc.items()} == texts


def test_heap_and_lockstep_merge_strategies_match(codec, monkeypatch):
    lockstep_ids = encode(codec, TEXTS, 0.25)
    monkeypatch.setattr(piece_merges, "LONGEST_IN_STEP", 1)
    assert encode(codec, TEXTS, 0.25) == lockstep_ids


def test_chunking_long_texts_preserves_token_ids(codec, monkeypatch):
    expected = encode(codec, TEXTS, 0.25)
    monkeypatch.setattr(piece_codec, "STRETCH", 50)
    assert encode(codec, TEXTS, 0.25) == expected


def test_encoding_is_deterministic_per_seed_and_round_trips(spark):
    rows = [
        *enumerate([None, *TEXTS, generate_text(2, 40_000), generate_text(1, 2000)])
    ]
    encoded = encode_documents(
        make_documents_df(spark, [*rows, (None, "no id")]), VOCABULARY, seed=1
    )
    baseline = collect_by_key(encoded, "doc_id")
    assert all(row["lossless"] for row in baseline.values())
    assert collect_by_key(
        decode_documents(encoded, VOCABULARY), "doc_id", value="text"
    ) == {n: text or "" for n, text in rows}
    assert baseline[8]["ids"] != baseline[10]["ids"]

    duplicates = make_documents_df(spark, [rows[8], rows[8]])
    assert (
        collect_records(encode_documents(duplicates, VOCABULARY, seed=1))
        == [baseline[8]] * 2
    )
    assert baseline[8] not in collect_records(
        encode_documents(duplicates, VOCABULARY, seed=2)
    )


def test_decoding_skips_control_and_invalid_ids(spark, library):
    rows = [
        (1, None),
        (2, [1, *library.encode("hi"), None, -5, 10**6, 2]),
        (3, [library.piece_to_id("<0xFF>")]),
    ]
    decoded = decode_documents(
        table(spark, "doc_id long, ids array<int>", rows), VOCABULARY
    )
    assert collect_by_key(decoded, "doc_id", value="text") == {1: "", 2: "hi", 3: "�"}


def test_empty_table(spark):
    assert (
        collect_records(
            decode_documents(
                encode_documents(make_documents_df(spark, []), VOCABULARY), VOCABULARY
            )
        )
        == []
    )
