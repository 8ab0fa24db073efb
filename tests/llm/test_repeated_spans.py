"""Tests for suffix array construction and repeated span removal."""

import hashlib
import os
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalmark.llm.queries import repeated_passages
from shoalmark.llm.repeated_spans import (
    RepeatSearchConfig,
    WordRepeatSearchConfig,
    _find_duplicate_windows,
    remove_repeated_spans,
)
from shoalmark.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text
from tests.support import assert_same_rows, get_data_folder, query, collect_records


def assert_suffixes_sorted(text: bytes):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert (
        build_plcp_array(np.frombuffer(text, np.uint8), suffix_array)[
            suffix_array
        ].tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=60).map(bytes),
    st.integers(1, 5),
)
def test_suffix_array_with_small_alphabet(pattern, repeats):
    assert_suffixes_sorted(pattern * repeats)


def test_suffix_array_with_long_repetitive_text():
    assert_suffixes_sorted(
        (
            generate_text(1, 900) + "ab" * 300 + generate_text(1, 100) + "z" * 200
        ).encode()
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 256, 65_536]), max_size=60), st.integers(1, 5))
def test_suffix_array_with_int32_symbols(pattern, repeats):
    text = pattern * repeats
    suffix_array = build_suffix_array(np.array(text, np.int32))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert (
        build_plcp_array(np.array(text, np.int32), suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1]), min_size=60, max_size=60).map(bytes),
    st.sets(st.integers(0, 56)).map(sorted),
)
def test_duplicate_window_search_only_considers_given_offsets(text, offsets):
    counts = Counter(text[offset : offset + 4] for offset in offsets)
    actual = _find_duplicate_windows(
        np.frombuffer(text, np.uint8), np.array(offsets, np.int64), 4
    )
    assert sorted(actual) == [
        offset for offset in offsets if counts[text[offset : offset + 4]] > 1
    ]


def brute_force_remove_byte_spans(rows, window_size):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[offset : offset + window_size]
        for _, data in encoded_rows
        for offset in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded_rows:
        removal_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window_size + 1):
            if counts[data[offset : offset + window_size]] > 1:
                removal_mask[offset : offset + window_size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
        }


def brute_force_remove_word_spans(rows, window_size):
    def iter_word_windows(data):
        word_spans = [
            match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", data)
        ]
        words = data.split()
        for i in range(len(words) - window_size + 1):
            yield b" ".join(words[i : i + window_size]), word_spans[i][0], word_spans[
                i + window_size - 1
            ][1]

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        words for _, data in encoded_rows for words, _, _ in iter_word_windows(data)
    )
    for doc_id, data in encoded_rows:
        removal_mask = np.zeros(len(data), bool)
        for words, start, end in iter_word_windows(data):
            if counts[words] > 1:
                removal_mask[start:end] = True
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"start": start, "end": end}
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ],
            "kept": np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
        }


def make_edge_case_rows():
    passage = generate_text(1, 300).encode("ascii", "ignore").decode()
    base_text = generate_text(2, 400)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "q" * 400,
            "r" * 401,
            "né " * 300,
            "xy" * 200 + "x",
        ),
        *(
            f"<{passage[:400]}>",
            f"[{passage[:400]}]",
            f"<{passage[500:899]}>",
            f"[{passage[500:899]}]",
        ),
        *(passage[1000:1200], passage[1200:1400], passage[1000:1400]),
        generate_text(3, 40_000)
        + base_text
        + generate_text(4, 100)
        + generate_text(3, 80),
        *(replace_random_words(base_text, seed, 3) for seed in range(12)),
        *(
            generate_text(10 + seed, 60)
            + passage[1500:1890]
            + generate_text(50 + seed % 20, 60)
            for seed in range(30)
        ),
    ]
    return [*enumerate(texts), (900, generate_text(5, 90)), (900, generate_text(5, 90))]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(shard_bytes=3000, crowd=2),
        RepeatSearchConfig(window=15),
    ],
    ids=str,
)
def test_byte_span_removal_matches_brute_force(spark, search):
    rows = make_edge_case_rows()
    actual = collect_records(
        remove_repeated_spans(
            make_documents_df(spark, [*rows, (None, "q" * 400)]), search
        )
    )
    assert_same_rows(actual, list(brute_force_remove_byte_spans(rows, search.window)))


def awkward_word_rows():
    words = generate_text(6, 400).split()
    texts = [
        *(" \t\n", "a " * 51, "b " * 52, "\0 \0\0\u00a0" * 60),
        *(
            " ".join(words[:51]),
            " \r\n".join(["before", *words[:51], "after"]),
            "\v\f".join(words[:51]) + "\t",
        ),
        *(
            " ".join(["one", *words[60:110], "two"]),
            " ".join(["three", *words[60:110], "four"]),
        ),
        *(
            " ".join(words[120:171]),
            " ".join(words[120:171]) + "s",
            "un" + " ".join(words[120:171]),
        ),
        *(" ".join(words[200:230]), " ".join(words[230:260]), " ".join(words[200:260])),
        *(
            " ".join([*words[300:330], "w" * 40 + middle + "w" * 40, *words[330:360]])
            for middle in "xyy"
        ),
        generate_text(7, 140_000),
        " ".join(generate_text(7, 140_000).split()[131_000:131_200]),
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(texts, 1000),
        (1000, " ".join(words[:70])),
    ]


@pytest.mark.parametrize(
    "search",
    [
        WordRepeatSearchConfig(),
        WordRepeatSearchConfig(shard_bytes=3000, crowd=2),
        WordRepeatSearchConfig(window=2),
    ],
    ids=str,
)
def test_word_span_removal_matches_brute_force(spark, search):
    rows = awkward_word_rows()
    actual = collect_records(
        remove_repeated_spans(make_documents_df(spark, rows), search)
    )
    assert_same_rows(actual, list(brute_force_remove_word_spans(rows, search.window)))


def test_rejects_single_word_window():
    with pytest.raises(ValueError, match="two words or more"):
        WordRepeatSearchConfig(window=1)


@pytest.mark.parametrize(
    "make_rows",
    [awkward_word_rows, lambda: [(1, None), (2, " ")]],
    ids=["awkward", "wordless"],
)
def test_marking_does_not_remove_additional_text(spark, make_rows):
    rows = make_rows()
    reference_pairs = zip(
        brute_force_remove_byte_spans(rows, 400),
        brute_force_remove_word_spans(rows, 51),
    )
    actual = collect_records(
        remove_repeated_spans(
            make_documents_df(spark, rows), mark=WordRepeatSearchConfig()
        )
    )
    assert_same_rows(
        actual,
        [
            {**byte_result, "marked": word_result["spans"]}
            for byte_result, word_result in reference_pairs
        ],
    )


def test_report_marks_spans_over_50_words_below_removal_threshold(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{letter}{i}" for i in range(word_count))
        for letter, word_count in [("p", 51), ("s", 50)]
    )
    texts = [
        f"né {passage} two",
        f"{passage}\nthree",
        f"four {short_passage}",
        f"{short_passage} five",
        generate_text(1, 200),
        None,
    ]
    make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", "text"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_records(repeated_passages(spark, str(tmp_path)).orderBy("doc_id"))
    assert [row["n_removed"] for row in report] == [0] * 6
    assert [row["n_marked"] for row in report] == [
        len(passage),
        len(passage),
        0,
        0,
        0,
        0,
    ]


def test_spans_are_removed_per_text_for_duplicate_ids(spark):
    passage = generate_text(1, 90)
    rows = [
        (1, passage + generate_text(2, 30)),
        (1, generate_text(3, 50) + passage),
        (1, generate_text(4, 200)),
        (2, generate_text(4, 70)),
    ]
    assert_same_rows(
        collect_records(remove_repeated_spans(make_documents_df(spark, rows))),
        list(brute_force_remove_byte_spans(rows, 400)),
    )


def test_empty_table(spark):
    assert collect_records(remove_repeated_spans(make_documents_df(spark, []))) == []


def test_report_matches_brute_force_on_full_corpus(spark):
    folder = get_data_folder("sf0.001")
    rows = [
        tuple(row.values())
        for row in query(folder, "SELECT doc_id, text FROM documents")
    ]
    marked_byte_counts = [
        row["n_bytes"] - len(row["kept"])
        for row in brute_force_remove_word_spans(rows, 51)
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            n_marked,
        )
        for (doc_id, n_bytes, spans, retained_bytes), n_marked in zip(
            map(dict.values, brute_force_remove_byte_spans(rows, 400)),
            marked_byte_counts,
        )
    ]
    assert sorted(
        map(tuple, repeated_passages(spark, str(folder)).collect())
    ) == sorted(expected)
