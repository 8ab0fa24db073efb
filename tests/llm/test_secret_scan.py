"""Tests for trigram queries and secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalmark.llm.batches import select_valid_texts
from shoalmark.llm.queries import secret_spans
from shoalmark.llm.secret_scan import SECRET_RULES, find_secrets, mask_secrets
from shoalmark.llm.spans import SpanRule
from shoalmark.llm.trigrams import (
    build_index,
    explode_candidates,
    find_candidates,
    build_trigram_query,
)
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_by_key, get_physical_plan, collect_records, table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "to\u212aen",
    *'=" ',
    ": ",
    "é🙂İ",
    "AKIA",
    "Z9" * 3,
    "0a" * 8,
]


def meets(query, text):
    return query is None or query.evaluate(
        {trigram: trigram in text.lower() for trigram in query.trigrams()}
    )


def brute_force_scan(text):
    assignment_spans = [
        match.span()
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    access_key_spans = [
        match.span()
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    hex_spans = [
        match.span() for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
    ]
    spans_by_kind = {
        "assign": assignment_spans,
        "access": access_key_spans,
        "hex": hex_spans,
    }
    spans = sorted(
        (
            (kind, *span)
            for kind, kind_spans in spans_by_kind.items()
            for span in kind_spans
        ),
        key=lambda span: span[1],
    )
    formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = {
        f"n_{kind}": len(kind_spans) for kind, kind_spans in spans_by_kind.items()
    }
    return {
        **counts,
        "base_sha256": hashlib.sha256(formatted_spans.encode()).hexdigest(),
        "spans": formatted_spans,
    }


def test_trigram_query_reflects_regex_structure():
    query = build_trigram_query("(?i)ab(cd|XY)z?[0-9a-f]+end")
    assert meets(query, "ABCD end") and meets(query, "abxy end")
    assert not meets(query, "abcd") and not meets(query, "abc bxy end")


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|d", "(abc)*", r"a.c\d+", "[^x]yz"]
)
def test_trigram_query_is_none_without_required_trigrams(pattern):
    assert build_trigram_query(pattern) is None


@pytest.mark.parametrize(
    "pattern",
    [
        ASSIGNMENT_PATTERN,
        "a(bc){2,5}d",
        "x(ab|c+)?yz[12]{4}",
        "(ab){4}|é[a-c]qrs",
        "ab(c|)de",
    ],
)
@settings(deadline=None, max_examples=40)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert meets(build_trigram_query(pattern), data.draw(st.from_regex(pattern)))


def test_index_lookup_returns_only_candidate_documents(spark):
    texts = select_valid_texts(
        make_documents_df(
            spark,
            [
                (0, "AKIA"),
                (1, "aki"),
                (63, "kia aki"),
                (64, "none"),
                (-1, "makia"),
                (5, None),
            ],
        )
    )
    candidates = find_candidates(
        build_index(texts), {"key": build_trigram_query("AKIA")}
    )
    assert collect_by_key(candidates, "block", value="candidates") == {
        0: [("key", 1 - 2**63)],
        -1: [("key", -(2**63))],
    }
    assert collect_by_key(
        explode_candidates(candidates), "doc_id", value="meets"
    ) == dict.fromkeys([-1, 0, 63], ["key"])


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [None, "", *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(600))]
    texts += [
        "token=secret: abcdefghij",
        generate_text(1, 50_000) + ' token = "abcdefgh"' * 3000,
        "f" * 300_000,
    ]
    make_documents_df(spark, [*enumerate(texts), (9, texts[9])]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = secret_spans(spark, str(tmp_path))
    assert "Python" not in get_physical_plan(report)
    assert collect_by_key(report, "doc_id") == {
        n: {"doc_id": n, **brute_force_scan(text or "")} for n, text in enumerate(texts)
    }


def test_texts_with_duplicate_id_are_scanned_and_masked_independently(spark):
    documents = make_documents_df(
        spark,
        [
            (1, 'token = "abcdefgh"'),
            (1, "nothing to hide here"),
            (1, "my passwd:12345678."),
        ],
    )
    assert sorted(map(tuple, find_secrets(documents).collect())) == [
        (1, "assign", 0, 17),
        (1, "assign", 3, 19),
    ]
    masked = sorted(row.text for row in mask_secrets(documents, mask="#").collect())
    assert masked == ["my passwd:#", "nothing to hide here", 'token = "#"']


def test_detects_known_secret_formats(spark):
    examples = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": ".".join(["eyJ" + "X" * 9] * 3),
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
    }
    rows = enumerate(
        [*(f"é {text}." for text in examples.values()), "db://me:XXXX@example.com"]
    )
    actual = {
        row["kind"]: (row["start"], row["end"])
        for row in collect_records(find_secrets(make_documents_df(spark, rows)))
    }
    assert actual == {kind: (2, 2 + len(text)) for kind, text in examples.items()} | {
        "url_password": (8, 12)
    }


def test_prebuilt_index_supports_new_rules(spark):
    documents = make_documents_df(
        spark, [(1, "my pin-1234"), (2, "pin"), (None, "pin-1234")]
    )
    spans = find_secrets(
        documents,
        [SpanRule("pin", "pin-[0-9]+")],
        build_index(select_valid_texts(documents)),
    )
    assert collect_records(spans) == [
        {"doc_id": 1, "kind": "pin", "start": 3, "end": 11}
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, f"é token={'0a' * 16}Z, then AKIA{'Q' * 16}"),
        (2, "clean"),
        (3, None),
        (4, ""),
        (2, "clean"),
    ]
    documents = make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    masked = mask_secrets(documents, SECRET_RULES, "#")
    assert masked.dtypes == documents.dtypes
    actual = sorted(
        (row["doc_id"], row["text"], row["n_chars"]) for row in collect_records(masked)
    )
    assert actual == [
        (1, "é token=#, then #", 17),
        (2, "clean", -1),
        (2, "clean", -1),
        (3, None, -1),
        (4, "", -1),
    ]


def test_invalid_utf8_before_secret_does_not_shift_mask(spark):
    # Deliberately invalid UTF-8: each lead byte is missing its continuation bytes.
    malformed = table(
        spark, "doc_id long, text binary", [(1, b"\xf0 a \xe2 b token=abcdefgh1 end")]
    )
    masked = mask_secrets(
        malformed.selectExpr("doc_id", "CAST(text AS string) AS text"), mask="#"
    )
    assert [row.text for row in masked.collect()] == ["\ufffd a \ufffd b token=# end"]


def test_empty_table(spark):
    assert collect_records(mask_secrets(make_documents_df(spark, []))) == []
