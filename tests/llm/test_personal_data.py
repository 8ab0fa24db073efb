"""Tests for regex-based and context-based PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from shoalmark.llm.personal_data import BootstrapConfig, find_personal_data
from shoalmark.llm.queries import personal_data_spans
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_by_key, get_physical_plan, collect_records

FRAGMENTS = [
    *"a_@. -",
    "b.c",
    "1.2",
    "255.",
    "256",
    "007",
    "+1 ",
    "(555)",
    "4111 1111 ",
    "1111 1111",
    "é🙂",
]


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    checksum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(digits(text)[::-1])
    )
    return 16 <= len(digits(text)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def brute_force_pii_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3." + "0" * 30 + "4",
        "1.2.3." + "9" * 30,
        "4111-1111-1111-1111",
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(600)]
    make_documents_df(spark, [*enumerate(texts), (2, texts[2])]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = personal_data_spans(spark, str(tmp_path))
    assert "Python" not in get_physical_plan(report)
    actual = collect_by_key(report, "doc_id")
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        expected, row = brute_force_pii_spans(text or ""), actual[doc_id]
        assert row["spans"].startswith(",".join(expected))
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )


def test_detects_pii_after_very_long_prefixes(spark):
    prefixes = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "a." * 150_000 + "@",
        generate_text(1, 40_000),
    ]
    spans = collect_records(
        find_personal_data(
            make_documents_df(
                spark, [(n, f"{prefix}; x@y.org") for n, prefix in enumerate(prefixes)]
            )
        )
    )
    assert sorted((row["doc_id"], row["start"]) for row in spans) == [
        (n, len(prefix) + 2) for n, prefix in enumerate(prefixes)
    ]


def test_each_bootstrap_step_discovers_new_identifiers(spark):
    texts = [
        *(f"please contact user{n}@example.com today" for n in range(150)),
        *(f"please contact AB-{n:06} today, badge AB-{n:06}" for n in range(20)),
        "lost badge ZZ-999999",
        "found ZZ-999999 outside",
        *(f"order number {1_000_000 + n} is ready" for n in range(30)),
        *["order number user1@example.com is ready"] * 200,
    ]
    documents = make_documents_df(spark, [*enumerate(texts), (None, texts[0])])

    def discover_identifiers(steps):
        spans = find_personal_data(
            documents, bootstrap=BootstrapConfig(steps=steps)
        ).filter("kind = 'context'")
        return sorted(
            texts[row["doc_id"]][row["start"] : row["end"]]
            for row in collect_records(spans)
        )

    first_step_identifiers = sorted([f"AB-{n:06}" for n in range(20)] * 2)
    assert discover_identifiers(1) == first_step_identifiers
    assert discover_identifiers(2) == [
        *first_step_identifiers,
        "ZZ-999999",
        "ZZ-999999",
    ]


def test_confidence_scores_converge_on_chained_cues(spark):
    # Every cue occurs with seeds, but only reaches the confidence threshold once the previous cue's identifiers are scored.
    cues = ["contact", "account", "member", "patient", "client", "tenant"]
    texts = [f"contact user{n}@example.com" for n in range(20, 30)]
    expected, confidence = {}, 30 / 32
    for cue in cues:
        new_identifiers = [f"{cue}-{n}" for n in range(5)]
        instances = [
            *(f"user{n}@example.com" for n in range(20)),
            *list(expected)[-5:],
            *new_identifiers,
        ]
        texts += [f"{cue} {instance}" for instance in instances]
        expected |= dict.fromkeys(new_identifiers, confidence)
        confidence = (20 + 5 * confidence) / 27
    spans = collect_records(
        find_personal_data(make_documents_df(spark, list(enumerate(texts)))).filter(
            "kind = 'context'"
        )
    )
    actual = {
        texts[row["doc_id"]][row["start"] : row["end"]]: row["confidence"]
        for row in spans
    }
    assert actual == pytest.approx(expected, abs=2e-6)


def test_association_threshold_excludes_common_words_from_patterns(spark):
    texts = [
        f"{cue} user{n}@example.com"
        for cue in ("contact", "the", "|")
        for n in range(30)
    ]
    texts += ["contact AB-123456", "the 1234567890", "| 987654321"]
    texts += [generate_text(seed, 100).replace(" ", " the ") for seed in range(20)]
    documents = make_documents_df(spark, list(enumerate(texts)))

    def discover_identifiers(**overrides):
        spans = find_personal_data(
            documents, bootstrap=BootstrapConfig(**overrides)
        ).filter("kind = 'context'")
        return {
            texts[row["doc_id"]][row["start"] : row["end"]]
            for row in collect_records(spans)
        }

    assert discover_identifiers(association=0) == {"AB-123456", "1234567890"}
    assert discover_identifiers() == {"AB-123456"}


def test_confidence_scores_match_fixed_point_iteration_on_random_graph(spark):
    rng = random.Random(2)
    seeds = [f"user{n}@example.com" for n in range(40)]
    candidates = [f"id-{n:05}" for n in range(40)]
    graph = {
        f"cue{letter}": rng.sample(seeds, rng.randint(0, 35))
        + rng.sample(candidates, 6)
        for letter in "abcdefghijklmn"
    }
    confidences = dict.fromkeys(seeds, 1.0)
    for _ in range(100):
        for instances in graph.values():
            score = sum(confidences.get(instance, 0) for instance in instances) / (
                len(instances) + 2
            )
            confidences |= {
                instance: max(score, confidences.get(instance, 0))
                for instance in instances
                if score >= 0.7
            }
    expected = {
        instance: confidences[instance]
        for instance in candidates
        if instance in confidences
    }

    texts = [
        f"{cue} {instance}"
        for cue, instances in graph.items()
        for instance in instances
    ]
    spans = collect_records(
        find_personal_data(make_documents_df(spark, list(enumerate(texts)))).filter(
            "kind = 'context'"
        )
    )
    actual = {
        texts[row["doc_id"]][row["start"] : row["end"]]: row["confidence"]
        for row in spans
    }
    assert 10 < len(expected) < 38 and actual == pytest.approx(expected, abs=2e-6)


def test_duplicate_id_returns_spans_for_each_text(spark):
    rows = [(1, "mail a@example.com"), (1, "the host is 10.0.0.1"), (1, None)]
    spans = collect_records(find_personal_data(make_documents_df(spark, rows)))
    actual = sorted(
        (row["doc_id"], row["kind"], row["start"], row["end"]) for row in spans
    )
    assert actual == [(1, "email", 5, 18), (1, "ip", 12, 20)]


def test_empty_table(spark):
    assert collect_records(find_personal_data(make_documents_df(spark, []))) == []
