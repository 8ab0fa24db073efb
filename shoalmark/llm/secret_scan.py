"""Find and mask credentials in text using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, length

from shoalmark.llm.batches import select_valid_texts
from shoalmark.llm.spans import SpanRule, find_spans, mask_spans
from shoalmark.llm.trigrams import (
    build_index,
    explode_candidates,
    find_candidates,
    build_trigram_query,
)
from shoalmark.sources import materialize

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SpanRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        valid=lambda value: length(value) >= 8,
        whole=True,
    ),
    SpanRule("access", r"AKIA[A-Z0-9]{12,}"),
    SpanRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SpanRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SpanRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SpanRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SpanRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SpanRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SpanRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,40}-----)?",
    ),
    SpanRule("url_password", r"://[^\s:/@]+:([^\s/@]{3,})(?=@)", group=1),
)

SECRET_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SpanRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind``, ``start`` and exclusive ``end`` in code points.

    Each rule is compiled to a Boolean trigram query and runs only on documents whose postings satisfy it.
    A rule with no required trigrams runs on all documents. To try new rules without reindexing, pass a
    saved ``index`` of these documents from ``build_index``.

    Null and empty texts produce no rows. Spans of different kinds may overlap. Duplicate rows count once,
    and an id with multiple texts gets the spans from all of them.
    """
    return _find_verified_spans(documents, rules, index).select(
        "doc_id", "kind", "start", "end"
    )


def mask_secrets(
    documents: DataFrame,
    rules: Sequence[SpanRule] = SECRET_RULES,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mask``, keeping all columns and all rows with a non-null id.

    The name a secret is assigned to is preserved, as are null texts. Each text for an id is masked independently.
    """
    value_spans = _find_verified_spans(documents, rules).select(
        "doc_id", "version", col("value_start").alias("start"), "end"
    )
    return mask_spans(documents.filter(col("doc_id").isNotNull()), value_spans, mask)


def _find_verified_spans(
    documents: DataFrame, rules: Sequence[SpanRule], index: DataFrame | None = None
) -> DataFrame:
    texts = select_valid_texts(documents)
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    if queries:
        if index is None:
            index = build_index(
                texts, set().union(*(query.trigrams() for query in queries.values()))
            )
        texts = texts.join(
            materialize(explode_candidates(find_candidates(index, queries))),
            "doc_id",
            "left",
        )
    return find_spans(
        texts, rules, {kind: array_contains("meets", kind) for kind in queries}
    )
