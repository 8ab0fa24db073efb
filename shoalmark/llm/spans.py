"""Find and mask regex match spans in text using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    get,
    inline_outer,
    left,
    length,
    lit,
    make_valid_utf8,
    map_from_entries,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shoalmark.functions.search import evaluate_once
from shoalmark.sources import materialize


@dataclass(frozen=True)
class SpanRule:
    """A rule that detects one kind of span as the leftmost non-overlapping matches of a regex.

    The pattern must never match the empty string. The *value* is the capturing ``group``, which must end
    where the match ends. The span covers the value, or the full match if ``whole`` is set. A match whose
    value fails ``valid`` is dropped, and its text is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    valid: Callable[[Column], Column] | None = None
    whole: bool = False

    def accepts(self, value: Column) -> Column:
        """Return whether the value passes the rule's validator, if any."""
        return lit(True) if self.valid is None else self.valid(value)

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid match for this rule."""
        return exists(
            regexp_extract_all(text, lit(self.pattern), self.group),
            lambda value: self.accepts(value),
        )


def find_spans(
    texts: DataFrame,
    rules: Sequence[SpanRule],
    filters_by_kind: Mapping[str, Column] | None = None,
    context_chars: int = 0,
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``kind``, ``start`` and exclusive ``end`` in code points, and ``value``.

    The value begins at ``value_start``. ``version`` is a hash of the text that distinguishes texts with the same id.
    ``filters_by_kind`` restricts a kind to rows that satisfy a condition. ``before`` and ``after`` hold up to
    ``context_chars`` characters around the match, stopping at adjacent matches. Duplicate rows count once.

    Spark does not report match positions, so they are computed as running sums of match and gap lengths.
    """
    filters_by_kind = filters_by_kind or {}
    rule_matches = [
        when(
            filters_by_kind.get(rule.kind, lit(True)),
            _extract_matches(rule, col("text"), context_chars),
        )
        for rule in rules
    ]
    scanned = texts.select(
        "doc_id",
        xxhash64("text").alias("version"),
        flatten(array_compact(array(*rule_matches))).alias("matches"),
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "version", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A plain ``inline`` would make Spark infer a filter that runs every pattern a second time.
    return (
        scanned.select("doc_id", "version", inline_outer("matches"))
        .filter(col("kind").isNotNull())
        .repartition("doc_id")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter("valid")
        .withColumns(
            {
                "start": col("end") - col("width"),
                "value_start": col("end") - length("value"),
            }
        )
        .select(
            "doc_id",
            "version",
            "kind",
            "start",
            "value_start",
            "end",
            "value",
            "before",
            "after",
        )
    )


def mask_spans(documents: DataFrame, spans: DataFrame, mask: str) -> DataFrame:
    """Replace each group of overlapping spans with ``mask``, and update the ``n_chars`` column if present.

    Spans are keyed by ``doc_id`` and ``version``, as returned by ``find_spans``. Offsets refer to the text
    as it is searched, with invalid UTF-8 repaired. Other columns, and rows without spans, are unchanged.
    """
    span_window = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    gap = when(col("start") >= col("reached"), struct("reached", "start"))
    gaps_by_doc = (
        spans.select("doc_id", "version", "start", "end", prev_max_end.alias("reached"))
        .groupBy("doc_id", "version")
        .agg(
            sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("last_end")
        )
        # Use doc_id as the only join key to avoid shuffling documents that are bucketed by it.
        .groupBy("doc_id")
        .agg(
            map_from_entries(
                collect_list(struct("version", struct("gaps", "last_end")))
            ).alias("cuts")
        )
    )
    text = col("repaired")
    gap_texts = transform(
        "cut.gaps",
        lambda gap: substr(text, gap["reached"] + 1, gap["start"] - gap["reached"]),
    )
    masked_text = array_join(
        array_append(gap_texts, substr(text, col("cut.last_end") + 1)), mask
    )
    masked_document = col("document").withField("text", col("masked"))
    if "n_chars" in documents.columns:
        masked_document = masked_document.withField(
            "n_chars", length("masked").cast(documents.schema["n_chars"].dataType)
        )
    document = when(col("masked").isNull(), col("document")).otherwise(masked_document)
    return (
        documents.select("doc_id", struct("*").dropFields("doc_id").alias("document"))
        .join(materialize(gaps_by_doc), "doc_id", "left")
        .withColumn("repaired", make_valid_utf8("document.text"))
        .withColumn("cut", try_element_at("cuts", xxhash64(text)))
        .withColumn("masked", masked_text)
        .select("doc_id", document.alias("document"))
        .select("doc_id", "document.*")
        .to(documents.schema.toNullable())
    )


def _extract_matches(rule: SpanRule, text: Column, context_chars: int) -> Column:
    """Return an array with one struct per match, or null if there are no matches."""

    def build_match_array(parts: Column) -> Column:
        def build_match_struct(match: Column, index: Column) -> Column:
            gap = get(parts["gaps"], index)
            value = get(parts["values"], index)
            return struct(
                lit(rule.kind).alias("kind"),
                index.alias("place"),
                (length(gap) + length(match)).alias("advance"),
                length(match if rule.whole else value).alias("width"),
                value.alias("value"),
                rule.accepts(value).alias("valid"),
                right(gap, lit(context_chars)).alias("before"),
                left(get(parts["gaps"], index + 1), lit(context_chars)).alias("after"),
            )

        return transform(parts["matches"], build_match_struct)

    def parse_matches(matches: Column) -> Column:
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        parts = struct(
            matches.alias("matches"),
            values.alias("values"),
            split(text, rule.pattern).alias("gaps"),
        )
        return when(size(matches) > 0, evaluate_once(parts, build_match_array))

    return evaluate_once(regexp_extract_all(text, lit(rule.pattern), 0), parse_matches)
