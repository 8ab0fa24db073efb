"""Detect personal data (PII) by format, and discover more identifiers from the contexts of known ones.

Bootstrapping runs on a bipartite graph. *Instances* are the distinct identifier-like strings in the
corpus, and *patterns* are the words that precede or surround them. Instances matching a known format
are the seeds. A pattern's confidence is the smoothed mean over its instances, and an instance takes the
confidence of its best trusted pattern. Common words such as "the" co-occur with seeds by chance, so only
*informative* patterns are used: those far more likely than the average word to appear next to an identifier.
The implementation uses only DataFrame functions.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat,
    contains,
    count,
    count_if,
    explode,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    try_element_at,
    when,
)

from shoalmark.llm.batches import select_valid_texts
from shoalmark.llm.spans import SpanRule, find_spans
from shoalmark.operators.joins import prepare_for_skew_join
from shoalmark.sources import Saver, materialize, working_tables

DISCOVERED_KIND = "context"
CONTEXT_CHARACTERS = 48

# Runs of letters and digits, optionally joined by punctuation that can occur inside an identifier.
WORD_PATTERN = r"[\p{L}\p{N}]++(?:[._%+@/-]++[\p{L}\p{N}]++)*+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


# Lookbehinds and possessive quantifiers do not change the matches, but keep matching linear-time on long runs.
SEED_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        valid=_is_ipv4_address,
    ),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9])++", valid=_is_card_number),
    SpanRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

# Matches a word containing a digit or an at sign, or grouped digits, at least six characters long.
IDENTIFIER_RULE = SpanRule(
    "identifier",
    r"(?<![A-Za-z0-9._%+@/-])[+(]?(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9]++"
    r"(?:(?:[._%+@/-]++|(?<=[0-9])[\x20().-]{1,2}(?=[0-9]))[A-Za-z0-9]++)*+",
    valid=lambda value: length(value) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping identifiers from context patterns.

    ``confidence`` is the minimum score of a trusted pattern. ``doubt`` is a pseudocount of unknown instances
    added to each pattern, so that a few chance matches cannot make it trusted. ``steps`` is the maximum number
    of pattern hops from a seed, which limits semantic drift. A pattern is informative if its rarest word has
    at least ``association`` times the baseline odds of appearing next to an identifier.
    """

    confidence: float = 0.7
    doubt: float = 2.0
    steps: int = 4
    association: float = 10.0


def find_personal_data(
    documents: DataFrame,
    rules: Sequence[SpanRule] = SEED_RULES,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``kind``, ``start``, exclusive ``end`` in code points, and ``confidence``.

    Rule matches have confidence 1. Discovered identifiers have the kind ``context`` and are reported
    wherever they occur, even outside the context they were discovered in. Null and empty texts yield no
    spans. Spans of different kinds may overlap. Duplicate rows and texts do not add instances to a
    pattern. A ``doc_id`` with multiple texts gets the spans from all of them.
    """
    all_rules = [*rules, IDENTIFIER_RULE]
    # These two regexes are expensive because they try every word, so skip texts without the required characters.
    prefilters = {
        "email": contains("text", lit("@")),
        IDENTIFIER_RULE.kind: col("text").rlike("[0-9@]"),
    }
    spans = materialize(
        find_spans(
            select_valid_texts(documents), all_rules, prefilters, CONTEXT_CHARACTERS
        )
    )
    mentions = spans.filter(col("kind") == IDENTIFIER_RULE.kind).withColumnRenamed(
        "value", "instance"
    )
    is_seed = reduce(operator.or_, (rule.occurs_in(col("instance")) for rule in rules))
    with working_tables(documents.sparkSession) as save:
        contexts = mentions.select(
            "instance",
            is_seed.alias("is_seed"),
            _build_context_patterns().alias("patterns"),
        )
        contexts = save(
            contexts.select("instance", "is_seed", explode("patterns").alias("pattern"))
        )
        informative_patterns = _select_informative_patterns(
            contexts,
            save(_count_words(documents)),
            mentions.count(),
            bootstrap.association,
        )
        edges = save(
            contexts.distinct().join(
                prepare_for_skew_join(informative_patterns), "pattern", "left_semi"
            )
        )
        discovered = materialize(_bootstrap_instances(edges, bootstrap, save))

    rule_spans = spans.filter(col("kind") != IDENTIFIER_RULE.kind).withColumn(
        "confidence", lit(1.0)
    )
    discovered_spans = mentions.join(discovered, "instance").withColumn(
        "kind", lit(DISCOVERED_KIND)
    )
    columns = ["doc_id", "kind", "start", "end", "confidence"]
    return rule_spans.select(columns).unionByName(discovered_spans.select(columns))


def _build_context_patterns() -> Column:
    """Build a mention's context patterns: the previous word, the previous two words, and the words on both sides."""
    words_before, words_after = (
        regexp_extract_all(lower(side), lit(r"\S+"), 0) for side in ("before", "after")
    )
    previous_word = try_element_at(words_before, lit(-1))
    placeholder = lit("\t")
    return array_compact(
        array(
            concat(previous_word, placeholder),
            concat(
                try_element_at(words_before, lit(-2)),
                lit(" "),
                previous_word,
                placeholder,
            ),
            concat(previous_word, placeholder, try_element_at(words_after, lit(1))),
        )
    )


def _explode_words(text_col: str) -> Column:
    return explode(regexp_extract_all(lower(text_col), lit(WORD_PATTERN), 0)).alias(
        "word"
    )


def _count_words(documents: DataFrame) -> DataFrame:
    return (
        select_valid_texts(documents)
        .select(_explode_words("text"))
        .groupBy("word")
        .count()
    )


def _select_informative_patterns(
    contexts: DataFrame, word_counts: DataFrame, n_mentions: int, min_odds_ratio: float
) -> DataFrame:
    """Return patterns strongly associated with identifiers. Punctuation-only patterns have no word to score and are dropped."""
    n_other_words = max(
        (word_counts.agg(F.sum("count")).first()[0] or 0) - n_mentions, 1
    )
    mention_count = col("mentions")
    background_count = col("rarest") - col("mentions")
    return (
        contexts.groupBy("pattern")
        .agg(count("*").alias("mentions"))
        .select("*", _explode_words("pattern"))
        .join(word_counts, "word")
        .groupBy("pattern", "mentions")
        .agg(F.min("count").alias("rarest"))
        .filter(
            mention_count
            >= min_odds_ratio * n_mentions / n_other_words * background_count
        )
    )


def _bootstrap_instances(
    edges: DataFrame, bootstrap: BootstrapConfig, save: Saver
) -> DataFrame:
    """Alternately score patterns and instances until convergence, and return each new ``instance`` with its ``confidence``.

    An instance's ``distance`` is the minimum number of trusted patterns on a path to it from a seed.
    The loop terminates because confidences only increase (in multiples of 1e-6, up to 1) and distances only decrease.
    """
    patterns = save(
        edges.groupBy("pattern")
        .agg(
            count_if("is_seed").alias("seeds"),
            (count("*") + bootstrap.doubt).alias("weight"),
        )
        .filter(1 - bootstrap.doubt / col("weight") >= bootstrap.confidence)
    )
    non_seed_edges = edges.filter("NOT is_seed")
    pattern_stats = patterns.withColumns(
        {"evidence": lit(0.0), "nearest": lit(None).cast("int")}
    )
    score = (col("seeds") + coalesce("evidence", lit(0.0))) / col("weight")
    distance = when(col("seeds") > 0, 0).otherwise(col("nearest")) + 1
    # Decimal sums are order-independent, which keeps scores at the threshold deterministic.
    instance_aggs = F.max("score").cast("decimal(7, 6)").alias("confidence"), F.min(
        "distance"
    ).alias("distance")
    pattern_aggs = F.sum("confidence").alias("evidence"), F.min("distance").alias(
        "nearest"
    )
    totals = (None, None)
    while True:
        scored = pattern_stats.select(
            "pattern", score.alias("score"), distance.alias("distance")
        )
        trusted = scored.filter(
            (col("score") >= bootstrap.confidence)
            & (col("distance") <= bootstrap.steps)
        )
        discovered = save(
            non_seed_edges.join(prepare_for_skew_join(trusted), "pattern")
            .groupBy("instance")
            .agg(*instance_aggs)
        )
        previous_totals = totals
        totals = tuple(discovered.agg(F.sum("confidence"), F.sum("distance")).first())
        if totals == previous_totals:
            return discovered.select("instance", col("confidence").cast("double"))
        pattern_evidence = (
            non_seed_edges.join(discovered, "instance")
            .groupBy("pattern")
            .agg(*pattern_aggs)
        )
        pattern_stats = patterns.join(pattern_evidence, "pattern", "left")
