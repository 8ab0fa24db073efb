"""Audit the overlap between document filters, using streaming counters maintained with retractions.

A document's failure mask has one bit per filter that it fails. Document counts by part and mask determine
what each filter removes under any ordering, so a single scan of the texts covers all filter orders.

The highest bit marks a duplicate: a smaller id has the same text, and that id may arrive in a later file.
The stream therefore tracks the canonical document per SHA-256 digest: the smallest id so far, with the part
and mask under which it was counted. When a smaller id arrives, the previous canonical document is retracted
from its part's counters and re-added with the duplicate bit set. Only DataFrame functions are used.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    from_json,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.llm.batches import WORD_PATTERN, select_valid_texts
from shoalmark.sources import Workspace, working_tables
from shoalmark.sources.keyed import KeyedTable

COUNT_COLUMNS = ("documents", "good", "toxic")
COUNTER_KEY = ("part", "mask")
CANONICAL_DOC_KEY = ("digest", "doc_id", *COUNTER_KEY)
COUNTER_SCHEMA = "part string, mask int, documents long, good long, toxic long"

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), filter_orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM filter_orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, letter, instr(filter_order, letter)::INT AS step
    FROM filter_orders, letters
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), outcomes AS (
    SELECT *, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step,
           sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM outcomes
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""


@dataclass(frozen=True)
class FilterSet:
    """Filters identified by single letters. Keep the set small: the report has a row per step of every permutation.

    Each predicate in ``tests`` takes a text and its words and returns true if the text fails. ``copies`` names
    the duplicate filter, which fails a text that also appears under a smaller id, even if that document
    fails other filters.
    """

    tests: Mapping[str, Callable[[Column, Column], Column]]
    copies: str

    @property
    def bits(self) -> dict[str, int]:
        """Mapping from filter letter to its bit in the failure mask."""
        return {
            letter: 1 << index
            for index, letter in enumerate([*self.tests, self.copies])
        }


def _is_short(text: Column, words: Column) -> Column:
    return size(words) < 50


def _is_repetitive(text: Column, words: Column) -> Column:
    return 100 * size(array_distinct(words)).cast("long") < 65 * size(words).cast(
        "long"
    )


def _has_excess_uppercase(text: Column, words: Column) -> Column:
    return 100 * regexp_count(text, lit("[A-Z]")).cast("long") > 5 * length(text).cast(
        "long"
    )


def _has_symbols(text: Column, words: Column) -> Column:
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS = FilterSet(
    {
        "A": _is_short,
        "B": _is_repetitive,
        "C": _has_excess_uppercase,
        "D": _has_symbols,
    },
    copies="E",
)


def count_filter_failures(
    documents: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    filters: FilterSet = STANDARD_FILTERS,
    part_col: str = "source",
) -> DataFrame:
    """Process all available stream input and return ``documents``, ``good`` and ``toxic`` counts by part and mask.

    The workspace stores the checkpoint, canonical documents and counters. A later call with the same filters
    resumes from that state, including after a failure. Results do not depend on file arrival order.

    A null in ``part_col`` becomes an empty string, and null and empty texts are duplicates of each other. Every
    row is counted, but rows with the same id are not duplicates of each other. A document is good or toxic
    if any of its labels marks it as such at ingestion time.
    """
    counters, canonical_docs = (
        KeyedTable(workspace, name, keys, dict.fromkeys(COUNT_COLUMNS, F.sum))
        for name, keys in {
            "filter_counters": COUNTER_KEY,
            "text_holders": CANONICAL_DOC_KEY,
        }.items()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with working_tables(workspace.spark) as save:
            new_docs = save(batch)
            deltas = save(_compute_canonical_deltas(new_docs, canonical_docs.read()))
            # Merge the canonical documents last, so a batch retried before that merge recomputes the same deltas.
            counters.merge(
                batch_id,
                _compute_counter_deltas(new_docs, deltas, filters.bits[filters.copies]),
            )
            canonical_docs.merge(batch_id, deltas)

    with working_tables(workspace.spark) as save:
        labeled = _compute_failure_masks(documents, filters, part_col).join(
            save(_aggregate_labels(labels)), "doc_id", "left"
        )
        writer = (
            labeled.withColumn("documents", lit(1))
            .fillna(0, COUNT_COLUMNS)
            .writeStream.foreachBatch(process_batch)
        )
        checkpoint = (workspace.root / "filter_counters.checkpoint").path
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()
    counts = counters.read()
    return (
        workspace.spark.createDataFrame([], COUNTER_SCHEMA)
        if counts is None
        else counts.filter("documents > 0")
    )


def audit_filter_orders(
    counters: DataFrame, filters: FilterSet = STANDARD_FILTERS
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``, including zero counts.

    ``kept`` counts documents that pass every step so far. ``removed`` counts those dropped at this step, which
    include ``good_lost`` and ``toxic_lost``. ``redundant`` counts those that fail this filter but were already
    dropped, and ``unique_fails`` those that fail only this filter. ``shapley`` sums its removals over all orders.

    A step's counts depend on the set of preceding filters but not on their order, so they are aggregated once
    per filter state (current filter, preceding set) and then exploded to the matching orders.
    """
    states, orders = _build_filter_states(filters)
    filter_bit, mask = col("own"), col("mask")
    fails = mask.bitwiseAND(filter_bit) != 0
    already_removed = mask.bitwiseAND(col("earlier")) != 0
    metrics = {
        "kept": total("documents", ~fails & ~already_removed),
        "removed": total("documents", fails & ~already_removed),
        "redundant": total("documents", fails & already_removed),
        "unique_fails": total("documents", mask == filter_bit),
        "good_lost": total("good", fails & ~already_removed),
        "toxic_lost": total("toxic", fails & ~already_removed),
    }
    return (
        counters.select("*", inline(states))
        .groupBy("part", "own", "situation")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("orders", get(orders, col("situation")))
        .withColumn(
            "shapley",
            F.sum(col("removed") * size("orders")).over(
                Window.partitionBy("part", "own")
            ),
        )
        .select("part", inline("orders"), *metrics, "shapley")
    )


def _compute_failure_masks(
    documents: DataFrame, filters: FilterSet, part_col: str
) -> DataFrame:
    """Project each document to its text digest and failure mask (excluding the duplicate bit), without a shuffle."""
    texts = select_valid_texts(
        documents, coalesce(col(part_col).cast("string"), lit("")).alias("part")
    )
    text, words = col("text"), col("words")
    bits = (
        when(fails(text, words), filters.bits[letter]).otherwise(0)
        for letter, fails in filters.tests.items()
    )
    return texts.withColumn(
        "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
    ).select(
        unhex(sha2(text, 256)).alias("digest"),
        "doc_id",
        "part",
        sum(bits, lit(0)).alias("mask"),
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    flags = {"good": col("quality").eqNullSafe(1), "toxic": col("toxic").eqNullSafe(1)}
    flagged = labels.filter(flags["good"] | flags["toxic"])
    return flagged.groupBy("doc_id").agg(
        *(F.max(flag.cast("int")).alias(name) for name, flag in flags.items())
    )


def _compute_canonical_deltas(
    new_docs: DataFrame, canonical_docs: DataFrame | None
) -> DataFrame:
    """Return newly canonical documents, plus retractions (negative counts) for the ones they replace.

    Only the batch's smallest id per digest is compared with stored state, so heavy duplication is safe.
    """
    min_ids = new_docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    doc_counts = new_docs.groupBy(*CANONICAL_DOC_KEY).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    candidates = doc_counts.join(min_ids, ["digest", "doc_id"], "left_semi")
    if canonical_docs is None:
        return candidates
    existing = canonical_docs.filter("documents > 0").withColumn("sign", lit(-1))
    combined = candidates.withColumn("sign", lit(1)).unionByName(existing)
    is_canonical = col("doc_id") == F.min("doc_id").over(Window.partitionBy("digest"))
    changed = combined.withColumn("wins", is_canonical).filter(
        col("wins") == (col("sign") > 0)
    )
    return _scale_counts(changed, col("sign")).select(
        *CANONICAL_DOC_KEY, *COUNT_COLUMNS
    )


def _compute_counter_deltas(
    new_docs: DataFrame, canonical_deltas: DataFrame, duplicate_bit: int
) -> DataFrame:
    """Count every new document as a duplicate, then reclassify those that gained or lost canonical status."""
    duplicates = new_docs.unionByName(_scale_counts(canonical_deltas, lit(-1)))
    return duplicates.withColumn("mask", col("mask") + duplicate_bit).unionByName(
        canonical_deltas
    )


def _scale_counts(df: DataFrame, factor: Column) -> DataFrame:
    return df.withColumns({name: col(name) * factor for name in COUNT_COLUMNS})


def _build_filter_states(filters: FilterSet) -> tuple[Column, Column]:
    """Build two literal arrays: the states (filter bit, mask of preceding filters) and the steps where each occurs."""
    steps = defaultdict(list)
    for order in permutations(filters.bits):
        bits = [filters.bits[letter] for letter in order]
        for index, bit in enumerate(bits):
            steps[bit, sum(bits[:index])].append(
                {"filter_order": "".join(order), "step": index + 1}
            )
    states = [
        {"situation": state_id, "own": bit, "earlier": prior_mask}
        for state_id, (bit, prior_mask) in enumerate(steps)
    ]
    return (
        from_json(
            lit(json.dumps(states)),
            "array<struct<situation: int, own: int, earlier: int>>",
        ),
        from_json(
            lit(json.dumps(list(steps.values()))),
            "array<array<struct<filter_order: string, step: int>>>",
        ),
    )
