"""Mix sources to target weights by weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is when its
last word would be emitted if the source were served at a rate proportional to its target. Sorting by
finish time interleaves the sources so that the target proportions hold throughout the mix, which is
truncated at the word budget. Both running totals are computed over range partitions, so neither a
single source nor the list of sources has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.numbers import finite_or_null, zero_if_null, positive_or_null
from shoalmark.llm.batches import WORD_PATTERN, select_valid_texts
from shoalmark.operators.joins import broadcast_if_small, join_null_safe
from shoalmark.operators.ordering import add_row_number, add_running_total
from shoalmark.sources import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mix of ``share`` times the corpus word count, using each document at most ``epochs`` times.

    The document that crosses a source's target is split at that point. With ``whole``, documents are never
    split, so a source can fall short of its target by up to one document.
    """

    share: float = 1.0
    epochs: int = 3
    seed: int = 0
    whole: bool = False


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words. Null, empty and blank texts have size 0.

    Null is treated as a separate source. Rows are deduplicated by id, keeping the maximum (size, source).
    """
    largest = F.max(struct("size", "source")).alias("largest")
    return (
        _with_word_count(documents)
        .groupBy("doc_id")
        .agg(largest)
        .select("doc_id", "largest.source", "largest.size")
    )


def assign_cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    sources = add_row_number(
        doc_sizes.select("source").distinct(), [], [asc_nulls_last("source")], "number"
    )
    weight = get(
        lit([float(value) for value in weights]),
        ((col("number") - 1) % len(weights)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``weight`` and ``target`` word count.

    The budget is allocated by weight. Each target is capped at the source size times the number of epochs,
    and the excess is redistributed until no source exceeds its cap. A source without a positive, finite
    weight gets a target of zero, and a source listed more than once uses its largest weight.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy("source").agg(
        F.max(positive_or_null(finite_or_null(col("weight").cast("double")))).alias(
            "weight"
        )
    )
    sources = materialize(
        join_null_safe(source_sizes, max_weights, ["source"], "left").withColumn(
            "weight", zero_if_null("weight")
        )
    )
    budget = round(config.share * sources.agg(total("source_size")).first()[0])

    cap = col("source_size") * config.epochs
    fair_share = lit(0.0)
    prev_num_capped = -1
    while True:
        is_capped = cap <= fair_share
        # Sum as decimal so the result is independent of row order and exactly reproducible.
        uncapped_weight = total(col("weight").cast("decimal(38, 18)"), ~is_capped)
        num_capped, allocated, remaining_weight = sources.agg(
            count_if(is_capped), total(cap, is_capped), uncapped_weight
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.withColumn("target", least(cap.cast("double"), fair_share))
        prev_num_capped = num_capped
        fair_share = col("weight") * (budget - allocated) / float(remaining_weight)


def schedule_mix(
    doc_sizes: DataFrame, targets: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per segment: ``length`` words from document offset ``start``, placed at ``position`` in the mix.

    The other columns are ``doc_id``, ``source``, ``epoch`` and ``finish``. Offsets are in words, and segments
    are contiguous from position 0. Each source completes an epoch before starting the next, and documents
    without words are skipped. Finish-time ties are broken by id, so the mix is deterministic given the seed and ids.
    """
    budget = round(targets.agg(total("target")).first()[0])
    queued = doc_sizes.filter("size > 0").select(
        "doc_id",
        "source",
        "size",
        explode(sequence(lit(1), lit(config.epochs))).alias("epoch"),
    )
    sort_keys = ["epoch", xxhash64(lit(config.seed), "epoch", "doc_id"), "doc_id"]
    cumulative = add_running_total(queued, ["source"], sort_keys, col("size"), "served")
    active_targets = broadcast_if_small(
        targets.filter("target > 0").select("source", "target")
    )
    segments = (
        join_null_safe(cumulative, active_targets, ["source"])
        .withColumn("before", col("served") - col("size"))
        .select("*", inline(_split_at_target(config.whole)))
        .withColumn(
            "finish", (col("before") + col("start") + col("length")) / col("target")
        )
        .select("doc_id", "source", "epoch", "start", "length", "finish")
    )
    # Materialize because range partitioning reads its input twice, first to sample the boundaries.
    scheduled = add_running_total(
        materialize(segments),
        [],
        ["finish", "doc_id", "epoch", "start"],
        col("length"),
        "sent",
    )
    return (
        scheduled.withColumn("position", col("sent") - col("length"))
        .filter(col("sent") <= budget if config.whole else col("position") < budget)
        .withColumn("length", least("length", budget - col("position")))
        .drop("sent")
    )


def build_mixed_texts(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each scheduled segment's ``position``, ``doc_id``, ``source`` and ``text``, ordered by position.

    Unsplit documents keep their text unchanged. If rows with the same id tie on size and source, the text
    that sorts last is used.
    """
    texts = (
        _with_word_count(documents)
        .groupBy("doc_id")
        .agg(F.max(struct("size", "source", "text")).alias("document"))
    )
    spaced_words = regexp_extract_all("document.text", lit(rf"{WORD_PATTERN}\s*"), 0)
    excerpt = array_join(F.slice(spaced_words, col("start") + 1, col("length")), "")
    text = when(col("length") == col("document.size"), col("document.text")).otherwise(
        excerpt
    )
    segments = schedule.join(texts, "doc_id").select(
        "position", "doc_id", "source", text.alias("text")
    )
    return segments.orderBy("position")


def _with_word_count(documents: DataFrame) -> DataFrame:
    return select_valid_texts(documents, "source").withColumn(
        "size", regexp_count("text", lit(WORD_PATTERN)).cast("long")
    )


def _split_at_target(keep_whole: bool) -> Column:
    """Return a document's segments: two if it crosses its source's target and splitting is allowed, otherwise one."""
    size = col("size")
    split_offset = floor("target") - col("before")

    def make_segment(start: Column, end: Column) -> Column:
        return struct(start.cast("long").alias("start"), (end - start).alias("length"))

    unsplit = array(make_segment(lit(0), size))
    if keep_whole:
        return unsplit
    return when(
        (split_offset > 0) & (split_offset < size),
        array(make_segment(lit(0), split_offset), make_segment(split_offset, size)),
    ).otherwise(unsplit)
