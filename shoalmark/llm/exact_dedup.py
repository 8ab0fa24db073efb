"""Sort-based exact deduplication using only DataFrame functions.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes identical texts
adjacent, and each text is compared in full with the previous row, so hash collisions cannot cause
false matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    first,
    get,
    lag,
    last,
    length,
    lit,
    pmod,
    replace,
    sha2,
    split,
    substring,
    when,
    xxhash64,
)

from shoalmark.llm.batches import select_valid_texts
from shoalmark.llm.selection import filter_by_decisions, deduplicate_by_id
from shoalmark.sources import materialize, shuffles_released

# Characters ignored when comparing texts.
WHITE_SPACE = " \t\n\v\f\r"

PREFIX_BYTES = 8
SAMPLES_PER_RANGE = 20
MAX_RANGE_PARTITIONS = 32_768

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def find_exact_duplicates(
    documents: DataFrame, ignored_chars: str = WHITE_SPACE, ranges: int | None = None
) -> DataFrame:
    """Group documents whose texts are identical after removing ``ignored_chars``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256``
    of the normalised text. Each group keeps its longest original text, with ties broken by smallest id.
    Null, empty and blank texts form one group. Repeated rows count as duplicates, and only one is kept.

    ``ranges`` is the number of range partitions and defaults to eight per shuffle partition. The range key
    includes the id to avoid skew: a large duplicate group spans many ranges, and only its first row in
    each is compared across ranges.
    """
    spark = documents.sparkSession
    texts = select_valid_texts(documents)
    ranges = min(
        ranges or 8 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGE_PARTITIONS,
    )
    labelled_df = materialize(
        _label_duplicate_runs(
            _normalise_texts(texts, ignored_chars),
            _sample_range_bounds(texts, ignored_chars, ranges),
        )
    )

    runs = labelled_df.groupBy("range", "head_id").agg(count("*").alias("run_size"))
    content_window = Window.partitionBy("border_content")
    ranking_window = content_window.orderBy(desc("n_chars"), "head_id")
    merged_runs = (
        labelled_df.filter(col("border_content").isNotNull())
        .join(runs, ["range", "head_id"])
        .select(
            "range",
            "head_id",
            first("head_id").over(ranking_window).alias("keep_id"),
            F.sum("run_size").over(content_window).alias("group_size"),
        )
    )
    groups = runs.join(merged_runs, ["range", "head_id"], "left")
    keep_id = coalesce("keep_id", "head_id")
    return labelled_df.join(groups, ["range", "head_id"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("is_head") & (col("doc_id") == keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, ignored_chars: str = WHITE_SPACE
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns.

    If an id has multiple texts, the longest is kept.
    """
    with shuffles_released(documents.sparkSession):
        return deduplicate_by_id(
            filter_by_decisions(
                documents, find_exact_duplicates(documents, ignored_chars)
            )
        )


def _normalise_texts(texts: DataFrame, ignored_chars: str) -> DataFrame:
    content = col("text")
    for character in ignored_chars:
        content = replace(content, lit(character), lit(""))
    # Key on a prefix and a digest of the content so that range bounds stay short regardless of text length.
    content_key = concat(
        F.hex(substring("content", 1, PREFIX_BYTES)), lit("-"), "text_sha256"
    )
    return (
        texts.select(
            "doc_id",
            length("text").alias("n_chars"),
            content.cast("binary").alias("content"),
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumns(
            {
                "content_key": content_key,
                "range_key": concat(content_key, F.hex("doc_id")),
            }
        )
    )


def _sample_range_bounds(
    texts: DataFrame, ignored_chars: str, ranges: int
) -> list[str]:
    """Pick evenly spaced range bounds from a sample, computed up front so partitioning is stable across task retries."""
    sample_size = ranges * SAMPLES_PER_RANGE
    sampled_df = texts.filter(
        pmod(xxhash64("doc_id"), max(1, texts.count() // sample_size)) == 0
    )
    keys = _normalise_texts(sampled_df, ignored_chars).select("range_key").distinct()
    sample = sorted(row.range_key for row in keys.limit(2 * sample_size).collect())
    return (
        sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)})
        if sample
        else []
    )


def _label_duplicate_runs(df: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Sort each range and label every run of identical texts with the id of its first row.

    That row retains its content if the run touches a range boundary, since it may continue in another range.
    """
    bounds = split(lit(",".join(["", *range_bounds, ""])), ",")
    on_boundary = get(bounds, col("range")).startswith(col("content_key")) | get(
        bounds, col("range") + 1
    ).startswith(col("content_key"))
    range_window = Window.partitionBy("range").orderBy(
        "content", desc("n_chars"), "doc_id"
    )
    cumulative_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn(
            "range", _binary_search_floor(bounds, len(range_bounds), col("range_key"))
        )
        .select(
            "doc_id",
            "n_chars",
            "content",
            "text_sha256",
            "range",
            on_boundary.alias("on_border"),
        )
        .withColumn(
            "is_head", ~col("content").eqNullSafe(lag("content").over(range_window))
        )
        .withColumn(
            "head_id",
            last(when(col("is_head"), col("doc_id")), ignorenulls=True).over(
                cumulative_window
            ),
        )
        .withColumn(
            "border_content", when(col("is_head") & col("on_border"), col("content"))
        )
        .drop("content", "on_border")
    )


def _binary_search_floor(bounds: Column, max_index: int, key: Column) -> Column:
    """Binary search for the highest index, up to ``max_index``, whose bound does not exceed the key."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = (index + step <= max_index) & (get(bounds, index + step) <= key)
        return when(can_advance, index + step).otherwise(index)

    steps = array(*(lit(1 << power) for power in range(max_index.bit_length(), -1, -1)))
    return aggregate(steps, lit(0), advance)
