"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
The first stage drops rows without an id. Null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalmark.llm.exact_dedup import drop_exact_duplicates
from shoalmark.llm.near_dedup import drop_near_duplicates
from shoalmark.llm.quality import drop_low_quality
from shoalmark.llm.queries import packed_sequences, packing_manifest, training_labels
from shoalmark.llm.secret_scan import mask_secrets
from shoalmark.sources import (
    Saver,
    bucketed_tables,
    load,
    materialize,
    shuffles_released,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the source's labels. Identical texts get the same result."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and texts, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return a manifest with one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result as Parquet.

    Intermediate tables are bucketed by ``doc_id`` so later stages can apply their results without shuffling the text.
    """
    _, last_stage = STAGES[-1]
    with shuffles_released(spark), bucketed_tables(spark, "doc_id") as save:
        return materialize(
            last_stage(spark, _get_cleaned_documents(spark, sf_dir, save), sf_dir)
        )


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Write the padded token id sequences described by the ``run`` manifest to a new Parquet directory."""
    with shuffles_released(spark), bucketed_tables(spark, "doc_id") as save:
        packed_sequences(_get_cleaned_documents(spark, sf_dir, save)).write.parquet(
            output_path
        )


def _get_cleaned_documents(spark: SparkSession, sf_dir: str, save: Saver) -> DataFrame:
    """Run every stage except the last and return the cleaned documents."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir))
    return docs
