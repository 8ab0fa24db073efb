"""Filter and deduplicate documents while shuffling as little text as possible.

Counts and decisions are aggregated by id without the text. Documents are then joined to the materialized ids
to drop, which Spark broadcasts if small enough. At any size, the join does not shuffle documents bucketed by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, max_by, struct

from shoalmark.sources import materialize


def filter_by_decisions(
    documents: DataFrame, decisions: DataFrame, keep_col: str = "kept"
) -> DataFrame:
    """Drop rows whose id is null or rejected by all of its decisions. Ids with no decision are kept."""
    decisions_by_id = decisions.groupBy("doc_id").agg(F.max(keep_col).alias("kept"))
    dropped_ids = materialize(decisions_by_id.filter(~col("kept")).select("doc_id"))
    return (
        documents.filter(col("doc_id").isNotNull())
        .join(dropped_ids, "doc_id", "left_anti")
        .to(documents.schema)
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the longest text per id, or the last in text order on ties. Only duplicates are regrouped."""
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    deduplicated = (
        documents.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct("*"), struct(length("text"), "text")).alias("document"))
        .select("document.*")
    )
    return (
        documents.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .to(documents.schema.toNullable())
    )
