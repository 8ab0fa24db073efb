"""Data quality checks to run on the source tables before a long analysis."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    xxhash64,
)

from shoalmark.functions.dates import minute_boundaries_between
from shoalmark.functions.numbers import fill_null
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.filters import keep_first_per_key
from shoalmark.operators.reshape import MISSING_TEXT, union_all_columns
from shoalmark.plans.catch.events import EVENT_KEY, MINUTES_PER_DAY
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, materialize
from shoalmark.sources.tables import list_tables

COMMERCIAL_TABLES = (
    "merged_catch",
    "catch_history",
    "landing_slips",
    "fishing_trips",
    "species_codes",
)
CATCH_KEY = (*EVENT_KEY, "species_code")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with the row count and null count, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = array(*(count(df[index]) for index in range(len(df.columns))))
        counts = df.agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
        return counts.select(
            "*", posexplode(lit(df.columns)).alias("place", "column_name")
        ).select(
            lit(name).alias("table_name"),
            "column_name",
            (col("place") + 1).alias("position"),
            "n_rows",
            (col("n_rows") - col("filled")[col("place")]).alias("n_null"),
        )

    return union_all_columns(profile_table(name, df) for name, df in tables.items())


def find_overlong_events(
    catch: DataFrame, limit_min: int = MINUTES_PER_DAY
) -> DataFrame:
    """Return the distinct start and end times of events whose absolute duration exceeds ``limit_min`` minutes."""
    duration_min = minute_boundaries_between("start_time", "end_time").alias(
        "effort_min"
    )
    return (
        catch.select(*EVENT_KEY, "start_time", "end_time", duration_min)
        .filter(F.abs("effort_min") > limit_min)
        .distinct()
    )


def deduplicate_catch(catch: DataFrame) -> DataFrame:
    """Deduplicate by event and species, keeping the earliest loaded row and breaking ties by highest catch weight.

    ``n_removed`` and ``removed_kg`` record the count and weight of the dropped duplicates. Selecting a
    row requires sorting full rows, so only keys with duplicates go through that step.
    """
    normalised = catch.drop("n_removed", "removed_kg").withColumn(
        "species_code", fill_null("species_code", MISSING_TEXT)
    )
    audit_aggs = (count("*") - 1).alias("n_removed"), F.sum(total_catch_kg()).alias(
        "all_kg"
    )
    unique_rows, duplicate_rows = _split_unique_and_duplicates(normalised)
    first_rows = keep_first_per_key(
        duplicate_rows, CATCH_KEY, ["loaded_at", -total_catch_kg()], *audit_aggs
    )
    deduplicated = first_rows.unionByName(
        unique_rows.withColumns({"n_removed": lit(0), "all_kg": total_catch_kg()})
    )
    return deduplicated.withColumn("removed_kg", col("all_kg") - total_catch_kg()).drop(
        "all_kg"
    )


def repeats(deduplicated: DataFrame) -> DataFrame:
    """Summarise the removed and retained rows for each key where ``deduplicate_catch`` dropped duplicates."""
    retained_cols = total_catch_kg().alias("kept_kg"), col("loaded_at").alias(
        "kept_loaded_at"
    )
    return deduplicated.filter("n_removed > 0").select(
        *CATCH_KEY, "n_removed", "removed_kg", *retained_cols
    )


@job
def source_table_inventory(
    spark: SparkSession,
    source: str,
    pattern: str = "catch|slip",
    among: Collection[str] | None = COMMERCIAL_TABLES,
) -> DataFrame:
    """Profile column completeness for the commercial tables whose names match ``pattern``.

    If ``among`` is None, all tables in the source are considered.
    """
    return profile_columns(
        {
            name: load(spark, source, name)
            for name in list_tables(spark, source, pattern, among)
        }
    )


@job
def overlong_events(
    spark: SparkSession, source: str, limit_min: int = MINUTES_PER_DAY
) -> DataFrame:
    """Find events whose recorded duration exceeds the limit (one day by default), which suggests a mistyped date."""
    return find_overlong_events(load(spark, source, "merged_catch"), limit_min)


@job
def repeated_catch_keys(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Save the catch table deduplicated by event and species, and report the keys that had duplicates."""
    deduplicated = deduplicate_catch(load(spark, source, "merged_catch"))
    return repeats(
        Workspace(spark, out).save("cleaned_catch", deduplicated, {"source": source})
    )


def _split_unique_and_duplicates(catch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catch into rows with unique keys and rows with duplicate keys. Species codes must not be null.

    Events are grouped by a hash of their key, which is compact and never null. A hash collision can put
    unique rows among the duplicates, but they survive deduplication as the first row for their key.
    """
    event_hash = xxhash64(*EVENT_KEY)
    key_counts = catch.groupBy(event_hash.alias("_event"), "species_code").count()
    duplicate_species = (
        key_counts.filter("count > 1")
        .groupBy("_event")
        .agg(collect_list("species_code").alias("_species"))
    )
    # A shuffle hash join streams the catch rows and keeps only each partition's events with duplicates in memory.
    events_with_duplicates = materialize(duplicate_species).hint("shuffle_hash")
    # Joining by event co-locates its rows, which compress well because they share most column values.
    is_duplicate = (event_hash == col("_event")) & array_contains(
        "_species", col("species_code")
    )
    return catch.join(events_with_duplicates, is_duplicate, "left_anti"), catch.join(
        events_with_duplicates, is_duplicate, "left_semi"
    )
