"""Merge logbook databases with overlapping date ranges, using each only where it is authoritative."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    LINE_AND_TRAP_FISHERIES,
    TRAWL,
    fishery_number,
)
from shoalmark.functions.rules import all_of, any_of
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.ordering import add_row_number
from shoalmark.operators.reshape import union_common_columns
from shoalmark.plans.catch.events import EVENT_KEY
from shoalmark.registry import job
from shoalmark.sources import Workspace, load

# System-of-record rules: (database, fisheries, start date, end date). Dates are inclusive; None means no limit.
AUTHORITATIVE_SOURCE_RULES = (
    ("ARCHIVE", None, None, None),
    ("LINELOG", None, None, None),
    ("TRAWLLOG", None, date(1996, 1, 1), date(2007, 3, 31)),
    ("FLEETOPS", (TRAWL,), date(2007, 4, 1), None),
    ("FLEETOPS", LINE_AND_TRAP_FISHERIES, date(2006, 4, 1), None),
)
DATABASES = tuple(
    dict.fromkeys(database for database, *_ in AUTHORITATIVE_SOURCE_RULES)
)


def is_authoritative() -> Column:
    """Return whether a row's database is the system of record for its fishery and date."""
    rule_predicates = []
    for database, fisheries, start_date, end_date in AUTHORITATIVE_SOURCE_RULES:
        conditions = [col("database_name") == database]
        if fisheries:
            conditions.append(col("fid").isin(*fisheries))
        if start_date:
            conditions.append(col("best_date") >= start_date)
        if end_date:
            conditions.append(col("best_date") <= end_date)
        rule_predicates.append(all_of(conditions))
    return any_of(rule_predicates)


def extract_database_catch(catch: DataFrame, database: str, species: str) -> DataFrame:
    """Select the rows for one database and species that have a non-null date, and add their fishery number."""
    is_selected = (col("database_name") == database) & (col("species_code") == species)
    return catch.filter(is_selected & col("best_date").isNotNull()).select(
        *EVENT_KEY,
        "best_date",
        fishery_number().alias("fid"),
        "log_type",
        "landed_kg",
        "discarded_kg",
    )


def merge_databases(extracts: Sequence[DataFrame]) -> DataFrame:
    """Aggregate authoritative records to one row per event, with a sequential ``eid`` ordered by the event key.

    Line and trap catch is taken from fisher logs only, since dockside records duplicate it.
    """
    is_valid_log_type = ~col("fid").isin(*LINE_AND_TRAP_FISHERIES) | (
        col("log_type") == "FISHER LOG"
    )
    events = (
        union_common_columns(extracts)
        .filter(is_authoritative() & is_valid_log_type)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("best_date").alias("event_date"),
            F.sum(total_catch_kg()).alias("catch_kg"),
        )
    )
    return add_row_number(events, [], EVENT_KEY, "eid")


@job
def commercial_catch_merge(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    database_sources: Mapping[str, str] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Merge a species' catch from the overlapping databases into one numbered event table without double counting.

    ``database_sources`` overrides ``source`` for databases whose catch table is stored separately.
    """
    workspace = Workspace(spark, out, refresh)

    def stage_extract(database: str) -> DataFrame:
        resolved_source = (database_sources or {}).get(database, source)
        return workspace.stage(
            f"{database.lower()}_catch",
            lambda: extract_database_catch(
                load(spark, resolved_source, "merged_catch"), database, species
            ),
            {"source": resolved_source, "species": species},
        )

    extracts = workspace.concurrently(
        partial(stage_extract, database) for database in DATABASES
    )
    return workspace.save(
        "commercial_catch",
        merge_databases(extracts),
        {"source": source, "species": species},
    )
