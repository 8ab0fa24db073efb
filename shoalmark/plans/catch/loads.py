"""Incrementally update the event totals table from newly loaded catch rows, avoiding a full refresh."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoalmark.functions.numbers import zero_if_null
from shoalmark.plans.catch.events import EVENT_KEY
from shoalmark.registry import job
from shoalmark.sources import Workspace, load
from shoalmark.sources.keyed import KeyedTable

# Start dates of the second, third and fourth loads.
LOAD_START_DATES = ("2000-01-01", "2007-01-01", "2016-07-01")


def get_event_totals_table(workspace: Workspace) -> KeyedTable:
    """Return the saved totals table, which has one row per event."""
    agg_functions = {
        "event_date": F.min,
        "n_rows": F.sum,
        "landed_kg": F.sum,
        "discarded_kg": F.sum,
        "first_load": F.min,
        "last_load": F.max,
    }
    return KeyedTable(workspace, "event_totals", EVENT_KEY, agg_functions)


def apply_load(
    totals_table: KeyedTable, load_number: int, catch_df: DataFrame, note: object = None
) -> None:
    """Upsert one load of catch rows into the totals table, skipping it if already applied."""
    updates_df = catch_df.withColumns(
        {
            "event_date": col("best_date"),
            "n_rows": lit(1).cast("bigint"),
            "landed_kg": zero_if_null("landed_kg"),
            "discarded_kg": zero_if_null("discarded_kg"),
            "first_load": lit(load_number),
            "last_load": lit(load_number),
        }
    )
    totals_table.merge(load_number, updates_df, note)


def filter_by_load_date(
    catch_df: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Filter to rows where ``start <= loaded_at < end``. None leaves that side unbounded."""
    if start is not None:
        catch_df = catch_df.filter(col("loaded_at") >= lit(start).cast("timestamp_ntz"))
    if end is not None:
        catch_df = catch_df.filter(col("loaded_at") < lit(end).cast("timestamp_ntz"))
    return catch_df


@job
def event_totals_upsert(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    load_starts: Sequence[str] = LOAD_START_DATES,
    until: str | None = None,
) -> DataFrame:
    """Upsert catch rows into the event totals table one load at a time, resuming after the last applied load.

    ``load_starts`` splits the rows into loads by ``loaded_at``, and ``until`` is the exclusive end of the last load.
    To resume later, append that timestamp to ``load_starts``. Changing the bounds of an applied load raises
    ``ValueError``, because rows would be lost or double-counted.
    """
    catch_df = load(spark, source, "merged_catch")
    totals_table = get_event_totals_table(Workspace(spark, out))
    applied_loads = totals_table.applied_loads()
    for load_number, (start, end) in enumerate(
        pairwise([None, *load_starts, until]), start=1
    ):
        period = f"{start or 'the beginning'} to {end or 'the end'}"
        if applied_loads.get(load_number, period) != period:
            raise ValueError(
                f"Load {load_number} was applied from {applied_loads[load_number]}, not from {period}"
            )
        apply_load(
            totals_table, load_number, filter_by_load_date(catch_df, start, end), period
        )
    return totals_table.read()
