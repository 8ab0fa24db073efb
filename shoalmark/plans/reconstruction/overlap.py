"""Reconcile annual catch across databases with overlapping records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from shoalmark.functions.aggregates import total
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    DOGFISH_LINGCOD,
    HALIBUT,
    LINE_ROCKFISH,
    SABLEFISH,
    TRAWL,
)
from shoalmark.functions.rules import first_match
from shoalmark.plans.reconstruction.modern import (
    CATEGORIES,
    CELL_KEY,
    OTHER_HANDOVER,
    SUCCESSOR_DATABASE,
    TRAWL_HANDOVER,
    allocate_unknown_catch,
    reconcile_rockfish_totals,
    load_coastal_logs,
    tabulate_catch,
)
from shoalmark.plans.reconstruction.slips import compute_slip_catch
from shoalmark.registry import job
from shoalmark.sources import Workspace, load_all

# Maps each fishery to (legacy database, cutover year, other overlapping sources).
FISHERY_SOURCES = {
    TRAWL: ("TRAWLLOG", TRAWL_HANDOVER, ("ARCHIVE",)),
    HALIBUT: ("LINELOG", OTHER_HANDOVER, ("slips",)),
    SABLEFISH: ("LINELOG", OTHER_HANDOVER, ("ARCHIVE",)),
    DOGFISH_LINGCOD: ("LINELOG", OTHER_HANDOVER, ("slips",)),
    LINE_ROCKFISH: ("LINELOG", OTHER_HANDOVER, ("ARCHIVE", "slips")),
}


def merge_databases(allocated_catch: DataFrame) -> DataFrame:
    """Pivot catch to one column per category, taking the maximum across each fishery's sources.

    In the cutover year the legacy and successor databases cover different months, so they are summed instead.
    """

    def merge_category(category: str) -> Column:
        def sum_sources(*sources: str) -> Column:
            return total(
                "tonnes", (col("category") == category) & col("source").isin(*sources)
            )

        rules = []
        for fid, (
            legacy_database,
            cutover_year,
            other_sources,
        ) in FISHERY_SOURCES.items():
            in_fishery = col("fid") == fid
            databases = (legacy_database, SUCCESSOR_DATABASE)
            rules.append(
                (in_fishery & (col("year") == cutover_year), sum_sources(*databases))
            )
            rules.append(
                (in_fishery, greatest(*map(sum_sources, (*databases, *other_sources))))
            )
        return first_match(rules).alias(category)

    return reconcile_rockfish_totals(
        allocated_catch.groupBy(*CELL_KEY).agg(*map(merge_category, CATEGORIES))
    ).drop("pop")


@job
def database_overlap_merge(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
) -> DataFrame:
    """Reconcile overlapping databases: take the maximum, but sum legacy and successor in their cutover year."""
    workspace = Workspace(spark, out)
    settings = {"source": source, "species": species}
    slips = compute_slip_catch(
        *load_all(spark, source, "landing_slips", "species_codes"), species
    )
    catch_by_source = allocate_unknown_catch(
        tabulate_catch(load_coastal_logs(spark, source, species), slips, "separate")
    )
    catch_by_source = workspace.save("catch_by_source", catch_by_source, settings)
    return workspace.save(
        "reconciled_catch", merge_databases(catch_by_source), settings
    )
