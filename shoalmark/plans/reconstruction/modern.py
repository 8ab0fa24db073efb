"""Build the modern catch series: aggregate logbooks and landing slips, allocate unknown codes, and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, year

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import (
    AREA_LEVELS,
    BOUNDARY_GROUNDS,
    BOUNDARY_MAJOR,
    MAJOR_AREAS,
    is_in_grounds,
    is_on_seamount,
    seamount_name,
)
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    FISHERIES,
    LINE_ROCKFISH,
    TRAWL,
    UNASSIGNED_LONGLINE,
    domestic_fishery,
)
from shoalmark.functions.numbers import zero_if_null
from shoalmark.operators.allocation import redistribute_unknown_codes
from shoalmark.operators.reshape import unpivot_columns, union_all_columns, tonnes
from shoalmark.plans.catch.events import (
    IN_BOUNDARY,
    compute_event_weights,
    get_event_weights_between,
)
from shoalmark.plans.reconstruction.scenario import (
    FisheryYears,
    Scenario,
    get_overall_year_range,
)
from shoalmark.plans.reconstruction.slips import compute_slip_catch
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all, materialize

CELL_KEY = ("year", "major", "fid")
WEIGHT_COLUMNS = ("landed", "discard", "orf", "target")
CATEGORIES = (*WEIGHT_COLUMNS, "trf")
NEGLIGIBLE_T = 1e-9

# Years and fishing grounds of the open-fishing experiment, whose trawl catch was highly atypical.
EXPERIMENT_YEARS = (1983, 1993)
EXPERIMENT_GROUNDS = (
    (8, 3, 3),
    (9, 35, 1),
    (9, 35, 2),
    (9, 35, 4),
    (9, 35, 5),
    (9, 35, 6),
    (9, 35, 7),
)

# The database that replaced the legacy ones, and its cutover years for trawl and non-trawl fisheries.
SUCCESSOR_DATABASE = "FLEETOPS"
TRAWL_HANDOVER, OTHER_HANDOVER = 2007, 2006


def with_year(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_date`` and add a ``year`` column."""
    return events.filter(col("event_date").isNotNull()).withColumn(
        "year", year("event_date")
    )


def log_summary(events: DataFrame) -> DataFrame:
    """Pre-aggregate the event extract by the dimensions that downstream steps use.

    The summary uses the same column names as ``with_year``. Its size depends on the cardinality of the
    dimensions rather than the event count, so it is cheap to reuse across scenarios.
    """
    boundary_cols = [IN_BOUNDARY] if IN_BOUNDARY in events.columns else []
    return (
        with_year(events)
        .groupBy(
            "database_name",
            "year",
            *AREA_LEVELS,
            *boundary_cols,
            "fid",
            "gear_no",
            "observed",
        )
        .agg(
            count("*").alias("n_events"),
            *(F.sum(name).alias(name) for name in WEIGHT_COLUMNS),
        )
    )


def filter_coastal_logs(logs: DataFrame, scenario: Scenario = Scenario()) -> DataFrame:
    """Filter logs to coastal or unknown areas, apply the scenario, and assign foreign fleets to fisheries by gear."""
    logs = logs.filter(
        col("major").isin(0, *MAJOR_AREAS) & (col("fid") != UNASSIGNED_LONGLINE)
    )
    if not scenario.keep_seamounts:
        logs = logs.filter(~is_on_seamount())
    if not scenario.keep_experiment:
        is_experiment_era_trawl = (col("fid") == TRAWL) & col("year").between(
            *EXPERIMENT_YEARS
        )
        logs = logs.withColumn(
            "orf",
            when(
                is_experiment_era_trawl & is_in_grounds(EXPERIMENT_GROUNDS), 0.0
            ).otherwise(col("orf")),
        )
    if scenario.move_boundary_grounds:
        in_boundary = is_in_grounds(BOUNDARY_GROUNDS) | (
            col(IN_BOUNDARY) if IN_BOUNDARY in logs.columns else lit(False)
        )
        logs = logs.withColumn(
            "major", when(in_boundary, BOUNDARY_MAJOR).otherwise(col("major"))
        )
    return logs.withColumns(
        {"fid": domestic_fishery(), "trf": col("landed") + col("orf")}
    )


def seamount_removals(summary: DataFrame) -> DataFrame:
    """Aggregate event counts and tonnes of the species and of other rockfish by year and seamount."""
    return (
        summary.filter(is_on_seamount())
        .groupBy("year", seamount_name().alias("seamount"))
        .agg(
            F.sum("n_events").alias("n_records"),
            tonnes(col("landed") + col("discard")).alias("tonnes"),
            tonnes(col("orf")).alias("other_rockfish_tonnes"),
        )
    )


def tabulate_catch(
    logs: DataFrame, slips: DataFrame, database_overlap: str = "add"
) -> DataFrame:
    """Aggregate tonnes by source, year, major area, fishery and category.

    Takes the outputs of ``filter_coastal_logs`` and ``compute_slip_catch``. ``database_overlap`` controls whether
    logbook databases are combined into one source by sum (``add``) or maximum (``largest``), or kept ``separate``.
    """
    if database_overlap == "largest":
        logs = _select_largest_database(logs)
    source_label = (
        col("database_name") if database_overlap == "separate" else lit("logs")
    )
    sources = [
        logs.select(source_label.alias("source"), *CELL_KEY, *CATEGORIES),
        slips.withColumns({"source": lit("slips"), "trf": col("landed") + col("orf")}),
    ]
    totals = (
        union_all_columns(sources)
        .groupBy("source", *CELL_KEY)
        .agg(*(tonnes(col(name)).alias(name) for name in CATEGORIES))
    )
    return unpivot_columns(totals, CATEGORIES, "category", "tonnes")


def allocate_unknown_catch(table: DataFrame) -> DataFrame:
    """Redistribute tabulated catch with an unknown area, then with an unknown fishery, across the known codes."""
    # Repartition once so both steps share a shuffle, since each operates within a source and category.
    table = table.repartition("source", "category")
    area_allocated = redistribute_unknown_codes(
        table, ["source", "category", "fid"], "year", "major", MAJOR_AREAS, "tonnes"
    )
    fully_allocated = redistribute_unknown_codes(
        area_allocated,
        ["source", "category", "major"],
        "year",
        "fid",
        FISHERIES,
        "tonnes",
    )
    return fully_allocated.filter(F.abs("tonnes") > NEGLIGIBLE_T).select(
        "source", *CELL_KEY, "category", "tonnes"
    )


def merge_sources(allocated_catch: DataFrame) -> DataFrame:
    """Merge logs and slips into one series, with a column per category and ``trf`` = ``pop`` + ``orf``.

    Trawl logs are complete, so trawl slips are ignored. Slips are added to the halibut, sablefish and
    dogfish-lingcod logs. Line rockfish slips duplicate the logs, so the larger value is used.
    """
    fid = col("fid")

    def merge_category(category: str):
        log_tonnes, slip_tonnes = (
            total("tonnes", (col("category") == category) & (col("source") == name))
            for name in ("logs", "slips")
        )
        return (
            when(fid == TRAWL, log_tonnes)
            .when(fid == LINE_ROCKFISH, greatest(log_tonnes, slip_tonnes))
            .otherwise(log_tonnes + slip_tonnes)
        )

    return reconcile_rockfish_totals(
        allocated_catch.groupBy(*CELL_KEY).agg(
            *(merge_category(name).alias(name) for name in CATEGORIES)
        )
    )


def reconcile_rockfish_totals(series: DataFrame) -> DataFrame:
    """Clamp ``trf`` to at least ``landed`` + ``orf``, and add ``pop`` = ``trf`` - ``orf``."""
    pop = col("trf") - col("orf")
    clamped_series = series.withColumn(
        "trf", greatest("trf", col("landed") + col("orf"))
    )
    return clamped_series.withColumn(
        "pop", when(F.abs(pop) < NEGLIGIBLE_T, 0.0).otherwise(pop)
    )


def load_coastal_logs(spark: SparkSession, source: str, species: str) -> DataFrame:
    """Load event-level logs from a source and apply ``filter_coastal_logs``."""
    return filter_coastal_logs(
        with_year(
            compute_event_weights(
                *load_all(spark, source, "merged_catch", "species_codes"), species
            )
        )
    )


def load_logs_for_years(
    workspace: Workspace, source: str, species: str, years: FisheryYears
) -> DataFrame:
    """Load event-level coastal logs for the overall range of ``years`` across all fisheries."""
    return filter_coastal_logs(
        with_year(
            get_event_weights_between(
                workspace, source, species, *get_overall_year_range(years)
            )
        )
    )


def tabulate_source_catch(spark: SparkSession, source: str, species: str) -> DataFrame:
    """Load logs and slips from a source and tabulate their catch."""
    slips = compute_slip_catch(
        *load_all(spark, source, "landing_slips", "species_codes"), species
    )
    return tabulate_catch(load_coastal_logs(spark, source, species), slips)


@job
def modern_catch_tabulation(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
) -> DataFrame:
    """Tabulate modern catch by source, year, area, fishery and category, and report the excluded seamount catch."""
    catch, slips, species_codes = load_all(
        spark, source, "merged_catch", "landing_slips", "species_codes"
    )
    summary = materialize(
        log_summary(compute_event_weights(catch, species_codes, species))
    )
    Workspace(spark, out).report(
        Report("seamount_removals", seamount_removals(summary), ["year", "seamount"])
    )
    return tabulate_catch(
        filter_coastal_logs(summary), compute_slip_catch(slips, species_codes, species)
    )


@job
def unknown_code_allocation(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Allocate catch with an unknown area, then with an unknown fishery, proportionally across the known codes."""
    return allocate_unknown_catch(tabulate_source_catch(spark, source, species))


@job
def modern_source_merge(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    refresh: bool = False,
) -> DataFrame:
    """Merge logs and slips into one modern catch series and save it as a checkpoint."""
    return Workspace(spark, out, refresh).stage(
        "modern_catch",
        lambda: merge_sources(
            allocate_unknown_catch(tabulate_source_catch(spark, source, species))
        ),
        {"source": source, "species": species},
    )


def _select_largest_database(logs: DataFrame) -> DataFrame:
    """Take the maximum across databases for each ``CELL_KEY`` and category.

    In the cutover year the successor database covers different months, so its catch is added instead.
    """
    cutover_year = when(col("fid") == TRAWL, TRAWL_HANDOVER).otherwise(OTHER_HANDOVER)
    is_additive = (col("database_name") == SUCCESSOR_DATABASE) & (
        col("year") == cutover_year
    )
    return (
        logs.groupBy(*CELL_KEY, "database_name")
        .agg(*(F.sum(name).alias(name) for name in CATEGORIES))
        .groupBy(*CELL_KEY)
        .agg(
            *(
                (
                    zero_if_null(F.max(when(~is_additive, col(name))))
                    + total(name, is_additive)
                ).alias(name)
                for name in CATEGORIES
            )
        )
    )
