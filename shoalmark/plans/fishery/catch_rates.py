"""Catch per unit of effort (CPUE), the commercial fishery's index of abundance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log2, month, year

from shoalmark.functions.aggregates import (
    count_positive,
    geometric_mean,
    harmonic_mean,
    harmonic_mean_std_error,
)
from shoalmark.functions.fleet import BOTTOM_TRAWL, DEFAULT_SPECIES, MIDWATER_TRAWL
from shoalmark.functions.numbers import band_number, ratio, min_max_scale
from shoalmark.operators.absorption import fit_absorbed_effects
from shoalmark.operators.filters import drop_rare_levels, keep_major_levels
from shoalmark.operators.regression import fit_factor_effects
from shoalmark.operators.series import stepped_moving_average
from shoalmark.plans.catch.events import (
    EVENT_KEY,
    build_event_records,
    has_usable_effort,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, materialize, require_columns

INDEX_COLUMNS = (
    *EVENT_KEY,
    "event_date",
    "vessel_id",
    "gear_no",
    "y",
    "depth_m",
    "effort_min",
    "catch_kg",
)
Z_SCORE_95 = 1.959964

# Fit a single dense system when the minimum catch share limits the fleet to at most this many vessels.
CORE_FLEET_VESSELS = 200


@dataclass(frozen=True)
class IndexDesign:
    """Event filters and model factors for the standardised CPUE index."""

    years: tuple[int, int] = (1996, 2014)
    gears: Sequence[int] = (0, BOTTOM_TRAWL, MIDWATER_TRAWL)
    min_vessel_share: float = 0.03
    depth_breaks_m: Sequence[float] = (100, 200, 300, 400, 500)
    latitude_breaks: Sequence[float] = (48, 50.2, 51, 51.6, 52.8, 54.8)
    min_level_events: int = 10
    factors: Sequence[str] = ("year", "month", "vessel", "depth", "latitude")


def kg_per_hour(kg: Column, minutes: Column) -> Column:
    """Return the catch rate in kilograms per hour."""
    return ratio(kg, minutes / 60)


def qualified_events(
    events: DataFrame, design: IndexDesign = IndexDesign()
) -> DataFrame:
    """Return the core fleet's positive-catch events with their factor levels and base-2 ``log_cpue``."""
    require_columns(events, INDEX_COLUMNS, "fishing_events")
    eligible_events = events.filter(
        year("event_date").between(*design.years)
        & col("vessel_id").isNotNull()
        & col("gear_no").isin(*design.gears)
        & has_usable_effort()
        # Filter out zero-catch events early: they do not affect vessel shares and would be dropped below anyway.
        & (col("catch_kg") != 0)
    )
    core_fleet_events = keep_major_levels(
        materialize(eligible_events.select(*INDEX_COLUMNS)),
        "vessel_id",
        "catch_kg",
        design.min_vessel_share,
    )
    min_depth, *depth_cuts, max_depth = design.depth_breaks_m
    min_latitude, *latitude_cuts, max_latitude = design.latitude_breaks
    depth, latitude = col("depth_m"), col("y")
    in_range = (
        (depth >= min_depth)
        & (depth < max_depth)
        & (latitude > min_latitude)
        & (latitude <= max_latitude)
    )
    events_with_factors = core_fleet_events.filter(
        (col("catch_kg") > 0) & in_range
    ).withColumns(
        {
            "year": year("event_date"),
            "month": month("event_date"),
            "vessel": col("vessel_id"),
            "depth": band_number(depth, depth_cuts),
            "latitude": band_number(latitude, latitude_cuts),
            "log_cpue": log2(kg_per_hour(col("catch_kg"), col("effort_min"))),
        }
    )
    return drop_rare_levels(
        events_with_factors, design.factors, design.min_level_events
    )


def fit_standardised_index(
    model_events: DataFrame,
    factors: Sequence[str] = IndexDesign.factors,
    whole_fleet: bool = False,
) -> DataFrame:
    """Estimate each factor level's effect on log2 CPUE and its catch rate with all other factors at their average.

    With ``whole_fleet``, vessel effects are absorbed, which gives the same fit but scales to any number of vessels.
    """
    if whole_fleet and "vessel" in factors:
        effects = fit_absorbed_effects(model_events, "log_cpue", factors, "vessel")
    else:
        effects = fit_factor_effects(model_events, [], "log_cpue", factors)
    return effects.withColumn(
        "cpue_index", F.pow(2.0, col("intercept") + col("effect"))
    ).drop("intercept")


def extract_yearly_index(effects: DataFrame) -> DataFrame:
    """Return the yearly index from ``fit_standardised_index`` with 95% confidence limits."""
    year_effects = effects.filter(col("factor") == "year")
    return year_effects.select(
        col("level").try_cast("int").alias("year"),
        "n",
        *_with_confidence_limits("cpue_index"),
    )


def compute_fishing_power(effects: DataFrame) -> DataFrame:
    """Convert vessel effects to multiples of the average vessel's catch rate, with 95% confidence limits."""
    vessel_effects = effects.filter(col("factor") == "vessel").withColumn(
        "power", F.pow(2.0, "effect")
    )
    return vessel_effects.select(
        col("level").try_cast("bigint").alias("vessel_id"),
        "n",
        *_with_confidence_limits("power"),
    )


def compute_smoothed_rates(
    events: DataFrame, period: int = 270, step: int = 10
) -> DataFrame:
    """Compute a moving average of daily bottom-trawl CPUE per major area, stepping back from the area's latest date."""
    daily_cpue = (
        _filter_usable_bottom_tows(events)
        .groupBy("major", "event_date")
        .agg(kg_per_hour(F.sum("catch_kg"), F.sum("effort_min")).alias("cpue"))
    )
    moving_averages = stepped_moving_average(
        daily_cpue, ["major"], "event_date", "cpue", period, step
    )
    return moving_averages.withColumnRenamed("mean", "mean_cpue")


def compute_annual_rates(events: DataFrame) -> DataFrame:
    """Compute the arithmetic, geometric and harmonic mean CPUE of bottom tows by major area and year."""
    return (
        _filter_usable_bottom_tows(events)
        .withColumn("cpue", kg_per_hour(col("catch_kg"), col("effort_min")))
        .groupBy("major", year("event_date").alias("year"))
        .agg(
            count("*").alias("n"),
            count_positive("cpue").alias("n_positive"),
            avg("cpue").alias("arithmetic"),
            geometric_mean("cpue").alias("geometric"),
            harmonic_mean("cpue").alias("harmonic"),
            harmonic_mean_std_error("cpue").alias("harmonic_se"),
        )
        .withColumn("scaled", min_max_scale("geometric", ["major"]))
    )


@job
def cpue_standardised_index(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    **design: object,
) -> DataFrame:
    """Compute a CPUE abundance index that controls for month, vessel, depth and latitude.

    Accepts any ``IndexDesign`` field as a keyword argument.
    """
    return _get_or_create_effects(
        Workspace(spark, out), source, species, IndexDesign(**design)
    )


@job
def vessel_fishing_power(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    **design: object,
) -> DataFrame:
    """Standardise CPUE over the whole fleet, write the yearly index, and return each vessel's relative fishing power.

    Accepts any ``IndexDesign`` field as a keyword argument. ``min_vessel_share`` defaults to 0 for this job.
    """
    design = IndexDesign(**{"min_vessel_share": 0, **design})
    return compute_fishing_power(
        _get_or_create_effects(Workspace(spark, out), source, species, design)
    )


@job
def cpue_moving_average(
    spark: SparkSession,
    source: str,
    species: str = DEFAULT_SPECIES,
    period: int = 270,
    step: int = 10,
) -> DataFrame:
    """Smooth each area's irregular daily CPUE series with a sliding-window average."""
    return compute_smoothed_rates(
        build_event_records(load(spark, source, "merged_catch"), species), period, step
    )


@job
def cpue_annual_means(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Compute unstandardised yearly CPUE indices by area, as arithmetic, geometric and harmonic means."""
    return compute_annual_rates(
        build_event_records(load(spark, source, "merged_catch"), species)
    )


def _get_or_create_effects(
    workspace: Workspace, source: str, species: str, design: IndexDesign
) -> DataFrame:
    settings = {"source": source, "species": species, **asdict(design)}
    events = build_event_records(load(workspace.spark, source, "merged_catch"), species)
    model_events = workspace.save(
        "qualified_events", qualified_events(events, design), settings
    )
    whole_fleet = design.min_vessel_share < 1 / CORE_FLEET_VESSELS
    effects = workspace.save(
        "cpue_effects",
        fit_standardised_index(model_events, design.factors, whole_fleet),
        settings,
    )
    workspace.report(Report("cpue_index", extract_yearly_index(effects), ["year"]))
    return effects


def _with_confidence_limits(value_col: str) -> list[Column]:
    value = col(value_col)
    margin = F.pow(2.0, Z_SCORE_95 * col("se"))
    return [value, (value / margin).alias("lower"), (value * margin).alias("upper")]


def _filter_usable_bottom_tows(events: DataFrame) -> DataFrame:
    return events.filter(
        col("event_date").isNotNull()
        & (col("gear_no") == BOTTOM_TRAWL)
        & has_usable_effort()
    )
