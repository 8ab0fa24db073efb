"""Prepare trawl tows for estimation: impute missing gear measurements, and assign strata and waters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, size, when

from shoalmark.functions.aggregates import count_positive
from shoalmark.functions.dates import seconds_between
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import fill_null, zero_if_null
from shoalmark.functions.rules import first_match
from shoalmark.functions.text import parse_stratum_label
from shoalmark.operators.filters import keep_first_per_key, filter_allowed_values
from shoalmark.operators.imputation import fill_with_group_means
from shoalmark.operators.joins import broadcast_if_small, join_interval
from shoalmark.operators.polygons import layer, find_containing_polygons
from shoalmark.operators.reshape import unpivot_columns
from shoalmark.plans.survey.sets import (
    DEPTH_RULES,
    TRAWL_GEAR,
    sum_species_catch,
    is_usable_tow,
    position,
    swept_density,
    tow_depth,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all

DEFAULT_DOOR_M = 61.6
PLAUSIBLE_DISTANCE_KM = (0.9, 2.4)

TOW_ID_COLUMNS = (
    "set_id",
    "survey_id",
    "series_code",
    "survey_year",
    "bio_trip_id",
    "set_no",
    "vessel_id",
    "stratum_id",
)
DEPTH_COLUMNS = ("start_depth_m", "end_depth_m", "sensor_depth_m")


def prepare_tows(
    sets: DataFrame, strata: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Return one row per usable tow, with imputed gear measurements, a stratum, and the species' weight and density.

    Missing measurements use the vessel's mean for that year and stratum, falling back to that year, then to all
    years. Tows are deduplicated to their first record, and duplicates' weights are summed only if they differ.
    """
    gear_columns = ("door_m", "distance_km", "speed_kmh", "hours")
    usable_tows = (
        sets.filter(is_usable_tow())
        .withColumns(
            {**position(), "hours": seconds_between("start_time", "end_time") / 3600}
        )
        .select(
            *TOW_ID_COLUMNS,
            "x",
            "y",
            *DEPTH_COLUMNS,
            *gear_columns,
            sum_species_catch(species).alias("entry_kg"),
        )
    )
    imputed = fill_with_group_means(
        usable_tows,
        gear_columns,
        ["series_code", "vessel_id"],
        ["survey_year", "stratum_id"],
    )
    weight = when(F.min("entry_kg") < F.max("entry_kg"), F.sum("entry_kg")).otherwise(
        F.max("entry_kg")
    )
    tows = keep_first_per_key(
        imputed, ["bio_trip_id", "set_no"], ["set_id"], weight.alias("weight_kg")
    ).withColumns(
        {
            "door_m": fill_null("door_m", DEFAULT_DOOR_M),
            "distance_km": coalesce("distance_km", col("speed_kmh") * col("hours")),
            "depth_m": coalesce(*DEPTH_COLUMNS),
        }
    )
    bands = strata.select("survey_id", "stratum_id", "min_depth_m", "max_depth_m").toDF(
        "survey_id", "stratum_at_depth", "low", "high"
    )
    return (
        join_interval(tows, bands, ["survey_id"], "depth_m", "stratum_at_depth")
        .withColumn("stratum_id", coalesce("stratum_id", "stratum_at_depth"))
        .withColumn(
            "density", zero_if_null(swept_density("weight_kg", "distance_km", "door_m"))
        )
        .drop("stratum_at_depth", "entry_kg")
    )


def count_tows_by_usability(sets: DataFrame) -> DataFrame:
    """Count trawl tows by series and usability code, flagging whether they are used."""
    return (
        sets.filter(col("gear_code") == TRAWL_GEAR)
        .groupBy("series_code", "usability", is_usable_tow().alias("used"))
        .agg(count("*").alias("n_tows"))
    )


def implausible_distances(tows: DataFrame) -> DataFrame:
    """Return the prepared tows whose speed and duration imply a distance outside ``PLAUSIBLE_DISTANCE_KM``."""
    travelled_km = (col("speed_kmh") * col("hours")).alias("travelled_km")
    return tows.select(
        *TOW_ID_COLUMNS, "speed_kmh", "hours", "distance_km", travelled_km
    ).filter(~col("travelled_km").between(*PLAUSIBLE_DISTANCE_KM))


def depths_outside_stratum(tows: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the prepared tows whose net-sensor depth is outside their stratum's depth range."""
    depth_ranges = strata.select("stratum_id", "min_depth_m", "max_depth_m")
    return (
        tows.select(*TOW_ID_COLUMNS, "sensor_depth_m")
        .join(broadcast_if_small(depth_ranges), "stratum_id")
        .filter(~col("sensor_depth_m").between(col("min_depth_m"), col("max_depth_m")))
    )


def restratify(
    sets: DataFrame, strata: DataFrame, rules: Sequence[str] = DEPTH_RULES
) -> DataFrame:
    """Assign each tow a stratum in its survey and region per depth rule, using ranges parsed from stratum labels."""
    bands = (
        strata.select(
            "stratum_id", "survey_id", parse_stratum_label("label").alias("limits")
        )
        .filter(col("limits").isNotNull())
        .select("stratum_id", "survey_id", "limits.*")
    )
    tows = (
        sets.filter(col("gear_code") == TRAWL_GEAR)
        .select(
            "set_id", "stratum_id", *(tow_depth(rule).alias(rule) for rule in rules)
        )
        .join(broadcast_if_small(bands.drop("low", "high")), "stratum_id")
    )
    candidates = bands.withColumnRenamed("stratum_id", "new_stratum_id")
    depths = unpivot_columns(tows, rules, "strategy", "depth_m")
    restratified = join_interval(
        depths,
        candidates,
        ["survey_id", "name"],
        "depth_m",
        "new_stratum_id",
        closed="left",
    )
    return restratified.select(
        "set_id",
        "strategy",
        "depth_m",
        col("stratum_id").alias("old_stratum_id"),
        "new_stratum_id",
    )


def with_waters(tows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add ``waters``: national within the zone layer, foreign outside it, and unknown if ``x`` or ``y`` is null."""
    rules = [
        (col("x").isNull() | col("y").isNull(), "unknown"),
        (size("polygon_ids") > 0, "national"),
    ]
    return (
        find_containing_polygons(tows, layer(polygons, "zone"))
        .withColumn("waters", first_match(rules, "foreign"))
        .drop("polygon_ids")
    )


def summarise_tows_by_waters(
    sets: DataFrame, polygons: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Aggregate usable tow counts and the species' catch by series, year and waters."""
    tows = sets.filter(is_usable_tow()).withColumns(
        {**position(), "weight_kg": sum_species_catch(species)}
    )
    return (
        with_waters(tows, polygons)
        .groupBy("series_code", "survey_year", "waters")
        .agg(
            count("*").alias("n_tows"),
            count_positive("weight_kg").alias("n_positive"),
            F.sum("weight_kg").alias("weight_kg"),
        )
    )


def get_or_create_tows(
    workspace: Workspace, source: str, species: str, series: Sequence[int] | None
) -> DataFrame:
    """Return the prepared tows for ``series`` (all if None), building them only if not already in the workspace."""

    def build() -> DataFrame:
        sets, strata = load_all(workspace.spark, source, "survey_sets", "survey_strata")
        return prepare_tows(
            filter_allowed_values(sets, series_code=series), strata, species
        )

    return workspace.stage(
        "prepared_tows", build, {"source": source, "species": species, "series": series}
    )


@job
def survey_tow_prep(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    series: Sequence[int] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Clean the trawl tows for biomass estimation, and export those that fail data quality checks."""
    workspace = Workspace(spark, out, refresh)
    sets, strata = load_all(spark, source, "survey_sets", "survey_strata")
    tows = get_or_create_tows(workspace, source, species, series)
    counts = count_tows_by_usability(filter_allowed_values(sets, series_code=series))
    workspace.concurrently(
        [
            lambda: workspace.report(
                Report("tow_usability", counts, ["series_code", "usability"])
            ),
            lambda: workspace.export(
                "implausible_distances", implausible_distances(tows)
            ),
            lambda: workspace.export(
                "depths_outside_stratum", depths_outside_stratum(tows, strata)
            ),
        ]
    )
    return tows.select(
        "set_id",
        "series_code",
        "survey_year",
        "stratum_id",
        "door_m",
        "distance_km",
        "weight_kg",
        "density",
    )


@job
def tow_restratification(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    rules: Sequence[str] = DEPTH_RULES,
) -> DataFrame:
    """Reassign tows to depth strata under several depth rules, and export the unmatched tows."""
    restratified = restratify(
        *load_all(spark, source, "survey_sets", "survey_strata"), rules
    )
    Workspace(spark, out).export(
        "tows_without_stratum", restratified.filter(col("new_stratum_id").isNull())
    )
    return restratified


@job
def survey_tows_by_country(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Split the survey tows and their catch between national and foreign waters by position."""
    return summarise_tows_by_waters(
        *load_all(spark, source, "survey_sets", "area_polygons"), species
    )
