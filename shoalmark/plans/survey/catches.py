"""Summarise research survey removals and catch locations across all sets, including unusable ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import zero_if_null, positive_or_null
from shoalmark.operators.filters import keep_first_per_key, filter_allowed_values
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.reshape import crosstab, pivot_wide, union_all_columns, tonnes
from shoalmark.plans.catch.extracts import in_group
from shoalmark.plans.survey.sets import sum_species_catch, position, tow_depth
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, load_all, materialize

HAUL_KEY = ["bio_trip_id", "set_no"]
SURVEY_KEY = ["survey_id", "series_code", "survey_year"]

# Records of the same haul are treated as duplicates if their weights match within this tolerance.
WEIGHT_TOLERANCE_KG = 1e-9


def compute_mean_piece_weights(sets: DataFrame) -> DataFrame:
    """Compute each species' mean ``piece_kg`` from catches with a positive weight and more than one piece."""
    measured_catches = sets.select(inline("catches")).filter(
        "weight_kg > 0 AND pieces > 1"
    )
    return measured_catches.groupBy("species_code").agg(
        avg(col("weight_kg") / col("pieces")).alias("piece_kg")
    )


def compute_set_weights(
    sets: DataFrame, piece_weights: DataFrame, with_hooks: bool = False
) -> DataFrame:
    """Sum ``kg`` by set and species, imputing count-only and hook records from ``piece_weights``."""
    catches = sets.select("set_id", inline("catches"))
    if with_hooks:
        hook_catches = sets.select(
            "set_id",
            explode("hooks.species_code").alias("species_code"),
            lit(1).alias("pieces"),
        )
        catches = union_all_columns([catches, hook_catches])
    return (
        catches.filter(col("species_code").isNotNull())
        .join(broadcast_if_small(piece_weights), "species_code", "left")
        .groupBy("set_id", "species_code")
        .agg(total(coalesce("weight_kg", col("pieces") * col("piece_kg"))).alias("kg"))
    )


def compute_haul_weights(sets: DataFrame, set_weights: DataFrame) -> DataFrame:
    """Aggregate set weights to ``kg`` by haul and species, assigning each haul to the survey of its first record.

    If a haul has several records, a species' weights are deduplicated when they all match and summed otherwise.
    """
    agg_exprs = F.min("set_id").alias("first_id"), count("*").alias("n_sets")
    hauls = keep_first_per_key(
        sets.select("set_id", *HAUL_KEY, *SURVEY_KEY), HAUL_KEY, ["set_id"], *agg_exprs
    ).drop("set_id")
    first_kg = total("kg", col("set_id") == col("first_id"))
    implicit_zero = when(count("*") < F.max("n_sets"), 0.0)
    max_diff = greatest(
        greatest(F.max("kg"), implicit_zero) - first_kg,
        first_kg - least(F.min("kg"), implicit_zero),
    )
    return (
        set_weights.join(
            sets.select("set_id", *HAUL_KEY).join(hauls, HAUL_KEY), "set_id"
        )
        .groupBy("first_id", *SURVEY_KEY, "species_code")
        .agg(
            when(max_diff <= WEIGHT_TOLERANCE_KG, first_kg)
            .otherwise(F.sum("kg"))
            .alias("kg")
        )
    )


def compute_survey_removals(
    sets: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Compute a species' weighed catch in tonnes and the number of hauls that caught it, by series and year."""
    set_weights = sets.select(
        "set_id",
        lit(species).alias("species_code"),
        sum_species_catch(species).alias("kg"),
    )
    hauls = compute_haul_weights(sets, set_weights).withColumn(
        "kg", positive_or_null("kg")
    )
    return crosstab(
        hauls, ["series_code", "survey_year"], "kg", {"n_sets": count, "tonnes": tonnes}
    )


def compute_community_catches(
    sets: DataFrame, species_codes: DataFrame, series: Sequence[int] | None = None
) -> DataFrame:
    """Return ``catch_kg`` per set for the given species, with the set's position and depth (0 if unknown)."""
    filtered_sets = filter_allowed_values(sets, series_code=series)
    locations = filtered_sets.withColumns(
        {name: positive_or_null(name) for name in ("start_depth_m", "end_depth_m")}
    ).select(
        "set_id",
        "series_code",
        "survey_id",
        *(
            zero_if_null(value).alias(name)
            for name, value in {**position(), "depth_m": tow_depth("mean")}.items()
        ),
    )
    return (
        compute_set_weights(filtered_sets, compute_mean_piece_weights(sets))
        .join(broadcast_if_small(species_codes), "species_code", "left_semi")
        .join(locations, "set_id")
        .select(
            "set_id",
            "species_code",
            *locations.columns[1:],
            col("kg").alias("catch_kg"),
        )
    )


@job
def survey_catch_totals(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Tabulate the species' weighed research survey catch by series and year."""
    return compute_survey_removals(load(spark, source, "survey_sets"), species)


@job
def research_removals(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Compute trawl and hook removals in tonnes by survey and species, imputing missing weights from counts."""
    workspace = Workspace(spark, out)
    sets, strata = load_all(spark, source, "survey_sets", "survey_strata")
    removals = (
        compute_haul_weights(
            sets,
            compute_set_weights(
                sets, compute_mean_piece_weights(sets), with_hooks=True
            ),
        )
        .groupBy(*SURVEY_KEY, "species_code")
        .agg(count("*").alias("n_hauls"), tonnes(col("kg")).alias("tonnes"))
    )
    removals = workspace.save("research_removals", removals, {"source": source})

    descriptions = strata.groupBy("survey_id").agg(
        F.min("survey_desc").alias("survey_desc")
    )
    enriched = removals.join(broadcast_if_small(descriptions), "survey_id", "left")
    by_year = pivot_wide(
        enriched,
        ["species_code", "survey_id", "series_code", "survey_desc"],
        "survey_year",
        "tonnes",
    )
    workspace.report(
        Report(
            "research_removals",
            by_year,
            ["survey_id", "series_code"],
            sections=["species_code"],
        )
    )
    return removals


@job
def survey_community_matrix(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    series: Sequence[int] | None = None,
    group: str = "invertebrate",
) -> DataFrame:
    """List a species group's catch per research set, and save the sets with coordinates as a matrix for clustering."""
    sets, species_codes = load_all(spark, source, "survey_sets", "species_codes")
    catches = materialize(
        compute_community_catches(sets, species_codes.filter(in_group(group)), series)
    )
    index_cols = catches.drop("species_code", "catch_kg").columns
    matrix = pivot_wide(
        catches.filter("x <> 0 AND y <> 0"), index_cols, "species_code", "catch_kg"
    )
    Workspace(spark, out).save(
        "survey_communities",
        matrix,
        {"source": source, "series": series, "group": group},
    )
    return catches
