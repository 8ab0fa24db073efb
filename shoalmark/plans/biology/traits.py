"""Analyses of optional specimen data: stomach contents, morphometrics and tissue assays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    explode,
    row_number,
    size,
    transform,
    when,
)

from shoalmark.functions.numbers import positive_or_null
from shoalmark.functions.text import title_case_name
from shoalmark.functions.weights import convert_length, dry_concentration
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.plans.biology.specimens import load_specimens_and_samples, join_samples
from shoalmark.registry import job
from shoalmark.sources import load

# The code shared by two cryptic rockfish species, and the linear discriminant that separates them:
# coefficients for lengths relative to standard length, coefficients for counts, and an intercept.
CRYPTIC_SPECIES_CODE = "394"
RELATIVE_LENGTH_COEFFICIENTS = {
    "dorsal_spine": 101.557,
    "snout": 52.453,
    "raker_length": 51.920,
    "pelvic_ray": -38.604,
    "soft_dorsal_base": -22.601,
    "preanal": -10.203,
}
COUNT_COEFFICIENTS = {"raker_count": 0.294, "dorsal_ray_count": 0.564}
DISCRIMINANT_INTERCEPT = -10.445


def count_prey(
    specimens: DataFrame, samples: DataFrame, species_codes: DataFrame
) -> DataFrame:
    """Count prey occurrences in stomach contents and rank them by frequency for each predator species."""
    prey_records = specimens.select(
        "sample_id", explode("prey_codes").alias("prey_code")
    ).dropna()
    prey_names = species_codes.select(
        col("species_code").alias("prey_code"),
        title_case_name("common_name").alias("prey_name"),
    )
    rank_window = Window.partitionBy("predator_code").orderBy(desc("n"), "prey_code")
    return (
        join_samples(prey_records, samples)
        .groupBy(col("species_code").alias("predator_code"), "prey_code")
        .agg(count("*").alias("n"))
        .join(broadcast_if_small(prey_names), "prey_code", "left")
        .select(
            "predator_code",
            "prey_code",
            "prey_name",
            "n",
            row_number().over(rank_window).alias("rank"),
        )
    )


def classify_forms(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify fully measured cryptic rockfish by discriminant score: ``spotted`` if positive, otherwise ``plain``."""
    length_term = sum(
        coef * _length_mm(name) for name, coef in RELATIVE_LENGTH_COEFFICIENTS.items()
    )
    count_term = sum(
        coef * positive_or_null(array_max(_entries(name)["amount"]))
        for name, coef in COUNT_COEFFICIENTS.items()
    )
    score = (
        length_term / _length_mm("standard_length")
        + count_term
        + DISCRIMINANT_INTERCEPT
    )
    measured_specimens = specimens.filter(
        size("measures") > len(RELATIVE_LENGTH_COEFFICIENTS) + len(COUNT_COEFFICIENTS)
    )
    return (
        join_samples(
            measured_specimens,
            samples.filter(col("species_code") == CRYPTIC_SPECIES_CODE),
        )
        .select("specimen_id", score.alias("score"))
        .dropna()
        .withColumn("form", when(col("score") > 0, "spotted").otherwise("plain"))
    )


def compute_dry_concentrations(
    specimens: DataFrame, amount_unit: str = "mg", per_unit: str = "kg"
) -> DataFrame:
    """Convert each assay to a dry-weight concentration in the given units."""
    concentration = dry_concentration("assay", amount_unit, per_unit).alias("standard")
    assayed_specimens = specimens.filter(col("assay").isNotNull())
    return assayed_specimens.select("specimen_id", concentration).select(
        "specimen_id", "standard.*"
    )


@job
def stomach_prey_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the prey in the stomach contents of each predator species, with title-cased prey names."""
    return count_prey(
        *load_specimens_and_samples(spark, source), load(spark, source, "species_codes")
    )


@job
def morphometric_discriminant(spark: SparkSession, source: str) -> DataFrame:
    """Classify two cryptic rockfish species with a fixed linear discriminant on mixed-unit body measurements."""
    return classify_forms(*load_specimens_and_samples(spark, source))


@job
def tissue_concentrations(
    spark: SparkSession, source: str, amount_unit: str = "mg", per_unit: str = "kg"
) -> DataFrame:
    """Standardise tissue concentrations reported in mixed units to a dry-weight basis (mg/kg by default)."""
    return compute_dry_concentrations(
        load(spark, source, "specimens"), amount_unit, per_unit
    )


def _entries(attribute: str) -> Column:
    return F.filter("measures", lambda entry: entry["attribute"] == attribute)


def _length_mm(attribute: str) -> Column:
    def to_millimetres(entry: Column) -> Column:
        return when(
            entry["unit"].isin("mm", "cm"),
            convert_length(entry["amount"], entry["unit"]),
        )

    return positive_or_null(array_max(transform(_entries(attribute), to_millimetres)))
