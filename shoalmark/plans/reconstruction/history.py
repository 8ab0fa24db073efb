"""Merge historical rockfish landings from overlapping sources and impute missing species breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, log2, when

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import MAJOR_AREAS
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import zero_if_null
from shoalmark.operators.regression import line_fit
from shoalmark.registry import job
from shoalmark.sources import load, materialize, require_columns

HISTORY_COLUMNS = (
    "catch_year",
    "major",
    "nation",
    "source_name",
    "merge_rule",
    "fishery",
    "species_code",
    "catch_kg",
)
ROCKFISH_TOTALS = ("pop", "orf", "trf")


def merge_history(history: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """Aggregate tonnes by year, major area, nation and fishery: the maximum of overlapping sources plus additive ones.

    The species, other rockfish and total rockfish are merged independently, so the parts may not sum to the total.
    """
    require_columns(history, HISTORY_COLUMNS, "catch_history")
    group_cols = ["year", "major", "nation", "fishery"]
    merge_rule = col("merge_rule")
    return (
        history.filter(col("major").isin(*MAJOR_AREAS))
        .withColumnRenamed("catch_year", "year")
        .groupBy(*group_cols, "source_name", "merge_rule")
        .agg(*_rockfish_tonnes(species))
        .groupBy(*group_cols)
        .agg(
            *(
                (
                    zero_if_null(F.max(when(merge_rule == "max", col(name))))
                    + total(name, merge_rule == "add")
                ).alias(name)
                for name in ROCKFISH_TOTALS
            )
        )
    )


def split_rockfish(history: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """Impute the split between the species and other rockfish for years when a nation reported only their total.

    Fits log2(orf) = a + b log2(trf) per nation, using the years that report both separately.
    """
    area_totals = materialize(
        history.groupBy(
            "nation",
            col("catch_year").alias("year"),
            zero_if_null("major").alias("major"),
        ).agg(*_rockfish_tonnes(species))
    )
    coefficients = (
        area_totals.groupBy("nation", "year")
        .agg(*(F.sum(name).alias(name) for name in ROCKFISH_TOTALS))
        .filter("pop > 0 AND orf > 0")
        .groupBy("nation")
        # Round because floating-point summation can make equal totals differ in the last digit.
        .agg(line_fit(log2("orf"), log2(F.round("trf", 9))).alias("fit"))
        .select("nation", "fit.a", "fit.b")
    )
    is_species_unreported = F.sum("pop").over(Window.partitionBy("nation", "year")) == 0
    predicted_orf = least(col("trf"), F.pow(2.0, col("a") + col("b") * log2("trf")))
    is_estimated = col("estimated")
    return (
        area_totals.join(coefficients, "nation", "left")
        .withColumn(
            "estimated", col("b").isNotNull() & is_species_unreported & (col("trf") > 0)
        )
        .select(
            "nation",
            "year",
            "major",
            "a",
            "b",
            when(is_estimated, col("trf") - predicted_orf)
            .otherwise(col("pop"))
            .alias("pop"),
            when(is_estimated, predicted_orf).otherwise(col("orf")).alias("orf"),
            "trf",
            is_estimated,
        )
    )


@job
def history_source_merge(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Merge historical sources, taking the maximum of overlapping sources plus the sum of additive ones."""
    return merge_history(load(spark, source, "catch_history"), species)


@job
def history_rockfish_split(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Estimate the species' catch for historical years when it was not reported separately."""
    return split_rockfish(load(spark, source, "catch_history"), species)


def _rockfish_tonnes(species: str) -> list[Column]:
    is_species = col("species_code") == species
    named_conditions = zip(ROCKFISH_TOTALS, (is_species, ~is_species, None))
    return [
        (total("catch_kg", condition) / 1000).alias(name)
        for name, condition in named_conditions
    ]
