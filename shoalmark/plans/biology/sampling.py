"""Sampling summaries: specimen counts and size statistics by year, method and other factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, year

from shoalmark.functions.aggregates import count_positive, weighted_mean
from shoalmark.functions.areas import OFFSHORE_MAJOR_AREAS, POLLOCK
from shoalmark.functions.numbers import positive_or_null
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.quantiles import compute_boxplot_stats
from shoalmark.operators.reshape import (
    aggregate_by_each_factor,
    unpivot_columns,
    fill_missing_keys,
    pivot_wide,
)
from shoalmark.plans.biology.specimens import (
    is_sexed,
    load_specimens_and_samples,
    sample_origin,
    sample_year,
    add_grouping_columns,
    join_samples,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all

SAMPLE_FACTORS = ("major", "trip_type", "sample_type", "gear_code")
SIZE_METRICS = ("age", "length_mm", "weight_g")


def compute_max_ages(
    specimens: DataFrame, samples: DataFrame, species_codes: DataFrame
) -> DataFrame:
    """Compute the maximum age by species and ageing method for rockfish and pollock."""
    target_species = species_codes.filter(
        (col("taxon") == "rockfish") | (col("species_code") == POLLOCK)
    )
    aged_specimens = specimens.filter(
        col("age").isNotNull() & col("ageing_method").isNotNull()
    )
    sample_max_ages = aged_specimens.groupBy("sample_id", "ageing_method").agg(
        F.max("age").alias("age")
    )
    return (
        join_samples(sample_max_ages, samples)
        .groupBy("species_code", "ageing_method")
        .agg(F.max("age").alias("max_age"))
        .join(broadcast_if_small(target_species), "species_code")
        .select("species_code", "ageing_method", "common_name", "max_age")
    )


def count_sampling_by_factor(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Count samples, fish, otoliths and aged fish by species and year, separately for each sampling factor."""
    count_exprs = {
        "n_fish": count("*"),
        "n_otoliths": count_if("has_otolith"),
        "n_aged": count_positive("age"),
    }
    sample_counts = specimens.groupBy("sample_id", "ageing_method").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return aggregate_by_each_factor(
        join_samples(
            sample_counts, samples, sample_year().alias("year"), *SAMPLE_FACTORS
        ),
        ["species_code", "year"],
        [*SAMPLE_FACTORS, "ageing_method"],
        count_distinct("sample_id").alias("n_samples"),
        *(F.sum(name).alias(name) for name in count_exprs),
    ).select("species_code", "factor", "year", "level", "n_samples", *count_exprs)


def summarise_ageing_effort(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Count aged fish and their samples by species, trip type, ageing method and sex."""
    group_keys = ["species_code", "trip_type", "ageing_method", "sex"]
    specimen_keys = ["ageing_method", "sex"]
    sample_counts = (
        fill_missing_keys(specimens.filter("age > 0"), specimen_keys)
        .groupBy("sample_id", *specimen_keys)
        .count()
    )
    return (
        fill_missing_keys(
            join_samples(sample_counts, samples, "trip_type"), ["trip_type"]
        )
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("n_fish"), count("*").alias("n_samples"))
    )


def compute_size_boxplot_stats(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of age, length and weight by species, sample origin, year and sex."""
    offshore_samples = samples.filter(
        col("sample_date").isNotNull() & col("major").isin(*OFFSHORE_MAJOR_AREAS)
    )
    origin = sample_origin().alias("origin")
    group_keys = ["species_code", "origin", "year", "sex"]
    offshore_specimens = join_samples(
        specimens.filter(is_sexed()),
        offshore_samples,
        origin,
        year("sample_date").alias("year"),
    )
    sizes = offshore_specimens.select(
        *group_keys,
        *(
            positive_or_null(metric).cast("double").alias(metric)
            for metric in SIZE_METRICS
        ),
    )
    return compute_boxplot_stats(
        unpivot_columns(sizes, SIZE_METRICS, "metric", "size"),
        [*group_keys, "metric"],
        "size",
    )


def compute_mean_sizes(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the count and mean of age, length and weight by species, major area, gear and sorting status."""
    factors = ["major", "gear_code", "sort_code"]
    sample_aggs, pooled_aggs = [], []
    for metric in SIZE_METRICS:
        count_col = f"n_{metric}"
        mean_col = f"mean_{metric}"
        sample_aggs += [
            count_positive(metric).alias(count_col),
            avg(positive_or_null(metric)).alias(mean_col),
        ]
        pooled_aggs += [
            F.sum(count_col).alias(count_col),
            weighted_mean(mean_col, count_col).alias(mean_col),
        ]
    sample_stats = specimens.groupBy("sample_id").agg(*sample_aggs)
    return (
        join_samples(sample_stats, add_grouping_columns(samples, factors), *factors)
        .groupBy("species_code", *factors)
        .agg(*pooled_aggs)
    )


@job
def max_age_by_method(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Report the maximum age by species and ageing method."""
    workspace = Workspace(spark, out)
    max_ages = compute_max_ages(
        *load_all(spark, source, "specimens", "bio_samples", "species_codes")
    )
    max_ages = workspace.save("max_ages", max_ages, {"source": source})
    pivoted = pivot_wide(
        max_ages, ["species_code", "common_name"], "ageing_method", "max_age", fill=None
    )
    workspace.report(Report("max_ages", pivoted, ["species_code"]))
    return max_ages


@job
def sampling_summary_tables(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Count samples, fish, otoliths and aged fish by year for each of five sampling factors."""
    counts = count_sampling_by_factor(*load_specimens_and_samples(spark, source))
    return Workspace(spark, out).publish(
        "sampling_summary", counts, ["species_code", "year", "level"], ["factor"]
    )


@job
def ageing_method_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the age readings available by trip type and method, to help decide which are usable."""
    return summarise_ageing_effort(*load_specimens_and_samples(spark, source))


@job
def size_quantile_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Summarise age, length and weight as box plot statistics by species, sample origin, year and sex."""
    return compute_size_boxplot_stats(*load_specimens_and_samples(spark, source))


@job
def mean_size_by_area_gear(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean age, length and weight by area, gear and sorting status."""
    return compute_mean_sizes(*load_specimens_and_samples(spark, source))
