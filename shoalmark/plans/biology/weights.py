"""Length-weight regressions and the mean fish weights estimated from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    log,
    quarter,
    when,
    year,
)

from shoalmark.functions.aggregates import weighted_mean
from shoalmark.functions.areas import MAJOR_AREAS, OFFSHORE_MAJOR_AREAS
from shoalmark.functions.numbers import fill_null, positive_or_null
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.regression import (
    line_standard_errors,
    line_fit,
    line_sums,
    fit_pooled_line,
    studentised_residual,
)
from shoalmark.plans.biology.specimens import (
    COMMERCIAL_TRIP_TYPES,
    SPECIES_SEX_KEY,
    SURVEY_TRIP_TYPES,
    UNBIASED_SAMPLE_TYPES,
    UNSORTED,
    is_sexed,
    load_specimens_and_samples,
    add_grouping_columns,
    join_samples,
)
from shoalmark.registry import job
from shoalmark.sources import Workspace, materialize

# Commercial fleet gear codes in the sample table.
COMMERCIAL_GEARS = (1, 2, 4, 5, 6)

# Lengths are divided by this reference length to keep their logarithms near 0.
TYPICAL_LENGTH_MM = 400


def fit_length_weight_relations(
    specimens: DataFrame,
    samples: DataFrame,
    max_residual: float = 3.0,
    trip_types: Sequence[int] = SURVEY_TRIP_TYPES,
    by: Sequence[str] = (),
    min_specimens: int = 10,
) -> DataFrame:
    """Fit ln(kg) = a + b ln(cm) to offshore specimens by species and sex, remove outliers once, and refit."""
    group_keys = [*SPECIES_SEX_KEY, *by]
    eligible_samples = samples.filter(
        col("trip_type").isin(*trip_types) & col("major").isin(*OFFSHORE_MAJOR_AREAS)
    )
    weighed_specimens = specimens.filter(
        is_sexed() & (col("length_mm") > 0) & (col("weight_g") > 0)
    )
    observations = join_samples(
        weighed_specimens, add_grouping_columns(eligible_samples, by), *by
    ).select(
        *group_keys,
        (col("weight_g") / 1000).alias("kg"),
        log(col("length_mm") / 10).alias("x"),
    )
    kg = col("kg")
    log_length = col("x")
    fit = col("fit")
    initial_fits = (
        observations.groupBy(*group_keys)
        .agg(line_fit(log(kg), log_length).alias("fit"))
        .filter((fit["n"] >= min_specimens) & fit["b"].isNotNull())
    )
    is_outlier = fill_null(
        F.abs(studentised_residual(fit, log(kg), log_length)) > max_residual, False
    )
    return (
        observations.join(broadcast_if_small(initial_fits), group_keys)
        .withColumn("kg", when(~is_outlier, kg))
        .groupBy(*group_keys)
        .agg(
            line_fit(log(kg), log_length).alias("fit"),
            count_if(kg.isNull()).alias("n_removed"),
            avg(kg).alias("mean_kg"),
        )
        .withColumns(line_standard_errors(fit))
        .select(
            *group_keys,
            "fit.n",
            "n_removed",
            "fit.a",
            "fit.b",
            "se_a",
            "se_b",
            "mean_kg",
        )
    )


def compute_commercial_mean_weights(
    specimens: DataFrame, samples: DataFrame, since_year: int = 2007
) -> DataFrame:
    """Estimate the mean weight of commercially caught fish by species and gear.

    Few fish are weighed at sea, so all weights are predicted from length. Samples are weighted by
    their catch within each quarter, which is equivalent to weighting within trips and then across
    trips. Quarters, sexes and years are then weighted equally.
    """
    unsorted_samples = samples.filter(
        col("trip_type").isin(*COMMERCIAL_TRIP_TYPES)
        & col("gear_code").isin(*COMMERCIAL_GEARS)
        & (col("category_code") == UNSORTED)
        & col("sample_type").isin(*UNBIASED_SAMPLE_TYPES)
        & col("major").isin(*MAJOR_AREAS)
        & (col("catch_kg") > 0)
        & (col("trip_start") >= date(since_year, 1, 1))
    ).withColumns({"year": year("trip_start"), "quarter": quarter("trip_start")})
    measured_specimens = specimens.filter(is_sexed() & (col("length_mm") > 0))
    log_length = log(col("length_mm") / TYPICAL_LENGTH_MM)
    sample_stats = measured_specimens.groupBy("sample_id", "sex").agg(
        count("*").alias("n_fish"),
        line_sums(log(positive_or_null("weight_g")), log_length).alias("sums"),
    )
    enriched_stats = materialize(
        join_samples(
            sample_stats, unsorted_samples, "gear_code", "year", "quarter", "catch_kg"
        )
    )

    group_keys = ["species_code", "gear_code"]
    fits = (
        enriched_stats.groupBy(*group_keys, "sex")
        .agg(*fit_pooled_line(col("sums")))
        .dropna(subset="a")
    )
    samples_with_fits = enriched_stats.drop("sums").join(
        broadcast_if_small(fits), [*group_keys, "sex"]
    )
    return (
        measured_specimens.join(
            broadcast_if_small(samples_with_fits), ["sample_id", "sex"]
        )
        .groupBy(*group_keys, "sex", "year", "quarter")
        .agg(
            weighted_mean(
                exp(col("a") + col("b") * log_length), col("catch_kg") / col("n_fish")
            ).alias("grams")
        )
        .repartition(*group_keys)
        .groupBy(*group_keys, "year")
        .agg(avg("grams").alias("grams"))
        .groupBy(*group_keys)
        .agg(
            count("*").cast("int").alias("n_years"),
            (avg("grams") / 1000).alias("mean_kg"),
        )
    )


@job
def length_weight_fit(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    max_residual: float = 3.0,
    trip_types: Sequence[int] = SURVEY_TRIP_TYPES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit length-weight relations by species and sex on research samples, removing outliers and refitting."""
    fits = fit_length_weight_relations(
        *load_specimens_and_samples(spark, source), max_residual, trip_types, by
    )
    return Workspace(spark, out).publish("length_weight", fits, [*SPECIES_SEX_KEY, *by])


@job
def mean_fish_weight(
    spark: SparkSession, source: str, since_year: int = 2007
) -> DataFrame:
    """Estimate the mean weight of commercially caught fish by species and gear from catch-weighted length samples."""
    return compute_commercial_mean_weights(
        *load_specimens_and_samples(spark, source), since_year
    )
