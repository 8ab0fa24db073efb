"""Length distributions in 1 cm bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, year

from shoalmark.functions.aggregates import weighted_mean
from shoalmark.functions.numbers import bin_number, share
from shoalmark.operators.bootstrap import bootstrap_sums
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.plans.biology.ages import SPECIES_SURVEY_KEY, get_sampled_tows
from shoalmark.plans.biology.specimens import (
    is_sexed,
    load_specimens_and_samples,
    join_samples,
)
from shoalmark.registry import job
from shoalmark.sources import load_all, materialize

SURVEY_SEX_KEY = [*SPECIES_SURVEY_KEY, "sex"]
SURVEY_TABLES = ("specimens", "bio_samples", "survey_sets", "survey_strata")

# Source column and bin width for each measure.
HISTOGRAM_BINS = {
    "length": ("length_mm", 10),
    "age": ("age", 1),
    "weight": ("weight_g", 100),
}


def length_bin() -> Column:
    """Return the specimen length rounded up to whole centimetres."""
    return bin_number(*HISTOGRAM_BINS["length"]).cast("int").alias("length_bin")


def add_survey_weights(
    specimens: DataFrame, samples: DataFrame, sets: DataFrame, strata: DataFrame
) -> DataFrame:
    """Return measured survey specimens with a ``weight``: stratum area times the sample's share of stratum density."""
    tows = get_sampled_tows(samples, sets, strata).filter("density > 0")
    measured = specimens.filter(is_sexed() & (col("length_mm") > 0))
    stratum_key = [*SURVEY_SEX_KEY, "stratum_id"]
    sample_key = ["sample_id", "sex"]
    sampling_units = materialize(
        measured.select(*sample_key).distinct().join(tows, "sample_id")
    )
    densities = sampling_units.groupBy(*stratum_key).agg(
        F.sum("density").alias("summed")
    )
    weight = col("area_km2") * col("density") / col("summed")
    weights = sampling_units.join(broadcast_if_small(densities), stratum_key).select(
        "sample_id", *stratum_key, weight.alias("weight")
    )
    return measured.join(broadcast_if_small(weights), sample_key).select(
        *stratum_key, "specimen_id", length_bin(), "weight"
    )


def compute_weighted_length_distribution(specimens: DataFrame) -> DataFrame:
    """Compute the length distribution and mean per species, survey and sex from ``add_survey_weights`` output."""
    mean_length = F.sum(col("proportion") * col("length_bin")).over(
        Window.partitionBy(*SURVEY_SEX_KEY)
    )
    return (
        specimens.groupBy(*SURVEY_SEX_KEY, "length_bin")
        .agg(count("*").alias("n"), F.sum("weight").alias("proportion"))
        .withColumn("proportion", share("proportion", SURVEY_SEX_KEY))
        .withColumn("mean_length_cm", mean_length)
    )


def bootstrap_mean_lengths(
    specimens: DataFrame, replicates: int = 10, seed: int = 42
) -> DataFrame:
    """Return each group's observed and bootstrap weighted mean lengths, resampling specimens within strata."""
    specimens = materialize(specimens).withColumn(
        "moment", col("weight") * col("length_bin")
    )
    observed = specimens.groupBy(*SURVEY_SEX_KEY).agg(
        count("*").alias("n"),
        weighted_mean("length_bin", "weight").alias("mean_length_cm"),
        F.min("length_bin").alias("shortest"),
        F.max("length_bin").alias("longest"),
    )
    replicate_sums = bootstrap_sums(
        specimens,
        SURVEY_SEX_KEY,
        ["stratum_id"],
        "specimen_id",
        ["moment", "weight"],
        replicates,
        seed,
    )
    # Clamp to the observed range, since rounding error can push the mean of identical lengths outside it.
    clamped_mean = least(greatest(col("moment") / col("weight"), "shortest"), "longest")
    return replicate_sums.join(observed, SURVEY_SEX_KEY).select(
        *SURVEY_SEX_KEY,
        "replicate",
        "n",
        "mean_length_cm",
        clamped_mean.alias("boot_length_cm"),
    )


def build_histograms(
    specimens: DataFrame,
    samples: DataFrame,
    measure: str = "length",
    min_fish: int = 50,
) -> DataFrame:
    """Compute frequencies, cumulative proportions and tail counts per species, year and trip type.

    Groups with fewer than ``min_fish`` specimens are dropped.
    """
    (column, bin_width), bin_column = HISTOGRAM_BINS[measure], f"{measure}_bin"
    keys = ["species_code", "year", "trip_type"]
    window = Window.partitionBy(*keys)
    valid_samples = samples.filter(
        col("sample_date").isNotNull() & col("trip_type").between(1, 4)
    )
    n = col("n")
    group_total = col("whole")
    running_total = col("so_far")
    binned = specimens.filter(col(column) > 0).withColumn(
        bin_column, bin_number(column, bin_width).cast("int")
    )
    sample_counts = binned.groupBy("sample_id", bin_column).count()
    return (
        join_samples(
            sample_counts, valid_samples, year("sample_date").alias("year"), "trip_type"
        )
        .groupBy(*keys, bin_column)
        .agg(F.sum("count").alias("n"))
        .withColumns(
            {
                "whole": F.sum(n).over(window),
                "so_far": F.sum(n).over(window.orderBy(bin_column)),
            }
        )
        .filter(group_total >= min_fish)
        .withColumns(
            {
                "frequency": n / group_total,
                "cumulative": running_total / group_total,
                "n_tail": group_total - running_total + n,
            }
        )
        .drop("whole", "so_far")
    )


@job
def stratified_length_composition(spark: SparkSession, source: str) -> DataFrame:
    """Estimate survey length distributions and mean lengths, weighted by sample density and stratum area."""
    return compute_weighted_length_distribution(
        add_survey_weights(*load_all(spark, source, *SURVEY_TABLES))
    )


@job
def stratified_length_bootstrap(
    spark: SparkSession, source: str, replicates: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate the uncertainty of stratified mean lengths by resampling specimens within strata."""
    return bootstrap_mean_lengths(
        add_survey_weights(*load_all(spark, source, *SURVEY_TABLES)), replicates, seed
    )


@job
def length_frequencies(
    spark: SparkSession, source: str, measure: str = "length", min_fish: int = 50
) -> DataFrame:
    """Build unweighted length histograms with cumulative proportions and tail counts by species, year and trip type.

    Set ``measure`` to ``"age"`` or ``"weight"`` to bin that measure instead.
    """
    return build_histograms(
        *load_specimens_and_samples(spark, source), measure, min_fish
    )
