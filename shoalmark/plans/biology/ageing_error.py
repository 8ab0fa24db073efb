"""Measure disagreement between age readers and build ageing-error matrices for assessment models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    explode_outer,
    greatest,
    inline,
    last,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shoalmark.functions.aggregates import sample_stddev
from shoalmark.functions.numbers import (
    fill_null,
    zero_if_null,
    plus_group,
    positive_or_null,
    ratio,
    share,
)
from shoalmark.functions.rules import first_match, span
from shoalmark.functions.text import null_if_empty
from shoalmark.operators.reshape import expand_by_levels, pivot_wide, union_all_columns
from shoalmark.operators.smoothing import robust_loess
from shoalmark.plans.biology.specimens import load_specimens_and_samples, join_samples
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, materialize

# Reading types: unknown, final, primary, precision test and secondary.
READING_TYPES = span(0, 4)
FINAL_READING = 1
RANGED_READINGS = (2, 3)

SPECIES_AGE_KEY = ["species_code", "age"]
MAX_CV_AGE = 50
MAX_MATRIX_AGE = 45

# Sentinel: readers record this age or higher when they cannot set an upper bound.
OPEN_ENDED_AGE = 1000

# Young fish have too few readings to estimate their error, so their coefficient of variation (CV) has a floor.
YOUNG_AGES = 6
YOUNG_CV = 0.25

# Lower bound on the smoothed standard deviation (SD) at age, because assessment models divide by it.
MIN_SMOOTHED_SD = 0.00005

# Probability of a one-year error in each direction in the fixed band matrix.
BAND_OFF_DIAGONAL_PROB = 0.1
MAX_AGE_DIFFERENCE = 5


def greatest_age(reading_type: int) -> Column:
    """Return a specimen's maximum age for the given reading type, or 0 if it has none."""
    matching_readings = F.filter(
        "readings", lambda reading: reading["reading_type"] == reading_type
    )
    return greatest(array_max(matching_readings["age"]), lit(0)).alias(
        f"read{reading_type}"
    )


def build_reader_table(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Build one row per specimen that has readings, with its maximum age per reading type and the methods used."""
    methods = array_join(
        sort_array(array_distinct("readings.method")).cast("array<string>"), "|"
    )
    return join_samples(specimens.filter(size("readings") > 0), samples).select(
        "specimen_id",
        "species_code",
        *map(greatest_age, READING_TYPES),
        null_if_empty(methods).alias("methods"),
    )


def compute_reader_agreement(reader_table: DataFrame) -> DataFrame:
    """Compute agreement and bias between precision-test and primary readings for each species."""
    primary_age = col("read2")
    test_age = col("read3")
    age_diff = test_age - primary_age
    return (
        reader_table.filter((primary_age > 0) & (test_age > 0))
        .groupBy("species_code")
        .agg(
            count("*").alias("n_pairs"),
            avg((age_diff == 0).cast("int")).alias("share_equal"),
            avg((F.abs(age_diff) <= 1).cast("int")).alias("share_within_1"),
            avg(age_diff).alias("mean_difference"),
            avg(math.sqrt(2) * F.abs(age_diff) / (primary_age + test_age)).alias(
                "mean_cv"
            ),
        )
    )


def compute_reader_cv(reader_table: DataFrame, oldest: int = MAX_CV_AGE) -> DataFrame:
    """Compute the CV of the primary, precision-test and secondary readings at each final age."""
    readings = reader_table.withColumn(
        "observation", explode(array("read2", "read3", "read4"))
    )
    return compute_cv_at_age(readings, oldest).withColumnRenamed("mean", "mean_read")


def length_variation(
    specimens: DataFrame, samples: DataFrame, oldest: int = MAX_CV_AGE
) -> DataFrame:
    """Compute the CV of length at age, a proxy for reading error when there are no repeat readings."""
    lengths = specimens.select(
        "sample_id",
        greatest_age(FINAL_READING),
        (col("length_mm") / 10).alias("observation"),
    )
    return compute_cv_at_age(join_samples(lengths, samples), oldest).withColumnRenamed(
        "mean", "mean_length_cm"
    )


def compute_cv_at_age(observations: DataFrame, oldest: int) -> DataFrame:
    """Compute the CV of positive ``observation`` values at each final age, imputing missing CVs.

    Iteratively averaging neighbours, with missing values treated as 0, halves a value for each year
    of distance. This uses the closed form instead of iterating: a missing CV is the decayed CV of
    the nearer known age, or the sum of both sides in a tie.
    """
    value = positive_or_null("observation")
    age = col("age")
    age_stats = (
        observations.filter("read1 > 0")
        .withColumn("age", plus_group("read1", oldest))
        .groupBy(*SPECIES_AGE_KEY)
        .agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            sample_stddev(value).alias("sd"),
        )
    )
    raw_cv = greatest(ratio("sd", "mean", 0.0), when(age <= YOUNG_AGES, YOUNG_CV))
    dense_stats = _densify_ages(age_stats, oldest).withColumns(
        {"n": zero_if_null("n"), "cv": raw_cv}
    )

    has_cv = (col("n") >= 2) | (col("cv") > 0)
    known_point = when(has_cv, struct("age", "cv"))
    species_window = Window.partitionBy("species_code")
    neighbours = {
        "younger": last(known_point, ignorenulls=True).over(
            species_window.orderBy(age)
        ),
        "older": last(known_point, ignorenulls=True).over(
            species_window.orderBy(age.desc())
        ),
    }
    distances = {
        side: when(col(side)["cv"] > 0, F.abs(col(side)["age"] - age))
        for side in neighbours
    }
    min_distance = least(*distances.values())
    imputed_cv = sum(
        zero_if_null(
            when(distance == min_distance, col(side)["cv"] / F.pow(2.0, distance))
        )
        for side, distance in distances.items()
    )
    filled_stats = dense_stats.withColumns(neighbours).withColumn(
        "cv", when(has_cv, col("cv")).otherwise(imputed_cv)
    )
    return filled_stats.select(
        *SPECIES_AGE_KEY, "n", "mean", "cv", (age * col("cv")).alias("sd_age")
    )


def build_observed_error_matrix(
    specimens: DataFrame,
    samples: DataFrame,
    oldest: int = MAX_MATRIX_AGE,
    widening: tuple[int, int] | None = None,
) -> DataFrame:
    """Compute the distribution of possible ages per read age, counting one vote for each age in a reading's range.

    ``widening`` is the number of years to pad below the minimum and above the maximum possible age.
    Ages in the padded range that have no votes get a pseudocount of 1.
    """
    min_age = col("min_age")
    max_age = col("max_age")
    possible_age = col("possible_age")
    has_range = min_age.between(1, max_age) & (max_age < OPEN_ENDED_AGE)
    readings = specimens.select("sample_id", inline("readings")).filter(
        col("reading_type").isin(*RANGED_READINGS)
        & col("age").between(1, oldest)
        & has_range
    )
    votes = (
        join_samples(readings, samples)
        .groupBy(*SPECIES_AGE_KEY, min_age, max_age)
        .count()
        .withColumn("possible_age", explode(sequence(min_age, max_age)))
        .groupBy(*SPECIES_AGE_KEY, possible_age)
        .agg(F.sum("count").alias("votes"))
    )
    votes = _densify_ages(votes, oldest).withColumn(
        "possible_age", coalesce(possible_age, "age")
    )
    if widening is not None:
        votes = _pad_vote_ranges(votes, *widening)
    return (
        votes.groupBy(
            *SPECIES_AGE_KEY, plus_group(possible_age, oldest).alias("possible_age")
        )
        .agg(F.sum(fill_null("votes", 1)).alias("votes"))
        .withColumn("proportion", share("votes", SPECIES_AGE_KEY))
    )


def age_differences(error_matrix: DataFrame) -> DataFrame:
    """Pivot the observed error matrix by difference from the read age, clamped to +/- ``MAX_AGE_DIFFERENCE``."""
    limit = lit(MAX_AGE_DIFFERENCE)
    difference = least(greatest(col("possible_age") - col("age"), -limit), limit).alias(
        "difference"
    )
    cells = error_matrix.groupBy(*SPECIES_AGE_KEY, difference).agg(
        F.sum("proportion").alias("proportion")
    )
    return pivot_wide(
        cells,
        SPECIES_AGE_KEY,
        "difference",
        "proportion",
        span(-MAX_AGE_DIFFERENCE, MAX_AGE_DIFFERENCE),
    )


def build_modelled_error_matrices(
    cv_at_age: DataFrame, oldest: int = MAX_MATRIX_AGE, reach: int = 1
) -> DataFrame:
    """Build a normal error matrix from the SD at each age, truncated at ``reach`` years, and a fixed band matrix."""
    age = col("age")
    offset = col("offset")
    possible_age = col("possible_age")
    weight = coalesce(
        exp(-(offset**2) / positive_or_null(2 * col("sd_age") ** 2)),
        (offset == 0).cast("double"),
    )
    n_neighbours = (age > 1).cast("int") + (age < oldest).cast("int")
    band_prob = first_match(
        [
            (possible_age == age, 1 - BAND_OFF_DIAGONAL_PROB * n_neighbours),
            (F.abs(possible_age - age) == 1, BAND_OFF_DIAGONAL_PROB),
        ],
        0.0,
    )
    return (
        expand_by_levels(cv_at_age.filter(age <= oldest), offset=span(-reach, reach))
        .filter(age + offset >= 1)
        .groupBy(
            *SPECIES_AGE_KEY, plus_group(age + offset, oldest).alias("possible_age")
        )
        .agg(F.sum(weight).alias("normal_share"))
        .withColumns(
            {
                "normal_share": share("normal_share", SPECIES_AGE_KEY),
                "band_share": band_prob,
            }
        )
    )


def smooth_age_sd(
    cv_at_age: DataFrame, nearest_share: float = 0.5, fits: int = 4
) -> DataFrame:
    """Add ``sd_smooth``, a robust LOESS fit of ``sd_age`` on age, to the output of ``compute_cv_at_age``."""
    smoothed = robust_loess(
        cv_at_age, ["species_code"], "age", "sd_age", nearest_share, fits, "sd_smooth"
    )
    return smoothed.withColumn("sd_smooth", greatest("sd_smooth", lit(MIN_SMOOTHED_SD)))


def build_matrix_report(
    name: str, cells: DataFrame, value_col: str, oldest: int
) -> Report:
    """Build a report of each species' full square matrix, with read ages as rows and possible ages as columns."""
    return Report(
        name,
        pivot_wide(cells, SPECIES_AGE_KEY, "possible_age", value_col, span(1, oldest)),
        ["age"],
        ["species_code"],
    )


@job
def age_reader_table(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each specimen's age readings into one column per reading type."""
    return build_reader_table(*load_specimens_and_samples(spark, source))


@job
def age_reading_precision(spark: SparkSession, source: str) -> DataFrame:
    """Measure, for each species, how well a second reader reproduces the primary age."""
    return compute_reader_agreement(
        build_reader_table(*load_specimens_and_samples(spark, source))
    )


@job
def age_cv_smoothing(
    spark: SparkSession, source: str, oldest: int = MAX_CV_AGE
) -> DataFrame:
    """Estimate the CV of readings at each age, imputing missing values from neighbouring ages."""
    return compute_reader_cv(
        build_reader_table(*load_specimens_and_samples(spark, source)), oldest
    )


@job
def age_error_loess(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    oldest: int = MAX_CV_AGE,
    nearest_share: float = 0.5,
    fits: int = 4,
    from_lengths: bool = False,
) -> DataFrame:
    """Smooth the SD of age readings across ages, and write it as an ageing-error vector for assessment models.

    ``nearest_share`` is the LOESS span: the fraction of ages used in each local fit. ``from_lengths``
    derives the SD from length at age instead of from the readings.
    """
    workspace = Workspace(spark, out)
    tables = load_specimens_and_samples(spark, source)
    cv_at_age = (
        length_variation(*tables, oldest)
        if from_lengths
        else compute_reader_cv(build_reader_table(*tables), oldest)
    )
    settings = {
        "oldest": oldest,
        "nearest_share": nearest_share,
        "fits": fits,
        "from_lengths": from_lengths,
    }
    smoothed = smooth_age_sd(cv_at_age, nearest_share, fits)
    smoothed = workspace.save(
        "smooth_age_error", smoothed, {"source": source, **settings}
    )
    vectors = pivot_wide(
        smoothed, ["species_code"], "age", "sd_smooth", span(1, oldest)
    )
    workspace.report(Report("age_error_vectors", vectors, ["species_code"]))
    return smoothed


@job
def age_error_observed(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    oldest: int = MAX_MATRIX_AGE,
) -> DataFrame:
    """Build an ageing-error matrix from the ranges of plausible ages that the readers recorded."""
    workspace = Workspace(spark, out)
    error_matrix = build_observed_error_matrix(
        *load_specimens_and_samples(spark, source), oldest
    )
    error_matrix = workspace.save(
        "observed_age_error", error_matrix, {"source": source, "oldest": oldest}
    )
    workspace.report(
        build_matrix_report("observed_age_error", error_matrix, "proportion", oldest),
        Report("age_differences", age_differences(error_matrix), SPECIES_AGE_KEY),
    )
    return error_matrix


@job
def age_error_normal(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    oldest: int = MAX_MATRIX_AGE,
    reach: int = 1,
) -> DataFrame:
    """Build two modelled ageing-error matrices: a normal matrix from the estimated SD at age, and a fixed band matrix."""
    workspace = Workspace(spark, out)
    cv_at_age = compute_reader_cv(
        build_reader_table(*load_specimens_and_samples(spark, source)),
        max(oldest, MAX_CV_AGE),
    )
    settings = {"source": source, "oldest": oldest, "reach": reach}
    error_matrices = workspace.save(
        "modelled_age_error",
        build_modelled_error_matrices(cv_at_age, oldest, reach),
        settings,
    )
    workspace.report(
        build_matrix_report("normal_age_error", error_matrices, "normal_share", oldest),
        build_matrix_report("band_age_error", error_matrices, "band_share", oldest),
    )
    return error_matrices


@job
def age_error_sensitivity(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    oldest: int = MAX_MATRIX_AGE,
    widening: tuple[int, int] = (2, 10),
) -> DataFrame:
    """Build ageing-error matrices that need no repeat readings: one from the length CV and one from widened age ranges.

    ``widening`` is the number of years to pad below and above the readers' ranges.
    """
    workspace, (specimens, samples) = Workspace(spark, out), load_specimens_and_samples(
        spark, source
    )
    length_cv = materialize(
        length_variation(specimens, samples, max(oldest, MAX_CV_AGE))
    )
    normal_matrix = build_modelled_error_matrices(length_cv, oldest).withColumnRenamed(
        "normal_share", "proportion"
    )
    models = {
        "length_cv": normal_matrix.join(length_cv, SPECIES_AGE_KEY),
        "widened": build_observed_error_matrix(specimens, samples, oldest, widening),
    }
    error_matrices = union_all_columns(
        cells.withColumn("model", lit(model)) for model, cells in models.items()
    ).select("species_code", "model", "age", "possible_age", "proportion", "sd_age")
    error_matrices = workspace.save(
        "alternative_age_error",
        error_matrices,
        {"source": source, "oldest": oldest, "widening": widening},
    )
    matrix_reports = (
        build_matrix_report(
            f"{model}_age_error",
            error_matrices.filter(col("model") == model),
            "proportion",
            oldest,
        )
        for model in models
    )
    workspace.report(
        Report("length_variation", length_cv, SPECIES_AGE_KEY), *matrix_reports
    )
    return error_matrices


def _pad_vote_ranges(votes: DataFrame, years_below: int, years_above: int) -> DataFrame:
    """Pad each read age's range of possible ages, adding a row with null votes for every missing age in that range."""
    possible_age = col("possible_age")
    ranges = votes.groupBy(*SPECIES_AGE_KEY).agg(
        sequence(
            greatest(F.min(possible_age) - years_below, lit(1)),
            F.max(possible_age) + years_above,
        ).alias("ages"),
        map_from_entries(collect_list(struct(possible_age, "votes"))).alias("tally"),
    )
    return ranges.withColumn("possible_age", explode("ages")).withColumn(
        "votes", col("tally")[possible_age]
    )


def _densify_ages(age_summary: DataFrame, oldest: int) -> DataFrame:
    """Add null-valued rows for missing ages. The input must be a summary with a bounded number of rows per species."""
    value_cols = [name for name in age_summary.columns if name not in SPECIES_AGE_KEY]
    cells_by_species = age_summary.groupBy("species_code").agg(
        collect_list(struct("age", *value_cols)).alias("cells")
    )
    matching_cells = F.filter("cells", lambda cell: cell["age"] == col("age"))
    return (
        expand_by_levels(cells_by_species, age=span(1, oldest))
        .withColumn("cell", explode_outer(matching_cells))
        .select(*SPECIES_AGE_KEY, *(f"cell.{name}" for name in value_cols))
    )
