"""Estimate swept-area biomass (mean tow density times stratum area), with its uncertainty and trend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log2,
    max_by,
    pandas_udf,
    percentile,
    sqrt,
    stddev_samp,
    when,
)

from shoalmark.functions.aggregates import count_positive, sample_stddev
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import fill_null, zero_if_null, ratio
from shoalmark.functions.rules import first_match
from shoalmark.operators.bootstrap import bootstrap_sums
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.regression import log_trend, slope
from shoalmark.operators.reshape import union_all_columns
from shoalmark.plans.survey.tows import get_or_create_tows
from shoalmark.registry import job
from shoalmark.sources import MissingTableError, Report, Workspace, load, materialize

SURVEY_YEAR_KEY = ["series_code", "survey_year"]
LIMITS_TABLE = "biomass_limits"


def with_stratum_area(tows: DataFrame, strata: DataFrame) -> DataFrame:
    """Add the stratum's ``area_km2`` to each tow, and a ``drop_reason`` if it has no stratum or area.

    A missing area is imputed with the mean area of the same stratum in other surveys.
    """
    mean_area = avg("area_km2").over(Window.partitionBy("grouping_code"))
    areas = strata.select(
        "stratum_id", "grouping_code", coalesce("area_km2", mean_area).alias("area_km2")
    )
    drop_rules = [
        (col("grouping_code").isNull(), "no stratum"),
        (col("area_km2").isNull(), "no area"),
    ]
    return tows.join(broadcast_if_small(areas), "stratum_id", "left").withColumn(
        "drop_reason", first_match(drop_rules)
    )


def summarise_strata(
    tows: DataFrame,
    keys: Sequence[str] = SURVEY_YEAR_KEY,
    stratum_col: str = "stratum_id",
) -> DataFrame:
    """Compute tow counts and the mean and standard deviation of per-tow biomass for each stratum with an area."""
    return (
        tows.where(col("area_km2").isNotNull())
        .groupBy(*keys, stratum_col)
        .agg(
            count("*").alias("n_tows"),
            count_positive("density").alias("n_positive"),
            avg(_implied_tonnes()).alias("biomass_t"),
            sample_stddev(_implied_tonnes()).alias("sd_t"),
        )
    )


def biomass_index(
    strata: DataFrame, keys: Sequence[str] = SURVEY_YEAR_KEY
) -> DataFrame:
    """Aggregate ``summarise_strata`` output into a stratified estimate, standard error and coefficient of variation."""
    return (
        strata.groupBy(*keys)
        .agg(
            F.sum("n_tows").alias("n_tows"),
            F.sum("n_positive").alias("n_positive"),
            count("*").cast("int").alias("n_strata"),
            F.sum("biomass_t").alias("biomass_t"),
            sqrt(F.sum(col("sd_t") ** 2 / col("n_tows"))).alias("se_t"),
        )
        .withColumn("cv", ratio("se_t", "biomass_t", 0.0))
    )


def bootstrap_biomass(
    tows: DataFrame,
    replicates: int = 1000,
    seed: int = 42,
    confidence: float = 0.95,
    corrected: bool = True,
) -> DataFrame:
    """Compute the bootstrap mean, standard deviation and confidence limits of each positive biomass estimate.

    The resampled value is each tow's influence: its deviation from the stratum mean, divided by the
    stratum's tow count. Strata with zero variance have no influence and are not resampled. The limits are
    bias-corrected and accelerated (BCa; Efron 1987) if ``corrected`` is true, and plain percentiles otherwise.
    """
    strata = materialize(summarise_strata(tows))
    influence = (_implied_tonnes() - col("biomass_t")) / col("n_tows")
    tow_influences = materialize(
        tows.join(
            broadcast_if_small(strata.where("sd_t > 0")),
            [*SURVEY_YEAR_KEY, "stratum_id"],
        ).select(*SURVEY_YEAR_KEY, "stratum_id", "set_id", influence.alias("shift"))
    )
    deviation = col("shift")
    accelerations = tow_influences.groupBy(*SURVEY_YEAR_KEY).agg(
        ratio(F.sum(deviation**3), 6 * F.sum(deviation**2) ** 1.5, 0.0).alias("skew")
    )

    @pandas_udf("array<double>")
    def compute_limits(deviations: pd.Series, acceleration: pd.Series) -> pd.Series:
        if corrected:
            return pd.Series(
                [
                    compute_bca_limits(*args, confidence)
                    for args in zip(deviations, acceleration)
                ]
            )
        return pd.Series(
            [
                np.quantile(values, [(1 - confidence) / 2, (1 + confidence) / 2])
                for values in deviations
            ]
        )

    bootstrap_stats = (
        bootstrap_sums(
            tow_influences,
            SURVEY_YEAR_KEY,
            ["stratum_id"],
            "set_id",
            ["shift"],
            replicates,
            seed,
        )
        .groupBy(*SURVEY_YEAR_KEY)
        .agg(
            avg(deviation).alias("bias"),
            stddev_samp(deviation).alias("sd"),
            collect_list(deviation).alias("shifts"),
        )
        .join(accelerations, SURVEY_YEAR_KEY)
        .select(
            *SURVEY_YEAR_KEY,
            "bias",
            "sd",
            compute_limits("shifts", "skew").alias("limits"),
        )
    )
    biomass = col("biomass_t")
    return (
        biomass_index(strata)
        .where(biomass > 0)
        .join(bootstrap_stats, SURVEY_YEAR_KEY, "left")
        .select(
            *SURVEY_YEAR_KEY,
            biomass,
            (biomass + zero_if_null("bias")).alias("boot_mean"),
            zero_if_null("sd").alias("boot_sd"),
            (biomass + zero_if_null(col("limits")[0])).alias("lower_t"),
            (biomass + zero_if_null(col("limits")[1])).alias("upper_t"),
        )
    )


def bootstrap_by_year(
    tows: DataFrame, replicates: int = 1000, seed: int = 42, confidence: float = 0.95
) -> DataFrame:
    """Like ``bootstrap_biomass``, but resample each year's tows across strata and use percentile limits.

    Each replicate is still a stratified estimate, to which a stratum with no sampled tows contributes zero.
    """
    strata = materialize(
        summarise_strata(tows).withColumn(
            "slot",
            F.rank().over(Window.partitionBy(*SURVEY_YEAR_KEY).orderBy("stratum_id")),
        )
    )
    # A survey has few strata, so one-hot encode them, with a tow count and a tonnes column per stratum.
    ranks = range(1, strata.agg(fill_null(F.max("slot"), 1)).first()[0] + 1)
    indicators = {
        f"tows_{rank}": (col("slot") == rank).cast("double") for rank in ranks
    }
    value_cols = {
        **indicators,
        **{
            f"tonnes_{rank}": _implied_tonnes() * indicators[f"tows_{rank}"]
            for rank in ranks
        },
    }
    encoded_tows = tows.join(
        broadcast_if_small(strata), [*SURVEY_YEAR_KEY, "stratum_id"]
    ).withColumns(value_cols)
    replicate_sums = bootstrap_sums(
        encoded_tows, SURVEY_YEAR_KEY, [], "set_id", list(value_cols), replicates, seed
    )
    estimate = sum(ratio(f"tonnes_{rank}", f"tows_{rank}", 0.0) for rank in ranks)
    bootstrap_stats = replicate_sums.groupBy(*SURVEY_YEAR_KEY).agg(
        avg(estimate).alias("boot_mean"),
        sample_stddev(estimate).alias("boot_sd"),
        percentile(estimate, (1 - confidence) / 2).alias("lower_t"),
        percentile(estimate, (1 + confidence) / 2).alias("upper_t"),
    )
    return (
        biomass_index(strata)
        .where("biomass_t > 0")
        .select(*SURVEY_YEAR_KEY, "biomass_t")
        .join(bootstrap_stats, SURVEY_YEAR_KEY)
    )


def select_first_and_last_runs(runs: Sequence[DataFrame]) -> DataFrame:
    """Return the rows of the ``first`` and ``last`` run per series and year. ``runs`` must be ordered oldest first."""
    numbered_runs = union_all_columns(
        run.withColumn("run_no", lit(run_no))
        for run_no, run in enumerate(runs, start=1)
    )
    survey_window = Window.partitionBy(*SURVEY_YEAR_KEY)
    agg_funcs = {"first": F.min, "last": F.max}
    labels = (
        when(col("run_no") == agg_func("run_no").over(survey_window), label)
        for label, agg_func in agg_funcs.items()
    )
    return numbered_runs.withColumn("run", array_compact(array(*labels))).withColumn(
        "run", explode("run")
    )


def compute_bca_limits(
    deviations: np.ndarray, acceleration: float, confidence: float
) -> np.ndarray:
    """Compute one estimate's BCa limits. Both replicates and limits are expressed as deviations from the estimate."""
    normal = NormalDist()
    min_prob = 0.5 / len(deviations)
    # A replicate that only permutes the tows equals the estimate, so allow for floating-point error.
    fraction_below = np.mean(deviations < -1e-9 * deviations.std())
    bias = normal.inv_cdf(float(np.clip(fraction_below, min_prob, 1 - min_prob)))
    z_scores = (bias + normal.inv_cdf((1 + sign * confidence) / 2) for sign in (-1, 1))
    return np.sort(
        np.quantile(
            deviations,
            [normal.cdf(bias + z / (1 - acceleration * z)) for z in z_scores],
        )
    )


def fit_index_trend(index: DataFrame) -> DataFrame:
    """Fit a log-linear trend to each series that has at least two years of positive biomass."""
    series = (
        index.where("biomass_t > 0")
        .groupBy("series_code")
        .agg(
            count("*").cast("int").alias("n_years"),
            F.min("survey_year").alias("first_year"),
            F.max("survey_year").alias("last_year"),
            max_by("biomass_t", "survey_year").alias("latest_t"),
            slope(log2("biomass_t"), "survey_year").alias("slope"),
        )
    )
    return series.where("n_years >= 2").withColumns(
        log_trend(col("slope"), col("last_year") - col("first_year"))
    )


@job
def survey_biomass_index(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    series: Sequence[int] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Compute a stratified swept-area biomass estimate from the tow densities of each series and year."""
    workspace = Workspace(spark, out, refresh)
    tows = _load_tows_with_area(workspace, source, species, series)
    settings = {"source": source, "species": species, "series": series}
    index = workspace.save(
        "biomass_index", biomass_index(summarise_strata(tows)), settings
    )
    drop_counts = (
        tows.dropna(subset="drop_reason")
        .groupBy(*SURVEY_YEAR_KEY, "drop_reason")
        .agg(count("*").alias("n_tows"))
    )
    totals = index.groupBy("series_code").agg(
        *(F.sum(name).alias(name) for name in ("n_tows", "n_positive"))
    )
    workspace.report(
        Report("biomass_index", index, SURVEY_YEAR_KEY),
        Report("dropped_tows", drop_counts, [*SURVEY_YEAR_KEY, "drop_reason"]),
        Report("series_without_catch", totals.where("n_positive = 0"), ["series_code"]),
    )
    return index


@job
def survey_biomass_bootstrap(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    series: Sequence[int] | None = None,
    replicates: int = 1000,
    seed: int = 42,
    confidence: float = 0.95,
    corrected: bool = True,
    refresh: bool = False,
    stratified: bool = True,
) -> DataFrame:
    """Compute confidence limits for each biomass estimate by resampling tows within their strata.

    If ``stratified`` is false, tows are resampled across the whole year, and percentile limits are used
    regardless of ``corrected``.
    """
    workspace = Workspace(spark, out, refresh)
    tows = _load_tows_with_area(workspace, source, species, series)
    params = {"replicates": replicates, "seed": seed, "confidence": confidence}
    limits = (
        bootstrap_biomass(tows, **params, corrected=corrected)
        if stratified
        else bootstrap_by_year(tows, **params)
    )
    params |= {"corrected": corrected and stratified, "stratified": stratified}
    limits = workspace.save(
        LIMITS_TABLE, limits, {"source": source, "species": species, **params}
    )
    workspace.report(
        Report(
            "biomass_limits",
            limits.withColumn("boot_cv", ratio("boot_sd", "boot_mean")),
            SURVEY_YEAR_KEY,
        )
    )
    return limits


@job
def survey_bootstrap_runs(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    new_runs: Sequence[Mapping[str, object]] = ({}, {"stratified": False}),
) -> DataFrame:
    """Compare the first and last saved bootstrap runs of each survey to show how its confidence limits changed.

    ``new_runs`` lists settings for ``survey_biomass_bootstrap`` to run and save first: by default, one
    stratified and one unstratified run. If it is empty, only the runs already saved under ``out`` are compared.
    """
    workspace = Workspace(spark, out)
    for settings in new_runs:
        survey_biomass_bootstrap(
            spark, source, workspace.root.path, species, **settings
        )
    runs = [
        table.withColumn("stratified", lit(settings.get("stratified", True)))
        for table, settings in workspace.history(LIMITS_TABLE)
        if settings["species"] == species
    ]
    if not runs:
        raise MissingTableError(
            f"No bootstrap of species {species} is saved in {workspace.root.path}"
        )
    return select_first_and_last_runs(runs)


@job
def survey_index_trend(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    series: Sequence[int] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Compute the annual and cumulative rates of change of each biomass series."""
    tows = _load_tows_with_area(Workspace(spark, out, refresh), source, species, series)
    return fit_index_trend(biomass_index(summarise_strata(tows)))


def _implied_tonnes() -> Column:
    return col("density") * col("area_km2") / 1000


def _load_tows_with_area(
    workspace: Workspace, source: str, species: str, series: Sequence[int] | None
) -> DataFrame:
    strata = load(workspace.spark, source, "survey_strata")
    return with_stratum_area(
        get_or_create_tows(workspace, source, species, series), strata
    )
