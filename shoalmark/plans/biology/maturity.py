"""Maturity ogives, maturity curve fits and spawning seasonality."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exp,
    flatten,
    inline,
    lit,
    month,
    pandas_udf,
    row_number,
    sqrt,
    struct,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import OFFSHORE_MAJOR_AREAS
from shoalmark.functions.numbers import band_number, bin_number
from shoalmark.functions.rules import first_match, span
from shoalmark.operators.curves import Curve, fit_curves, build_parameter_grid
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.logistic import fit_logistic_regressions
from shoalmark.operators.reshape import union_all_columns
from shoalmark.operators.shapes import is_linearly_separable
from shoalmark.plans.biology.specimens import (
    SPECIES_SEX_KEY,
    UNBIASED_SAMPLE_TYPES,
    UNSORTED,
    is_sexed,
    load_specimens_and_samples,
    filter_reliably_aged,
    join_samples,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, materialize

MATURITY_STAGES = span(1, 7)
FIRST_MATURE_STAGE = 3
MIN_AGES = 5
SAMPLE_DESIGN_COLUMNS = ("trip_type", "sample_type", "category_code")

# Upper bounds of the bins used to shade stage proportions.
PROPORTION_BINS = (0, 0.05, 0.1, 0.25, 0.5)


def _double_normal(age, full_age, width):
    """Evaluate a half-Gaussian curve that rises to 1 at ``full_age`` and is constant afterwards."""
    return np.exp(-np.square(np.minimum(age - full_age, 0)) / width)


def _logistic(age, age50, years_to_95):
    """Evaluate a logistic curve parameterised by the age at 50% and the years from 50% to 95%."""
    return 1 / (1 + 19.0 ** ((age50 - age) / years_to_95))


def maturity_curves(scale_factor: int = 1) -> dict[str, Curve]:
    """Build both models with parameter bounds suited to ages. ``scale_factor`` scales the upper bounds for lengths."""
    max_x = 60 * scale_factor
    max_width = 1000 * scale_factor
    return {
        "double_normal": Curve(
            {"p1": (5, max_x), "p2": (0.1, max_width)},
            _double_normal,
            lambda *_: build_parameter_grid(
                np.linspace(5, max_x, 5 * max_x - 24), np.geomspace(0.1, max_width, 50)
            ),
        ),
        "logistic": Curve(
            {"p1": (0, max_x), "p2": (0.1, max_x)},
            _logistic,
            lambda *_: build_parameter_grid(
                np.linspace(0, max_x, 5 * max_x + 1), np.geomspace(0.1, max_x, 40)
            ),
        ),
    }


MATURITY_CURVES = maturity_curves()


def has_maturity_stage() -> Column:
    """Return whether a specimen has a known maturity stage."""
    return col("maturity").between(MATURITY_STAGES[0], MATURITY_STAGES[-1])


def is_mature() -> Column:
    """Return whether a specimen is mature, assuming its maturity stage is known."""
    return col("maturity") >= FIRST_MATURE_STAGE


def compute_age_ogive(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the proportion mature at each age in unsorted, unbiased samples, flagging the age closest to 50%."""
    return _compute_ogive(
        filter_reliably_aged(specimens, samples, *SAMPLE_DESIGN_COLUMNS), "age"
    )


def compute_length_ogive(
    specimens: DataFrame, samples: DataFrame, bin_cm: int = 2
) -> DataFrame:
    """Compute the proportion mature per length bin, labelled by its upper bound. Includes unaged specimens."""
    measured = join_samples(
        specimens.where(is_sexed() & (col("length_mm") > 0)),
        samples,
        *SAMPLE_DESIGN_COLUMNS,
    )
    length_bin = (bin_cm * bin_number("length_mm", 10 * bin_cm)).cast("int")
    return _compute_ogive(measured.withColumn("length_cm", length_bin), "length_cm")


def fit_maturity_curves(
    proportions: DataFrame,
    keys: Sequence[str],
    x_column: str,
    curves: Mapping[str, Curve] = MATURITY_CURVES,
) -> DataFrame:
    """Fit each curve to each group's ``proportion`` mature, weighting all values of ``x_column`` equally.

    The result has the keys, ``model``, ``n_points``, ``p1``, ``p2``, ``x50`` (the value at 50% maturity) and ``ssq``.
    """
    points = proportions.withColumns(
        {"x": col(x_column), "y": col("proportion"), "n": lit(1), "scatter": lit(0.0)}
    )
    fits = union_all_columns(
        fit_curves(points, keys, curve, MIN_AGES, MIN_AGES).withColumn(
            "model", lit(model)
        )
        for model, curve in curves.items()
    )
    p1, p2 = col("p1"), col("p2")
    x50 = when(col("model") == "logistic", p1).otherwise(p1 - sqrt(p2 * math.log(2)))
    return fits.select(
        *keys, "model", "n_points", p1, p2, x50.alias("x50"), col("sse").alias("ssq")
    )


def fit_ogives(ogive: DataFrame) -> DataFrame:
    """Fit each of the ``MATURITY_CURVES`` to the observed proportions at age of each species and sex."""
    return fit_maturity_curves(ogive, SPECIES_SEX_KEY, "age").withColumnsRenamed(
        {"n_points": "n_ages", "x50": "age50"}
    )


def predicted_maturity(x_column: str = "age") -> Column:
    """Return the predicted proportion mature from ``x_column`` and the ``model``, ``p1`` and ``p2`` columns."""
    offset = col("p1") - col(x_column)
    p2 = col("p2")
    rules = [
        (col("model") == "logistic", 1 / (1 + F.pow(19.0, offset / p2))),
        (offset > 0, exp(-(offset**2) / p2)),
    ]
    return first_match(rules, 1.0)


def add_predictions(
    proportions: DataFrame, fits: DataFrame, keys: Sequence[str], x_column: str
) -> DataFrame:
    """Return the observed proportions of the fitted groups with one prediction column per model."""
    return (
        proportions.join(fits.select(*keys, "model", "p1", "p2"), list(keys))
        .groupBy(*proportions.columns)
        .pivot("model", list(MATURITY_CURVES))
        .agg(F.max(predicted_maturity(x_column)))
    )


def fit_maturity_logistic(
    specimens: DataFrame, samples: DataFrame, min_each: int = 20
) -> DataFrame:
    """Fit a logistic regression of maturity on age and length, for groups with at least ``min_each`` of each class.

    No finite fit exists if mature and immature specimens are linearly separable by age and length.
    Separability depends only on each class's minimum and maximum length at each age, so it is
    checked exactly on those points before fitting.
    """
    measured = specimens.where(
        is_sexed() & has_maturity_stage() & (col("age") > 0) & (col("length_mm") > 0)
    )
    observations = join_samples(measured, samples).withColumns(
        {"mature": is_mature(), "length_cm": col("length_mm") / 10}
    )

    @pandas_udf("boolean")
    def has_overlap(mature: pd.Series, immature: pd.Series) -> pd.Series:
        return pd.Series(
            [
                not is_linearly_separable(a.reshape(-1, 2), b.reshape(-1, 2))
                for a, b in zip(mature, immature)
            ]
        )

    mature = col("mature")
    boundary_points = (
        flatten(collect_list(when(in_class, col("extremes"))))
        for in_class in (mature, ~mature)
    )
    groups = materialize(
        observations.groupBy(*SPECIES_SEX_KEY, mature, "age")
        .agg(
            count("*").alias("n"),
            array("age", F.min("length_mm"), "age", F.max("length_mm")).alias(
                "extremes"
            ),
        )
        .groupBy(*SPECIES_SEX_KEY)
        .agg(
            F.sum("n").alias("n"),
            total("n", mature).alias("n_mature"),
            has_overlap(*boundary_points).alias("mixed"),
        )
        .where((col("n_mature") >= min_each) & (col("n") - col("n_mature") >= min_each))
    )
    training_data = observations.join(
        broadcast_if_small(groups.where("mixed")), SPECIES_SEX_KEY, "left_semi"
    )
    fits = fit_logistic_regressions(
        training_data, SPECIES_SEX_KEY, "mature", ["age", "length_cm"]
    ).drop("n")
    effects = (
        col("slopes")[index].alias(name)
        for index, name in enumerate(["age_effect", "length_effect"])
    )
    fitted = groups.join(fits, SPECIES_SEX_KEY, "left")
    return fitted.select(
        *SPECIES_SEX_KEY, "n", "n_mature", "intercept", *effects, "deviance"
    )


def compute_stage_shares_by_month(
    specimens: DataFrame, samples: DataFrame, by_catch: bool = False
) -> DataFrame:
    """Compute maturity stage proportions per calendar month, pooled across years and optionally weighted by catch."""
    valid_samples = samples.dropna(subset="sample_date").where(
        _is_representative() & col("major").isin(*OFFSHORE_MAJOR_AREAS)
    )
    weight = (
        when(lit(by_catch) & (col("catch_kg") > 0), col("catch_kg"))
        .otherwise(1.0)
        .alias("weight")
    )
    sample_counts = (
        specimens.where(is_sexed() & has_maturity_stage())
        .groupBy("sample_id", "sex", "maturity")
        .count()
    )
    weighted_count = col("count") * col("weight")

    def summarise_stage(stage: int) -> Column:
        at_stage = col("maturity") == stage
        proportion = total(weighted_count, at_stage) / F.sum(weighted_count)
        return struct(
            lit(stage).alias("maturity"),
            total("count", at_stage).alias("n"),
            proportion.alias("share"),
        )

    return (
        join_samples(
            sample_counts, valid_samples, month("sample_date").alias("month"), weight
        )
        .groupBy(*SPECIES_SEX_KEY, "month")
        .agg(array(*map(summarise_stage, MATURITY_STAGES)).alias("stages"))
        .select(*SPECIES_SEX_KEY, "month", inline("stages"))
        .withColumn("share_class", band_number("share", PROPORTION_BINS) - 1)
    )


@job
def maturity_ogive(spark: SparkSession, source: str) -> DataFrame:
    """Compute the observed proportion mature at each age by species and sex, flagging the age closest to 50%."""
    return compute_age_ogive(*load_specimens_and_samples(spark, source))


@job
def maturity_at_length(spark: SparkSession, source: str, bin_cm: int = 2) -> DataFrame:
    """Compute the observed proportion mature in each length bin, flagging the bin closest to 50%."""
    return compute_length_ogive(*load_specimens_and_samples(spark, source), bin_cm)


@job
def maturity_curve_fits(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Fit half-normal and logistic curves to the observed maturity at age, and report the age at 50% maturity."""
    workspace = Workspace(spark, out)
    ogive = materialize(
        compute_age_ogive(*load_specimens_and_samples(spark, source)).drop(
            "nearest_half"
        )
    )
    fits = workspace.save("maturity_curves", fit_ogives(ogive), {"source": source})
    predictions = add_predictions(ogive, fits, SPECIES_SEX_KEY, "age")
    workspace.report(Report("maturity_at_age", predictions, [*SPECIES_SEX_KEY, "age"]))
    return fits


@job
def maturity_logit(spark: SparkSession, source: str, min_each: int = 20) -> DataFrame:
    """Model the probability of maturity from age and length, by species and sex."""
    return fit_maturity_logistic(*load_specimens_and_samples(spark, source), min_each)


@job
def maturity_by_month(
    spark: SparkSession, source: str, by_catch: bool = False
) -> DataFrame:
    """Summarise the spawning cycle as the proportion of each maturity stage by month and sex."""
    return compute_stage_shares_by_month(
        *load_specimens_and_samples(spark, source), by_catch
    )


def _compute_ogive(specimens: DataFrame, measure: str) -> DataFrame:
    # Use decimal division to distinguish fractions that would be equal at double precision.
    distance = F.abs(2 * col("n_mature") - col("n")).cast("decimal(38,24)") / col(
        "n"
    ).cast("decimal(14,0)")
    distance_window = Window.partitionBy(*SPECIES_SEX_KEY).orderBy(distance, measure)
    return (
        specimens.where(
            has_maturity_stage()
            & _is_representative()
            & (col("category_code") == UNSORTED)
        )
        .groupBy(*SPECIES_SEX_KEY, measure)
        .agg(count("*").alias("n"), count_if(is_mature()).alias("n_mature"))
        .withColumn("proportion", col("n_mature") / col("n"))
        .withColumn("nearest_half", row_number().over(distance_window) == 1)
    )


def _is_representative() -> Column:
    return col("trip_type").between(1, 5) & col("sample_type").isin(
        *UNBIASED_SAMPLE_TYPES
    )
