"""Fit length-at-age growth curves by species and sex: von Bertalanffy and its generalisation, the Schnute curve."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, log, sqrt, when

from shoalmark.functions.numbers import finite_or_null, positive_or_null, ratio
from shoalmark.operators.curves import (
    Curve,
    aggregate_curve_points,
    fit_curves,
    build_parameter_grid,
)
from shoalmark.operators.quantiles import INTERVAL, compute_exact_quantiles
from shoalmark.operators.regression import corrected_aic
from shoalmark.operators.reshape import expand_by_levels
from shoalmark.plans.biology.specimens import (
    SPECIES_SEX_KEY,
    length_cm,
    load_specimens_and_samples,
    filter_reliably_aged,
    add_grouping_columns,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, materialize

Range = tuple[float, float]

MIN_FISH = 10
MIN_AGES = 5

# Reference ages at which the general curve has lengths y1 and y2.
YOUNG_AGE, OLD_AGE = 5, 80

# Starting values for the general curve's parameters a and b.
GENERAL_RATE_GRID = np.geomspace(0.001, 1, 14)
GENERAL_POWER_GRID = np.geomspace(0.1, 10, 12)

# Residuals are only meaningful when the fitted length range and the RMSE, respectively, exceed these thresholds.
FLAT_CURVE_CM = 2.0
PERFECT_FIT_CM = 1e-5


def _von_bertalanffy(age, linf, k, t0):
    """Return length at age for asymptotic length ``linf``, growth rate ``k`` and age at zero length ``t0``."""
    return -linf * np.expm1(-k * (age - t0))


def _growth_fraction(age, a):
    """Return the fraction of growth completed at rate ``a``, from 0 at ``YOUNG_AGE`` to 1 at ``OLD_AGE``."""
    return np.expm1(-a * (age - YOUNG_AGE)) / np.expm1(-a * (OLD_AGE - YOUNG_AGE))


def _general_curve(age, a, b, y1, y2):
    """Return length at age under the Schnute model, in which ``length ** b`` follows a von Bertalanffy curve."""
    return np.maximum(
        1e-8, y1**b + (y2**b - y1**b) * _growth_fraction(age, a)
    ) ** (1 / b)


def _least_squares_scale(
    unscaled_curves: np.ndarray, length: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Solve for each curve's weighted least-squares scale, which has a closed form as both models are linear in scale."""
    return (unscaled_curves @ (weight * length)) / np.maximum(
        np.square(unscaled_curves) @ weight, 1e-300
    )


def _von_bertalanffy_starts(age, length, weight):
    """Generate starting values from a grid of ``k`` and ``t0``, each with its least-squares ``linf``."""
    k, t0 = build_parameter_grid(np.geomspace(0.01, 2, 60), np.linspace(-20, 10, 61)).T
    linf = _least_squares_scale(
        _von_bertalanffy(age, 1.0, k[:, None], t0[:, None]), length, weight
    )
    return np.column_stack([linf, k, t0])


def _general_curve_starts(age, length, weight):
    """Generate starting values: a grid rescaled from a typical 50 cm, the steepest curves, and curves through the end points."""
    length_ratio_grid = np.concatenate(
        [np.linspace(0.025, 1, 40), np.geomspace(1.1, 50, 10)]
    )
    a, b, length_ratio = build_parameter_grid(
        GENERAL_RATE_GRID, GENERAL_POWER_GRID, length_ratio_grid
    ).T
    y2 = _least_squares_scale(
        _general_curve(age, a[:, None], b[:, None], 50 * length_ratio[:, None], 50.0)
        / 50,
        length,
        weight,
    )
    steepest_starts = build_parameter_grid(
        GENERAL_RATE_GRID, GENERAL_POWER_GRID, [1], np.geomspace(length.mean(), 500, 20)
    )
    endpoint_starts = (
        _steep_starts_through_first_point(age[::step][offset:], length[::step][offset:])
        for step in (1, -1)
        for offset in range(min(3, len(age) - 1))
    )
    return np.vstack(
        [
            np.column_stack([a, b, length_ratio * y2, y2]),
            steepest_starts,
            *endpoint_starts,
        ]
    )


def _steep_starts_through_first_point(age, length):
    """Generate starting values through the first point, as a low outlier near either end needs a curve too steep for a plain grid."""
    a, b, last_length = build_parameter_grid(
        GENERAL_RATE_GRID,
        GENERAL_POWER_GRID,
        np.linspace(length.min(), length.max(), 40),
    ).T
    first_fraction = _growth_fraction(age[0], a)
    last_fraction = _growth_fraction(age[-1], a)
    with np.errstate(all="ignore"):
        slope = (last_length**b - length[0] ** b) / (last_fraction - first_fraction)
        intercept = length[0] ** b - slope * first_fraction
        return np.column_stack(
            [a, b, intercept ** (1 / b), (intercept + slope) ** (1 / b)]
        )


VON_BERTALANFFY = Curve(
    {"linf": (1, 500), "k": (0.01, 2), "t0": (-20, 10)},
    _von_bertalanffy,
    _von_bertalanffy_starts,
)
GENERAL_CURVE = Curve(
    {"a": (0.001, 1), "b": (0.1, 10), "y1": (1, 500), "y2": (1, 500)},
    _general_curve,
    _general_curve_starts,
)


def select_growth_specimens(
    specimens: DataFrame,
    samples: DataFrame,
    ages: Range | None = None,
    lengths_cm: Range | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select reliably aged specimens with a measured length, applying optional age and length ranges to exclude outliers."""
    aged_specimens = filter_reliably_aged(
        specimens, add_grouping_columns(samples, by), *by
    )
    growth_specimens = aged_specimens.filter("length_mm > 0").select(
        *SPECIES_SEX_KEY, *by, "age", length_cm()
    )
    for name, bounds in {"age": ages, "length_cm": lengths_cm}.items():
        if bounds is not None:
            growth_specimens = growth_specimens.filter(col(name).between(*bounds))
    return growth_specimens


def fit_growth(specimens: DataFrame, curve: Curve, by: Sequence[str] = ()) -> DataFrame:
    """Fit a growth curve per species and sex by least squares, returning its parameters, ``rmse`` and ``aicc``.

    When comparing curves fitted to the same specimens, the one with the lower ``aicc`` is better supported.
    """
    keys = [*SPECIES_SEX_KEY, *by]
    fits = fit_curves(
        aggregate_curve_points(specimens, keys, "age", "length_cm"),
        keys,
        curve,
        MIN_FISH,
        MIN_AGES,
    )
    sse, n = col("sse"), col("n")
    fit_metrics = sqrt(sse / n).alias("rmse"), corrected_aic(
        sse, n, len(curve.bounds)
    ).alias("aicc")
    return fits.select(*keys, n, *curve.bounds, *fit_metrics)


def length_at_age() -> Column:
    """Return the von Bertalanffy length predicted from the ``age``, ``linf``, ``k`` and ``t0`` columns."""
    return -col("linf") * expm1(-col("k") * (col("age") - col("t0")))


def add_derived_growth_parameters(fits: DataFrame) -> DataFrame:
    """Add the asymptotic length, age at zero length and inflection point to general curve fits, or null where undefined."""
    a, b = col("a"), col("b")
    y1_pow_b = col("y1") ** b
    y2_pow_b = col("y2") ** b
    # The curve can be written as length ** b = asymptote - amplitude * exp(-a * (age - YOUNG_AGE)).
    amplitude = (y2_pow_b - y1_pow_b) / -expm1(-a * (OLD_AGE - YOUNG_AGE))
    asymptote = positive_or_null(y1_pow_b + amplitude)
    has_inflection = (b < 1) & (amplitude > 0)
    derived_params = {
        "asymptotic_cm": asymptote ** (1 / b),
        "zero_size_age": YOUNG_AGE + log(amplitude / asymptote) / a,
        "inflection_age": when(
            has_inflection, YOUNG_AGE + log(amplitude / (b * asymptote)) / a
        ),
        "inflection_cm": when(has_inflection, ((1 - b) * asymptote) ** (1 / b)),
        "inflection_rate": when(has_inflection, a / (1 - b)),
    }
    return fits.withColumns(
        {name: finite_or_null(value) for name, value in derived_params.items()}
    )


def compute_residual_quantiles_by_age(specimens: DataFrame) -> DataFrame:
    """Compute quantiles of the studentised von Bertalanffy residuals at each age.

    At a given age the residual increases linearly with length, so transforming the length quantiles
    avoids joining every specimen to its fitted curve. ``specimens`` is scanned three times.
    """
    fits = fit_growth(specimens, VON_BERTALANFFY).withColumnRenamed("n", "n_fish")
    group_window = Window.partitionBy(*SPECIES_SEX_KEY)
    n = col("n")
    n_fish = col("n_fish")
    centred_age = col("offset")
    length_quantiles = (
        compute_exact_quantiles(
            specimens, [*SPECIES_SEX_KEY, "age"], "length_cm", INTERVAL
        )
        .join(fits.filter(col("rmse") > PERFECT_FIT_CM), SPECIES_SEX_KEY)
        .withColumns(
            {
                "fitted": length_at_age(),
                "offset": col("age")
                - F.sum(n * col("age")).over(group_window) / n_fish,
            }
        )
        .withColumns(
            {
                "leverage": 1 / n_fish
                + centred_age**2 / F.sum(n * centred_age**2).over(group_window),
                "span": F.max("fitted").over(group_window)
                - F.min("fitted").over(group_window),
            }
        )
    )
    std_error = col("rmse") * sqrt(
        n_fish / (n_fish - len(VON_BERTALANFFY.bounds)) * (1 - col("leverage"))
    )
    residuals = (
        ratio(col(name) - col("fitted"), std_error).alias(name) for name in INTERVAL
    )
    return length_quantiles.filter(col("span") > FLAT_CURVE_CM).select(
        *SPECIES_SEX_KEY, "age", "n", *residuals
    )


@job
def growth_curve_fit(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    ages: Range | None = None,
    lengths_cm: Range | None = None,
    by: Sequence[str] = (),
    predict_to_age: int = 100,
) -> DataFrame:
    """Fit the three-parameter von Bertalanffy curve by species and sex, and write the predicted length at each age."""
    workspace = Workspace(spark, out)
    keys = [*SPECIES_SEX_KEY, *by]
    fits = fit_growth(
        select_growth_specimens(
            *load_specimens_and_samples(spark, source), ages, lengths_cm, by
        ),
        VON_BERTALANFFY,
        by,
    )
    settings = {"source": source, "ages": ages, "lengths_cm": lengths_cm, "by": by}
    fits = workspace.save(
        "growth_curves", fits.withColumnRenamed("rmse", "sigma"), settings
    )
    predictions = expand_by_levels(fits, age=range(1, predict_to_age + 1)).withColumn(
        "length_cm", length_at_age()
    )
    workspace.report(
        Report("growth_curves", fits, keys),
        Report(
            "length_at_age",
            predictions.select(*keys, "age", "length_cm"),
            [*keys, "age"],
        ),
    )
    return fits.drop("aicc")


@job
def general_growth_fit(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    ages: Range | None = None,
    lengths_cm: Range | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit the four-parameter general (Schnute) growth curve by species and sex, with reference ages 5 and 80."""
    fits = fit_growth(
        select_growth_specimens(
            *load_specimens_and_samples(spark, source), ages, lengths_cm, by
        ),
        GENERAL_CURVE,
        by,
    )
    published_fits = Workspace(spark, out).publish(
        "general_growth", add_derived_growth_parameters(fits), [*SPECIES_SEX_KEY, *by]
    )
    return published_fits.select(*fits.columns).drop("aicc")


@job
def growth_residuals(
    spark: SparkSession,
    source: str,
    ages: Range | None = None,
    lengths_cm: Range | None = None,
) -> DataFrame:
    """Check the fitted growth curves for bias by summarising their studentised residuals at each age."""
    return compute_residual_quantiles_by_age(
        materialize(
            select_growth_specimens(
                *load_specimens_and_samples(spark, source), ages, lengths_cm
            )
        )
    )
