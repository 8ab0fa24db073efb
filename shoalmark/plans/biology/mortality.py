"""Estimate total mortality from catch curves, which model the decline in a year's sampled counts with age.

The modelled proportion at age is the normalised product of three factors. *Survival* decays at rate ``z``.
*Selectivity* rises from ``beta`` at the youngest age to 1 at the fully selected age, faster for larger
``alpha``. *Recruitment* is 1 plus a Gaussian of height ``rho`` and width ``tau`` centred on each strong
year class. Observed age bin proportions follow a Dirichlet distribution around the modelled proportions,
with effective sample size ``n_effective``.

Spark aggregates specimens into counts, age bins and peaks, so each fit reads one small row regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_repeat,
    col,
    collect_list,
    desc,
    get,
    least,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoalmark.functions.numbers import bin_number, zero_if_null
from shoalmark.operators.curves import build_parameter_grid
from shoalmark.operators.dirichlet import fit_dirichlet
from shoalmark.plans.biology.specimens import (
    load_specimens_and_samples,
    filter_reliably_aged,
    add_grouping_columns,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace

SPECIES_YEAR_KEY = ("species_code", "year")
MAX_AGE = 300
NUM_PEAKS = 5
PEAK_SPACING = 10

# beta and tau must be positive: beta = 0 gives the youngest age zero proportion, and tau = 0 a zero-width Gaussian.
PARAMETER_BOUNDS = {
    "z": (0, 1),
    "alpha": (2, 25),
    "beta": (1e-9, 1),
    "tau": (0.05, 5),
    "n_effective": (10, 1000),
}
RHO_BOUNDS = (0, 20)
RHO_COLUMNS = [f"rho{number}" for number in range(1, NUM_PEAKS + 1)]
ESTIMATE_COLUMNS = ["z", "alpha", "beta", "tau", *RHO_COLUMNS, "n_effective", "loss"]


@dataclass(frozen=True)
class CatchCurveConfig:
    """Settings for catch curve fitting.

    Attributes:
        youngest: The minimum age included in the curve.
        selected_age: The age from which fish are fully selected by the gear.
        least_share: The minimum proportion of specimens in each age bin.
        min_fish: The minimum number of specimens required to fit a curve.
    """

    youngest: int = 10
    selected_age: int = 25
    least_share: float = 0.01
    min_fish: int = 50

    def __post_init__(self) -> None:
        if not (
            1 <= self.youngest < self.selected_age <= MAX_AGE
            and 0 <= self.least_share <= 1
        ):
            raise ValueError(
                "The youngest age must lie below the fully selected one, and a share between 0 and 1"
            )


def build_age_profiles(
    specimens: DataFrame,
    keys: Sequence[str] = SPECIES_YEAR_KEY,
    design: CatchCurveConfig = CatchCurveConfig(),
) -> DataFrame:
    """Aggregate each group into its total ``n``, ``counts`` by age, age bins (``classes``) and year class ``peaks``.

    The modal age of each ten-year range is a candidate, and the most frequent candidates become the peaks.
    Ties are broken by the younger age.
    """
    decade_window = Window.partitionBy(*keys, bin_number("age", PEAK_SPACING)).orderBy(
        desc("count"), "age"
    )
    peak_candidates = sort_array(
        collect_list(when(col("rank") == 1, struct(-col("count"), "age")))
    )
    return (
        specimens.where(col("age") >= design.youngest)
        .groupBy(*keys, "age")
        .count()
        .withColumn("rank", row_number().over(decade_window))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n"),
            sort_array(collect_list(struct("age", "count"))).alias("counts"),
            sort_array(F.slice(peak_candidates, 1, NUM_PEAKS)["age"]).alias("peaks"),
        )
        .where(col("n") >= design.min_fish)
        .withColumn("classes", _bin_ages(design))
    )


def fit_catch_curves(
    profiles: DataFrame, design: CatchCurveConfig = CatchCurveConfig()
) -> DataFrame:
    """Add maximum likelihood estimates, ``loss`` and ``fitted`` proportions at age to ``build_age_profiles`` output."""

    @pandas_udf(
        ", ".join(
            [*(f"{name} double" for name in ESTIMATE_COLUMNS), "fitted array<double>"]
        )
    )
    def fit_batch(
        first_ages: pd.Series, counts: pd.Series, peaks: pd.Series
    ) -> pd.DataFrame:
        fits = [
            _fit_catch_curve(*profile, design)
            for profile in zip(first_ages, counts, peaks)
        ]
        return pd.DataFrame(fits, columns=[*ESTIMATE_COLUMNS, "fitted"])

    # There are few rows but each is expensive to fit, so repartition to stop AQE coalescing them into one task.
    repartitioned = profiles.repartition(
        profiles.sparkSession.sparkContext.defaultParallelism
    )
    fitted = repartitioned.withColumn(
        "fit", fit_batch("classes.first_age", "classes.count", "peaks")
    )
    return fitted.select(*profiles.columns, "fit.*")


def explode_shares_by_age(
    fits: DataFrame, keys: Sequence[str], min_age: int
) -> DataFrame:
    """Return one row per modelled age with its ``observed`` and ``fitted`` proportions and the first age of its bin."""
    age = col("age")
    counts_at_age = F.filter(
        "counts", lambda entry: least(entry["age"], lit(MAX_AGE)) == age
    )
    return (
        fits.select(
            *keys,
            "n",
            "counts",
            "classes",
            posexplode("fitted").alias("place", "fitted"),
        )
        .withColumn("age", col("place") + min_age)
        .select(
            *keys,
            array_max(
                F.filter("classes.first_age", lambda first_age: first_age <= age)
            ).alias("first_age"),
            age,
            (
                aggregate(counts_at_age["count"], lit(0.0), lambda acc, x: acc + x)
                / col("n")
            ).alias("observed"),
            "fitted",
        )
    )


@job
def catch_curve_mortality(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    by: Sequence[str] = (),
    **design: float,
) -> DataFrame:
    """Estimate total mortality by species and year from catch curves, and write the fitted proportions.

    The model accounts for gear selectivity and strong year classes. Accepts any ``CatchCurveConfig``
    field as a keyword argument.
    """
    workspace = Workspace(spark, out)
    design = CatchCurveConfig(**design)
    keys = [*SPECIES_YEAR_KEY, *by]
    specimens, samples = load_specimens_and_samples(spark, source)
    profiles = build_age_profiles(
        filter_reliably_aged(specimens, add_grouping_columns(samples, by), *by),
        keys,
        design,
    )
    settings = {"source": source, "by": by, **asdict(design)}
    fits = workspace.save("catch_curves", fit_catch_curves(profiles, design), settings)
    by_age = explode_shares_by_age(fits, keys, design.youngest)
    by_bin = by_age.groupBy(*keys, "first_age").agg(
        F.max("age").alias("last_age"),
        F.sum("observed").alias("observed"),
        F.sum("fitted").alias("fitted"),
    )
    workspace.report(
        Report("catch_curve_ages", by_age, [*keys, "age"]),
        Report("catch_curve_classes", by_bin, [*keys, "first_age"]),
    )
    peak_columns = (
        get("peaks", index).alias(f"peak{index + 1}") for index in range(NUM_PEAKS)
    )
    return fits.select(*keys, "n", *peak_columns, *ESTIMATE_COLUMNS)


def _bin_ages(design: CatchCurveConfig) -> Column:
    """Greedily bin consecutive ages until each bin reaches ``least_share``, merging the remainder into the last bin."""

    def make_bin(first_age: Column, count: Column) -> Column:
        return struct(
            first_age.cast("bigint").alias("first_age"),
            count.cast("bigint").alias("count"),
        )

    def make_state(closed_bins: Column, open_bin: Column) -> Column:
        return struct(closed_bins.alias("closed"), open_bin.alias("filling"))

    def merge(acc: Column, entry: Column) -> Column:
        updated_bin = make_bin(
            acc["filling"]["first_age"], acc["filling"]["count"] + entry["count"]
        )
        is_full = (updated_bin["count"] / col("n") >= design.least_share) & (
            updated_bin["first_age"] <= MAX_AGE
        )
        closed_state = make_state(
            array_append(acc["closed"], updated_bin),
            make_bin(entry["age"].cast("bigint") + 1, lit(0)),
        )
        return when(is_full, closed_state).otherwise(
            make_state(acc["closed"], updated_bin)
        )

    def finish(acc: Column) -> Column:
        def add_remainder(age_bin: Column, index: Column) -> Column:
            remainder = when(index == size(acc["closed"]) - 1, acc["filling"]["count"])
            return make_bin(
                age_bin["first_age"], age_bin["count"] + zero_if_null(remainder)
            )

        return transform(acc["closed"], add_remainder)

    initial_bin = make_bin(lit(design.youngest), lit(0))
    return aggregate(
        "counts", make_state(array_repeat(initial_bin, 0), initial_bin), merge, finish
    )


def _predict_counts_and_jacobian(
    params: np.ndarray, peaks: np.ndarray, design: CatchCurveConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted effective counts at age and their Jacobian for each row of ``params``."""
    ages = np.arange(design.youngest, MAX_AGE + 1)
    z, alpha, beta, tau, n_effective = params.T[: len(PARAMETER_BOUNDS), :, None]
    rho = params[:, len(PARAMETER_BOUNDS) :, None]
    sq_distances = np.square(ages - peaks[:, None].astype(float))
    relative_age_gap = np.maximum(design.selected_age - ages, 1e-10) / (
        design.selected_age - design.youngest
    )
    selectivity_deficit = relative_age_gap**alpha
    selectivity = 1 - (1 - beta) * selectivity_deficit
    gaussians = np.exp(np.maximum(-0.5 * sq_distances / np.square(tau[:, None]), -50))
    recruitment = 1 + (rho * gaussians).sum(axis=1)
    proportions = np.exp(-z * (ages - design.youngest)) * selectivity * recruitment
    proportions /= proportions.sum(axis=1, keepdims=True)

    log_partials = (
        -ages,
        (beta - 1) * selectivity_deficit * np.log(relative_age_gap) / selectivity,
        selectivity_deficit / selectivity,
        (rho * gaussians * sq_distances).sum(axis=1) / (tau**3 * recruitment),
        0,
        *(gaussians.swapaxes(0, 1) / recruitment),
    )
    log_jacobian = np.stack(np.broadcast_arrays(*log_partials), axis=1)
    log_jacobian -= log_jacobian @ proportions[..., None]
    log_jacobian[:, len(PARAMETER_BOUNDS) - 1] = 1 / n_effective
    return (
        n_effective * proportions,
        log_jacobian * (n_effective * proportions)[:, None],
    )


def _fit_catch_curve(
    first_ages: np.ndarray,
    counts: np.ndarray,
    peaks: np.ndarray,
    design: CatchCurveConfig,
) -> dict:
    def predict_by_bin(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bin_offsets = first_ages - design.youngest
        return tuple(
            np.add.reduceat(values, bin_offsets, axis=-1)
            for values in _predict_counts_and_jacobian(params, peaks, design)
        )

    # Use multiple starting points: narrow or broad year classes and early or late selection can each be a local optimum.
    initial_params = build_parameter_grid(
        [0.08], [2.5, 15], [0.4], [0.35, 0.8, 2, 5], [100], [0.3, 8]
    )
    initial_params = np.repeat(
        initial_params, [1] * len(PARAMETER_BOUNDS) + [len(peaks)], axis=1
    )
    lower_bounds, upper_bounds = np.array(
        [*PARAMETER_BOUNDS.values(), *[RHO_BOUNDS] * len(peaks)]
    ).T
    best_params, loss = fit_dirichlet(
        counts / counts.sum(),
        predict_by_bin,
        initial_params,
        lower_bounds,
        upper_bounds,
    )
    (predicted,), _ = _predict_counts_and_jacobian(best_params[None], peaks, design)
    return {
        **dict(zip([*PARAMETER_BOUNDS, *RHO_COLUMNS], best_params)),
        "loss": loss,
        "fitted": predicted / predicted.sum(),
    }
