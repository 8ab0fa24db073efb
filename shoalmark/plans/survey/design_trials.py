"""Evaluate a survey design by Monte Carlo simulation of its sampling error and confidence interval coverage.

The observed stratum moments are treated as the true population parameters. Each simulated tow is a row, and
goes through the same stratified bootstrap as a real tow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    inline,
    lit,
    pandas_udf,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    xxhash64,
)

from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import zero_if_null, ratio
from shoalmark.functions.rules import literal_array
from shoalmark.operators.bootstrap import bootstrap_sums
from shoalmark.operators.reshape import expand_by_levels
from shoalmark.plans.survey.biomass import compute_bca_limits
from shoalmark.plans.survey.densities import allocate_tows, compute_species_moments
from shoalmark.registry import job
from shoalmark.sources import Workspace, materialize

SIMULATION_KEY = ["survey_id", "simulation"]
TRUE_VALUE_COLUMNS = ["true_t", "true_sd"]

# Maps each allocation rule to the ``allocate_tows`` output column that holds its tow count.
ALLOCATION_COLUMNS = {"proportional": "n_proportional", "optimal": "n_optimal"}


@dataclass(frozen=True)
class TrialConfig:
    """Settings for ``simulations`` runs of a survey with ``budget`` tows, distributed by the ``allocation`` rule.

    Each run uses ``resamples`` bootstrap resamples to compute intervals at the confidence ``levels``, in percent.
    """

    budget: int = 100
    allocation: str = "proportional"
    simulations: int = 100
    resamples: int = 500
    levels: Sequence[int] = (10, 20, 30, 40, 50, 60, 70, 80, 90)
    seed: int = 42

    def __post_init__(self) -> None:
        if self.allocation not in ALLOCATION_COLUMNS:
            raise ValueError(
                f"allocation must be one of {', '.join(ALLOCATION_COLUMNS)}, not {self.allocation!r}"
            )


def plan_stratum_tows(
    moments: DataFrame, trial: TrialConfig = TrialConfig()
) -> DataFrame:
    """Allocate ``tows`` to one species' strata, keeping surveys with a positive true biomass and standard deviation."""
    survey_window = Window.partitionBy("survey_id")
    area_weighted_sd = col("area_km2") * col("sigma")
    true_values = F.sum("biomass_t").over(survey_window), sqrt(
        F.sum(area_weighted_sd**2 / col("tows")).over(survey_window)
    )
    allocated = allocate_tows(moments, trial.budget).withColumn(
        "tows", col(ALLOCATION_COLUMNS[trial.allocation])
    )
    return allocated.withColumns(dict(zip(TRUE_VALUE_COLUMNS, true_values))).where(
        "true_t > 0 AND true_sd > 0"
    )


def simulate_tows(strata: DataFrame, trial: TrialConfig = TrialConfig()) -> DataFrame:
    """Generate one row per simulation and planned tow, with its contribution to the estimate in ``tonnes``.

    A catch is zero with the stratum's probability ``p``, and otherwise gamma distributed. ``shift`` is the
    contribution centred on the stratum's sample mean. Draws are seeded by seed, stratum and simulation only.
    """

    @pandas_udf("array<double>")
    def sample_relative_catches(
        seed: pd.Series, n_tows: pd.Series, p_zero: pd.Series, variance: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [_draw(*params) for params in zip(seed.tolist(), n_tows, p_zero, variance)]
        )

    row_seed = xxhash64(lit(trial.seed), "stratum_id", "simulation")
    scale = zero_if_null("mu") * col("area_km2") / col("tows")
    return (
        expand_by_levels(strata, simulation=range(1, trial.simulations + 1))
        .repartition(
            strata.sparkSession.sparkContext.defaultParallelism, *SIMULATION_KEY
        )
        .withColumn(
            "catches",
            sample_relative_catches(row_seed, "tows", "p", zero_if_null("rho") ** 2),
        )
        .withColumn(
            "mean", aggregate("catches", lit(0.0), lambda acc, x: acc + x) / col("tows")
        )
        .select("*", posexplode("catches").alias("tow", "catch"))
        .withColumns(
            {
                "tonnes": scale * col("catch"),
                "shift": scale * (col("catch") - col("mean")),
            }
        )
        .select(
            *SIMULATION_KEY, *TRUE_VALUE_COLUMNS, "stratum_id", "tow", "tonnes", "shift"
        )
    )


def simulated_intervals(
    tows: DataFrame, trial: TrialConfig = TrialConfig()
) -> DataFrame:
    """Compute each simulation's ``estimate_t`` and its limits ``lower_t`` and ``upper_t`` per ``method`` and ``level``."""
    shift = col("shift")
    estimate = col("estimate_t")
    estimates = tows.groupBy(*SIMULATION_KEY, *TRUE_VALUE_COLUMNS).agg(
        F.sum("tonnes").alias("estimate_t"),
        ratio(F.sum(shift**3), 6 * F.sum(shift**2) ** 1.5, 0.0).alias("skew"),
    )
    upper_probs = [(100 + level) / 200 for level in trial.levels]
    bootstrap_stats = (
        bootstrap_sums(
            tows,
            SIMULATION_KEY,
            ["stratum_id"],
            "tow",
            ["shift"],
            trial.resamples,
            trial.seed,
        )
        .groupBy(*SIMULATION_KEY)
        .agg(
            avg(shift).alias("bias"),
            stddev_samp(shift).alias("sd"),
            collect_list(shift).alias("shifts"),
        )
    )

    @pandas_udf("array<array<double>>")
    def compute_limits(shifts: pd.Series, acceleration: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _compute_confidence_limits(*simulation, upper_probs)
                for simulation in zip(shifts, acceleration)
            ]
        )

    low, high, bca_low, bca_high = (col("limits")[i] for i in range(4))
    margin = (
        col("sd") * literal_array(map(NormalDist().inv_cdf, upper_probs))[col("place")]
    )
    offsets_by_method = {
        "normal": (-col("bias") - margin, -col("bias") + margin),
        "basic": (-high, -low),
        "percentile": (low, high),
        "bca": (bca_low, bca_high),
    }
    intervals = (
        struct(
            lit(method).alias("method"),
            (estimate + lower).alias("lower_t"),
            (estimate + upper).alias("upper_t"),
        )
        for method, (lower, upper) in offsets_by_method.items()
    )
    return (
        estimates.join(bootstrap_stats, SIMULATION_KEY)
        .select(
            "*", posexplode(compute_limits("shifts", "skew")).alias("place", "limits")
        )
        .withColumn("level", literal_array(trial.levels)[col("place")])
        .select(
            *SIMULATION_KEY,
            *TRUE_VALUE_COLUMNS,
            estimate,
            "level",
            inline(array(*intervals)),
        )
    )


def compute_interval_coverage(intervals: DataFrame) -> DataFrame:
    """Compute the estimates' mean, standard deviation and interval coverage per survey, method and level."""
    contains_true_value = col("true_t").between(col("lower_t"), col("upper_t"))
    return intervals.groupBy("survey_id", "method", "level", *TRUE_VALUE_COLUMNS).agg(
        avg("estimate_t").alias("sim_mean"),
        stddev_samp("estimate_t").alias("sim_sd"),
        avg(contains_true_value.cast("int")).alias("coverage"),
    )


@job
def survey_design_simulation(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    group: str = "rockfish",
    **trial: object,
) -> DataFrame:
    """Simulate each survey repeatedly to measure its sampling error and confidence interval coverage.

    Accepts any ``TrialConfig`` field as a keyword argument.
    """
    trial = TrialConfig(**trial)
    tows = materialize(
        simulate_tows(
            plan_stratum_tows(
                compute_species_moments(spark, source, species, group), trial
            ),
            trial,
        )
    )
    settings = {"source": source, "species": species, **asdict(trial)}
    intervals = Workspace(spark, out).save(
        "simulated_intervals", simulated_intervals(tows, trial), settings
    )
    return compute_interval_coverage(intervals)


def _draw(seed: int, n_tows: int, p_zero: float, variance: float) -> np.ndarray:
    rng = np.random.default_rng(seed % 2**64)
    catches = (
        rng.gamma(1 / variance, variance, n_tows) if variance > 0 else np.ones(n_tows)
    )
    return catches * (rng.random(n_tows) >= p_zero)


def _compute_confidence_limits(
    shifts: np.ndarray, acceleration: float, upper_probs: Sequence[float]
) -> list[list[float]]:
    """Return the lower and upper percentile limits of the resampled shifts, then the BCa limits, for each level."""
    percentile_limits = np.quantile(shifts, [(1 - p, p) for p in upper_probs])
    return np.hstack(
        [
            percentile_limits,
            [compute_bca_limits(shifts, acceleration, 2 * p - 1) for p in upper_probs],
        ]
    ).tolist()
