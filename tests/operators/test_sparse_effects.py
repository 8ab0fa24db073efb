"""Tests for models with several high-cardinality factors, compared with least squares on the full design matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from shoalmark.operators import sparse_effects as solver
from shoalmark.operators.sparse_effects import ConvergenceError, fit_sparse_effects
from tests.support import collect_by_key, get_physical_plan, table

TOWS_SCHEMA = "vessel int, ground string, y double"
CROSSED_TOWS = [
    (1, "a", 1.0),
    (1, "a", 1.0),
    (1, "b=c", 3.0),
    (2, "a", 5.0),
    (2, "b=c", 7.0),
]


def test_effects_match_dense_sum_contrast_fit(spark):
    rng = np.random.default_rng(3)
    n = 2000
    sizes = {"vessel": 40, "ground": 30, "year": 4}
    levels = {factor: rng.integers(size, size=n) for factor, size in sizes.items()}
    # Skew the data: one vessel accounts for a third of the rows.
    levels["vessel"][-n // 3 :] = 2
    y = 8 + sum(np.sin(level) for level in levels.values()) + rng.normal(size=n)
    invalid_rows = [
        (None, 0, 0, 1.0),
        *((0, 0, 0, value) for value in (None, math.nan, math.inf)),
    ]
    df = table(
        spark,
        "vessel long, ground long, year long, y double",
        [*zip(*levels.values(), y), *invalid_rows],
    )
    actual = collect_by_key(fit_sparse_effects(df, "y", list(sizes)), "factor", "level")

    contrasts = {
        factor: np.vstack([np.eye(size - 1), -np.ones(size - 1)])
        for factor, size in sizes.items()
    }
    design = np.column_stack(
        [np.ones(n), *(contrasts[factor][levels[factor]] for factor in sizes)]
    )
    (intercept,), *factor_betas = np.split(
        np.linalg.lstsq(design, y)[0], np.cumsum([1, 39, 29])
    )
    for factor, beta in zip(sizes, factor_betas):
        for level, effect in enumerate(contrasts[factor] @ beta):
            expected = np.sum(levels[factor] == level), intercept, effect
            assert tuple(actual.pop((factor, str(level))).values())[
                2:
            ] == pytest.approx(expected, abs=1e-6)
    assert not actual


def test_recovers_effects_of_two_factors_too_large_for_dense_fit(spark):
    n_levels = 20_000
    vessel = col("id") % n_levels
    ground = pmod(xxhash64("id"), n_levels)
    y = 5 + vessel % 2 + ground % 2
    df = spark.range(20 * n_levels).select(
        vessel.alias("vessel"), ground.alias("ground"), y.alias("y")
    )
    effects_df = fit_sparse_effects(df, "y", ["vessel", "ground"], tolerance=1e-4)
    abs_error = F.abs(col("effect") - (col("level").cast("int") % 2 - 0.5))
    actual = effects_df.agg(
        count("effect"), F.max(abs_error), F.max("intercept")
    ).first()
    assert tuple(actual) == pytest.approx((2 * n_levels, 0, 6), abs=1e-3)


def test_disconnected_levels_have_null_effects_and_do_not_affect_others(
    spark, as_if_large
):
    effects_df = fit_sparse_effects(
        table(spark, TOWS_SCHEMA, [*CROSSED_TOWS, (3, "own", 99.0)]),
        "y",
        ["vessel", "ground"],
    )
    expected = {"1": -2, "2": 2, "3": None, "a": -1, "b=c": 1, "own": None}
    assert collect_by_key(effects_df, "level", value="effect") == pytest.approx(
        expected
    )
    assert effects_df.first().intercept == pytest.approx(4)


def test_only_high_cardinality_factor_uses_shuffle_join(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "64KB",
        }
    )
    plans = []
    original_with_products = solver._with_products

    def capture_plan(*args):
        products_df = original_with_products(*args)
        products_df.collect()
        plans.append(get_physical_plan(products_df).split("Initial Plan")[0])
        return products_df

    monkeypatch.setattr(solver, "_with_products", capture_plan)
    df = spark.range(30_000).selectExpr(
        "id % 12 AS month", "id % 5003 AS vessel", "id % 7 AS year", "id % 2 AS y"
    )
    with pytest.raises(ConvergenceError):
        fit_sparse_effects(df, "y", ["month", "vessel", "year"], most_steps=0)
    assert [
        (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) for plan in plans
    ] == [(1, 2)]


def test_raises_convergence_error_at_iteration_limit(spark):
    with pytest.raises(ConvergenceError):
        fit_sparse_effects(
            table(spark, TOWS_SCHEMA, CROSSED_TOWS),
            "y",
            ["vessel", "ground"],
            most_steps=1,
        )
