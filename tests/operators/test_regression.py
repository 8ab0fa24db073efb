"""Tests for aggregate-based regression fits, compared with NumPy on the full design matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoalmark.operators.logistic import fit_logistic_regressions
from shoalmark.operators.regression import (
    fit_factor_effects,
    line_fit,
    line_sums,
    fit_linear_regressions,
    fit_pooled_line,
    studentised_residual,
)
from tests.support import collect_by_key, collect_records, table


def test_studentised_residuals_match_leave_one_out_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, 15)
    y = 2 + 3 * x + rng.normal(size=15)
    points_df = table(spark, "x double, y double", zip(x, y))
    fitted_df = points_df.withColumn("fit", points_df.agg(line_fit("y", "x")).scalar())
    actual = collect_by_key(
        fitted_df.withColumn("t", studentised_residual(*map(col, ["fit", "y", "x"]))),
        "x",
        value="t",
    )
    design = np.column_stack([np.ones(15), x])
    for held_out in range(15):
        train_mask = np.arange(15) != held_out
        beta, (rss,), *_ = np.linalg.lstsq(design[train_mask], y[train_mask])
        leverage = (
            design[held_out]
            @ np.linalg.inv(design[train_mask].T @ design[train_mask])
            @ design[held_out]
        )
        expected = (y[held_out] - design[held_out] @ beta) / np.sqrt(
            rss / 12 * (1 + leverage)
        )
        assert actual[x[held_out]] == pytest.approx(expected)


def test_pooled_line_from_partial_sums_matches_full_fit(spark):
    points = [(1, 0.1, 2.0), (1, 0.4, 2.5), (2, -0.3, 0.5), (2, 0.2, 3.0)]
    rows = [("sloped", *point) for point in [*points, (3, 0.9, None), (3, None, 9.0)]]
    rows += [
        ("level", 1, 0.1, 2.0),
        ("level", 2, 0.1, 4.0),
        ("level", 2, 0.7, None),
        ("unpaired", 1, 0.1, None),
    ]
    df = table(spark, "k string, part int, x double, y double", rows)
    partial_sums_df = df.groupBy("k", "part").agg(
        line_sums(col("y"), col("x")).alias("sums")
    )
    fits = collect_by_key(
        partial_sums_df.groupBy("k").agg(*fit_pooled_line(col("sums"))), "k"
    )
    assert {key: [row["b"], row["a"]] for key, row in fits.items()} == {
        "sloped": pytest.approx(np.polyfit(*np.array(points).T[1:], 1)),
        "level": [0, 3],
        "unpaired": [0, None],
    }


def test_multiple_regression_matches_lstsq_and_is_null_for_degenerate_groups(spark):
    rng = np.random.default_rng(4)
    predictors = rng.normal([0, 20000, 5], [1, 3000, 0.01], (300, 3))
    groups = {
        "sound": predictors,
        "exact": predictors[:4],
        "too few": predictors[:3],
        "constant": np.column_stack([predictors[:, :2], np.full(300, 0.1)]),
        "collinear": np.column_stack(
            [predictors[:, :2], predictors[:, 1] / 7 - predictors[:, 0]]
        ),
    }
    responses = {
        key: x @ [1, 0.001, -2] + rng.normal(size=len(x)) for key, x in groups.items()
    }
    rows = [(key, *x, y) for key in groups for x, y in zip(groups[key], responses[key])]
    df = table(
        spark,
        "k string, a double, b double, c double, y double",
        [*rows, ("sound", 1.0, None, 1.0, 1.0)],
    )
    fits = collect_by_key(
        fit_linear_regressions(df.repartition(7), ["k"], "y", ["a", "b", "c"]), "k"
    )
    for key in ("sound", "exact"):
        expected = np.linalg.lstsq(
            np.column_stack([np.ones(len(groups[key])), groups[key]]), responses[key]
        )[0]
        assert [fits[key]["intercept"], *fits[key]["slopes"]] == pytest.approx(
            expected, rel=1e-6
        )
    for key in ("too few", "constant", "collinear"):
        assert (fits[key]["n"], fits[key]["intercept"], fits[key]["slopes"]) == (
            len(groups[key]),
            None,
            None,
        )


def test_factor_effects_match_sum_contrast_fit(spark):
    rng = np.random.default_rng(5)
    sizes = {"year": 4, "vessel": 3, "zone": 1}
    levels = {factor: rng.integers(size, size=200) for factor, size in sizes.items()}
    y = 0.5 * levels["year"] - levels["vessel"] + rng.normal(size=200)
    df = table(
        spark,
        "year bigint, vessel bigint, zone bigint, y double",
        zip(*levels.values(), y),
    )
    actual = collect_by_key(
        fit_factor_effects(df, [], "y", list(sizes)), "factor", "level"
    )

    contrasts = {
        factor: np.vstack([np.eye(size - 1), -np.ones(size - 1)])
        for factor, size in sizes.items()
    }
    design = np.column_stack(
        [np.ones(200), *(contrasts[factor][levels[factor]] for factor in sizes)]
    )
    beta, (rss,), *_ = np.linalg.lstsq(design, y)
    covariance = rss / (200 - len(beta)) * np.linalg.inv(design.T @ design)
    start = 1
    for factor, size in sizes.items():
        factor_cols = slice(start, start + size - 1)
        for level, contrast in enumerate(contrasts[factor]):
            row = actual[factor, str(level)]
            expected = (
                beta[0],
                contrast @ beta[factor_cols],
                np.sqrt(contrast @ covariance[factor_cols, factor_cols] @ contrast),
            )
            assert (row["intercept"], row["effect"], row["se"]) == pytest.approx(
                expected
            )
            assert row["n"] == np.sum(levels[factor] == level)
        start += size - 1


def test_confounded_or_saturated_factors_have_null_effects(spark):
    rows = [("confounded", i % 2, i % 2, float(i)) for i in range(9)]
    rows += [
        ("saturated", 0, 0, 1.0),
        ("saturated", 0, 1, 2.0),
        ("saturated", 1, 0, 4.0),
    ]
    effects = collect_records(
        fit_factor_effects(
            table(spark, "k string, a int, b int, y double", rows),
            ["k"],
            "y",
            ["a", "b"],
        )
    )
    assert len(effects) == 8
    assert {(row["effect"], row["se"]) for row in effects} == {(None, None)}


def test_logistic_fits_solve_likelihood_equations(spark):
    rng = np.random.default_rng(6)
    age = rng.integers(1, 30, 2000).astype(float)
    length = np.round(20 + age + rng.normal(0, 3, 2000))
    mature = rng.random(2000) < 1 / (1 + np.exp(8 - 0.3 * age - 0.15 * length))
    rows = [
        (None, *predictors, bool(outcome))
        for *predictors, outcome in zip(age, length, mature)
    ]
    rows += [(None, None, 1.0, True)]
    rows += [("separated", float(a), float(a * a % 7), a > 10) for a in range(20)]
    rows += [("collinear", float(a), 2.0 * a, a % 3 == 0) for a in range(20)]
    df = table(spark, "k string, age double, length double, mature boolean", rows)
    fits = collect_by_key(
        fit_logistic_regressions(df, ["k"], "mature", ["age", "length"]), "k"
    )

    design = np.column_stack([np.ones(2000), age, length])
    probability = 1 / (
        1 + np.exp(-design @ [fits[None]["intercept"], *fits[None]["slopes"]])
    )
    assert design.T @ (mature - probability) == pytest.approx(np.zeros(3), abs=1e-6)
    assert fits[None]["deviance"] == pytest.approx(
        -2 * np.log(np.where(mature, probability, 1 - probability)).sum()
    )
    assert (fits[None]["n"], fits[None]["n_true"]) == (2000, mature.sum())
    for key in ("separated", "collinear"):
        assert (fits[key]["intercept"], fits[key]["slopes"], fits[key]["deviance"]) == (
            None,
            None,
            None,
        )


def test_logistic_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("shoalmark.operators.logistic.HOPELESS_STEPS", 1)
    df = table(
        spark,
        "k int, x double, y boolean",
        [(1, float(x), x % 3 == 0) for x in range(9)],
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic_regressions(df, ["k"], "y", ["x"])
