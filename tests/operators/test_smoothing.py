"""Tests for robust LOESS, compared with a weighted linear fit at each point."""

import math

import numpy as np
import pytest

from shoalmark.operators.smoothing import robust_loess
from shoalmark.plans.biology.ageing_error import smooth_age_sd
from tests.support import (
    group_by_key,
    collect_by_key,
    get_physical_plan,
    collect_records,
    table,
)


def reference_loess(x, y, n_neighbours, n_iterations):
    fitted = y.copy()
    robustness_weights = np.ones(len(x))
    for _ in range(n_iterations):
        for i, x0 in enumerate(x):
            distances = np.abs(x - x0)
            weights = (
                np.clip(
                    1
                    - (distances / max(np.sort(distances)[n_neighbours - 1], 1e-9))
                    ** 3,
                    0,
                    1,
                )
                ** 3
                * robustness_weights
            )
            if len(set(x[weights > 0])) > 1:
                fitted[i] = np.polyfit(x - x0, y, 1, w=np.sqrt(weights))[1]
        abs_residuals = np.abs(y - fitted)
        robustness_weights = (
            np.clip(
                1 - (abs_residuals / (6 * max(np.median(abs_residuals), 1e-6))) ** 2,
                0,
                1,
            )
            ** 2
        )
    return fitted


@pytest.mark.parametrize("percent, fits", [(50, 4), (29, 1)])
def test_loess_matches_reference_without_python_udfs(spark, as_if_large, percent, fits):
    rng = np.random.default_rng(9)
    ages = np.arange(1.0, 51)
    irregular_x = np.sort(np.round(rng.exponential(5, 100), 1))
    series = {
        "outliers": (ages, np.sqrt(ages) + rng.standard_t(1.5, 50) / 5),
        None: (irregular_x + 1e6, np.sin(irregular_x) + rng.normal(0, 0.2, 100)),
        # When most residuals are 0, points in the noisy tail have no neighbours with non-zero weight.
        "ragged end": (ages, np.where(ages > 40, rng.random(50), 0)),
        "three": (ages[:3], np.array([1.0, 5, 2])),
        "one": (ages[:1], ages[:1]),
    }
    rows = [(name, *point) for name, (x, y) in series.items() for point in zip(x, y)]
    rows += [
        ("outliers", None, 1.0),
        ("outliers", 2.5, None),
        ("outliers", 3.5, math.nan),
    ]
    points_df = table(spark, "k string, x double, y double", rows[::-1])
    smoothed_df = robust_loess(points_df, ["k"], "x", "y", percent / 100, fits)
    actual = group_by_key(
        sorted(collect_records(smoothed_df), key=lambda row: row["x"]), "k"
    )
    for name, (x, y) in series.items():
        expected = reference_loess(x, y, max(1, len(x) * percent // 100), fits)
        assert [row["fit"] for row in actual[name]] == pytest.approx(expected, abs=1e-8)
    assert not any(
        operator in get_physical_plan(smoothed_df)
        for operator in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


def test_smoothed_age_sd_is_robust_to_outlier_and_stays_positive(spark):
    sd_by_age = {age: 0.1 * age + 0.01 * (-1) ** age for age in range(1, 51)} | {
        20: 9.0
    }
    rows = [
        *(("396", *entry) for entry in sd_by_age.items()),
        *(("agreed", age, 0.0) for age in sd_by_age),
    ]
    age_sd_df = table(spark, "species_code string, age int, sd_age double", rows)
    smoothed_sd = collect_by_key(
        smooth_age_sd(age_sd_df), "species_code", "age", value="sd_smooth"
    )
    assert [smoothed_sd["396", age] for age in sd_by_age] == pytest.approx(
        [0.1 * age for age in sd_by_age], abs=0.005
    )
    assert {smoothed_sd["agreed", age] for age in sd_by_age} == {0.00005}
