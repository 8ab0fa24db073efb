"""Tests for fixed-effects models that absorb a high-cardinality factor, checked against dense least squares."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from shoalmark.operators.absorption import fit_absorbed_effects
from tests.support import collect_by_key, collect_records, table


@pytest.mark.parametrize(
    "sizes", [{"year": 6, "vessel": 70, "month": 3, "zone": 1}, {"vessel": 4}], ids=len
)
def test_effects_and_standard_errors_match_dense_sum_contrast_fit(
    spark, as_if_large, sizes
):
    rng, n = np.random.default_rng(10), 400
    levels = {factor: rng.integers(size, size=n) for factor, size in sizes.items()}
    # Every vessel appears, some only once, and one accounts for a third of the rows.
    levels["vessel"][: sizes["vessel"]], levels["vessel"][-n // 3 :] = (
        np.arange(sizes["vessel"]),
        2,
    )
    y = 8 + sum(np.sin(level) for level in levels.values()) + rng.normal(size=n)
    schema = ", ".join([*(f"{factor} bigint" for factor in sizes), "y double"])
    rows = [*zip(*levels.values(), y), (*[None] * len(sizes), 1.0), (0,) * len(sizes)]
    actual = collect_by_key(
        fit_absorbed_effects(table(spark, schema, rows), "y", list(sizes), "vessel"),
        "factor",
        "level",
    )

    contrasts = {
        factor: np.vstack([np.eye(size - 1), -np.ones(size - 1)])
        for factor, size in sizes.items()
    }
    design = np.column_stack(
        [np.ones(n), *(contrasts[factor][levels[factor]] for factor in sizes)]
    )
    beta, (rss,), *_ = np.linalg.lstsq(design, y)
    covariance = rss / (n - len(beta)) * np.linalg.inv(design.T @ design)
    start = 1
    for factor, size in sizes.items():
        factor_slice = slice(start, start + size - 1)
        for level, contrast in enumerate(contrasts[factor]):
            standard_error = np.sqrt(
                contrast @ covariance[factor_slice, factor_slice] @ contrast
            )
            expected = (
                np.sum(levels[factor] == level),
                beta[0],
                contrast @ beta[factor_slice],
                standard_error,
            )
            assert tuple(actual.pop((factor, str(level))).values())[
                2:
            ] == pytest.approx(expected)
        start = factor_slice.stop
    assert not actual


def test_recovers_effects_of_factor_too_large_for_dense_fit(spark):
    n_vessels = 60_000
    vessel = col("id") % n_vessels
    year = pmod(xxhash64("id"), 5)
    df = spark.range(4 * n_vessels).select(
        vessel.alias("vessel"), year.alias("year"), (year + vessel % 3).alias("y")
    )
    effects_df = fit_absorbed_effects(df, "y", ["year", "vessel"], "vessel")
    level = col("level").cast("int")
    true_effect = when(col("factor") == "year", level - 2).otherwise(level % 3 - 1)
    error = F.abs(col("effect") - true_effect)
    count, max_error, intercept = effects_df.agg(
        F.count("se"), F.max(error), F.max("intercept")
    ).first()
    assert (count, max_error, intercept) == (
        n_vessels + 5,
        pytest.approx(0, abs=1e-9),
        pytest.approx(3),
    )


@pytest.mark.parametrize(
    "rows, n_levels",
    [
        ([(i % 4, i % 2, float(i)) for i in range(12)], 6),
        ([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 4.0)], 4),
        ([], 0),
    ],
    ids=["confounded", "saturated", "empty"],
)
def test_degenerate_fit_returns_null_effects(spark, rows, n_levels):
    effects_df = fit_absorbed_effects(
        table(spark, "vessel int, year int, y double", rows),
        "y",
        ["vessel", "year"],
        "vessel",
    )
    assert [
        (row["intercept"], row["effect"], row["se"])
        for row in collect_records(effects_df)
    ] == [(None,) * 3] * n_levels
