"""Least-squares regression that aggregates rows to sufficient statistics and fits the model from those."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    log,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from shoalmark.functions.numbers import ColumnOrName, column, positive_or_null, ratio

# A predictor is treated as collinear when the others explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-11


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate non-null pairs to a least-squares slope; null if ``x`` has fewer than two distinct values."""
    paired_x = when(column(y).isNotNull(), column(x))
    return when(F.min(paired_x) < F.max(paired_x), regr_slope(y, x))


def log_trend(log_slope: Column, years: Column, base: float = 2.0) -> dict[str, Column]:
    """Convert the slope of a log-scale index to its ``annual_change`` and its ``total_change`` over ``years``."""
    return {
        "annual_change": F.pow(base, log_slope) - 1,
        "total_change": F.pow(base, log_slope * years) - 1,
    }


def corrected_aic(sse: Column, n: Column, n_params: int) -> Column:
    """Compute the small-sample corrected Akaike criterion (AICc) for a least-squares fit with normal errors.

    The error variance counts as an extra parameter. Returns null for a perfect fit or too few rows.
    """
    n_estimated = n_params + 1
    return n * (log(2 * np.pi * sse / n) + 1) + 2 * n_estimated * n / positive_or_null(
        n - n_estimated - 1
    )


def line_fit(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate non-null pairs to the fitted line y = a + b x, as a struct of n, a, b, mean_x, sxx, syy and sse.

    The coefficients are null if ``x`` has fewer than two distinct values.
    """
    b = slope(y, x)
    mean_x, syy = regr_avgx(y, x), regr_syy(y, x)
    return struct(
        regr_count(y, x).alias("n"),
        (regr_avgy(y, x) - b * mean_x).alias("a"),
        b.alias("b"),
        mean_x.alias("mean_x"),
        regr_sxx(y, x).alias("sxx"),
        syy.alias("syy"),
        F.abs(syy - b * regr_sxy(y, x)).alias("sse"),
    )


def line_sums(y: Column, x: Column) -> Column:
    """Aggregate non-null pairs to partial sums for ``fit_pooled_line``. Keep ``x`` near 0 to avoid precision loss."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    sums = (F.sum(term).alias(name) for name, term in terms.items())
    return struct(
        count(x).alias("n"), F.min(x).alias("least"), F.max(x).alias("greatest"), *sums
    )


def fit_pooled_line(sums: Column) -> list[Column]:
    """Aggregate ``line_sums`` structs to a pooled intercept ``a`` and slope ``b``, which is 0 if ``x`` is constant."""
    x, y, xx, xy = (
        ratio(F.sum(sums[name]), F.sum(sums["n"])) for name in ("x", "y", "xx", "xy")
    )
    b = when(
        F.min(sums["least"]) < F.max(sums["greatest"]),
        ratio(xy - x * y, xx - x * x, 0.0),
    ).otherwise(0.0)
    return [(y - b * x).alias("a"), b.alias("b")]


def line_standard_errors(fit: Column) -> dict[str, Column]:
    """Compute the classical standard errors ``se_a`` and ``se_b`` of a ``line_fit``."""
    variance = ratio(fit["sse"], fit["n"] - 2)
    return {
        "se_a": sqrt(variance * leverage(fit, lit(0.0))),
        "se_b": sqrt(ratio(variance, fit["sxx"])),
    }


def leverage(fit: Column, x: Column) -> Column:
    """Compute the leverage (hat value) of a point at ``x``; ``fit`` needs the fields n, mean_x and sxx."""
    return ratio(lit(1.0), fit["n"]) + ratio((x - fit["mean_x"]) ** 2, fit["sxx"])


def studentised_residual(fit: Column, y: Column, x: Column) -> Column:
    """Compute the externally studentised residual from a ``line_fit``; null if the leave-one-out fit is perfect."""
    residual = y - fit["a"] - fit["b"] * x
    variance_factor = 1 - leverage(fit, x)
    variance_factor = when(variance_factor > COLLINEARITY_TOLERANCE, variance_factor)
    leave_one_out_sse = fit["sse"] - residual**2 / variance_factor
    leave_one_out_sse = when(
        leave_one_out_sse > COLLINEARITY_TOLERANCE * fit["syy"], leave_one_out_sse
    )
    return ratio(
        residual,
        sqrt(leave_one_out_sse / positive_or_null(fit["n"] - 3) * variance_factor),
    )


def fit_linear_regressions(
    df: DataFrame, keys: Sequence[str], response: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit a multiple regression per group, returning ``n``, ``intercept`` and an array of ``slopes``.

    Gaussian elimination of the covariance matrix uses column expressions, so any number of groups can
    be solved in the JVM. The coefficients are null if the solution is not unique.
    """
    variables = [*predictors, response]
    n_predictors = len(predictors)
    moments = (
        df.dropna(subset=variables)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *(avg(name).alias(f"_mean{i}") for i, name in enumerate(variables)),
            *(
                when(F.min(x) < F.max(x), var_pop(x)).alias(f"_spread{i}")
                for i, x in enumerate(predictors)
            ),
            *(
                covar_pop(variables[i], variables[j]).alias(f"_c{i}_{j}")
                for i, j in combinations_with_replacement(range(n_predictors + 1), 2)
            ),
        )
    )

    def get_entry(i: int, j: int) -> Column:
        return col(f"_c{i}_{j}")

    def get_pivot(i: int) -> Column:
        return when(
            (col("n") > n_predictors)
            & (get_entry(i, i) > COLLINEARITY_TOLERANCE * col(f"_spread{i}")),
            get_entry(i, i),
        )

    for k in range(n_predictors - 1):
        remaining = combinations_with_replacement(range(k + 1, n_predictors + 1), 2)
        moments = moments.withColumns(
            {
                f"_c{i}_{j}": get_entry(i, j)
                - get_entry(k, i) * get_entry(k, j) / get_pivot(k)
                for i, j in remaining
            }
        )
    slopes = [col(f"_slope{i}") for i in range(n_predictors)]
    for k in reversed(range(n_predictors)):
        explained = sum(get_entry(k, j) * slopes[j] for j in range(k + 1, n_predictors))
        moments = moments.withColumn(
            f"_slope{k}", (get_entry(k, n_predictors) - explained) / get_pivot(k)
        )
    intercept = col(f"_mean{n_predictors}") - sum(
        slopes[i] * col(f"_mean{i}") for i in range(n_predictors)
    )
    return moments.select(
        *keys,
        "n",
        intercept.alias("intercept"),
        when(intercept.isNotNull(), array(*slopes)).alias("slopes"),
    )


def linear_prediction(predictors: Sequence[str]) -> Column:
    """Compute the fitted value of a row that has been joined to its group's ``intercept`` and ``slopes``."""
    return col("intercept") + sum(
        col("slopes")[i] * col(name) for i, name in enumerate(predictors)
    )


def fit_factor_effects(
    df: DataFrame, keys: Sequence[str], response: str, factors: Sequence[str]
) -> DataFrame:
    """Fit, per group, an intercept plus additive effects that sum to zero within each factor.

    One pass builds the normal equations by counting every level and pair of levels, so their size
    depends on the number of levels, not rows. The result has one row per ``factor`` and ``level``
    with ``n``, ``intercept``, ``effect`` and its standard error ``se``. The last three are null
    unless the fit is unique and has residual degrees of freedom.
    """
    y = col(response)
    grouping_sets = [
        [*keys, *subset] for size in (1, 2) for subset in combinations(factors, size)
    ]
    equations = (
        df.dropna(subset=[response, *factors])
        .groupingSets(grouping_sets, *keys, *factors)
        .agg(
            count("*").alias("n"),
            F.sum(y).alias("_sum"),
            F.sum(y * y).alias("_squares"),
        )
        .withColumns({factor: col(factor).cast("string") for factor in factors})
    )
    result_ddl = "factor string, level string, n bigint, intercept double, effect double, se double"

    def solve_group(key: tuple, marginals: pd.DataFrame) -> pd.DataFrame:
        return _solve_effects(marginals, list(factors)).assign(**dict(zip(keys, key)))

    return equations.groupBy(*keys).applyInPandas(
        solve_group, build_keyed_schema(df, keys, result_ddl)
    )


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], result_ddl: str
) -> StructType:
    """Build the schema of a per-group result: the grouping keys followed by the columns in ``result_ddl``."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    ).toNullable()


def _solve_effects(marginals: pd.DataFrame, factors: list[str]) -> pd.DataFrame:
    row_levels = [
        [(factor, level) for factor, level in zip(factors, row) if pd.notna(level)]
        for row in marginals[factors].itertuples(index=False)
    ]
    is_one_way = np.array([len(levels) == 1 for levels in row_levels])
    level_index = {
        level: i
        for i, level in enumerate(
            levels[0] for levels in row_levels if len(levels) == 1
        )
    }
    cooccurrence = np.zeros((len(level_index), len(level_index)))
    for levels, n in zip(row_levels, marginals["n"]):
        first = level_index[levels[0]]
        second = level_index[levels[-1]]
        cooccurrence[first, second] = cooccurrence[second, first] = n
    result = pd.DataFrame(list(level_index), columns=["factor", "level"]).assign(
        n=marginals["n"].to_numpy()[is_one_way]
    )

    # Columns of `coding` map the free parameters to level indicators: the intercept, then sum contrasts.
    indicators = [
        np.eye(len(level_index))[:, result["factor"] == factor] for factor in factors
    ]
    coding = np.hstack(
        [
            indicators[0].sum(axis=1, keepdims=True),
            *(block[:, :-1] - block[:, -1:] for block in indicators),
        ]
    )
    xtx = coding.T @ cooccurrence @ coding
    residual_dof = xtx[0, 0] - len(xtx)
    if residual_dof <= 0 or np.linalg.matrix_rank(xtx, hermitian=True) < len(xtx):
        return result.assign(intercept=np.nan, effect=np.nan, se=np.nan)

    xty = coding.T @ marginals["_sum"].to_numpy()[is_one_way]
    xtx_inv = np.linalg.inv(xtx)
    params = xtx_inv @ xty
    variance = (
        max(
            0.0,
            coding[:, 0] @ marginals["_squares"].to_numpy()[is_one_way] - params @ xty,
        )
        / residual_dof
    )
    contrasts = coding[:, 1:]
    return result.assign(
        intercept=params[0],
        effect=contrasts @ params[1:],
        se=np.sqrt(variance * ((contrasts @ xtx_inv[1:, 1:]) * contrasts).sum(axis=1)),
    )
