"""Additive fixed-effects models that absorb one high-cardinality factor, such as the vessel.

Each row has one level of this *wide* factor, so its block of the normal equations is diagonal and can be
eliminated exactly by demeaning within each level (the within transformation). Spark aggregates the demeaned
cross products, and the driver solves only the system for the low-cardinality *narrow* factors, such as
calendar periods and code lists. The wide factor's effects and standard errors are then computed row by
row. No task has to hold all of its levels, or all of their combinations with other factors, in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    isnan,
    lit,
    pandas_udf,
    struct,
    transform,
    var_pop,
    when,
)

from shoalmark.sources import materialize

EFFECT_COLUMNS = (
    "factor string, level string, n bigint, intercept double, effect double, se double"
)
MAX_NARROW_LEVELS = 1000

# Term name reserved for the response. All other terms are named ``factor=level``.
RESPONSE_TERM = "="


def fit_absorbed_effects(
    df: DataFrame, response_col: str, factors: Sequence[str], wide_factor: str
) -> DataFrame:
    """Fit additive factor effects, absorbing ``wide_factor``, which may have any number of levels.

    The estimates and output columns match those of ``fit_factor_effects`` on an ungrouped table.
    """
    y = col(response_col)
    narrow_factors = [factor for factor in factors if factor != wide_factor]
    terms = array(
        *(concat_ws("=", lit(factor), factor) for factor in narrow_factors),
        lit(RESPONSE_TERM),
    )
    cells_df = materialize(
        df.dropna(subset=[response_col, *factors])
        .groupBy(*factors)
        .agg(
            count("*").alias("n"),
            avg(y).alias("mean"),
            (var_pop(y) * count("*")).alias("scatter"),
        )
        .select(
            col(wide_factor).cast("string").alias("level"),
            "n",
            "scatter",
            transform(terms, _term_cell_mean).alias("means"),
        )
    )
    levels_df = materialize(
        cells_df.select("level", "n", inline("means"))
        .groupBy("level", "term")
        .agg(F.sum("n").alias("n"), F.sum(col("n") * col("mean")).alias("total"))
        .groupBy("level")
        .agg(
            F.max("n").alias("n"), collect_list(struct("term", "total")).alias("totals")
        )
        .select("level", "n", transform("totals", _term_mean_struct).alias("means"))
    )
    margins_pdf = _compute_margins(levels_df)
    if margins_pdf.empty:
        return df.sparkSession.createDataFrame([], EFFECT_COLUMNS)

    n_rows, n_levels, inverse_size_sum = margins_pdf.loc[
        RESPONSE_TERM, ["n", "n_levels", "inverse_sizes"]
    ]
    term_names = pd.Index([*margins_pdf.index.drop(RESPONSE_TERM), RESPONSE_TERM])
    within_scatter = _compute_cross_products(
        cells_df, term_names
    ) - _compute_cross_products(levels_df, term_names)
    within_scatter[-1, -1] += cells_df.agg(F.sum("scatter")).first()[0]
    factor_levels = [name.split("=", 1) for name in term_names[:-1]]
    effects, covariance, variance = _solve_narrow_effects(
        within_scatter, [factor for factor, _ in factor_levels], n_rows, n_levels
    )
    grand_means = margins_pdf["means"][term_names].to_numpy() / n_levels
    contrast = np.append(-effects, 1)

    @pandas_udf("effect double, se double")
    def estimate_wide_effects(
        n: pd.Series, terms: pd.Series, means: pd.Series
    ) -> pd.DataFrame:
        deviations = np.tile(-grand_means, (len(n), 1))
        row_indices = np.repeat(np.arange(len(n)), terms.map(len))
        deviations[
            row_indices, term_names.get_indexer(np.concatenate(terms.to_numpy()))
        ] += np.concatenate(means.to_numpy())
        level_mean_var = (1 - 2 / n_levels) / n + inverse_size_sum / n_levels**2
        propagated_var = ((deviations[:, :-1] @ covariance) * deviations[:, :-1]).sum(
            axis=1
        )
        return pd.DataFrame(
            {
                "effect": deviations @ contrast,
                "se": np.sqrt(
                    variance * np.maximum(level_mean_var + propagated_var, 0)
                ),
            }
        )

    wide_effects_df = levels_df.withColumn(
        "fit", estimate_wide_effects("n", "means.term", "means.mean")
    )
    standard_errors = np.sqrt(variance * covariance.diagonal())
    narrow_estimates = zip(
        factor_levels,
        margins_pdf["n"][term_names].tolist(),
        effects.tolist(),
        standard_errors.tolist(),
    )
    narrow_rows = [
        (*factor_level, n, None, effect, se)
        for factor_level, n, effect, se in narrow_estimates
    ]
    return (
        df.sparkSession.createDataFrame(narrow_rows, EFFECT_COLUMNS)
        .unionByName(
            wide_effects_df.select(
                lit(wide_factor).alias("factor"), "level", "n", "fit.*"
            ),
            allowMissingColumns=True,
        )
        .withColumn("intercept", lit(float(grand_means @ contrast)))
        .withColumns(
            {
                name: when(~isnan(lit(variance)), col(name))
                for name in ("intercept", "effect", "se")
            }
        )
    )


def _term_cell_mean(name: Column) -> Column:
    """Build a cell's (term, mean) struct, using the response mean or 1 for a factor-level indicator."""
    return struct(
        name.alias("term"),
        when(name == RESPONSE_TERM, col("mean")).otherwise(1.0).alias("mean"),
    )


def _term_mean_struct(summed: Column) -> Column:
    return struct(
        summed["term"].alias("term"), (summed["total"] / col("n")).alias("mean")
    )


def _compute_margins(levels_df: DataFrame) -> pd.DataFrame:
    """Collect each term's row count and marginal sums over the wide-factor levels in which it occurs."""
    n, mean = col("n"), col("mean")
    row_count = when(col("term") == RESPONSE_TERM, n).otherwise(
        F.round(n * mean).cast("bigint")
    )
    summands = {
        "n": row_count,
        "n_levels": lit(1),
        "inverse_sizes": 1 / n,
        "means": mean,
    }
    by_term = levels_df.select(n, inline("means")).groupBy("term")
    margins_df = by_term.agg(
        *(F.sum(value).alias(name) for name, value in summands.items())
    )
    margins_pdf = margins_df.limit(MAX_NARROW_LEVELS + 2).toPandas()
    if len(margins_pdf) > MAX_NARROW_LEVELS + 1:
        raise ValueError(
            f"Only one factor may be wide, but the others have over {MAX_NARROW_LEVELS} levels"
        )
    return margins_pdf.set_index("term").sort_index()


def _compute_cross_products(groups_df: DataFrame, term_names: pd.Index) -> np.ndarray:
    """Return the cross-product matrix of term means, weighted by row count and summed over all groups."""
    pairs_df = groups_df.withColumn("one", explode("means")).select(
        "n", "one", explode("means").alias("other")
    )
    sums_df = pairs_df.groupBy(
        col("one.term").alias("row"), col("other.term").alias("column")
    ).agg(F.sum(col("n") * col("one.mean") * col("other.mean")).alias("total"))
    sums_pdf = sums_df.toPandas()
    matrix = np.zeros((len(term_names), len(term_names)))
    matrix[
        term_names.get_indexer(sums_pdf["row"]),
        term_names.get_indexer(sums_pdf["column"]),
    ] = sums_pdf["total"]
    return matrix


def _solve_narrow_effects(
    within_scatter: np.ndarray, factors: list[str], n_rows: int, n_levels: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the narrow-factor effects, their unscaled covariance matrix and the residual variance.

    All are NaN if the system is rank-deficient or has no residual degrees of freedom.
    """
    indicators = [
        np.eye(len(factors))[:, np.equal(factors, factor)]
        for factor in dict.fromkeys(factors)
    ]
    sum_coding = np.hstack(
        [
            np.zeros((len(factors), 0)),
            *(indicator[:, :-1] - indicator[:, -1:] for indicator in indicators),
        ]
    )
    normal_matrix = sum_coding.T @ within_scatter[:-1, :-1] @ sum_coding
    residual_dof = n_rows - n_levels - sum_coding.shape[1]
    if (
        residual_dof <= 0
        or np.linalg.eigvalsh(normal_matrix).min(initial=np.inf) < 1e-12 * n_rows
    ):
        return (
            np.full(len(factors), np.nan),
            np.full((len(factors),) * 2, np.nan),
            np.nan,
        )
    covariance = sum_coding @ np.linalg.solve(normal_matrix, sum_coding.T)
    effects = covariance @ within_scatter[:-1, -1]
    return (
        effects,
        covariance,
        max(0.0, within_scatter[-1, -1] - effects @ within_scatter[:-1, -1])
        / residual_dof,
    )
