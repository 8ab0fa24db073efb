"""Bounded nonlinear least squares, one curve per group.

Spark first aggregates the rows to a count, mean and sum of squared deviations per value of x. When x is
an integer age, this leaves at most a few hundred points per group regardless of row count. The fit is
unaffected, because the sum of squares decomposes exactly into within-age and between-age components.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, var_pop

from shoalmark.operators.regression import build_keyed_schema

STARTS_PER_WAVE = 24
MAX_DAMPING = 1e9

# A search has converged when the relative improvement from PATIENCE steps, or from another batch of
# starting points, is below MIN_IMPROVEMENT.
PATIENCE = 25
MIN_IMPROVEMENT = 1e-5

# A candidate is pruned if it would need more than this many steps to reach the best cost. The tolerance
# also grows by MIN_IMPROVEMENT over this many steps, so slow progress on a plateau eventually terminates.
HORIZON = 500

# Iteration limit. A search that has not converged by then raises an error.
HOPELESS_STEPS = 200_000


@dataclass(frozen=True)
class Curve:
    """A parametric model of y as a function of x.

    ``predict(x, *parameters)`` must broadcast over numpy arrays. ``starts(x, y, weight)`` returns initial
    parameter vectors, one per row; they should cover every basin that could contain the global minimum.
    """

    bounds: Mapping[str, tuple[float, float]]
    predict: Callable[..., np.ndarray]
    starts: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def aggregate_curve_points(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Aggregate rows to a count ``n``, mean ``y`` and sum of squared deviations ``scatter`` per group and discrete ``x``."""
    return (
        df.dropna(subset=[x_col, y_col])
        .groupBy(*keys, col(x_col).alias("x"))
        .agg(
            count("*").alias("n"),
            avg(y_col).alias("y"),
            (var_pop(y_col) * count("*")).alias("scatter"),
        )
    )


def fit_curves(
    points_df: DataFrame,
    keys: Sequence[str],
    curve: Curve,
    min_rows: int,
    min_points: int,
) -> DataFrame:
    """Fit the curve to each group from ``aggregate_curve_points`` that meets ``min_rows`` and ``min_points``.

    The result has the keys, ``n``, ``n_points``, a column per parameter and ``sse``, the sum of
    squared errors over the original rows.
    """
    result_cols = ["n", "n_points", *curve.bounds, "sse"]
    result_ddl = ", ".join(
        ["n bigint", "n_points int", *(f"{name} double" for name in result_cols[2:])]
    )

    def fit_group(key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(group_pdf) >= min_points and group_pdf["n"].sum() >= min_rows:
            x, y, weights = (
                group_pdf.sort_values("x")[["x", "y", "n"]].to_numpy(dtype=float).T
            )
            params, between_sse = fit_least_squares(curve, x, y, weights)
            results.append(
                [
                    *key,
                    group_pdf["n"].sum(),
                    len(group_pdf),
                    *params,
                    between_sse + group_pdf["scatter"].sum(),
                ]
            )
        return pd.DataFrame(results, columns=[*keys, *result_cols])

    # The data is small but expensive to fit, so repartition explicitly to stop AQE coalescing it into one task.
    n_partitions = points_df.sparkSession.sparkContext.defaultParallelism
    return (
        points_df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(fit_group, build_keyed_schema(points_df, keys, result_ddl))
    )


def build_parameter_grid(*axes: np.ndarray) -> np.ndarray:
    """Return the Cartesian product of the axes, one combination per row."""
    return np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, len(axes))


def fit_least_squares(
    curve: Curve, x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the best-fit parameters within bounds and their weighted sum of squared errors.

    Starting points are optimised in batches. Each batch takes the best remaining candidates overall, plus the
    best remaining one from each segment of the list. The search stops at the first batch that does not improve the fit.
    """
    lower, upper = np.array(list(curve.bounds.values()), dtype=float).T

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            residuals = curve.predict(x, *np.moveaxis(params, -1, 0)[..., None]) - y
        return np.clip(np.nan_to_num(residuals, nan=1e30), -1e30, 1e30) * np.sqrt(
            weights
        )

    # Ignore improvements within floating-point error, so that the search terminates on a perfect fit.
    abs_tol = 1e-14 * (weights @ np.square(y) + 1)
    initial_params = np.clip(np.nan_to_num(curve.starts(x, y, weights)), lower, upper)
    pending = np.argsort(
        np.square(compute_residuals(initial_params)).sum(axis=-1), kind="stable"
    )
    best_params, best_cost = None, np.inf
    while len(pending):
        _, best_per_segment = np.unique(
            pending * STARTS_PER_WAVE // len(initial_params), return_index=True
        )
        batch = np.union1d(
            np.arange(min(STARTS_PER_WAVE, len(pending))), best_per_segment
        )
        fitted_params, costs = _run_levenberg_marquardt(
            compute_residuals, initial_params[pending[batch]], lower, upper, abs_tol
        )
        if not costs.min() < best_cost * (1 - MIN_IMPROVEMENT) - abs_tol:
            break
        best_params = fitted_params[costs.argmin()]
        best_cost = costs.min()
        pending = np.delete(pending, batch)
    return best_params, float(best_cost)


def _run_levenberg_marquardt(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    abs_tol: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised Levenberg-Marquardt from all starting points until each has converged or been pruned."""
    params = initial_params.copy()
    costs = np.square(residual_fn(initial_params)).sum(axis=-1)
    damping = np.full(len(params), 1e-3)
    active = np.arange(len(params))
    for n_steps in range(0, HOPELESS_STEPS, PATIENCE):
        previous_costs = costs[active]
        for _ in range(PATIENCE):
            trial_params = _damped_step(
                residual_fn, params[active], damping[active], lower, upper
            )
            trial_costs = np.square(residual_fn(trial_params)).sum(axis=-1)
            improved = trial_costs < costs[active] * (1 - 1e-12)
            params[active[improved]], costs[active[improved]] = (
                trial_params[improved],
                trial_costs[improved],
            )
            damping[active] = np.clip(
                damping[active] * np.where(improved, 1 / 5, 4), 1e-12, MAX_DAMPING
            )
        improvements = previous_costs - costs[active]
        can_reach_best = (
            costs[active] - improvements * HORIZON / PATIENCE <= costs.min()
        )
        active = active[
            (
                improvements
                > MIN_IMPROVEMENT * (1 + n_steps / HORIZON) * previous_costs + abs_tol
            )
            & can_reach_best
        ]
        if not len(active):
            return params, costs
    raise ArithmeticError(f"A curve fit has not converged in {HOPELESS_STEPS} steps")


def _damped_step(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    damping: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Return each candidate's parameters after one damped step. Parameters at an active bound are held fixed."""
    identity = np.eye(len(lower))
    residuals = residual_fn(params)
    diff_step = 1e-7 * (np.abs(params) + 1e-3)
    jacobian = (
        residual_fn(params[:, None] + diff_step[..., None] * identity)
        - residuals[:, None]
    ) / diff_step[..., None]
    gradient = np.einsum("spn,sn->sp", jacobian, residuals)
    is_free = ~(
        ((params <= lower) & (gradient > 0)) | ((params >= upper) & (gradient < 0))
    )
    scale = is_free / np.maximum(np.linalg.norm(jacobian, axis=-1), 1e-100)
    scaled_jacobian = jacobian * scale[..., None]
    normal_matrix = (
        scaled_jacobian @ scaled_jacobian.swapaxes(1, 2)
        + damping[:, None, None] * identity
    )
    return np.clip(
        params
        - scale * np.linalg.solve(normal_matrix, (scale * gradient)[..., None])[..., 0],
        lower,
        upper,
    )
