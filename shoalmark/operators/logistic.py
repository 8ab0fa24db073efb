"""Maximum-likelihood logistic regression, one model per group.

Rows with identical predictors are first aggregated into binomial counts. All groups are then fitted
together with Newton's method, using one aggregation per iteration over the groups that have not converged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    pandas_udf,
)

from shoalmark.operators.joins import broadcast_if_small, join_null_safe
from shoalmark.operators.regression import COLLINEARITY_TOLERANCE
from shoalmark.sources import materialize

# A fit has converged when its step size, relative to the coefficients, is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-7

# A relative step above the threshold that improves deviance by less than the tolerance means no finite maximum exists.
DIVERGENCE_STEP_THRESHOLD = 1e-3
DEVIANCE_TOLERANCE = 1e-11

# Iteration limit. Newton's method needs a few dozen iterations at most, so reaching it is an error.
HOPELESS_STEPS = 200

# Per-group solver state: the next coefficients to evaluate, the best so far, their deviance and a completion flag.
SOLVER_STATE_SCHEMA = (
    "trial array<double>, best array<double>, deviance double, done boolean"
)


def fit_logistic_regressions(
    df: DataFrame, keys: Sequence[str], outcome_col: str, predictor_cols: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression with an intercept for each group, ignoring rows with missing values.

    ``outcome_col`` must be boolean. Returns the keys, ``n``, ``n_true``, ``intercept``, an array of
    ``slopes`` and ``deviance``. The last three are null if the predictors are collinear, or if
    separation of the outcomes makes the coefficients diverge.
    """
    counts_df = materialize(
        df.dropna(subset=[outcome_col, *predictor_cols])
        .groupBy(
            *keys, *(col(name).cast("double").alias(name) for name in predictor_cols)
        )
        .agg(count("*").alias("_trials"), count_if(outcome_col).alias("_successes"))
    )
    group_stats_df = materialize(
        counts_df.groupBy(*keys).agg(
            F.sum("_trials").alias("n"),
            F.sum("_successes").alias("n_true"),
            array(*(avg(name) for name in predictor_cols)).alias("_centre"),
        )
    )
    centred_predictors = [
        col(name) - col("_centre")[i] for i, name in enumerate(predictor_cols)
    ]
    design_df = join_null_safe(
        counts_df, broadcast_if_small(group_stats_df), keys
    ).select(
        *keys,
        "_trials",
        "_successes",
        array(lit(1.0), *centred_predictors).alias("_terms"),
    )
    fits_df = _run_newton_solver(
        materialize(design_df), group_stats_df.select(*keys), len(predictor_cols) + 1
    )

    coefs = col("best")
    intercept = coefs[0] - sum(
        coefs[i + 1] * col("_centre")[i] for i in range(len(predictor_cols))
    )
    slopes = F.slice(coefs, 2, len(predictor_cols))
    return join_null_safe(fits_df, broadcast_if_small(group_stats_df), keys).select(
        *keys,
        "n",
        "n_true",
        intercept.alias("intercept"),
        slopes.alias("slopes"),
        "deviance",
    )


def _run_newton_solver(
    design_df: DataFrame, groups_df: DataFrame, n_coefs: int
) -> DataFrame:
    keys = groups_df.columns
    terms = [col("_terms")[i] for i in range(n_coefs)]
    log_odds = col("_odds")
    successes = col("_successes")
    failures = col("_trials") - col("_successes")
    softplus = log1p(exp(-F.abs(log_odds)))
    log_p = least(log_odds, lit(0.0)) - softplus
    log_q = least(-log_odds, lit(0.0)) - softplus
    p, q = exp(log_p), exp(log_q)
    agg_exprs = [
        F.sum(-2 * (successes * log_p + failures * log_q)).alias("found"),
        array(*(F.sum(term * (successes * q - failures * p)) for term in terms)).alias(
            "score"
        ),
        array(
            *(F.sum(a * b * col("_trials") * p * q) for a in terms for b in terms)
        ).alias("information"),
    ]

    @pandas_udf(SOLVER_STATE_SCHEMA)
    def update_state(*state: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_update_solver_state(*row) for row in zip(*state)],
            columns=["trial", "best", "deviance", "done"],
        )

    initial_coefs = lit([0.0] * n_coefs)
    state_df = groups_df.withColumns(
        {
            "trial": initial_coefs,
            "best": initial_coefs,
            "deviance": lit(np.inf),
            "done": lit(False),
        }
    )
    for _ in range(HOPELESS_STEPS):
        active_df = state_df.where(~col("done"))
        if active_df.isEmpty():
            return state_df
        evaluated_df = (
            join_null_safe(design_df, broadcast_if_small(active_df), keys)
            .withColumn(
                "_odds", sum(term * col("trial")[i] for i, term in enumerate(terms))
            )
            .groupBy(*keys, "trial", "best", "deviance")
            .agg(*agg_exprs)
        )
        updated_df = evaluated_df.withColumn(
            "_state",
            update_state("trial", "best", "deviance", "found", "score", "information"),
        )
        state_df = materialize(
            updated_df.select(*keys, "_state.*").unionByName(state_df.where("done"))
        )
    raise ArithmeticError(
        f"A logistic regression has not converged in {HOPELESS_STEPS} steps"
    )


def _update_solver_state(
    trial_coefs, best_coefs, best_deviance, trial_deviance, score, information
) -> tuple:
    """Return the next solver state, given the deviance, score and Fisher information at ``trial_coefs``."""
    failed_state = None, None, None, True
    if not trial_deviance <= best_deviance * (1 + 1e-10):
        return (trial_coefs + best_coefs) / 2, best_coefs, best_deviance, False
    information = np.reshape(information, (len(trial_coefs), len(trial_coefs)))
    scale = np.sqrt(np.diag(information))
    if (
        not scale.all()
        or np.linalg.eigvalsh(information / np.outer(scale, scale))[0]
        < COLLINEARITY_TOLERANCE
    ):
        return failed_state
    newton_step = np.linalg.solve(information, score)
    relative_step = np.max(np.abs(newton_step) / (1 + np.abs(trial_coefs)))
    if relative_step <= CONVERGENCE_TOLERANCE:
        return None, trial_coefs + newton_step, trial_deviance, True
    if (
        relative_step > DIVERGENCE_STEP_THRESHOLD
        and score @ newton_step < DEVIANCE_TOLERANCE
    ):
        return failed_state
    return trial_coefs + newton_step, trial_coefs, trial_deviance, False
