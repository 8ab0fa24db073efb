"""Fit a bounded model to one group's observed proportions by maximising the Dirichlet likelihood.

Spark aggregates each group to proportions over a few dozen classes, and groups are fitted in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps parameter vectors (one per row) to per-class Dirichlet concentrations and their Jacobian.
Model = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# A candidate has converged when PATIENCE steps reduce the loss by less than MIN_IMPROVEMENT.
PATIENCE = 10
MIN_IMPROVEMENT = 1e-3

# Stirling's series is accurate to about 1e-10 for arguments at least this large.
GAMMA_RECURRENCE_SHIFT = 9


def fit_dirichlet(
    observed: np.ndarray,
    model: Model,
    initial_params: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run multi-start damped Fisher scoring and return the best parameters and their negative log-likelihood."""

    def evaluate(params: np.ndarray) -> list[np.ndarray]:
        concentrations, jacobian = model(params)
        class_terms = log_gamma_with_derivatives(concentrations)
        total_terms = log_gamma_with_derivatives(
            concentrations.sum(axis=1, keepdims=True)
        )
        loss = (class_terms[0] - (concentrations - 1) * np.log(observed)).sum(
            axis=1
        ) - total_terms[0][:, 0]
        gradient = np.einsum(
            "spc,sc->sp", jacobian, class_terms[1] - total_terms[1] - np.log(observed)
        )
        rank_one_factor = (
            jacobian.sum(axis=2, keepdims=True) * np.sqrt(total_terms[2])[:, None]
        )
        fisher_info = (
            jacobian * class_terms[2][:, None]
        ) @ jacobian.mT - rank_one_factor @ rank_one_factor.mT
        return [params, loss, gradient, fisher_info]

    params, losses, gradients, fisher_matrices = state = evaluate(
        np.clip(initial_params, lower, upper)
    )
    damping = np.full(len(params), 0.1)
    active = np.arange(len(params))
    while len(active):
        previous_losses = losses[active]
        for _ in range(PATIENCE):
            active_params, gradient, fisher_info = (
                params[active],
                gradients[active],
                fisher_matrices[active],
            )
            # Parameters at an active bound are held fixed.
            is_free = ~(
                ((active_params <= lower) & (gradient > 0))
                | ((active_params >= upper) & (gradient < 0))
            )
            scale = is_free / np.sqrt(
                np.abs(fisher_info.diagonal(axis1=1, axis2=2)) + (upper - lower) ** -2.0
            )
            damped_info = fisher_info * scale[:, :, None] * scale[:, None] + damping[
                active, None, None
            ] * np.eye(len(lower))
            step = (
                scale
                * np.linalg.solve(damped_info, (scale * gradient)[..., None])[..., 0]
            )
            trial_state = evaluate(np.clip(active_params - step, lower, upper))
            improved = trial_state[1] < losses[active]
            for current_values, trial_values in zip(state, trial_state):
                current_values[active[improved]] = trial_values[improved]
            damping[active] = np.clip(
                damping[active] * np.where(improved, 1 / 4, 8), 1e-6, 1e9
            )
        active = active[previous_losses - losses[active] > MIN_IMPROVEMENT]
    return params[losses.argmin()], float(losses.min())


def log_gamma_with_derivatives(
    x: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-gamma and its first two derivatives (digamma and trigamma) for positive ``x``."""
    recurrence_terms = np.add.outer(np.arange(GAMMA_RECURRENCE_SHIFT), x)
    shifted_x = x + GAMMA_RECURRENCE_SHIFT
    t = 1 / shifted_x
    t2 = 1 / (shifted_x * shifted_x)
    reciprocals = 1 / recurrence_terms
    log_gamma = (
        (shifted_x - 0.5) * np.log(shifted_x)
        - shifted_x
        + np.log(2 * np.pi) / 2
        + t * (1 / 12 - t2 * (1 / 360 - t2 / 1260))
    )
    digamma = np.log(shifted_x) - t / 2 - t2 * (1 / 12 - t2 * (1 / 120 - t2 / 252))
    trigamma = t + t2 / 2 + t * t2 * (1 / 6 - t2 * (1 / 30 - t2 / 42))
    return (
        log_gamma - np.log(recurrence_terms.prod(axis=0)),
        digamma - reciprocals.sum(axis=0),
        trigamma + np.square(reciprocals).sum(axis=0),
    )
