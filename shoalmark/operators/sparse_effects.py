"""Additive factor models in which every factor, such as vessel or fishing ground, can have high cardinality.

The normal equations are solved with a matrix-free conjugate gradient method. The unknowns are stored with
one row per *term* (a level of a factor). Matrix-vector products are computed by joining that table to the
*cells* (the observed combinations of levels) and summing by term. Only a few aggregates per iteration are
collected to the driver. The Chronopoulos and Gear (1989) recurrences are used, which need one pass per iteration.
Factors are joined one at a time, so the cells are shuffled only for factors too large to broadcast.

In sparse data some effects are not identifiable, as when a vessel fishes one ground that no other vessel uses.
A second system, the *probe*, detects these levels in the same passes. Its responses are generated from synthetic
effects, whose differences are recovered exactly where they are identifiable.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from shoalmark.functions.numbers import finite_or_null
from shoalmark.sources import Saver, materialize, shuffles_released, working_tables

FIT, PROBE = "fit", "probe"
UNKNOWN = ["system", "place", "term"]
VECTOR_COLUMNS = ("solution", "direction", "direction_product")


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge within the iteration limit."""


@dataclass(frozen=True)
class _ConjugateGradientStep:
    """One iteration's step ``length``, ``momentum`` (weight of the previous direction) and residual ``norm``."""

    length: float = 0.0
    momentum: float = 0.0
    norm: float = 0.0

    def following(self, norm: float, curvature: float) -> _ConjugateGradientStep:
        if not self.length:
            return _ConjugateGradientStep(norm / curvature, 0.0, norm)
        momentum = norm / self.norm
        return _ConjugateGradientStep(
            norm / (curvature - momentum * norm / self.length), momentum, norm
        )


def fit_sparse_effects(
    rows: DataFrame,
    response: str,
    factors: Sequence[str],
    tolerance: float = 1e-8,
    most_steps: int = 1000,
) -> DataFrame:
    """Fit an intercept plus additive effects by least squares, until no level's mean residual exceeds ``tolerance``.

    Returns one row per ``factor`` and ``level`` with its row count ``n``, the ``intercept`` and its ``effect``.
    The effect is null if it is not identifiable relative to the factor's most frequent level, and the remaining
    effects of a factor sum to zero. The intercept is null if the combination of most frequent levels has no
    unique fitted value. Rows with a null level, or without a finite response, are dropped.
    """
    spark = rows.sparkSession
    terms = {f"term_{i}": factor for i, factor in enumerate(factors)}
    with shuffles_released(spark), working_tables(spark) as save:
        cells = save(_aggregate_cells(rows, response, terms))
        return materialize(
            _centre_identifiable_effects(
                _solve_conjugate_gradient(
                    cells, list(terms), tolerance, most_steps, save
                ),
                math.sqrt(tolerance),
            )
        )


def _aggregate_cells(
    rows: DataFrame, response: str, terms: Mapping[str, str]
) -> DataFrame:
    """Compute each cell's row count ``n`` and ``total`` response for the fit and probe systems."""
    term_exprs = (
        concat_ws("=", lit(factor), factor).alias(name)
        for name, factor in terms.items()
    )
    totals = create_map(
        lit(FIT), "observed", lit(PROBE), col("n") * sum(map(_synthetic_effect, terms))
    )
    return (
        rows.filter(finite_or_null(col(response).cast("double")).isNotNull())
        .dropna(subset=list(terms.values()))
        .groupBy(*term_exprs)
        .agg(
            count("*").alias("n"), F.sum(col(response).cast("double")).alias("observed")
        )
        .select(*terms, "n", explode(totals).alias("system", "total"))
    )


def _solve_conjugate_gradient(
    cells: DataFrame,
    terms: Sequence[str],
    tolerance: float,
    most_steps: int,
    save: Saver,
) -> DataFrame:
    """Solve both systems for a ``solution`` per term. A converged system stays fixed while the other iterates."""
    totals = F.sum("n").alias("n"), F.sum("total").alias("residual")
    unknowns = save(
        _explode_by_term(cells, terms, "n", "total").groupBy(*UNKNOWN).agg(*totals)
    )
    term_counts = dict(unknowns.groupBy("place").count().collect())
    join_order = sorted(range(len(terms)), key=lambda i: -term_counts.get(i, 0))
    unknowns = unknowns.withColumns(dict.fromkeys(VECTOR_COLUMNS, lit(0.0)))
    aggregates = F.max(F.abs(_mean_residual())), *(
        F.sum(_mean_residual() * col(name)) for name in ("residual", "product")
    )
    steps = dict.fromkeys((FIT, PROBE), _ConjugateGradientStep())
    for _ in range(most_steps + 1):
        unknowns = save(_with_products(unknowns, cells, terms, join_order))
        for system, max_residual, norm, curvature in (
            unknowns.groupBy("system").agg(*aggregates).collect()
        ):
            steps[system] = (
                steps[system].following(norm, curvature)
                if max_residual > tolerance
                else _ConjugateGradientStep()
            )
        if not any(step.length for step in steps.values()):
            return unknowns
        unknowns = _apply_steps(unknowns, steps)
    raise ConvergenceError(
        f"Mean residuals are still above {tolerance} after {most_steps} steps"
    )


def _with_products(
    unknowns: DataFrame, cells: DataFrame, terms: Sequence[str], order: Sequence[int]
) -> DataFrame:
    """Set ``product`` to the normal matrix times the mean residuals, summed and merged in a single aggregation."""
    values = unknowns.select(*UNKNOWN, _mean_residual())
    for i in order:
        factor_values = (
            values.filter(f"place = {i}")
            .drop("place")
            .toDF("system", terms[i], f"value_{i}")
        )
        cells = cells.join(factor_values, ["system", terms[i]])
    product = col("n") * sum(col(f"value_{i}") for i in order)
    partial_products = _explode_by_term(cells, terms, product.alias("product"))
    return (
        partial_products.unionByName(unknowns.drop("product"), allowMissingColumns=True)
        .groupBy(*UNKNOWN)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "residual", "product", *VECTOR_COLUMNS)
            )
        )
    )


def _apply_steps(
    unknowns: DataFrame, steps: Mapping[str, _ConjugateGradientStep]
) -> DataFrame:
    length = _lookup_by_system({system: step.length for system, step in steps.items()})
    momentum = _lookup_by_system(
        {system: step.momentum for system, step in steps.items()}
    )
    direction = _mean_residual() + momentum * col("direction")
    direction_product = col("product") + momentum * col("direction_product")
    return unknowns.withColumns(
        {
            "direction": direction,
            "direction_product": direction_product,
            "solution": col("solution") + length * direction,
            "residual": col("residual") - length * direction_product,
        }
    )


def _centre_identifiable_effects(unknowns: DataFrame, slack: float) -> DataFrame:
    """Centre the effects whose probe ``shift`` matches that of their factor's most frequent level; null the rest."""
    solutions = (
        unknowns.groupBy("term", "n").pivot("system", [FIT, PROBE]).sum("solution")
    )
    term_parts = split("term", "=", 2)
    shift = col(PROBE) - _synthetic_effect("term")
    levels = solutions.select(
        term_parts[0].alias("factor"),
        term_parts[1].alias("level"),
        "n",
        FIT,
        shift.alias("shift"),
    )
    reference_shifts = levels.groupBy("factor").agg(
        max_by("shift", struct("n", "level")).alias("anchor")
    )
    identifiable_effect = when(F.abs(col("shift") - col("anchor")) <= slack, col(FIT))
    # The reference shifts and centres have one row per factor, so they are safe to broadcast.
    by_factor = levels.join(broadcast(reference_shifts), "factor").groupBy(
        "factor", "anchor"
    )
    centres = materialize(by_factor.agg(avg(identifiable_effect).alias("centre")))
    (intercept,) = centres.agg(
        when(F.abs(F.sum("anchor")) <= slack, F.sum("centre"))
    ).first()
    estimates = lit(intercept).cast("double").alias("intercept"), (
        identifiable_effect - col("centre")
    ).alias("effect")
    return levels.join(broadcast(centres), "factor").select(
        "factor", "level", "n", *estimates
    )


def _explode_by_term(
    cells: DataFrame, terms: Sequence[str], *values: Column | str
) -> DataFrame:
    """Explode each cell into one row per term, with ``values`` and the index of the term's factor in ``place``."""
    return cells.select(
        "system", *values, posexplode(array(*terms)).alias("place", "term")
    )


def _lookup_by_system(numbers: Mapping[str, float]) -> Column:
    """Look up the value for each row's system. Codegen would inline scalar literals and recompile every iteration."""
    return map_from_arrays(lit(list(numbers)), lit(list(numbers.values())))[
        col("system")
    ]


def _mean_residual() -> Column:
    return col("residual") / col("n")


def _synthetic_effect(term: str) -> Column:
    """Hash the term to a deterministic pseudo-random effect between -1 and 1."""
    return xxhash64(term) / 2.0**63
