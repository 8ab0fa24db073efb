"""Column expressions for root finding and minimisation of univariate functions with multiple roots or minima.

The function may reference other columns, so each row is solved independently. A grid search finds the
candidates and array aggregates refine them all, in the JVM and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    get,
    greatest,
    least,
    signum,
    struct,
    transform,
    when,
    zip_with,
)

from shoalmark.functions.rules import literal_array

ColumnFunction = Callable[[Column], Column]

# A function is approximately quadratic near a minimum, so a minimum can be located to half as many digits as a root.
ROOT_BISECTION_STEPS = 44
MINIMIZATION_STEPS = 22


def find_roots(func: ColumnFunction, grid: Sequence[float]) -> Column:
    """Return an array with one root per sign change on an ascending grid. Zeros without a sign change are ignored."""

    def make_bracket(low: Column, high: Column) -> Column:
        sign = signum(low["value"])
        bracket = struct(
            low["x"].alias("low"),
            (high["x"] - low["x"]).alias("width"),
            sign.alias("sign"),
        )
        return when(sign == -signum(high["value"]), bracket)

    def find_brackets(points: Column) -> Column:
        return array_compact(
            zip_with(points, F.slice(points, 2, len(grid)), make_bracket)
        )

    def bisect(bracket: Column) -> Column:
        def update_lower_bound(low: Column, fraction: Column) -> Column:
            midpoint = low + fraction * bracket["width"]
            return when(signum(func(midpoint)) == bracket["sign"], midpoint).otherwise(
                low
            )

        return aggregate(
            _halving_step_sizes(ROOT_BISECTION_STEPS),
            bracket["low"],
            update_lower_bound,
        )

    nonzero_points = F.filter(
        _evaluate_on_grid(func, grid), lambda point: F.abs(signum(point["value"])) == 1
    )
    return transform(evaluate_once(nonzero_points, find_brackets), bisect)


def find_minimum(func: ColumnFunction, grid: Sequence[float]) -> Column:
    """Return the ``x`` and ``value`` of the minimum within an ascending grid, breaking ties by smallest ``x``.

    Every local minimum on the grid is refined, since the lowest grid point may not be near the global minimum.
    """

    def find_brackets(points: Column) -> Column:
        def make_bracket(point: Column, index: Column) -> Column:
            left, right = (
                coalesce(get(points, index + offset), point) for offset in (-1, 1)
            )
            is_local_min = ((index == 0) | (point["value"] < left["value"])) & (
                point["value"] <= right["value"]
            )
            return when(
                is_local_min,
                struct(
                    point.alias("start"),
                    left["x"].alias("low"),
                    right["x"].alias("high"),
                ),
            )

        return array_compact(transform(points, make_bracket))

    def refine_minimum(bracket: Column) -> Column:
        low, high = bracket["low"], bracket["high"]

        def update_best(best: Column, fraction: Column) -> Column:
            step = fraction * (high - low)
            candidates = array(
                greatest(best["x"] - step, low), least(best["x"] + step, high)
            )
            return least(
                best, array_min(transform(candidates, lambda x: _evaluate_at(func, x)))
            )

        return aggregate(
            _halving_step_sizes(MINIMIZATION_STEPS), bracket["start"], update_best
        )

    return array_min(
        transform(
            evaluate_once(_evaluate_on_grid(func, grid), find_brackets), refine_minimum
        )
    )


def evaluate_once(value: Column, func: ColumnFunction) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it only once however often it is referenced."""
    return transform(array(value), func)[0]


def _evaluate_at(func: ColumnFunction, x: Column) -> Column:
    return struct(func(x).alias("value"), x.alias("x"))


def _evaluate_on_grid(func: ColumnFunction, grid: Sequence[float]) -> Column:
    return transform(literal_array(map(float, grid)), lambda x: _evaluate_at(func, x))


def _halving_step_sizes(num_steps: int) -> Column:
    return literal_array(0.5**power for power in range(1, num_steps + 1))
