"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task. Instead, a first pass uses
approximate percentiles to bracket each requested quantile narrowly. A second pass counts each distinct
value inside the brackets and aggregates each gap between them to one row, leaving few rows to sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.rules import any_of
from shoalmark.operators.joins import broadcast_if_small, join_null_safe
from shoalmark.operators.ordering import add_running_total
from shoalmark.sources import materialize

INTERVAL = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
BOX = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}

# The quantile sketch has a relative rank error of at most 1 / accuracy. Brackets allow twice that.
SKETCH_ACCURACY = 2000
BRACKET_MARGIN = 2 / SKETCH_ACCURACY


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of each group's non-null values, interpolating linearly at position p * (n - 1).

    The result has the keys, ``n``, ``mean``, a column for each of ``quantiles`` and ``n_outside``, the
    number of values strictly below the lowest quantile or above the highest. ``df`` is read twice.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        *keys, col(value_col).cast("double").alias("_value")
    )
    buckets = _bucket_by_brackets(values, keys, list(quantiles.values()))
    ranked = add_running_total(
        buckets, keys, ["_least"], col("_count"), "_through"
    ).withColumns(
        {"_first": col("_through") - col("_count"), "_last": col("_through") - 1}
    )
    is_below = col("_last") < ceil(_position(min(quantiles.values())))
    is_above = col("_first") > floor(_position(max(quantiles.values())))
    return ranked.groupBy(*keys, "n").agg(
        (F.sum("_sum") / col("n")).alias("mean"),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        total("_count", is_below | is_above).alias("n_outside"),
    )


def compute_boxplot_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the five box plot quantiles, with whiskers at 5% and 95%, and the ``notch`` half-width."""
    stats = compute_exact_quantiles(df, keys, value_col, BOX)
    notch = 1.58 * (col("q75") - col("q25")) / sqrt("n")
    return stats.select(*keys, "n", "mean", *BOX, notch.alias("notch"), "n_outside")


def _bucket_by_brackets(
    values: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Aggregate to one row per distinct value within a bracket, and one per gap between brackets."""
    percentages = [
        min(1.0, max(0.0, quantile + sign * BRACKET_MARGIN))
        for quantile in quantiles
        for sign in (-1, 1)
    ]
    # The sketch depends on merge order. Materialize it so that all rows of a group get the same brackets.
    brackets = materialize(
        values.groupBy(*keys).agg(
            count("*").alias("n"),
            percentile_approx("_value", percentages, SKETCH_ACCURACY).alias("_ends"),
        )
    )
    value = col("_value")
    bounds = [
        (col("_ends")[2 * i], col("_ends")[2 * i + 1]) for i in range(len(quantiles))
    ]
    in_bracket = any_of(value.between(low, high) for low, high in bounds)
    gap_index = sum((value > high).cast("int") for _, high in bounds)
    return (
        join_null_safe(values, broadcast_if_small(brackets), keys)
        .groupBy(
            *keys,
            "n",
            when(in_bracket, value).alias("_bracketed"),
            gap_index.alias("_gap"),
        )
        .agg(
            count("*").alias("_count"),
            F.sum(value).alias("_sum"),
            F.min(value).alias("_least"),
            F.max(value).alias("_greatest"),
        )
        .drop("_bracketed", "_gap")
    )


def _position(quantile: float) -> Column:
    """Return a quantile's zero-based position in the sorted values. Decimals keep integer positions exact."""
    return lit(Decimal(f"{quantile:.12f}")) * (col("n") - 1)


def _value_at_rank(rank: Column) -> Column:
    """Return the value at ``rank``. Requested ranks are in or next to a bracket, so a gap's min and max suffice."""
    first_rank = col("_first")
    last_rank = col("_last")
    return F.max(
        when(rank == first_rank, col("_least")).when(
            rank.between(first_rank, last_rank), col("_greatest")
        )
    )


def _interpolate_quantile(quantile: float) -> Column:
    position = _position(quantile)
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return lower + (position - floor(position)).cast("double") * (upper - lower)
