"""Robust local regression, or loess (Cleveland, 1979), implemented with a self-join and weighted sums.

Intended for any number of aggregated series, such as a value by age for each species. A point's
k nearest neighbours lie within k ranks on either side, so they can be found by joining on rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    row_number,
    sequence,
    when,
)

from shoalmark.functions.numbers import finite_or_null, ratio
from shoalmark.operators.joins import join_null_safe
from shoalmark.sources import materialize

# A point gets zero weight once its absolute residual reaches this multiple of the median absolute residual.
OUTLIER_MAD_MULTIPLIER = 6

# Lower bound on the median residual, so that rounding errors in an exact fit are not treated as outliers.
MIN_MEDIAN_RESIDUAL = 1e-6


def robust_loess(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    span: float = 0.5,
    n_iterations: int = 4,
    output_col: str = "fit",
) -> DataFrame:
    """Smooth each series, returning the keys, ``x``, ``y`` and local linear fit of every finite point.

    Each fit uses the nearest ``span`` fraction of the series, including the point itself, with tricube
    weights that reach 0 at the farthest neighbour. The series is fitted ``n_iterations`` times, with
    bisquare weights from the previous residuals after the first. A point keeps its previous fit,
    initially ``y``, if its neighbours with positive weight have fewer than two distinct ``x`` values.
    """
    if not 0 < span <= 1 or n_iterations < 1:
        raise ValueError(
            "A smoother needs a span above 0 and up to 1, and at least one fit"
        )
    series_window = Window.partitionBy(*keys)
    ranked = materialize(
        points.filter(
            finite_or_null(x).isNotNull() & finite_or_null(y).isNotNull()
        ).select(
            *keys,
            col(x).alias("_x"),
            col(y).cast("double").alias("_y"),
            row_number().over(series_window.orderBy(x, y)).alias("_rank"),
            count("*").over(series_window).alias("_n"),
        )
    )
    neighbours = materialize(_join_neighbours(ranked, keys, span))

    abs_residual = F.abs(col("_y") - col("_fit"))
    cutoff = OUTLIER_MAD_MULTIPLIER * greatest(
        median(abs_residual).over(series_window), lit(MIN_MEDIAN_RESIDUAL)
    )
    robustness_weight = (1 - least(abs_residual / cutoff, lit(1.0)) ** 2) ** 2
    fitted = _fit_local_regressions(
        neighbours,
        ranked.withColumns({"_fit": col("_y"), "_robustness": lit(1.0)}),
        keys,
    )
    for _ in range(n_iterations - 1):
        fitted = _fit_local_regressions(
            neighbours, fitted.withColumn("_robustness", robustness_weight), keys
        )
    return fitted.select(
        *keys, col("_x").alias(x), col("_y").alias(y), col("_fit").alias(output_col)
    )


def _join_neighbours(ranked: DataFrame, keys: Sequence[str], span: float) -> DataFrame:
    """Join each ``_target`` to itself and its neighbours by ``_rank``, adding ``_offset`` and weight ``_closeness``."""
    k = col("_reach")
    rank = col("_rank")
    distance = F.abs("_offset")
    candidate_ranks = sequence(
        greatest(rank - k + 1, lit(1)), least(rank + k - 1, col("_n"))
    )
    targets = ranked.withColumn(
        "_reach", greatest(floor(F.round(span * col("_n"), 9)), lit(1))
    ).select(
        *keys,
        "_reach",
        rank.alias("_target"),
        col("_x").alias("_origin"),
        explode(candidate_ranks).alias("_rank"),
    )
    target_window = Window.partitionBy(*keys, "_target")
    is_neighbour = row_number().over(target_window.orderBy(distance)) <= k
    tricube_weight = (1 - ratio(distance, "_radius", 0.0) ** 3) ** 3
    return (
        join_null_safe(targets, ranked, [*keys, "_rank"])
        .withColumn("_offset", col("_x").cast("double") - col("_origin"))
        .withColumn("_near", when(is_neighbour, distance))
        .withColumn("_radius", F.max("_near").over(target_window))
        .filter((distance < col("_radius")) | (distance == 0))
        .select(
            *keys, "_target", "_rank", "_offset", tricube_weight.alias("_closeness")
        )
    )


def _fit_local_regressions(
    neighbours: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run one loess iteration to update ``_fit``. Sums are centred on the weighted means to preserve precision."""
    weight = col("_closeness") * col("_robustness")
    target_window = Window.partitionBy(*keys, "_target")
    weighted_means = {
        f"{name}_mean": ratio(
            F.sum(weight * col(name)).over(target_window),
            F.sum(weight).over(target_window),
        )
        for name in ("_offset", "_y")
    }
    dx, dy = (col(name) - col(f"{name}_mean") for name in ("_offset", "_y"))
    prediction = F.max("_y_mean") - F.max("_offset_mean") * ratio(
        F.sum(weight * dx * dy), F.sum(weight * dx * dx)
    )
    active_offset = when(weight > 0, col("_offset"))
    aggregates = {
        name: F.max(when(col("_rank") == col("_target"), col(name)))
        for name in ("_x", "_y", "_fit")
    }
    aggregates["_fit"] = when(
        F.min(active_offset) < F.max(active_offset), prediction
    ).otherwise(aggregates["_fit"])
    return (
        join_null_safe(neighbours, points, [*keys, "_rank"])
        .withColumns(weighted_means)
        .groupBy(*keys, "_target")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumnRenamed("_target", "_rank")
    )
