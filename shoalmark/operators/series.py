"""Smoothing of irregular daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)


def stepped_moving_average(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: int = 270,
    step_days: int = 10,
) -> DataFrame:
    """Average a series with one row per day over sliding windows that step back from its last date.

    Only windows that start after the series' first date are included. The result has one row per
    non-empty window: ``window_end``, ``n_days`` with data, the ``last_day`` with data, and the ``mean``.
    """
    series_window = Window.partitionBy(*keys)
    with_bounds = df.dropna(subset=[date_col, value_col]).withColumns(
        {
            "_first": F.min(date_col).over(series_window),
            "_last": F.max(date_col).over(series_window),
        }
    )
    days_before_end = datediff("_last", date_col)
    n_windows = ceil((datediff("_last", "_first") - window_days) / step_days)
    min_index = greatest(ceil((days_before_end - window_days + 1) / step_days), lit(0))
    max_index = least(floor(days_before_end / step_days), n_windows - 1)
    return (
        with_bounds.withColumn(
            "_window",
            explode(when(min_index <= max_index, sequence(min_index, max_index))),
        )
        .groupBy(
            *keys,
            date_sub("_last", (col("_window") * step_days).cast("int")).alias(
                "window_end"
            ),
        )
        .agg(
            count("*").cast("int").alias("n_days"),
            F.max(date_col).alias("last_day"),
            avg(value_col).alias("mean"),
        )
    )
