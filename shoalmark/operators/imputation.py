"""Impute missing measurements with group means, falling back to progressively coarser groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from shoalmark.functions.numbers import positive_or_null, ratio
from shoalmark.operators.joins import broadcast_if_small, join_null_safe


def fill_with_group_means(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    subgroup_keys: Sequence[str] = (),
) -> DataFrame:
    """Replace null and nonpositive values with the mean of the positive values in the finest group that has any.

    The finest grouping uses ``keys`` and all ``subgroup_keys``. Each fallback level drops the last remaining
    subgroup key. Key matching is null-safe. Sums and counts are aggregated once, at the finest level.
    """
    all_keys = [*keys, *subgroup_keys]
    fallback_windows = [
        Window.partitionBy(*all_keys[:depth])
        for depth in range(len(all_keys), len(keys) - 1, -1)
    ]
    totals_df = df.groupBy(*all_keys).agg(
        *(F.sum(positive_or_null(name)).alias(f"_sum_{name}") for name in columns),
        *(count(positive_or_null(name)).alias(f"_count_{name}") for name in columns),
    )

    def coalesce_means(name: str) -> Column:
        means = (
            ratio(
                F.sum(f"_sum_{name}").over(window), F.sum(f"_count_{name}").over(window)
            )
            for window in fallback_windows
        )
        return coalesce(*means).alias(f"_mean_{name}")

    means_df = totals_df.repartition(*keys).select(
        *all_keys, *map(coalesce_means, columns)
    )
    return (
        join_null_safe(df, broadcast_if_small(means_df), all_keys)
        .withColumns(
            {
                name: coalesce(positive_or_null(name), f"_mean_{name}")
                for name in columns
            }
        )
        .select(*df.columns)
    )
