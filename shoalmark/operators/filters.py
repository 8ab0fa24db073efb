"""Row filters whose conditions depend on other rows.

These filters aggregate first and join the result back, so a heavily skewed level is never sorted or
buffered by a single task.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, min_by, posexplode, struct

from shoalmark.functions.text import null_if_empty
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.sources import materialize


def filter_allowed_values(
    df: DataFrame, **allowed_values: Collection | None
) -> DataFrame:
    """Keep rows whose columns hold allowed values. A filter is skipped if it is None or its column is missing."""
    for name, values in allowed_values.items():
        if values is not None and name in df.columns:
            df = df.filter(col(name).isin(list(values)))
    return df


def drop_rare_levels(
    df: DataFrame, factors: Sequence[str], at_least: int = 3
) -> DataFrame:
    """Drop rows where any factor's level is null, empty or occurs in fewer than ``at_least`` rows.

    All factors are counted in one pass, before any rows are dropped.
    """
    levels = array(*(null_if_empty(col(factor).cast("string")) for factor in factors))
    counts_df = (
        df.select(posexplode(levels).alias("_factor", "_level"))
        .groupBy("_factor", "_level")
        .count()
    )
    frequent_levels_df = materialize(counts_df.filter(col("count") >= at_least))
    for index, factor in enumerate(factors):
        allowed_levels_df = broadcast_if_small(
            frequent_levels_df.filter(col("_factor") == index)
        )
        df = df.join(
            allowed_levels_df, col(factor).cast("string") == col("_level"), "left_semi"
        )
    return df


def keep_major_levels(
    df: DataFrame, factor: str, value_col: str, min_share: float
) -> DataFrame:
    """Keep rows whose ``factor`` level accounts for at least ``min_share`` of the ``value_col`` total."""
    totals_df = materialize(df.groupBy(factor).agg(F.sum(value_col).alias("_total")))
    major_levels_df = totals_df.filter(
        col("_total") >= min_share * totals_df.agg(F.sum("_total")).scalar()
    )
    return df.join(broadcast_if_small(major_levels_df), factor, "left_semi")


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *agg_exprs: Column,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and appending any per-key ``agg_exprs``."""
    non_key_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*non_key_cols), struct(*order_by)).alias("_first")
    grouped_df = df.groupBy(*keys).agg(first_row, *agg_exprs)
    original_cols = [
        col(name) if name in keys else col("_first")[name].alias(name)
        for name in df.columns
    ]
    return grouped_df.select(*original_cols, *grouped_df.columns[len(keys) + 1 :])
