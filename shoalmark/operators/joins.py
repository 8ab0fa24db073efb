"""Lookup, interval and nearest-value joins."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    struct,
    when,
)

from shoalmark.functions.rules import all_of
from shoalmark.sources import materialize

BROADCAST_LIMIT_SETTING = "spark.shoalmark.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024

# Logical plan nodes that make input file size an unreliable estimate of output size.
EXPLODING_PLAN_NODES = {"Generate"}
REDUCING_PLAN_NODES = {"Aggregate", "Deduplicate", "GlobalLimit"}


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the DataFrame is within the broadcast size limit.

    Small inputs that are not exploded are assumed to stay small, and large inputs that are not reduced
    are assumed to stay large. Anything else is materialized first, to measure its size before the other
    side of the join is shuffled. A large DataFrame is returned without a hint and uses a shuffle join,
    where adaptive query execution (AQE) handles skewed keys.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    resizing_nodes = (
        EXPLODING_PLAN_NODES
        if _estimate_input_bytes(df) <= limit_bytes
        else REDUCING_PLAN_NODES
    )
    if resizing_nodes & _get_plan_node_names(df):
        df = materialize(df)
    return broadcast(df) if _estimate_input_bytes(df) <= limit_bytes else df


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to rows with potentially skewed keys.

    AQE only splits skewed partitions if both sides of the join come directly from a shuffle, so the
    partitioning left by the aggregation must be discarded.
    """
    return aggregated_df.hint("rebalance")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, as in a groupBy. Only the left key columns are kept."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_interval(
    df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    label_col: str,
    closed: str = "right",
) -> DataFrame:
    """Add to each row the lowest ``label_col`` among its key's intervals that contain ``value_col``.

    Intervals run from ``low`` to ``high``, and ``closed`` selects the inclusive bound. Each key's intervals
    (e.g. survey strata) are joined as a single array, which avoids row fan-out and re-aggregation.
    """
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")
    value = col(value_col)

    def contains_value(interval):
        if closed == "right":
            return (interval["low"] < value) & (value <= interval["high"])
        return (interval["low"] <= value) & (value < interval["high"])

    intervals_by_key_df = intervals_df.groupBy(*keys).agg(
        collect_list(struct(label_col, "low", "high")).alias("_intervals")
    )
    joined_df = df.join(broadcast_if_small(intervals_by_key_df), list(keys), "left")
    return joined_df.withColumn(
        label_col, array_min(F.filter("_intervals", contains_value)[label_col])
    ).drop("_intervals")


def join_nearest(
    df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    candidate_col: str,
) -> DataFrame:
    """Join each row to the nearest candidate for its key, adding a ``fraction`` of 1, or 0.5 each for a tie.

    Each candidate covers the range between the midpoints to its neighbours, so a range join finds the
    match without ranking candidates. Rows whose key has no candidates are dropped.
    """
    window = Window.partitionBy(*keys).orderBy(candidate_col)
    value = col(value_col)
    candidate = col(candidate_col)
    ranges_df = (
        candidates_df.select(*keys, candidate_col)
        .filter(candidate.isNotNull())
        .distinct()
        .withColumns(
            {
                "_from": coalesce(
                    (lag(candidate_col).over(window) + candidate) / 2,
                    lit(float("-inf")),
                ),
                "_to": coalesce(
                    (lead(candidate_col).over(window) + candidate) / 2,
                    lit(float("inf")),
                ),
            }
        )
    )
    is_tie = (value == col("_from")) | (value == col("_to"))
    return (
        df.join(ranges_df, list(keys))
        .filter(value.between(col("_from"), col("_to")))
        .withColumn("fraction", when(is_tie, 0.5).otherwise(1.0))
        .drop("_from", "_to")
    )


def fill_nulls_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    overwrite: bool = False,
) -> DataFrame:
    """Fill nulls in ``value_col`` from a lookup table with one row per key, and flag those rows as ``filled``.

    If ``overwrite`` is set, non-null lookup values also replace existing values.
    """
    fill_values_df = lookup_df.filter(col(value_col).isNotNull()).select(
        *keys, col(value_col).alias("_offered")
    )
    should_fill = col("_offered").isNotNull() & (
        lit(overwrite) | col(value_col).isNull()
    )
    return (
        df.join(broadcast_if_small(fill_values_df), list(keys), "left")
        .withColumns(
            {
                value_col: when(should_fill, col("_offered")).otherwise(col(value_col)),
                "filled": should_fill,
            }
        )
        .select(*df.columns, "filled")
    )


def _get_plan_node_names(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"^[ :+-]*(\w+)",
            df._jdf.queryExecution().analyzed().toString(),
            re.MULTILINE,
        )
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
