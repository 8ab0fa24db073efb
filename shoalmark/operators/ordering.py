"""Ranks and running totals within groups of any size.

Unlike a plain window function, these operators avoid sorting an entire group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shoalmark.functions.numbers import zero_if_null
from shoalmark.operators.joins import join_null_safe
from shoalmark.sources import materialize


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    The data is range-partitioned into roughly equal parts, so a large group can span many partitions.
    Each partition's running total is offset by the group's total from earlier partitions. Rows that tie
    on the sort order share a partition, so aggregate exact duplicates first and use their count as the weight.
    """
    # Range boundaries are sampled, so materialize to keep the partitions stable across task retries.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # This window processes only one subtotal per partition, even when the whole table is one group.
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *keys, "_slice", F.sum("_subtotal").over(offset_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can have an offset, so the broadcast has fewer rows than there are partitions.
    return (
        join_null_safe(partitioned_df, broadcast(offsets_df), [*keys, "_slice"], "left")
        .withColumn(
            output_col, F.sum(weight).over(running_window) + zero_if_null("_carried")
        )
        .drop("_slice", "_carried")
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number within each group. With no keys, rows are numbered globally."""
    return add_running_total(df, keys, order_by, lit(1), output_col)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group with their row numbers.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit within each
    partition before the shuffle. Above that it would sort a group in one task, so range partitioning is used.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = add_row_number(df, keys, order_by, output_col).filter(
            col(output_col) <= n
        )
        return ranked_df.withColumn(output_col, col(output_col).cast("int"))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= n)


def sample_rows(
    df: DataFrame, keys: Sequence[str], id_col: str, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` rows per group without replacement, numbered in the ``draw`` column.

    The sample depends only on ``seed`` and the unique ``id_col`` values, not on row order.
    """
    return top_n_per_group(df, keys, [xxhash64(lit(seed), id_col), id_col], n, "draw")


def keep_every_nth_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: int,
    output_col: str,
) -> DataFrame:
    """Downsample each group to the rows whose row number, sorted by ``order_by``, is a multiple of ``step``.

    Returns the key columns, the row number and the sort columns.
    """
    counts_df = df.groupBy(*keys, *order_by).agg(count("*").alias("_copies"))
    cumulative_df = add_running_total(
        counts_df, keys, order_by, col("_copies"), "_last"
    )
    sample_ranges_df = cumulative_df.withColumns(
        {
            "_from": expr(f"(_last - _copies) div {step:d} + 1"),
            "_to": expr(f"_last div {step:d}"),
        }
    ).filter(col("_from") <= col("_to"))
    return explode_range(sample_ranges_df, "_from", "_to", "_hit").select(
        *keys, (col("_hit") * step).alias(output_col), *order_by
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str, chunk: int = 65536
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, exploding in chunks to keep arrays small."""
    chunk_start = col(output_col)
    chunks_df = df.withColumn(
        output_col, explode(sequence(start_col, end_col, lit(chunk)))
    )
    return chunks_df.withColumn(
        output_col,
        explode(sequence(chunk_start, least(chunk_start + (chunk - 1), col(end_col)))),
    )
