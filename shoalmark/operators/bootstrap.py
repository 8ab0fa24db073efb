"""Exact, reproducible stratified resampling with replacement, for strata of any size.

Each stratum is hash-partitioned into blocks of a few thousand rows. A replicate's draws are allocated to
blocks by recursively bisecting the stratum with seeded binomial draws. Each block recomputes its own path
through these splits, so the counts are consistent without coordination between tasks, and the rows are
shuffled once regardless of the number of replicates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from shoalmark.operators.joins import broadcast_if_small, join_null_safe

BLOCK_ROWS = 4096
MAX_DRAWS_IN_MEMORY = 1 << 21


def bootstrap_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    strata_cols: Sequence[str],
    id_col: str,
    value_cols: Sequence[str],
    replicates: int,
    seed: int,
    draws: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Resample rows within each group's strata and sum ``value_cols`` per group and ``replicate`` (1-based).

    The sample size per stratum is ``draws``, defaulting to the stratum's row count. ``id_col`` must be
    unique within a stratum and the values must be non-null. Sampling depends only on the seed and the
    ids, not on row order or partitioning. ``df`` is scanned three times.
    """
    keys = [*group_cols, *strata_cols]
    stratum_sizes_df = df.groupBy(*keys).agg(count("*").alias("_size"))
    hashed_df = join_null_safe(
        df, broadcast_if_small(stratum_sizes_df), keys
    ).withColumn("_block", pmod(xxhash64(id_col), ceil(col("_size") / block_rows)))
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets_df = (
        hashed_df.groupBy(*keys, "_block")
        .count()
        .select(*keys, "_block", (cumulative_count - col("count")).alias("_start"))
    )
    row_struct = struct(
        id_col,
        array(*(col(name).cast("double") for name in value_cols)).alias("_values"),
    )
    blocks_df = hashed_df.groupBy(*keys, "_block").agg(
        F.max("_size").alias("_size"),
        flatten(sort_array(collect_list(row_struct))["_values"]).alias("_members"),
    )

    @pandas_udf("array<double>")
    def compute_block_sums(
        stratum_seeds: pd.Series,
        size: pd.Series,
        offsets: pd.Series,
        block_values: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            [
                _StratumSampler(
                    int(stratum_seed), int(n), draws or int(n), replicates
                ).sums(int(offset), block.reshape(-1, len(value_cols)))
                for stratum_seed, n, offset, block in zip(
                    stratum_seeds, size, offsets, block_values
                )
            ]
        )

    block_sums = compute_block_sums(
        xxhash64(lit(seed), *keys), "_size", "_start", "_members"
    )
    sums_per_column = [
        F.slice("_sums", index * replicates + 1, replicates).alias(name)
        for index, name in enumerate(value_cols)
    ]
    return (
        join_null_safe(blocks_df, offsets_df, [*keys, "_block"])
        .select(*group_cols, block_sums.alias("_sums"))
        .select(
            *group_cols,
            posexplode(arrays_zip(*sums_per_column)).alias("_place", "_sum"),
        )
        .groupBy(*group_cols, (col("_place") + 1).alias("replicate"))
        .agg(*(F.sum(col("_sum")[name]).alias(name) for name in value_cols))
    )


class _StratumSampler:
    """Generates the draws for all replicates of one stratum. Row indices are 0-based."""

    def __init__(self, stream: int, size: int, draws: int, replicates: int):
        self.stream = stream % 2**64
        self.size = size
        self.draws = draws
        self.replicates = replicates

    def sums(self, offset: int, block: np.ndarray) -> np.ndarray:
        """Return the resampled sums for the block starting at ``offset``, ordered by value column, then replicate."""
        counts = self._draws_before(offset + len(block)) - self._draws_before(offset)
        rng = np.random.default_rng([self.stream, 0, offset])
        batches = np.array_split(counts, 1 + int(counts.sum()) // MAX_DRAWS_IN_MEMORY)
        return np.hstack([self._draw(rng, block, batch) for batch in batches]).ravel()

    def _draws_before(self, row_index: int) -> np.ndarray:
        low, high = 0, self.size
        draws_before = np.zeros(self.replicates, dtype=np.int64)
        draws_in_range = np.full(self.replicates, self.draws)
        while low < row_index < high:
            mid = (low + high) // 2
            left_draws = np.random.default_rng([self.stream, 1, mid]).binomial(
                draws_in_range, (mid - low) / (high - low)
            )
            if row_index < mid:
                high, draws_in_range = mid, left_draws
            else:
                low = mid
                draws_before = draws_before + left_draws
                draws_in_range = draws_in_range - left_draws
        return draws_before if row_index == low else draws_before + draws_in_range

    @staticmethod
    def _draw(
        rng: np.random.Generator, block: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        sampled_indices = rng.integers(len(block), size=counts.sum())
        replicate_ids = np.repeat(np.arange(len(counts)), counts)
        return np.array(
            [
                np.bincount(replicate_ids, column[sampled_indices], len(counts))
                for column in block.T
            ],
            dtype=float,
        )
