"""Capped proportional allocation, largest-remainder rounding and redistribution of unknown codes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.numbers import zero_if_null, ratio
from shoalmark.operators.joins import join_null_safe
from shoalmark.operators.ordering import top_n_per_group


def allocate_capped(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    cap_col: str,
    budget: float,
    min_cap: float = 1,
) -> DataFrame:
    """Add an ``allocated`` column that splits each group's budget in proportion to weight, up to each row's cap.

    Any excess over a cap is redistributed, so a row gets min(cap, c * weight) with one scale factor c per
    group. Rows without a positive weight, or with a cap below ``min_cap``, get zero. At most budget / min_cap
    rows can reach their cap, namely those with the lowest cap / weight, so a top-N ranking determines c exactly.
    """
    is_eligible = (col(cap_col) >= min_cap) & (col(weight_col) > 0)
    eligible_df = df.filter(is_eligible).select(
        *keys, weight_col, cap_col, ratio(cap_col, weight_col).alias("_fills_at")
    )
    totals_df = eligible_df.groupBy(*keys).agg(F.sum(weight_col).alias("_whole"))
    ranked_df = top_n_per_group(
        eligible_df, keys, ["_fills_at"], math.floor(budget / min_cap) + 1
    )

    # Assuming that exactly the preceding rows are capped gives a lower bound on c; the largest bound is tight.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_budget = budget - zero_if_null(F.sum(cap_col).over(preceding_window))
    remaining_weight = greatest(
        col("_whole") - zero_if_null(F.sum(weight_col).over(preceding_window)),
        col(weight_col),
    )
    scale_factors_df = (
        join_null_safe(ranked_df, totals_df, keys)
        .withColumn("_factor", remaining_budget / remaining_weight)
        .groupBy(*keys)
        .agg(F.max("_factor").alias("_factor"))
    )
    allocated = when(
        is_eligible, least(col(cap_col), col("_factor") * col(weight_col))
    ).otherwise(0.0)
    return (
        join_null_safe(df, scale_factors_df, keys, "left")
        .withColumn("allocated", allocated)
        .drop("_factor")
    )


def round_largest_remainder(
    df: DataFrame, keys: Sequence[str], id_col: str, amount_col: str, budget: float
) -> DataFrame:
    """Round each group's budget allocations to integer ``units``, preserving the group total.

    Each amount is floored, and the leftover units go to the rows with the largest remainders.
    """
    remainders_df = df.select(
        *keys, id_col, (col(amount_col) - floor(amount_col)).alias("_rest")
    ).filter("_rest > 0")
    leftover_df = remainders_df.groupBy(*keys).agg(
        F.round(F.sum("_rest")).alias("_spare")
    )
    ranked_df = top_n_per_group(
        remainders_df, keys, [desc("_rest"), id_col], math.ceil(budget)
    )
    rounded_up_df = (
        join_null_safe(ranked_df, leftover_df, keys)
        .filter("rank <= _spare")
        .select(id_col, lit(1).alias("_extra"))
    )
    return (
        df.join(rounded_up_df, id_col, "left")
        .withColumn("units", floor(amount_col) + zero_if_null("_extra"))
        .drop("_extra")
    )


def redistribute_unknown_codes(
    summary_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    code_col: str,
    known_codes: Sequence[int],
    value_col: str,
    min_codes: int = 3,
) -> DataFrame:
    """Redistribute amounts with code 0 (unknown) across the known codes in proportion to their mean shares.

    A code's share is averaged over the periods in which at least ``min_codes`` known codes have a
    positive amount. If no period qualifies, the unknown amounts are dropped.
    The result has a row for every known code in every period present.
    """
    amounts = {code: col(f"_code{code}") for code in known_codes}
    pivoted_df = summary_df.groupBy(*keys, period_col).agg(
        *(
            total(value_col, col(code_col) == code).alias(f"_code{code}")
            for code in (0, *known_codes)
        )
    )
    has_enough_codes = (
        sum((amount > 0).cast("int") for amount in amounts.values()) >= min_codes
    )
    group_window = Window.partitionBy(*keys)

    def add_unknown_share(amount):
        mean_share = avg(when(col("_informative"), ratio(amount, "_known", 0.0))).over(
            group_window
        )
        return amount + col("_code0") * zero_if_null(mean_share)

    return (
        pivoted_df.withColumns(
            {"_informative": has_enough_codes, "_known": sum(amounts.values())}
        )
        .select(
            *keys,
            period_col,
            array(*map(add_unknown_share, amounts.values())).alias("_amounts"),
        )
        .select(
            *keys,
            period_col,
            explode(map_from_arrays(lit(list(known_codes)), "_amounts")).alias(
                code_col, value_col
            ),
        )
    )
