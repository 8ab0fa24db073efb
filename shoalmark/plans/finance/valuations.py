"""Rates of return for accounts with withdrawals, where there may be multiple solutions or none.

At a given rate, every cash flow is compounded to the account's final valuation date. The *gap* is the residual:
the sum of the compounded cash flows minus the final value. The *misfit* is the absolute gap divided by the sum
of absolute differences between each valuation and that day's compounded cash flow, with the divisor floored at 1.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from shoalmark.functions.numbers import zero_if_null
from shoalmark.functions.search import find_roots, find_minimum
from shoalmark.plans.finance.returns import (
    build_account_ledgers,
    compute_value_trajectory,
)
from shoalmark.registry import job
from shoalmark.sources import Workspace, load
from shoalmark.sources.schemas import ACCOUNT_ENTRIES_SCHEMA

DateLike = date | str | None

LOWEST_RATE, HIGHEST_RATE = -0.99, 1.0
DEFAULT_RATE = 0.02

# Search over the force of interest, log(1 + rate). Grid steps are at most 0.009 in the rate
# and 0.06 in the force of interest; the latter is the tighter bound as the rate approaches -100%.
LOG_RATE_GRID = np.log1p(
    np.append(
        np.geomspace(1 + LOWEST_RATE, 0.15, 47)[:-1] - 1,
        np.linspace(-0.85, HIGHEST_RATE, 207),
    )
)


def fit_valuations(ledgers: DataFrame, usual_rate: float = DEFAULT_RATE) -> DataFrame:
    """Add ``n_days``, ``solved``, ``rate`` and ``misfit`` to the output of ``build_account_ledgers``.

    An account is solved if its gap changes sign. Its rate is then the root closest to ``usual_rate``,
    with ties going to the lower root. Unsolved accounts get the rate that minimises the misfit. Ledgers
    with fewer than two days have nothing to compound, so ``solved``, ``rate`` and ``misfit`` are null.
    """

    def build_sort_key(force: Column) -> Column:
        return struct(
            F.abs(expm1(force) - usual_rate).alias("distance"), force.alias("force")
        )

    has_multiple_days = col("n_days") > 1
    nearest_root = col("crossing")
    rate = least(greatest(expm1("force"), lit(LOWEST_RATE)), lit(HIGHEST_RATE))
    return (
        ledgers.withColumn("n_days", size("ledger").cast("bigint"))
        .withColumn(
            "crossing",
            when(
                has_multiple_days,
                array_min(transform(find_roots(_gap, LOG_RATE_GRID), build_sort_key))[
                    "force"
                ],
            ),
        )
        .withColumn(
            "force",
            when(
                has_multiple_days,
                coalesce(
                    nearest_root, find_minimum(_relative_fit_error, LOG_RATE_GRID)["x"]
                ),
            ),
        )
        .withColumn("solved", when(has_multiple_days, nearest_root.isNotNull()))
        .withColumns(
            {
                "rate": when(has_multiple_days, rate),
                "misfit": when(has_multiple_days, _relative_fit_error(col("force"))),
            }
        )
        .drop("crossing", "force")
    )


def save_valuation_fit(
    workspace: Workspace,
    entries: DataFrame,
    first: DateLike = None,
    last: DateLike = None,
    usual_rate: float = DEFAULT_RATE,
) -> DataFrame:
    """Fit rates to account entries in a date range, and save each day's compounded total alongside its valuation."""
    settings = {"first": first, "last": last, "usual_rate": usual_rate}
    # Ledgers are small but expensive to fit, so set the partition count to stop AQE from coalescing them into a few tasks.
    num_partitions = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    ledgers = build_account_ledgers(entries, first, last).repartition(
        num_partitions, "account_id"
    )
    fits = workspace.save(
        "valuation_fits", fit_valuations(ledgers, usual_rate), settings
    )
    workspace.save(
        "valuation_trajectories",
        compute_value_trajectory(fits.fillna(0.0, "rate")),
        settings,
    )
    return fits.select("account_id", "n_days", "solved", "rate", "misfit")


@job
def account_valuations(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    table: str = "account_entries",
    first: DateLike = None,
    last: DateLike = None,
    usual_rate: float = DEFAULT_RATE,
) -> DataFrame:
    """Fit each account's annual rate to its deposits, withdrawals and valuations, even without a unique solution."""
    entries = load(spark, source, table, ACCOUNT_ENTRIES_SCHEMA)
    return save_valuation_fit(Workspace(spark, out), entries, first, last, usual_rate)


def _compounded_amount(entry: Column, force: Column) -> Column:
    return entry["amount"] * exp(force * entry["years"])


def _gap(force: Column) -> Column:
    return aggregate(
        "ledger", lit(0.0), lambda acc, entry: acc + _compounded_amount(entry, force)
    ) - col("final_value")


def _relative_fit_error(force: Column) -> Column:
    def add_absolute_error(acc: Column, entry: Column) -> Column:
        return acc + zero_if_null(
            F.abs(_compounded_amount(entry, force) - entry["value"])
        )

    return F.abs(_gap(force)) / greatest(
        aggregate("ledger", lit(0.0), add_absolute_error), lit(1.0)
    )
