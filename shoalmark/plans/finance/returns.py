"""Money-weighted returns: the constant annual rate that compounds an account's contributions to its final value.

Account entries have account_id, entry_date, and a ``contribution`` (negative for a withdrawal), a
``value`` of the whole account on that day, or both.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.numbers import finite_or_null
from shoalmark.registry import job
from shoalmark.sources import Workspace, load

DAYS_PER_YEAR = 365
RATE_LIMITS = (-0.99, 10.0)
BISECTION_ITERATIONS = 56


def build_account_ledgers(
    entries: DataFrame, first: date | str | None = None, last: date | str | None = None
) -> DataFrame:
    """Return one row per account with ``n_contributions``, ``final_value`` and a daily ``ledger`` array.

    Each ledger entry includes the ``years`` remaining until the final valuation. Entries are aggregated
    by day first, so the array size is bounded by the date range regardless of transaction volume.
    A valuation on the first day is the opening balance, and entries after the final valuation are excluded.
    Only dates from ``first`` to ``last`` are used. An older account opens at its first valuation in that range.
    """
    entry_date = col("entry_date")
    is_before_start = (
        lit(False) if first is None else entry_date < lit(first).cast("date")
    )
    has_valuation = col("value").isNotNull() & ~is_before_start
    valid_entries = entries.withColumn("entry_date", entry_date.cast("date")).dropna(
        subset=["account_id", "entry_date"]
    )
    daily_entry = struct("entry_date", "amount", "value")
    accounts = (
        (
            valid_entries
            if last is None
            else valid_entries.where(entry_date <= lit(last).cast("date"))
        )
        .groupBy("account_id", "entry_date")
        .agg(
            count(finite_or_null("contribution")).alias("n"),
            total(finite_or_null("contribution")).alias("amount"),
            F.max(finite_or_null("value")).alias("value"),
        )
        .groupBy("account_id")
        .agg(
            total("n", ~is_before_start).alias("n_contributions"),
            when(bool_or(is_before_start), F.min(when(has_valuation, entry_date)))
            .otherwise(F.min(entry_date))
            .alias("opened_on"),
            F.max(when(has_valuation, daily_entry)).alias("closing"),
            sort_array(collect_list(when(~is_before_start, daily_entry))).alias("days"),
        )
        .where(size("days") > 0)
    )
    opened_on = col("opened_on")
    closed_on = col("closing.entry_date")
    ledger = transform(
        F.filter(
            "days", lambda entry: entry["entry_date"].between(opened_on, closed_on)
        ),
        lambda entry, index: struct(
            entry["entry_date"].alias("entry_date"),
            coalesce(when(index == 0, entry["value"]), entry["amount"]).alias("amount"),
            entry["value"].alias("value"),
            (datediff(closed_on, entry["entry_date"]) / DAYS_PER_YEAR).alias("years"),
        ),
    )
    final_value = col("closing.value").alias("final_value")
    return accounts.select(
        "account_id", "n_contributions", final_value, ledger.alias("ledger")
    )


def solve_account_rates(entries: DataFrame) -> DataFrame:
    """Build the account ledgers and add each annual ``rate``, or null if ``RATE_LIMITS`` do not bracket it.

    Deposit-only accounts have at most one solution. Withdrawals can produce several; see ``valuations``.
    """
    rate = pandas_udf(_bisect_rates, "double")(
        "ledger.amount", "ledger.years", "final_value"
    )
    return build_account_ledgers(entries).withColumn("rate", rate)


def compute_imputed_rates(entries: DataFrame) -> DataFrame:
    """Return one row per account with its contribution count, final value and imputed annual rate."""
    return solve_account_rates(entries).drop("ledger")


def compute_value_trajectory(account_rates: DataFrame) -> DataFrame:
    """Explode each ledger that has a rate into daily rows with each cash flow's future value and the running total."""
    daily_entries = account_rates.where(col("rate").isNotNull()).select(
        "account_id", "rate", inline("ledger")
    )
    future_value = col("amount") * (1 + col("rate")) ** col("years")
    cumulative_window = Window.partitionBy("account_id").orderBy("entry_date")
    return daily_entries.withColumns(
        {"grown": future_value, "accrued": F.sum(future_value).over(cumulative_window)}
    ).drop("rate", "years")


@job
def account_returns(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Compute the annual rate of return for each account in ``account_entries`` and save its value trajectory."""
    workspace = Workspace(spark, out)
    account_rates = workspace.save(
        "account_rates",
        solve_account_rates(load(spark, source, "account_entries")),
        {"source": source},
    )
    workspace.save(
        "account_trajectories",
        compute_value_trajectory(account_rates),
        {"source": source},
    )
    return account_rates.drop("ledger")


def _bisect_rates(
    amounts: pd.Series, years: pd.Series, final_value: pd.Series
) -> pd.Series:
    """Solve for the rates of a batch of accounts using vectorised bisection on log(1 + rate)."""
    account_index = np.repeat(np.arange(len(amounts)), amounts.map(len))
    flat_amounts = np.concatenate(amounts.to_numpy())
    flat_years = np.concatenate(years.to_numpy())

    def compute_residual_sign(log_rate: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            future_values = np.bincount(
                account_index,
                flat_amounts * np.exp(log_rate[account_index] * flat_years),
                len(amounts),
            )
        return np.sign(future_values - final_value.to_numpy(dtype=float))

    low, high = (np.full(len(amounts), np.log1p(limit)) for limit in RATE_LIMITS)
    low_sign = compute_residual_sign(low)
    is_bracketed = np.abs(low_sign - compute_residual_sign(high)) > 0
    for _ in range(BISECTION_ITERATIONS):
        midpoint = (low + high) / 2
        has_same_sign = compute_residual_sign(midpoint) == low_sign
        low = np.where(has_same_sign, midpoint, low)
        high = np.where(has_same_sign, high, midpoint)
    return pd.Series(np.where(is_bracketed, np.expm1((low + high) / 2), np.nan))
