import math
from datetime import date, timedelta

import numpy as np
import pytest

from shoalmark.plans.finance.returns import account_returns, compute_imputed_rates
from shoalmark.sources import Workspace
from tests.support import collect_by_key, table, write_source

CLOSING_DATE = date(2020, 12, 31)


def before(days):
    return CLOSING_DATE - timedelta(int(days))


def test_account_returns_recover_known_rates(spark, tmp_path):
    rng = np.random.default_rng(19)
    rates = dict(enumerate([-0.9, -0.05, 0.0, 0.07, 6.0]))
    entries = []
    closing_values = {}
    for account_id, rate in rates.items():
        days, amounts = rng.integers(0, 40, 60) * 50, rng.uniform(1, 1000, 60)
        closing_values[account_id] = float(amounts @ (1 + rate) ** (days / 365))
        entries += [
            (account_id, before(day), amount, None)
            for day, amount in zip(days, amounts)
        ]
        entries += [
            (account_id, None, 5.0, None),
            (account_id, before(9), math.nan, None),
        ]
        entries.append((account_id, CLOSING_DATE, None, closing_values[account_id]))
    returns_df = account_returns(
        spark, write_source(tmp_path, account_entries=entries), tmp_path
    )
    assert collect_by_key(returns_df, "account_id", value="rate") == pytest.approx(
        rates, abs=1e-12
    )
    closing_df = (
        Workspace(spark, tmp_path)
        .saved("account_trajectories")
        .filter(f"entry_date = '{CLOSING_DATE}'")
    )
    assert collect_by_key(closing_df, "account_id", value="accrued") == pytest.approx(
        closing_values
    )


def test_imputed_rates_handle_opening_balances_withdrawals_and_unsolvable_accounts(
    spark,
):
    entries = [
        (1, before(730), 10.0, 100.0),
        (1, before(365), -60.0, None),
        (1, CLOSING_DATE, None, 55.0),
        (1, before(-5), 9.0, None),
        (2, CLOSING_DATE, 100.0, None),
        (2, CLOSING_DATE, None, 95.0),
        (3, before(1), 100.0, None),
        (3, CLOSING_DATE, None, 150.0),
        (4, CLOSING_DATE, 100.0, None),
    ]
    rates = collect_by_key(
        compute_imputed_rates(table(spark, "account_entries", entries)),
        "account_id",
        value="rate",
    )
    assert rates == {1: pytest.approx(0.1), 2: None, 3: None, 4: None}
