"""Test rates of return for synthetic accounts with withdrawals against worked examples and a grid search."""

from datetime import date, timedelta

import numpy as np
import pytest

from shoalmark.plans.finance.returns import build_account_ledgers
from shoalmark.plans.finance.valuations import account_valuations, fit_valuations
from shoalmark.sources import Workspace
from tests.support import collect_by_key, get_physical_plan, table, write_source

CLOSING_DATE = date(2020, 12, 31)


def before(days):
    return CLOSING_DATE - timedelta(int(days))


def make_account_with_rates(account_id, rate_a, rate_b):
    """Build entries for an account whose closing residual is 100 * (rate - rate_a) * (rate - rate_b)."""
    growth_a, growth_b = 1 + rate_a, 1 + rate_b
    cash_flows = [
        (730, 100.0, None),
        (365, -100 * (growth_a + growth_b), None),
        (0, 100 * growth_a * growth_b + 5, 5.0),
    ]
    return [(account_id, before(days), *entry) for days, *entry in cash_flows]


def assert_fit_matches_grid_search(fit, years, cash_flows, values):
    """Check one account's fit against its residual and misfit on a grid of about 20,000 rates."""

    def compute_errors(rates):
        compounded = (
            np.append(values[0], cash_flows[1:])
            * (1 + np.asarray(rates))[:, None] ** years
        )
        residual = compounded.sum(axis=1) - values[-1]
        return residual, np.abs(residual) / np.maximum(
            np.abs(compounded - values).sum(axis=1), 1
        )

    rates = np.linspace(-0.99, 1, 19_901)
    residuals, misfits = compute_errors(rates)
    zero_crossings = rates[:-1][np.sign(residuals[:-1]) != np.sign(residuals[1:])]
    assert (fit["n_days"], fit["solved"]) == (len(years), len(zero_crossings) > 0)
    assert fit["misfit"] == pytest.approx(compute_errors([fit["rate"]])[1][0], abs=1e-9)
    if fit["solved"]:
        assert np.prod(compute_errors([fit["rate"] - 1e-9, fit["rate"] + 1e-9])[0]) < 0
        assert abs(fit["rate"] - 0.02) <= np.abs(zero_crossings - 0.02).min() + 1e-4
    else:
        assert -0.99 <= fit["rate"] <= 1 and fit["misfit"] <= misfits.min() + 1e-12


def test_selects_root_closest_to_usual_rate(spark):
    entries = [
        *make_account_with_rates(1, 0.1, 0.2),
        *make_account_with_rates(2, -0.5, 0.3),
        *make_account_with_rates(3, 0.305, 0.316),
    ]
    entries += [
        (4, CLOSING_DATE, 100.0, 95.0),
        (5, CLOSING_DATE, 100.0, None),
        (None, CLOSING_DATE, 1.0, 1.0),
        (1, None, 9.0, 9.0),
    ]
    ledgers_df = build_account_ledgers(table(spark, "account_entries", entries))
    fits = collect_by_key(fit_valuations(ledgers_df), "account_id")
    assert {
        key: (fit["n_days"], fit["solved"], fit["rate"]) for key, fit in fits.items()
    } == {
        1: (3, True, pytest.approx(0.1)),
        2: (3, True, pytest.approx(0.3)),
        3: (3, True, pytest.approx(0.305)),
        4: (1, None, None),
        5: (0, None, None),
    }
    assert collect_by_key(
        fit_valuations(ledgers_df, usual_rate=0.16), "account_id", value="rate"
    )[1] == pytest.approx(0.2)
    assert "Python" not in get_physical_plan(fit_valuations(ledgers_df))


def test_random_account_fits_match_grid_search(spark):
    rng = np.random.default_rng(20)
    accounts = {}
    entries = []
    for account_id in range(400):
        days = np.append(
            np.sort(rng.choice(np.arange(1, 2500), rng.integers(1, 9), replace=False))[
                ::-1
            ],
            0,
        )
        cash_flows = rng.normal(30, 100, len(days))
        values = np.cumsum(cash_flows) * rng.uniform(0.8, 1.6, len(days))
        accounts[account_id] = days / 365, cash_flows, values
        entries += [
            (account_id, before(day), flow, value)
            for day, flow, value in zip(days, cash_flows, values)
        ]
    fits = collect_by_key(
        fit_valuations(build_account_ledgers(table(spark, "account_entries", entries))),
        "account_id",
    )
    assert 20 < sum(fit["solved"] for fit in fits.values()) < len(fits) - 20
    for account_id, ledger in accounts.items():
        assert_fit_matches_grid_search(fits[account_id], *ledger)


def test_older_account_uses_first_valuation_in_date_range_as_opening_balance(
    spark, tmp_path
):
    daily_entries = [
        (2000, 1, 1),
        (800, 7, None),
        (730, 10, 100),
        (365, -60, None),
        (0, None, 55),
        (-9, 3, 999),
    ]
    entries = [(1, before(day), *entry) for day, *entry in daily_entries]
    entries += [
        (2, before(365), 100.0, None),
        (2, CLOSING_DATE, None, 150.0),
        (3, before(2000), 1.0, 1.0),
    ]
    source = write_source(tmp_path, account_entries=entries)
    fits_df = account_valuations(
        spark, source, str(tmp_path), first=str(before(900)), last=CLOSING_DATE
    )
    assert collect_by_key(fits_df, "account_id", value="rate") == pytest.approx(
        {1: 0.1, 2: 0.5}
    )
    trajectory_df = (
        Workspace(spark, str(tmp_path))
        .saved("valuation_trajectories")
        .filter("account_id = 1")
    )
    actual = [
        (row["accrued"], row["value"])
        for _, row in sorted(collect_by_key(trajectory_df, "entry_date").items())
    ]
    assert actual == [
        (pytest.approx(121), 100),
        (pytest.approx(55), None),
        (pytest.approx(55), 55),
    ]
