import numpy as np
import pytest

from shoalmark.operators.allocation import (
    allocate_capped,
    redistribute_unknown_codes,
    round_largest_remainder,
)
from tests.support import group_by_key, collect_by_key, collect_records, table


def reference_capped_allocation(weights, caps, budget):
    """Allocate the budget by weight, redistributing the excess until no allocation exceeds its cap."""
    is_capped = np.zeros(len(weights), dtype=bool)
    while not is_capped.all():
        allocation = np.where(
            is_capped,
            caps,
            weights * (budget - caps[is_capped].sum()) / weights[~is_capped].sum(),
        )
        if (allocation <= caps).all():
            return allocation
        is_capped |= allocation > caps
    return caps


def test_capped_allocation_matches_iterative_redistribution(spark):
    rng = np.random.default_rng(7)
    rows = [
        (
            group,
            1000 * group + i,
            float(rng.choice([0, 1, 1, 1]) * rng.lognormal(0, 3)),
            rng.integers(40),
        )
        for group, size in enumerate([1, 3, 6, 9, 30, 400])
        for i in range(size)
    ]
    allocated_df = allocate_capped(
        table(spark, "k int, id int, w double, cap bigint", rows),
        ["k"],
        "w",
        "cap",
        100,
        10,
    )
    for group_rows in group_by_key(
        collect_records(
            round_largest_remainder(allocated_df, ["k"], "id", "allocated", 100)
        ),
        "k",
    ).values():
        columns = ("w", "cap", "allocated", "units")
        weights, caps, allocated, units = (
            np.array([row[name] for row in group_rows]) for name in columns
        )
        is_eligible = (weights > 0) & (caps >= 10)
        assert allocated[is_eligible] == pytest.approx(
            reference_capped_allocation(weights[is_eligible], caps[is_eligible], 100)
        )
        assert not allocated[~is_eligible].any()
        assert units.sum() == round(allocated.sum())
        assert (np.abs(units - allocated) < 1).all() and (units <= caps).all()


def test_redistributes_unknown_amounts_using_proportions_from_informative_periods(
    spark,
):
    rows = [("a", 1, code, amount) for code, amount in [(1, 2.0), (2, 1.0), (3, 1.0)]]
    rows += [("a", 2, 1, 100.0), ("a", 2, 0, 8.0), ("b", 1, 0, 5.0), ("b", 1, 2, 1.0)]
    df = table(spark, "k string, year int, code int, t double", rows)
    redistributed_df = redistribute_unknown_codes(
        df, ["k"], "year", "code", [1, 2, 3], "t"
    ).filter("t <> 0 AND (year = 2 OR k = 'b')")
    assert collect_by_key(redistributed_df, "k", "code", value="t") == {
        ("a", 1): 104,
        ("a", 2): 2,
        ("a", 3): 2,
        ("b", 2): 1,
    }
