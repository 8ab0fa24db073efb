"""Tests for ranking and quantiles on skewed data with a hot key and a heavily duplicated value."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, least, lit, when

from shoalmark.operators.ordering import (
    keep_every_nth_row,
    add_row_number,
    add_running_total,
    sample_rows,
    top_n_per_group,
    explode_range,
)
from shoalmark.operators.quantiles import BOX, compute_exact_quantiles
from tests.support import (
    group_by_key,
    collect_by_key,
    get_physical_plan,
    collect_records,
    table,
)


@pytest.fixture
def skewed(spark, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "hot": np.r_[rng.lognormal(size=30_000), np.ones(15_000)],
        None: rng.integers(5, size=61),
    }
    groups.update(
        {f"n{size}": rng.normal(size=size) for size in (1, 2, 3, 20, 21, 41, 999, 1001)}
    )
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    return groups, table(
        spark, "k string, v double", [*rows, ("hot", None), ("empty", None)]
    ).repartition(7)


def test_exact_quantiles_match_numpy(skewed):
    groups, df = skewed
    quantiles_by_key = collect_by_key(compute_exact_quantiles(df, ["k"], "v", BOX), "k")
    assert set(quantiles_by_key) == set(groups)
    for key, values in groups.items():
        expected = np.quantile(values, list(BOX.values()))
        assert [quantiles_by_key[key][name] for name in BOX] == pytest.approx(
            expected, rel=1e-12
        )
        assert quantiles_by_key[key]["n"] == len(values)
        assert quantiles_by_key[key]["mean"] == pytest.approx(values.mean())
        assert quantiles_by_key[key]["n_outside"] == np.sum(
            (values < expected[0] - 1e-12) | (values > expected[-1] + 1e-12)
        )


def test_extreme_quantiles(skewed):
    groups, df = skewed
    quantiles_by_key = collect_by_key(
        compute_exact_quantiles(
            df, ["k"], "v", {"least": 0, "rare": 0.0001, "greatest": 1}
        ),
        "k",
    )
    for key, values in groups.items():
        actual = [quantiles_by_key[key][name] for name in ("least", "rare", "greatest")]
        assert actual == pytest.approx(np.quantile(values, [0, 0.0001, 1]), rel=1e-12)


def test_keep_every_nth_row_counts_duplicates(skewed):
    groups, df = skewed
    actual = collect_by_key(
        keep_every_nth_row(df.dropna(subset="v"), ["k"], ["v"], 30, "line"),
        "k",
        "line",
        value="v",
    )
    expected = {
        (key, row_number): value
        for key, values in groups.items()
        for row_number, value in enumerate(sorted(values), start=1)
        if row_number % 30 == 0
    }
    assert actual == expected


def test_running_totals_carry_across_slices(spark, as_if_large):
    df = spark.range(3000).withColumn(
        "k", when(col("id") % 10 > 0, least(col("id") % 10, lit(3)))
    )
    rows_by_key = group_by_key(
        collect_records(add_running_total(df, ["k"], [desc("id")], col("id"), "total")),
        "k",
    )
    for group_rows in rows_by_key.values():
        group_rows.sort(key=lambda row: -row["id"])
        assert [row["total"] for row in group_rows] == list(
            np.cumsum([row["id"] for row in group_rows])
        )


def test_global_row_numbers_are_consecutive(spark, as_if_large):
    numbered_df = add_row_number(
        spark.range(0, 5000, 5).repartition(3), [], ["id"], "number"
    )
    assert collect_by_key(numbered_df, "id", value="number") == {
        5 * i: i + 1 for i in range(1000)
    }


def test_explode_range_spans_chunk_boundaries(spark):
    exploded_df = explode_range(
        table(spark, "a bigint, b bigint", [(3, 12)]), "a", "b", "n", chunk=4
    )
    assert sorted(collect_by_key(exploded_df, "n")) == list(range(3, 13))


def test_top_n_applies_limit_before_shuffle(spark):
    ranked_df = top_n_per_group(
        spark.range(100).withColumn("k", col("id") % 3), ["k"], ["id"], 2
    )
    assert "Partial" in get_physical_plan(ranked_df)
    assert set(collect_by_key(ranked_df, "id")) == set(range(6))


def test_top_n_ranks_in_slices_for_large_n(spark, as_if_large):
    ranked_df = top_n_per_group(
        spark.range(9000).withColumn("k", col("id") % 2), ["k"], [desc("id")], 2000
    )
    assert "_slice" in get_physical_plan(ranked_df)
    assert collect_by_key(ranked_df, "id", value="rank") == {
        row_id: (8999 - row_id) // 2 + 1 for row_id in range(5000, 9000)
    }


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_000).withColumn("k", expr("id div 10"))
    sampled_ids = set(collect_by_key(sample_rows(df, ["k"], "id", 3, seed=7), "id"))
    assert sampled_ids == set(
        collect_by_key(
            sample_rows(df.orderBy(desc("id")).repartition(5), ["k"], "id", 3, seed=7),
            "id",
        )
    )
    assert sampled_ids != set(
        collect_by_key(sample_rows(df, ["k"], "id", 3, seed=8), "id")
    )
    assert np.bincount([row_id % 10 for row_id in sampled_ids]) == pytest.approx(
        np.full(10, 600), abs=80
    )
