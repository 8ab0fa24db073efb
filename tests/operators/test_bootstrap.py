import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shoalmark.operators.bootstrap import bootstrap_sums
from tests.support import assert_same_rows, group_by_key, collect_records, table

REPLICATES = 2000


@pytest.fixture
def strata():
    rng = np.random.default_rng(2)
    return {
        "hot": rng.gamma(0.5, 4, 700),
        None: np.array([0.0, 10.0]),
        "single": np.array([3.0]),
    }


@pytest.fixture
def rows(spark, strata):
    records = [
        (key, i, float(value), 1.0)
        for key, values in strata.items()
        for i, value in enumerate(values)
    ]
    return table(spark, "k string, id bigint, v double, one double", records)


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_splitting_stratum_into_blocks_preserves_multinomial_distribution(
    rows, strata, block_rows
):
    sums_df = bootstrap_sums(
        rows, ["k"], [], "id", ["v", "one"], REPLICATES, seed=1, block_rows=block_rows
    )
    for key, replicates in group_by_key(collect_records(sums_df), "k").items():
        values = strata[key]
        totals = np.array([row["v"] for row in replicates])
        expected_std = np.sqrt(len(values) * values.var())
        assert sorted(row["replicate"] for row in replicates) == list(
            range(1, REPLICATES + 1)
        )
        assert {row["one"] for row in replicates} == {len(values)}
        assert totals.mean() == pytest.approx(values.sum(), abs=0.1 * expected_std)
        assert totals.std() == pytest.approx(expected_std, rel=0.08)


def test_single_draw_is_uniform_across_blocks(spark):
    df = spark.range(20).withColumn("k", lit(1))
    sums_df = bootstrap_sums(
        df.withColumn("v", col("id")),
        ["k"],
        [],
        "id",
        ["v"],
        4000,
        1,
        draws=1,
        block_rows=3,
    )
    assert np.bincount(
        [int(row["v"]) for row in collect_records(sums_df)]
    ) == pytest.approx(np.full(20, 200), abs=55)


def test_resampling_depends_on_seed_but_not_row_order_or_partitioning(
    rows, as_if_large
):
    def run_bootstrap(df, seed):
        return collect_records(
            bootstrap_sums(df, ["one"], ["k"], "id", ["v"], 20, seed, block_rows=100)
        )

    baseline = run_bootstrap(rows, 5)
    assert_same_rows(run_bootstrap(rows.orderBy("v").repartition(6), 5), baseline)
    assert {row["v"] for row in run_bootstrap(rows, 6)}.isdisjoint(
        row["v"] for row in baseline
    )
