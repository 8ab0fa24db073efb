import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from shoalmark.operators.joins import (
    broadcast_if_small,
    fill_nulls_from_lookup,
    join_interval,
    join_nearest,
    join_null_safe,
)
from shoalmark.sources import materialize
from tests.support import collect_by_key, get_physical_plan, table


def test_broadcasts_only_tables_within_size_limit(spark, configure):
    configure(
        {
            "spark.shoalmark.broadcastLimitBytes": "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    large_df = materialize(spark.range(50_000).select(xxhash64("id").alias("id")))
    small_df = large_df.select(pmod("id", lit(5)).alias("id")).distinct()
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(9).join(broadcast_if_small(large_df), "id")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(9).join(broadcast_if_small(small_df), "id")
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = table(spark, "k int", [(1,), (None,)])
    right_df = table(spark, "k int, v string", [(None, "found")])
    assert collect_by_key(
        join_null_safe(left_df, right_df, ["k"], "left"), "k", value="v"
    ) == {1: None, None: "found"}


@pytest.mark.parametrize(
    "closed, expected",
    [("right", [None, 1, 2, 2, None]), ("left", [1, 2, 2, None, None])],
)
def test_interval_join_includes_only_closed_endpoint(spark, closed, expected):
    depths = [50.0, 100.0, 160.0, 200.0, None]
    bands = [
        (1, 1, 50.0, 100.0),
        (1, 3, 150.0, 170.0),
        (1, 2, 100.0, 200.0),
        (2, 0, 0.0, 999.0),
        (1, 0, None, None),
    ]
    df = table(spark, "survey int, depth double", [(1, depth) for depth in depths])
    intervals_df = table(spark, "survey int, band int, low double, high double", bands)
    actual = collect_by_key(
        join_interval(df, intervals_df, ["survey"], "depth", "band", closed),
        "depth",
        value="band",
    )
    assert actual == dict(zip(depths, expected))


def test_nearest_join_splits_ties_equally(spark):
    df = table(
        spark,
        "k int, v int",
        [(1, value) for value in (-5, 1, 2, 3, 6, 7, 99)] + [(2, 1)],
    )
    candidates_df = table(
        spark, "k int, c int", [(1, 1), (1, 3), (1, 3), (1, 10), (1, None)]
    )
    actual = collect_by_key(
        join_nearest(df, candidates_df, ["k"], "v", "c"), "v", "c", value="fraction"
    )
    assert actual == {
        (-5, 1): 1,
        (1, 1): 1,
        (2, 1): 0.5,
        (2, 3): 0.5,
        (3, 3): 1,
        (6, 3): 1,
        (7, 10): 1,
        (99, 10): 1,
    }


@pytest.mark.parametrize("replace, first", [(False, 10), (True, 11)])
def test_fills_nulls_from_lookup_table(spark, replace, first):
    df = table(spark, "k int, v int", [(1, 10), (2, None), (3, None), (4, 40)])
    lookup_df = table(spark, "k int, v int", [(1, 11), (2, 22), (4, None)])
    assert collect_by_key(
        fill_nulls_from_lookup(df, lookup_df, ["k"], "v", replace), "k", value="v"
    ) == {1: first, 2: 22, 3: None, 4: 40}


def test_large_projection_is_returned_unchanged_and_exploded_table_is_not_broadcast(
    spark, configure
):
    configure(
        {
            "spark.shoalmark.broadcastLimitBytes": "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    large_df = materialize(
        spark.range(50_000).select(xxhash64("id").alias("id"))
    ).filter("id > 0")
    assert broadcast_if_small(large_df) is large_df
    exploded_df = (
        spark.range(1)
        .selectExpr("explode(sequence(1, 50000)) AS n")
        .selectExpr("xxhash64(n) AS id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(9).join(broadcast_if_small(exploded_df), "id")
    )
