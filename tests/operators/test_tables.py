"""Tests for the filtering, reshaping, imputation and smoothing operators."""

from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoalmark.operators import filters, reshape
from shoalmark.operators.imputation import fill_with_group_means
from shoalmark.operators.series import stepped_moving_average
from tests.support import collect_by_key, collect_records, table


def test_filter_allowed_values_ignores_missing_columns_and_unset_filters(spark):
    filtered_df = filters.filter_allowed_values(spark.range(5), id=[1, 3], absent=[0])
    assert set(collect_by_key(filtered_df, "id")) == {1, 3}
    assert filters.filter_allowed_values(spark.range(5), id=None).count() == 5


def test_drop_rare_levels_filters_in_single_pass(spark):
    rows = [
        (1, "a", 1),
        (2, "a", 2),
        (3, "b", 1),
        (4, "", 1),
        (5, "", 1),
        (6, None, 1),
        (7, None, 1),
    ]
    filtered_df = filters.drop_rare_levels(
        table(spark, "id int, f string, g int", rows), ["f", "g"], at_least=2
    )
    assert set(collect_by_key(filtered_df, "id")) == {1}


def test_keep_major_levels_drops_levels_below_share_threshold(spark):
    df = table(
        spark,
        "id int, vessel int, kg double",
        [(1, 1, 70.0), (2, 2, 30.0), (3, 2, -5.0), (4, 3, 5.0)],
    )
    assert set(
        collect_by_key(filters.keep_major_levels(df, "vessel", "kg", 0.25), "id")
    ) == {1, 2, 3}


def test_keep_first_per_key_preserves_entire_row(spark):
    df = table(
        spark,
        "at int, k string, v string",
        [(2, "a", "late"), (1, "a", None), (5, None, "only")],
    )
    deduplicated_df = filters.keep_first_per_key(
        df, ["k"], ["at"], count("*").alias("n")
    )
    assert deduplicated_df.columns == ["at", "k", "v", "n"]
    assert {tuple(row.values()) for row in collect_records(deduplicated_df)} == {
        (1, "a", None, 2),
        (5, None, "only", 1),
    }


def test_crosstab_is_dense_and_keeps_missing_keys(spark):
    rows = [
        (2001, "trap", 500.0),
        (2001, "trap", 1500.0),
        (None, "", 1000.0),
        (None, None, 3000.0),
    ]
    catch_df = table(spark, "year int, gear string, kg double", rows)
    cells = collect_by_key(
        reshape.crosstab(catch_df, ["year", "gear"], "kg"),
        "year",
        "gear",
        value="tonnes",
    )
    assert cells == {
        (2001, "trap"): 2,
        (2001, "NA"): 0,
        (999, "trap"): 0,
        (999, "NA"): 4,
    }
    summaries = collect_by_key(
        reshape.crosstab(catch_df, ["year"], "kg", {"n": count, "top": F.max}), "year"
    )
    assert summaries[2001] == {"year": 2001, "n": 2, "top": 1500}


def test_pivot_handles_dotted_and_case_colliding_names_and_unpivot_reverses_it(spark):
    long_df = table(
        spark,
        "year int, gear string, t double",
        [(1, "TRAP", 1.0), (1, "trap", 2.0), (2, "a.b", 3.0)],
    )
    assert collect_by_key(reshape.pivot_wide(long_df, ["year"], "gear", "t"), "year")[
        1
    ] == {
        "year": 1,
        "TRAP": 1,
        "a.b": 0,
        "trap (2)": 2,
    }
    wide_df = reshape.pivot_wide(
        long_df, ["year"], "gear", "t", ["trap", "net"], fill=None
    )
    assert collect_by_key(
        reshape.unpivot_columns(wide_df, ["trap", "net"]).dropna(),
        "year",
        "key",
        value="value",
    ) == {(1, "trap"): 2}


def test_union_keeps_only_common_columns(spark):
    union_df = reshape.union_common_columns(
        [table(spark, "a int, b int", [(1, 2)]), table(spark, "c int, a int", [(3, 4)])]
    )
    assert collect_records(union_df) == [{"a": 1}, {"a": 4}]


def test_print_blocks_are_filled_in_column_major_order(spark):
    blocks_df = reshape.assign_print_blocks(
        table(spark, "k int, v int", [(0, value) for value in range(7)]), ["k"], ["v"]
    )
    lines = collect_by_key(
        reshape.pivot_print_blocks(blocks_df, ["k"], ["v"]), "line_no"
    )
    assert {
        line_no: [row[f"v_{block}"] for block in (1, 2, 3)]
        for line_no, row in lines.items()
    } == {
        1: [0, 3, 6],
        2: [1, 4, None],
        3: [2, 5, None],
    }


def test_imputation_uses_most_granular_group_mean(spark, as_if_large):
    rows = [
        (1, None, 2001, 1, 10.0),
        (2, None, 2001, 1, 0.0),
        (3, None, 2001, 2, 30.0),
        (4, None, 2001, None, None),
        (5, None, 2002, 1, 50.0),
        (6, None, 2003, 1, -1.0),
        (7, 9, 2001, 1, None),
    ]
    tows_df = table(
        spark, "id int, vessel int, year int, stratum int, door double", rows
    )
    imputed_df = fill_with_group_means(
        tows_df, ["door"], ["vessel"], ["year", "stratum"]
    )
    assert collect_by_key(imputed_df, "id", value="door") == {
        1: 10,
        2: 10,
        3: 30,
        4: 20,
        5: 50,
        6: 30,
        7: None,
    }


def test_moving_average_windows_are_anchored_to_last_date(spark):
    def day(offset):
        return date(2000, 1, 1) + timedelta(offset)

    rows = [("long", day(offset), float(offset)) for offset in (0, 3, 9, 10, 12)] + [
        ("short", day(0), 1.0)
    ]
    averages_df = stepped_moving_average(
        table(spark, "k string, d date, v double", rows), ["k"], "d", "v", 4, 2
    )
    assert collect_by_key(averages_df, "window_end", value="mean") == {
        day(12): 31 / 3,
        day(10): 9.5,
        day(6): 3,
    }
