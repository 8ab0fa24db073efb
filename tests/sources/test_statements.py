"""Test user-supplied SQL: parameter binding, defaults, scan pushdown and validation."""

from datetime import date

import pytest

from shoalmark.cli import main
from shoalmark.plans.catch.statements import (
    CATCH_BY_CATEGORY_SQL,
    caller_statement,
    get_standard_defaults,
)
from shoalmark.sources import StatementError, Workspace, run_statement
from tests.rows import SPECIES, catch_row, stratum_row
from tests.support import get_physical_plan, collect_records, write_source

# Synthetic SQL injection payloads and escaping edge cases.
SQL_INJECTION_VALUES = [
    "x' OR 'a'='a",
    "x\\' OR true --",
    "\\",
    "'); DROP TABLE merged_catch; --",
    '" /* ',
    ":other ? {table_0} {",
    "${spark.app.name}",
    "line\nbreak \\u0027 é",
    "",
]


@pytest.fixture
def source(tmp_path):
    catch = [
        catch_row(),
        catch_row(depth_m=None, discarded_kg=1.0),
        catch_row(depth_m=1201.0),
        catch_row(major_code="02"),
        catch_row(trip_id=2, species_code="042"),
        catch_row(trip_id=3, species_code="418"),
    ]
    trips = [{"trip_id": 1, "trip_category": "OPT A"}, {"trip_id": 2}]
    strata = [
        stratum_row(1, survey_id=7),
        stratum_row(2, survey_id=7),
        stratum_row(3, survey_id=4),
    ]
    tables = {
        "merged_catch": catch,
        "fishing_trips": trips,
        "species_codes": SPECIES,
        "survey_strata": strata,
    }
    return write_source(tmp_path / "in", **tables)


def collect_statement_rows(spark, source, statement, **given):
    result = run_statement(
        spark, source, statement, given, get_standard_defaults(spark, source)
    )
    return [tuple(row.values()) for row in collect_records(result.rows)]


def test_parameter_binding_prevents_sql_injection(spark, source):
    scalar_params = {f"value{i}": value for i, value in enumerate(SQL_INJECTION_VALUES)}
    columns = ", ".join(f":{name} AS {name}" for name in scalar_params)
    statement = f"SELECT {columns}, :all AS listed, count_if(species_code IN (:all)) FROM merged_catch"
    assert collect_statement_rows(
        spark, source, statement, **scalar_params, all=SQL_INJECTION_VALUES
    ) == [(*SQL_INJECTION_VALUES, SQL_INJECTION_VALUES, 0)]


def test_binding_preserves_types_and_negative_value_does_not_start_comment(
    spark, source
):
    statement = "SELECT :day + 1 AS day, 1-:n AS n, :x AS x, NOT :flag AS flag, :nothing IS NULL AS missing"
    params = {
        "day": date(2020, 2, 28),
        "n": -(2**40),
        "x": 0.1,
        "flag": True,
        "nothing": None,
    }
    assert collect_statement_rows(spark, source, statement, **params) == [
        (date(2020, 2, 29), 1 + 2**40, 0.1, False, True)
    ]


def test_comments_quotes_casts_and_braces_are_not_parameters(spark, source):
    statement = """
        -- it's about :nothing; really
        SELECT 'IN (:majors) {a};' AS `a:b`, '7'::int /* :skip' */, count(*) FROM Merged_Catch; -- done
    """
    result = run_statement(
        spark, source, statement, {}, get_standard_defaults(spark, source)
    )
    assert (result.values, result.tables, tuple(result.rows.first())) == (
        {},
        ["merged_catch"],
        ("IN (:majors) {a};", 7, 6),
    )


def test_in_clause_accepts_empty_list_or_scalar(spark, source):
    predicates = (
        "IN (:none)",
        "NOT IN (:none)",
        "in( :one )",
        "IN (:two)",
        "IN (:one, '418')",
    )
    count_exprs = ", ".join(
        f"count_if(species_code {predicate}) AS n{i}"
        for i, predicate in enumerate(predicates)
    )
    actual = collect_statement_rows(
        spark,
        source,
        f"SELECT {count_exprs} FROM merged_catch",
        none=[],
        one="042",
        two=("042", "396"),
    )
    assert actual == [(0, 6, 1, 5, 2)]


def test_omitted_parameters_use_defaults(spark, source):
    assert sorted(
        collect_statement_rows(
            spark, source, CATCH_BY_CATEGORY_SQL, species=["396", "042", "418"]
        )
    ) == [
        ("042", "UNKNOWN", 1, 1, 100),
        ("396", "OPT A", 2, 1, 201),
        ("418", "UNKNOWN", 1, 1, 100),
    ]
    actual = collect_statement_rows(
        spark,
        source,
        CATCH_BY_CATEGORY_SQL,
        species=["396", "042"],
        max_depth=2000,
        skip="UNKNOWN",
    )
    assert actual == [("396", "OPT A", 3, 1, 301)]


def test_defaults_include_values_from_source_lookup_tables(spark, source):
    statement = "SELECT :rockfish AS a, :other_rockfish AS b, :surveys AS c, :piece_kg AS d, size(:species) AS e"
    assert collect_statement_rows(spark, source, statement, species=["418", "614"]) == [
        (["396", "418"], ["418"], [4, 7], 1.5, 2)
    ]


def test_binding_preserves_predicate_pushdown_and_column_pruning(spark, source):
    statement = "SELECT trip_id FROM merged_catch WHERE species_code IN (:species) AND depth_m <= :max_depth"
    plan = get_physical_plan(
        run_statement(
            spark, source, statement, {"species": ["042", "396"]}, {"max_depth": 90}
        ).rows
    )
    assert (
        "In(species_code, [042,396])" in plan
        and "LessThanOrEqual(depth_m,90.0)" in plan
    )
    assert (
        "ReadSchema: struct<trip_id:bigint,depth_m:double,species_code:string>" in plan
    )


@pytest.mark.parametrize(
    "statement, given, message",
    [
        (CATCH_BY_CATEGORY_SQL, {}, "species has neither a value nor a default"),
        ("SELECT :wanted", {}, "wanted has neither a value nor a default"),
        (CATCH_BY_CATEGORY_SQL, {"species": "396", "major": 5}, "no parameter major;"),
        ("SELECT :piece_kg", {}, "only where species are given"),
        ("DROP VIEW merged_catch", {}, "single query"),
        ("INSERT INTO merged_catch TABLE merged_catch", {}, "single query"),
        ("SELECT 1; SET spark.sql.ansi.enabled = false", {}, "single query"),
    ],
    ids=["no_species", "no_values", "mistyped", "no_weight", "drop", "insert", "two"],
)
def test_invalid_statement_or_parameters_raise_descriptive_error(
    spark, source, statement, given, message
):
    with pytest.raises(StatementError, match=message):
        collect_statement_rows(spark, source, statement, **given)


def test_existing_temp_views_are_preserved(spark, source):
    spark.range(2).createTempView("merged_catch")
    try:
        tables_before = spark.catalog.listTables()
        assert collect_statement_rows(
            spark, source, "SELECT count(*) FROM merged_catch"
        ) == [(6,)]
        assert collect_statement_rows(
            spark, "catalog:", "SELECT id FROM merged_catch ORDER BY id DESC LIMIT :top"
        ) == [(1,), (0,)]
        assert spark.catalog.listTables() == tables_before
    finally:
        spark.catalog.dropTempView("merged_catch")


def test_cli_runs_sql_file_and_records_history(spark, source, tmp_path):
    sql_file = tmp_path / "trips.sql"
    output_dir = str(tmp_path / "out")
    sql_file.write_text(
        "SELECT DISTINCT trip_id FROM merged_catch WHERE species_code IN (:species) LIMIT :top;\n"
    )
    main(
        [
            "run",
            "caller_statement",
            source,
            "--out",
            output_dir,
            "--set",
            f"file={sql_file}",
            "--set",
            "species=['042']",
        ]
    )
    ((result_df, settings),) = Workspace(spark, output_dir).history("statement_result")
    assert collect_records(result_df) == [{"trip_id": 2}]
    assert (settings["statement"], settings["source"]) == (sql_file.read_text(), source)
    assert (settings["values"], settings["tables"]) == (
        {"species": ["042"], "top": 20},
        ["merged_catch"],
    )
    with pytest.raises(StatementError, match="either a statement or"):
        caller_statement(spark, source)
