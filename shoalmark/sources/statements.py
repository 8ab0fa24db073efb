"""Run user-supplied SQL queries against a source's tables.

Statements are Spark SQL with source table names and ``:name`` parameters. Spark binds the values, which
prevents SQL injection. Lists are bound as arrays, except in ``IN (:name)``, where they are expanded item
by item to allow predicate pushdown. Only read-only queries are accepted.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from shoalmark.sources.tables import load, get_table_types

LIST_TYPES = (list, tuple, range, set, frozenset)

# Match comments and quoted text only so that markers inside them are ignored.
COMMENT_PATTERN = r"--[^\n]*+|/\*(?>.*?\*/)"
QUOTED_PATTERN = (
    r"""\br'[^']*'|\br"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
)
PARAMETER_MARKER_PATTERN = re.compile(
    rf"{COMMENT_PATTERN}|{QUOTED_PATTERN}|::|(?P<list>\bIN\s*\(\s*(?=:\w+\s*\)))?:(?P<name>\w+)|(?P<end>;(?:\s|{COMMENT_PATTERN})*\Z)",
    re.IGNORECASE | re.DOTALL,
)


class StatementError(ValueError):
    """Raised when a statement is not a query, or the supplied values do not match its parameters."""


@dataclass(frozen=True)
class StatementRun:
    """A statement's lazily evaluated ``rows``, referenced ``tables`` and bound parameter ``values``."""

    rows: DataFrame
    tables: list[str]
    values: dict[str, object]


def run_statement(
    spark: SparkSession,
    source: str,
    statement: str,
    params: Mapping[str, object] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> StatementRun:
    """Bind a query to a source's tables and to ``params``, falling back to ``defaults``.

    A default may be a callable that takes ``params``; it is evaluated only if the statement needs it.
    Unused entries in ``params`` are rejected, since a mistyped name would silently fall back to the default.
    Source tables shadow session tables of the same name, and no temporary views remain afterwards.
    """
    params, defaults = dict(params or {}), defaults or {}
    param_names = {
        match["name"]
        for match in PARAMETER_MARKER_PATTERN.finditer(statement)
        if match["name"]
    }
    if unused := sorted(set(params) - param_names):
        expected = ", ".join(sorted(param_names)) or "none"
        raise StatementError(
            f"The statement has no parameter {', '.join(unused)}; its parameters are {expected}"
        )
    values = {
        name: defaults[name] for name in sorted(param_names) if name in defaults
    } | params
    values = {
        name: _normalise_parameter_value(value(params) if callable(value) else value)
        for name, value in values.items()
    }

    expanded_sql, sql_args = _expand_list_parameters(statement, values)
    tables = find_referenced_tables(statement, get_table_types(spark, source))
    table_dfs = {
        f"table_{i}": load(spark, source, name) for i, name in enumerate(tables)
    }
    # Escape braces, which PySpark treats as format placeholders when DataFrames are passed.
    expanded_sql = (
        re.sub("([{}])", r"\1\1", expanded_sql) if table_dfs else expanded_sql
    )
    query = bind_table_relations(
        expanded_sql, {name: f"{{{key}}}" for name, key in zip(tables, table_dfs)}
    )
    try:
        return StatementRun(spark.sql(query, sql_args, **table_dfs), tables, values)
    except (AnalysisException, ParseException) as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            name = error.getMessageParameters()["name"]
            raise StatementError(
                f"Parameter {name} has neither a value nor a default"
            ) from None
        if isinstance(error, ParseException):
            raise StatementError(
                f"The statement must be a single query. {error.getMessage()}"
            ) from None
        raise


def find_referenced_tables(statement: str, tables: Collection[str]) -> list[str]:
    """Return the tables whose names appear in a statement, so that only those need to be loaded."""
    return sorted(
        name
        for name in tables
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", statement, re.IGNORECASE)
    )


def bind_table_relations(statement: str, relations: Mapping[str, str]) -> str:
    """Bind each table name to its relation with a CTE. The statement is parenthesised so only a query is valid."""
    ctes = ", ".join(
        f"`{name.replace('`', '``')}` AS (TABLE {relation})"
        for name, relation in relations.items()
    )
    return f"{'WITH ' if ctes else ''}{ctes} ({statement}\n)"


def _normalise_parameter_value(value: object) -> object:
    return list(value) if isinstance(value, LIST_TYPES) else value


def _expand_list_parameters(
    statement: str, values: Mapping[str, object]
) -> tuple[str, dict[str, object]]:
    """Expand IN lists to one marker per item and strip any trailing semicolon. Return the SQL and its bind values."""
    sql_args = {}

    def replace_marker(match: re.Match) -> str:
        name = match["name"]
        if name not in values:
            return "" if match["end"] else match[0]
        if not (match["list"] and isinstance(values[name], list)):
            sql_args[name] = values[name]
            # Without the space, Spark would parse a negative value after a minus sign as a comment.
            return match[0].replace(":", " :")
        item_args = {f"_{name}_item{i}": item for i, item in enumerate(values[name])}
        sql_args.update(item_args)
        return match["list"] + (
            ", ".join(f":{marker}" for marker in item_args) or "SELECT NULL WHERE false"
        )

    return PARAMETER_MARKER_PATTERN.sub(replace_marker, statement), sql_args
