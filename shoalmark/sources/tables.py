"""Load source tables by name and validate their columns.

A *source* specifies where the tables are stored: a directory containing ``NAME.parquet`` (or ``.orc``,
``.csv``, ``.txt``, ``.json``), ``catalog:DATABASE`` for a Spark database, or ``catalog:`` for the
current session's tables and views.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from shoalmark.sources.folders import Folder
from shoalmark.sources.schemas import TABLE_SCHEMAS

CATALOG_PREFIX = "catalog:"
TABLE, VIEW = "TABLE", "VIEW"

# File extensions and their Spark formats, in lookup order.
FILE_FORMATS = {
    "parquet": "parquet",
    "orc": "orc",
    "csv": "csv",
    "txt": "csv",
    "json": "json",
}

# RFC 4180 CSV that preserves commas, quotes, backslashes, line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The only tables in TABLE_SCHEMAS with multiline text fields. Files for the others remain splittable.
FREE_TEXT_TABLES = ("fishing_trips", "landing_slips")


class MissingTableError(LookupError):
    """Raised when a source has no table matching the requested name or pattern."""


class EmptySourceError(MissingTableError):
    """Raised when a source contains no tables."""


class NoMatchingTableError(MissingTableError):
    """Raised when a source has tables, but none match the requested type and pattern."""


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"Table {table_name} lacks required columns: {', '.join(missing)}"
        )


def load(
    spark: SparkSession, source: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table from a source. Binary formats take precedence over text formats, which use a declared schema."""
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        if spark.catalog.tableExists(get_qualified_name(source, name)):
            return spark.table(get_qualified_name(source, name))
    else:
        for suffix, file_format in FILE_FORMATS.items():
            location = Folder(spark, source) / f"{name}.{suffix}"
            if location.exists():
                single_line_records = (
                    name in TABLE_SCHEMAS and name not in FREE_TEXT_TABLES
                )
                return _read_files(
                    location,
                    file_format,
                    schema or TABLE_SCHEMAS.get(name),
                    single_line_records,
                )
    raise MissingTableError(f"No table named {name} in {source}")


def load_all(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a source."""
    return [load(spark, source, name) for name in names]


def resolve_table(
    spark: SparkSession, source: str, name: str, schema: str | None = None
) -> DataFrame:
    """Like ``load``, but a session table or view with the same name takes precedence."""
    return (
        spark.table(name)
        if spark.catalog.tableExists(name)
        else load(spark, source, name, schema)
    )


def get_qualified_name(source: str, name: str) -> str:
    """Return the table name, qualified with the database if the ``catalog:`` source specifies one."""
    return ".".join(filter(None, [source.removeprefix(CATALOG_PREFIX), name]))


def get_table_types(spark: SparkSession, source: str) -> dict[str, str]:
    """Map each table name in a source to its type, ``TABLE`` or ``VIEW``."""
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        database = source.removeprefix(CATALOG_PREFIX)
        sql_args = [database or spark.catalog.currentDatabase()]
        entries, views = (
            spark.sql(f"SHOW {object_type} IN IDENTIFIER(?)", sql_args).collect()
            for object_type in ("TABLES", "VIEWS")
        )
        # Spark lists temporary views under every database, although they belong to the session.
        types = {name: TABLE for _, name, is_temporary in entries if not is_temporary}
        return types | {
            name: VIEW
            for _, name, is_temporary in views
            if not (is_temporary and database)
        }
    entries = (entry.rpartition(".") for entry in Folder(spark, source).names())
    return {
        stem: TABLE for stem, _, suffix in entries if stem and suffix in FILE_FORMATS
    }


def list_tables(
    spark: SparkSession,
    source: str,
    pattern: str = "",
    allowed_names: Collection[str] | None = None,
    types: Collection[str] | None = None,
) -> list[str]:
    """Return the sorted names of a source's tables and views, filtered by ``types`` and a regex search for ``pattern``.

    If ``allowed_names`` is given, all other entries are treated as absent from the source.
    """
    entries = {
        name: table_type
        for name, table_type in get_table_types(spark, source).items()
        if allowed_names is None or name in allowed_names
    }
    if not entries:
        raise EmptySourceError(f"No tables in {source}")
    requested_types = {
        table_type.upper()
        for table_type in (
            [types] if isinstance(types, str) else types or (TABLE, VIEW)
        )
    }
    matching_names = sorted(
        name
        for name, table_type in entries.items()
        if table_type in requested_types and re.search(pattern, name)
    )
    if not matching_names:
        raise NoMatchingTableError(
            f"No table in {source} matches {pattern!r} and is a {' or '.join(sorted(requested_types)).lower()}; "
            f"it has {', '.join(sorted(entries))}"
        )
    return matching_names


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_spec: tuple[str, object, object] | None = None,
    connections: int = 16,
    **options: str,
) -> DataFrame:
    """Read a table, or a parenthesised query with an alias, from a database over JDBC.

    ``partition_spec`` is a numeric or date partition column with its approximate lower and upper bounds;
    without it, the read uses a single connection. Filters, projections and limits are pushed down.
    Pass credentials in ``options``. Register the result as a view to use it through ``catalog:``.
    """
    jdbc_options = {"url": url, "dbtable": table, "fetchsize": "10000"}
    if partition_spec:
        column, lower_bound, upper_bound = partition_spec
        jdbc_options.update(
            partitionColumn=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=connections,
        )
    return spark.read.format("jdbc").options(**{**jdbc_options, **options}).load()


def _read_files(
    location: Folder, file_format: str, schema: str | None, single_line_records: bool
) -> DataFrame:
    reader = location.spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS, enforceSchema="false").option(
            "multiLine", not single_line_records
        )
    if file_format in ("csv", "json") and schema:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.load(location.path)
