"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoalmark.sources.schemas import TABLE_SCHEMAS


def get_data_folder(name: str) -> Path:
    """One of the folders of test tables."""
    return Path(os.environ["TEST_DATA_DIR"]) / name


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table for a DDL schema or source table name from tuples or mappings (missing columns are null)."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from a schema and rows in the formats accepted by ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write source tables as Parquet files, and return their folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str, value: str | None = None) -> dict:
    """Collect rows, or just the ``value`` column, into a dict indexed by the key columns. Keys must be unique."""
    rows = collect_records(df)
    by_key = {_get_key(row, keys): row if value is None else row[value] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def group_by_key(rows: Iterable[Mapping], *keys: str) -> dict:
    """Group rows by the key columns."""
    groups = {}
    for row in rows:
        groups.setdefault(_get_key(row, keys), []).append(row)
    return groups


def read_report_rows(
    output_dir: Path, name: str, partition_glob: str = "**"
) -> list[dict]:
    """Read the rows of the latest version of a CSV report."""
    latest_version = max((output_dir / f"{name}.csv").iterdir())
    rows = []
    for part_path in sorted(latest_version.glob(f"{partition_glob}/part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def query(folder: Path | str, statement: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: Sequence[Mapping], expected: Sequence[Mapping], tolerance: float = 1e-8
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_cols = [
        name
        for name in actual[0]
        if any(isinstance(row[name], float) for row in actual)
    ]
    exact_cols = [name for name in actual[0] if name not in float_cols]

    def sort_key(row: Mapping) -> tuple:
        return repr([row[name] for name in exact_cols]), [
            round(row[name] or 0, 6) for name in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            rows_match = all(
                actual_row[name] == expected_row[name] for name in exact_cols
            ) and all(
                _is_close(actual_row[name], expected_row[name], tolerance)
                for name in float_cols
            )
            assert rows_match, f"\n     got {actual_row}\nexpected {expected_row}"


def _is_close(actual: float | None, expected: float | None, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10)


def _get_key(row: Mapping, keys: Sequence[str]):
    return row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
