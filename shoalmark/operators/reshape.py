"""Cross-tabulation, pivots, unions and other DataFrame reshaping operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    grouping,
    row_number,
    when,
)
from pyspark.sql.types import NumericType

from shoalmark.functions.aggregates import total
from shoalmark.functions.numbers import fill_null
from shoalmark.functions.rules import explode_literals, first_match
from shoalmark.functions.text import null_if_empty
from shoalmark.sources import materialize

MISSING_NUMBER = 999
MISSING_TEXT = "NA"


def tonnes(kg: Column) -> Column:
    """Sum kilograms and convert to tonnes. This is the default aggregation for ``crosstab``."""
    return F.sum(kg) / 1000


def fill_missing_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace missing keys with sentinel values: 999 for numbers, ``NA`` for null or empty strings."""
    types = {field.name: field.dataType for field in rows.schema}
    return rows.withColumns(
        {
            key: (
                fill_null(key, MISSING_NUMBER)
                if isinstance(types[key], NumericType)
                else fill_null(null_if_empty(col(key).cast("string")), MISSING_TEXT)
            )
            for key in keys
        }
    )


def union_all_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_common_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, keeping only the columns common to all of them."""
    common_cols = [
        name for name in dfs[0].columns if all(name in df.columns for df in dfs)
    ]
    return union_all_columns(df.select(*common_cols) for df in dfs)


def expand_by_levels(rows: DataFrame, **levels: Iterable) -> DataFrame:
    """Repeat each row for every combination of the given literal levels."""
    for name, values in levels.items():
        rows = rows.withColumn(name, explode_literals(values))
    return rows


def build_level_grid(spark: SparkSession, **levels: Iterable) -> DataFrame:
    """Build the Cartesian product of the given literal levels, with one row per combination."""
    return expand_by_levels(spark.range(1, numPartitions=1), **levels).select(*levels)


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns, treating nulls as 0."""
    return df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in df.columns if name not in keys)
    )


def zero_fill(df: DataFrame, grid: DataFrame) -> DataFrame:
    """Sum the values in ``df`` by the grid's columns, filling unmatched grid rows with 0."""
    return sum_by(union_all_columns([df, grid]), grid.columns)


def densify(
    df: DataFrame, dimensions: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add zero-filled rows for missing combinations of the dimension values seen in each ``within`` group.

    The dimensions are the axes of a report, such as years and areas. Their distinct values are collected
    into arrays and exploded, so the cost is proportional to the output size. ``df`` is read twice.
    """
    grid = df.groupBy(*within).agg(
        *(collect_set(name).alias(name) for name in dimensions)
    )
    for name in dimensions:
        grid = grid.withColumn(name, explode(name))
    return zero_fill(df, grid)


def crosstab(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    agg_funcs: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Cross-tabulate any number of dimensions in dense long format: one row per cell, with 0 in empty cells.

    ``agg_funcs`` maps output column names to aggregations of ``value_col`` and defaults to ``tonnes``.
    """
    aggregates = [
        func(col(value_col)).alias(name)
        for name, func in (agg_funcs or {"tonnes": tonnes}).items()
    ]
    return densify(
        materialize(fill_missing_keys(rows, keys).groupBy(*keys).agg(*aggregates)), keys
    )


def aggregate_by_each_factor(
    rows: DataFrame, keys: Sequence[str], factors: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by the keys and each factor separately in one pass, labelling rows by ``factor`` and ``level``.

    The factors must share a data type. Missing keys and levels are filled by ``fill_missing_keys``.
    """
    factor_name = first_match((grouping(factor) == 0, factor) for factor in factors)
    grouped = fill_missing_keys(rows, [*keys, *factors]).groupingSets(
        [[*keys, name] for name in factors], *keys, *factors
    )
    return (
        grouped.agg(factor_name.alias("factor"), *aggregates)
        .withColumn("level", coalesce(*factors))
        .drop(*factors)
    )


def unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str],
    key_col: str = "key",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into key-value rows, keeping the other columns as identifiers."""
    return rows.unpivot(
        [name for name in rows.columns if name not in columns],
        list(columns),
        key_col,
        value_col,
    )


def pivot_wide(
    df: DataFrame,
    rows: Sequence[str],
    pivot_col: str,
    value_col: str,
    levels: Iterable | None = None,
    fill: float | None = 0,
) -> DataFrame:
    """Pivot a table with one row per cell to wide format: one column per level, with ``fill`` in empty cells.

    If ``levels`` is omitted, Spark infers them, up to ``spark.sql.pivotMaxValues``. A level that differs
    from an earlier column only in case gets a numeric suffix, since files cannot hold both names.
    """
    pivoted = (
        df.groupBy(*rows)
        .pivot(pivot_col, None if levels is None else list(levels))
        .agg(F.max(value_col))
    )
    headers = _make_unique_headers(pivoted.columns)
    temp_names = [f"_{i}" for i in range(len(headers))]
    values = [
        col(name) if fill is None else fill_null(name, fill)
        for name in temp_names[len(rows) :]
    ]
    return (
        pivoted.toDF(*temp_names)
        .select(*temp_names[: len(rows)], *values)
        .toDF(*headers)
    )


def assign_print_blocks(
    rows: DataFrame, within: Sequence[str], order_by: Sequence[str], n_blocks: int = 3
) -> DataFrame:
    """Add ``block_no`` and ``line_no`` so that each small group can be printed in side-by-side blocks."""
    group_window = Window.partitionBy(*within)
    row_index = row_number().over(group_window.orderBy(*order_by)) - 1
    n_lines = ceil(count("*").over(group_window) / n_blocks)
    return rows.withColumns(
        {
            "block_no": (floor(row_index / n_lines) + 1).cast("int"),
            "line_no": (row_index % n_lines + 1).cast("int"),
        }
    )


def pivot_print_blocks(
    df: DataFrame, within: Sequence[str], columns: Sequence[str], n_blocks: int = 3
) -> DataFrame:
    """Pivot the output of ``assign_print_blocks`` to one row per line, repeating ``columns`` for each block."""
    aggregates = [
        F.max(when(col("block_no") == block, col(name))).alias(f"{name}_{block}")
        for block in range(1, n_blocks + 1)
        for name in columns
    ]
    return df.groupBy(*within, "line_no").agg(*aggregates)


def _make_unique_headers(names: Sequence[str]) -> list[str]:
    headers, seen = [], set()
    for name in names:
        header, suffix = name, 1
        while header.lower() in seen:
            suffix += 1
            header = f"{name} ({suffix})"
        headers.append(header)
        seen.add(header.lower())
    return headers
