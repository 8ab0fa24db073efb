"""Numeric helpers for fishery records, where both 0 and null mean "not recorded"."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, try_divide, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return fill_null(value, 0)


def positive_or_null(value: ColumnOrName) -> Column:
    """Replace zero and negative values with null."""
    value = column(value)
    return when(value > 0, value)


def null_if_zero(value: ColumnOrName) -> Column:
    """Replace zeros with null."""
    value = column(value)
    return when(value != 0, value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` where the quotient is undefined."""
    quotient = try_divide(numerator, denominator)
    return quotient if default is None else fill_null(quotient, default)


def share(
    value: ColumnOrName, partition_by: Sequence[str], default: float | None = None
) -> Column:
    """Return a row's fraction of its group total. Uses a window, so apply it to aggregated data, not raw rows."""
    return ratio(value, F.sum(value).over(Window.partitionBy(*partition_by)), default)


def min_max_scale(
    value: ColumnOrName,
    partition_by: Sequence[str],
    low: float = 0.0,
    high: float = 1.0,
) -> Column:
    """Rescale aggregated values linearly to ``low``..``high`` within each group; null if they are all equal."""
    window = Window.partitionBy(*partition_by)
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    return low + (high - low) * try_divide(
        column(value) - min_value, max_value - min_value
    )


def round_half_away_from_zero(value: Column) -> Column:
    """Round halves away from zero, without the decimal arithmetic that makes ``round`` slow on raw rows."""
    return when(value < 0, ceil(value - 0.5)).otherwise(floor(value + 0.5))


def bin_number(value: ColumnOrName, width: float) -> Column:
    """Return the index of a value's equal-width, right-closed bin. Bin 1 is (0, width]."""
    return ceil(column(value) / width)


def band_number(value: ColumnOrName, cut_points: Sequence[float]) -> Column:
    """Return the 1-based index of a value's right-closed band, given ascending ``cut_points``."""
    value = column(value)
    return sum(((value > cut_point).cast("int") for cut_point in cut_points), lit(1))


def plus_group(age: ColumnOrName, max_age: int) -> Column:
    """Cap ages at ``max_age`` to form a plus group, preserving nulls."""
    age = column(age)
    return when(age > max_age, max_age).otherwise(age)


def ternary_coordinates(
    left: Column, right: Column, top: Column
) -> tuple[Column, Column]:
    """Convert three components, one per vertex, to (x, y) coordinates in a ternary plot with unit sides."""
    total = left + right + top
    return try_divide(right + top / 2, total), try_divide(top, total) * math.sqrt(3) / 2
