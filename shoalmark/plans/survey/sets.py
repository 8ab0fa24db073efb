"""Row-level column expressions for the survey sets table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, greatest, least, lit

from shoalmark.functions.geometry import decimal_degrees
from shoalmark.functions.numbers import (
    ColumnOrName,
    column,
    fill_null,
    zero_if_null,
    ratio,
)

TRAWL_GEAR = 1
LONGLINE_GEAR = 5

# Usability codes accepted for a tow: unknown, fully usable, and two kinds of minor fault.
USABLE_CODES = (0, 1, 2, 6)

DEPTH_RULES = ("begin", "end", "min", "max", "mean")


def is_usable_tow(codes: Sequence[int] = USABLE_CODES) -> Column:
    """Return whether a set is a trawl tow whose usability code is in ``codes`` or is null."""
    return (col("gear_code") == TRAWL_GEAR) & fill_null(
        col("usability").isin(*codes), True
    )


def position() -> dict[str, Column]:
    """Return a set's ``x`` and ``y`` in decimal degrees. Source longitudes are positive to the west."""
    return {
        "x": -decimal_degrees("lon_deg", "lon_min"),
        "y": decimal_degrees("lat_deg", "lat_min"),
    }


def sum_species_catch(
    species: Column | str, field: str = "weight_kg", data_type: str = "double"
) -> Column:
    """Sum ``field`` over a set's ``catches`` for a species, given as a code or a column. Return 0 if none match."""
    entries = F.filter("catches", lambda entry: entry["species_code"] == species)
    return zero_if_null(
        aggregate(
            entries,
            lit(0).cast(data_type),
            lambda acc, entry: acc + zero_if_null(entry[field]),
        )
    )


def swept_density(
    weight_kg: ColumnOrName, length_km: ColumnOrName, width_m: ColumnOrName
) -> Column:
    """Return the catch density in kilograms per square kilometre swept, or null if the swept area is zero."""
    return ratio(weight_kg, column(length_km) * column(width_m) / 1000)


def tow_depth(rule: str) -> Column:
    """Return a tow's depth under one of the ``DEPTH_RULES``. Min, max and mean ignore a null start or end depth."""
    start_depth = col("start_depth_m")
    end_depth = col("end_depth_m")
    min_depth = least(start_depth, end_depth)
    max_depth = greatest(start_depth, end_depth)
    return dict(
        zip(
            DEPTH_RULES,
            (start_depth, end_depth, min_depth, max_depth, (min_depth + max_depth) / 2),
        )
    )[rule]
