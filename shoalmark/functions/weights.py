"""Catch weights and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, struct, try_divide, when

from shoalmark.functions.numbers import (
    ColumnOrName,
    column,
    null_if_zero,
    fill_null,
    zero_if_null,
    positive_or_null,
)
from shoalmark.functions.rules import classify, map_lookup
from shoalmark.functions.text import normalise_keyword

POUNDS_PER_KG = 2.20459
METRES_PER_FATHOM = 1.8288

# Conversion factors from length units to millimetres.
MILLIMETRES_PER_UNIT = {
    "mm": 1.0,
    "cm": 10.0,
    "in": 25.4,
    "m": 1000.0,
    "fm": 1000 * METRES_PER_FATHOM,
}

# Conversion factors from substance amount units to milligrams.
AMOUNT_UNITS_MG = {
    0.001: ("mcg",),
    1.0: ("mg",),
    1000.0: ("g", "pct", "pdw", "ppm", "ppt"),
    1000000.0: ("kg", "L"),
}

# Conversion factors from tissue units to kilograms.
TISSUE_UNITS_KG = {
    1e-9: ("mcg",),
    1e-6: ("mg",),
    0.001: ("g",),
    0.1: ("pct", "pdw"),
    1.0: ("kg", "L", "ppt"),
    1000.0: ("ppm",),
}


def total_catch_kg() -> Column:
    """Return the sum of a catch row's landed and discarded weights in kilograms."""
    return zero_if_null("landed_kg") + zero_if_null("discarded_kg")


def recorded_weight_kg(disposition: str, piece_kg: ColumnOrName) -> Column:
    """Return the ``landed`` or ``discarded`` weight, estimated from the piece count if null or 0.

    Negative corrections are preserved so that totals reconcile with the source records.
    """
    return coalesce(
        null_if_zero(f"{disposition}_kg"),
        col(f"{disposition}_pcs") * column(piece_kg),
        lit(0.0),
    )


def gross_catch_kg(piece_kg: ColumnOrName, default_piece_kg: float = 0.5) -> Column:
    """Return landed plus discarded weight, falling back to piece counts and ignoring negative corrections."""
    piece_kg = fill_null(piece_kg, default_piece_kg)
    landed, discarded = (
        coalesce(
            positive_or_null(f"{disposition}_kg"),
            positive_or_null(f"{disposition}_pcs") * piece_kg,
            lit(0.0),
        )
        for disposition in ("landed", "discarded")
    )
    return landed + discarded


def landing_slip_kg(
    weight: ColumnOrName = "weight", unit: ColumnOrName = "weight_unit"
) -> Column:
    """Convert a landing slip's weight to kilograms. Units other than PND, KGM or MET yield null."""
    weight = column(weight)
    unit = normalise_keyword(unit)
    return (
        when(unit == "PND", weight / POUNDS_PER_KG)
        .when(unit == "KGM", weight)
        .when(unit == "MET", weight * 1000)
    )


def convert_length(amount: ColumnOrName, unit: ColumnOrName, to: str = "mm") -> Column:
    """Convert a length or depth between units in ``MILLIMETRES_PER_UNIT``. Unknown source units yield null."""
    return (
        column(amount)
        * map_lookup(unit, MILLIMETRES_PER_UNIT)
        / MILLIMETRES_PER_UNIT[to]
    )


def dry_concentration(
    assay: ColumnOrName, amount_unit: str = "mg", per_unit: str = "kg"
) -> Column:
    """Convert an assay to a dry-weight basis, returning a struct of ``concentration`` and ``unit``.

    Unknown substance units pass through unconverted, and unknown tissue units default to grams.
    Amounts in ``pdw`` (percent of dry weight) need no moisture correction.
    """
    assay = column(assay)
    target_unit_mg = _get_unit_factor(amount_unit, AMOUNT_UNITS_MG)
    target_unit_kg = _get_unit_factor(per_unit, TISSUE_UNITS_KG)
    factor = classify(assay["amount_unit"], AMOUNT_UNITS_MG) / target_unit_mg
    moisture = when(assay["amount_unit"] == "pdw", 0.0).otherwise(assay["moisture"])
    tissue_mass = (
        assay["per_amount"]
        * classify(assay["per_unit"], TISSUE_UNITS_KG, 0.001)
        / target_unit_kg
    )
    substance_unit = when(factor.isNotNull(), amount_unit).otherwise(
        assay["amount_unit"]
    )
    return struct(
        try_divide(
            assay["amount"] * fill_null(factor, 1.0), tissue_mass * (1 - moisture)
        ).alias("concentration"),
        concat(substance_unit, lit(f"/{per_unit}")).alias("unit"),
    )


def _get_unit_factor(unit: str, units_by_factor: dict[float, tuple[str, ...]]) -> float:
    for factor, units in units_by_factor.items():
        if unit in units:
            return factor
    raise ValueError(f"Cannot convert to unknown unit {unit!r}")
