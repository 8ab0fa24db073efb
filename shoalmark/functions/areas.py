"""Map statistical areas to assessment areas, stocks and quota regions.

Area codes form the hierarchy major > minor > locality, and 0 means unknown. The functions expect
integer columns with those three names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shoalmark.functions.geometry import is_in_polygon
from shoalmark.functions.numbers import ColumnOrName, column, fill_null, zero_if_null
from shoalmark.functions.rules import (
    any_of,
    invert_mapping,
    classify,
    first_match,
    map_lookup,
    span,
)

FishingGround = tuple[int, int, int]
AREA_LEVELS = ("major", "minor", "locality")

# Coastal major area codes and their conventional names.
MAJOR_AREA_NAMES = {
    1: "4B",
    3: "3C",
    4: "3D",
    5: "5A",
    6: "5B",
    7: "5C",
    8: "5D",
    9: "5E",
}
MAJOR_AREAS = tuple(MAJOR_AREA_NAMES)
OFFSHORE_MAJOR_AREAS = span(3, 9)

# The (major, minor, locality) codes of each seamount. Seamount fish are not part of the coastal stocks.
SEAMOUNTS = {
    "Heck": (3, 24, 11),
    "Eickelberg": (3, 24, 12),
    "Union": (4, 27, 5),
    "Dellwood": (5, 11, 8),
    "Bowie": (9, 31, 10),
    "Pratt": (10, 33, 6),
    "Surveyor": (10, 33, 7),
    "Durgin": (10, 33, 8),
    "Murray": (10, 40, 4),
    "Cowie": (10, 40, 5),
    "Pathfinder": (11, 42, 1),
    "Morton": (11, 42, 2),
    "Miller": (11, 42, 3),
    "Cobb": (67, 67, 1),
    "Brown Bear": (67, 67, 2),
}

# Fishing grounds and polygon of the boundary region, which is assessed as part of major area 7.
BOUNDARY_MAJOR = 7
BOUNDARY_GROUNDS = ((6, 8, 6), (6, 8, 12), (9, 34, 1), (9, 34, 5))
BOUNDARY_POLYGON = (
    (-131.5, 52.33333333),
    (-132.0, 52.33333333),
    (-131.0, 51.5),
    (-130.0, 51.8),
    (-130.0, 52.16666667),
    (-131.2, 52.16666667),
)

# Gully -> (major areas it fully contains, its localities in minor area 8).
GULLY_MINOR = 8
GULLIES = {
    "GS": ((5,), (0, 1, 2, 7, 8, 9, 10, 13)),
    "MI": ((), (3, 4, 5)),
    "MR": ((7, 8), (6, 11, 12, 14, 15)),
}

# Stock -> major areas, for species whose stocks are defined by major area.
DEFAULT_STOCKS = {"4B": (1,), "3CD": (3, 4), "5AB": (5, 6), "5C": (7,), "5DE": (8, 9)}
SPECIES_STOCKS = {
    ("042", "044", "224", "225"): {"GULF": (1,), "OFFS": OFFSHORE_MAJOR_AREAS},
    ("056", "059", "222", "228", "626"): {
        "4B": (1,),
        "3CD": (3, 4),
        "5AB": (5, 6),
        "5CDE": (7, 8, 9),
    },
    ("394", "401", "403", "435", "451", "453", "454", "455", "602", "607", "614"): {
        "CST": MAJOR_AREAS
    },
    ("396",): DEFAULT_STOCKS,
    ("405", "437", "621"): {
        "4B": (1,),
        "3CD": (3, 4),
        "5AB": (5, 6),
        "5CD": (7, 8),
        "5E": (9,),
    },
    ("407", "424", "431", "433", "442"): {
        "4B": (1,),
        "3CD5A": (3, 4, 5),
        "5B": (6,),
        "5CD": (7, 8),
        "5E": (9,),
    },
    ("418",): {"4B": (1,), "3C": (3,), "3D5": span(4, 9)},
    ("439", "440"): {
        "4B": (1,),
        "3C": (3,),
        "3D5AB": (4, 5, 6),
        "5CD": (7, 8),
        "5E": (9,),
    },
    ("465", "467"): {
        "4B": (1,),
        "3C": (3,),
        "3D": (4,),
        "5AB": (5, 6),
        "5CDE": (7, 8, 9),
    },
}

# Species assessed by stock, and species for which the boundary region is reassigned to major area 7.
ASSESSED_SPECIES = ("225", "394", "396", "405", "440", "442", "455", "467", "602")
BOUNDARY_SPECIES = ("396", "440")

# Inshore minor areas where pollock (species 228) are assigned to an outside stock.
POLLOCK = "228"
INSHORE_MINOR_STOCKS = {"5AB": (12,), "3CD": (20,)}

# Labels for non-coastal major areas, shared by all species.
DISTANT_WATERS = {
    10: "AK",
    11: "BC",
    22: "OR",
    23: "CA",
    24: "MX",
    40: "RU",
    45: "PO",
    50: "JP",
    61: "1A",
    62: "1B",
    63: "1C",
    64: "2A",
    65: "2B",
    66: "2C",
    67: "3A",
    68: "4A",
}

# Quota region -> (management areas it fully contains, subareas keyed by area), in order of precedence.
QUOTA_REGIONS = {
    "3C": ((21, 23, 24, 121, 123), {124: span(1, 3), 125: (6,)}),
    "3D": ((25, 26, 126), {27: span(2, 11), 124: (4,), 125: span(1, 5), 127: (1, 2)}),
    "5A": ((11, 111), {12: (14,), 27: (1,), 127: (3, 4), 130: (1,)}),
    "4B": ((*span(12, 20), 28, 29), {}),
    "5C": ((6, 106), {2: span(1, 19), 102: (2, 3), 105: (2,), 107: (1,)}),
    "5B": ((*span(7, 10), *span(108, 110)), {107: (2, 3), 130: (2,)}),
    "5D": (
        (3, 4, 5, 103, 104),
        {1: span(2, 5), 101: span(4, 10), 102: (1,), 105: (1,)},
    ),
    "5E": ((142,), {1: (1,), 2: span(31, 100), 101: span(1, 3)}),
}


def format_major_codes(majors: Iterable[int] = MAJOR_AREAS) -> list[str]:
    """Format major area codes as two-digit strings, matching the catch table to allow predicate pushdown."""
    return [f"{major:02d}" for major in majors]


def parse_area_codes() -> dict[str, Column]:
    """Cast a catch row's three area codes to integers, using 0 for missing or invalid values."""
    return {
        level: zero_if_null(col(f"{level}_code").try_cast("int"))
        for level in AREA_LEVELS
    }


def is_in_grounds(grounds: Iterable[FishingGround]) -> Column:
    """Check whether a row is in one of the (major, minor, locality) fishing grounds. Null codes never match."""
    in_list = ", ".join(
        f"({major:d}, {minor:d}, {locality:d})" for major, minor, locality in grounds
    )
    if not in_list:
        return lit(False)
    return fill_null(
        expr(f"(int(major), int(minor), int(locality)) IN ({in_list})"), False
    )


def is_on_seamount() -> Column:
    """Check whether a row's area codes match a seamount."""
    return is_in_grounds(SEAMOUNTS.values())


def seamount_name() -> Column:
    """Return the name of a row's seamount, or null if none matches."""
    return first_match(
        (is_in_grounds([ground]), name) for name, ground in SEAMOUNTS.items()
    )


def gully() -> Column:
    """Return a row's gully, or an empty string if none matches."""
    return first_match(((_is_in_gully(name), name) for name in GULLIES), "")


def assessment_area() -> Column:
    """Return a row's slope-rockfish assessment area, or an empty string if none matches."""
    major, minor = col("major"), col("minor")
    return first_match(
        [
            ((major == 3) | (minor == 25), "3C"),
            (minor.isin(26, 27), "3D"),
            (_is_in_gully("GS") | _is_in_gully("MI"), "5AB"),
            (_is_in_gully("MR"), "5CD"),
            (minor.isin(31, 34), "5ES"),
            (minor == 35, "5EN"),
            (major == 1, "SG"),
        ],
        "",
    )


def adjusted_major(x: ColumnOrName = "x", y: ColumnOrName = "y") -> Column:
    """Return the major area, reassigning the boundary region (matched by codes or coordinates) to major area 7."""
    in_boundary_region = is_in_grounds(BOUNDARY_GROUNDS) | is_in_polygon(
        x, y, BOUNDARY_POLYGON
    )
    return when(in_boundary_region, BOUNDARY_MAJOR).otherwise(col("major"))


def species_major(
    x: ColumnOrName = "longitude", y: ColumnOrName = "latitude"
) -> Column:
    """Return ``adjusted_major`` for ``BOUNDARY_SPECIES`` and the recorded major area for all other species."""
    return when(
        col("species_code").isin(*BOUNDARY_SPECIES), adjusted_major(x, y)
    ).otherwise(col("major"))


def stock(
    major: ColumnOrName = "major", stocks: Mapping[str, Sequence[int]] = DEFAULT_STOCKS
) -> Column:
    """Map a major area to its stock using the given stock definitions."""
    return classify(major, stocks, "UNK")


def species_stock(species: ColumnOrName = "species_code") -> Column:
    """Return a row's stock using the stock definitions for its species."""
    species = column(species)
    inshore_stock = when(species == POLLOCK, classify("minor", INSHORE_MINOR_STOCKS))
    return coalesce(
        inshore_stock,
        _coastal_stock(species, "major"),
        map_lookup("major", DISTANT_WATERS),
        lit("UNK"),
    )


def assessed_stock(major: ColumnOrName) -> Column:
    """Return the coastal stock for rows of ``ASSESSED_SPECIES``, or ``UNK`` for other species and areas."""
    species = col("species_code")
    return fill_null(
        when(species.isin(*ASSESSED_SPECIES), _coastal_stock(species, major)), "UNK"
    )


def quota_region(
    area: ColumnOrName, subarea: ColumnOrName, x: ColumnOrName, y: ColumnOrName
) -> Column:
    """Map a management area, subarea and coordinates to a quota region, or ``00`` if none matches."""
    area, subarea, x, y = (
        zero_if_null(area),
        zero_if_null(subarea),
        column(x),
        column(y),
    )
    is_split_subarea = (area == 130) & (subarea == 3)
    position_rules = {
        # The boundary region, defined by its four bounding lines.
        "5C": y.between(92.9445665 + 0.3163707 * x, 52.33333)
        & x.between(-(y + 57.66623) / 0.83333, -(y + 29.3722978) / 0.6208634),
        "5B": is_split_subarea & (y <= 51.93333),
        "5E": is_split_subarea & (y > 51.93333),
    }
    rules = []
    for region, (whole_areas, subareas) in QUOTA_REGIONS.items():
        conditions = [
            (area == area_code) & subarea.isin(*members)
            for area_code, members in subareas.items()
        ]
        rules.append(
            (
                any_of(
                    [
                        area.isin(*whole_areas),
                        *conditions,
                        position_rules.get(region, lit(False)),
                    ]
                ),
                region,
            )
        )
    return first_match(rules, "00")


def _coastal_stock(species: Column, major: ColumnOrName) -> Column:
    return first_match(
        (species.isin(*codes), map_lookup(major, invert_mapping(stocks)))
        for codes, stocks in SPECIES_STOCKS.items()
    )


def _is_in_gully(name: str) -> Column:
    majors, localities = GULLIES[name]
    return col("major").isin(list(majors)) | (
        (col("minor") == GULLY_MINOR) & col("locality").isin(*localities)
    )
