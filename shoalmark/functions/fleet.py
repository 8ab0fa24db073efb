"""Fishery ids, gear codes and the target species of each fishery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, when

from shoalmark.functions.numbers import ColumnOrName, column, zero_if_null
from shoalmark.functions.rules import invert_mapping, classify, map_lookup
from shoalmark.functions.text import normalise_keyword

DEFAULT_SPECIES = "396"

# Fishery ids (fid). 0 means unknown.
TRAWL, HALIBUT, SABLEFISH, DOGFISH_LINGCOD, LINE_ROCKFISH = FISHERIES = (1, 2, 3, 4, 5)
LINE_AND_TRAP_FISHERIES = (HALIBUT, SABLEFISH, DOGFISH_LINGCOD, LINE_ROCKFISH)
UNASSIGNED_LONGLINE = 8
FOREIGN = 9
ALL_FISHERIES = 10
FISHERY_NAMES = dict(
    zip(
        FISHERIES, ("trawl", "halibut", "sablefish", "dogfish_lingcod", "line_rockfish")
    )
)

# The licence sectors of each fishery.
FISHERY_SECTORS = {
    TRAWL: ("GROUNDFISH TRAWL", "JOINT VENTURE TRAWL"),
    HALIBUT: ("HALIBUT",),
    SABLEFISH: ("SABLEFISH",),
    DOGFISH_LINGCOD: ("LINGCOD", "SPINY DOGFISH", "SCHEDULE II"),
    LINE_ROCKFISH: ("ROCKFISH INSIDE", "ROCKFISH OUTSIDE", "ZN"),
    UNASSIGNED_LONGLINE: ("GROUNDFISH LONGLINE",),
    FOREIGN: ("FOREIGN",),
}

# The fishery for each combined licence when hook gear is used. Trap gear always maps to sablefish.
MIXED_SECTORS = {
    "HALIBUT AND SABLEFISH": HALIBUT,
    "K/L": HALIBUT,
    "K/ZN": LINE_ROCKFISH,
}

# Gear codes and their logbook names. 0 means unknown.
BOTTOM_TRAWL = 1
TRAP = 2
MIDWATER_TRAWL = 3
HOOK_AND_LINE = 4
LONGLINE = 5
GEAR_NAMES = {
    BOTTOM_TRAWL: ("BOTTOM TRAWL", "UNKNOWN TRAWL"),
    TRAP: ("TRAP",),
    MIDWATER_TRAWL: ("MIDWATER TRAWL",),
    HOOK_AND_LINE: ("HOOK AND LINE",),
    LONGLINE: ("LONGLINE",),
}

# Domestic fishery -> gear codes whose foreign catch is attributed to it.
FOREIGN_FISHERY_BY_GEAR = {
    TRAWL: (BOTTOM_TRAWL, MIDWATER_TRAWL),
    HALIBUT: (LONGLINE,),
    SABLEFISH: (TRAP,),
    LINE_ROCKFISH: (HOOK_AND_LINE,),
}

# The target species of the line and trap fisheries. The trawl fishery targets all rockfish.
TARGET_SPECIES = {
    HALIBUT: ("614",),
    SABLEFISH: ("454", "455"),
    DOGFISH_LINGCOD: ("042", "044", "467"),
    LINE_ROCKFISH: ("407", "424", "431", "433", "442"),
}


def gear_number(gear: ColumnOrName = "gear") -> Column:
    """Map a logbook gear name to its gear code."""
    return map_lookup(normalise_keyword(gear), invert_mapping(GEAR_NAMES), 0)


def fishery_number(
    sector: ColumnOrName = "fishery_sector", gear: ColumnOrName = "gear"
) -> Column:
    """Map a sector name to its fishery id, using the gear to resolve combined licences.

    Both rules share one lookup table indexed by sector and gear code, so each string is normalised only once.
    """
    gear_codes = (0, *GEAR_NAMES)
    fids_by_sector = {
        name: [fid] * len(gear_codes)
        for name, fid in invert_mapping(FISHERY_SECTORS).items()
    }
    for name, hook_fid in MIXED_SECTORS.items():
        fid_by_gear = {TRAP: SABLEFISH, HOOK_AND_LINE: hook_fid, LONGLINE: hook_fid}
        fids_by_sector[name] = [
            fid_by_gear.get(gear_code, 0) for gear_code in gear_codes
        ]
    return zero_if_null(
        get(map_lookup(normalise_keyword(sector), fids_by_sector), gear_number(gear))
    )


def domestic_fishery(
    fid: ColumnOrName = "fid", gear_no: ColumnOrName = "gear_no"
) -> Column:
    """Reassign foreign fleets to the domestic fishery that uses the same gear."""
    fid = column(fid)
    return when(
        fid == FOREIGN, classify(gear_no, FOREIGN_FISHERY_BY_GEAR, 0)
    ).otherwise(fid)
