"""Analyst-configurable settings for a catch reconstruction run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    FISHERIES,
    LINE_AND_TRAP_FISHERIES,
    TRAWL,
)
from shoalmark.functions.rules import map_lookup

YearRange = tuple[int, int]
FisheryYears = YearRange | Mapping[int, YearRange]

FIRST_YEAR = 1918
LAST_YEAR_WITHOUT_GEAR = 1950
DOMESTIC_NATION = "CA"

# Per-fishery defaults: the first year of reliable species landings, the years for which discards are
# estimated from a discard rate, and the years of observer data used to compute that rate.
REPORTED_FROM = dict(zip(FISHERIES, (1996, 2000, 2007, 2007, 1986)))
DISCARD_YEARS = {
    TRAWL: (1954, 1995),
    **dict.fromkeys(LINE_AND_TRAP_FISHERIES, (1986, 2005)),
}
OBSERVER_YEARS = {
    TRAWL: (1997, 2006),
    **dict.fromkeys(LINE_AND_TRAP_FISHERIES, (2000, 2004)),
}

CATCH_SETTINGS = (
    "species",
    "database_overlap",
    "keep_seamounts",
    "keep_experiment",
    "move_boundary_grounds",
    "supplemental_history",
)
METHODS = {
    "gamma_method": ("arithmetic", "geometric", "depth_stratified", "event_ratio"),
    "delta_method": ("arithmetic", "geometric", "depth_stratified"),
    "database_overlap": ("add", "largest"),
    "rockfish_total": ("trf", "orf"),
}


@dataclass(frozen=True)
class Scenario:
    """Reconstruction settings. Year ranges are inclusive, and either shared by all fisheries or keyed by fid.

    Attributes:
        species: Code of the rockfish species to reconstruct.
        reference_years: Years used to estimate alpha, beta and gamma.
        reference_gears: Gear numbers used to filter the reference data, keyed by fid.
        reference_areas: Source table of major, minor and locality codes used to filter the reference data.
        reference_share: Alternative to ``reference_areas`` that filters the reference data to the fishing grounds
            accounting for this share of the species' catch.
        discard_years: Years with estimated discards. Earlier years use zero and later years use reported discards.
        observer_years: Years used to estimate delta.
        reported_from: First year of reliable landings, keyed by fid. If None, it is inferred per area from the data.
        rockfish_total: Denominator of gamma: total rockfish (``trf``) or other rockfish (``orf``).
        gamma_method: Averaging method for gamma, the species-to-rockfish ratio.
        delta_method: Averaging method for delta, the discard rate.
        database_overlap: Whether to take the sum or the maximum of logbook databases that cover the same year.
        foreign_nations: Foreign nations whose fleets are included. If None, all are included.
        keep_seamounts: Whether to include seamount catch in the coastal catch.
        keep_experiment: Whether to include other rockfish from the open-fishing experiment in the rockfish total.
        move_boundary_grounds: Whether to reassign the boundary region, matched by area codes or position, to major 7.
        supplemental_history: Source table of the species' landings, such as ``species_history`` or ``catch_history``.
        supplemental_targets: Source table of coastwide target catch per fishery, such as ``target_history``.
    """

    species: str = DEFAULT_SPECIES
    reference_years: FisheryYears = (1997, 2005)
    reference_gears: Mapping[int, Sequence[int]] = field(default_factory=dict)
    reference_areas: str | None = None
    reference_share: float | None = None
    discard_years: FisheryYears = field(default_factory=DISCARD_YEARS.copy)
    observer_years: FisheryYears = field(default_factory=OBSERVER_YEARS.copy)
    reported_from: Mapping[int, int] | None = field(default_factory=REPORTED_FROM.copy)
    rockfish_total: str = "trf"
    gamma_method: str = "arithmetic"
    delta_method: str = "arithmetic"
    database_overlap: str = "add"
    foreign_nations: Sequence[str] | None = None
    keep_seamounts: bool = False
    keep_experiment: bool = True
    move_boundary_grounds: bool = False
    supplemental_history: str | None = None
    supplemental_targets: str | None = None

    def __post_init__(self) -> None:
        for setting, choices in METHODS.items():
            if getattr(self, setting) not in choices:
                raise ValueError(
                    f"{setting} must be one of {', '.join(choices)}, not {getattr(self, setting)!r}"
                )
        for setting in (
            "reference_years",
            "discard_years",
            "observer_years",
            "reported_from",
        ):
            value = getattr(self, setting)
            if isinstance(value, Mapping) and set(value) != set(FISHERIES):
                raise ValueError(
                    f"{setting} needs an entry for each of the fisheries {FISHERIES}"
                )

    def catch_settings(self) -> dict[str, object]:
        """Return the settings that affect the modern catch series. Scenarios with equal values can share the series."""
        return {name: getattr(self, name) for name in CATCH_SETTINGS}


def year_limits(years: FisheryYears) -> tuple[Column, Column]:
    """Return column expressions for the start and end year of the range for each row's ``fid``."""
    if not isinstance(years, Mapping):
        return lit(years[0]), lit(years[1])
    start_years, end_years = (
        {fid: year_range[i] for fid, year_range in years.items()} for i in (0, 1)
    )
    return map_lookup("fid", start_years), map_lookup("fid", end_years)


def get_overall_year_range(years: FisheryYears) -> YearRange:
    """Return the earliest start year and latest end year across all fisheries."""
    start_years, end_years = (
        zip(*years.values()) if isinstance(years, Mapping) else zip(years)
    )
    return min(start_years), max(end_years)


def within(years: FisheryYears) -> Column:
    """Return a predicate that checks whether a row's ``year`` is in the year range for its fishery."""
    return col("year").between(*year_limits(years))
