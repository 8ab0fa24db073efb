"""Standardise the irregular historical survey series, each with its own filters, strata and areas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, when

from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import fill_null, positive_or_null, ratio
from shoalmark.functions.rules import all_of, first_match
from shoalmark.functions.weights import METRES_PER_FATHOM
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.reshape import union_all_columns
from shoalmark.plans.survey.biomass import biomass_index, summarise_strata
from shoalmark.plans.survey.sets import tow_depth
from shoalmark.plans.survey.tows import get_or_create_tows, with_waters
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all, materialize

DEPTH_BAND_KEY = ["preparation", "stratum"]


@dataclass(frozen=True)
class SeriesRule:
    """Filter and restratification settings that make one series comparable across years.

    Attributes:
        series_code: The series to prepare.
        depth_breaks_m: The depth boundaries of the new strata. Lower (shallow) bounds are inclusive.
        depth_rule: Which tow depth is used to assign the stratum.
        redrawn_years: The years in which tows are restratified by their own depth. Other years use the
            midpoint depth of the tow's recorded stratum. None uses the tow depth in all years.
        years: The first and last year to keep.
        skip_years: Years in that range to exclude because they followed a different design.
        vessels: The only vessels to keep. None keeps all that are not skipped.
        skip_vessels: Vessels to exclude because their gear was not comparable.
        known_vessel_only: Drop tows with a null vessel, as their gear measurements are unreliable.
        latitudes: The southern and northern bounds of the area surveyed in all years.
        waters: Keep only ``national`` or only ``foreign`` tows.
        areas_km2: The areas of the new strata. None estimates them from the series' recorded strata.
    """

    series_code: int
    depth_breaks_m: Sequence[float]
    depth_rule: str = "begin"
    years: tuple[int, int] = (1900, 2100)
    skip_years: Sequence[int] = ()
    vessels: Sequence[int] | None = None
    skip_vessels: Sequence[int] = ()
    known_vessel_only: bool = False
    latitudes: tuple[float, float] | None = None
    waters: str | None = None
    areas_km2: Sequence[float] | None = None
    redrawn_years: Sequence[int] | None = None

    def __post_init__(self) -> None:
        if len(self.depth_breaks_m) < 2 or any(
            low >= high for low, high in pairwise(self.depth_breaks_m)
        ):
            raise ValueError("depth_breaks_m needs at least two ascending depths")
        if (
            self.areas_km2 is not None
            and len(self.areas_km2) != len(self.depth_breaks_m) - 1
        ):
            raise ValueError("areas_km2 needs one area for each stratum")

    def bands(self) -> list[tuple[str, float, float, float | None]]:
        """Return each new stratum's name, depth bounds and configured area."""
        areas = self.areas_km2 or [None] * len(self.depth_breaks_m)
        return [
            (
                f"{low:.0f}-{high:.0f}m",
                float(low),
                float(high),
                None if area is None else float(area),
            )
            for (low, high), area in zip(pairwise(self.depth_breaks_m), areas)
        ]

    def stratum(self) -> Column:
        """Return a tow's new stratum, or null if none matches."""
        depth = tow_depth(self.depth_rule)
        if self.redrawn_years is not None:
            use_tow_depth = col("survey_year").isin(list(self.redrawn_years))
            depth = when(use_tow_depth, depth).otherwise(col("stratum_depth_m"))
        return first_match(
            ((depth >= low) & (depth < high), name)
            for name, low, high, _ in self.bands()
        )

    def covers(self) -> Column:
        """Return whether a tow passes the ``latitudes`` and ``waters`` filters."""
        conditions = [col("y").between(*self.latitudes)] if self.latitudes else []
        return fill_null(
            all_of(
                [*conditions, col("waters") == self.waters]
                if self.waters
                else conditions
            ),
            False,
        )

    def drop_reason(self) -> Column:
        """Return the name of the first filter that a tow fails, or null if it passes all of them."""
        year = col("survey_year")
        vessel = col("vessel_id")
        is_excluded_vessel = vessel.isin(list(self.skip_vessels)) | (
            vessel.isNull() & lit(self.known_vessel_only)
        )
        if self.vessels is not None:
            is_excluded_vessel |= ~fill_null(vessel.isin(list(self.vessels)), False)
        return first_match(
            [
                (~year.between(*self.years) | year.isin(list(self.skip_years)), "year"),
                (is_excluded_vessel, "vessel"),
                (~self.covers(), "area"),
                (self.stratum().isNull(), "depth"),
            ]
        )


# The triennial survey straddles the border, and its deepest stratum was not sampled consistently.
TRIENNIAL_SETTINGS = {
    "series_code": 79,
    "depth_breaks_m": (55, 184, 367),
    "years": (1980, 2001),
    "latitudes": (47.5, 90),
}

HISTORICAL_SERIES = {
    "gully_charters": {
        "series_code": 0,
        "depth_breaks_m": (120, 184, 219, 300, 440),
        "skip_years": (1965, 1966),
        "latitudes": (50.9, 51.6),
        "known_vessel_only": True,
    },
    "strait_ten_fathom_bands": {
        "series_code": 3,
        "depth_breaks_m": tuple(
            fathoms * METRES_PER_FATHOM for fathoms in range(10, 90, 10)
        ),
        "years": (1984, 2009),
    },
    "outer_bank_early_years": {
        "series_code": 4,
        "depth_breaks_m": (180, 330, 500),
        "depth_rule": "mean",
        "years": (1997, 2010),
    },
    "outer_bank_one_year_redrawn": {
        "series_code": 4,
        "depth_breaks_m": (50, 125, 200, 330, 500),
        "depth_rule": "mean",
        "redrawn_years": (2006,),
        "skip_years": (2014,),
    },
    "triennial_national": {**TRIENNIAL_SETTINGS, "waters": "national"},
    "triennial_foreign": {**TRIENNIAL_SETTINGS, "waters": "foreign"},
    "triennial_total": TRIENNIAL_SETTINGS,
}


def apply_series_rules(
    tows: DataFrame, strata: DataFrame, rules: Mapping[str, SeriesRule]
) -> DataFrame:
    """Return one row per prepared tow and rule for its series, with the new stratum and any ``drop_reason``."""
    midpoints = strata.select(
        "stratum_id",
        ((col("min_depth_m") + col("max_depth_m")) / 2).alias("stratum_depth_m"),
    )
    tows = tows.join(broadcast_if_small(midpoints), "stratum_id", "left")
    return union_all_columns(
        tows.filter(col("series_code") == rule.series_code).withColumns(
            {
                "preparation": lit(name),
                "stratum": rule.stratum(),
                "covered": rule.covers(),
                "drop_reason": rule.drop_reason(),
            }
        )
        for name, rule in rules.items()
    )


def compute_restratified_areas(
    flagged_tows: DataFrame, strata: DataFrame, rules: Mapping[str, SeriesRule]
) -> DataFrame:
    """Compute each new stratum's ``area_km2``, flagged as ``borrowed`` if estimated from the recorded strata.

    Each recorded stratum's area, averaged over the years, is apportioned to the new strata by depth
    overlap. Tow locations are random, so the fraction of tows that pass a rule's spatial filters
    estimates the fraction of that area within the rule's bounds.
    """
    bands = strata.sparkSession.createDataFrame(
        [
            (name, rule.series_code, *band)
            for name, rule in rules.items()
            for band in rule.bands()
        ],
        "preparation string, series_code int, stratum string, low double, high double, given_km2 double",
    )
    recorded_strata = strata.groupBy("series_code", "grouping_code").agg(
        *(avg(name).alias(name) for name in ("area_km2", "min_depth_m", "max_depth_m"))
    )
    overlap_m = positive_or_null(
        least("high", "max_depth_m") - greatest("low", "min_depth_m")
    )
    overlap_km2 = col("area_km2") * ratio(
        overlap_m, col("max_depth_m") - col("min_depth_m")
    )
    is_coverage_known = col("covered") | (col("waters") != "unknown")
    coverage = (
        flagged_tows.filter(is_coverage_known)
        .groupBy(*DEPTH_BAND_KEY)
        .agg(avg(col("covered").cast("int")).alias("coverage"))
    )
    return (
        bands.join(recorded_strata, "series_code", "left")
        .groupBy(*DEPTH_BAND_KEY, "given_km2")
        .agg(F.sum(overlap_km2).alias("lent_km2"))
        .join(coverage, DEPTH_BAND_KEY)
        .select(
            *DEPTH_BAND_KEY,
            coalesce("given_km2", col("lent_km2") * col("coverage")).alias("area_km2"),
            col("given_km2").isNull().alias("borrowed"),
        )
    )


@job
def historical_survey_preps(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    preparations: Mapping[str, Mapping[str, object]] = HISTORICAL_SERIES,
    refresh: bool = False,
) -> DataFrame:
    """Prepare each historical survey series with its own rule, and estimate biomass on the new strata.

    A preparation is a mapping of ``SeriesRule`` settings. Returns one row per preparation and retained tow.
    """
    workspace = Workspace(spark, out, refresh)
    rules = {name: SeriesRule(**settings) for name, settings in preparations.items()}
    strata, polygons = load_all(spark, source, "survey_strata", "area_polygons")
    tows = get_or_create_tows(
        workspace,
        source,
        species,
        sorted({rule.series_code for rule in rules.values()}),
    )
    flagged_tows = materialize(
        apply_series_rules(with_waters(tows, polygons), strata, rules)
    )
    id_columns = (
        "preparation",
        "set_id",
        "series_code",
        "survey_year",
        "vessel_id",
        "waters",
    )
    valid_tows = (
        flagged_tows.filter(col("drop_reason").isNull())
        .join(
            broadcast_if_small(
                materialize(compute_restratified_areas(flagged_tows, strata, rules))
            ),
            DEPTH_BAND_KEY,
        )
        .select(
            *id_columns,
            "stratum",
            "area_km2",
            "borrowed",
            "door_m",
            "distance_km",
            "weight_kg",
            "density",
        )
    )
    settings = {
        "source": source,
        "species": species,
        **{name: asdict(rule) for name, rule in rules.items()},
    }
    valid_tows = workspace.save("historical_tows", valid_tows, settings)

    keys = ["preparation", "survey_year"]
    drop_counts = (
        flagged_tows.dropna(subset="drop_reason")
        .groupBy(*keys, "drop_reason")
        .agg(count("*").alias("n_tows"))
    )
    workspace.report(
        Report(
            "historical_biomass_index",
            biomass_index(summarise_strata(valid_tows, keys, "stratum"), keys),
            keys,
        ),
        Report("historical_dropped_tows", drop_counts, [*keys, "drop_reason"]),
    )
    return valid_tows
