"""Extract catch from landing slips. Slips do not record the fishery or major area, so both are inferred."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from shoalmark.functions.aggregates import total
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    DOGFISH_LINGCOD,
    HALIBUT,
    LINE_AND_TRAP_FISHERIES,
    LINE_ROCKFISH,
    SABLEFISH,
    TARGET_SPECIES,
    TRAWL,
)
from shoalmark.functions.numbers import fill_null, zero_if_null, share
from shoalmark.functions.rules import classify, first_match, span
from shoalmark.functions.weights import landing_slip_kg
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, load_all, require_columns

SLIP_CELL_KEY = ("slip_year", "period_code", "area_code", "subarea_code", "gear_code")
SLIP_COLUMNS = (
    *SLIP_CELL_KEY,
    "species_code",
    "utilization_code",
    "weight",
    "weight_unit",
)
SLIP_STAGE = "slip_catch_extract"
LAST_SLIP_YEAR = 2005

# Utilization codes for fish that were discarded or otherwise not landed.
DISCARD_UTILIZATIONS = (6, 22, 23, 24, 27, 28)

# Slip area codes by major area and by district.
MAJOR_SLIP_AREAS = {
    1: (*span(12, 20), 28, 29),
    3: span(21, 24),
    4: span(25, 27),
    5: (10, 11),
    6: (7, 8, 9, 30),
    7: (6,),
    8: (1, 3, 4, 5),
    9: (2,),
}
DISTRICT_SLIP_AREAS = {"D1": (28, 29), "D2": (*span(1, 10), 30), "D3": span(11, 27)}

# Rules for inferring the fishery, in order of precedence: (fishery, column, matching values).
FISHERY_INFERENCE_RULES = (
    (TRAWL, "gear_code", (50, 51, 57, 59)),
    (SABLEFISH, "gear_code", (86, 90, 91, 92, 97, 98)),
    (HALIBUT, "target_code", ("614",)),
    (SABLEFISH, "target_code", ("455",)),
    (DOGFISH_LINGCOD, "target_code", ("044", "467")),
    (LINE_ROCKFISH, "gear_code", (30, 31, 36, 40)),
    (TRAWL, "target_code", ("394", "396", "405", "418", "440", "451")),
    (LINE_ROCKFISH, "target_code", ("388", "401", "407", "424", "431", "433", "442")),
)

# Maps each non-rockfish landing category to its (fishery, species codes).
LANDED_CLASSES = {
    "halibut": (HALIBUT, TARGET_SPECIES[HALIBUT]),
    "sablefish": (SABLEFISH, TARGET_SPECIES[SABLEFISH]),
    "dogfish": (DOGFISH_LINGCOD, ("042", "044")),
    "lingcod": (DOGFISH_LINGCOD, ("467",)),
}


def infer_slip_targets(slips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Infer the target species and fishery per period, area and gear. The target is the species of the heaviest slip.

    ``extra_aggs`` are additional aggregate expressions for each group, and may reference the ``kg`` column.
    """
    heaviest_slip = F.min(struct((-col("kg")).alias("order"), "species_code"))
    cells = (
        _filter_positive_weights(slips)
        .filter(col("species_code").isNotNull())
        .groupBy(*(zero_if_null(name).alias(name) for name in SLIP_CELL_KEY))
        .agg(
            heaviest_slip["species_code"].alias("target_code"),
            F.max("kg").alias("target_kg"),
            *extra_aggs,
        )
    )
    fishery_rules = (
        (col(name).isin(*values), fid) for fid, name, values in FISHERY_INFERENCE_RULES
    )
    return cells.withColumn("fid", first_match(fishery_rules, 0))


def compute_slip_catch(
    slips: DataFrame, species_codes: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Aggregate line and trap catch in kilograms by year, major area and fishery, using the event extract's columns.

    Slips that match no inference rule are assigned the fishery of their heaviest landing category per year and area.
    Trawl slips are excluded because the logbooks already cover them.
    """
    require_columns(slips, SLIP_COLUMNS, "landing_slips")
    require_columns(species_codes, ["species_code", "taxon"], "species_codes")
    code = col("species_code")
    is_discarded = fill_null(col("utilization_code").isin(*DISCARD_UTILIZATIONS), False)
    category_filters = {
        "landed": ~is_discarded & (code == species),
        "discard": is_discarded & (code == species),
        "orf": ~is_discarded & (code != species) & (col("taxon") == "rockfish"),
        "line_rockfish": ~is_discarded & code.isin(*TARGET_SPECIES[LINE_ROCKFISH]),
        **{
            name: ~is_discarded & code.isin(*codes)
            for name, (_, codes) in LANDED_CLASSES.items()
        },
    }
    slips_with_taxon = slips.filter(col("slip_year") <= LAST_SLIP_YEAR).join(
        broadcast_if_small(species_codes.select("species_code", "taxon")),
        "species_code",
        "left",
    )
    by_fishery = (
        infer_slip_targets(
            slips_with_taxon,
            *(
                total("kg", condition).alias(name)
                for name, condition in category_filters.items()
            ),
        )
        .groupBy(
            col("slip_year").alias("year"),
            classify("area_code", MAJOR_SLIP_AREAS, 0).alias("major"),
            "fid",
        )
        .agg(*(F.sum(name).alias(name) for name in category_filters))
    )

    fid = col("fid")
    category_fids = {
        "landed": TRAWL,
        "orf": TRAWL,
        **{name: fishery for name, (fishery, _) in LANDED_CLASSES.items()},
    }
    fallback_fid = first_match(
        (col(name) == greatest(*category_fids), fishery)
        for name, fishery in category_fids.items()
    )
    target_kg = sum(
        when(fid == fishery, col(name)).otherwise(0.0)
        for name, fishery in {**category_fids, "line_rockfish": LINE_ROCKFISH}.items()
    )
    return (
        by_fishery.withColumn("fid", when(fid == 0, fallback_fid).otherwise(fid))
        .filter(fid.isin(*LINE_AND_TRAP_FISHERIES))
        .groupBy("year", "major", "fid")
        .agg(
            *(F.sum(name).alias(name) for name in ("landed", "discard", "orf")),
            F.sum(target_kg).alias("target"),
        )
    )


def compute_district_shares(
    slips: DataFrame, years: Sequence[int] = (1951, 1952)
) -> DataFrame:
    """Compute each major area's share of its district's landings, by default for the first years that record both."""
    return (
        _filter_positive_weights(slips.filter(col("slip_year").isin(*years)))
        .groupBy(
            classify("area_code", DISTRICT_SLIP_AREAS, "D0").alias("district"),
            classify("area_code", MAJOR_SLIP_AREAS, 0).alias("major"),
        )
        .agg(F.sum("kg").alias("kg"))
        .withColumn("share", share("kg", ["district"]))
    )


def saved_slip_catch(workspace: Workspace, source: str, species: str) -> DataFrame:
    """Return the staged ``compute_slip_catch`` result for a source, computing it if it is not yet in the workspace."""
    return workspace.stage(
        SLIP_STAGE,
        lambda: compute_slip_catch(
            *load_all(workspace.spark, source, "landing_slips", "species_codes"),
            species,
        ),
        {"source": source, "species": species},
    )


@job
def slip_target_fishery(spark: SparkSession, source: str) -> DataFrame:
    """Infer the target species and fishery for landing slips, which record neither."""
    return infer_slip_targets(load(spark, source, "landing_slips"))


@job
def slip_catch_extract(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    refresh: bool = False,
) -> DataFrame:
    """Aggregate landing slips into annual line and trap catch by major area."""
    return saved_slip_catch(Workspace(spark, out, refresh), source, species)


@job
def district_area_shares(
    spark: SparkSession, source: str, years: Sequence[int] = (1951, 1952)
) -> DataFrame:
    """Compute the shares used to allocate early district-level landings to major areas."""
    return compute_district_shares(load(spark, source, "landing_slips"), years)


def _filter_positive_weights(slips: DataFrame) -> DataFrame:
    return slips.withColumn("kg", landing_slip_kg()).filter("kg > 0")
