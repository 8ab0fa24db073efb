"""Catch composition: bycatch groups, top species by gear, and mean weight per fish."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, inline, lit, struct

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import format_major_codes
from shoalmark.functions.dates import year_or_default
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import share
from shoalmark.functions.rules import invert_mapping, first_match, map_lookup
from shoalmark.functions.text import normalise_keyword
from shoalmark.functions.weights import total_catch_kg, gross_catch_kg
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.ordering import top_n_per_group
from shoalmark.operators.reshape import unpivot_columns, tonnes
from shoalmark.plans.catch.events import EVENT_KEY
from shoalmark.plans.catch.extracts import (
    COASTAL_LIMITS,
    DISPOSITIONS,
    TURBOT,
    ExtractParameters,
    filter_catch,
)
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, load_all

HAKE = ("224", "225")
FISH_GROUPS = ("target", "turbot", "hake", "rockfish", "flatfish", "shark", "other")

# Placeholder codes that do not identify a species.
UNIDENTIFIED_SPECIES_CODES = ("004", "848", "849", "999", "XXX")

# Gear classes used in the species ranking, mapped to their logbook gear names.
GEAR_CLASSES = {
    1: ("BOTTOM TRAWL", "UNKNOWN TRAWL"),
    2: ("MIDWATER TRAWL",),
    3: ("HOOK AND LINE", "LONGLINE", "LONGLINE OR HOOK AND LINE"),
    4: ("TRAP",),
}
RANKING_PERIOD = (date(1996, 2, 17), date(2021, 12, 31))


def fish_group(species: str) -> Column:
    """Return the bycatch group for each row of the species lookup table, with ``species`` as the target."""
    code = col("species_code")
    taxon = col("taxon")
    rules = [
        (code == species, "target"),
        (code == TURBOT, "turbot"),
        (code.isin(*HAKE), "hake"),
    ]
    return first_match(
        [*rules, (taxon.isin("rockfish", "flatfish", "shark"), taxon)], "other"
    )


def compute_bycatch_composition(
    catch: DataFrame, event_keys: Sequence[str], species_codes: DataFrame, species: str
) -> DataFrame:
    """Compute annual tonnes and catch share by fish group for events that caught the target species.

    ``catch`` must contain the ``event_keys`` columns, ``year``, ``species_code`` and ``kg``.
    """
    group_lookup = species_codes.filter("is_fish").select(
        "species_code", fish_group(species).alias("fish_group")
    )
    classified_catch = catch.join(broadcast_if_small(group_lookup), "species_code")
    target_totals = (
        classified_catch.filter(col("species_code") == species)
        .groupBy(*event_keys)
        .agg(F.sum("kg").alias("kg"))
    )
    annual_totals = (
        classified_catch.groupBy(*event_keys, "year")
        .agg(
            *(
                total("kg", col("fish_group") == group).alias(group)
                for group in FISH_GROUPS
            )
        )
        .join(target_totals.filter("kg > 0"), list(event_keys), "left_semi")
        .groupBy("year")
        .agg(*(tonnes(col(group)).alias(group) for group in FISH_GROUPS))
    )
    return unpivot_columns(
        annual_totals, FISH_GROUPS, "fish_group", "tonnes"
    ).withColumn("share", share("tonnes", ["year"]))


def compute_trawl_bycatch(
    catch: DataFrame,
    species_codes: DataFrame,
    species: str = DEFAULT_SPECIES,
    majors: Sequence[int] = (5, 6, 7),
    depths_m: tuple[float, float] = (70, 441),
) -> DataFrame:
    """Apply ``compute_bycatch_composition`` to commercial bottom tows within the species' core areas and depths."""
    tows = catch.filter(
        col("major_code").isin(format_major_codes(majors))
        & col("depth_m").between(*depths_m)
        & (normalise_keyword("fishery_sector") == "GROUNDFISH TRAWL")
        & (normalise_keyword("gear") == "BOTTOM TRAWL")
    )
    trawl_catch = tows.withColumns(
        {"year": year_or_default("best_date"), "kg": total_catch_kg()}
    )
    return compute_bycatch_composition(trawl_catch, EVENT_KEY, species_codes, species)


def get_top_species_by_gear(
    catch: DataFrame,
    species_codes: DataFrame,
    top: int = 20,
    period: tuple[date, date] = RANKING_PERIOD,
    parameters: ExtractParameters = ExtractParameters(**COASTAL_LIMITS),
) -> DataFrame:
    """Return the top species by catch weight in each gear class, with their percentage of the class total.

    Species missing from ``species_codes`` count towards the total but are not ranked.
    """
    species_lookup = species_codes.select(
        "species_code", "common_name", "mean_kg", lit(True).alias("listed")
    )
    totals = (
        filter_catch(catch, parameters)
        .filter(
            col("best_date").between(*period)
            & ~col("species_code").isin(*UNIDENTIFIED_SPECIES_CODES)
        )
        .join(broadcast_if_small(species_lookup), "species_code", "left")
        .withColumn(
            "gear_class",
            map_lookup(normalise_keyword("gear"), invert_mapping(GEAR_CLASSES), 0),
        )
        .groupBy("gear_class", "species_code", "common_name", "listed")
        .agg(tonnes(gross_catch_kg("mean_kg")).alias("tonnes"))
        .withColumn("percent", 100 * share("tonnes", ["gear_class"]))
    )
    ranked = top_n_per_group(
        totals.filter("listed AND tonnes > 0"),
        ["gear_class"],
        [desc("tonnes"), "species_code"],
        top,
    )
    return ranked.select(
        "gear_class", "rank", "species_code", "common_name", "tonnes", "percent"
    )


def compute_mean_piece_weights(catch: DataFrame) -> DataFrame:
    """Compute the mean weight per fish by species from records with a positive weight and a piece count above 1."""
    disposition_records = array(
        *(
            struct(
                col(f"{disposition}_kg").alias("kg"),
                col(f"{disposition}_pcs").alias("pieces"),
            )
            for disposition in DISPOSITIONS
        )
    )
    return (
        catch.filter(
            col("species_code").isNotNull()
            & ((col("landed_pcs") > 1) | (col("discarded_pcs") > 1))
        )
        .select("species_code", inline(disposition_records))
        .filter("kg > 0 AND pieces > 1")
        .groupBy("species_code")
        .agg(
            count("*").alias("n_records"),
            F.sum("pieces").alias("n_pieces"),
            avg(col("kg") / col("pieces")).alias("piece_kg"),
        )
    )


@job
def bycatch_composition(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    majors: Sequence[int] = (5, 6, 7),
    depths_m: tuple[float, float] = (70, 441),
) -> DataFrame:
    """Summarise annual bycatch in bottom tows that caught the target species in its core areas and depths."""
    bycatch = compute_trawl_bycatch(
        *load_all(spark, source, "merged_catch", "species_codes"),
        species,
        majors,
        depths_m,
    )
    settings = {
        "source": source,
        "species": species,
        "majors": majors,
        "depths_m": depths_m,
    }
    return Workspace(spark, out).save("bycatch_composition", bycatch, settings)


@job
def concurrent_species_top(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    top: int = 20,
    **parameters: object,
) -> DataFrame:
    """Rank the top species by catch weight in each gear class. Accepts any ``ExtractParameters`` field as a keyword."""
    catch, species_codes = load_all(spark, source, "merged_catch", "species_codes")
    ranking = get_top_species_by_gear(
        catch,
        species_codes,
        top,
        parameters=ExtractParameters(**COASTAL_LIMITS | parameters),
    )
    return Workspace(spark, out).publish(
        "concurrent_species", ranking, ["gear_class", "rank"]
    )


@job
def piece_weight_by_species(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the mean weight per fish for each species from records with both a weight and a piece count."""
    return compute_mean_piece_weights(load(spark, source, "merged_catch"))
