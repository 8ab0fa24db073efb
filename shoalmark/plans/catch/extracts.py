"""Named catch extracts that share one set of parameters: species groups, depths, areas and gears."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import MAJOR_AREAS, format_major_codes
from shoalmark.functions.dates import year_or_default
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    FISHERY_NAMES,
    TARGET_SPECIES,
    fishery_number,
    gear_number,
)
from shoalmark.functions.numbers import null_if_zero, fill_null, zero_if_null
from shoalmark.functions.weights import recorded_weight_kg, total_catch_kg
from shoalmark.operators.filters import filter_allowed_values
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.plans.catch.events import EVENT_KEY
from shoalmark.registry import job
from shoalmark.sources import Workspace, load_all

TURBOT = "602"
TAXA = ("rockfish", "flatfish", "roundfish", "shark", "invertebrate", "other")
STANDARD_GROUPS = (
    "fish",
    "rockfish",
    "shark",
    "invertebrate",
    "other_rockfish",
    "other_flatfish",
)
DISPOSITIONS = ("landed", "discarded")

# By default, species group totals cover the coastal fishery at plausible depths.
COASTAL_LIMITS = {"min_depth_m": 0, "max_depth_m": 1200, "majors": MAJOR_AREAS}


@dataclass(frozen=True)
class ExtractParameters:
    """Filter parameters for an extract. None disables a filter.

    ``piece_kg`` overrides the per-fish weight used for rows that have a count but no weight.
    """

    species: str = DEFAULT_SPECIES
    groups: Sequence[str] = STANDARD_GROUPS
    min_depth_m: float | None = None
    max_depth_m: float | None = None
    majors: Sequence[int] | None = None
    fisheries: Sequence[int] | None = None
    gears: Sequence[int] | None = None
    piece_kg: float | None = None


def in_group(group: str, species: str = DEFAULT_SPECIES) -> Column:
    """Return whether a species lookup row belongs to the named group. Groups can overlap."""
    code = col("species_code")
    taxon = col("taxon")
    derived_groups = {
        "fish": col("is_fish"),
        "other_rockfish": (taxon == "rockfish") & (code != species),
        "other_flatfish": (taxon == "flatfish") & (code != TURBOT),
    }
    if group not in (*derived_groups, *TAXA):
        raise ValueError(
            f"Unknown species group {group!r}; the groups are {', '.join([*derived_groups, *TAXA])}"
        )
    return derived_groups.get(group, taxon == group)


def default_piece_kg() -> Column:
    """Return a species' per-fish weight: the greater of ``mean_kg`` and ``sampled_kg``, or 1 kg if both are null."""
    return fill_null(greatest("mean_kg", "sampled_kg"), 1.0)


def get_group_members(
    species_codes: DataFrame, parameters: ExtractParameters
) -> DataFrame:
    """Return one row per group and member species, with the group's per-fish weight as ``default_kg``."""
    memberships = array(
        *(
            when(in_group(group, parameters.species), group)
            for group in parameters.groups
        )
    )
    group_mean_kg = avg(default_piece_kg()).over(Window.partitionBy("species_group"))
    default_kg = (
        group_mean_kg
        if parameters.piece_kg is None
        else lit(float(parameters.piece_kg))
    )
    return species_codes.withColumn(
        "species_group", explode(array_compact(memberships))
    ).select("species_group", "species_code", default_kg.alias("default_kg"))


def filter_catch(catch: DataFrame, parameters: ExtractParameters) -> DataFrame:
    """Filter catch rows by depth, area, fishery and gear. Null depths are treated as 0."""
    if parameters.min_depth_m is not None:
        catch = catch.filter(zero_if_null("depth_m") >= parameters.min_depth_m)
    if parameters.max_depth_m is not None:
        catch = catch.filter(zero_if_null("depth_m") <= parameters.max_depth_m)
    major_codes = (
        None if parameters.majors is None else format_major_codes(parameters.majors)
    )
    coded_df = catch.withColumns({"fid": fishery_number(), "gear_no": gear_number()})
    return filter_allowed_values(
        coded_df,
        major_code=major_codes,
        fid=parameters.fisheries,
        gear_no=parameters.gears,
    )


def group_totals(
    catch: DataFrame, species_codes: DataFrame, parameters: ExtractParameters
) -> DataFrame:
    """Compute yearly landed and discarded tonnes per species group.

    Weights and unweighed counts are pre-aggregated by species, so the join to overlapping groups
    fans out only the aggregated rows rather than the raw catch rows.
    """
    agg_exprs = []
    for disposition in DISPOSITIONS:
        is_unweighed = null_if_zero(f"{disposition}_kg").isNull()
        agg_exprs += [
            total(f"{disposition}_kg").alias(f"{disposition}_kg"),
            total(f"{disposition}_pcs", is_unweighed).alias(f"{disposition}_pcs"),
        ]
    species_totals_df = (
        filter_catch(catch, parameters)
        .groupBy("species_code", year_or_default("best_date").alias("year"))
        .agg(count("*").alias("n_rows"), *agg_exprs)
    )
    return (
        species_totals_df.join(
            broadcast_if_small(get_group_members(species_codes, parameters)),
            "species_code",
        )
        .groupBy("species_group", "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_species"),
            F.max("default_kg").alias("default_kg"),
            *(
                (
                    F.sum(
                        col(f"{disposition}_kg")
                        + col(f"{disposition}_pcs") * col("default_kg")
                    )
                    / 1000
                ).alias(f"{disposition}_t")
                for disposition in DISPOSITIONS
            ),
        )
    )


def trip_totals(
    catch: DataFrame, species_codes: DataFrame, parameters: ExtractParameters
) -> DataFrame:
    """Return the date range and the species, rockfish and all-fish catch (kg) of each trip that caught the species."""
    group_flags_df = species_codes.select(
        "species_code",
        *(in_group(group).alias(group) for group in ("rockfish", "fish")),
    )
    return (
        filter_catch(catch, parameters)
        .join(broadcast_if_small(group_flags_df), "species_code", "left")
        .groupBy("database_name", "trip_id")
        .agg(
            F.min("vessel_id").alias("vessel_id"),
            F.min("best_date").alias("first_date"),
            F.max("best_date").alias("last_date"),
            total(total_catch_kg(), col("species_code") == parameters.species).alias(
                "species_kg"
            ),
            total(total_catch_kg(), col("rockfish")).alias("rockfish_kg"),
            total(total_catch_kg(), col("fish")).alias("fish_kg"),
        )
        .filter(col("species_kg") > 0)
    )


def target_totals(
    catch: DataFrame, species_codes: DataFrame, parameters: ExtractParameters
) -> DataFrame:
    """Compute landed tonnes by fishery and year for the species, other rockfish and every fishery's targets."""
    code = col("species_code")
    rockfish_flags_df = species_codes.select(
        code, in_group("other_rockfish", parameters.species).alias("other_rockfish")
    )
    conditions = {
        "species": code == parameters.species,
        "other_rockfish": col("other_rockfish"),
        **{
            FISHERY_NAMES[fid]: code.isin(*codes)
            for fid, codes in TARGET_SPECIES.items()
        },
    }
    return (
        filter_catch(catch, parameters)
        .groupBy("fid", year_or_default("best_date").alias("year"), code)
        .agg(F.sum("landed_kg").alias("kg"))
        .join(broadcast_if_small(rockfish_flags_df), "species_code", "left")
        .groupBy("fid", "year")
        .agg(
            *(
                (total("kg", condition) / 1000).alias(f"{name}_t")
                for name, condition in conditions.items()
            )
        )
    )


def companion_totals(
    catch: DataFrame, species_codes: DataFrame, parameters: ExtractParameters
) -> DataFrame:
    """Compute yearly landed and discarded tonnes per species for events that recorded the selected species.

    Species missing from the lookup table are included.
    """
    filtered_df = filter_catch(catch, parameters)
    event_keys_df = (
        filtered_df.filter(col("species_code") == parameters.species)
        .select(*EVENT_KEY)
        .distinct()
    )
    piece_kg = (
        fill_null("mean_kg", 1.0)
        if parameters.piece_kg is None
        else lit(float(parameters.piece_kg))
    )
    return (
        filtered_df.join(broadcast_if_small(species_codes), "species_code", "left")
        .groupBy(*EVENT_KEY, "species_code", year_or_default("best_date").alias("year"))
        .agg(
            *(
                F.sum(recorded_weight_kg(disposition, piece_kg)).alias(disposition)
                for disposition in DISPOSITIONS
            )
        )
        .join(event_keys_df, list(EVENT_KEY), "left_semi")
        .groupBy("species_code", "year")
        .agg(
            count("*").alias("n_events"),
            *(
                (F.sum(disposition) / 1000).alias(f"{disposition}_t")
                for disposition in DISPOSITIONS
            ),
        )
    )


EXTRACTS: dict[str, Callable[[DataFrame, DataFrame, ExtractParameters], DataFrame]] = {
    "companion_totals": companion_totals,
    "group_totals": group_totals,
    "target_totals": target_totals,
    "trip_totals": trip_totals,
}


def run_extract(
    spark: SparkSession,
    source: str,
    query: str,
    out: str | None = None,
    **given: object,
) -> DataFrame:
    """Run and save a named extract, using defaults for omitted parameters.

    The query, source and parameters are recorded for provenance in the saved table's manifest
    and in the metadata of its first column.
    """
    if query not in EXTRACTS:
        raise ValueError(
            f"Unknown catch query {query!r}; the queries are {', '.join(EXTRACTS)}"
        )
    parameters = ExtractParameters(**given)
    provenance = {"query": query, "source": str(source), "species": parameters.species}
    result_df = EXTRACTS[query](
        *load_all(spark, source, "merged_catch", "species_codes"), parameters
    )
    annotated_df = result_df.withMetadata(
        result_df.columns[0], {**provenance, "groups": list(parameters.groups)}
    )
    return Workspace(spark, out).save(
        query, annotated_df, {**provenance, **asdict(parameters)}
    )


@job
def species_group_extract(
    spark: SparkSession, source: str, out: str | None = None, **parameters: object
) -> DataFrame:
    """Sum yearly landings and discards by species group, by default for coastal areas down to 1,200 m.

    Accepts any ``ExtractParameters`` field.
    """
    return run_extract(
        spark, source, "group_totals", out, **{**COASTAL_LIMITS, **parameters}
    )


@job
def trip_catch_totals(
    spark: SparkSession, source: str, out: str | None = None, **parameters: object
) -> DataFrame:
    """Sum each trip's catch of the species, rockfish and all fish. Accepts any ``ExtractParameters`` field."""
    return run_extract(spark, source, "trip_totals", out, **parameters)


@job
def fishery_target_totals(
    spark: SparkSession, source: str, out: str | None = None, **parameters: object
) -> DataFrame:
    """Sum each fishery's landings of every fishery's target species. Accepts any ``ExtractParameters`` field."""
    return run_extract(spark, source, "target_totals", out, **parameters)


@job
def companion_species_catch(
    spark: SparkSession, source: str, out: str | None = None, **parameters: object
) -> DataFrame:
    """Sum yearly landings and discards of co-occurring species. Accepts any ``ExtractParameters`` field."""
    return run_extract(spark, source, "companion_totals", out, **parameters)
