"""Aggregate the catch table from one row per event and species to one row per fishing event.

Each record is built in a single aggregation, including the mode of the area codes, so rows are
partially aggregated map-side and each event is shuffled only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expr, greatest, when

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import AREA_LEVELS, BOUNDARY_POLYGON, parse_area_codes
from shoalmark.functions.dates import minute_boundaries_between, seconds_between
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    FISHERIES,
    TARGET_SPECIES,
    TRAWL,
    fishery_number,
    gear_number,
)
from shoalmark.functions.geometry import is_in_polygon
from shoalmark.functions.numbers import null_if_zero, fill_null, zero_if_null
from shoalmark.functions.rules import first_match
from shoalmark.functions.weights import (
    recorded_weight_kg,
    total_catch_kg,
    gross_catch_kg,
)
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, load_all, require_columns

EVENT_KEY = ("database_name", "trip_id", "event_id")
EVENT_STAGE = "catch_event_extract"
IN_BOUNDARY = "in_boundary"
MINUTES_PER_DAY = 1440

DESCRIPTION_COLUMNS = (
    *EVENT_KEY,
    "fishery_sector",
    "gear",
    "best_date",
    "major_code",
    "minor_code",
    "locality_code",
    "depth_m",
    "species_code",
    "landed_kg",
    "discarded_kg",
)
RECORD_COLUMNS = (
    *DESCRIPTION_COLUMNS,
    "vessel_id",
    "longitude",
    "latitude",
    "start_time",
    "end_time",
)
EXTRACT_COLUMNS = (*DESCRIPTION_COLUMNS, "landed_pcs", "discarded_pcs", "log_type")
SPECIES_COLUMNS = ("species_code", "taxon", "is_fish", "mean_kg")


def build_event_records(
    catch_df: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Return one row per event with its area, fishery, position, effort and catch of the given species.

    Conflicting values within an event are resolved independently of row order: each area level takes
    its most frequent known code, the date takes the earliest value, and other fields take the min or max.
    """
    require_columns(catch_df, RECORD_COLUMNS, "merged_catch")
    return _aggregate_by_event(
        catch_df,
        F.min("vessel_id").alias("vessel_id"),
        F.max(null_if_zero("longitude")).alias("x"),
        F.max(null_if_zero("latitude")).alias("y"),
        F.max(null_if_zero("depth_m")).alias("depth_m"),
        zero_if_null(
            minute_boundaries_between(F.min("start_time"), F.max("end_time"))
        ).alias("effort_min"),
        total(total_catch_kg(), col("species_code") == species).alias("catch_kg"),
    )


def has_usable_effort() -> Column:
    """Return whether an event's duration is between one minute and one day."""
    return col("effort_min").between(1, MINUTES_PER_DAY)


def compute_event_weights(
    catch_df: DataFrame,
    species_df: DataFrame,
    species: str = DEFAULT_SPECIES,
    with_boundary: bool = False,
) -> DataFrame:
    """Compute per-event weights (kg) for catch reconstruction, keeping events with any positive weight.

    The weights are the species' ``landed`` and ``discard`` amounts, plus landings of other rockfish
    (``orf``) and of the fishery's ``target``. Counts without a weight use the species' mean piece weight.
    If ``with_boundary`` is set, an ``in_boundary`` column flags events inside the boundary polygon.
    """
    require_columns(catch_df, EXTRACT_COLUMNS, "merged_catch")
    require_columns(species_df, SPECIES_COLUMNS, "species_codes")
    fish_lookup_df = species_df.filter("is_fish").select(
        "species_code",
        (col("taxon") == "rockfish").alias("is_rockfish"),
        fill_null("mean_kg", 1.0).alias("piece_kg"),
    )
    weights_df = catch_df.join(
        broadcast_if_small(fish_lookup_df), "species_code", "left"
    ).withColumns(
        {
            name: when(
                col("piece_kg").isNotNull(), recorded_weight_kg(name, "piece_kg")
            )
            for name in ("landed", "discarded")
        }
    )
    code = col("species_code")
    is_target = {
        TRAWL: col("is_rockfish"),
        **{fid: code.isin(*codes) for fid, codes in TARGET_SPECIES.items()},
    }
    coordinate_cols = {"x": "longitude", "y": "latitude"} if with_boundary else {}
    events_df = _aggregate_by_event(
        weights_df,
        F.max(null_if_zero("depth_m")).alias("depth_m"),
        total("landed", code == species).alias("landed"),
        total("discarded", code == species).alias("discard"),
        total("landed", col("is_rockfish") & (code != species)).alias("orf"),
        first_match(
            (
                (F.max("fid") == fid, total("landed", is_target[fid]))
                for fid in FISHERIES
            ),
            0.0,
        ).alias("target"),
        fill_null(bool_or(col("log_type") == "OBSERVER LOG"), False).alias("observed"),
        *(
            F.max(null_if_zero(coordinate)).alias(axis)
            for axis, coordinate in coordinate_cols.items()
        ),
    )
    flag_cols = [
        "observed",
        *(
            [is_in_polygon("x", "y", BOUNDARY_POLYGON).alias(IN_BOUNDARY)]
            if with_boundary
            else []
        ),
    ]
    weight_cols = ("landed", "discard", "orf", "target")
    return events_df.filter(greatest(*weight_cols) > 0).select(
        *EVENT_KEY,
        "fid",
        "gear_no",
        "event_date",
        *AREA_LEVELS,
        "depth_m",
        *weight_cols,
        *flag_cols,
    )


def build_map_points(
    catch_df: DataFrame,
    species_df: DataFrame,
    species: str = DEFAULT_SPECIES,
    max_depth_m: float = 1600,
) -> DataFrame:
    """Return effort and catch for events with a date and coordinates. Events without the species get zero catch."""
    kg = gross_catch_kg("mean_kg")
    points_df = (
        catch_df.join(
            broadcast_if_small(species_df.select("species_code", "mean_kg")),
            "species_code",
            "left",
        )
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("best_date").alias("event_date"),
            avg("longitude").alias("x"),
            avg("latitude").alias("y"),
            avg(zero_if_null("depth_m")).alias("depth_m"),
            avg(zero_if_null(seconds_between("start_time", "end_time") / 60)).alias(
                "effort_min"
            ),
            total(kg, col("species_code") == species).alias("catch_kg"),
            total(kg).alias("total_kg"),
        )
    )
    has_coordinates = (F.abs("x") > 1) & (F.abs("y") > 1)
    return points_df.filter(
        col("event_date").isNotNull()
        & (col("depth_m") <= max_depth_m)
        & has_coordinates
    )


def get_extract_settings(
    source: str, species: str, with_boundary: bool = False
) -> dict[str, object]:
    """Return the settings that identify a saved ``compute_event_weights`` result."""
    return {
        "source": source,
        "species": species,
        **({"positioned": True} if with_boundary else {}),
    }


def get_or_create_event_weights(
    workspace: Workspace, source: str, species: str, with_boundary: bool = False
) -> DataFrame:
    """Return a source's event weights, computing them only if they are not already saved in the workspace."""

    def extract() -> DataFrame:
        return compute_event_weights(
            *load_all(workspace.spark, source, "merged_catch", "species_codes"),
            species,
            with_boundary,
        )

    return workspace.stage(
        EVENT_STAGE, extract, get_extract_settings(source, species, with_boundary)
    )


def get_event_weights_between(
    workspace: Workspace, source: str, species: str, start_year: int, end_year: int
) -> DataFrame:
    """Return event weights for an inclusive range of years, reusing the workspace's saved extract if available.

    An event takes the earliest date among its rows, so a plain date filter on the input is not enough. Later and
    undated rows may belong to an event in range. For earlier rows, only the keys are read, to exclude their events.
    """
    start_date = date(start_year, 1, 1)
    end_date = date(end_year, 12, 31)
    events_df = workspace.saved(EVENT_STAGE, get_extract_settings(source, species))
    if events_df is None:
        catch_df, species_df = load_all(
            workspace.spark, source, "merged_catch", "species_codes"
        )
        row_date = col("best_date")
        earlier_keys_df = (
            catch_df.filter(row_date < start_date).select(*EVENT_KEY).distinct()
        )
        candidates_df = compute_event_weights(
            catch_df.filter((row_date >= start_date) | row_date.isNull()),
            species_df,
            species,
        )
        events_df = candidates_df.join(earlier_keys_df, list(EVENT_KEY), "left_anti")
    return events_df.filter(col("event_date").between(start_date, end_date))


@job
def fishing_event_records(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
) -> DataFrame:
    """Build and save the event table: resolved area codes, fishery, position, effort and catch per event."""
    events_df = build_event_records(load(spark, source, "merged_catch"), species)
    return Workspace(spark, out).save(
        "fishing_events", events_df, {"source": source, "species": species}
    )


@job
def fishery_gear_coding(spark: SparkSession, source: str) -> DataFrame:
    """Return the fishery number, gear number and row count for each distinct raw sector and gear pair."""
    counts_df = (
        load(spark, source, "merged_catch")
        .groupBy("fishery_sector", "gear")
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.select(
        "fishery_sector",
        "gear",
        fishery_number().alias("fid"),
        gear_number().alias("gear_no"),
        "n_rows",
    )


@job
def catch_event_extract(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    refresh: bool = False,
) -> DataFrame:
    """Extract per-event landings and discards of the species, plus other rockfish and target landings."""
    return get_or_create_event_weights(Workspace(spark, out, refresh), source, species)


@job
def density_map_points(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    refresh: bool = False,
) -> DataFrame:
    """Build or reuse the georeferenced catch and effort records for density maps."""
    return Workspace(spark, out, refresh).stage(
        "density_map_points",
        lambda: build_map_points(
            *load_all(spark, source, "merged_catch", "species_codes"), species
        ),
        {"source": source, "species": species},
    )


def _aggregate_by_event(catch_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    coded_df = catch_df.withColumns(
        {**parse_area_codes(), "fid": fishery_number(), "gear_no": gear_number()}
    )
    return coded_df.groupBy(*EVENT_KEY).agg(
        *(_most_frequent_code(level).alias(level) for level in AREA_LEVELS),
        F.max("fid").alias("fid"),
        F.max("gear_no").alias("gear_no"),
        F.min("best_date").alias("event_date"),
        *agg_exprs,
    )


def _most_frequent_code(col_name: str) -> Column:
    """Return the most frequent nonzero code, or the largest on a tie. State is one counter per distinct code."""
    return zero_if_null(
        expr(f"mode() WITHIN GROUP (ORDER BY nullif({col_name}, 0) DESC)")
    )
