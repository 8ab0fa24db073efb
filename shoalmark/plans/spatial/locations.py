"""Spatially join fishing events to the polygons of a map layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode_outer, get, struct, when

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import AREA_LEVELS
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import share
from shoalmark.functions.rules import all_of
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.polygons import (
    layer,
    find_containing_polygons,
    aggregate_polygon_attributes,
)
from shoalmark.plans.catch.events import EVENT_KEY, build_event_records
from shoalmark.registry import job
from shoalmark.sources import load_all

NON_SEABED_LABELS = ("Unknown", "Land")


def assign_localities(events: DataFrame, localities: DataFrame) -> DataFrame:
    """Assign each event the area codes of the containing polygon with the lowest ID. Unmatched events keep their codes."""
    polygon_codes = aggregate_polygon_attributes(localities, *AREA_LEVELS).select(
        "polygon_id", struct(*AREA_LEVELS).alias("mapped")
    )
    resolved_codes = coalesce("mapped", struct(*AREA_LEVELS))
    return (
        find_containing_polygons(events, localities)
        .withColumn("polygon_id", get("polygon_ids", 0))
        .join(broadcast_if_small(polygon_codes), "polygon_id", "left")
        .select(
            *EVENT_KEY,
            "polygon_id",
            *(resolved_codes[level].alias(level) for level in AREA_LEVELS),
            (
                ~all_of(
                    resolved_codes[level].eqNullSafe(col(level))
                    for level in AREA_LEVELS
                )
            ).alias("changed"),
        )
    )


def summarise_occurrence(events: DataFrame, polygons: DataFrame) -> DataFrame:
    """Count events with positive catch and sum their catch by polygon label. Events count once per containing polygon."""
    by_polygon = (
        find_containing_polygons(events.filter("catch_kg > 0"), polygons)
        .select(explode_outer("polygon_ids").alias("polygon_id"), "catch_kg")
        .groupBy("polygon_id")
        .agg(count("*").alias("n_events"), F.sum("catch_kg").alias("catch_kg"))
    )
    is_seabed = col("is_seabed")
    percent_cols = {"event_percent": "n_events", "catch_percent": "catch_kg"}
    return (
        aggregate_polygon_attributes(polygons, "label")
        .join(by_polygon, "polygon_id", "left")
        .groupBy("label")
        .agg(*(total(name).alias(name) for name in percent_cols.values()))
        .withColumn("is_seabed", ~col("label").isin(*NON_SEABED_LABELS))
        .withColumns(
            {
                name: when(is_seabed, 100 * share(value_col, ["is_seabed"]))
                for name, value_col in percent_cols.items()
            }
        )
        .drop("is_seabed")
    )


@job
def event_locality_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Assign fishing events to locality polygons by position, and flag mismatches with their recorded area codes."""
    catch, polygons = load_all(spark, source, "merged_catch", "area_polygons")
    return assign_localities(build_event_records(catch), layer(polygons, "locality"))


@job
def substrate_occurrence(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Summarise the species' event count and catch weight by seabed type."""
    catch, polygons = load_all(spark, source, "merged_catch", "area_polygons")
    return summarise_occurrence(
        build_event_records(catch, species), layer(polygons, "substrate")
    )
