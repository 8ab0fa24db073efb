"""Assign catch to the areas and stocks used for assessment and management."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bround, col, count, count_if, lit, year

from shoalmark.functions import areas
from shoalmark.functions.aggregates import total
from shoalmark.functions.dates import year_or_default
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import ratio
from shoalmark.functions.rules import classify, field_group_label, first_match
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.ordering import add_row_number
from shoalmark.operators.reshape import union_all_columns, tonnes
from shoalmark.plans.catch.events import EVENT_KEY, build_event_records
from shoalmark.registry import job
from shoalmark.sources import load, materialize

AREA_GROUPS = {"major": [(3, 4), (7, 8)], "gully": [(name,) for name in areas.GULLIES]}

INSHORE_MAJOR = 1
UNKNOWN_MINORS = (0, 99)


def label_areas(events: DataFrame) -> DataFrame:
    """Label each event with its assessment area, gully, reporting group and boundary-adjusted stock."""
    return events.withColumns(
        {"gully": areas.gully(), "major_adj": areas.adjusted_major()}
    ).select(
        *EVENT_KEY,
        areas.assessment_area().alias("assessment_area"),
        "gully",
        field_group_label(AREA_GROUPS).alias("area_group"),
        "major_adj",
        areas.stock("major_adj").alias("stock"),
    )


def compute_quota_region_totals(
    catch: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Compute a species' row count and catch in tonnes by quota region and year."""
    region = areas.quota_region("mgmt_area", "mgmt_subarea", "longitude", "latitude")
    return (
        catch.filter(col("species_code") == species)
        .groupBy(region.alias("region"), year_or_default("best_date").alias("year"))
        .agg(count("*").alias("n_rows"), tonnes(total_catch_kg()).alias("tonnes"))
    )


def allocate_inshore(events: DataFrame) -> DataFrame:
    """Assign a stock to each dated inshore event with positive catch.

    Events with an unknown minor area are allocated in proportion to each stock's share of that year's
    catch from known minor areas. Allocation is in date order, so the earliest events go to the first stock.
    """
    default_stock = areas.MAJOR_AREA_NAMES[INSHORE_MAJOR]
    is_allocated = col("allocated")
    valid_events = events.filter(col("event_date").isNotNull() & (col("catch_kg") > 0))
    inshore = materialize(
        valid_events.filter(col("major") == INSHORE_MAJOR).select(
            *EVENT_KEY,
            "event_date",
            "catch_kg",
            year("event_date").alias("year"),
            classify("minor", areas.INSHORE_MINOR_STOCKS, default_stock).alias("stock"),
            col("minor").isin(*UNKNOWN_MINORS).alias("allocated"),
        )
    )
    cumulative_count, cutoffs = lit(0), []
    for stock in areas.INSHORE_MINOR_STOCKS:
        weighted_count = total("catch_kg", col("stock") == stock) * count_if(
            is_allocated
        )
        cumulative_count = cumulative_count + bround(
            ratio(weighted_count, total("catch_kg", ~is_allocated), 0.0)
        )
        cutoffs.append(cumulative_count)
    yearly_cutoffs = inshore.groupBy("year").agg(array(*cutoffs).alias("last_turns"))
    allocation_rules = (
        (col("turn") <= col("last_turns")[i], stock)
        for i, stock in enumerate(areas.INSHORE_MINOR_STOCKS)
    )
    allocated_events = (
        add_row_number(
            inshore.filter(is_allocated), ["year"], ["event_date", *EVENT_KEY], "turn"
        )
        .join(broadcast_if_small(yearly_cutoffs), "year")
        .withColumn("stock", first_match(allocation_rules, default_stock))
    )
    return union_all_columns([inshore.filter(~is_allocated), allocated_events]).select(
        *EVENT_KEY, "stock", is_allocated
    )


@job
def stock_area_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Label each fishing event with its assessment area, gully and stock."""
    return label_areas(build_event_records(load(spark, source, "merged_catch")))


@job
def management_area_coding(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Aggregate the species' catch by quota region, derived from management area, subarea and position."""
    return compute_quota_region_totals(load(spark, source, "merged_catch"), species)


@job
def unknown_minor_allocation(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Assign inshore events of unknown minor area to stocks, in proportion to that year's catch in known areas."""
    return allocate_inshore(
        build_event_records(load(spark, source, "merged_catch"), species)
    )
