"""Commercial trips: core fleet selection, category corrections, licence sectors and area assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    lit,
    size,
    struct,
    transform,
    when,
    year,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import AREA_LEVELS, parse_area_codes
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    DOGFISH_LINGCOD,
    HALIBUT,
    LINE_ROCKFISH,
    SABLEFISH,
    TRAWL,
)
from shoalmark.functions.numbers import fill_null, zero_if_null
from shoalmark.functions.rules import invert_mapping, classify, first_match
from shoalmark.functions.text import (
    capitalise,
    mentions,
    format_number_ranges,
    format_prose_list,
)
from shoalmark.registry import job
from shoalmark.sources import load

TRIP_KEY = ("database_name", "trip_id")

# Licence codes by fishery.
FISHERY_LICENCES = {
    TRAWL: (23,),
    HALIBUT: (21,),
    SABLEFISH: (17,),
    DOGFISH_LINGCOD: (52, 57, 59),
    LINE_ROCKFISH: (24,),
}

PACIFIC_HAKE = "225"
SHORESIDE_HAKE = "OPT A - HAKE QUOTA (SHORESIDE)"
GROUNDFISH_QUOTA = "OPT A - QUOTA"

# Hail comment substrings that indicate bottom trawling. DEPARTURE_KEYWORDS applies only to hail-out comments.
BOTTOM_TRAWL_KEYWORDS = ("ottom", "option", "groun")
DEPARTURE_KEYWORDS = ("RTV",)


def select_core_fleet(
    trips: DataFrame, min_trips: int = 5, min_years: int = 3
) -> DataFrame:
    """Return vessels with ``min_trips`` or more trips a year in at least ``min_years`` years, listing those years as ranges."""
    qualifying_years = (
        trips.select(
            "vessel_id", year(coalesce("trip_start", "trip_end")).alias("year")
        )
        .dropna()
        .groupBy("vessel_id", "year")
        .count()
        .filter(col("count") >= min_trips)
    )
    vessels = qualifying_years.groupBy("vessel_id").agg(
        count("*").cast("int").alias("n_years"),
        F.sum("count").alias("n_trips"),
        format_number_ranges(collect_list("year")).alias("year_ranges"),
    )
    return vessels.filter(col("n_years") >= min_years).withColumn(
        "year_ranges", format_prose_list("year_ranges")
    )


def correct_trip_categories(trips: DataFrame, since: str = "2020-04-01") -> DataFrame:
    """Reclassify trips hailed as shoreside hake using target species and hail comments; null if no rule matches."""
    targets_hake = fill_null(array_contains("target_codes", PACIFIC_HAKE), False)
    targets_other = fill_null(
        exists("target_codes", lambda code: code != PACIFIC_HAKE), False
    )
    has_bottom_trawl_keyword = mentions(
        "hail_in_comment", BOTTOM_TRAWL_KEYWORDS
    ) | mentions("hail_out_comment", BOTTOM_TRAWL_KEYWORDS + DEPARTURE_KEYWORDS)
    category_rules = [
        (targets_other | has_bottom_trawl_keyword, GROUNDFISH_QUOTA),
        (targets_hake & col("hail_out_comment").isNull(), SHORESIDE_HAKE),
    ]
    is_after_cutoff = col("trip_start") > lit(since).cast("timestamp_ntz")
    return trips.filter(
        (col("trip_category") == SHORESIDE_HAKE) & is_after_cutoff
    ).select(
        "trip_id",
        first_match(category_rules).alias("corrected_category"),
        first_match([(targets_hake, "HAKE"), (targets_other, "OTHER GF")]).alias(
            "target"
        ),
    )


def assign_sector_labels(trips: DataFrame) -> DataFrame:
    """Assign one fishery ID and sector label to each trip that fished under a groundfish licence."""
    licences = col("licences")
    licence_names = licences["name"]
    sector_label = when(size(licences) == 1, array_min(licence_names)).otherwise(
        concat(array_min(licence_names), lit(" & "), array_max(licence_names))
    )
    groundfish_licences = F.filter(
        "fisheries", lambda entry: entry["code"].isin(*invert_mapping(FISHERY_LICENCES))
    )
    return (
        trips.withColumn("licences", groundfish_licences)
        .filter(size(licences) > 0)
        .select(
            "trip_id",
            size(licences).alias("n_fisheries"),
            array_min(
                transform(
                    licences["code"], lambda code: classify(code, FISHERY_LICENCES)
                )
            ).alias("fid"),
            capitalise(sector_label).alias("sector"),
        )
    )


def assign_dockside_areas(
    catch: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Return the landings and most frequent area, by row count, for each trip with dockside records.

    The minor area is chosen within the most frequent major area, and the locality within that minor area.
    """
    is_dockside = col("log_type") == "DMP"
    measure_cols = ("votes", "n_dockside", "dockside_kg", "species_kg")
    area_totals = (
        catch.withColumns(parse_area_codes())
        .groupBy(*TRIP_KEY, *AREA_LEVELS)
        .agg(
            count("*").alias("votes"),
            count_if(is_dockside).alias("n_dockside"),
            total("landed_kg", is_dockside).alias("dockside_kg"),
            total("landed_kg", is_dockside & (col("species_code") == species)).alias(
                "species_kg"
            ),
        )
        # There is now one row per trip and ground. Repartition by trip so the three aggregations below share one shuffle.
        .repartition(*TRIP_KEY)
    )
    # Roll up from locality to major area, picking the most frequent area at each level along with its selected sub-areas.
    for level_index in reversed(range(len(AREA_LEVELS))):
        parent_levels, resolved_levels = (
            AREA_LEVELS[:level_index],
            AREA_LEVELS[level_index:],
        )
        most_frequent_area = F.max(
            when(col(resolved_levels[0]) != 0, struct("votes", *resolved_levels))
        )
        area_totals = area_totals.groupBy(*TRIP_KEY, *parent_levels).agg(
            *(
                zero_if_null(most_frequent_area[level]).alias(level)
                for level in resolved_levels
            ),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
    return area_totals.filter("n_dockside > 0").drop("votes", "n_dockside")


@job
def qualified_vessels(
    spark: SparkSession, source: str, min_trips: int = 5, min_years: int = 3
) -> DataFrame:
    """Find the core fleet: the vessels that made several trips in each of several years."""
    return select_core_fleet(load(spark, source, "fishing_trips"), min_trips, min_years)


@job
def trip_category_correction(
    spark: SparkSession, source: str, since: str = "2020-04-01"
) -> DataFrame:
    """Correct the category of bottom-trawl trips that were hailed as shoreside hake."""
    return correct_trip_categories(load(spark, source, "fishing_trips"), since)


@job
def trip_sector_labels(spark: SparkSession, source: str) -> DataFrame:
    """Assign each trip a fishery ID and a readable sector label based on its licences."""
    return assign_sector_labels(load(spark, source, "fishing_trips"))


@job
def dockside_trip_areas(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Assign dockside landings, which have no location, to their trip's most frequently fished area."""
    return assign_dockside_areas(load(spark, source, "merged_catch"), species)
