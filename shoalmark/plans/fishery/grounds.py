"""Fishing ground rankings, depth ranges and fleet counts by species."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    make_date,
    percentile_approx,
    row_number,
    when,
    xxhash64,
    year,
)

from shoalmark.functions.aggregates import harmonic_mean, harmonic_spread, total
from shoalmark.functions.areas import AREA_LEVELS, DEFAULT_STOCKS, parse_area_codes
from shoalmark.functions.dates import format_month, quota_year
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import zero_if_null, share
from shoalmark.functions.rules import group_label, span
from shoalmark.functions.text import composite_key
from shoalmark.functions.weights import total_catch_kg
from shoalmark.plans.catch.events import (
    EVENT_KEY,
    build_event_records,
    has_usable_effort,
)
from shoalmark.plans.fishery.catch_rates import kg_per_hour
from shoalmark.registry import job
from shoalmark.sources import Workspace, load

DEPTH_QUANTILES = {"depth_low": 0.025, "depth_median": 0.5, "depth_high": 0.975}


def rank_grounds(catch: DataFrame, up_to: float = 0.95) -> DataFrame:
    """Rank each species' grounds by descending catch, keeping those with a cumulative share of at most ``up_to``.

    ``catch`` must have the columns species_code, major, minor, locality and kg.
    """
    ground_totals = (
        catch.filter(col("species_code").isNotNull() & (col("kg") > 0))
        .groupBy("species_code", *AREA_LEVELS)
        .agg(F.sum("kg").alias("kg"))
    )
    species_window = Window.partitionBy("species_code")
    rank_window = species_window.orderBy(desc("kg"), *AREA_LEVELS)
    return ground_totals.select(
        "species_code",
        *AREA_LEVELS,
        row_number().over(rank_window).alias("rank"),
        (col("kg") / 1000).alias("tonnes"),
        share("kg", ["species_code"]).alias("share"),
        (F.sum("kg").over(rank_window) / F.sum("kg").over(species_window)).alias(
            "cumulative_share"
        ),
    ).filter(col("cumulative_share") <= up_to)


def rank_grounds_by_catch_rate(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Rank each fishery's grounds by the mean CPUE of their positive-catch events."""
    ground_stats = (
        events.filter((col("catch_kg") > 0) & has_usable_effort())
        .groupBy("fid", *AREA_LEVELS)
        .agg(
            count("*").alias("n_events"),
            (F.sum("catch_kg") / 1000).alias("tonnes"),
            avg(kg_per_hour(col("catch_kg"), col("effort_min"))).alias("mean_cpue"),
        )
        .filter(col("n_events") >= min_events)
    )
    rank_window = Window.partitionBy("fid").orderBy(
        F.round("mean_cpue", 6).desc(), *AREA_LEVELS
    )
    return ground_stats.withColumn("rank", row_number().over(rank_window))


def summarise_ground_seasons(
    events: DataFrame, regions: Sequence[Sequence[int]], power: float = 0.5
) -> DataFrame:
    """Summarise catch, CPUE and peak catch month by fishery, quota year and ground.

    ``share`` is the ground's fraction of the fishery's catch that year. ``powered_share`` is the same fraction
    after raising tonnes to ``power``; an exponent below 1 keeps low-catch grounds visible on a map.
    """
    catch_kg = col("catch_kg")
    event_date = col("event_date")
    cpue = when(has_usable_effort(), kg_per_hour(catch_kg, col("effort_min")))
    ground_stats = (
        events.filter(catch_kg > 0)
        .groupBy("fid", quota_year(event_date).alias("quota_year"), *AREA_LEVELS)
        .agg(
            count("*").alias("n_events"),
            (F.sum(catch_kg) / 1000).alias("tonnes"),
            avg(cpue).alias("mean_cpue"),
            harmonic_mean(cpue).alias("harmonic_cpue"),
            when(F.min(cpue) < F.max(cpue) * (1 - 1e-9), harmonic_spread(cpue)).alias(
                "harmonic_spread"
            ),
            array(
                *(
                    F.round(total(catch_kg, F.month(event_date) == month), 6)
                    for month in span(1, 12)
                )
            ).alias("by_month"),
        )
    )
    max_monthly_kg = array_max("by_month")
    peak_month = when(
        max_monthly_kg > 0,
        make_date(
            lit(2000), array_position("by_month", max_monthly_kg).cast("int"), lit(1)
        ),
    )
    season_key = ["fid", "quota_year"]
    return ground_stats.select(
        *season_key,
        composite_key(*AREA_LEVELS).alias("ground"),
        group_label("major", regions).alias("region"),
        *ground_stats.drop(*season_key, *AREA_LEVELS, "by_month").columns,
        format_month(peak_month).alias("peak_month"),
        share("tonnes", season_key).alias("share"),
        share(F.pow("tonnes", power), season_key).alias("powered_share"),
    )


def estimate_depth_ranges(
    catch: DataFrame, max_depth_m: float = 1200, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median and central 95% depth range of each species' records, with a rank error of 1 / accuracy."""
    depth = col("depth_m")
    quantiles = percentile_approx(depth, list(DEPTH_QUANTILES.values()), accuracy)
    return (
        catch.filter(
            col("species_code").isNotNull()
            & (depth > 0)
            & (depth <= max_depth_m)
            & (total_catch_kg() > 0)
        )
        .groupBy("species_code")
        .agg(
            count("*").alias("n"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DEPTH_QUANTILES)
            ),
        )
    )


def estimate_fleet_counts(catch: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate distinct vessel, trip and event counts by species and year, with the all-years total as year 0.

    The all-years counts merge the yearly HyperLogLog sketches, so the input is scanned once. The
    standard error is about 1.04 / sqrt(2 ** precision_bits).
    """
    sketch_inputs = {
        "n_vessels": col("vessel_id"),
        "n_trips": col("trip_id"),
        "n_events": xxhash64(*EVENT_KEY),
    }
    yearly_sketches = (
        catch.dropna(subset=["species_code", "best_date"])
        .groupBy("species_code", year("best_date").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(column, precision_bits).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    # An unmerged sketch's estimate depends on insertion order. A union with itself forces an estimate
    # based only on its registers, so row order and duplicates cannot affect the result.
    estimates = {
        name: hll_sketch_estimate(hll_union(name, name)) for name in sketch_inputs
    }
    return (
        yearly_sketches.groupingSets(
            [["species_code", "year"], ["species_code"]], "species_code", "year"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(hll_union_agg(name).alias(name) for name in sketch_inputs),
        )
        .withColumns({"year": zero_if_null("year"), **estimates})
    )


@job
def top_localities(
    spark: SparkSession, source: str, out: str | None = None, up_to: float = 0.95
) -> DataFrame:
    """List the grounds that account for most of each species' catch, for use as reference areas."""
    catch = load(spark, source, "merged_catch").withColumns(
        {**parse_area_codes(), "kg": total_catch_kg()}
    )
    return Workspace(spark, out).publish(
        "reference_areas", rank_grounds(catch, up_to), ["species_code", "rank"]
    )


@job
def locality_yearly_series(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    regions: Sequence[Sequence[int]] = tuple(DEFAULT_STOCKS.values()),
    power: float = 0.5,
) -> DataFrame:
    """Publish the species' catch and CPUE by ground and quota year, to show how fleets shift between grounds."""
    series = summarise_ground_seasons(
        build_event_records(load(spark, source, "merged_catch"), species),
        regions,
        power,
    )
    return Workspace(spark, out).publish(
        "ground_series", series, ["ground", "quota_year"], sections=["fid"]
    )


@job
def locality_catch_rates(
    spark: SparkSession,
    source: str,
    species: str = DEFAULT_SPECIES,
    min_events: int = 3,
) -> DataFrame:
    """Rank each fishery's grounds by mean CPUE for the species."""
    return rank_grounds_by_catch_rate(
        build_event_records(load(spark, source, "merged_catch"), species), min_events
    )


@job
def approx_depth_quantiles(
    spark: SparkSession, source: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate the depth range containing 95% of each species' catch records in a single pass."""
    return estimate_depth_ranges(load(spark, source, "merged_catch"), accuracy=accuracy)


@job
def approx_fleet_footprint(
    spark: SparkSession, source: str, precision_bits: int = 13
) -> DataFrame:
    """Estimate how many vessels, trips and events encounter each species, by year and over all years."""
    return estimate_fleet_counts(load(spark, source, "merged_catch"), precision_bits)
