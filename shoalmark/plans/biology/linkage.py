"""Link samples to their source commercial trips and survey sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, trunc, when

from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import zero_if_null
from shoalmark.functions.rules import first_match
from shoalmark.functions.text import normalise_hail_number
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.filters import keep_first_per_key
from shoalmark.operators.joins import fill_nulls_from_lookup
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, load_all


def link_trips(
    samples: DataFrame,
    trips: DataFrame,
    catch: DataFrame,
    species: str = DEFAULT_SPECIES,
) -> DataFrame:
    """Join sampled trips to the trip register on hail number, validate by vessel and date, and add their catch.

    Both sides are deduplicated to one row per key before the join, so a hail number shared by many
    trips does not cause fan-out.
    """
    hail = col("hail")
    min_hail = F.min(
        when(hail.isNotNull(), struct(length(hail).alias("digits"), hail))
    )["hail"]
    sampled_trips = (
        samples.withColumn("hail", normalise_hail_number("hail_in_no"))
        .groupBy("bio_trip_id")
        .agg(
            count("hail_in_no").alias("n_hails"),
            min_hail.alias("hail"),
            F.min("vessel_id").alias("sampled_vessel"),
            F.min("trip_start").alias("sampled_on"),
        )
        .filter("n_hails > 0")
    )
    trip_date = coalesce("trip_start", "trip_end").cast("date").alias("sailed_on")
    normalised_trips = trips.select(
        normalise_hail_number("hail_no").alias("hail"),
        "trip_id",
        "vessel_id",
        trip_date,
    )
    same_vessel = col("sampled_vessel") == col("vessel_id")
    match_rules = [
        (same_vessel & (col("sampled_on") == col("sailed_on")), "day"),
        (
            same_vessel & (trunc("sampled_on", "month") == trunc("sailed_on", "month")),
            "month",
        ),
    ]
    trip_catch = (
        catch.filter(col("species_code") == species)
        .groupBy("trip_id")
        .agg(F.sum(total_catch_kg()).alias("kg"))
    )
    trip_lookup = keep_first_per_key(normalised_trips, ["hail"], ["trip_id"]).join(
        trip_catch, "trip_id", "left"
    )
    is_matched = col("match_level") != "none"
    return (
        sampled_trips.join(trip_lookup, "hail", "left")
        .withColumn("match_level", first_match(match_rules, "none"))
        .select(
            "bio_trip_id",
            when(is_matched, col("trip_id")).alias("trip_id"),
            "match_level",
            when(is_matched, zero_if_null("kg")).alias("catch_kg"),
        )
    )


def backfill_strata(samples: DataFrame, sets: DataFrame) -> DataFrame:
    """Backfill missing sample strata from the survey sets, recording each stratum's source in ``origin``.

    This operation is idempotent.
    """
    existing_origin = col("origin") if "origin" in samples.columns else lit("sample")
    origin = first_match(
        [(col("filled"), "set"), (col("stratum_id").isNull(), "none")], existing_origin
    )
    return (
        fill_nulls_from_lookup(samples, sets, ["set_id"], "stratum_id")
        .withColumn("origin", origin)
        .drop("filled")
    )


@job
def sample_trip_linkage(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Link sampled trips to the commercial trip register by hail number, vessel and date, and attach their catch."""
    return link_trips(
        *load_all(spark, source, "bio_samples", "fishing_trips", "merged_catch"),
        species,
    )


@job
def sample_stratum_backfill(
    spark: SparkSession, source: str, out: str | None = None, refresh: bool = False
) -> DataFrame:
    """Update the workspace's copy of the sample table, backfilling missing strata from the survey sets."""
    workspace = Workspace(spark, out, refresh)
    settings = {"source": source}
    staged = workspace.stage(
        "bio_samples", lambda: load(spark, source, "bio_samples"), settings
    )
    updated = workspace.save(
        "bio_samples",
        backfill_strata(staged, load(spark, source, "survey_sets")),
        settings,
    )
    return updated.select("sample_id", "stratum_id", "origin")
