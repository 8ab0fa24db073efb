"""Select stored otoliths for ageing. Reading is costly, so a yearly budget is allocated in proportion to catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, sort_array, when, year

from shoalmark.functions.aggregates import count_positive, concat_distinct_codes
from shoalmark.functions.areas import OFFSHORE_MAJOR_AREAS, format_major_codes
from shoalmark.functions.dates import period_of_year
from shoalmark.functions.numbers import fill_null, zero_if_null, positive_or_null, share
from shoalmark.operators.allocation import allocate_capped, round_largest_remainder
from shoalmark.operators.joins import broadcast_if_small, join_nearest
from shoalmark.operators.ordering import sample_rows
from shoalmark.operators.reshape import union_all_columns
from shoalmark.plans.biology.ages import (
    SPECIES_QUARTER_KEY,
    SPECIES_YEAR_KEY,
    aggregate_quarterly_catch,
)
from shoalmark.plans.biology.specimens import (
    is_sexed,
    load_specimens_and_samples,
    join_samples,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, load_all, materialize

# Domestic commercial trip types (with or without an observer) and the bottom trawl gear code.
DOMESTIC_TRIP_TYPES = (1, 4)
BOTTOM_TRAWL_GEAR_CODE = 1


def has_unread_otolith() -> Column:
    """Return whether a specimen is sexed and has an otolith that has not been aged."""
    return is_sexed() & col("has_otolith") & (zero_if_null("age") == 0)


def filter_trawl_samples(samples: DataFrame) -> DataFrame:
    """Filter to dated samples from the offshore commercial bottom-trawl fishery, and add year and quarter columns."""
    return samples.filter(
        col("sample_date").isNotNull()
        & col("trip_type").isin(*DOMESTIC_TRIP_TYPES)
        & (col("gear_code") == BOTTOM_TRAWL_GEAR_CODE)
        & col("major").isin(*OFFSHORE_MAJOR_AREAS)
    ).withColumns(
        {"year": year("sample_date"), "quarter": period_of_year("sample_date")}
    )


def compute_represented_catch(samples: DataFrame, catch: DataFrame) -> DataFrame:
    """Compute the catch each sampled quarter represents: its own plus that of the unsampled quarters nearest to it."""
    sampled_quarters = (
        filter_trawl_samples(samples).select(*SPECIES_QUARTER_KEY).distinct()
    )
    quarterly_catch = aggregate_quarterly_catch(
        catch.filter(col("major_code").isin(format_major_codes(OFFSHORE_MAJOR_AREAS)))
    )
    quarters = union_all_columns([quarterly_catch, sampled_quarters]).select(
        *SPECIES_YEAR_KEY, col("quarter").alias("caught_in"), "kg"
    )
    catch_kg = zero_if_null(positive_or_null("kg"))
    equal_share = 1 / F.count("*").over(Window.partitionBy(*SPECIES_YEAR_KEY))
    return (
        join_nearest(
            quarters, sampled_quarters, SPECIES_YEAR_KEY, "caught_in", "quarter"
        )
        .groupBy(*SPECIES_QUARTER_KEY)
        .agg(
            F.sum(when(col("caught_in") == col("quarter"), catch_kg)).alias("own_kg"),
            F.sum(catch_kg * col("fraction")).alias("assigned_kg"),
        )
        .withColumn(
            "share", coalesce(share("assigned_kg", SPECIES_YEAR_KEY), equal_share)
        )
    )


def allocate_ageing_budget(
    specimens: DataFrame,
    samples: DataFrame,
    catch: DataFrame,
    budget: int = 500,
    min_free: int = 10,
) -> DataFrame:
    """Allocate each species' yearly budget across trawl samples by catch, capped at each sample's unread otoliths.

    ``wanted`` is the uncapped allocation. Samples with fewer than ``min_free`` unread otoliths are too
    small to be worth processing and receive no allocation.
    """
    candidates = filter_trawl_samples(samples).withColumn(
        "weight", fill_null(positive_or_null("catch_kg"), 1.0)
    )
    quarter_weights = (
        candidates.groupBy(*SPECIES_QUARTER_KEY)
        .agg(F.sum("weight").alias("quarter_weight"))
        .join(compute_represented_catch(samples, catch), SPECIES_QUARTER_KEY)
    )
    unread_counts = (
        specimens.filter(has_unread_otolith())
        .groupBy("sample_id")
        .agg(F.count("*").alias("n_free"))
    )
    target = budget * col("share") * col("weight") / col("quarter_weight")
    sample_targets = materialize(
        candidates.join(broadcast_if_small(quarter_weights), SPECIES_QUARTER_KEY)
        .join(unread_counts, "sample_id", "left")
        .select(
            "sample_id",
            *SPECIES_YEAR_KEY,
            zero_if_null("n_free").alias("n_free"),
            target.alias("wanted"),
        )
    )
    return allocate_capped(
        sample_targets, SPECIES_YEAR_KEY, "wanted", "n_free", budget, min_free
    )


def build_request_sheet(
    allocations: DataFrame, specimens: DataFrame, budget: int
) -> DataFrame:
    """Round allocations to integer counts and list the trays that hold each sample's unread otoliths."""
    rounded = round_largest_remainder(
        allocations.filter("allocated > 0"),
        SPECIES_YEAR_KEY,
        "sample_id",
        "allocated",
        budget,
    )
    trays = (
        specimens.filter(has_unread_otolith())
        .groupBy("sample_id")
        .agg(concat_distinct_codes("tray", "+").alias("trays"))
    )
    return (
        rounded.filter("units > 0")
        .join(trays, "sample_id")
        .select(
            *SPECIES_YEAR_KEY,
            "sample_id",
            "n_free",
            col("units").alias("n_requested"),
            "trays",
        )
    )


def find_budget_shortfalls(allocations: DataFrame, budget: int) -> DataFrame:
    """Return the species and years with too few usable otoliths to fill the budget."""
    yearly_totals = allocations.groupBy(*SPECIES_YEAR_KEY).agg(
        F.sum("n_free").alias("n_free"), F.sum("allocated").alias("allocated")
    )
    return yearly_totals.withColumn(
        "shortfall", F.round(budget - col("allocated"), 6)
    ).filter("shortfall > 0")


def sample_unread_otoliths(
    specimens: DataFrame, count: int = 10, seed: int = 42
) -> DataFrame:
    """Randomly select up to ``count`` unread otoliths from each sample."""
    unread = specimens.filter(has_unread_otolith()).select(
        "sample_id", "tray", "serial_no", "specimen_id"
    )
    return sample_rows(unread, ["sample_id"], "specimen_id", count, seed).drop("draw")


def find_ageing_backlog(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the samples that still have unaged otoliths, with their serial number ranges and storage trays."""
    backlog = (
        specimens.filter("has_otolith")
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_otoliths"),
            count_positive("age").alias("n_aged"),
            F.min("serial_no").alias("first_serial"),
            F.max("serial_no").alias("last_serial"),
            concat_distinct_codes("tray", "+").alias("trays"),
        )
        .filter("n_aged < n_otoliths")
    )
    enriched = join_samples(backlog, samples, year("trip_start").alias("year"))
    return enriched.select("sample_id", "species_code", "year", *backlog.columns[1:])


@job
def sampled_quarter_catch(spark: SparkSession, source: str) -> DataFrame:
    """Reassign catch from unsampled quarters to the nearest sampled ones, so that samples represent the whole year."""
    return compute_represented_catch(
        *load_all(spark, source, "bio_samples", "merged_catch")
    )


@job
def otolith_request(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    budget: int = 500,
    min_free: int = 10,
) -> DataFrame:
    """Allocate a yearly budget of age readings across commercial samples in proportion to catch."""
    workspace = Workspace(spark, out)
    specimens, samples = load_specimens_and_samples(spark, source)
    allocations = allocate_ageing_budget(
        specimens, samples, load(spark, source, "merged_catch"), budget, min_free
    )
    allocations = workspace.save(
        "otolith_request",
        allocations,
        {"source": source, "budget": budget, "min_free": min_free},
    )
    workspace.report(
        Report(
            "otolith_request",
            build_request_sheet(allocations, specimens, budget),
            [*SPECIES_YEAR_KEY, "sample_id"],
        ),
        Report(
            "otolith_shortfalls",
            find_budget_shortfalls(allocations, budget),
            SPECIES_YEAR_KEY,
        ),
    )
    return allocations


@job
def otolith_random_pick(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    count: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Randomly select unread otoliths from each sample for ageing, and list their serial numbers by tray."""
    workspace = Workspace(spark, out)
    specimens = load(spark, source, "specimens")
    settings = {"source": source, "count": count, "seed": seed}
    selected = workspace.save(
        "picked_otoliths", sample_unread_otoliths(specimens, count, seed), settings
    )
    by_tray = selected.groupBy("sample_id", "tray").agg(
        F.count("*").alias("n_picked"),
        concat_distinct_codes("serial_no", " ").alias("serial_numbers"),
    )
    workspace.report(Report("picked_otoliths", by_tray, ["sample_id", "tray"]))
    by_sample = selected.groupBy("sample_id").agg(
        F.count("*").cast("int").alias("n_picked"),
        sort_array(collect_list("specimen_id")).alias("picked"),
    )
    return (
        specimens.filter(has_unread_otolith())
        .groupBy("sample_id")
        .agg(F.count("*").alias("n_free"))
        .join(by_sample, "sample_id")
    )


@job
def ageing_backlog(spark: SparkSession, source: str) -> DataFrame:
    """List the otolith samples awaiting ageing, with their storage locations."""
    return find_ageing_backlog(*load_specimens_and_samples(spark, source))
