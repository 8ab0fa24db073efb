"""Join specimens to their samples and filter for reliable age readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when, year

from shoalmark.functions.areas import (
    AREA_LEVELS,
    is_on_seamount,
    seamount_name,
    species_stock,
    stock,
)
from shoalmark.functions.numbers import zero_if_null, positive_or_null
from shoalmark.functions.rules import any_of, first_match
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.reshape import fill_missing_keys
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all, require_columns

MALE, FEMALE = 1, 2
SPECIES_SEX_KEY = ["species_code", "sex"]

# Codes for trip types, unbiased sample types (whole catch or random subsample) and the unsorted catch category.
COMMERCIAL_TRIP_TYPES = (1, 4, 5)
SURVEY_TRIP_TYPES = (2, 3)
UNBIASED_SAMPLE_TYPES = (1, 2, 6, 7)
UNSORTED = 1

# Otolith ageing methods: break-and-burn or break-and-bake, and surface readings (reliable only for young fish).
BREAK_AND_BURN = (3, 17)
SURFACE_READINGS = (1, 16)
MAX_SURFACE_AGE = 3
BREAK_AND_BURN_START_YEAR = 1980
UNRESOLVED = 9

# The (category, source) code pairs for each sorting status: unsorted, kept or discarded.
SORT_CODES = {
    "U": ((0, 1), (1, 1), (1, None)),
    "K": ((0, 2), (1, 2), (3, 2), (3, None)),
    "D": ((0, 3), (1, 3), (4, 3), (4, None)),
}

SPECIMEN_COLUMNS = ("specimen_id", "sample_id", "sex", "age", "length_mm", "weight_g")
SAMPLE_COLUMNS = (
    "sample_id",
    "species_code",
    "sample_date",
    "trip_start",
    "trip_type",
    "category_code",
    "source_code",
    *AREA_LEVELS,
)


def load_specimens_and_samples(spark: SparkSession, source: str) -> list[DataFrame]:
    """Load the specimen and sample tables from a source."""
    return load_all(spark, source, "specimens", "bio_samples")


def is_sexed() -> Column:
    """Return whether a specimen is recorded as male or female."""
    return col("sex").isin(MALE, FEMALE)


def length_cm() -> Column:
    """Return the specimen length in centimetres, or null if it is missing or not positive."""
    return (positive_or_null("length_mm") / 10).alias("length_cm")


def sample_year() -> Column:
    """Return the year of the sample date, falling back to the trip start date."""
    return year(coalesce("sample_date", "trip_start"))


def join_samples(
    specimens: DataFrame, samples: DataFrame, *sample_cols: Column | str
) -> DataFrame:
    """Inner join specimens to samples on ``sample_id``, adding ``species_code`` and ``sample_cols``.

    The sample table grows with the specimen table, so it is broadcast only when small. Where possible,
    pre-aggregate specimens by sample to reduce the shuffle and avoid skew.
    """
    return specimens.join(
        broadcast_if_small(samples.select("sample_id", "species_code", *sample_cols)),
        "sample_id",
    )


def sort_code() -> Column:
    """Return the sorting status: ``U`` (unsorted), ``K`` (kept), ``D`` (discarded) or ``Z`` (conflicting codes)."""
    category_code = col("category_code")
    source_code = col("source_code")
    rules = (
        (
            any_of(
                (category_code == category) & source_code.eqNullSafe(source)
                for category, source in pairs
            ),
            code,
        )
        for code, pairs in SORT_CODES.items()
    )
    return first_match(rules, "Z")


def sample_origin() -> Column:
    """Return ``survey`` for samples from research or charter trips, otherwise ``commercial``."""
    return when(col("trip_type").isin(*SURVEY_TRIP_TYPES), "survey").otherwise(
        "commercial"
    )


def add_grouping_columns(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive ``stock``, ``origin`` and ``sort_code`` if listed in ``by``, and fill nulls in all ``by`` columns."""
    column_builders = {
        "stock": species_stock,
        "origin": sample_origin,
        "sort_code": sort_code,
    }
    return fill_missing_keys(
        samples.withColumns(
            {name: column_builders[name]() for name in by if name in column_builders}
        ),
        by,
    )


def build_specimen_table(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row per non-seamount specimen with length (cm), weight (kg), year, sorting status and stock."""
    require_columns(specimens, SPECIMEN_COLUMNS, "specimens")
    require_columns(samples, SAMPLE_COLUMNS, "bio_samples")
    sample_cols = {
        "year": sample_year(),
        "trip_type": zero_if_null("trip_type"),
        "sort_code": sort_code(),
        "stock": stock(),
    }
    return join_samples(
        specimens,
        samples.filter(~is_on_seamount()).withColumns(sample_cols),
        *sample_cols,
    ).select(
        "specimen_id",
        "sample_id",
        "species_code",
        "year",
        "trip_type",
        zero_if_null("sex").alias("sex"),
        "age",
        length_cm(),
        (positive_or_null("weight_g") / 1000).alias("weight_kg"),
        "sort_code",
        "stock",
    )


def seamount_specimens(specimens: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the samples and specimens excluded by ``build_specimen_table``, by year and seamount."""
    sample_cols = sample_year().alias("year"), seamount_name().alias("seamount")
    return (
        join_samples(specimens, samples.filter(is_on_seamount()), *sample_cols)
        .groupBy("year", "seamount")
        .agg(count_distinct("sample_id").alias("n_samples"), count("*").alias("n_fish"))
    )


def filter_reliably_aged(
    specimens: DataFrame,
    samples: DataFrame,
    *sample_cols: str,
    methods: Sequence[int] = BREAK_AND_BURN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Filter to sexed, non-seamount specimens aged by a reliable method, and add their ``year``.

    ``specimens`` may hold individual fish or pre-aggregated counts. Otoliths with an unknown method
    are accepted from the year break-and-burn became standard. Species-years in which only young fish
    were aged are dropped because they would misrepresent the population. This check is applied
    separately to each ``by`` group, and the ``by`` columns are added along with ``sample_cols``.
    """
    method = zero_if_null("ageing_method")
    age = col("age")
    aged_specimens = specimens.filter(
        (age > 0) & ~col("resolution_code").eqNullSafe(UNRESOLVED)
    )
    dated_samples = samples.withColumn("year", sample_year()).filter(
        col("year").isNotNull() & ~is_on_seamount()
    )
    is_reliable = (
        method.isin(*methods)
        | (method.isin(*SURFACE_READINGS) & (age <= MAX_SURFACE_AGE))
        | (
            (method == 0)
            & col("has_otolith")
            & (col("year") >= BREAK_AND_BURN_START_YEAR)
        )
    )
    adult_max_ages = (
        aged_specimens.filter(age > MAX_SURFACE_AGE)
        .groupBy("sample_id", "ageing_method", "has_otolith")
        .agg(F.max(age).alias("age"))
    )
    join_keys = ["species_code", "year", *by]
    years_with_adults = (
        join_samples(adult_max_ages, dated_samples, "year", *by)
        .filter(is_reliable)
        .select(*join_keys)
        .distinct()
    )
    return (
        join_samples(aged_specimens, dated_samples, "year", *by, *sample_cols)
        .filter(is_reliable & is_sexed())
        .join(broadcast_if_small(years_with_adults), join_keys, "left_semi")
    )


@job
def specimen_extract(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Build the specimen analysis table and save it partitioned by species to allow partition pruning."""
    workspace = Workspace(spark, out)
    specimens, samples = load_specimens_and_samples(spark, source)
    # Rebalance to avoid many small files for rare species and to split common species across tasks.
    specimen_table = build_specimen_table(specimens, samples).hint(
        "rebalance", "species_code"
    )
    saved, _ = workspace.concurrently(
        [
            lambda: workspace.save(
                "specimens",
                specimen_table,
                {"source": source},
                partition_by=["species_code"],
            ),
            lambda: workspace.report(
                Report(
                    "seamount_specimens",
                    seamount_specimens(specimens, samples),
                    ["year", "seamount"],
                )
            ),
        ]
    )
    # Empty partition values are read back as null. A sample's species code is never null, so restore them.
    return saved.fillna({"species_code": ""})


@job
def eligible_ages(
    spark: SparkSession, source: str, methods: Sequence[int] = BREAK_AND_BURN
) -> DataFrame:
    """Select specimens whose ages are reliable enough for composition, growth and maturity analyses."""
    return filter_reliably_aged(
        *load_specimens_and_samples(spark, source), methods=methods
    ).select(
        "specimen_id", "sample_id", "species_code", "year", "sex", "age", length_cm()
    )
