"""Build the survey catalog: series names and per-survey activity summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from shoalmark.functions.numbers import fill_null
from shoalmark.functions.text import words
from shoalmark.operators.filters import keep_first_per_key
from shoalmark.registry import job
from shoalmark.sources import Workspace, load

# A survey with no series is treated as its own series, with this offset plus its survey id as the code.
STANDALONE_SERIES_OFFSET = 1000
YEAR_TOKEN_PATTERN = r"\A(19[0-9]{2}|20[0-9]{2}|2100)\z"


def derive_series_names(strata: DataFrame) -> DataFrame:
    """Derive each series' name from the words common to all its survey descriptions, plus its year range."""
    series_code = col("series_code")
    surveys = keep_first_per_key(
        strata.select("survey_id", "stratum_id", "series_code", "survey_desc"),
        ["survey_id"],
        ["stratum_id"],
    ).select(
        when(series_code == 0, STANDALONE_SERIES_OFFSET + col("survey_id"))
        .otherwise(series_code)
        .alias("series"),
        "survey_id",
        fill_null("survey_desc", "").alias("text"),
    )
    series = surveys.groupBy("series").agg(
        count("*").cast("int").alias("n_surveys"), F.min("text").alias("text")
    )
    word_counts = (
        surveys.select(
            "series",
            "survey_id",
            posexplode(array_distinct(words("text"))).alias("place", "word"),
        )
        .groupBy("series", "word")
        .agg(count("*").alias("n_using"), min_by("place", "survey_id").alias("place"))
    )
    is_year = col("word").rlike(YEAR_TOKEN_PATTERN)
    common_words = collect_list(
        when(~is_year & (col("n_using") == col("n_surveys")), struct("place", "word"))
    )
    year = when(is_year, col("word"))
    year_range = concat(lit("("), F.min(year), lit("-"), F.max(year), lit(")"))
    series_name = concat_ws(" ", sort_array(common_words)["word"], year_range)
    return (
        series.join(word_counts, "series", "left")
        .groupBy("series", "n_surveys")
        .agg(
            when(col("n_surveys") == 1, F.min("text"))
            .otherwise(series_name)
            .alias("description")
        )
    )


def summarise_survey_activity(sets: DataFrame) -> DataFrame:
    """Return each survey's date range and its trip, vessel and set counts."""
    set_date = coalesce("start_time", "end_time").cast("date")
    survey_keys = ["series_code", "survey_id", "survey_year"]
    return (
        sets.groupBy(*survey_keys, "bio_trip_id", "vessel_id")
        .agg(
            F.min(set_date).alias("first_day"),
            F.max(set_date).alias("last_day"),
            count("*").alias("n_sets"),
        )
        .groupBy(*survey_keys)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            count_distinct("bio_trip_id").alias("n_trips"),
            count_distinct("vessel_id").alias("n_vessels"),
            F.sum("n_sets").alias("n_sets"),
        )
    )


@job
def survey_activity(spark: SparkSession, source: str) -> DataFrame:
    """List the dates and effort of each survey with recorded sets, to help select surveys for analysis."""
    return summarise_survey_activity(load(spark, source, "survey_sets"))


@job
def survey_series_catalog(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Build and save the lookup table of survey series names and year ranges."""
    series_names = derive_series_names(load(spark, source, "survey_strata"))
    return Workspace(spark, out).save("survey_series", series_names, {"source": source})
