"""Fishing effort: imputation of missing values and distribution by depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, log10, when

from shoalmark.functions.aggregates import count_positive, total
from shoalmark.functions.areas import MAJOR_AREAS
from shoalmark.functions.fleet import BOTTOM_TRAWL, DEFAULT_SPECIES
from shoalmark.functions.numbers import (
    bin_number,
    zero_if_null,
    positive_or_null,
    ratio,
    share,
)
from shoalmark.operators.regression import fit_linear_regressions, linear_prediction
from shoalmark.plans.catch.events import (
    EVENT_KEY,
    build_event_records,
    has_usable_effort,
)
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, materialize

EFFORT_GROUP_KEY = ["gear_no", "major"]


def impute_effort(events: DataFrame, depth_zone_m: float = 50) -> DataFrame:
    """Impute missing effort from each event's catch, depth, locality and vessel.

    One regression per gear and major area is trained on positive-catch events with recorded effort.
    Positive-catch events with missing effort get ``n_train`` and ``predicted_min``. ``filled_min`` is the
    recorded effort, falling back to the prediction.
    """
    predictors = {
        "_log_catch": log10("catch_kg"),
        "_depth_zone": depth_zone_m * bin_number(zero_if_null("depth_m"), depth_zone_m),
        "_locality": col("locality"),
        "_vessel": zero_if_null("vessel_id"),
    }
    is_eligible = (col("catch_kg") > 0) & col("major").isin(*MAJOR_AREAS)
    needs_imputation = is_eligible & (col("effort_min") <= 0)
    model_events = events.withColumns(
        {**predictors, "_log_effort": log10(positive_or_null("effort_min"))}
    )
    fits = fit_linear_regressions(
        model_events.filter(is_eligible),
        EFFORT_GROUP_KEY,
        "_log_effort",
        list(predictors),
    )
    predicted_effort = when(
        needs_imputation, F.pow(10.0, linear_prediction(list(predictors)))
    )
    # Safe to broadcast: there is at most one fit per gear and area (six gears, eight areas).
    return model_events.join(broadcast(fits), EFFORT_GROUP_KEY, "left").select(
        *events.columns,
        when(needs_imputation, zero_if_null("n")).alias("n_train"),
        predicted_effort.alias("predicted_min"),
        coalesce(positive_or_null("effort_min"), predicted_effort).alias("filled_min"),
    )


def compute_depth_profile(
    events: DataFrame, bin_m: int = 25, max_depth_m: int = 1200
) -> DataFrame:
    """Aggregate the bottom tows that caught the species, and total bottom-trawl effort, by depth bin.

    Missing depths are imputed with the mean tow depth of the same trip.
    """
    trip_window = Window.partitionBy("database_name", "trip_id")
    measure_cols = ("n_tows", "tonnes", "effort_hours")
    # Pre-aggregate each trip to one row per bin, plus one row for all tows with a null depth.
    trip_bins = (
        events.filter(col("gear_no") == BOTTOM_TRAWL)
        .groupBy("database_name", "trip_id", bin_number("depth_m", bin_m).alias("bin"))
        .agg(
            F.sum("depth_m").alias("depth_sum"),
            count("depth_m").alias("depth_count"),
            count_positive("catch_kg").alias("n_tows"),
            (total(positive_or_null("catch_kg")) / 1000).alias("tonnes"),
            (total("effort_min", has_usable_effort()) / 60).alias("effort_hours"),
        )
    )
    mean_trip_depth = ratio(
        F.sum("depth_sum").over(trip_window), F.sum("depth_count").over(trip_window)
    )
    bin_totals = (
        trip_bins.withColumn("bin", coalesce("bin", bin_number(mean_trip_depth, bin_m)))
        .filter(col("bin").between(1, max_depth_m // bin_m))
        .groupBy((col("bin") * bin_m).cast("int").alias("depth_bin"))
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    # Unpartitioned windows are safe here because there are at most max_depth_m / bin_m rows.
    cumulative_window = Window.orderBy("depth_bin")
    global_window = Window.partitionBy()
    return bin_totals.withColumns(
        {
            "tow_share": share("n_tows", []),
            "effort_share": share("effort_hours", []),
            "cumulative_tows": ratio(
                F.sum("n_tows").over(cumulative_window),
                F.sum("n_tows").over(global_window),
            ),
            "cumulative_catch": ratio(
                F.sum("tonnes").over(cumulative_window),
                F.sum("tonnes").over(global_window),
            ),
        }
    )


@job
def effort_imputation(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
) -> DataFrame:
    """Impute missing effort so that those events can be included in CPUE maps, and save the imputed table."""
    events = materialize(
        build_event_records(load(spark, source, "merged_catch"), species)
    )
    imputed_events = Workspace(spark, out).save(
        "filled_events", impute_effort(events), {"source": source, "species": species}
    )
    return imputed_events.filter(col("n_train").isNotNull()).select(
        *EVENT_KEY, *EFFORT_GROUP_KEY, "n_train", "predicted_min"
    )


@job
def depth_preference_profile(
    spark: SparkSession,
    source: str,
    species: str = DEFAULT_SPECIES,
    bin_m: int = 25,
    max_depth_m: int = 1200,
) -> DataFrame:
    """Compare the depth distributions of the species' catch and the trawl fleet's effort."""
    return compute_depth_profile(
        build_event_records(load(spark, source, "merged_catch"), species),
        bin_m,
        max_depth_m,
    )
