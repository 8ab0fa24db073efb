"""Hook counts, catch rates and trends for the annual fixed-station longline survey, which records every hook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    log2,
    percentile,
    posexplode_outer,
    regr_slope,
    sort_array,
    stddev_samp,
    struct,
    transform,
)

from shoalmark.functions.numbers import fill_null, positive_or_null
from shoalmark.operators.bootstrap import bootstrap_sums
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.quantiles import compute_exact_quantiles
from shoalmark.operators.regression import log_trend, slope
from shoalmark.plans.survey.sets import LONGLINE_GEAR
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, materialize

# Hook yield codes, and the condition codes that mark a hook as damaged.
UNKNOWN_YIELD = 0
NOT_OBSERVED = 7
BAIT_REMAINING_CODES = (2, 6)
DAMAGED_CODES = (1, 2, 3, 7)

SPECIES_YEAR_KEY = ["species_code", "survey_year"]
CHANGE_QUANTILES = {"change_low": 0.025, "change_median": 0.5, "change_high": 0.975}


def count_hooks_per_skate(sets: DataFrame, leading: int = 20) -> DataFrame:
    """Count hooks per skate, overall and among the first ``leading`` hooks, the only ones observed in some years.

    Hooks are sorted within each set's array, so only the counts are shuffled.
    """
    code_fields = ("yield_code", "condition_code", "bait_code")
    indexed_hooks = transform(
        "hooks",
        lambda hook, i: struct(
            *(hook[name].alias(name) for name in ("skate_no", "hook_no")),
            i.alias("place"),
            *(hook[name].alias(name) for name in code_fields),
        ),
    )
    sorted_hooks = sort_array(
        F.filter(
            indexed_hooks,
            lambda hook: hook["skate_no"].isNotNull() & hook["hook_no"].isNotNull(),
        )
    )
    hooks = (
        sets.filter(col("gear_code") == LONGLINE_GEAR)
        .select(
            "set_id", col("bait_code").alias("set_bait"), sorted_hooks.alias("hooks")
        )
        .withColumn("skates", col("hooks.skate_no"))
        .select(
            "set_id",
            "set_bait",
            "skates",
            posexplode_outer("hooks").alias("place", "hook"),
        )
        .filter(col("place").isNotNull())
    )
    # A hook is among its skate's first N if the hook N positions earlier is not on that skate.
    is_leading = ~get("skates", col("place") - leading).eqNullSafe(col("hook.skate_no"))
    yield_code = col("hook.yield_code")
    is_usable = fill_null(~yield_code.isin(UNKNOWN_YIELD, NOT_OBSERVED), True)
    count_conditions = {
        "n_hooks": lit(True),
        "n_observed": ~yield_code.eqNullSafe(NOT_OBSERVED),
        "n_usable": is_usable,
        f"usable_{leading}": is_leading & is_usable,
        f"baited_{leading}": is_leading & yield_code.isin(*BAIT_REMAINING_CODES),
        f"damaged_{leading}": is_leading
        & col("hook.condition_code").isin(*DAMAGED_CODES),
    }
    return hooks.groupBy("set_id", "hook.skate_no").agg(
        *(
            count_if(condition).cast("int").alias(name)
            for name, condition in count_conditions.items()
        ),
        coalesce(F.min("hook.bait_code"), F.min("set_bait")).alias("bait_code"),
    )


def compute_set_catch_rates(sets: DataFrame, zeros: bool = True) -> DataFrame:
    """Compute ``n_fish`` and the catch ``rate`` per effective skate for each set and species.

    With ``zeros``, add zero-catch rows for species absent from a set but caught at its station in any year.
    """
    valid_sets = sets.filter(
        (col("gear_code") == LONGLINE_GEAR)
        & col("station").isNotNull()
        & (col("effective_skates") > 0)
    ).select(
        "set_id",
        "survey_year",
        "station",
        "effective_skates",
        col("hooks.species_code").alias("fish"),
    )
    set_species = valid_sets.withColumn(
        "species_code", explode(array_distinct("fish"))
    ).dropna(subset="species_code")
    if zeros:
        set_species = valid_sets.join(
            broadcast_if_small(
                set_species.select("station", "species_code").distinct()
            ),
            "station",
        )
    n_fish = fill_null(
        array_size("fish") - array_size(array_remove("fish", col("species_code"))), 0
    )
    return set_species.withColumns(
        {"n_fish": n_fish, "rate": n_fish / col("effective_skates")}
    ).drop("fish")


def fit_station_trend(rates: DataFrame, summary: str = "median") -> DataFrame:
    """Fit a trend to each species' yearly index, the ``median`` or ``mean`` log2 of its positive catch rates."""
    log_rate_stats = compute_exact_quantiles(
        _with_log_rate(rates), SPECIES_YEAR_KEY, "log_rate", {"median": 0.5}
    )
    yearly_index = (
        rates.groupBy(*SPECIES_YEAR_KEY)
        .agg(
            count("*").alias("n_sets"),
            avg((col("n_fish") == 0).cast("int")).alias("zero_share"),
        )
        .join(
            log_rate_stats.select(*SPECIES_YEAR_KEY, col(summary).alias("log_index")),
            SPECIES_YEAR_KEY,
            "left",
        )
    )
    species_window = Window.partitionBy("species_code")
    year_span = F.max("survey_year").over(species_window) - F.min("survey_year").over(
        species_window
    )
    fitted = yearly_index.withColumn(
        "slope", regr_slope("log_index", "survey_year").over(species_window)
    )
    return fitted.withColumns(log_trend(col("slope"), year_span))


def bootstrap_trend(
    rates: DataFrame, replicates: int = 100, seed: int = 42
) -> DataFrame:
    """Bootstrap the uncertainty of each species' trend, sampling one positive catch rate per year and replicate."""
    log_rates = materialize(
        _with_log_rate(rates).select(*SPECIES_YEAR_KEY, "set_id", "log_rate")
    )
    samples = bootstrap_sums(
        log_rates,
        SPECIES_YEAR_KEY,
        [],
        "set_id",
        ["log_rate"],
        replicates,
        seed,
        draws=1,
    )
    slopes = samples.groupBy("species_code", "replicate").agg(
        count("*").cast("int").alias("n_years"),
        slope("log_rate", "survey_year").alias("slope"),
    )
    change_quantiles = percentile(
        F.pow(2.0, "slope") - 1, list(CHANGE_QUANTILES.values())
    )
    return (
        slopes.filter("n_years >= 2")
        .groupBy("species_code", "n_years")
        .agg(
            avg("slope").alias("slope_mean"),
            stddev_samp("slope").alias("slope_sd"),
            *(
                sort_array(change_quantiles)[i].alias(name)
                for i, name in enumerate(CHANGE_QUANTILES)
            ),
        )
    )


@job
def skate_hook_counts(spark: SparkSession, source: str, leading: int = 20) -> DataFrame:
    """Count the longline hooks on each skate, overall and among the first ``leading`` hooks."""
    return count_hooks_per_skate(load(spark, source, "survey_sets"), leading)


@job
def longline_station_trend(
    spark: SparkSession, source: str, out: str | None = None, summary: str = "median"
) -> DataFrame:
    """Derive a yearly abundance index, and its trend, for each species from the fixed longline stations."""
    rates = compute_set_catch_rates(load(spark, source, "survey_sets"))
    return fit_station_trend(
        Workspace(spark, out).save("longline_catch_rates", rates, {"source": source}),
        summary,
    )


@job
def longline_trend_bootstrap(
    spark: SparkSession, source: str, replicates: int = 100, seed: int = 42
) -> DataFrame:
    """Estimate the uncertainty of each species' longline trend by resampling catch rates within years."""
    return bootstrap_trend(
        compute_set_catch_rates(load(spark, source, "survey_sets"), zeros=False),
        replicates,
        seed,
    )


def _with_log_rate(rates: DataFrame) -> DataFrame:
    return rates.filter("n_fish > 0").withColumn(
        "log_rate", log2(positive_or_null("rate"))
    )
