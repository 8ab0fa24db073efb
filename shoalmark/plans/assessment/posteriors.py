"""Pool posterior draws across model runs and compute exact quantiles for any number of draws per stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, row_number, when

from shoalmark.functions.numbers import finite_or_null, null_if_zero, zero_if_null
from shoalmark.functions.rules import first_match
from shoalmark.operators.quantiles import BOX, INTERVAL, compute_exact_quantiles
from shoalmark.operators.reshape import unpivot_columns, pivot_wide
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, materialize

BURN_IN = 200
LAST_DRAW = 1200

DRAW_KEY = ["stock", "run_id", "draw_no"]
GROWTH_PARAMETERS = ("linf", "k", "t0")

# Maps each status ratio to its yearly quantity and its maximum sustainable yield (MSY) reference point.
STATUS_RATIOS = {"b": ("B", "Bmsy"), "u": ("U", "Umsy")}

# Exclusive upper bound on relative biomass (B/Bmsy) for each status zone.
STATUS_ZONES = {"critical": 0.4, "cautious": 0.8}


def discard_burn_in(
    draws: DataFrame, burn_in: int = BURN_IN, last_draw: int = LAST_DRAW
) -> DataFrame:
    """Keep the draws after ``burn_in`` through ``last_draw``, and fill null model years with 0."""
    return draws.filter(col("draw_no").between(burn_in + 1, last_draw)).withColumn(
        "model_year", zero_if_null("model_year")
    )


def summarise_draws(draws: DataFrame) -> DataFrame:
    """Compute run counts, valid and invalid draw counts, the median and the 90% interval per stock, quantity and year."""
    keys = ["stock", "quantity", "model_year"]
    cleaned_draws = draws.withColumn("estimate", finite_or_null("estimate"))
    counts = cleaned_draws.groupBy(*keys).agg(
        count_distinct("run_id").alias("n_runs"),
        count("estimate").alias("n"),
        count_if(col("estimate").isNull()).alias("n_bad"),
    )
    return counts.join(
        compute_exact_quantiles(cleaned_draws, keys, "estimate", INTERVAL).select(
            *keys, *INTERVAL
        ),
        keys,
        "left",
    )


def compute_status_ratios(draws: DataFrame, burn_in: int = BURN_IN) -> DataFrame:
    """Compute each draw's yearly biomass ``b`` and harvest rate ``u`` relative to their MSY reference points.

    A draw with any invalid value is dropped entirely, so that every year uses the same set of draws.
    """
    yearly_quantities, reference_points = zip(*STATUS_RATIOS.values())
    draw_window = Window.partitionBy(*DRAW_KEY)
    year_is_null = col("model_year").isNull()
    quantity = col("quantity")
    is_ratio_input = (quantity.isin(*yearly_quantities) & ~year_is_null) | (
        quantity.isin(*reference_points) & year_is_null
    )
    has_null_ratio = col("b").isNull() | col("u").isNull()
    estimate = finite_or_null("estimate")
    pivot_exprs = (
        F.max(when(quantity.isin(*pair), estimate)).alias(name)
        for name, pair in STATUS_RATIOS.items()
    )
    return (
        draws.filter((col("draw_no") > burn_in) & is_ratio_input)
        # Each draw has only two rows per model year, and the pivot and both windows reuse this single shuffle.
        .repartition(*DRAW_KEY)
        .groupBy(*DRAW_KEY, "model_year")
        .agg(*pivot_exprs)
        .withColumns(
            {
                name: col(name)
                / F.max(when(year_is_null, null_if_zero(name))).over(draw_window)
                for name in STATUS_RATIOS
            }
        )
        .filter(~year_is_null)
        .withColumn("n_unusable", count_if(has_null_ratio).over(draw_window))
        .filter("n_unusable = 0")
        .select("stock", "model_year", *STATUS_RATIOS)
    )


def compute_status_quantiles(ratios: DataFrame) -> DataFrame:
    """Compute the median and 90% interval of both status ratios per stock and year, and assign a zone by median biomass."""
    keys = ["stock", "model_year"]
    quantiles = compute_exact_quantiles(
        unpivot_columns(ratios, list(STATUS_RATIOS), "ratio"),
        [*keys, "ratio"],
        "value",
        INTERVAL,
    )
    pivot_exprs = (
        F.max(when(col("ratio") == ratio, col(quantile))).alias(f"{ratio}_{quantile}")
        for ratio in STATUS_RATIOS
        for quantile in INTERVAL
    )
    zone = first_match(
        ((col("b_q50") < threshold, name) for name, threshold in STATUS_ZONES.items()),
        "healthy",
    )
    return quantiles.groupBy(*keys, "n").agg(*pivot_exprs).withColumn("zone", zone)


def compare_growth(draws: DataFrame) -> DataFrame:
    """Compute box plot quantiles of each growth parameter per stock, and rank the stocks by ascending median."""
    keys = ["quantity", "stock"]
    estimates = draws.filter(col("quantity").isin(*GROWTH_PARAMETERS)).withColumn(
        "estimate", finite_or_null("estimate")
    )
    rank = row_number().over(
        Window.partitionBy("quantity").orderBy(F.round("q50", 6), "stock")
    )
    return compute_exact_quantiles(estimates, keys, "estimate", BOX).select(
        *keys, "n", *BOX, rank.alias("rank")
    )


@job
def posterior_extract(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    burn_in: int = BURN_IN,
    last_draw: int = LAST_DRAW,
) -> DataFrame:
    """Pool the draws of all runs after burn-in, export them with years as columns, and summarise every quantity."""
    workspace = Workspace(spark, out)
    retained_draws = discard_burn_in(
        load(spark, source, "posterior_draws"), burn_in, last_draw
    )

    def export_draws() -> None:
        row_keys = ["stock", "quantity", "run_id", "draw_no"]
        wide_draws = pivot_wide(
            retained_draws, row_keys, "model_year", "estimate", fill=None
        )
        workspace.export(
            "posterior_draws",
            wide_draws.orderBy(*row_keys),
            sections=["stock", "quantity"],
        )

    summary, _ = workspace.concurrently(
        [lambda: summarise_draws(retained_draws), export_draws]
    )
    return summary


@job
def stock_status_quantiles(
    spark: SparkSession, source: str, burn_in: int = BURN_IN
) -> DataFrame:
    """Compute yearly quantiles of each stock's biomass and harvest rate relative to their MSY reference points."""
    return compute_status_quantiles(
        materialize(
            compute_status_ratios(load(spark, source, "posterior_draws"), burn_in)
        )
    )


@job
def growth_parameter_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare and rank stocks by the posterior distributions of their growth parameters."""
    return compare_growth(load(spark, source, "posterior_draws"))
