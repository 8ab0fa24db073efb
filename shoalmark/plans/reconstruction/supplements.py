"""Supplement the modern catch series with historical species landings and coastwide landings of target species."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    sequence,
    when,
)

from shoalmark.functions.aggregates import count_positive, total
from shoalmark.functions.areas import MAJOR_AREAS
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    DOGFISH_LINGCOD,
    FISHERIES,
    HALIBUT,
    LINE_ROCKFISH,
    SABLEFISH,
    TRAWL,
)
from shoalmark.functions.numbers import zero_if_null, share
from shoalmark.functions.rules import map_lookup
from shoalmark.operators.reshape import expand_by_levels, pivot_wide
from shoalmark.plans.reconstruction.modern import (
    CELL_KEY,
    modern_source_merge,
    reconcile_rockfish_totals,
)
from shoalmark.plans.reconstruction.scenario import DOMESTIC_NATION, FIRST_YEAR
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all

# Maps gear type to fishery for historical sources that record only the gear.
HISTORICAL_FISHERIES = {"trawl": TRAWL, "trap": SABLEFISH, "h&l": LINE_ROCKFISH}

# Fisheries whose discard rate is relative to their target catch.
TARGET_FISHERIES = (HALIBUT, SABLEFISH, DOGFISH_LINGCOD)


def build_series_cells(modern: DataFrame) -> DataFrame:
    """Build every combination of year, area and fishery from ``FIRST_YEAR`` to the last year of the modern series."""
    max_year = modern.agg(F.max("year").alias("last")).filter(col("last") >= FIRST_YEAR)
    years = max_year.select(explode(sequence(lit(FIRST_YEAR), "last")).alias("year"))
    return expand_by_levels(years, major=MAJOR_AREAS, fid=FISHERIES)


def densify_series(modern: DataFrame) -> DataFrame:
    """Expand the modern series to every key from ``build_series_cells``, filling missing catch with zero."""
    return build_series_cells(modern).join(modern, list(CELL_KEY), "left").fillna(0.0)


def supplement_landings(
    series: DataFrame, history: DataFrame, species: str
) -> DataFrame:
    """Merge the species' historical landings into the output of ``densify_series``.

    The largest ``competing`` source per nation is summed across nations, and replaces the landings if the sum is larger.
    ``extra`` sources are then added. If ``history`` has no ``fid`` column, only its domestic records are used,
    and the fishery is derived from the gear.
    """
    if "fid" not in history.columns:
        history = history.filter(col("nation") == DOMESTIC_NATION).withColumn(
            "fid", map_lookup("fishery", HISTORICAL_FISHERIES)
        )
    merge_rule = col("merge_rule")
    tonnes = col("booked")
    historical_totals = (
        history.filter(col("species_code") == species)
        .withColumnRenamed("catch_year", "year")
        .groupBy(*CELL_KEY, "nation", "source_name", merge_rule)
        .agg((total("catch_kg") / 1000).alias("booked"))
        .groupBy(*CELL_KEY, "nation")
        .agg(
            F.max(when(merge_rule == "max", tonnes)).alias("competing"),
            total(tonnes, merge_rule == "add").alias("extra"),
        )
        .groupBy(*CELL_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("competing", "extra")))
    )
    joined = series.join(historical_totals, list(CELL_KEY), "left").fillna(
        0.0, ["competing", "extra"]
    )
    return reconcile_rockfish_totals(
        joined.withColumn("landed", col("extra") + greatest("landed", "competing"))
    )


def supplement_targets(
    series: DataFrame,
    target_history: DataFrame,
    fisheries: Sequence[int] = TARGET_FISHERIES,
) -> DataFrame:
    """Impute target catch in the output of ``densify_series`` for years in which a fishery has none.

    Coastwide ``tonnes`` from ``target_history`` are allocated using the geometric mean of each area's share over the
    years in which the fishery has target catch in every area. Imputed rows are flagged with ``target_filled``.
    """
    fishery_year_key = ["fid", "year"]
    reported_targets = target_history.withColumnRenamed("catch_year", "year").filter(
        col("fid").isin(*fisheries)
    )
    coastwide_totals = reported_targets.groupBy(*fishery_year_key).agg(
        total("tonnes").alias("coastwide")
    )
    n_areas = count_positive("target").over(Window.partitionBy(*fishery_year_key))
    log_share = when(col("n_areas") == len(MAJOR_AREAS), log("part"))
    geomean_share = zero_if_null(
        exp(avg(log_share).over(Window.partitionBy("fid", "major")))
    )
    imputed_target = when(
        col("target_filled"), col("coastwide") * geomean_share
    ).otherwise(col("target"))
    return (
        series.join(coastwide_totals, fishery_year_key, "left")
        .withColumns({"n_areas": n_areas, "part": share("target", fishery_year_key)})
        .withColumn(
            "target_filled", col("coastwide").isNotNull() & (col("n_areas") == 0)
        )
        .withColumn("target", imputed_target)
        .select(*series.columns, "target_filled")
    )


@job
def supplemented_catch_series(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    refresh: bool = False,
) -> DataFrame:
    """Supplement the modern series with the species' historical landings and coastwide target catch allocated to areas."""
    workspace = Workspace(spark, out)
    species_history, target_history = load_all(
        spark, source, "species_history", "target_history"
    )
    modern = modern_source_merge(spark, source, workspace.root.path, species, refresh)
    series = supplement_targets(
        supplement_landings(densify_series(modern), species_history, species),
        target_history,
    )
    series = series.select(
        *CELL_KEY, "competing", "extra", "landed", "target", "target_filled"
    )
    series = workspace.save(
        "supplemented_catch", series, {"source": source, "species": species}
    )
    by_area = pivot_wide(series, ["fid", "year"], "major", "target", MAJOR_AREAS)
    workspace.report(Report("target_by_area", by_area, ["year"], sections=["fid"]))
    return series
