"""Merge historical catch, early landings and modern records into one time series, and add discards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from shoalmark.functions.fleet import ALL_FISHERIES, SABLEFISH, TRAWL
from shoalmark.functions.numbers import fill_null, positive_or_null
from shoalmark.functions.rules import first_match, map_lookup
from shoalmark.operators.reshape import union_all_columns, sum_by
from shoalmark.plans.reconstruction.modern import CELL_KEY
from shoalmark.plans.reconstruction.ratios import (
    AREA_FISHERY_KEY,
    HOOK_FISHERIES,
    discard_base,
)
from shoalmark.plans.reconstruction.scenario import (
    DOMESTIC_NATION,
    LAST_YEAR_WITHOUT_GEAR,
    Scenario,
    within,
    year_limits,
)
from shoalmark.plans.reconstruction.supplements import build_series_cells

# Maps each gear type in the historical records to the fisheries that use it.
GEAR_FISHERIES = {"trawl": (TRAWL,), "trap": (SABLEFISH,), "h&l": HOOK_FISHERIES}

# In these years, database rockfish totals take precedence over historical records, even when they are smaller.
DATABASE_ONLY_YEARS = (1985, 1995)

# Reported landings are treated as reliable once they exceed this quantile of an area's positive annual landings,
# and always from 1996 onward.
CREDIBLE_QUANTILE = 0.1
FULL_REPORTING_YEAR = 1996


def splice(
    modern: DataFrame,
    history: DataFrame,
    early_landings: DataFrame,
    rates: DataFrame,
    scenario: Scenario = Scenario(),
) -> DataFrame:
    """Return landed, discarded and total tonnes by year, major area and fishery, with an all-fishery rollup as fid 10.

    ``rates`` must contain beta, gamma and delta for all 40 combinations of area and fishery.
    """
    inputs = [
        build_series_cells(modern).withColumn("in_series", lit(1)),
        modern.select(
            *CELL_KEY,
            col("landed").alias("reported"),
            "discard",
            "target",
            scenario.rockfish_total,
        ),
        _get_historical_rockfish(history, scenario),
        early_landings.select(*CELL_KEY, col("tonnes").alias("early")),
    ]
    cells = (
        sum_by(union_all_columns(inputs), CELL_KEY)
        .filter("in_series > 0")
        .join(broadcast(rates), AREA_FISHERY_KEY)
    )

    year = col("year")
    beta = col("beta")
    gamma = col("gamma")
    database_total = col(scenario.rockfish_total)
    rockfish_total = when(within(DATABASE_ONLY_YEARS), database_total).otherwise(
        greatest(database_total, beta * col("domestic"))
    )
    domestic_landings = when(year >= col("reported_from"), col("reported")).otherwise(
        gamma * rockfish_total
    )
    discard_start, discard_end = year_limits(scenario.discard_years)
    discard_rules = [
        (year < discard_start, 0.0),
        (year <= discard_end, col("delta") * discard_base()),
    ]
    return (
        _with_reporting_start_year(cells, scenario)
        .withColumn(
            "landed", domestic_landings + gamma * beta * col("foreign") + col("early")
        )
        .withColumn("discard", first_match(discard_rules, col("discard")))
        .groupingSets([CELL_KEY, ["year", "major"]], *CELL_KEY)
        .agg(F.sum("landed").alias("landed"), F.sum("discard").alias("discard"))
        .withColumns(
            {
                "fid": fill_null("fid", ALL_FISHERIES),
                "total": col("landed") + col("discard"),
            }
        )
    )


def _get_historical_rockfish(history: DataFrame, scenario: Scenario) -> DataFrame:
    nation = col("nation")
    is_included_foreign = nation != DOMESTIC_NATION
    if scenario.foreign_nations is not None:
        is_included_foreign &= nation.isin(list(scenario.foreign_nations))
    fishery_ids = first_match(
        (col("fishery") == gear, lit(list(fids)))
        for gear, fids in GEAR_FISHERIES.items()
    )
    return history.select(
        "year",
        "major",
        explode(fishery_ids).alias("fid"),
        when(nation == DOMESTIC_NATION, col(scenario.rockfish_total)).alias("domestic"),
        when(is_included_foreign, col(scenario.rockfish_total)).alias("foreign"),
    )


def _with_reporting_start_year(cells: DataFrame, scenario: Scenario) -> DataFrame:
    if scenario.reported_from is not None:
        return cells.withColumn(
            "reported_from", map_lookup("fid", scenario.reported_from)
        )
    window = Window.partitionBy(*AREA_FISHERY_KEY)
    threshold = percentile(positive_or_null("reported"), CREDIBLE_QUANTILE).over(window)
    first_reliable_year = F.min(
        when(col("reported") > col("threshold"), col("year"))
    ).over(window)
    start_year = greatest(
        least(first_reliable_year, lit(FULL_REPORTING_YEAR)),
        lit(LAST_YEAR_WITHOUT_GEAR + 1),
    )
    return cells.withColumn("threshold", threshold).withColumn(
        "reported_from", start_year
    )
