"""Allocate the earliest landings, which have no recorded gear, to fisheries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import MAJOR_AREAS
from shoalmark.functions.fleet import DEFAULT_SPECIES, SABLEFISH, TRAWL
from shoalmark.functions.numbers import zero_if_null, ratio
from shoalmark.operators.reshape import build_level_grid, union_all_columns
from shoalmark.plans.reconstruction.history import merge_history
from shoalmark.plans.reconstruction.modern import CELL_KEY, load_coastal_logs
from shoalmark.plans.reconstruction.ratios import catch_ratios, filter_reference_logs
from shoalmark.plans.reconstruction.scenario import (
    DOMESTIC_NATION,
    FIRST_YEAR,
    LAST_YEAR_WITHOUT_GEAR,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, materialize

# Maps each gear's column name to its fishery label in the historical records.
HISTORICAL_GEARS = {"trawl": "trawl", "trap": "trap", "line": "h&l"}

# Prewar gear shares are fixed assumptions. Later shares are estimated from the first years with gear data.
LAST_PREWAR_YEAR = 1938
PREWAR_SHARES = {"trawl": 0.1, "trap": 0.0, "line": 0.9}
FIRST_GEAR_YEARS = (1951, 1952)


def compute_gear_shares(history: DataFrame) -> DataFrame:
    """Compute the trawl, trap and line shares (lambda) per major area and era (before 1939, and 1939 onward).

    Areas with no trawl landings in the first years with gear data fall back to the prewar trawl share.
    """
    gear_records = history.filter(
        (col("nation") == DOMESTIC_NATION) & col("year").isin(*FIRST_GEAR_YEARS)
    )
    landings = (
        union_all_columns(
            [gear_records, build_level_grid(history.sparkSession, major=MAJOR_AREAS)]
        )
        .groupBy("major")
        .agg(
            *(
                total("orf", col("fishery") == label).alias(gear)
                for gear, label in HISTORICAL_GEARS.items()
            )
        )
    )
    observed_shares = {
        gear: ratio(gear, sum(map(col, HISTORICAL_GEARS)), 0.0)
        for gear in HISTORICAL_GEARS
    }
    prewar_trawl_share = PREWAR_SHARES["trawl"]
    fallback_shares = {
        **{
            gear: share * (1 - prewar_trawl_share)
            for gear, share in observed_shares.items()
        },
        "trawl": prewar_trawl_share,
    }
    later_shares = {
        gear: when(observed_shares["trawl"] != 0, share).otherwise(
            fallback_shares[gear]
        )
        for gear, share in observed_shares.items()
    }
    eras = _era_struct(FIRST_YEAR, LAST_PREWAR_YEAR, PREWAR_SHARES), _era_struct(
        LAST_PREWAR_YEAR + 1, LAST_YEAR_WITHOUT_GEAR, later_shares
    )
    return landings.select("major", inline(array(*eras)))


def find_unbalanced_shares(shares: DataFrame) -> DataFrame:
    """Return the ``compute_gear_shares`` rows that do not sum to 1 and so leave early landings unallocated."""
    return shares.withColumn("total", sum(map(col, HISTORICAL_GEARS))).filter(
        F.abs(col("total") - 1) > 1e-9
    )


def split_early_landings(
    history: DataFrame,
    shares: DataFrame,
    ratios: DataFrame,
    rockfish_total_col: str = "trf",
) -> DataFrame:
    """Allocate early annual rockfish landings to fisheries by lambda and beta, then scale to the species by gamma."""
    combined_landings = history.filter(
        (col("nation") == DOMESTIC_NATION) & (col("fishery") == "combined")
    )
    fid = col("fid")
    hook_share = col("line") * col("beta")
    fishery_share = (
        when(fid == TRAWL, col("trawl"))
        .when(fid == SABLEFISH, col("trap"))
        .otherwise(hook_share)
    )
    # Broadcast the ratios, which have only 40 rows (8 areas x 5 fisheries).
    return (
        shares.join(broadcast(ratios), "major")
        .withColumn("year", explode(sequence("first_year", "last_year")))
        .join(
            combined_landings.select("year", "major", rockfish_total_col),
            ["year", "major"],
            "left",
        )
        .select(
            *CELL_KEY,
            fishery_share.alias("share"),
            (fishery_share * zero_if_null(rockfish_total_col)).alias("rockfish_tonnes"),
            "gamma",
        )
        .withColumn("tonnes", col("rockfish_tonnes") * col("gamma"))
        .drop("gamma")
    )


def build_gear_share_reports(shares: DataFrame) -> list[Report]:
    """Build reports of the gear shares (lambda) and of the rows that do not sum to 1."""
    sort_cols = ["first_year", "major"]
    return [
        Report("lambda", shares, sort_cols),
        Report("unbalanced_gear_shares", find_unbalanced_shares(shares), sort_cols),
    ]


@job
def early_gear_split(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
) -> DataFrame:
    """Allocate the 1918-1950 landings, which have no gear data, to fisheries and estimate the species' catch."""
    history = materialize(merge_history(load(spark, source, "catch_history"), species))
    shares = compute_gear_shares(history)
    Workspace(spark, out).report(*build_gear_share_reports(shares))
    return split_early_landings(
        history,
        shares,
        catch_ratios(filter_reference_logs(load_coastal_logs(spark, source, species))),
    )


def _era_struct(
    first_year: int, last_year: int, shares: dict[str, Column | float]
) -> Column:
    fields = {"first_year": first_year, "last_year": last_year, **shares}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
