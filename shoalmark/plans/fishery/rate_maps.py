"""Gridded CPUE maps, standardised to reflect fish abundance rather than vessel fishing power."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    log2,
    month,
    year,
)

from shoalmark.functions.fleet import BOTTOM_TRAWL, DEFAULT_SPECIES
from shoalmark.operators.sparse_effects import fit_sparse_effects
from shoalmark.plans.catch.events import build_event_records, has_usable_effort
from shoalmark.plans.fishery.catch_rates import kg_per_hour
from shoalmark.plans.spatial.communities import MapGrid
from shoalmark.registry import job
from shoalmark.sources import Workspace, load

MAP_FACTORS = ("cell", "vessel", "year", "month")


def mapped_tows(
    events: DataFrame, grid: MapGrid = MapGrid(), gear: int = BOTTOM_TRAWL
) -> DataFrame:
    """Assign the given gear's events to grid cells and return their factor levels and base-2 ``log_cpue``.

    Only events with a date, a known vessel, usable effort and a positive catch are included.
    """
    eligible_events = events.dropna(subset=["event_date", "vessel_id"]).filter(
        (col("gear_no") == gear) & has_usable_effort() & (col("catch_kg") > 0)
    )
    return grid.place(
        eligible_events.withColumnsRenamed({"x": "longitude", "y": "latitude"})
    ).select(
        "cell_x",
        "cell_y",
        concat_ws(",", "cell_x", "cell_y").alias("cell"),
        col("vessel_id").alias("vessel"),
        year("event_date").alias("year"),
        month("event_date").alias("month"),
        log2(kg_per_hour(col("catch_kg"), col("effort_min"))).alias("log_cpue"),
    )


def compute_cell_rates(tows: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute each cell's nominal (geometric mean) CPUE and its CPUE standardised to an average vessel, year and month.

    The standardised CPUE is null where the cell effect is confounded with the vessel, year or month effects.
    """
    nominal_rates = tows.groupBy("cell", "cell_x", "cell_y").agg(
        count("*").alias("n_events"),
        count_distinct("vessel").alias("n_vessels"),
        F.pow(2.0, avg("log_cpue")).alias("nominal_cpue"),
    )
    standardised_rates = effects.filter(col("factor") == "cell").select(
        col("level").alias("cell"),
        F.pow(2.0, col("intercept") + col("effect")).alias("standardised_cpue"),
    )
    return nominal_rates.join(standardised_rates, "cell").drop("cell")


@job
def standardised_rate_map(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    gear: int = BOTTOM_TRAWL,
    **grid: float,
) -> DataFrame:
    """Compute fleet-wide CPUE per grid cell, controlling for vessel, year and month.

    All factor effects are saved as ``map_effects``. Accepts any ``MapGrid`` field as a keyword argument.
    """
    workspace = Workspace(spark, out)
    grid = MapGrid(**grid)
    settings = {"source": source, "species": species, "gear": gear, **asdict(grid)}
    events = build_event_records(load(spark, source, "merged_catch"), species)
    tows = workspace.save("mapped_tows", mapped_tows(events, grid, gear), settings)
    return compute_cell_rates(
        tows,
        workspace.save(
            "map_effects", fit_sparse_effects(tows, "log_cpue", MAP_FACTORS), settings
        ),
    )
