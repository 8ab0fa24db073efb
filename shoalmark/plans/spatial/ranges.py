"""Compute each species' extent of occurrence: the area of the convex hull of its catch positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    greatest,
    least,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    try_divide,
    when,
)

from shoalmark.functions.geometry import easting_km, northing_km
from shoalmark.functions.numbers import zero_if_null
from shoalmark.functions.rules import first_match
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.hulls import compute_convex_hulls
from shoalmark.operators.polygons import (
    RING_KEY,
    layer,
    find_containing_polygons,
    build_ring_edges,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all, materialize

Range = tuple[float, float]

# Bounding box of the coastal waters. Positions outside it are data entry errors.
LONGITUDE_RANGE = (-136.0, -122.5)
LATITUDE_RANGE = (48.0, 54.8)

# Hull and shoreline edges are bucketed into grid rows of this height and joined only within a row.
ROW_HEIGHT_KM = 2.0


def species_hulls(
    catch: DataFrame,
    land: DataFrame,
    longitudes: Range = LONGITUDE_RANGE,
    latitudes: Range = LATITUDE_RANGE,
) -> DataFrame:
    """Compute the convex hull of each species' distinct catch positions, excluding those on land."""
    in_bounds = col("longitude").between(*longitudes) & col("latitude").between(
        *latitudes
    )
    positions = (
        catch.filter(
            col("species_code").isNotNull() & in_bounds & (total_catch_kg() > 0)
        )
        .select("species_code", col("longitude").alias("x"), col("latitude").alias("y"))
        .distinct()
    )
    return compute_convex_hulls(
        find_containing_polygons(positions, land).filter(size("polygon_ids") == 0),
        ["species_code"],
    )


def hull_vertices(hulls: DataFrame) -> DataFrame:
    """Return the vertices of each species' hull in degrees, numbered anticlockwise by ``pos``."""
    vertices = hulls.select(
        "species_code", posexplode(arrays_zip("x", "y")).alias("place", "corner")
    )
    return vertices.select(
        "species_code", (col("place") + 1).alias("pos"), "corner.x", "corner.y"
    )


def subtract_land(hulls: DataFrame, land: DataFrame) -> DataFrame:
    """Split each hull's area into ``land_km2`` and ``sea_km2``. ``hulls`` is read twice.

    A ring's area inside a hull is its area east of the hull's western boundary minus its area east of the
    eastern boundary. Each term is a signed sum of trapezoids, one per pair of shoreline and hull edges that
    overlap in latitude, so within a narrow grid row a shoreline edge joins to only two edges of each hull.
    """
    endpoints = (
        easting_km("x"),
        northing_km("y"),
        easting_km("next_x"),
        northing_km("next_y"),
    )
    shore_edges = _explode_edges_by_row(
        build_ring_edges(land), "shore", *endpoints
    ).select(*RING_KEY, "is_hole", "shore", "row")
    vertices = hulls.select("*", posexplode("east_km").alias("place", "east"))
    index = col("place")
    next_index = (col("place") + 1) % size("east_km")
    endpoints = (
        col(axis)[i] for i in (index, next_index) for axis in ("east_km", "north_km")
    )
    hull_edges = _explode_edges_by_row(vertices, "side", *endpoints).select(
        "species_code", "side", "row"
    )

    south = greatest("shore.south", "side.south", col("row") * ROW_HEIGHT_KM)
    north = least("shore.north", "side.north", (col("row") + 1) * ROW_HEIGHT_KM)
    gaps = [
        _interpolate_edge_x(col("shore"), y) - _interpolate_edge_x(col("side"), y)
        for y in (south, north)
    ]
    min_gap = least(*gaps)
    max_gap = greatest(*gaps)
    mean_gap = first_match(
        [
            (min_gap >= 0, (min_gap + max_gap) / 2),
            (max_gap > 0, max_gap * max_gap / (2 * (max_gap - min_gap))),
        ],
        0.0,
    )
    signed_area = (
        mean_gap * (north - south) * col("shore.direction") * col("side.direction")
    )
    land_areas = (
        shore_edges.join(hull_edges, "row")
        .filter(south < north)
        .groupBy("species_code", *RING_KEY, "is_hole")
        .agg(
            (when(col("is_hole"), -1).otherwise(1) * F.abs(F.sum(signed_area))).alias(
                "land_km2"
            )
        )
        .groupBy("species_code")
        .agg(F.sum("land_km2").alias("land_km2"))
    )
    return (
        hulls.join(land_areas, "species_code", "left")
        .select(
            "species_code",
            col("area_km2").alias("hull_km2"),
            zero_if_null("land_km2").alias("land_km2"),
        )
        .withColumn("sea_km2", col("hull_km2") - col("land_km2"))
    )


@job
def extent_of_occurrence(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    longitudes: Range = LONGITUDE_RANGE,
    latitudes: Range = LATITUDE_RANGE,
) -> DataFrame:
    """Measure each species' geographic range as the area of the convex hull around its catch positions at sea."""
    workspace = Workspace(spark, out)
    catch, polygons = load_all(spark, source, "merged_catch", "area_polygons")
    hulls = species_hulls(catch, layer(polygons, "land"), longitudes, latitudes)
    hulls = workspace.save(
        "species_hulls",
        hulls,
        {"source": source, "longitudes": longitudes, "latitudes": latitudes},
    )
    workspace.report(
        Report("hull_vertices", hull_vertices(hulls), ["species_code", "pos"])
    )
    return hulls.select(
        "species_code",
        col("n_points").alias("n_positions"),
        col("area_km2").alias("hull_km2"),
    )


@job
def marine_extent_of_occurrence(
    spark: SparkSession,
    source: str,
    longitudes: Range = LONGITUDE_RANGE,
    latitudes: Range = LATITUDE_RANGE,
) -> DataFrame:
    """Measure each species' geographic range, excluding the land within its convex hull."""
    catch, polygons = load_all(spark, source, "merged_catch", "area_polygons")
    land = layer(polygons, "land")
    return subtract_land(
        materialize(species_hulls(catch, land, longitudes, latitudes)), land
    )


def _explode_edges_by_row(
    df: DataFrame, edge_col: str, x1: Column, y1: Column, x2: Column, y2: Column
) -> DataFrame:
    """Add an edge struct and emit one record per grid ``row`` that it spans. Horizontal edges are dropped."""
    edge = struct(
        x1.alias("x"),
        y1.alias("y"),
        try_divide(x2 - x1, y2 - y1).alias("slope"),
        signum(y2 - y1).alias("direction"),
        least(y1, y2).alias("south"),
        greatest(y1, y2).alias("north"),
    )
    grid_rows = sequence(
        *(floor(col(edge_col)[bound] / ROW_HEIGHT_KM) for bound in ("south", "north"))
    )
    return (
        df.filter(y1 != y2)
        .withColumn(edge_col, edge)
        .withColumn("row", explode(grid_rows))
    )


def _interpolate_edge_x(edge: Column, y: Column) -> Column:
    return edge["x"] + (y - edge["y"]) * edge["slope"]
