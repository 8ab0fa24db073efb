"""Estimate a species' potential habitat: the seabed within its depth band, by seabed type.

Depths are read from a soundings table with ``longitude``, ``latitude`` and ``depth_m`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    get,
    lit,
    sort_array,
    struct,
)

from shoalmark.functions.geometry import (
    easting_km,
    grid_cell,
    northing_km,
    make_point,
    signed_edge_area_km2,
)
from shoalmark.functions.numbers import fill_null, share
from shoalmark.operators.contours import (
    build_isoband_polygons,
    extract_boundary_edges,
    flag_points_in_band,
)
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.overlay import (
    split_edges_at_intersections,
    assemble_rings,
    find_region_borders,
)
from shoalmark.operators.polygons import (
    layer,
    find_containing_polygons,
    aggregate_polygon_attributes,
    build_ring_edges,
)
from shoalmark.plans.spatial.ranges import LATITUDE_RANGE, LONGITUDE_RANGE, Range
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all, materialize

DEPTH_BAND_M = (150.0, 435.0)
UNMAPPED_LABEL = "Unmapped"


def clean_soundings(
    soundings: DataFrame,
    lon_range: Range = LONGITUDE_RANGE,
    lat_range: Range = LATITUDE_RANGE,
) -> DataFrame:
    """Deduplicate soundings and drop those whose coordinates are null or outside the bounding box."""
    in_bounds = col("longitude").between(*lon_range) & col("latitude").between(
        *lat_range
    )
    return (
        soundings.filter(in_bounds)
        .select("longitude", "latitude", "depth_m")
        .distinct()
    )


def build_depth_grid(
    soundings: DataFrame, cells_per_degree: float, shift: float = 0.0
) -> DataFrame:
    """Compute the mean depth per grid cell. A ``shift`` of half a cell groups soundings by their nearest grid node."""
    cell_indices = (
        grid_cell(col(coordinate) + shift / cells_per_degree, cells_per_degree).alias(
            name
        )
        for name, coordinate in {"cell_x": "longitude", "cell_y": "latitude"}.items()
    )
    valid_soundings = soundings.dropna(subset=["longitude", "latitude", "depth_m"])
    return valid_soundings.groupBy(*cell_indices).agg(avg("depth_m").alias("depth_m"))


def compute_gridded_habitat(
    soundings: DataFrame,
    polygons: DataFrame,
    depths_m: Range = DEPTH_BAND_M,
    cells_per_degree: float = 32,
) -> DataFrame:
    """Sum the area of grid cells within the depth band, grouped by the seabed type at each cell's centre."""
    x, y = col("cell_x"), col("cell_y")
    height_km = northing_km((y + 1) / cells_per_degree) - northing_km(
        y / cells_per_degree
    )
    cells = (
        build_depth_grid(soundings, cells_per_degree)
        .filter(col("depth_m").between(*depths_m))
        .select(
            ((x + 0.5) / cells_per_degree).alias("x"),
            ((y + 0.5) / cells_per_degree).alias("y"),
            (easting_km(lit(1 / cells_per_degree)) * height_km).alias("area_km2"),
        )
    )
    return summarise_area_by_label(_with_seabed_label(cells, polygons), "n_cells")


def summarise_area_by_label(geometries: DataFrame, count_col: str) -> DataFrame:
    """Return the count, total area and percentage of area of the cells or rings for each seabed type."""
    label_totals = geometries.groupBy("label").agg(
        count("*").alias(count_col), F.sum("area_km2").alias("area_km2")
    )
    return label_totals.withColumn("percent", 100 * share("area_km2", []))


def clip_band(
    band: DataFrame,
    polygons: DataFrame,
    cells_per_degree: float,
    within: str | None = "zone",
) -> DataFrame:
    """Clip a depth band to a boundary layer, exclude land, and split it by seabed polygon.

    Returns the edges from ``find_region_borders``, where ``region`` is a struct of the seabed polygon's
    ``polygon_id`` and ``label``.
    """
    layer_edges = build_ring_edges(
        polygons.filter(col("layer").isin("substrate", "land", within))
    )
    endpoints = make_point(col("x"), col("y")).alias("start"), make_point(
        col("next_x"), col("next_y")
    ).alias("end")

    def assign_seabed_region(points: DataFrame) -> DataFrame:
        band_points = flag_points_in_band(points, band, cells_per_degree).filter(
            "in_band"
        )
        sea_points = _with_polygon_id(band_points, polygons, "land").filter(
            col("polygon_id").isNull()
        )
        if within is not None:
            sea_points = _with_polygon_id(sea_points, polygons, within).filter(
                col("polygon_id").isNotNull()
            )
        return _with_seabed_label(sea_points, polygons).withColumn(
            "region", struct("polygon_id", "label")
        )

    return find_region_borders(
        materialize(
            split_edges_at_intersections(
                extract_boundary_edges(band).union(layer_edges.select(*endpoints))
            )
        ),
        assign_seabed_region,
    )


def describe_rings(ring_edges: DataFrame) -> DataFrame:
    """Return one row per ring with its signed ``area_km2`` (negative for holes) and its ``outline`` as WKT."""
    vertex = struct("pos", concat_ws(" ", "start.x", "start.y").alias("text"))
    vertices = sort_array(collect_list(vertex))["text"]
    rings = ring_edges.groupBy("region.polygon_id", "region.label", "ring_id").agg(
        F.sum(
            signed_edge_area_km2(col("start"), col("end"), lit(LATITUDE_RANGE[0]))
        ).alias("area_km2"),
        vertices.alias("corners"),
    )
    outline_wkt = format_string(
        "POLYGON ((%s, %s))", array_join("corners", ", "), col("corners")[0]
    )
    return rings.withColumns(
        {"is_hole": col("area_km2") < 0, "outline": outline_wkt}
    ).drop("corners")


def trace_habitat(
    workspace: Workspace,
    soundings: DataFrame,
    polygons: DataFrame,
    depths_m: Range = DEPTH_BAND_M,
    cells_per_degree: float = 8,
    within: str | None = "zone",
) -> DataFrame:
    """Contour and clip the depth band. Save its unclipped outline, its clipped rings, and their area by seabed type."""
    settings = {
        "depths_m": depths_m,
        "cells_per_degree": cells_per_degree,
        "within": within,
    }
    grid_nodes = build_depth_grid(soundings, cells_per_degree, shift=0.5)
    band = materialize(
        build_isoband_polygons(grid_nodes, "depth_m", *depths_m, cells_per_degree)
    )

    def save_clipped_rings() -> DataFrame:
        ring_edges = assemble_rings(clip_band(band, polygons, cells_per_degree, within))
        return workspace.save("habitat_polygons", describe_rings(ring_edges), settings)

    def save_band_outline() -> DataFrame:
        ring_edges = assemble_rings(
            extract_boundary_edges(band).withColumn("region", lit("band"))
        )
        return workspace.save(
            "depth_band_outline",
            ring_edges.select("ring_id", "pos", "start.*"),
            settings,
        )

    rings, _ = workspace.concurrently([save_clipped_rings, save_band_outline])
    workspace.report(
        Report("habitat_area", summarise_area_by_label(rings, "n_rings"), ["label"])
    )
    return rings


@job
def habitat_area(
    spark: SparkSession,
    source: str,
    depths_m: Range = DEPTH_BAND_M,
    cells_per_degree: float = 32,
    waters: tuple[Range, Range] = (LONGITUDE_RANGE, LATITUDE_RANGE),
) -> DataFrame:
    """Estimate the seabed area within a depth band from gridded soundings, grouped by seabed type."""
    soundings, polygons = load_all(spark, source, "soundings", "area_polygons")
    return compute_gridded_habitat(
        clean_soundings(soundings, *waters), polygons, depths_m, cells_per_degree
    )


@job
def habitat_polygons(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    depths_m: Range = DEPTH_BAND_M,
    cells_per_degree: float = 8,
    within: str | None = "zone",
    waters: tuple[Range, Range] = (LONGITUDE_RANGE, LATITUDE_RANGE),
) -> DataFrame:
    """Contour a depth band from soundings, and clip it exactly against the seabed, boundary and land polygons."""
    soundings, polygons = load_all(spark, source, "soundings", "area_polygons")
    soundings = clean_soundings(soundings, *waters)
    return trace_habitat(
        Workspace(spark, out), soundings, polygons, depths_m, cells_per_degree, within
    )


def _with_polygon_id(
    points: DataFrame, polygons: DataFrame, layer_name: str
) -> DataFrame:
    return (
        find_containing_polygons(points, layer(polygons, layer_name))
        .withColumn("polygon_id", get("polygon_ids", 0))
        .drop("polygon_ids")
    )


def _with_seabed_label(points: DataFrame, polygons: DataFrame) -> DataFrame:
    labels = broadcast_if_small(
        aggregate_polygon_attributes(layer(polygons, "substrate"), "label")
    )
    labelled = _with_polygon_id(points, polygons, "substrate").join(
        labels, "polygon_id", "left"
    )
    return labelled.withColumn("label", fill_null("label", UNMAPPED_LABEL))
