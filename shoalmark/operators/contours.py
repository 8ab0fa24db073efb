"""Contour bands (isobands) of a gridded surface, computed per grid cell with array expressions.

The surface is planar within each triangle of grid nodes, so the region inside a band is a convex
polygon. Each polygon is a row with cell_x, cell_y and a ``ring`` of (x, y) vertices in anticlockwise order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    forall,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoalmark.functions.geometry import (
    grid_cell,
    make_point,
    edge_cross_product,
    signed_edge_area_km2,
)
from shoalmark.functions.numbers import fill_null
from shoalmark.functions.rules import literal_array

# The corners of a grid cell, anticlockwise from the south-west.
CORNER_OFFSETS = ((0, 0), (1, 0), (1, 1), (0, 1))


def build_isoband_polygons(
    nodes_df: DataFrame,
    value_col: str,
    lower: float,
    upper: float,
    cells_per_degree: float,
) -> DataFrame:
    """Return the polygons where the surface lies between ``lower`` and ``upper``, with their ``area_km2``.

    ``nodes_df`` holds the surface value at each (cell_x, cell_y). A cell with three non-null corners is
    treated as a single triangle; cells with fewer are skipped.
    """
    corners_df = nodes_df.dropna(subset=value_col).select(
        "*", posexplode(literal_array(CORNER_OFFSETS)).alias("corner", "at")
    )
    node = make_point(
        col("cell_x") / cells_per_degree, col("cell_y") / cells_per_degree
    ).withField("z", col(value_col))
    cells_df = corners_df.groupBy(
        (col("cell_x") - col("at")[0]).alias("cell_x"),
        (col("cell_y") - col("at")[1]).alias("cell_y"),
    ).agg(
        sort_array(collect_list(struct("corner", node.alias("node"))))["node"].alias(
            "nodes"
        )
    )

    min_z = array_min("nodes.z")
    max_z = array_max("nodes.z")
    corners = col("nodes")
    is_single_polygon = (size(corners) == 3) | ((min_z >= lower) & (max_z <= upper))
    triangles = array(
        F.slice(corners, 1, 3), concat(F.slice(corners, 3, 2), F.slice(corners, 1, 1))
    )
    edge_areas = transform(
        _ring_to_edges("ring"),
        lambda edge: signed_edge_area_km2(
            edge["start"], edge["end"], col("ring")[0]["y"]
        ),
    )
    return (
        cells_df.filter((size(corners) >= 3) & (min_z <= upper) & (max_z >= lower))
        .select(
            "cell_x",
            "cell_y",
            explode(when(is_single_polygon, array(corners)).otherwise(triangles)).alias(
                "ring"
            ),
        )
        .withColumn("ring", _clip_ring("ring", lambda vertex: vertex["z"] - lower))
        .withColumn("ring", _clip_ring("ring", lambda vertex: upper - vertex["z"]))
        .withColumn("ring", transform("ring", lambda vertex: vertex.dropFields("z")))
        .withColumn("ring", explode(when(size("ring") >= 3, array("ring"))))
        .withColumn(
            "area_km2",
            aggregate(edge_areas, lit(0.0), lambda acc, edge_area: acc + edge_area),
        )
    )


def extract_boundary_edges(polygons_df: DataFrame) -> DataFrame:
    """Return the band's boundary edges (``start``, ``end``), oriented with the band on their left.

    An edge shared by two polygons is traversed once in each direction and cancels out.
    """
    start, end = col("start"), col("end")
    endpoints = when(col("net") > 0, col("ends")).otherwise(reverse("ends"))
    return (
        polygons_df.select(inline(_ring_to_edges("ring")))
        .filter(start != end)
        .groupBy(sort_array(array(start, end)).alias("ends"))
        .agg(F.sum(when(start < end, 1).otherwise(-1)).alias("net"))
        .filter("net <> 0")
        .select(endpoints[0].alias("start"), endpoints[1].alias("end"))
    )


def flag_points_in_band(
    points_df: DataFrame, polygons_df: DataFrame, cells_per_degree: float
) -> DataFrame:
    """Add an ``in_band`` flag by testing each point (``x``, ``y``) against the one or two polygons in its grid cell."""
    cells_df = polygons_df.groupBy("cell_x", "cell_y").agg(
        collect_list(_ring_to_edges("ring")).alias("_pieces")
    )
    point = make_point(col("x"), col("y"))

    def contains_point(edges: Column) -> Column:
        return forall(
            edges,
            lambda edge: edge_cross_product(edge["start"], edge["end"], point) >= 0,
        )

    return (
        points_df.withColumns(
            {f"cell_{axis}": grid_cell(axis, cells_per_degree) for axis in "xy"}
        )
        .join(cells_df, ["cell_x", "cell_y"], "left")
        .select(
            *points_df.columns,
            fill_null(exists("_pieces", contains_point), False).alias("in_band"),
        )
    )


def _ring_to_edges(ring_col: str) -> Column:
    def make_edge(start: Column, index: Column) -> Column:
        return struct(
            start.alias("start"),
            col(ring_col)[(index + 1) % size(ring_col)].alias("end"),
        )

    return transform(ring_col, make_edge)


def _clip_ring(ring_col: str, signed_distance: Callable[[Column], Column]) -> Column:
    """Clip a ring of (x, y, z) vertices to the region where the linear function ``signed_distance`` is non-negative.

    Intersections are always interpolated from the inside vertex, so two rings that share an edge get exactly
    the same intersection point.
    """

    def find_intersection(inside: Column, outside: Column) -> Column:
        fraction = signed_distance(inside) / (
            signed_distance(inside) - signed_distance(outside)
        )
        intersection = struct(
            *(
                (inside[axis] + fraction * (outside[axis] - inside[axis])).alias(axis)
                for axis in "xyz"
            )
        )
        return when(
            (signed_distance(inside) > 0) & (signed_distance(outside) < 0), intersection
        )

    def clip_edge(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        return array_compact(
            array(
                when(signed_distance(start) >= 0, start),
                find_intersection(start, end),
                find_intersection(end, start),
            )
        )

    return flatten(transform(_ring_to_edges(ring_col), clip_edge))
