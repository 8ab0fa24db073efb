"""Edge extraction, ring measurements and point-in-polygon lookups for polygons stored as vertex tables.

A vertex table has the columns polygon_id, ring_no, is_hole, pos, x and y. Rings are ordered by ascending
pos, may have either winding order, and are implicitly closed. Coordinates are degrees, treated as planar.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoalmark.functions.geometry import (
    covers,
    easting_km,
    encloses,
    grid_cell,
    northing_km,
    ray_crossing_score,
)
from shoalmark.functions.numbers import ratio
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.sources import materialize

RING_KEY = ("polygon_id", "ring_no")
CELLS_PER_DEGREE = 16
RING_CHUNK_SIZE = 65_536

# Rounding can put a point just outside its grid row. Padding by this fraction of a row is more than enough.
GRID_ROW_MARGIN = 1e-6


def layer(polygons: DataFrame, name: str) -> DataFrame:
    """Filter a vertex table to one map layer."""
    return polygons.filter(col("layer") == name)


def build_ring_edges(
    vertices: DataFrame, chunk_size: int = RING_CHUNK_SIZE
) -> DataFrame:
    """Add the ring's next vertex (next_x, next_y) and first vertex (first_x, first_y) to each vertex.

    Rings are split into chunks of ``chunk_size`` positions that are sorted independently. Only the first
    vertex of each chunk enters the ring-wide window that links the chunks, so rings can be of any length.
    """
    vertex = struct("pos", "x", "y")
    chunk_key = [*RING_KEY, "_stretch"]
    chunked = vertices.withColumn("_stretch", floor(col("pos") / chunk_size))
    ring_window = Window.partitionBy(*RING_KEY).orderBy("_stretch")
    chunk_links = (
        chunked.groupBy(*chunk_key)
        .agg(F.min(vertex).alias("_head"))
        .select(
            *chunk_key,
            first("_head").over(ring_window).alias("_first"),
            lead("_head").over(ring_window).alias("_next"),
        )
    )
    chunk_window = Window.partitionBy(*chunk_key).orderBy("pos", "x", "y")
    return (
        chunked.join(chunk_links, chunk_key)
        .withColumn(
            "_next", coalesce(lead(vertex).over(chunk_window), "_next", "_first")
        )
        .withColumns(
            {
                f"{prefix}_{axis}": col(f"_{prefix}.{axis}")
                for prefix in ("first", "next")
                for axis in "xy"
            }
        )
        .drop("_stretch", "_first", "_next")
    )


def ring_measures(vertices: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Compute each ring's ``n_vertices``, equal-area ``area_km2`` (negative for holes) and centroid in degrees.

    ``attributes`` lists additional columns to keep. They must be constant within a ring.
    """
    # Use offsets from the first vertex to avoid catastrophic cancellation at longitudes near 130.
    x = col("x") - col("first_x")
    y = col("y") - col("first_y")
    next_x = col("next_x") - col("first_x")
    next_y = col("next_y") - col("first_y")
    northing, next_northing = (
        northing_km(name) - northing_km("first_y") for name in ("y", "next_y")
    )
    cross = x * next_y - next_x * y
    area = (
        F.abs(F.sum(easting_km(x) * next_northing - easting_km(next_x) * northing)) / 2
    )
    return (
        build_ring_edges(vertices)
        .groupBy(*RING_KEY, "is_hole", *attributes)
        .agg(
            count("*").cast("int").alias("n_vertices"),
            when(col("is_hole"), -area).otherwise(area).alias("area_km2"),
            (
                F.max("first_x") + ratio(F.sum((x + next_x) * cross), 3 * F.sum(cross))
            ).alias("centre_x"),
            (
                F.max("first_y") + ratio(F.sum((y + next_y) * cross), 3 * F.sum(cross))
            ).alias("centre_y"),
        )
    )


def explode_edges_by_grid_row(
    vertices: DataFrame, cells_per_degree: float
) -> DataFrame:
    """Explode each ring edge, lower endpoint first, into one row per grid row ``cell_y`` that it spans."""
    vertex = struct("y", "x")
    next_vertex = struct(col("next_y").alias("y"), col("next_x").alias("x"))
    lower, upper = col("lower"), col("upper")
    grid_rows = sequence(
        grid_cell(lower["y"], cells_per_degree), grid_cell(upper["y"], cells_per_degree)
    )
    edge = struct(
        lower["x"].alias("x1"),
        lower["y"].alias("y1"),
        upper["x"].alias("x2"),
        upper["y"].alias("y2"),
    )
    return (
        build_ring_edges(vertices)
        .withColumns(
            {
                "lower": least(vertex, next_vertex),
                "upper": greatest(vertex, next_vertex),
            }
        )
        .select(
            *RING_KEY, "is_hole", edge.alias("edge"), explode(grid_rows).alias("cell_y")
        )
    )


def build_edge_index(
    vertices: DataFrame, cells_per_degree: float = CELLS_PER_DEGREE
) -> DataFrame:
    """Build a spatial index of each grid cell's candidate ``solids`` and ``holes``, with edges for ray casting.

    Each ring keeps the edges whose bounding boxes overlap the cell, plus a summary of all edges east of it.
    A cell in a ring's interior stores a single edge, however many vertices the ring has.
    """
    cell_x, edge = col("cell_x"), col("edge")
    x_bounds = {
        "west": grid_cell(least(edge["x1"], edge["x2"]), cells_per_degree),
        "east": grid_cell(greatest(edge["x1"], edge["x2"]), cells_per_degree),
    }
    cell_edges = F.filter(
        "band", lambda entry: cell_x.between(entry["west"], entry["east"])
    )["edge"]
    east_edges = F.filter("band", lambda entry: entry["west"] > cell_x)["edge"]
    ring = when(size("edges") > 0, struct("polygon_id", "edges"))
    return (
        explode_edges_by_grid_row(vertices, cells_per_degree)
        # Partition by grid row to spread even one long coastline over all cores. Both groupBys reuse this shuffle.
        .repartition(vertices.sparkSession.sparkContext.defaultParallelism, "cell_y")
        .withColumns(x_bounds)
        .groupBy(*RING_KEY, "is_hole", "cell_y")
        .agg(collect_list(struct(edge, *x_bounds)).alias("band"))
        .withColumn(
            "cell_x", explode(sequence(array_min("band.west"), array_max("band.east")))
        )
        .withColumn("beyond", east_edges)
        .withColumn(
            "edges",
            concat(cell_edges, _summarise_edges(col("beyond"), cells_per_degree)),
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            collect_list(when(~col("is_hole"), ring)).alias("solids"),
            collect_list(when(col("is_hole"), ring)).alias("holes"),
        )
    )


def find_containing_polygons(
    points: DataFrame,
    vertices: DataFrame,
    x: str = "x",
    y: str = "y",
    cells_per_degree: float = CELLS_PER_DEGREE,
) -> DataFrame:
    """Add ``polygon_ids``, the ascending ids of the polygons that contain each point; empty if none does.

    Boundary points count as inside, and points in a hole's interior as outside. Each point joins to at
    most one row of the edge index, so there is no fan-out or re-aggregation. The points are not shuffled
    if the index is small enough to broadcast.
    """
    index = materialize(build_edge_index(vertices, cells_per_degree)).toDF(
        "_cell_x", "_cell_y", "_solids", "_holes"
    )
    join_condition = (col("_cell_x") == grid_cell(x, cells_per_degree)) & (
        col("_cell_y") == grid_cell(y, cells_per_degree)
    )

    def add_score(acc: Column, edge: Column) -> Column:
        return acc + ray_crossing_score(
            col(x), col(y), edge["x1"], edge["y1"], edge["x2"], edge["y2"]
        )

    def get_matching_ids(
        rings_col: str, predicate: Callable[[Column], Column]
    ) -> Column:
        matches = F.filter(
            rings_col,
            lambda ring: predicate(
                aggregate(ring["edges"], lit(0).cast("bigint"), add_score)
            ),
        )
        return matches["polygon_id"]

    polygon_ids = sort_array(
        array_except(
            get_matching_ids("_solids", covers), get_matching_ids("_holes", encloses)
        )
    )
    return points.join(broadcast_if_small(index), join_condition, "left").select(
        *points.columns, coalesce(polygon_ids, array()).alias("polygon_ids")
    )


def aggregate_polygon_attributes(vertices: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per polygon with the minimum of each attribute over its vertices, ignoring nulls."""
    return vertices.groupBy("polygon_id").agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def _summarise_edges(edges: Column, cells_per_degree: float) -> Column:
    """Reduce the edges east of a cell to the fewest vertical edges that preserve ray-crossing parity for its points.

    Moving north, the parity flips at each edge endpoint, so two endpoints with the same y cancel out.
    """
    bottom, top = (
        (col("cell_y") + offset) / cells_per_degree
        for offset in (-GRID_ROW_MARGIN, 1 + GRID_ROW_MARGIN)
    )
    x = (col("cell_x") + 2) / cells_per_degree

    def toggle_endpoint(acc: Column, endpoint_y: Column) -> Column:
        clamped_y = greatest(endpoint_y, bottom)
        without_endpoint = array_remove(acc, clamped_y)
        return when(array_contains(acc, clamped_y), without_endpoint).otherwise(
            array_append(acc, clamped_y)
        )

    endpoint_ys = sort_array(
        F.filter(concat(edges["y1"], edges["y2"]), lambda endpoint_y: endpoint_y < top)
    )
    parity_flips = aggregate(
        endpoint_ys, array().cast("array<double>"), toggle_endpoint
    )
    return transform(
        parity_flips,
        lambda y: struct(x.alias("x1"), y.alias("y1"), x.alias("x2"), top.alias("y2")),
    )
