"""Edge-based polygon overlay and ring assembly, implemented entirely with joins.

Every border in an overlay is a segment of an input edge. Edges are split at their intersections, a probe
point is tested on each side of every segment, and segments that separate different regions are linked
into rings. An edge is a row with ``start`` and ``end`` points. Geometry is planar, with coordinates in degrees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    hypot,
    inline,
    least,
    lit,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoalmark.functions.geometry import grid_cell, make_point, edge_cross_product
from shoalmark.functions.rules import explode_literals
from shoalmark.sources import materialize, working_tables

# In degrees. Points snap to a grid of about 0.01 mm, so an intersection computed twice yields the same point.
# A vertex within the touch tolerance of an edge counts as on it. The probe offset exceeds both distances.
SNAP_GRID_SIZE = 2.0**-33
TOUCH_TOLERANCE = 2 * SNAP_GRID_SIZE
PROBE_OFFSET = 8 * SNAP_GRID_SIZE

# Pointer jumps along a ring per pass. Each jump spans the full distance covered before that pass.
POINTER_JUMPS_PER_PASS = 3


def split_edges_at_intersections(
    edges_df: DataFrame, cells_per_degree: float = 32
) -> DataFrame:
    """Split edges wherever they cross or touch, returning distinct segments with ``start`` < ``end``.

    Only edges that share a grid cell are compared.
    """
    edges_df = materialize(
        _deduplicate_undirected_edges(
            edges_df.select(
                *(_snap_to_grid(col(name)).alias(name) for name in ("start", "end"))
            )
        )
    )
    cells_df = _explode_grid_cells(edges_df, cells_per_degree)
    other_cells_df = cells_df.toDF("other_start", "other_end", "cell_y", "cell_x")
    edge = (col("start"), col("end"))
    other_edge = (col("other_start"), col("other_end"))
    # Order each pair canonically so that both edges get exactly the same intersection point.
    intersection = when(
        array(*edge) < array(*other_edge), _intersection_point(*edge, *other_edge)
    ).otherwise(_intersection_point(*other_edge, *edge))
    split_points = array(
        intersection,
        *(when(_is_on_edge(vertex, *edge), vertex) for vertex in other_edge),
    )
    split_points_df = (
        cells_df.join(other_cells_df, ["cell_x", "cell_y"])
        .filter(
            _ranges_overlap("x", edge, other_edge)
            & _ranges_overlap("y", edge, other_edge)
        )
        .select("start", "end", explode(array_compact(split_points)).alias("cut"))
    )
    sorted_points = sort_array(
        collect_set(struct(_project_onto_edge(col("cut"), *edge), "cut"))
    )["cut"]
    path = concat(array("start"), coalesce("stops", array()), array("end"))
    return _deduplicate_undirected_edges(
        edges_df.join(
            split_points_df.groupBy("start", "end").agg(sorted_points.alias("stops")),
            ["start", "end"],
            "left",
        )
        .select(path.alias("start"))
        .withColumn("end", F.slice("start", 2, size("start")))
        .select(inline(arrays_zip("start", "end")))
    )


def find_region_borders(
    segments_df: DataFrame, assign_region: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the directed edges (``region``, ``start``, ``end``) that have the region on their left side only.

    ``assign_region`` takes points with ``x`` and ``y``, adds their ``region`` and drops points outside all regions.
    """
    start = col("start")
    end = col("end")
    side = col("side")
    dx = end["x"] - start["x"]
    dy = end["y"] - start["y"]
    normal_scale = side * PROBE_OFFSET / hypot(dx, dy)
    probes_df = segments_df.withColumn("side", explode_literals([1, -1])).withColumns(
        {
            "x": start["x"] + dx / 2 - dy * normal_scale,
            "y": start["y"] + dy / 2 + dx * normal_scale,
        }
    )
    borders_df = (
        assign_region(probes_df)
        .groupBy("region", "start", "end")
        .agg(F.sum(side).alias("side"))
        .filter(side != 0)
    )
    oriented_endpoints = {
        "start": when(side > 0, start).otherwise(end),
        "end": when(side > 0, end).otherwise(start),
    }
    return borders_df.withColumns(oriented_endpoints).drop("side")


def assemble_rings(borders_df: DataFrame) -> DataFrame:
    """Add a ``ring_id`` and a 1-based ring position ``pos`` to each edge from ``find_region_borders``.

    Pointer jumping over predecessors finds the smallest edge ID in each ring. That ID becomes the ring
    ID, and the distance from that edge gives the position. No task needs to hold an entire ring.
    """
    edges_df = materialize(
        borders_df.withColumn("edge_id", xxhash64("region", "start", "end"))
    )

    def rank_edges_at_vertex(endpoint_col: str, id_alias: str) -> DataFrame:
        # Where a region touches itself, any pairing of incoming and outgoing edges produces closed rings.
        rank = row_number().over(
            Window.partitionBy("region", endpoint_col).orderBy("edge_id")
        )
        return edges_df.select(
            "region",
            col(endpoint_col).alias("vertex"),
            rank.alias("turn"),
            col("edge_id").alias(id_alias),
        )

    predecessors_df = rank_edges_at_vertex("start", "edge_id").join(
        rank_edges_at_vertex("end", "behind"), ["region", "vertex", "turn"], "left"
    )
    # Rounding can leave an edge without a predecessor, in which case it becomes the start of its ring.
    ring_start = struct(
        col("behind").isNotNull().alias("follows"),
        "edge_id",
        lit(0).cast("long").alias("distance"),
    )
    with working_tables(borders_df.sparkSession) as checkpoint:
        state_df = checkpoint(
            predecessors_df.select(
                "edge_id",
                coalesce("behind", "edge_id").alias("behind"),
                ring_start.alias("first"),
            )
        )
        jump_length, converged = 1, False
        while not converged:
            observation = Observation()
            state_df = checkpoint(
                _jump_pointers(state_df, jump_length).observe(
                    observation, count_if("changed").alias("changes")
                )
            )
            jump_length, converged = (
                jump_length * (POINTER_JUMPS_PER_PASS + 1),
                not observation.get["changes"],
            )
        positions_df = state_df.select(
            "edge_id",
            col("first.edge_id").alias("ring_id"),
            expr("first.distance + 1 AS pos"),
        )
        return materialize(edges_df.join(positions_df, "edge_id").drop("edge_id"))


def _jump_pointers(state_df: DataFrame, jump_length: int) -> DataFrame:
    """Run one pointer-jumping pass of ``jump_length`` edges per jump, updating each edge's pointer and ring start."""
    lookup_df = state_df.select(
        col("edge_id").alias("behind"), struct("behind", "first").alias("theirs")
    )
    updated_df = state_df.withColumn("before", col("first"))
    for jump in range(1, POINTER_JUMPS_PER_PASS + 1):
        candidate_start = col("theirs.first").withField(
            "distance", col("theirs.first.distance") + jump * jump_length
        )
        updated_df = updated_df.join(lookup_df, "behind").select(
            "edge_id",
            "theirs.behind",
            least("first", candidate_start).alias("first"),
            "before",
        )
    return updated_df.withColumn("changed", col("first") != col("before")).drop(
        "before"
    )


def _deduplicate_undirected_edges(edges_df: DataFrame) -> DataFrame:
    nondegenerate_df = edges_df.filter(col("start") != col("end"))
    return nondegenerate_df.select(
        least("start", "end").alias("start"), greatest("start", "end").alias("end")
    ).distinct()


def _snap_to_grid(vertex: Column) -> Column:
    return make_point(
        *(rint(vertex[axis] / SNAP_GRID_SIZE) * SNAP_GRID_SIZE + 0.0 for axis in "xy")
    )


def _explode_grid_cells(edges_df: DataFrame, cells_per_degree: float) -> DataFrame:
    """Explode each edge into the grid cells it crosses or touches, one grid row at a time."""
    start, end = col("start"), col("end")

    def explode_cell_range(first: Column, second: Column) -> Column:
        low = least(first, second) - TOUCH_TOLERANCE
        high = greatest(first, second) + TOUCH_TOLERANCE
        return explode(
            sequence(
                grid_cell(low, cells_per_degree), grid_cell(high, cells_per_degree)
            )
        )

    def interpolate_x(grid_row: Column, fraction_if_horizontal: float) -> Column:
        fraction = coalesce(
            try_divide(grid_row / cells_per_degree - start["y"], end["y"] - start["y"]),
            lit(fraction_if_horizontal),
        )
        return start["x"] + least(greatest(fraction, lit(0.0)), lit(1.0)) * (
            end["x"] - start["x"]
        )

    grid_rows_df = edges_df.withColumn(
        "cell_y", explode_cell_range(start["y"], end["y"])
    )
    return grid_rows_df.withColumn(
        "cell_x",
        explode_cell_range(
            interpolate_x(col("cell_y"), 0.0), interpolate_x(col("cell_y") + 1, 1.0)
        ),
    )


def _ranges_overlap(
    axis: str, edge_a: tuple[Column, Column], edge_b: tuple[Column, Column]
) -> Column:
    coords_a, coords_b = (
        [vertex[axis] for vertex in edge] for edge in (edge_a, edge_b)
    )
    return (
        greatest(least(*coords_a), least(*coords_b))
        <= least(greatest(*coords_a), greatest(*coords_b)) + TOUCH_TOLERANCE
    )


def _edge_length(start: Column, end: Column) -> Column:
    return hypot(end["x"] - start["x"], end["y"] - start["y"])


def _project_onto_edge(vertex: Column, start: Column, end: Column) -> Column:
    """Return the signed distance from ``start`` to the projection of ``vertex`` onto the edge's line."""
    return sum(
        (vertex[axis] - start[axis]) * (end[axis] - start[axis]) for axis in "xy"
    ) / _edge_length(start, end)


def _is_on_edge(vertex: Column, start: Column, end: Column) -> Column:
    is_between_endpoints = (
        (vertex != start)
        & (vertex != end)
        & _project_onto_edge(vertex, start, end).between(0, _edge_length(start, end))
    )
    return is_between_endpoints & (
        F.abs(edge_cross_product(start, end, vertex))
        <= TOUCH_TOLERANCE * _edge_length(start, end)
    )


def _intersection_point(
    start: Column, end: Column, other_start: Column, other_end: Column
) -> Column:
    """Return the intersection of two edges, or null unless each straddles the other by more than the touch tolerance."""

    def straddles_line(line: tuple[Column, Column], *endpoints: Column) -> Column:
        cross_products = [edge_cross_product(*line, vertex) for vertex in endpoints]
        return least(
            -least(*cross_products), greatest(*cross_products)
        ) > TOUCH_TOLERANCE * _edge_length(*line)

    start_cross, end_cross = (
        edge_cross_product(other_start, other_end, vertex) for vertex in (start, end)
    )
    intersection = make_point(
        *(
            start[axis]
            + start_cross / (start_cross - end_cross) * (end[axis] - start[axis])
            for axis in "xy"
        )
    )
    edges_cross = straddles_line((start, end), other_start, other_end) & straddles_line(
        (other_start, other_end), start, end
    )
    return when(edges_cross, _snap_to_grid(intersection))
