"""Column expressions for planar geometry on longitude and latitude."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    struct,
    try_divide,
    when,
)

from shoalmark.functions.numbers import ColumnOrName, column, fill_null

EARTH_RADIUS_KM = 6371.0

# Ray-crossing score for a point that lies on an edge. Larger than the edge count of any ring.
ON_BORDER_FLAG = 1 << 32


def decimal_degrees(degrees: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Convert whole degrees and minutes to decimal degrees."""
    return column(degrees) + column(minutes) / 60


def easting_km(longitude: ColumnOrName) -> Column:
    """Return the x coordinate in a cylindrical equal-area projection."""
    return EARTH_RADIUS_KM * radians(longitude)


def northing_km(latitude: ColumnOrName) -> Column:
    """Return the y coordinate in a cylindrical equal-area projection."""
    return EARTH_RADIUS_KM * sin(radians(latitude))


def grid_cell(coordinate: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the index of the grid column or row that contains a coordinate."""
    return floor(column(coordinate) * cells_per_degree)


def make_point(x: Column, y: Column) -> Column:
    """Build a point struct with ``x`` and ``y`` fields."""
    return struct(x.alias("x"), y.alias("y"))


def edge_cross_product(start: Column, end: Column, point: Column) -> Column:
    """Return a point's signed distance from a directed edge's line times the edge length; positive on the left.

    All three arguments are ``make_point`` structs.
    """
    return (end["x"] - start["x"]) * (point["y"] - start["y"]) - (
        end["y"] - start["y"]
    ) * (point["x"] - start["x"])


def signed_edge_area_km2(start: Column, end: Column, reference_lat: Column) -> Column:
    """Return the signed spherical area between a reference latitude and an edge linear in longitude and latitude.

    Summing over an anticlockwise ring gives its area for any reference latitude; a nearby one minimises precision loss.
    """
    half_dlat = radians(end["y"] - start["y"]) / 2
    mean_sine = sin(radians(start["y"]) + half_dlat) * fill_null(
        try_divide(sin(half_dlat), half_dlat), 1.0
    )
    return easting_km(end["x"] - start["x"]) * (
        northing_km(reference_lat) - EARTH_RADIUS_KM * mean_sine
    )


def ray_crossing_score(
    x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    """Score an edge for ray casting: 1 if a ray cast east from the point crosses it, else 0.

    A point on the edge scores ``ON_BORDER_FLAG`` instead. An odd sum over a ring means the point is inside.
    The edge must start at its lower vertex, so that adjacent polygons evaluate a shared edge identically
    and rounding leaves no gaps between them.
    """
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (
        when((y < y1) | (y > y2), 0)
        .when(cross_product > 0, (y < y2).cast("int"))
        .when(
            (cross_product == 0) & x.between(least(x1, x2), greatest(x1, x2)),
            ON_BORDER_FLAG,
        )
        .otherwise(0)
    )


def is_in_polygon(
    x: ColumnOrName, y: ColumnOrName, vertices: Sequence[tuple[float, float]]
) -> Column:
    """Check whether a point is inside or on the border of a small constant polygon. False for null coordinates."""
    x, y = column(x), column(y)
    count = lit(0)
    for edge in zip(vertices, [*vertices[1:], vertices[0]]):
        lower, upper = sorted(edge, key=lambda vertex: vertex[1])
        count = count + ray_crossing_score(
            x, y, *(lit(float(value)) for value in (*lower, *upper))
        )
    xs, ys = zip(*vertices)
    in_bounding_box = x.between(min(xs), max(xs)) & y.between(min(ys), max(ys))
    return fill_null(in_bounding_box & covers(count), False)


def covers(count: Column) -> Column:
    """Check whether a point is inside a ring or on its border, given the summed ``ray_crossing_score``."""
    return _mask_border_and_parity(count) != 0


def encloses(count: Column) -> Column:
    """Check whether a point is strictly inside a ring, given the summed ``ray_crossing_score``."""
    return _mask_border_and_parity(count) == 1


def _mask_border_and_parity(count: Column) -> Column:
    return count.bitwiseAND(-ON_BORDER_FLAG | 1)
