"""Polygon builders and simple, unoptimized reference implementations for testing the library's geometry."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise


def box(west, south, east, north):
    """Return the vertices of a bounding box."""
    return [(west, south), (east, south), (east, north), (west, north)]


def polygon(polygon_id, *rings, layer="test", label="test", **codes):
    """Build the vertex rows of a polygon from its exterior ring followed by any holes."""
    attributes = {"layer": layer, "label": label, "polygon_id": polygon_id, **codes}
    return [
        {
            **attributes,
            "ring_no": ring_no,
            "is_hole": ring_no > 1,
            "pos": 10 * index,
            "x": float(x),
            "y": float(y),
        }
        for ring_no, ring in enumerate(rings, start=1)
        for index, (x, y) in enumerate(ring)
    ]


def position(point, ring):
    """Classify a point against a ring as ``border``, ``inside`` or ``outside`` by ray casting with exact fractions."""
    x, y = map(Fraction, point)
    crossings = 0
    for (x1, y1), (x2, y2) in pairwise(
        [tuple(map(Fraction, vertex)) for vertex in [*ring, ring[0]]]
    ):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and (x - x1) * (x - x2) + (
            y - y1
        ) * (y - y2) <= 0:
            return "border"
        crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return "inside" if crossings % 2 else "outside"


def contains(rings, point):
    """Return whether a polygon (exterior ring followed by holes) contains a point, boundaries included."""
    exterior, *holes = rings
    return position(point, exterior) != "outside" and all(
        position(point, hole) != "inside" for hole in holes
    )


def equal_area(point):
    """Project a (longitude, latitude) point to cylindrical equal-area coordinates in kilometres."""
    return 6371 * math.radians(point[0]), 6371 * math.sin(math.radians(point[1]))


def ring_area(ring):
    """Return the signed planar area of a ring."""
    return (
        sum(
            (x1 - x2) * (y1 + y2) for (x1, y1), (x2, y2) in pairwise([*ring, *ring[:1]])
        )
        / 2
    )


def box_km2(west, south, east, north):
    """Return the spherical area in km^2 of a bounding box given in degrees."""
    return ring_area([equal_area(vertex) for vertex in box(west, south, east, north)])


def hull_area(points):
    """Return the area of the convex hull, using the monotone chain algorithm."""

    def build_half_hull(sorted_points):
        hull = []
        for point in sorted_points:
            while len(hull) > 1 and ring_area([*hull[-2:], point]) <= 0:
                hull.pop()
            hull.append(point)
        return hull[:-1]

    sorted_points = sorted(set(points))
    return ring_area(
        build_half_hull(sorted_points) + build_half_hull(reversed(sorted_points))
    )
