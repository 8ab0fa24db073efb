"""NumPy planar geometry for processing one small shape at a time in a task. A shape is an array of (x, y) rows."""

from __future__ import annotations

import numpy as np


def side_of(start: np.ndarray, end: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each point's cross product with a directed line: positive on the left, proportional to distance."""
    return (end[0] - start[0]) * (points[:, 1] - start[1]) - (end[1] - start[1]) * (
        points[:, 0] - start[0]
    )


def signed_area(ring: np.ndarray) -> float:
    """Compute a ring's area with the shoelace formula; positive if the ring is anticlockwise."""
    if len(ring) < 3:
        return 0.0
    x, y = (ring - ring[0]).T[:2]
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Find the convex hull's vertices with Quickhull, anticlockwise from the leftmost. Extra columns are kept."""
    # Complex numbers compare by x and then by y, which finds both extreme points without sorting.
    sort_key = points[:, 0] + 1j * points[:, 1]
    leftmost = points[sort_key.argmin()]
    rightmost = points[sort_key.argmax()]
    if (leftmost[:2] == rightmost[:2]).all():
        return points[:1]
    vertices = []
    stack = [(rightmost, leftmost, points), (leftmost, rightmost, points)]
    while stack:
        start, end, candidates = stack.pop()
        cross = side_of(start, end, candidates)
        outside_points = candidates[cross < 0]
        if len(outside_points):
            farthest = candidates[np.argmin(cross)]
            stack += [
                (farthest, end, outside_points),
                (start, farthest, outside_points),
            ]
        else:
            vertices.append(start)
    return np.array(vertices)


def is_linearly_separable(points_a: np.ndarray, points_b: np.ndarray) -> bool:
    """Return whether a straight line separates the two point sets. Points of either set may lie on the line."""
    if not len(points_a) or not len(points_b):
        return True
    hulls = convex_hull(points_a), convex_hull(points_b)
    return any(
        (side_of(start, end, other_hull) <= 0).all()
        for hull, other_hull in (hulls, hulls[::-1])
        if len(hull) > 1 or len(other_hull) == 1
        for start, end in zip(hull, np.roll(hull, -1, axis=0))
    )
