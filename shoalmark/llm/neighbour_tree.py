"""Exact nearest-neighbour search using a geometric near-neighbour access tree, or GNAT (Brin, 1995).

Each node selects a few entries as *split points*. Every other entry is assigned to the child of its nearest
split point, and the node stores the distance range from each split point to each child. By the triangle
inequality, a query's distances to the split points give a lower bound on its distance to a whole subtree.

Square roots are inexact, so distance bounds are widened and used only to prune subtrees strictly beyond the
search radius. The nearest neighbour is always chosen by integer squared distance, with ties broken by lowest index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 16

# Widen distance bounds by far more than the floating-point error of a square root and a subtraction.
DOWN, UP = 1 - 2.0**-40, 1 + 2.0**-40


@dataclass(frozen=True)
class Child:
    """Subtree of the split point at index ``place``, with ``low`` and ``high`` distance bounds from each split point."""

    place: int
    low: np.ndarray
    high: np.ndarray
    node: Node


@dataclass(frozen=True)
class Node:
    """Tree node holding split ``points`` and their row ``indexes`` in ascending order. A leaf has no children."""

    indexes: np.ndarray
    points: np.ndarray
    children: tuple[Child, ...] = ()


def build_tree(entries: np.ndarray, leaf_entries: int = LEAF_SIZE) -> Node:
    """Build a GNAT over the distinct rows of an integer matrix. Ties go to the lowest index, so first occurrences suffice."""

    def build_node(indexes: np.ndarray) -> Node:
        points = entries[indexes]
        if len(indexes) <= leaf_entries:
            return Node(indexes, points)
        sq_distances = squared_distances(points, points)
        splits = _select_farthest_points(sq_distances, math.isqrt(len(indexes) - 1) + 1)
        assignments = sq_distances[splits].argmin(axis=0)
        assignments[splits] = -1
        children = []
        for split_index in np.unique(assignments[assignments >= 0]):
            distances = np.sqrt(sq_distances[splits][:, assignments == split_index])
            low = DOWN * distances.min(axis=1, keepdims=True)
            high = UP * distances.max(axis=1, keepdims=True)
            children.append(
                Child(
                    split_index,
                    low,
                    high,
                    build_node(indexes[assignments == split_index]),
                )
            )
        return Node(indexes[splits], points[splits], tuple(children))

    return build_node(np.sort(np.unique(entries, axis=0, return_index=True)[1]))


class NearestNeighbourSearch:
    """Find the nearest neighbour of each query.

    ``indexes`` and ``squares`` hold the neighbours' indexes and squared distances, and ``measured`` counts distance
    computations. Queries traverse the tree as a batch, and each node processes only those that have not pruned it.
    """

    def __init__(self, tree: Node, queries: np.ndarray):
        self.queries = queries
        self.indexes = np.zeros(len(queries), np.int64)
        self.squares = np.full(len(queries), np.iinfo(np.int64).max)
        self.measured = 0
        self._visit(tree, np.arange(len(queries)))

    def _visit(self, node: Node, query_ids: np.ndarray) -> None:
        sq_distances = squared_distances(node.points, self.queries[query_ids])
        self.measured += sq_distances.size
        nearest = sq_distances.argmin(axis=0)
        self._offer(query_ids, node.indexes[nearest], sq_distances.min(axis=0))
        if not node.children:
            return
        distances = np.sqrt(sq_distances)
        lower, upper = DOWN * distances, UP * distances
        bounds = [
            np.maximum(child.low - upper, lower - child.high).max(axis=0)
            for child in node.children
        ]
        # Search the nearest split point's subtree first to shrink the search radius for the others.
        for is_first_pass in (True, False):
            for child, bound in zip(node.children, bounds):
                is_pruned = bound > UP * np.sqrt(self.squares[query_ids])
                active_ids = query_ids[
                    ((nearest == child.place) == is_first_pass) & ~is_pruned
                ]
                if len(active_ids):
                    self._visit(child.node, active_ids)

    def _offer(
        self, query_ids: np.ndarray, indexes: np.ndarray, sq_distances: np.ndarray
    ) -> None:
        best = self.squares[query_ids]
        is_better = (sq_distances < best) | (
            (sq_distances == best) & (indexes < self.indexes[query_ids])
        )
        self.indexes[query_ids[is_better]], self.squares[query_ids[is_better]] = (
            indexes[is_better],
            sq_distances[is_better],
        )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return exact pairwise squared distances, with ``points`` as rows and ``other_points`` as columns."""
    sq_norms, other_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (points, other_points)
    )
    return (
        sq_norms[:, None]
        - 2 * np.einsum("ik,jk->ij", points, other_points)
        + other_sq_norms
    )


def _select_farthest_points(sq_distances: np.ndarray, num_points: int) -> np.ndarray:
    """Select ``num_points`` indexes by farthest-first traversal, starting from the most central point."""
    selected = [sq_distances.mean(axis=1).argmin()]
    while len(selected) < num_points:
        selected.append(sq_distances[selected].min(axis=0).argmax())
    return np.sort(selected)
