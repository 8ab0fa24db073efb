"""Distributed convex hulls for groups of any size, computed by merging partial hulls."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shoalmark.functions.geometry import easting_km, northing_km
from shoalmark.operators.regression import build_keyed_schema
from shoalmark.operators.shapes import convex_hull, signed_area

COORDINATES = ["east_km", "north_km", "x", "y"]
HULL_SCHEMA = "n_points bigint, area_km2 double, " + ", ".join(
    f"{name} array<double>" for name in COORDINATES
)

# Points processed per batch. A task also flushes its partial hulls once they total this many vertices.
POINTS_HELD = 100_000


def compute_convex_hulls(
    points_df: DataFrame, keys: Sequence[str], x_col: str = "x", y_col: str = "y"
) -> DataFrame:
    """Compute each group's convex hull in an equal-area projection.

    Returns the keys, ``n_points``, ``area_km2`` and the vertices in anticlockwise order, as the arrays
    ``x`` and ``y`` (degrees) and ``east_km`` and ``north_km``. Each partition computes partial hulls
    locally, so only hull vertices are shuffled. The hulls are updated incrementally, so a partition's
    memory use does not depend on its number of points or groups.
    """
    keys = list(keys)
    schema = build_keyed_schema(points_df, keys, HULL_SCHEMA)

    def hulls_to_pandas(hulls: dict[tuple, tuple[int, np.ndarray]]) -> pd.DataFrame:
        rows = [
            [*key, count, signed_area(vertices), *vertices.T]
            for key, (count, vertices) in hulls.items()
        ]
        return pd.DataFrame(rows, columns=schema.names)

    def compute_partial_hulls(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        hulls, empty_hull = {}, (0, np.empty((0, len(COORDINATES))))
        for batch in _rebatch(batches, POINTS_HELD):
            for key, group in batch[COORDINATES].groupby(
                [batch[name] for name in keys], dropna=False, sort=False
            ):
                count, vertices = hulls.get(key, empty_hull)
                # Copy because a single-vertex hull is a view that would keep all the group's points in memory.
                hulls[key] = (
                    count + len(group),
                    convex_hull(np.vstack([vertices, group.to_numpy()])).copy(),
                )
            if sum(len(vertices) for _, vertices in hulls.values()) >= POINTS_HELD:
                yield hulls_to_pandas(hulls)
                hulls = {}
        if hulls:
            yield hulls_to_pandas(hulls)

    def merge_hulls(key: tuple, partial_hulls_pdf: pd.DataFrame) -> pd.DataFrame:
        vertices = np.column_stack(
            [np.concatenate(partial_hulls_pdf[name].to_numpy()) for name in COORDINATES]
        )
        return hulls_to_pandas(
            {key: (partial_hulls_pdf["n_points"].sum(), convex_hull(vertices))}
        )

    projected_df = (
        points_df.dropna(subset=[x_col, y_col])
        .select(*keys, easting_km(x_col), northing_km(y_col), x_col, y_col)
        .toDF(*keys, *COORDINATES)
    )
    return (
        projected_df.mapInPandas(compute_partial_hulls, schema)
        .groupBy(*keys)
        .applyInPandas(merge_hulls, schema)
    )


def _rebatch(batches: Iterable[pd.DataFrame], min_rows: int) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pd.concat(buffer, ignore_index=True)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pd.concat(buffer, ignore_index=True)
