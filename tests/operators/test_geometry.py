import math
import tracemalloc
from itertools import combinations, pairwise, product
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    cos,
    count,
    explode,
    greatest,
    lit,
    sin,
    spark_partition_id,
)

from shoalmark.operators import shapes
from shoalmark.operators.contours import (
    build_isoband_polygons,
    extract_boundary_edges,
    flag_points_in_band,
)
from shoalmark.operators.hulls import COORDINATES, compute_convex_hulls
from shoalmark.operators.overlay import (
    split_edges_at_intersections,
    assemble_rings,
    find_region_borders,
)
from shoalmark.operators.polygons import (
    find_containing_polygons,
    build_ring_edges,
    ring_measures,
)
from shoalmark.sources import materialize
from tests.shapes import (
    box,
    box_km2,
    contains,
    equal_area,
    hull_area,
    polygon,
    ring_area,
)
from tests.support import (
    group_by_key,
    collect_by_key,
    get_physical_plan,
    collect_records,
    table,
)

POLYGONS = {
    1: [box(0, 0, 2, 2), box(0.5, 0.5, 1.25, 1.25), box(1, 1, 1.5, 1.5)[::-1]],
    2: [box(2, 0, 3, 2)[::-1]],
    3: [[(-1, -1), (3, -0.5), (1, 1), (2.5, 2.5), (-0.5, 2), (0.25, 0.5)]],
    4: [[(0, 0), (1, 1), (2, 2)]],
}

lattice_points = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=9
)
deterministic_settings = settings(
    derandomize=True, deadline=None, database=None, max_examples=300
)


@pytest.fixture
def vertices(spark):
    return table(
        spark,
        "area_polygons",
        [row for key, rings in POLYGONS.items() for row in polygon(key, *rings)][::-1],
    )


@pytest.mark.parametrize("cells_per_degree", [0.25, 3, 8, 16])
def test_point_in_polygon_is_exact_including_boundaries(
    spark, vertices, cells_per_degree
):
    coords = [step / 8 for step in range(-10, 27)]
    points_df = table(
        spark, "x double, y double", [*product(coords, coords), (None, 1.0)]
    )
    actual = collect_by_key(
        find_containing_polygons(
            points_df, vertices, cells_per_degree=cells_per_degree
        ),
        "x",
        "y",
        value="polygon_ids",
    )
    assert actual.pop((None, 1.0)) == []
    assert actual == {
        point: [key for key, rings in POLYGONS.items() if contains(rings, point)]
        for point in actual
    }


def test_points_are_not_shuffled(spark, vertices):
    points_df = table(spark, "x double, y double", [(1, 1)])
    assert "Exchange hashpartitioning" not in get_physical_plan(
        find_containing_polygons(points_df, vertices)
    )


def test_large_spatial_index_uses_shuffle_join(spark, vertices, as_if_large):
    located_df = find_containing_polygons(
        table(spark, "x double, y double", [(2, 0.125), (50, 50)]), vertices
    )
    assert "Broadcast" not in get_physical_plan(located_df)
    assert collect_by_key(located_df, "x", value="polygon_ids") == {
        2: [1, 2, 3],
        50: [],
    }


def test_ring_measures_ignore_winding_order(vertices):
    rings = collect_by_key(ring_measures(vertices), "polygon_id", "ring_no")
    assert rings[2, 1]["area_km2"] == pytest.approx(box_km2(2, 0, 3, 2))
    assert rings[1, 3]["area_km2"] == pytest.approx(-box_km2(1, 1, 1.5, 1.5))
    assert (rings[2, 1]["centre_x"], rings[2, 1]["centre_y"]) == (2.5, 1)
    assert rings[4, 1]["centre_x"] is None


@deterministic_settings
@given(lattice_points)
def test_hull_of_lattice_points(points):
    assert shapes.signed_area(
        shapes.convex_hull(np.array(points, dtype=float))
    ) == hull_area(points)


@deterministic_settings
@given(lattice_points, lattice_points)
def test_linear_separability_matches_brute_force(first, second):
    def is_separating_line(start, end):
        first_areas, second_areas = (
            [ring_area([start, end, point]) for point in points]
            for points in (first, second)
        )
        return min(first_areas) >= 0 >= max(second_areas) or max(
            first_areas
        ) <= 0 <= min(second_areas)

    distinct_points = set(first + second)
    expected = len(distinct_points) == 1 or any(
        is_separating_line(*pair) for pair in combinations(distinct_points, 2)
    )
    assert (
        shapes.is_linearly_separable(
            np.array(first, dtype=float), np.array(second, dtype=float)
        )
        == expected
    )


def test_hulls_merge_across_partitions_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = np.random.default_rng(8)
    groups = {
        "cloud": [tuple(point) for point in rng.normal([-130, 51], 1, (3000, 2))],
        "ring": [(math.cos(step / 50), math.sin(step / 50)) for step in range(314)],
        "line": [(-130.0, 50.0 + step) for step in range(4)],
        None: [(-130.0, 50.0)] * 2,
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    points_df = table(
        spark, "k string, x double, y double", [*rows, ("line", None, 0.0)]
    ).repartition(5)
    hulls = collect_by_key(compute_convex_hulls(points_df, ["k"]), "k")
    for key, group_points in groups.items():
        assert hulls[key]["n_points"] == len(group_points)
        assert hulls[key]["area_km2"] == pytest.approx(
            hull_area(map(equal_area, group_points)), abs=1e-6
        )


@pytest.fixture
def reduce_partition(spark):
    """Capture the partition function that ``compute_convex_hulls`` passes to ``mapInPandas``."""
    points_df = table(spark, "k bigint, x double, y double", [(0, 0.0, 0.0)])
    with patch.object(type(points_df), "mapInPandas") as mock_map_in_pandas:
        compute_convex_hulls(points_df, ["k"])
    return mock_map_in_pandas.call_args.args[0]


def test_reduce_partition_peak_memory_stays_bounded_as_input_grows(reduce_partition):
    def generate_batches(n_batches):
        for seed in range(n_batches):
            coords = np.tile(np.random.default_rng(seed).normal(size=(10_000, 2)), 2)
            yield pd.DataFrame(coords, columns=COORDINATES).assign(
                k=np.arange(10_000) % 4
            )

    def profile_reduction(n_batches):
        tracemalloc.start()
        try:
            return (
                pd.concat(reduce_partition(generate_batches(n_batches))),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (_, small_peak), (hulls_pdf, large_peak) = profile_reduction(25), profile_reduction(
        125
    )
    assert large_peak < 1.2 * small_peak
    assert hulls_pdf[["k", "n_points"]].to_numpy().tolist() == [
        [key, 312_500] for key in range(4)
    ]
    for hull, (_, points_pdf) in zip(
        hulls_pdf.itertuples(), pd.concat(generate_batches(125)).groupby("k")
    ):
        assert np.array_equal(
            [hull.x, hull.y], shapes.convex_hull(points_pdf[["x", "y"]].to_numpy()).T
        )


def test_reduce_partition_flushes_hulls_when_vertex_buffer_is_full(
    reduce_partition, monkeypatch
):
    monkeypatch.setattr("shoalmark.operators.hulls.POINTS_HELD", 8)
    square_pdf = pd.DataFrame(np.tile(box(0.0, 0.0, 2.0, 2.0), 2), columns=COORDINATES)
    output_batches = list(
        reduce_partition(square_pdf.assign(k=key) for key in (0, 0, 1, 2, 0))
    )
    actual = [
        batch[["k", "n_points", "area_km2"]].to_numpy().tolist()
        for batch in output_batches
    ]
    assert actual == [[[0, 8, 4], [1, 4, 4], [2, 4, 4]], [[0, 4, 4]]]


def make_surface_df(spark, height_fn, x_coords, y_coords, missing=()):
    nodes = [
        (x, y, float(height_fn(x, y)))
        for x, y in product(x_coords, y_coords)
        if (x, y) not in missing
    ]
    return table(spark, "cell_x bigint, cell_y bigint, z double", nodes)


def test_isoband_of_linear_slope_is_a_strip(spark):
    band_polygons = collect_records(
        build_isoband_polygons(
            make_surface_df(spark, lambda x, y: 100 * x, range(9), range(5)),
            "z",
            200,
            450,
            4,
        )
    )
    assert sum(row["area_km2"] for row in band_polygons) == pytest.approx(
        box_km2(0.5, 0, 1.125, 1)
    )


def compute_ring_areas(borders_df):
    """Return the sorted signed ring areas for each region, asserting that every ring is closed."""
    areas = {}
    edges = sorted(
        collect_records(assemble_rings(borders_df)), key=lambda edge: edge["pos"]
    )
    for (region, _), ring in group_by_key(edges, "region", "ring_id").items():
        assert [edge["end"] for edge in ring] == [
            edge["start"] for edge in [*ring[1:], ring[0]]
        ]
        areas.setdefault(region, []).append(
            ring_area([tuple(edge["start"].values()) for edge in ring])
        )
    return {region: sorted(region_areas) for region, region_areas in areas.items()}


def test_isoband_of_cone_dissolves_into_outer_ring_and_holes(spark):
    cone_df = make_surface_df(
        spark, math.hypot, range(-25, 26), range(-25, 26), missing=[(15, 0)]
    )
    band_df = materialize(build_isoband_polygons(cone_df, "z", 10, 20, 1))
    areas = compute_ring_areas(
        extract_boundary_edges(band_df).withColumn("region", lit(1))
    )[1]
    assert areas == [
        pytest.approx(-math.pi * 100, rel=0.01),
        -2,
        pytest.approx(math.pi * 400, rel=0.01),
    ]
    total_polygon_area = sum(
        ring_area([tuple(vertex.values()) for vertex in row["ring"]])
        for row in collect_records(band_df)
    )
    assert sum(areas) == pytest.approx(total_polygon_area)


def test_overlay_dissolves_every_polygon_exactly(spark, vertices):
    flat_band_df = materialize(
        build_isoband_polygons(
            make_surface_df(spark, lambda x, y: 1, range(-3, 7), range(-3, 7)),
            "z",
            0,
            2,
            1.5,
        )
    )
    edges_df = build_ring_edges(vertices).selectExpr(
        "struct(x, y) AS start", "struct(next_x AS x, next_y AS y) AS end"
    )

    def assign_regions(points_df):
        located_df = find_containing_polygons(
            flag_points_in_band(points_df, flat_band_df, 1.5).where("in_band"), vertices
        )
        return located_df.withColumn(
            "region", explode(array_append("polygon_ids", lit(0).cast("long")))
        )

    areas = compute_ring_areas(
        find_region_borders(
            split_edges_at_intersections(
                edges_df.union(extract_boundary_edges(flat_band_df)), 1.5
            ),
            assign_regions,
        )
    )
    assert set(areas) == {0, 1, 2, 3}
    assert areas[0] == pytest.approx([36])
    assert areas[1] == pytest.approx([-(0.75**2) - 0.5**2 + 0.25**2, 4])
    assert areas[2] == pytest.approx([2])
    assert areas[3] == pytest.approx([ring_area(POLYGONS[3][0])])


@pytest.mark.parametrize("stretch", [1, 25])
def test_ring_edges_are_independent_of_chunk_size(vertices, as_if_large, stretch):
    edges = collect_records(
        build_ring_edges(vertices.withColumn("pos", col("pos") - 20), stretch)
    )
    actual = [
        (
            e["polygon_id"],
            *((e[f"{prefix}x"], e[f"{prefix}y"]) for prefix in ("", "next_", "first_")),
        )
        for e in edges
    ]
    rings = [(key, ring) for key, rings in POLYGONS.items() for ring in rings]
    assert sorted(actual) == sorted(
        (key, *edge, ring[0])
        for key, ring in rings
        for edge in pairwise([*ring, ring[0]])
    )


def test_ring_with_millions_of_vertices_is_distributed_across_partitions(
    spark, as_if_large
):
    n_vertices = 2_000_000
    angle = 2 * math.pi * col("id") / n_vertices
    # Place the vertices on the boundary of the square from (-131, 50) to (-129, 52).
    max_norm = greatest(F.abs(cos(angle)), F.abs(sin(angle)))
    vertex_cols = {
        "pos": col("id"),
        "x": cos(angle) / max_norm - 130,
        "y": sin(angle) / max_norm + 51,
    }
    ring_df = (
        spark.range(n_vertices)
        .selectExpr("id", "1 AS polygon_id", "1 AS ring_no", "false AS is_hole")
        .withColumns(vertex_cols)
    )
    (measures,) = collect_records(
        ring_measures(ring_df).select("n_vertices", "area_km2", "centre_x", "centre_y")
    )
    assert list(measures.values()) == pytest.approx(
        [n_vertices, box_km2(-131, 50, -129, 52), -130, 51], rel=1e-9
    )
    partition_counts_df = (
        build_ring_edges(ring_df)
        .groupBy(spark_partition_id())
        .agg(count("next_x").alias("edges"))
    )
    assert (
        max(row["edges"] for row in collect_records(partition_counts_df))
        < n_vertices / 3
    )
