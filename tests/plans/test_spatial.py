import re

import numpy as np
import pytest

from shoalmark.plans.spatial import communities, habitat, ranges, rings
from shoalmark.sources import Workspace
from tests.rows import catch_row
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
    collect_records,
    read_report_rows,
    table,
    write_source,
)

ISLAND = [box(-131, 50, -129, 52), box(-130.5, 50.5, -130, 51)]


def at(longitude, latitude, **overrides):
    return catch_row(longitude=float(longitude), latitude=float(latitude), **overrides)


def test_extent_is_convex_hull_of_marine_positions(spark, tmp_path):
    points = [
        tuple(point)
        for point in np.random.default_rng(17).integers(
            [-1056, 396], [-1036, 412], (400, 2)
        )
        / 8
    ]
    rows = [at(*point) for point in points] + [
        at(-140, 50),
        at(-133, 54, landed_kg=0.0),
        catch_row(longitude=None),
    ]
    rows += [
        at(-130.25, 50.75, species_code="lake"),
        at(-129, 51, species_code="shore"),
    ]
    source = write_source(
        tmp_path, merged_catch=rows, area_polygons=polygon(1, *ISLAND, layer="land")
    )
    actual = collect_by_key(
        ranges.extent_of_occurrence(spark, source, tmp_path), "species_code"
    )

    marine_points = {point for point in points if not contains(ISLAND, point)}
    expected_area = hull_area(map(equal_area, marine_points))
    extents = {
        key: (row["n_positions"], row["hull_km2"]) for key, row in actual.items()
    }
    assert extents == {
        "396": (len(marine_points), pytest.approx(expected_area)),
        "lake": (1, 0),
    }
    vertices = group_by_key(
        read_report_rows(tmp_path, "hull_vertices"), "species_code"
    )["396"]
    assert ring_area(
        [equal_area((float(row["x"]), float(row["y"]))) for row in vertices]
    ) == pytest.approx(expected_area)


def test_marine_extent_subtracts_land_within_hull(spark, tmp_path):
    rows = [at(*corner) for corner in box(-132, 48.5, -128, 51.5)] + [
        at(-135, 54, species_code="lone")
    ]
    land = polygon(1, *ISLAND, layer="land") + polygon(
        2, box(-128.75, 40, -128.25, 60), layer="land"
    )
    source = write_source(tmp_path, merged_catch=rows, area_polygons=land)
    actual = collect_by_key(
        ranges.marine_extent_of_occurrence(spark, source), "species_code"
    )
    land_km2 = (
        box_km2(-131, 50, -129, 51.5)
        - box_km2(-130.5, 50.5, -130, 51)
        + box_km2(-128.75, 48.5, -128.25, 51.5)
    )
    hull_km2 = box_km2(-132, 48.5, -128, 51.5)
    assert list(actual["396"].values())[1:] == pytest.approx(
        [hull_km2, land_km2, hull_km2 - land_km2]
    )
    assert actual["lone"]["sea_km2"] == 0


def test_habitat_is_depth_band_clipped_to_zone_excluding_land(spark, tmp_path):
    # Depth increases 100 m per degree eastward, so the depth band lies between 1.5 and 4.35 degrees east.
    soundings = [(None, x / 2, y / 2, 50.0 * x) for x in range(13) for y in range(5)]
    soundings += [(None, 1.0, None, 10.0), (None, -2.0, 1.0, 200.0)]
    settings = {"cells_per_degree": 2, "waters": ((0, 9), (0, 9))}
    polygons = [
        *polygon(1, box(0, 0.2, 9, 1.7), layer="zone"),
        *polygon(2, box(2.1, 1.1, 2.4, 3), layer="land"),
        *polygon(
            3,
            box(1, 0, 3.3, 2),
            box(1.6, 0.6, 1.9, 0.9),
            layer="substrate",
            label="Mud",
        ),
        *polygon(4, box(3, 0, 3.8, 2), layer="substrate", label="Sand"),
    ]
    source = write_source(tmp_path, soundings=soundings, area_polygons=polygons)
    habitat_rings = collect_records(
        habitat.habitat_polygons(spark, source, tmp_path, **settings)
    )
    areas = {
        label: sum(ring["area_km2"] for ring in group)
        for label, group in group_by_key(habitat_rings, "label").items()
    }
    hole_km2 = box_km2(1.6, 0.6, 1.9, 0.9)
    assert areas == pytest.approx(
        {
            "Mud": box_km2(1.5, 0.2, 3.3, 1.7) - hole_km2 - box_km2(2.1, 1.1, 2.4, 1.7),
            "Sand": box_km2(3.3, 0.2, 3.8, 1.7),
            "Unmapped": box_km2(3.8, 0.2, 4.35, 1.7) + hole_km2,
        }
    )
    dissolved = [
        ("Mud", False),
        ("Mud", True),
        ("Sand", False),
        ("Unmapped", False),
        ("Unmapped", False),
    ]
    assert (
        sorted((ring["label"], ring["is_hole"]) for ring in habitat_rings) == dissolved
    )
    assert all(
        re.fullmatch(r"POLYGON \(\((\S+ \S+)(, \S+ \S+){2,}, \1\)\)", ring["outline"])
        for ring in habitat_rings
    )
    outline = collect_records(
        Workspace(spark, tmp_path).saved("depth_band_outline").orderBy("pos")
    )
    assert ring_area(
        [(vertex["x"], vertex["y"]) for vertex in outline]
    ) == pytest.approx(2.85 * 2)

    cell_counts = collect_by_key(
        habitat.habitat_area(spark, source, **settings), "label", value="n_cells"
    )
    assert cell_counts == {"Mud": 15, "Sand": 4, "Unmapped": 11}


def test_saved_polygons_exclude_holes_that_duplicate_an_exterior_ring(spark, tmp_path):
    polygons = [
        *polygon(1, box(0, 0, 9, 9), box(1, 1, 2, 2), box(5, 5, 6, 6)),
        *polygon(2, box(0.999995, 1, 1.999995, 2)),
        *polygon(3, box(5, 5, 6, 6), layer="another"),
    ]
    ring_areas_df = rings.polygon_ring_areas(
        spark, write_source(tmp_path, area_polygons=polygons), tmp_path
    )
    assert set(
        collect_by_key(ring_areas_df.filter("redundant"), "polygon_id", "ring_no")
    ) == {(1, 2)}
    saved_rows = collect_records(Workspace(spark, tmp_path).saved("area_polygons"))
    assert set(group_by_key(saved_rows, "polygon_id", "ring_no")) == {
        (1, 1),
        (1, 3),
        (2, 1),
        (3, 1),
    }


def test_contours_are_rebuilt_with_holes_and_islands(spark, tmp_path):
    contours = {
        5: box(0, 0, 9, 9),
        2: box(0, 1, 5, 5),
        3: box(2, 2, 3, 3),
        4: box(8, 8, 10, 10),
        1: box(6, 6, 7, 7),
    }
    polygons = [
        row
        for polygon_id, ring in contours.items()
        for row in polygon(polygon_id, ring, layer="contour")
    ]
    polygons += polygon(6, [(-9, -9), (40, -9), (-9, 40)], layer="contour")
    source = write_source(tmp_path, area_polygons=polygons)
    nesting_df = rings.contour_hole_nesting(spark, source, tmp_path, min_vertices=4)
    assert collect_by_key(nesting_df, "polygon_id", value="parent_id") == {
        1: 5,
        2: 5,
        3: 2,
        4: None,
        5: None,
    }
    saved_rows = collect_records(Workspace(spark, tmp_path).saved("contour_polygons"))
    assert set(
        group_by_key(saved_rows, "polygon_id", "ring_no", "is_hole", "source_id")
    ) == {
        (5, 1, False, 5),
        (5, 2, True, 1),
        (5, 3, True, 2),
        (3, 1, False, 3),
        (4, 1, False, 4),
    }


def test_clustering_recovers_and_labels_known_communities(spark):
    rng = np.random.default_rng(18)
    true_communities = {
        (1, "A-B-C"): (range(0, 12), (70, 25, 5)),
        (2, "C-B-A"): (range(12, 20), (0, 20, 80)),
        (3, "B-A-C"): (range(20, 25), (0, 9, 0)),
    }
    rows = [
        at(
            -134.2 + cell_x / 10,
            50,
            species_code=code,
            landed_kg=kg * rng.uniform(0.9, 1.1),
        )
        for x_range, weights in true_communities.values()
        for cell_x in x_range
        for code, kg in zip("ABC", weights)
    ]
    catch_df = table(
        spark,
        "merged_catch",
        [*rows, at(-134.2, 50, species_code="rare", landed_kg=1.0), at(-120, 50)],
    )
    cells = collect_by_key(
        communities.cluster_assemblages(
            communities.compute_cell_shares(catch_df), clusters=3
        ),
        "cell_x",
    )
    assert {
        cell_x: (row["cluster"], row["label"]) for cell_x, row in cells.items()
    } == {
        cell_x: community
        for community, (x_range, _) in true_communities.items()
        for cell_x in x_range
    }
    target_clusters_df = communities.cluster_assemblages(
        communities.compute_cell_shares(catch_df), clusters=3, target="C"
    )
    assert {row["cluster"]: row["label"] for row in target_clusters_df.collect()} == {
        1: "C-B-A",
        2: "A-B-C",
        3: "B-A-C",
    }
