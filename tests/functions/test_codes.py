from shoalmark.functions import areas, fleet, rules
from shoalmark.functions.geometry import is_in_polygon

AREA_CODES_SCHEMA = "major int, minor int, locality int"


def test_mixed_sectors_are_resolved_by_gear(evaluate):
    cases = {
        (" k/zn", "Longline "): 5,
        ("K/L", "HOOK AND LINE"): 2,
        ("K/ZN", "trap"): 3,
        ("K/L", "BOTTOM TRAWL"): 0,
        ("HALIBUT", "TRAP"): 2,
        ("UNLISTED", "TRAP"): 0,
        (None, None): 0,
    }
    assert evaluate(
        fleet.fishery_number(), "fishery_sector string, gear string", list(cases)
    ) == list(cases.values())


def test_foreign_fleets_map_to_domestic_fishery_by_gear(evaluate):
    rows = [(9, gear) for gear in range(6)] + [(4, 1)]
    assert evaluate(fleet.domestic_fishery(), "fid int, gear_no int", rows) == [
        0,
        1,
        3,
        1,
        5,
        2,
        4,
    ]


def test_null_area_codes_do_not_match_seamounts(evaluate):
    area_codes = [(9, 31, 10), (9, 31, None), (None, None, None), (9, 31, 11)]
    assert evaluate(areas.is_on_seamount(), AREA_CODES_SCHEMA, area_codes) == [
        True,
        False,
        False,
        False,
    ]
    assert evaluate(areas.seamount_name(), AREA_CODES_SCHEMA, area_codes) == [
        "Bowie",
        None,
        None,
        None,
    ]


def test_stock_mapping_is_species_specific(evaluate):
    cases = {
        ("396", 7, 2): "5C",
        ("440", 7, 2): "5CD",
        ("228", 1, 12): "5AB",
        ("228", 1, 13): "4B",
        ("222", 1, 12): "4B",
        ("614", 10, 33): "AK",
        ("ZAA", 7, 2): "UNK",
        ("396", None, None): "UNK",
    }
    schema = "species_code string, major int, minor int"
    assert evaluate(areas.species_stock(), schema, list(cases)) == list(cases.values())


def test_group_label_uses_first_matching_group(evaluate):
    assert evaluate(
        rules.group_label("m", [(3, 4), (4, 5)]), "m int", [3, 4, 9, None]
    ) == ["3+4", "4+5", "", ""]
    label_expr = rules.field_group_label(
        {"m": [(3, 4), (7, 8)], "g": [("GS",), ("MR",)]}
    )
    assert evaluate(
        label_expr, "m int, g string", [(7, "MR"), (6, "MR"), (6, None)]
    ) == ["m-7+8", "g-MR", ""]


def test_is_in_polygon_includes_boundary(evaluate):
    concave_polygon = [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]
    inside = [(1.0, 1.0), (2.0, 0.0), (4.0, 4.0), (3.0, 3.0), (2.0, 2.0), (1.0, 2.0)]
    outside = [(2.0, 3.0), (-1.0, 2.0), (-1.0, 4.0), (5.0, 0.0), (None, 1.0)]
    actual = evaluate(
        is_in_polygon("x", "y", concave_polygon), "x double, y double", inside + outside
    )
    assert actual == [True] * len(inside) + [False] * len(outside)
