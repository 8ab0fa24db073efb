"""Tests for catch reconstruction, per step and end to end with landing slips, line fisheries and unknown codes."""

from datetime import date

import pytest

from shoalmark.plans.reconstruction.runs import (
    STANDARD_SCENARIOS,
    reconstruction_sensitivity_runs,
)
from tests.rows import SPECIES, catch_row, history_row
from tests.support import collect_by_key, write_source

SECTORS = {
    0: None,
    1: "GROUNDFISH TRAWL",
    2: "HALIBUT",
    3: "SABLEFISH",
    4: "LINGCOD",
    5: "ZN",
}


def make_event_rows(year, fid, tonnes_by_species, discard_t=0, **overrides):
    """Build one event's catch rows from landed tonnes by species, with ``discard_t`` tonnes of species 396 discarded."""
    base_row = catch_row(
        best_date=date(year, 6, 1), fishery_sector=SECTORS[fid], **overrides
    )
    return [
        {
            **base_row,
            "species_code": code,
            "landed_kg": 1000.0 * t,
            "discarded_kg": 1000.0 * discard_t * (code == "396"),
        }
        for code, t in tonnes_by_species.items()
    ]


def slip(year, gear, species, tonnes, **overrides):
    """Build a landing slip row, in major area 5 by default."""
    codes = {
        "slip_year": year,
        "area_code": 11,
        "gear_code": gear,
        "species_code": species,
    }
    return {
        "slip_id": 1,
        **codes,
        "weight": float(tonnes),
        "weight_unit": " met",
        **overrides,
    }


def test_assigns_fishery_and_area_to_slips(run):
    slips = [
        slip(1951, 30, "614", 8),
        slip(1951, 30, "396", 2),
        slip(1951, 30, "396", 1, utilization_code=6),
    ]
    slips += [
        slip(1951, 86, "418", 5, area_code=21),
        slip(1951, 86, "396", 9, weight_unit="BOX"),
    ]
    expected = [
        (1951, 0, 11, 0, 30, "614", 8000, 2),
        (1951, 0, 21, 0, 86, "418", 5000, 3),
    ]
    assert run("slip_target_fishery", landing_slips=slips) == expected
    assert run("slip_catch_extract") == [
        (1951, 3, 3, 0, 0, 5000, 0),
        (1951, 5, 2, 2000, 1000, 0, 8000),
    ]
    assert run("district_area_shares") == [
        ("D3", 3, 5000, 0.3125),
        ("D3", 5, 11000, 0.6875),
    ]
    assert [row[4:] for row in run("slip_period_totals")] == [
        ("396", 2, 3),
        ("614", 1, 8),
        ("418", 1, 5),
    ]


def test_overlapping_history_sources_are_reconciled_by_total(run):
    history_rows = [
        history_row(catch_kg=3000.0),
        history_row(source_name="returns", species_code="396", catch_kg=2000.0),
    ]
    history_rows.append(history_row(merge_rule="add"))
    assert run("history_source_merge", catch_history=history_rows) == [
        (1960, 5, "CA", "trawl", 2, 4, 4)
    ]


def test_combined_rockfish_catch_is_split_using_other_years(run):
    catches = [
        (1960, "396", 3),
        (1960, "418", 1),
        (1961, "396", 12),
        (1961, "418", 4),
        (1962, "418", 8),
    ]
    history_rows = [
        history_row(catch_year=year, species_code=code, catch_kg=1000.0 * t)
        for year, code, t in catches
    ]
    assert run("history_rockfish_split", catch_history=history_rows)[-1] == (
        "CA",
        1962,
        5,
        -2,
        1,
        6,
        2,
        8,
        True,
    )


def test_allocates_unknown_areas_before_unknown_fisheries(run):
    catches = [
        (1, "05", 2),
        (1, "06", 1),
        (1, "07", 1),
        (2, "05", 1),
        (5, "05", 3),
        (1, "00", 4),
        (0, "05", 16),
    ]
    rows = [
        row
        for fid, major, t in catches
        for row in make_event_rows(2000, fid, {"396": t}, major_code=major)
    ]
    tabulated = run(
        "modern_catch_tabulation",
        merged_catch=rows,
        landing_slips=[slip(2000, 30, "396", 10)],
    )
    assert len(tabulated) == 40 and ("logs", 2000, 0, 1, "trf", 4) in tabulated
    allocated = [
        row[2:4] + row[5:]
        for row in run("unknown_code_allocation")
        if (row[0], row[4]) == ("logs", "landed")
    ]
    assert allocated == [(5, 1, 12), (5, 2, 3), (5, 5, 9), (6, 1, 2), (7, 1, 2)]
    assert [row[1:4] for row in run("modern_source_merge")] == [
        (5, 1, 12),
        (5, 2, 3),
        (5, 5, 10),
        (6, 1, 2),
        (7, 1, 2),
    ]


def test_event_ratio_depth_stratified_and_running_mean_gamma(run):
    rows = [
        row for _ in range(10) for row in make_event_rows(2000, 1, {"396": 1, "418": 1})
    ]
    rows += [
        row
        for _ in range(10)
        for row in make_event_rows(2000, 1, {"418": 6}, depth_m=350.0)
    ]
    rows += make_event_rows(2010, 1, {"396": 1, "418": 1})
    assert run("event_ratio_gamma", merged_catch=rows, landing_slips=[]) == [
        (5, 1, 20, 0.5, 0.5, 0, 0.25)
    ]
    assert [row for row in run("depth_stratified_gamma") if row[2]] == [
        (5, 1, 20, 0.25)
    ]
    assert run("running_gamma_means") == [
        (5, 2000, 0.125, 1, 0.125),
        (5, 2010, 0.5, 2, 0.25),
    ]


def test_reconstructs_line_and_trap_fisheries(run):
    # In the reference year gamma is 1/2, 1/4, 1/10 and 1/5 for fids 2 to 5, and beta is 1/4, 1, 1/4 and 1/2.
    # Delta (the discard ratio) is 1/20 of halibut landings for fid 2, and 1/2 of species 396 landings for fid 5.
    rows = [
        *make_event_rows(2000, 2, {"396": 1, "418": 1, "614": 20}, discard_t=1),
        *make_event_rows(2000, 3, {"396": 1, "418": 3}),
        *make_event_rows(2000, 4, {"396": 1, "418": 9}),
        *make_event_rows(2000, 5, {"396": 2, "418": 8}, discard_t=1),
        *make_event_rows(1990, 2, {"418": 2}),
        *make_event_rows(2008, 0, {"396": 10}),
    ]
    slips = [
        slip(1990, 30, "614", 40),
        slip(1990, 30, "418", 6),
        slip(1990, 36, "396", 6),
    ]
    history_rows = [
        history_row(catch_year=1920, fishery="combined", catch_kg=80_000.0),
        history_row(fishery="h&l", catch_kg=40_000.0),
        history_row(fishery="trap", catch_kg=8000.0, nation="US"),
    ]
    series = run(
        "catch_reconstruction",
        merged_catch=rows,
        landing_slips=slips,
        catch_history=history_rows,
    )
    actual = {
        (year, fid): (landed, discard)
        for year, _, fid, landed, discard, total in series
        if total and fid < 10
    }
    expected = {
        1920: {2: (9, 0), 4: (1.8, 0), 5: (7.2, 0)},
        1960: {2: (5, 0), 3: (2, 0), 4: (1, 0), 5: (4, 0)},
        1990: {2: (4, 2), 5: (6, 3)},
        2000: {2: (1, 1), 3: (1, 0), 4: (1, 0), 5: (2, 1)},
        2008: {2: (2, 0), 3: (2, 0), 4: (2, 0), 5: (4, 0)},
    }
    assert actual == {
        (year, fid): tonnes
        for year, fisheries in expected.items()
        for fid, tonnes in fisheries.items()
    }
    gear_split = [row[2:] for row in run("early_gear_split") if row[:2] == (1920, 5)]
    assert gear_split == [
        (1, 0.1, 8, 0),
        (2, 0.225, 18, 9),
        (3, 0, 0, 0),
        (4, 0.225, 18, 1.8),
        (5, 0.45, 36, 7.2),
    ]


def test_depth_core_grounds_and_boundary_sensitivity_scenarios(spark, tmp_path):
    rows = [
        row
        for _ in range(10)
        for row in make_event_rows(2000, 1, {"396": 9, "418": 9}, discard_t=0.9)
    ]
    rows += [
        row
        for _ in range(10)
        for row in make_event_rows(
            2000, 1, {"396": 1, "418": 9}, depth_m=350.0, locality_code=2
        )
    ]
    rows += make_event_rows(2008, 1, {"396": 3}, longitude=-131.0, latitude=52.0)
    history_rows = [history_row(catch_kg=140_000.0)]
    source = write_source(
        tmp_path,
        merged_catch=rows,
        catch_history=history_rows,
        species_codes=SPECIES,
        landing_slips=[],
    )
    expected = {
        ("base", 1960, 5): 50 * 1.09,
        ("depth_stratified", 1960, 5): 42 * 1.05,
        ("core_grounds_and_gear", 1960, 5): 70 * 1.09,
        ("boundary_moved", 2008, 7): 3,
        ("base", 2008, 7): 0,
    }
    scenarios = {name: STANDARD_SCENARIOS[name] for name, _, _ in expected}
    results_df = reconstruction_sensitivity_runs(
        spark, source, scenarios=scenarios
    ).filter("fid = 1")
    totals = collect_by_key(results_df, "scenario", "year", "major", value="total")
    assert {key: totals[key] for key in expected} == pytest.approx(expected)
