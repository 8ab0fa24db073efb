"""Catch reconstruction tests against hand calculations: in major area 5 the trawl gamma is 0.25 and delta is 0.1."""

from datetime import date

import pytest

from shoalmark.plans.catch.events import catch_event_extract
from shoalmark.plans.reconstruction import modern, runs
from shoalmark.plans.reconstruction.scenario import REPORTED_FROM, Scenario
from shoalmark.plans.reconstruction.supplements import (
    densify_series,
    supplement_targets,
)
from shoalmark.sources import MissingColumnsError, Workspace
from tests.rows import SPECIES, catch_row, history_row
from tests.support import collect_by_key, read_report_rows, table, write_source


def tow(year, species_t, other_t, discard_t=0.0, **overrides):
    weights = {"landed_kg": 1000.0 * species_t, "discarded_kg": 1000.0 * discard_t}
    species_row = catch_row(best_date=date(year, 6, 1), **weights, **overrides)
    return [
        species_row,
        {
            **species_row,
            "species_code": "418",
            "landed_kg": 1000.0 * other_t,
            "discarded_kg": None,
        },
    ]


CATCH_ROWS = [
    *tow(1990, 5, 35),
    *tow(1993, 1, 7),
    *tow(2000, 6, 6, discard_t=1),
    *tow(2000, 4, 24, gear="MIDWATER TRAWL", locality_code=2, database_name="FLEETOPS"),
    *tow(2008, 7, 0, discard_t=2),
    *tow(2008, 50, 0, locality_code=8),
    *tow(1990, 2, 18, major_code="09", minor_code="35"),
    *tow(2000, 1, 1, major_code="09", minor_code="35"),
    *tow(2008, 3, 0, major_code="09", minor_code="34"),
]
HISTORY_ROWS = [
    history_row(catch_year=1920, fishery="combined", catch_kg=400_000.0),
    history_row(catch_kg=80_000.0),
    history_row(catch_kg=30_000.0, source_name="returns", species_code="396"),
    history_row(catch_kg=20_000.0, nation="US", merge_rule="add"),
]

# Scenario name -> (settings, affected trawl (year, major) key, expected tonnes landed).
SCENARIOS = {
    "base": ({}, (1960, 5), 25),
    "domestic": ({"foreign_nations": ()}, (1960, 5), 20),
    "automatic": ({"reported_from": None}, (1993, 5), 1),
    "books": (
        {
            "supplemental_history": "catch_history",
            "reported_from": {**REPORTED_FROM, 1: 1956},
        },
        (1960, 5),
        35,
    ),
    "bottom": (
        {"reference_gears": {1: (1,)}, "gamma_method": "geometric"},
        (1960, 5),
        50,
    ),
    "listed": ({"reference_areas": "grounds"}, (1960, 5), 100 / 7),
    "by_event": ({"gamma_method": "event_ratio"}, (1960, 5), 100 * (1 / 2 + 1 / 7) / 2),
    "overlap": ({"database_overlap": "largest"}, (2000, 5), 6),
    "seamounts": ({"keep_seamounts": True}, (2008, 5), 57),
    "experiment": ({"keep_experiment": False}, (1990, 9), 1),
    "boundary": ({"move_boundary_grounds": True}, (2008, 7), 3),
    "other": ({"species": "418"}, (1960, 5), 75),
    "against_others": ({"rockfish_total": "orf"}, (1960, 5), 100 / 3),
}


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "in"
    write_source(
        folder,
        merged_catch=CATCH_ROWS,
        catch_history=HISTORY_ROWS,
        species_codes=SPECIES,
        landing_slips=[],
    )
    (folder / "grounds.csv").write_text(
        "species_code,major,minor,locality\n396,5,11,2\n418,5,11,1\n"
    )
    return str(folder)


def test_interrupted_run_resumes_from_saved_stages(
    spark, source, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(runs, "splice", raise_interrupted)
        runs.catch_reconstruction(spark, source, tmp_path)
    write_source(tmp_path / "in", merged_catch=[], catch_history=[])
    monkeypatch.setattr(modern, "merge_sources", raise_interrupted)
    series = collect_by_key(
        runs.catch_reconstruction(spark, source, tmp_path), "year", "major", "fid"
    )

    assert len(series) == (2008 - 1917) * 8 * 6
    expected = {
        1920: (10, 0),
        1960: (25, 2.5),
        1990: (10, 1),
        2000: (10, 1),
        2008: (7, 2),
    }
    for year, (landed, discard) in expected.items():
        for fid in (1, 10):
            assert list(series[year, 5, fid].values())[3:] == pytest.approx(
                [landed, discard, landed + discard]
            )
    assert {
        row["major"]: float(row["1"]) for row in read_report_rows(tmp_path, "gamma")
    }["5"] == 0.25
    assert float(read_report_rows(tmp_path, "catch_by_area", "fid=10")[-1]["5A"]) == 9
    assert (
        len(read_report_rows(tmp_path, "lambda")) == 16
        and len(read_report_rows(tmp_path, "unbalanced_gear_shares")) == 8
    )
    _, metadata = next(Workspace(spark, tmp_path).versions("run_settings"))
    assert metadata["settings"]["reference_years"] == [1997, 2005]


def test_refreshing_extract_recomputes_downstream_stages(spark, source, tmp_path):
    runs.catch_reconstruction(spark, source, tmp_path)
    write_source(tmp_path / "in", merged_catch=[*CATCH_ROWS, *tow(2009, 4, 0)])
    catch_event_extract(spark, source, tmp_path, refresh=True)
    series = collect_by_key(
        runs.catch_reconstruction(spark, source, tmp_path),
        "year",
        "major",
        "fid",
        value="landed",
    )
    assert series[2009, 5, 1] == 4
    assert len(list(Workspace(spark, tmp_path).versions("history"))) == 1


def test_each_scenario_produces_expected_landings(spark, source, tmp_path):
    scenarios = {name: settings for name, (settings, *_) in SCENARIOS.items()}
    results_df = runs.reconstruction_sensitivity_runs(
        spark, source, tmp_path, scenarios
    )
    trawl_rows = collect_by_key(
        results_df.where("fid = 1"), "scenario", "year", "major"
    )
    actual = {
        name: trawl_rows[(name, *key)]["landed"]
        for name, (_, key, _) in SCENARIOS.items()
    }
    assert actual == pytest.approx(
        {name: landed for name, (*_, landed) in SCENARIOS.items()}
    )
    assert trawl_rows["domestic", 1960, 5]["change"] == pytest.approx(-0.2)
    assert trawl_rows["other", 1960, 5]["change"] is None


def test_source_schemas_and_settings_are_validated_before_processing(
    spark, source, tmp_path
):
    table(spark, "catch_history", HISTORY_ROWS).drop("nation").toPandas().to_parquet(
        f"{source}/catch_history.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="catch_history lacks required columns: nation"
    ):
        runs.catch_reconstruction(spark, source, tmp_path)
    assert not (tmp_path / "catch_event_extract").exists()
    with pytest.raises(ValueError, match="gamma_method"):
        Scenario(gamma_method="median")
    with pytest.raises(ValueError, match="each of the fisheries"):
        Scenario(discard_years={1: (1954, 1995)})


def test_supplemental_targets_fill_only_missing_years(spark):
    majors = (1, 3, 4, 5, 6, 7, 8, 9)
    rows = [(2000, major, 2, 9.0 if major == 9 else 1.0) for major in majors] + [
        (1999, 1, 2, 5.0)
    ]
    series_df = densify_series(
        table(spark, "year int, major int, fid int, target double", rows)
    )
    coastwide_df = table(
        spark,
        "year int, fid int, tonnes double",
        [(1990, 2, 32.0), (1999, 2, 99.0), (2030, 2, 99.0)],
    )
    filled = supplement_targets(series_df, coastwide_df).where(
        "year <> 2000 AND target <> 0"
    )
    filled = collect_by_key(filled, "year", "major", value="target")
    assert filled == pytest.approx(
        {(1999, 1): 5, **{(1990, major): 18 if major == 9 else 2 for major in majors}}
    )
