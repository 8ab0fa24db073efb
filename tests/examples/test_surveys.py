"""Tests for the trawl survey, longline survey, net sensor and posterior draw jobs."""

from datetime import date, datetime, timedelta

from shoalmark.sources import Workspace
from tests.rows import stratum_row, tow_row
from tests.shapes import box, polygon
from tests.support import read_report_rows


def test_survey_trend_and_summaries_when_catch_quadruples(run):
    tows = [tow_row(10, set_id=1), tow_row(40, set_id=2, survey_year=2007, lat_deg=48)]
    tows[1]["catches"].append({"species_code": "614", "weight_kg": 10.0})
    zone = polygon(1, box(-135, 49, -125, 55), layer="zone")
    trend = run(
        "survey_index_trend",
        survey_sets=tows,
        survey_strata=[stratum_row(1)],
        area_polygons=zone,
    )
    assert trend == [(1, 2, 2005, 2007, 400, 1, 1, 3)]
    densities = [
        (1, "396", 1, 10, 0, 100),
        (1, "418", 1, 0, 0, 0),
        (2, "396", 1, 40, 0, 400),
        (2, "418", 1, 0, 0, 0),
    ]
    assert run("survey_catch_matrix") == densities
    assert run("survey_tows_by_country") == [
        (1, 2005, "national", 1, 1, 10),
        (1, 2007, "foreign", 1, 1, 40),
    ]
    assert run("survey_activity")[0] == (
        1,
        1,
        2005,
        date(2005, 7, 1),
        date(2005, 7, 1),
        1,
        1,
        1,
    )
    composition = [row for row in run("survey_bycatch_composition") if row[2]]
    assert composition == [
        (2005, "target", 0.01, 1),
        (2007, "flatfish", 0.01, 0.2),
        (2007, "target", 0.04, 0.8),
    ]


def test_series_name_uses_words_common_to_survey_descriptions(run):
    descriptions = {1: "2005 Sound Synoptic Survey", 2: "Sound  Trawl Survey 2003"}
    strata = [
        stratum_row(survey_id, survey_id=survey_id, survey_desc=desc)
        for survey_id, desc in descriptions.items()
    ]
    strata.append(
        stratum_row(3, survey_id=3, series_code=0, survey_desc="1984 charter")
    )
    expected = [(1, 2, "Sound Survey (2003-2005)"), (1003, 1, "1984 charter")]
    assert run("survey_series_catalog", survey_strata=strata) == expected


def test_longline_trend_excludes_stations_that_never_caught_species(
    spark, run, tmp_path
):
    hauls = [
        (2010, "a", 2),
        (2010, "b", 0),
        (2010, "never", 0),
        (2012, "a", 4),
        (2012, "b", 16),
    ]
    hooks = [{"species_code": "442"}]
    survey_sets = [
        tow_row(
            gear_code=5,
            survey_year=year,
            station=station,
            effective_skates=2.0,
            hooks=hooks * n,
        )
        for year, station, n in hauls
    ]
    expected = [("442", 2010, 2, 0.5, 0, 1, 1, 3), ("442", 2012, 2, 0, 2, 1, 1, 3)]
    assert run("longline_station_trend", survey_sets=survey_sets) == expected
    assert Workspace(spark, tmp_path).saved("longline_catch_rates").count() == 4


def test_sensor_depth_profiles_and_downsampling(run, tmp_path):
    timestamps = [
        datetime(2005, 7, 1) + timedelta(seconds=second) for second in range(30)
    ]
    readings = [
        ("f", 1, ts, 2, 9.5 if i < 20 else 10.5) for i, ts in enumerate(timestamps)
    ]
    readings += [("f", 1, ts, 1, float(i)) for i, ts in enumerate(timestamps)]
    profile = [
        row[2:5] for row in run("sensor_depth_profiles", sensor_readings=readings)
    ]
    assert profile == [(10, 20, 10), (11, 10, 24.5)]
    assert run("sensor_file_thinning") == [
        ("f", 30, timestamps[14], 2, 9.5),
        ("f", 60, timestamps[29], 2, 10.5),
    ]
    assert sorted(
        row["line_no"] for row in read_report_rows(tmp_path, "thinned_readings")
    ) == ["30", "60"]


def test_ranks_stocks_by_median_growth_rate(run):
    estimates = {"north": [0.0, 2.0, float("nan")], "south": [0.5]}
    draws = [
        (1, stock, 1, "k", None, value)
        for stock, values in estimates.items()
        for value in values
    ]
    expected = [
        ("k", "north", 2, 0.1, 0.5, 1, 1.5, 1.9, 2),
        ("k", "south", 1, 0.5, 0.5, 0.5, 0.5, 0.5, 1),
    ]
    assert run("growth_parameter_comparison", posterior_draws=draws) == expected
