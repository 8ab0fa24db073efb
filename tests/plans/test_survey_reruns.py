"""Test survey re-estimation: unstratified bootstraps, saved runs and single-year restratification."""

from itertools import product

import numpy as np
import pytest

from shoalmark.plans.survey import biomass, historical
from tests.rows import stratum_row, tow_row
from tests.shapes import box, polygon
from tests.support import group_by_key, collect_by_key, collect_records, write_source

ZONE = polygon(1, box(-135, 49, -125, 55), layer="zone")


def test_latest_unstratified_run_matches_exact_bootstrap_distribution(spark, tmp_path):
    catches = [(1, 10), (1, 30), (2, 100)]
    tows = [
        *(tow_row(kg, stratum_id=stratum) for stratum, kg in catches),
        tow_row(5, series_code=2),
    ]
    source = write_source(
        tmp_path, survey_sets=tows, survey_strata=[stratum_row(1), stratum_row(2)]
    )
    new_runs = [{}, {"stratified": False, "series": [1], "replicates": 4000}]
    runs = collect_by_key(
        biomass.survey_bootstrap_runs(spark, source, tmp_path, new_runs=new_runs),
        "series_code",
        "run",
    )
    assert {key: (row["run_no"], row["stratified"]) for key, row in runs.items()} == {
        (1, "first"): (1, True),
        (1, "last"): (2, False),
        (2, "first"): (1, True),
        (2, "last"): (1, True),
    }

    def estimate_biomass(resample):
        return sum(
            10 * np.mean([kg for tow_stratum, kg in resample if tow_stratum == stratum])
            for stratum in dict(resample)
        )

    estimates = [estimate_biomass(resample) for resample in product(catches, repeat=3)]
    actual = [
        runs[1, "last"][name]
        for name in ("biomass_t", "boot_mean", "boot_sd", "lower_t", "upper_t")
    ]
    assert actual == pytest.approx(
        [1200, np.mean(estimates), np.std(estimates), 100, 1300], rel=0.04
    )
    assert runs[1, "first"]["boot_sd"] == pytest.approx(100 / np.sqrt(2), rel=0.1)


def test_default_preparations_filter_tows_and_assign_strata(spark, tmp_path):
    tows = {
        1: tow_row(series_code=0, survey_year=1984),
        2: tow_row(series_code=0, survey_year=1965),
        3: tow_row(series_code=3, start_depth_m=40.0),
        4: tow_row(series_code=4, start_depth_m=300.0, end_depth_m=400.0),
        5: tow_row(
            series_code=4, start_depth_m=300.0, end_depth_m=400.0, survey_year=2006
        ),
        6: tow_row(series_code=4, survey_year=2014),
        7: tow_row(series_code=79, survey_year=1995),
        8: tow_row(series_code=79, survey_year=1995, lat_deg=48),
        9: tow_row(series_code=79, survey_year=1995, lat_deg=47),
    }
    sets = [{**tow, "set_id": set_id} for set_id, tow in tows.items()]
    source = write_source(
        tmp_path, survey_sets=sets, survey_strata=[stratum_row(1)], area_polygons=ZONE
    )
    tows_by_preparation = group_by_key(
        collect_records(historical.historical_survey_preps(spark, source)),
        "preparation",
    )
    assert {
        name: {row["set_id"]: row["stratum"] for row in rows}
        for name, rows in tows_by_preparation.items()
    } == {
        "gully_charters": {1: "120-184m"},
        "strait_ten_fathom_bands": {3: "37-55m"},
        "outer_bank_early_years": {4: "330-500m", 5: "330-500m"},
        "outer_bank_one_year_redrawn": {4: "200-330m", 5: "330-500m"},
        "triennial_national": {7: "55-184m"},
        "triennial_foreign": {8: "55-184m"},
        "triennial_total": {7: "55-184m", 8: "55-184m"},
    }
