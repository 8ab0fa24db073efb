from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from shoalmark.plans.survey import biomass, densities, historical, longline, tows
from tests.rows import SPECIES, stratum_row, tow_row
from tests.shapes import box, polygon
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_records,
    read_report_rows,
    table,
    write_source,
)


def test_tow_preparation_reports_data_quality_issues(spark, tmp_path):
    fast_tow = tow_row(speed_kmh=9.0)
    deep_tow = tow_row(sensor_depth_m=400.0, start_depth_m=300.0)
    sets = [fast_tow, deep_tow, tow_row(usability=9), tow_row(series_code=2)]
    source = write_source(tmp_path, survey_sets=sets, survey_strata=[stratum_row(1)])
    prepared_df = tows.survey_tow_prep(spark, source, tmp_path, series=[1])
    assert collect_by_key(prepared_df, "set_id", value="density") == {
        fast_tow["set_id"]: 100,
        deep_tow["set_id"]: 100,
    }
    assert [
        row["set_id"] for row in read_report_rows(tmp_path, "implausible_distances")
    ] == [str(fast_tow["set_id"])]
    assert [
        row["set_id"] for row in read_report_rows(tmp_path, "depths_outside_stratum")
    ] == [str(deep_tow["set_id"])]
    assert {
        row["usability"]: row["n_tows"]
        for row in read_report_rows(tmp_path, "tow_usability")
    } == {"1": "2", "9": "1"}

    tows.tow_restratification(spark, source, tmp_path, rules=["begin"])
    assert [
        row["set_id"] for row in read_report_rows(tmp_path, "tows_without_stratum")
    ] == [str(deep_tow["set_id"])]


def test_biomass_reports_dropped_tows_and_series_without_catch(spark, tmp_path):
    strata = [
        stratum_row(1),
        stratum_row(2, area_km2=None, grouping_code=1),
        stratum_row(3, area_km2=None),
    ]
    sets = [tow_row(stratum_id=stratum_id) for stratum_id in (1, 2, 3, 4)] + [
        tow_row(0, series_code=2)
    ]
    source = write_source(tmp_path, survey_sets=sets, survey_strata=strata)
    index_df = biomass.survey_biomass_index(spark, source, tmp_path)
    assert collect_by_key(index_df, "series_code", value="biomass_t") == {1: 200, 2: 0}
    assert [
        row["drop_reason"] for row in read_report_rows(tmp_path, "dropped_tows")
    ] == ["no area", "no stratum"]
    assert [
        row["series_code"] for row in read_report_rows(tmp_path, "series_without_catch")
    ] == ["2"]


def test_bootstrap_confidence_intervals_match_numpy_reference(spark, tmp_path):
    rng = np.random.default_rng(12)
    catches = {
        1: rng.gamma(0.6, 30, 40) * (rng.random(40) < 0.7),
        2: rng.gamma(2, 5, 15),
        3: np.array([8.0]),
    }
    sets = [
        tow_row(kg, stratum_id=stratum_id)
        for stratum_id, weights in catches.items()
        for kg in weights
    ]
    sets += [tow_row(0.3, survey_year=2006) for _ in range(7)] + [
        tow_row(0, survey_year=2007)
    ]
    source = write_source(
        tmp_path, survey_sets=sets, survey_strata=list(map(stratum_row, catches))
    )
    actual = collect_by_key(
        biomass.survey_biomass_bootstrap(spark, source, tmp_path, replicates=4000),
        "survey_year",
    )

    estimate = sum(10 * kg.mean() for kg in catches.values())
    replicates = sum(
        10 * rng.choice(kg, (100_000, len(kg))).mean(axis=1) for kg in catches.values()
    )
    influence = np.concatenate([(kg - kg.mean()) / len(kg) for kg in catches.values()])
    acceleration = np.sum(influence**3) / (6 * np.sum(influence**2) ** 1.5)
    bias = NormalDist().inv_cdf(np.mean(replicates < estimate))
    bca_levels = [
        NormalDist().cdf(bias + (bias + z) / (1 - acceleration * (bias + z)))
        for z in (-1.96, 1.96)
    ]
    reference_sd, row = replicates.std(), actual[2005]
    assert row["biomass_t"] == pytest.approx(estimate)
    assert (row["boot_mean"], row["boot_sd"]) == pytest.approx(
        (estimate, reference_sd), abs=0.06 * reference_sd
    )
    assert [row["lower_t"], row["upper_t"]] == pytest.approx(
        np.quantile(replicates, bca_levels), abs=0.3 * reference_sd
    )

    uncorrected_df = biomass.survey_biomass_bootstrap(
        spark, source, tmp_path, confidence=0.8, corrected=False
    )
    row = collect_by_key(uncorrected_df, "survey_year")[2005]
    assert [row["lower_t"], row["upper_t"]] == pytest.approx(
        np.quantile(replicates, [0.1, 0.9]), abs=0.2 * reference_sd
    )

    zero_variance = actual[2006]
    assert (
        zero_variance["boot_sd"] == 0
        and zero_variance["lower_t"]
        == zero_variance["upper_t"]
        == zero_variance["biomass_t"]
    )
    assert (
        set(actual) == {2005, 2006}
        and len(read_report_rows(tmp_path, "biomass_limits")) == 2
    )


def test_stratum_moments_report_ends_with_total_row(spark, tmp_path):
    sets = [tow_row(10), tow_row(0), tow_row(30, stratum_id=10)]
    strata = [stratum_row(1), stratum_row(2), stratum_row(10)]
    source = write_source(
        tmp_path, survey_sets=sets, survey_strata=strata, species_codes=SPECIES[:1]
    )
    densities.stratum_density_moments(spark, source, tmp_path)
    report_rows = read_report_rows(tmp_path, "stratum_moments", "survey_id=1")
    assert [(row["stratum"], row["n"]) for row in report_rows] == [
        ("1", "2"),
        ("2", "0"),
        ("10", "1"),
        ("Total", "3"),
    ]
    assert float(report_rows[-1]["biomass_t"]) == pytest.approx(350)


def test_allocates_more_tows_to_preferred_stratum(spark, tmp_path):
    sets = [
        tow_row(kg, stratum_id=stratum_id) for stratum_id in (1, 2) for kg in (0, 5, 20)
    ] + [tow_row(0, stratum_id=3)]
    strata = [stratum_row(stratum_id) for stratum_id in (1, 2, 3)]
    source = write_source(
        tmp_path, survey_sets=sets, survey_strata=strata, species_codes=SPECIES
    )
    allocation_df = densities.survey_tow_allocation(spark, source, preference={2: 9})
    assert collect_by_key(allocation_df, "stratum_id", value="n_optimal") == {
        1: 25,
        2: 75,
        3: 1,
    }


def test_historical_rules_filter_tows_restratify_and_derive_areas(spark, tmp_path):
    valid_tows = [tow_row(10), tow_row(30, start_depth_m=200.0)]
    dropped_by_reason = {
        "area": tow_row(lat_deg=47),
        "depth": tow_row(start_depth_m=300.0),
        "vessel": tow_row(vessel_id=None),
        "year": tow_row(survey_year=1999),
    }
    source = write_source(
        tmp_path,
        survey_sets=[*valid_tows, *dropped_by_reason.values(), tow_row(series_code=2)],
        survey_strata=[
            stratum_row(1, area_km2=None),
            stratum_row(2, survey_id=2, grouping_code=1),
        ],
        area_polygons=polygon(1, box(-135, 49, -125, 55), layer="zone"),
    )
    base_rule = {
        "series_code": 1,
        "depth_breaks_m": (100, 200, 300),
        "skip_years": [1999],
        "waters": "national",
    }
    rules = {
        "borrowed": {**base_rule, "known_vessel_only": True},
        "given": {**base_rule, "vessels": [1], "areas_km2": (7, 8)},
    }
    result_df = historical.historical_survey_preps(
        spark, source, tmp_path, preparations=rules
    )

    # Each depth band gets half the recorded stratum area; three of the four shallow tows are in national waters.
    assert collect_by_key(result_df, "preparation", "stratum", value="area_km2") == {
        ("borrowed", "100-200m"): 375,
        ("borrowed", "200-300m"): 500,
        ("given", "100-200m"): 7,
        ("given", "200-300m"): 8,
    }
    drop_reasons = [
        (row["preparation"], row["drop_reason"])
        for row in read_report_rows(tmp_path, "historical_dropped_tows")
    ]
    assert sorted(drop_reasons) == list(product(rules, dropped_by_reason))
    assert float(
        read_report_rows(tmp_path, "historical_biomass_index")[0]["biomass_t"]
    ) == pytest.approx(187.5)
    with pytest.raises(ValueError, match="ascending"):
        historical.SeriesRule(1, (200, 100))


def test_leading_hooks_are_ordered_by_hook_number_then_array_position(spark):
    hook_values = [
        (1, 30, 2),
        (2, 1, 7),
        (1, 5, 0),
        (1, 9, 6),
        (1, 9, 1),
        (None, 1, 2),
        (1, None, 2),
    ]
    hooks = [
        dict(zip(("skate_no", "hook_no", "yield_code"), hook)) for hook in hook_values
    ]
    sets_df = table(
        spark,
        "survey_sets",
        [tow_row(gear_code=5, hooks=[*hooks, None], bait_code=4), tow_row(gear_code=5)],
    )
    counts_df = longline.count_hooks_per_skate(sets_df, leading=2)
    assert [
        list(row.values())[1:] for row in collect_records(counts_df.orderBy("skate_no"))
    ] == [
        [1, 4, 4, 3, 1, 1, 0, 4],
        [2, 1, 0, 0, 0, 0, 0, 4],
    ]
    assert "Window" not in get_physical_plan(counts_df)


def test_longline_trend_bootstrap_matches_exact_distribution(spark):
    counts_by_year = {2010: [1, 2, 8], 2011: [4, 4], 2015: [1, 16, 32, 0]}

    def make_set(year, species, n):
        hooks = [{"species_code": species}] * n + [{"species_code": None}]
        return tow_row(
            gear_code=5,
            survey_year=year,
            station="a",
            effective_skates=2.0,
            hooks=hooks,
        )

    sets = [
        make_set(year, "442", n)
        for year, counts in counts_by_year.items()
        for n in counts
    ] + [make_set(2010, "614", 3)]
    rates_df = longline.compute_set_catch_rates(
        table(spark, "survey_sets", sets), zeros=False
    )
    [trend] = collect_records(longline.bootstrap_trend(rates_df, replicates=3000))
    resamples = product(
        *(np.log2([n / 2 for n in counts if n]) for counts in counts_by_year.values())
    )
    slopes = np.array(
        [np.polyfit(list(counts_by_year), resample, 1)[0] for resample in resamples]
    )
    assert (trend["species_code"], trend["n_years"]) == ("442", 3)
    assert trend["slope_mean"] == pytest.approx(slopes.mean(), abs=0.07 * slopes.std())
    assert trend["slope_sd"] == pytest.approx(slopes.std(), rel=0.07)
    assert (trend["change_low"], trend["change_high"]) == pytest.approx(
        (2 ** slopes.min() - 1, 2 ** slopes.max() - 1)
    )
