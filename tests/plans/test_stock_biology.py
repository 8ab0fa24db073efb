"""Test age composition, maturity and ageing error by stock and subset against hand-calculated results."""

from datetime import date

import pytest

from shoalmark.plans.biology import ageing_error, ages, labels, maturity_subsets
from tests.rows import catch_row, fish_row, sample_row, stratum_row, tow_row
from tests.shapes import box, polygon
from tests.support import (
    collect_by_key,
    collect_records,
    read_report_rows,
    write_source,
)

IN_BOUNDARY_REGION = {"longitude": -131.0, "latitude": 52.0}


def test_age_composition_is_weighted_by_catch_per_stock_and_gear(spark, tmp_path):
    samples = [
        sample_row(1),
        sample_row(2, sample_date=date(2000, 12, 1), gear_code=6),
        sample_row(3, bio_trip_id=1, major=9, gear_code=None, **IN_BOUNDARY_REGION),
        sample_row(4, major=3),
        sample_row(5, major=None),
    ]
    fish = [
        fish_row(1, age=10),
        fish_row(2, age=20),
        fish_row(3, age=30),
        fish_row(4, age=2),
        fish_row(5, age=9),
    ]
    catch = [
        catch_row(landed_kg=2000.0),
        catch_row(landed_kg=1000.0, gear=None),
        catch_row(landed_kg=9000.0, **IN_BOUNDARY_REGION),
    ]
    source = write_source(
        tmp_path, bio_samples=samples, specimens=fish, merged_catch=catch
    )
    actual = collect_by_key(
        ages.stock_age_composition(spark, source, tmp_path),
        "stock",
        "gear",
        "age",
        value="proportion",
    )
    assert actual == pytest.approx(
        {
            ("5AB", "all", 10): 0.75,
            ("5AB", "all", 20): 0.25,
            ("5AB", "bottom trawl", 10): 1,
            ("5AB", "midwater trawl", 20): 1,
            ("5C", "all", 30): 1,
        }
    )
    assert [float(row["f10"]) for row in read_report_rows(tmp_path, "stock_ages")] == [
        0.75,
        1,
        0,
        0,
    ]
    assert [
        row["fishery_t"] for row in read_report_rows(tmp_path, "stock_age_sampling")
    ] == ["3.0", "", "2.0", "", "9.0"]

    pooled_df = ages.stock_age_composition(
        spark,
        source,
        areas={"north": (5, 7)},
        gears={"any": (None, None)},
        period_days=366,
        unit="sample",
    )
    assert collect_by_key(pooled_df, "age", value="proportion") == pytest.approx(
        {10: 1 / 3, 20: 1 / 3, 30: 1 / 3}
    )


def test_yearly_adult_check_ignores_filtered_out_specimens(spark, tmp_path):
    fish = [fish_row(1, age=2), fish_row(1, age=30, sex=0), fish_row(2, age=30)]
    samples = [sample_row(1), sample_row(2, trip_type=2)]
    source = write_source(
        tmp_path, bio_samples=samples, specimens=fish, merged_catch=[]
    )
    assert collect_records(ages.commercial_age_composition(spark, source)) == []


def test_survey_ages_are_weighted_by_density_and_area_within_each_stock(
    spark, tmp_path
):
    tows = [
        tow_row(set_id=set_id, stratum_id=2 if set_id == 3 else 1)
        for set_id in (1, 2, 3, 4)
    ]
    samples = [
        sample_row(n, set_id=n, trip_type=2, catch_kg=30.0 if n == 1 else 10.0)
        for n in (1, 2, 3)
    ]
    samples.append(sample_row(4, set_id=4, trip_type=2, major=9))
    strata = [stratum_row(1), stratum_row(2, area_km2=2000.0)]
    fish = [fish_row(sample_id, age=10 * sample_id) for sample_id in (1, 2, 3, 4)]
    source = write_source(
        tmp_path,
        bio_samples=samples,
        specimens=fish,
        survey_sets=tows,
        survey_strata=strata,
    )
    by_stock_df = ages.survey_age_composition(spark, source, tmp_path, by=["stock"])
    actual = collect_by_key(by_stock_df, "stock", "age", value="proportion")
    assert actual == pytest.approx(
        {("5AB", 10): 0.375, ("5AB", 20): 0.125, ("5AB", 30): 0.5, ("5DE", 40): 1}
    )
    assert [float(row["f30"]) for row in read_report_rows(tmp_path, "survey_ages")] == [
        0.5,
        0,
    ]
    assert [
        float(row["mean_density"])
        for row in read_report_rows(tmp_path, "survey_age_sampling")
    ] == [200, 100, 1000]


def test_boundary_adjustment_reassigns_only_two_species(spark, tmp_path):
    species_codes = {1: "396", 2: "440", 3: "405", 4: "418"}
    samples = [
        sample_row(n, species_code=code, major=9, minor=35, **IN_BOUNDARY_REGION)
        for n, code in species_codes.items()
    ]
    samples += [sample_row(5, species_code="225"), sample_row(6, minor=11, locality=8)]
    vertices = [
        row
        for key in (8, 7)
        for row in polygon(
            key, box(-132, 52, -130, 53), layer="locality", label=f"L{key}"
        )
    ]
    fish = [fish_row(n, specimen_id=n) for n in range(1, 7)]
    source = write_source(
        tmp_path, bio_samples=samples, specimens=fish, area_polygons=vertices
    )
    actual = collect_by_key(
        labels.specimen_area_labels(spark, source, tmp_path), "specimen_id"
    )
    assert {key: tuple(row.values())[2:] for key, row in actual.items()} == {
        1: ("5EN", "", 7, "L7", 7, "5C"),
        2: ("5EN", "", 7, "L7", 7, "5CD"),
        3: ("5EN", "", 7, "L7", 9, "5E"),
        4: ("5EN", "", 7, "L7", 9, "UNK"),
        5: ("5AB", "GS", None, "", 5, "OFFS"),
    }
    assert len(list(tmp_path.glob("labelled_specimens/*/stock=*"))) == 5


def test_maturity_subset_fits_recover_known_logistic_curve(spark, tmp_path):
    # The odds of maturity triple with each bin, with 50% maturity at 100 cm and 10 years.
    mature_counts = {-2: 2, -1: 5, 0: 10, 1: 15, 2: 18}
    fish = [
        fish_row(
            1,
            length_mm=1000.0 + 20 * offset,
            age=10 + offset,
            maturity=3 if i < n_mature else 1,
        )
        for offset, n_mature in mature_counts.items()
        for i in range(20)
    ]
    fish += [fish_row(2, length_mm=100.0 * i, maturity=1) for i in range(1, 9)]
    fish += [fish_row(1, maturity=3), fish_row(3, length_mm=50.0, maturity=3)]
    samples = [
        sample_row(1, trip_type=2, set_id=1),
        sample_row(2),
        sample_row(3, sample_date=date(2000, 1, 1)),
    ]
    source = write_source(
        tmp_path,
        bio_samples=samples,
        specimens=fish,
        survey_sets=[tow_row(set_id=1, series_code=4)],
    )
    fits_df = maturity_subsets.maturity_subset_fits(
        spark, source, tmp_path, months={2: (6, 7)}
    )
    logistic_fits = collect_by_key(
        fits_df.filter("model = 'logistic'"), "subset", "measure"
    )
    assert fits_df.count() == 8 and {subset for subset, _ in logistic_fits} == {
        "research",
        "series-4",
    }
    for (_, measure), row in logistic_fits.items():
        expected = [100, 5, 100 if measure == "length" else 10, 0]
        assert [row[name] for name in ("n", "n_bins", "x50", "ssq")] == pytest.approx(
            expected, abs=1e-5
        )
    report_rows = read_report_rows(tmp_path, "subset_maturity")
    assert len(report_rows) == 20
    assert all(
        float(row["logistic"]) == pytest.approx(float(row["proportion"]), abs=1e-5)
        for row in report_rows
    )


def test_ageing_error_without_second_readings(spark, tmp_path):
    final_reading = {"reading_type": 1, "age": 10}
    range_reading = {"reading_type": 2, "age": 44, "min_age": 44, "max_age": 46}
    fish = [
        fish_row(readings=[final_reading, range_reading], length_mm=mm)
        for mm in (360.0, 400.0, 440.0)
    ]
    source = write_source(tmp_path, bio_samples=[sample_row(1)], specimens=fish)
    cells = collect_by_key(
        ageing_error.age_error_sensitivity(spark, source, tmp_path),
        "model",
        "age",
        "possible_age",
    )

    def get_proportions(model, age):
        return {
            key[2]: row["proportion"]
            for key, row in cells.items()
            if key[:2] == (model, age)
        }

    assert cells["length_cv", 10, 9]["sd_age"] == pytest.approx(1)
    assert get_proportions("length_cv", 10) == pytest.approx(
        {9: 0.274069, 10: 0.451863, 11: 0.274069}, abs=1e-6
    )
    assert get_proportions("widened", 44) == pytest.approx(
        {42: 1 / 21, 43: 1 / 21, 44: 3 / 21, 45: 16 / 21}
    )
    assert get_proportions("widened", 2) == pytest.approx(
        dict.fromkeys(range(1, 13), 1 / 12)
    )
    assert [
        read_report_rows(tmp_path, "length_variation")[9][name]
        for name in ("n", "mean_length_cm")
    ] == ["3", "40.0"]
    assert [
        len(read_report_rows(tmp_path, f"{model}_age_error"))
        for model in ("length_cv", "widened")
    ] == [45, 45]
