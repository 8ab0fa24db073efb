"""Tests for the biological sampling jobs."""

from datetime import date, datetime

from tests.rows import catch_row, fish_row, sample_row, stratum_row, tow_row
from tests.support import read_report_rows


def test_age_maturity_and_sampling_summaries(run, tmp_path):
    specimens = [
        fish_row(1, specimen_id=1, age=4, maturity=1, length_mm=200.0),
        fish_row(1, specimen_id=2, age=8, maturity=3, length_mm=300.0),
        fish_row(2, specimen_id=3, age=8, maturity=2, length_mm=290.0),
        fish_row(2, specimen_id=4, ageing_method=None, tray="B", serial_no=7),
    ]
    samples = [sample_row(1), sample_row(2)]
    assert [
        row[0] for row in run("eligible_ages", specimens=specimens, bio_samples=samples)
    ] == [1, 2, 3]
    assert run("proportions_at_age") == [
        ("396", 2000, 4, 1, 2, 0.25),
        ("396", 2000, 8, 2, 2, 0.75),
    ]
    assert run("cumulative_age_curves") == [
        ("396", 2, 1, 4, 1, 0.333333),
        ("396", 2, 1, 8, 2, 1),
    ]
    assert run("maturity_ogive") == [
        ("396", 2, 4, 1, 0, 0, False),
        ("396", 2, 8, 2, 1, 0.5, True),
    ]
    assert run("maturity_at_length") == [
        ("396", 2, 20, 1, 0, 0, False),
        ("396", 2, 30, 2, 1, 0.5, True),
    ]
    assert run("ageing_method_counts") == [("396", 1, 3, 2, 3, 2)]
    assert run("ageing_backlog") == [(2, "396", None, 2, 1, 7, 7, "B")]
    assert run("size_quantile_boxes")[0][4:] == (
        "age",
        3,
        6.666667,
        4.4,
        6,
        8,
        8,
        8,
        1.824427,
        1,
    )
    expected = [
        ("396", "ageing_method", 2000, 3, 2, 3, 3, 3),
        ("396", "ageing_method", 2000, 999, 1, 1, 1, 0),
    ]
    assert run("sampling_summary_tables")[:2] == expected
    assert [
        row["n_fish"]
        for row in read_report_rows(tmp_path, "sampling_summary", "factor=major")
    ] == ["4"]


def test_age_precision_from_repeated_readings(run):
    reading_values = [(1, 10, 17), (2, 9, 3), (3, 11, 3)]
    readings = [
        {"reading_type": reading_type, "age": age, "method": method}
        for reading_type, age, method in reading_values
    ]
    specimens = [fish_row(specimen_id=1, readings=readings), fish_row(readings=[])]
    assert run(
        "age_reader_table", specimens=specimens, bio_samples=[sample_row(1)]
    ) == [(1, "396", 0, 10, 9, 11, 0, "3|17")]
    assert run("age_reading_precision") == [("396", 1, 0, 0, 2, 0.141421)]
    assert [row[4] for row in run("age_cv_smoothing")[5:11]] == [
        0.25,
        0.125,
        0.097855,
        0.070711,
        0.141421,
        0.070711,
    ]


def test_length_weight_fit_removes_outlier(run, tmp_path):
    specimens = [
        fish_row(length_mm=10.0 * cm, weight_g=cm**3 * error)
        for cm in range(10, 20)
        for error in (0.8, 1.25)
    ]
    specimens.append(fish_row(length_mm=150.0, weight_g=1.0))
    [fit] = run(
        "length_weight_fit",
        specimens=specimens,
        bio_samples=[sample_row(1, trip_type=2)],
    )
    assert fit[:6] == ("396", 2, 20, 1, -6.907755, 3)
    assert [
        row["n_removed"] for row in read_report_rows(tmp_path, "length_weight")
    ] == ["1"]


def test_mean_weight_is_catch_weighted_within_years_only(run):
    catches = {1: (2010, 300.0), 2: (2010, 100.0), 3: (2011, 1.0)}
    samples = [
        sample_row(sample_id, trip_start=date(year, 1, 1), catch_kg=kg)
        for sample_id, (year, kg) in catches.items()
    ]
    specimens = [
        fish_row(sample_id, length_mm=mm, weight_g=mm**3 / 1000)
        for sample_id, mm in {1: 100.0, 2: 200.0, 3: 100.0}.items()
    ]
    assert run("mean_fish_weight", specimens=specimens, bio_samples=samples) == [
        ("396", 1, 2, 1.875)
    ]


def test_length_composition_is_weighted_by_sample_density(run):
    tables = {
        "specimens": [fish_row(1, length_mm=195.0), fish_row(2, length_mm=400.0)],
        "bio_samples": [
            sample_row(1, set_id=1, catch_kg=300.0),
            sample_row(2, set_id=2),
        ],
        "survey_sets": [tow_row(set_id=1), tow_row(set_id=2)],
        "survey_strata": [stratum_row(1)],
    }
    assert [row[4:] for row in run("stratified_length_composition", **tables)] == [
        (20, 1, 0.75, 25),
        (40, 1, 0.25, 25),
    ]


def test_sampled_trips_are_linked_by_hail_vessel_and_date(run):
    trip_starts = {1: date(2000, 6, 1), 2: date(2000, 6, 9), 3: date(2000, 7, 1)}
    samples = [
        sample_row(sample_id, hail_in_no=" 0042/2", vessel_id=1, trip_start=day)
        for sample_id, day in trip_starts.items()
    ]
    trips = [(1, 1, datetime(2000, 6, 1, 5), None, "42")]
    linked = run(
        "sample_trip_linkage",
        bio_samples=samples,
        fishing_trips=trips,
        merged_catch=[catch_row()],
    )
    assert linked == [(1, 1, "day", 100), (2, 1, "month", 100), (3, None, "none", None)]


def test_unsampled_quarter_catch_is_allocated_to_adjacent_quarters(run):
    samples = [sample_row(month, sample_date=date(2000, month, 1)) for month in (2, 8)]
    catch_rows = [catch_row(best_date=date(2000, month, 1)) for month in (2, 5, 8, 11)]
    expected = [("396", 2000, 1, 100, 150, 0.375), ("396", 2000, 3, 100, 250, 0.625)]
    assert (
        run("sampled_quarter_catch", bio_samples=samples, merged_catch=catch_rows)
        == expected
    )


def test_prey_counts_tissue_concentrations_and_morphometrics(run):
    length_names = (
        "dorsal_spine",
        "snout",
        "raker_length",
        "pelvic_ray",
        "soft_dorsal_base",
        "preanal",
    )
    measures = [
        *((name, 1.0, "cm") for name in length_names),
        ("standard_length", 100.0, "mm"),
    ]
    measures += [("raker_count", 10.0, None), ("dorsal_ray_count", 10.0, None)]
    assay = (2.0, "g", 4.0, "kg", 0.5)
    samples = [sample_row(1, species_code="394")]
    specimens = [
        fish_row(
            specimen_id=1,
            prey_codes=["b", "a", "b", None],
            assay=assay,
            measures=measures,
        )
    ]
    species_rows = [{"species_code": "b", "common_name": "SHRIMP  AND krill"}]
    prey_counts = run(
        "stomach_prey_counts",
        specimens=specimens,
        bio_samples=samples,
        species_codes=species_rows,
    )
    assert prey_counts == [
        ("394", "a", None, 1, 2),
        ("394", "b", "Shrimp and Krill", 2, 1),
    ]
    assert run("tissue_concentrations") == [(1, 1000, "mg/kg")]
    assert run("morphometric_discriminant") == [(1, 11.5872, "spotted")]
