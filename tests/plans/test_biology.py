from datetime import date

import numpy as np
import pytest

from shoalmark.plans.biology import (
    ageing_error,
    ages,
    lengths,
    linkage,
    maturity,
    otoliths,
    sampling,
    specimens,
)
from shoalmark.sources import Workspace
from tests.rows import SPECIES, catch_row, fish_row, sample_row, stratum_row, tow_row
from tests.support import (
    group_by_key,
    collect_by_key,
    get_physical_plan,
    collect_records,
    read_report_rows,
    table,
    write_source,
)


def test_specimen_extract_supports_partition_pruning_by_species(spark, tmp_path):
    samples = [
        sample_row(1),
        sample_row(2, species_code="042"),
        sample_row(3, minor=11, locality=8),
    ]
    samples.append(sample_row(5, species_code=""))
    source = write_source(
        tmp_path,
        bio_samples=samples,
        specimens=[fish_row(sample_id) for sample_id in (1, 2, 3, 3, 4, 5)],
    )
    extract_df = specimens.specimen_extract(spark, source, tmp_path)
    assert collect_by_key(extract_df, "sample_id", value="species_code") == {
        1: "396",
        2: "042",
        5: "",
    }

    [other_species_file] = tmp_path.glob("specimens/*/species_code=396/*.parquet")
    # Deliberately corrupt this file so the read fails unless its partition is pruned.
    other_species_file.write_bytes(b"not parquet")
    assert list(
        collect_by_key(extract_df.filter("species_code = '042'"), "sample_id")
    ) == [2]
    expected_removal = {
        "year": "2000",
        "seamount": "Dellwood",
        "n_samples": "1",
        "n_fish": "2",
    }
    assert read_report_rows(tmp_path, "seamount_specimens") == [expected_removal]


def test_commercial_ages_use_two_stage_weighting_and_wide_format(spark, tmp_path):
    samples = [
        sample_row(1, catch_kg=300.0),
        sample_row(2),
        sample_row(3, sample_date=date(2000, 12, 1)),
    ]
    fish = [fish_row(1, age=10, sex=1), fish_row(2, age=20), fish_row(3, age=99)]
    source = write_source(
        tmp_path,
        bio_samples=samples,
        specimens=fish,
        merged_catch=[catch_row(landed_kg=2000.0)],
    )
    proportions = collect_by_key(
        ages.commercial_age_composition(spark, source, tmp_path),
        "age",
        value="proportion",
    )
    assert proportions == pytest.approx({10: 0.6, 20: 0.2, 60: 0.2})
    [wide_row] = read_report_rows(tmp_path, "commercial_ages")
    assert len(wide_row) == 122 and [
        float(wide_row[name]) for name in ("m10", "f10", "f60")
    ] == pytest.approx([0.6, 0, 0.2])
    quarterly_rows = [
        list(row.values())[2:]
        for row in read_report_rows(tmp_path, "commercial_age_sampling")
    ]
    assert quarterly_rows == [
        ["2", "2", "2", "2", "0.4", "2.0", "2000-2", "2000.5"],
        ["4", "1", "1", "1", "0.1", "", "2000-4", "2001.0"],
    ]


def test_samples_can_be_weighted_by_catch(spark):
    samples_df = table(
        spark,
        "bio_samples",
        [sample_row(1, catch_kg=3.0), sample_row(2, catch_kg=None)],
    )
    specimens_df = table(
        spark,
        "specimens",
        [fish_row(1, age=5, maturity=1), fish_row(2, age=9, maturity=3)],
    )
    age_proportions_df = ages.average_sample_age_proportions(
        specimens_df, samples_df, by_catch=True
    )
    assert collect_by_key(age_proportions_df, "age", value="proportion") == {
        5: 0.75,
        9: 0.25,
    }
    stage_shares_df = maturity.compute_stage_shares_by_month(
        specimens_df, samples_df, by_catch=True
    ).filter("n > 0")
    assert collect_by_key(stage_shares_df, "maturity", value="share") == {
        1: 0.75,
        3: 0.25,
    }


def test_stratified_length_bootstrap_matches_reference_distribution(spark, tmp_path):
    rng = np.random.default_rng(13)
    sets = [tow_row(), tow_row(), tow_row(stratum_id=2)]
    samples = [
        sample_row(i, set_id=sets[i]["set_id"], catch_kg=kg)
        for i, kg in enumerate([10.0, 30.0, 5.0])
    ]
    sample_lengths = [rng.integers(low, low + 12, 30) for low in (20, 30, 40)]
    fish = [
        fish_row(sample_id, length_mm=10.0 * cm - 3)
        for sample_id, sample in enumerate(sample_lengths)
        for cm in sample
    ]
    fish += [
        fish_row(0, sex=1, length_mm=333.0),
        fish_row(1, sex=1, length_mm=333.0),
        fish_row(0, length_mm=0.0),
    ]
    strata = [stratum_row(1), stratum_row(2, area_km2=500.0)]
    source = write_source(
        tmp_path,
        specimens=fish,
        bio_samples=samples,
        survey_sets=sets,
        survey_strata=strata,
    )
    by_sex = group_by_key(
        collect_records(
            lengths.stratified_length_bootstrap(spark, source, replicates=1500)
        ),
        "sex",
    )

    lengths_cm = np.concatenate(sample_lengths)
    weights = np.repeat([250, 750, 500], 30)
    resample_indices = np.hstack(
        [rng.integers(0, 60, (20_000, 60)), rng.integers(60, 90, (20_000, 30))]
    )
    reference_means = np.average(
        lengths_cm[resample_indices], weights=weights[resample_indices], axis=1
    )
    means = np.array([row["boot_length_cm"] for row in by_sex[2]])
    assert (by_sex[2][0]["n"], by_sex[2][0]["mean_length_cm"]) == (
        90,
        pytest.approx(np.average(lengths_cm, weights=weights)),
    )
    assert (means.mean(), means.std()) == pytest.approx(
        (reference_means.mean(), reference_means.std()), abs=0.1 * reference_means.std()
    )
    assert {row["boot_length_cm"] for row in by_sex[1]} == {34}


def test_histograms_support_weight_measure(spark):
    specimens_df = table(
        spark,
        "specimens",
        [fish_row(weight_g=grams) for grams in (1.0, 100.0, 101.0, 350.0, 0.0, None)],
    )
    histogram_df = lengths.build_histograms(
        specimens_df, table(spark, "bio_samples", [sample_row(1)]), "weight", min_fish=4
    )
    assert collect_by_key(histogram_df, "weight_bin", "n_tail", value="cumulative") == {
        (1, 4): 0.5,
        (2, 2): 0.75,
        (4, 1): 1,
    }


def test_backfill_is_idempotent_and_preserves_other_columns(spark, tmp_path):
    tow = tow_row(stratum_id=7)
    samples = [
        sample_row(1, set_id=tow["set_id"], stratum_id=3),
        sample_row(2, set_id=tow["set_id"]),
        sample_row(3),
    ]
    source = write_source(tmp_path, bio_samples=samples, survey_sets=[tow])
    for _ in range(2):
        updated_df = linkage.sample_stratum_backfill(spark, source, tmp_path)
        strata = collect_by_key(updated_df, "sample_id", "origin", value="stratum_id")
        assert strata == {(1, "sample"): 3, (2, "set"): 7, (3, "none"): None}
    saved_df = (
        Workspace(spark, tmp_path).saved("bio_samples").drop("origin", "stratum_id")
    )
    assert collect_by_key(saved_df, "sample_id") == collect_by_key(
        table(spark, "bio_samples", samples).drop("stratum_id"), "sample_id"
    )


def test_otolith_request_reports_integer_counts_and_shortfalls(spark, tmp_path):
    otolith_counts = {1: 10, 2: 40, 3: 40, 4: 9, 5: 12}
    samples = [
        sample_row(1, catch_kg=900.0),
        *map(sample_row, (2, 3, 4)),
        sample_row(5, sample_date=date(2001, 1, 1)),
    ]
    fish = [
        fish_row(sample_id, tray=f"T{i // 25}")
        for sample_id, n in otolith_counts.items()
        for i in range(n)
    ]
    source = write_source(
        tmp_path,
        specimens=[*fish, fish_row(1, age=7)],
        bio_samples=samples,
        merged_catch=[],
    )
    request_df = otoliths.otolith_request(spark, source, tmp_path, budget=51)
    assert collect_by_key(request_df, "sample_id", value="allocated") == pytest.approx(
        {1: 10, 2: 20.5, 3: 20.5, 4: 0, 5: 12}
    )
    report_rows = [
        (row["sample_id"], row["n_requested"], row["trays"])
        for row in read_report_rows(tmp_path, "otolith_request")
    ]
    assert report_rows == [
        ("1", "10", "T0"),
        ("2", "21", "T0+T1"),
        ("3", "20", "T0+T1"),
        ("5", "12", "T0"),
    ]
    [shortfall_row] = read_report_rows(tmp_path, "otolith_shortfalls")
    assert (shortfall_row["year"], shortfall_row["shortfall"]) == ("2001", "39.0")


def test_only_unread_otoliths_are_selected(spark, tmp_path):
    unread_rows = [fish_row(1, serial_no=i, tray="T1") for i in range(25)] + [
        fish_row(2, age=0, serial_no=7)
    ]
    ineligible_rows = [
        fish_row(1, age=4),
        fish_row(1, sex=0),
        fish_row(2, has_otolith=None),
        fish_row(3, has_otolith=False),
    ]
    source = write_source(tmp_path, specimens=unread_rows + ineligible_rows)
    actual = collect_by_key(
        otoliths.otolith_random_pick(spark, source, tmp_path), "sample_id"
    )
    assert {key: (row["n_free"], row["n_picked"]) for key, row in actual.items()} == {
        1: (25, 10),
        2: (1, 1),
    }
    serial_by_id = {row["specimen_id"]: str(row["serial_no"]) for row in unread_rows}
    assert actual[1]["picked"] == sorted(set(actual[1]["picked"]))
    reported_serials = [
        row["serial_numbers"].split()
        for row in read_report_rows(tmp_path, "picked_otoliths")
    ]
    assert reported_serials == [
        [serial_by_id[specimen_id] for specimen_id in actual[key]["picked"]]
        for key in (1, 2)
    ]


def test_missing_reader_cv_is_imputed_with_iterated_neighbour_means(spark):
    readings = {
        11: (9, 13),
        17: (10, 20),
        22: (21, 23),
        30: (30, 30),
        36: (30, 40),
        44: (44, 0),
    }
    rows = [("396", age, *pair, 0) for age, pair in readings.items()]
    readings_df = table(
        spark, "species_code string, read1 int, read2 int, read3 int, read4 int", rows
    )
    observed_cv = {
        age: np.std(pair, ddof=1) / np.mean(pair)
        for age, pair in readings.items()
        if all(pair)
    }
    cv = np.array([observed_cv.get(age, 0.25 * (age <= 6)) for age in range(1, 51)])
    is_missing = np.array([age not in observed_cv for age in range(1, 51)])
    for _ in range(50):
        padded = np.pad(cv, 1, mode="edge")
        cv = np.where(is_missing & (cv == 0), (padded[:-2] + padded[2:]) / 2, cv)
    actual = collect_by_key(
        ageing_error.compute_reader_cv(readings_df), "age", value="cv"
    )
    assert actual == pytest.approx(dict(enumerate(cv, start=1)))


def test_age_error_matrices_are_complete_and_rows_sum_to_one(spark, tmp_path):
    readings = [
        {"reading_type": 1, "age": 44},
        {"reading_type": 2, "age": 44, "min_age": 36, "max_age": 47},
    ]
    source = write_source(
        tmp_path, specimens=[fish_row(readings=readings)], bio_samples=[sample_row(1)]
    )
    ageing_error.age_error_observed(spark, source, tmp_path)
    ageing_error.age_error_normal(spark, source, tmp_path, reach=2)
    for name in ("observed_age_error", "normal_age_error", "band_age_error"):
        report_rows = read_report_rows(tmp_path, name, "species_code=396")
        matrix = np.array([list(row.values())[1:] for row in report_rows], dtype=float)
        assert matrix.shape == (45, 45) and matrix.sum(axis=1) == pytest.approx(
            np.ones(45)
        )
    differences = read_report_rows(tmp_path, "age_differences")[43]
    assert [
        float(differences[name]) for name in ("-5", "0", "1", "2")
    ] == pytest.approx([4 / 12, 1 / 12, 3 / 12, 0])


def test_max_age_report_leaves_unused_methods_empty(spark, tmp_path):
    fish = [fish_row(1, age=80), fish_row(2, age=12, ageing_method=17)]
    samples = [sample_row(1), sample_row(2, species_code="418")]
    source = write_source(
        tmp_path, specimens=fish, bio_samples=samples, species_codes=SPECIES
    )
    sampling.max_age_by_method(spark, source, tmp_path)
    assert [
        (row["3"], row["17"]) for row in read_report_rows(tmp_path, "max_ages")
    ] == [("80", ""), ("", "12")]


def test_mean_sizes_skip_missing_measurements(spark):
    fish = [
        fish_row(age=10, length_mm=300.0),
        fish_row(age=0, length_mm=400.0, weight_g=0.0),
        fish_row(9, age=50),
    ]
    samples = [sample_row(1, major=None, category_code=4)]
    [row] = collect_records(
        sampling.compute_mean_sizes(
            table(spark, "specimens", fish), table(spark, "bio_samples", samples)
        )
    )
    assert list(row.values()) == ["396", 999, 1, "D", 1, 10, 2, 350, 0, None]


def test_join_samples_splits_skewed_partition_without_recommended_settings(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    specimens_df = spark.range(90_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 1, id) AS sample_id"
    )
    joined_df = specimens.join_samples(
        specimens_df, table(spark, "bio_samples", [sample_row(1), sample_row(2)])
    )
    assert len(joined_df.collect()) == 30_002
    assert "skew=true" in get_physical_plan(joined_df)
