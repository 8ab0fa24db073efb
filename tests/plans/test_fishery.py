from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shoalmark.plans.fishery import catch_rates, effort, grounds, ratios
from shoalmark.sources import Workspace
from tests.rows import catch_row
from tests.support import (
    assert_same_rows,
    get_data_folder,
    group_by_key,
    collect_by_key,
    collect_records,
    read_report_rows,
    table,
    write_source,
)

START_TIME = datetime(2000, 6, 1, 8)


@pytest.fixture(scope="module")
def tows():
    """Generate one row per event, including a low-catch vessel, a sparse year, and null or invalid values."""
    rng = np.random.default_rng(10)
    year_distribution = [1990, 1998, 1999, 2003, 2004], [0.05, 0.3, 0.3, 0.345, 0.005]
    duration_probs = [0.85, 0.1, 0.03, 0.02]

    def sample(values, probs):
        return values[rng.choice(len(values), p=probs)]

    return [
        catch_row(
            trip_id=int(rng.integers(400)),
            vessel_id=sample([11, 12, 19, 14, None], [0.4, 0.3, 0.27, 0.01, 0.02]),
            best_date=date(sample(*year_distribution), int(rng.integers(1, 4)), 9),
            end_time=START_TIME
            + timedelta(
                minutes=sample(
                    [int(rng.integers(20, 300)), 0, -5, 2000], duration_probs
                )
            ),
            major_code=sample(["05", "06", "07", "00"], [0.5, 0.475, 0.005, 0.02]),
            locality_code=int(rng.integers(6)),
            depth_m=sample([float(rng.integers(2, 11) * 50), None], [0.95, 0.05]),
            latitude=sample([48.0, 50.2, 51.3, 54.8], [0.05, 0.3, 0.35, 0.3]),
            landed_kg=sample([rng.lognormal(5, 1), 0.0, -20.0], [0.9, 0.08, 0.02]),
        )
        for _ in range(1500)
    ]


def minutes(row):
    return (row["end_time"] - START_TIME) / timedelta(minutes=1)


def test_standardised_index_matches_full_design_matrix_fit(spark, tows, tmp_path):
    valid_tows = [
        row
        for row in tows
        if row["best_date"].year >= 1996
        and row["vessel_id"]
        and 1 <= minutes(row) <= 1440
    ]
    landed_by_vessel = {
        key: sum(row["landed_kg"] for row in rows)
        for key, rows in group_by_key(valid_tows, "vessel_id").items()
    }
    events = [
        (
            {
                "year": row["best_date"].year,
                "month": row["best_date"].month,
                "vessel": row["vessel_id"],
                "depth": 1 + sum(row["depth_m"] > edge for edge in (200, 300, 400)),
                "latitude": 1
                + sum(row["latitude"] > edge for edge in (50.2, 51, 51.6, 52.8)),
            },
            np.log2(60 * row["landed_kg"] / minutes(row)),
        )
        for row in valid_tows
        if landed_by_vessel[row["vessel_id"]] >= 0.03 * sum(landed_by_vessel.values())
        if row["landed_kg"] > 0
        and 100 <= (row["depth_m"] or 0) < 500
        and row["latitude"] > 48
    ]
    counts = Counter(level for levels, _ in events for level in levels.items())
    events = [
        (levels, y)
        for levels, y in events
        if all(counts[level] >= 10 for level in levels.items())
    ]
    counts = Counter(level for levels, _ in events for level in levels.items())

    # Solve least squares with Lagrange multipliers, constraining each factor's effects to sum to zero.
    design = np.array(
        [[1, *(level in levels.items() for level in counts)] for levels, _ in events],
        dtype=float,
    )
    y = np.array([y for _, y in events])
    constraints = np.array(
        [[0, *(factor == name for name, _ in counts)] for factor in events[0][0]],
        dtype=float,
    )
    inverse = np.linalg.inv(
        np.block([[design.T @ design, constraints.T], [constraints, np.zeros((5, 5))]])
    )[:-5, :-5]
    beta = inverse @ design.T @ y
    std_errors = np.sqrt(
        np.diag(inverse) * np.sum((y - design @ beta) ** 2) / (len(y) - len(beta) + 5)
    )

    source = write_source(tmp_path, merged_catch=tows)
    actual = collect_by_key(
        catch_rates.cpue_standardised_index(spark, source, tmp_path), "factor", "level"
    )
    assert (
        len(actual) == len(counts)
        and ("vessel", "14") not in actual
        and ("year", "2004") not in actual
    )
    for ((factor, level), n), effect, std_error in zip(
        counts.items(), beta[1:], std_errors[1:]
    ):
        expected = [n, effect, std_error, 2 ** (beta[0] + effect)]
        assert list(actual[factor, str(level)].values())[2:] == pytest.approx(expected)
    assert Workspace(spark, tmp_path).saved("qualified_events").count() == len(events)
    index_rows = read_report_rows(tmp_path, "cpue_index")
    assert [row["year"] for row in index_rows] == ["1998", "1999", "2003"]
    assert all(
        float(row["lower"]) < float(row["cpue_index"]) < float(row["upper"])
        for row in index_rows
    )


def test_imputed_effort_matches_per_group_regression(spark, tows, tmp_path):
    singleton_row = catch_row(major_code="09", end_time=None)
    source = write_source(tmp_path, merged_catch=[*tows, singleton_row])
    actual = collect_by_key(
        effort.effort_imputation(spark, source, tmp_path), "event_id"
    )

    def build_features(row):
        depth_zone = 50 * np.ceil((row["depth_m"] or 0) / 50)
        return [
            1,
            np.log10(row["landed_kg"]),
            depth_zone,
            row["locality_code"],
            row["vessel_id"] or 0,
        ]

    expected = {singleton_row["event_id"]: (0, None)}
    valid_tows = [
        row for row in tows if row["landed_kg"] > 0 and row["major_code"] != "00"
    ]
    for rows in group_by_key(valid_tows, "major_code").values():
        train = [row for row in rows if minutes(row) > 0]
        beta, _, rank, _ = np.linalg.lstsq(
            np.array(list(map(build_features, train))),
            np.log10(list(map(minutes, train))),
        )
        for row in rows:
            if minutes(row) <= 0:
                predicted = (
                    pytest.approx(10 ** (beta @ build_features(row)))
                    if rank == 5
                    else None
                )
                expected[row["event_id"]] = len(train), predicted
    assert {
        key: (row["n_train"], row["predicted_min"]) for key, row in actual.items()
    } == expected

    filled_minutes = collect_by_key(
        Workspace(spark, tmp_path).saved("filled_events"),
        "event_id",
        value="filled_min",
    )
    assert all(
        filled_minutes[row["event_id"]] == minutes(row)
        for row in tows
        if minutes(row) > 0
    )
    assert all(
        filled_minutes[key] == row["predicted_min"] for key, row in actual.items()
    )


def test_approximate_depth_quantiles_are_within_rank_tolerance(spark):
    depths = np.random.default_rng(11).gamma(4, 60, 20_000).clip(max=1200)
    invalid_rows = [catch_row(depth_m=depth) for depth in (0.0, None, 1200.5)] + [
        catch_row(landed_kg=-1.0)
    ]
    catch_df = table(
        spark,
        "merged_catch",
        [*(catch_row(depth_m=depth) for depth in depths), *invalid_rows],
    ).repartition(6)
    actual = collect_by_key(grounds.estimate_depth_ranges(catch_df), "species_code")[
        "396"
    ]
    assert actual["n"] == len(depths)
    for name, level in grounds.DEPTH_QUANTILES.items():
        assert actual[name] in depths and np.mean(
            depths <= actual[name]
        ) == pytest.approx(level, abs=0.002)


def test_approximate_distinct_fleet_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tows
):
    rows = [
        *tows,
        catch_row(species_code="042", vessel_id=None),
        catch_row(best_date=None),
    ]
    counts = collect_by_key(
        grounds.estimate_fleet_counts(table(spark, "merged_catch", rows)),
        "species_code",
        "year",
    )
    duplicated_df = table(spark, "merged_catch", rows * 2).repartition(5)
    counts_with_duplicates = collect_by_key(
        grounds.estimate_fleet_counts(duplicated_df), "species_code", "year"
    )
    assert counts_with_duplicates == {
        key: {**row, "n_rows": 2 * row["n_rows"]} for key, row in counts.items()
    }
    assert counts["042", 0]["n_vessels"] == 0
    for year in (0, 1998, 2004):
        year_rows = [row for row in tows if year in (0, row["best_date"].year)]
        exact_counts = [
            len({row[name] for row in year_rows} - {None})
            for name in ("vessel_id", "trip_id", "event_id")
        ]
        assert list(counts["396", year].values())[2:] == pytest.approx(
            [len(year_rows), *exact_counts], rel=0.04
        )


def test_ratios_can_group_by_fishing_year_and_exclude_zeros(spark):
    weights = [(10.0, 5.0), (0.0, 5.0), (0.000001, 0.0), (10.0, None)]
    rows = [
        catch_row(landed_kg=landed, discarded_kg=discarded, best_date=date(2001, 3, 31))
        for landed, discarded in weights
    ]
    catch_df = table(spark, "merged_catch", rows)
    assert collect_by_key(
        ratios.summarise_record_ratios(catch_df), "area", "year", value="n_rows"
    ) == {("05", 2001): 3, ("TOT", 2001): 3}
    nonzero_df = ratios.summarise_record_ratios(
        catch_df, start_month=4, keep_zeros=False
    )
    assert collect_by_key(nonzero_df, "area", "year", "n_rows", value="ratio") == {
        ("05", 2000, 1): 0.5,
        ("TOT", 2000, 1): 0.5,
    }


def test_vessel_fishing_power_matches_dense_fit(spark, tmp_path):
    fishing_power = collect_by_key(
        catch_rates.vessel_fishing_power(
            spark, str(get_data_folder("sf0.01")), str(tmp_path)
        ),
        "vessel_id",
    )
    workspace = Workspace(spark, str(tmp_path))
    dense_effects = collect_records(
        catch_rates.fit_standardised_index(workspace.saved("qualified_events"))
    )
    assert_same_rows(collect_records(workspace.saved("cpue_effects")), dense_effects)
    vessel_effects = {
        int(row["level"]): row for row in dense_effects if row["factor"] == "vessel"
    }
    assert len(fishing_power) == len(vessel_effects) > 15
    for vessel_id, row in vessel_effects.items():
        estimate_and_limits = [
            2 ** (row["effect"] + sign * 1.959964 * row["se"]) for sign in (0, -1, 1)
        ]
        assert list(fishing_power[vessel_id].values()) == pytest.approx(
            [vessel_id, row["n"], *estimate_and_limits]
        )
