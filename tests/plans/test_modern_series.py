"""Tests of the modern catch series and its ratios against hand calculations on small datasets."""

from datetime import date

import pytest

from shoalmark.plans.reconstruction import overlap, ratios, supplements
from shoalmark.sources import Workspace
from tests.rows import SPECIES, catch_row, history_row
from tests.support import collect_by_key, read_report_rows, write_source

HALIBUT_LONGLINE_FIELDS = {
    "fishery_sector": "HALIBUT",
    "gear": "LONGLINE",
    "database_name": "LINELOG",
}


def landing_row(year, tonnes, **overrides):
    return catch_row(best_date=date(year, 6, 1), landed_kg=1000.0 * tonnes, **overrides)


def write_modern_source(folder, rows, **tables):
    return write_source(
        folder, merged_catch=rows, species_codes=SPECIES, landing_slips=[], **tables
    )


def test_overlap_merge_takes_maximum_but_sums_in_transition_year(spark, tmp_path):
    tonnes_by_database = {"ARCHIVE": 9, "TRAWLLOG": 2, "FLEETOPS": 3, "LINELOG": 50}
    rows = [
        landing_row(year, tonnes, database_name=name)
        for year in (2006, 2007)
        for name, tonnes in tonnes_by_database.items()
    ]
    rows += [
        {**row, "fishery_sector": "HALIBUT", "gear": "LONGLINE", "trip_id": 2}
        for row in rows
    ]
    merged = collect_by_key(
        overlap.database_overlap_merge(
            spark, write_modern_source(tmp_path, rows), tmp_path
        ),
        "fid",
        "year",
    )
    landed = {key: row["landed"] for key, row in merged.items()}
    assert landed == {(1, 2006): 9, (1, 2007): 5, (2, 2006): 53, (2, 2007): 50}
    assert (
        Workspace(spark, tmp_path)
        .saved("catch_by_source")
        .filter("category = 'landed'")
        .count()
        == 16
    )


def test_series_is_supplemented_with_history_and_coastwide_targets(spark, tmp_path):
    tonnes_by_major = {
        f"{major:02}": 9 if major == 9 else 1 for major in (1, 3, 4, 5, 6, 7, 8, 9)
    }
    rows = [
        landing_row(
            2000, tonnes, species_code="614", major_code=code, **HALIBUT_LONGLINE_FIELDS
        )
        for code, tonnes in tonnes_by_major.items()
    ]
    rows += [
        landing_row(1999, 2, species_code="614", **HALIBUT_LONGLINE_FIELDS),
        landing_row(2000, 4),
        landing_row(1999, 20),
    ]
    entries = [
        ("CA", "a", "max", 2),
        ("CA", "a", "max", 1),
        ("CA", "b", "max", 2),
        ("US", "c", "max", 2),
    ]
    entries.append(("CA", "d", "add", 1))
    history_rows = [
        history_row(
            catch_year=year,
            fid=1,
            species_code="396",
            nation=nation,
            source_name=name,
            merge_rule=rule,
        )
        for year in (1999, 2000, 2001)
        for nation, name, rule, tonnes in entries
        for _ in range(tonnes)
    ]
    targets = [
        (1, 1990, 2, 16.0),
        (2, 1990, 2, 16.0),
        (3, 1999, 2, 99.0),
        (4, 1990, 3, 5.0),
        (5, 1990, 5, 5.0),
    ]
    source = write_modern_source(
        tmp_path, rows, species_history=history_rows, target_history=targets
    )
    series = collect_by_key(
        supplements.supplemented_catch_series(spark, source, tmp_path),
        "year",
        "major",
        "fid",
    )
    assert len(series) == (2000 - 1917) * 40
    expected = {
        (2000, 5, 1): [5, 1, 6, 4, False],
        (1999, 5, 1): [5, 1, 21, 20, False],
        (1990, 9, 2): [0, 0, 0, pytest.approx(18), True],
        (1999, 9, 2): [0, 0, 0, 0, False],
        (1990, 9, 3): [0, 0, 0, 0, True],
        (1990, 9, 5): [0, 0, 0, 0, False],
    }
    assert {key: list(series[key].values())[3:] for key in expected} == expected
    assert float(
        read_report_rows(tmp_path, "target_by_area", "fid=2")[1990 - 1918]["5"]
    ) == pytest.approx(2)


@pytest.fixture
def observed_tows(tmp_path):
    """Write a source with 30 shallow tows (discard rate 0.1), 10 deeper tows (0.5) and one deep-water tow."""
    zones = [
        (30, 150.0, 100.0, 10.0),
        (10, 250.0, 1000.0, 500.0),
        (1, 950.0, 1000.0, 1700.0),
    ]
    rows = [
        catch_row(depth_m=depth, landed_kg=landed, discarded_kg=discarded)
        for count, depth, landed, discarded in zones
        for _ in range(count)
    ]
    return write_modern_source(
        tmp_path,
        [
            *rows,
            catch_row(log_type="FISHER LOG", species_code="418", landed_kg=42_000.0),
        ],
    )


def test_discard_rates_weight_depth_zones_by_event_count(
    spark, observed_tows, tmp_path
):
    rates = collect_by_key(
        ratios.depth_stratified_discard_rates(spark, observed_tows, tmp_path),
        "major",
        "fid",
    )
    assert len(rates) == 40 and list(rates[5, 1].values())[2:] == pytest.approx(
        [40, 0.2, 0.2, 0, 0.2]
    )
    zone_rates_df = (
        Workspace(spark, tmp_path).saved("zone_discard_rates").filter("base = 'landed'")
    )
    assert collect_by_key(zone_rates_df, "zone", "n_events", value="rate") == {
        (2, 30): 0.1,
        (3, 10): 0.5,
    }
    assert [
        float(row["1"]) for row in read_report_rows(tmp_path, "delta")
    ] == pytest.approx([0, 0, 0, 0.2, 0, 0, 0, 0])


def test_pooled_ratios_are_written_by_area_and_fishery(spark, observed_tows, tmp_path):
    ratios.observer_discard_rates(spark, observed_tows, tmp_path)
    ratios.reference_catch_ratios(spark, observed_tows, tmp_path)
    major_5_ratios = {
        name: float(read_report_rows(tmp_path, name)[3]["1"])
        for name in ("delta", "alpha", "beta", "gamma")
    }
    assert major_5_ratios == {"delta": 0.5, "alpha": 1, "beta": 1, "gamma": 0.25}
