"""Tests for the commercial catch and fleet jobs."""

from datetime import date, datetime, timedelta

from tests.rows import catch_row
from tests.shapes import box, polygon
from tests.support import read_report_rows

EVENT_KEY = ("TRAWLLOG", 1)


def catch_row_with_duration(minutes, **overrides):
    return catch_row(
        end_time=datetime(2000, 6, 1, 8) + timedelta(minutes=minutes), **overrides
    )


def test_aggregates_catch_rows_by_event(run):
    rows = [
        catch_row(event_id=1, discarded_kg=5.0),
        catch_row_with_duration(
            120,
            event_id=1,
            species_code="418",
            landed_kg=0.0,
            landed_pcs=10,
            depth_m=None,
            longitude=-129.2,
        ),
        catch_row(
            event_id=1,
            species_code="XYZ",
            landed_kg=None,
            landed_pcs=4,
            major_code="06",
            depth_m=350.0,
        ),
    ]
    day = date(2000, 6, 1)
    assert run("density_map_points", merged_catch=rows) == [
        (*EVENT_KEY, 1, day, -129.4, 51.25, 200, 80, 105, 127)
    ]
    assert run("fishing_event_records") == [
        (*EVENT_KEY, 1, 5, 11, 1, 1, 1, day, 1, -129.2, 51.25, 350, 120, 105)
    ]


def test_mixed_sectors_are_coded_by_gear(run):
    sector_gear_pairs = [
        (" k/zn", "trap"),
        ("K/ZN", "LONGLINE"),
        ("K/ZN", "LONGLINE"),
        ("K/L", None),
    ]
    rows = [
        catch_row(fishery_sector=sector, gear=gear)
        for sector, gear in sector_gear_pairs
    ]
    expected = [
        (" k/zn", "trap", 3, 2, 1),
        ("K/L", None, 0, 0, 1),
        ("K/ZN", "LONGLINE", 5, 5, 2),
    ]
    assert run("fishery_gear_coding", merged_catch=rows) == expected


def test_march_and_april_fall_in_different_fishing_years(run, tmp_path):
    rows = [catch_row(best_date=date(2000, month, 1)) for month in (2, 4, 4)]
    rows.append(catch_row(best_date=None, major_code="02"))
    assert run("fishing_year_area_table", merged_catch=rows) == [
        ("396", 1999, None, None, None, 0.1, None, None, None, None, None, 0.1),
        ("396", 2000, None, None, None, 0.2, None, None, None, None, None, 0.2),
        ("396", 9999, None, None, None, None, None, None, None, None, 0.1, 0.1),
    ]
    report_rows = read_report_rows(tmp_path, "fishing_year_areas", "species_code=396")
    assert [row["area_5a"] for row in report_rows] == ["0.1", "0.2", ""]
    gully_totals = [row[:2] + row[4:] for row in run("gully_catch_table")]
    assert gully_totals == [(1999, 0.1, None), (2000, 0.2, None), (9999, None, 0.1)]
    monthly_totals = [
        row[2:] for row in run("monthly_catch_series") if row[:2] == ("05", 1)
    ]
    assert monthly_totals == [
        ("2000-02", 1999, 0.1, 0.1),
        ("2000-03", 1999, 0, 0.1),
        ("2000-04", 2000, 0.2, 0.2),
    ]


def test_decade_summary_computes_means_and_wraps_years_into_columns(run, tmp_path):
    tonnes_by_year = {1990: 1, 1991: 2, 2000: 4, 2001: 8}
    rows = [
        catch_row(best_date=date(year, 1, 1), landed_kg=1000.0 * t)
        for year, t in tonnes_by_year.items()
    ]
    actual = [row[3:] for row in run("decade_catch_summary", merged_catch=rows)]
    assert actual == [
        (1980, 1, 1, 1),
        (1990, 3, 1, 2),
        (1990, 3, 2, 1),
        (2000, 8, 2, 2),
    ]
    report_years = [
        (row["year_1"], row["year_2"], row["year_3"])
        for row in read_report_rows(tmp_path, "decade_catch")
    ]
    assert report_years == [("1990", "2000", ""), ("1991", "2001", "")]


def test_species_cooccurrence_and_composition(run, tmp_path):
    kg_by_species = {"396": 500.0, "418": 100.0, "614": 200.0, "XYZ": 200.0}
    rows = [
        catch_row(event_id=1, species_code=code, landed_kg=kg)
        for code, kg in kg_by_species.items()
    ]
    expected_ranking = [
        (1, 1, "396", None, 0.5, 50),
        (1, 2, "614", None, 0.2, 20),
        (1, 3, "418", None, 0.1, 10),
    ]
    assert run("concurrent_species_top", merged_catch=rows) == expected_ranking
    assert [
        row["species_code"] for row in read_report_rows(tmp_path, "concurrent_species")
    ] == ["396", "614", "418"]
    share_by_group = {
        group: share for _, group, _, share in run("bycatch_composition") if share
    }
    assert share_by_group == {"target": 0.625, "rockfish": 0.125, "flatfish": 0.25}
    assert run("position_taxa_matrix") == [
        (-129.5, 51.25, 250, 600, 200, 0, 0, 0, 200, 0.3, 0.173205)
    ]
    assert run("grid_species_shares") == [
        (47, 22, code, kg, kg / 1000) for code, kg in kg_by_species.items()
    ]
    assert run("species_assemblage_clusters") == [
        (47, 22, 1, True, 0, "396-614-XYZ-418")
    ]


def test_piece_weight_is_mean_of_per_record_ratios(run):
    rows = [
        catch_row(landed_pcs=50, discarded_kg=2.0, discarded_pcs=2),
        catch_row(landed_pcs=1),
    ]
    assert run("piece_weight_by_species", merged_catch=rows) == [("396", 2, 52, 1.5)]


def test_flags_events_with_absolute_duration_over_one_day(run):
    rows = [
        catch_row_with_duration(minutes, event_id=1)
        for minutes in (1440, 1441, 1441, -1441)
    ]
    assert [row[-1] for row in run("overlong_events", merged_catch=rows)] == [
        -1441,
        1441,
    ]


def test_ranks_localities_by_catch_and_catch_rate(run, tmp_path):
    rows = [catch_row(landed_kg=kg) for kg in (150.0, 150.0)] + [
        catch_row(locality_code=2)
    ]
    rows.append(catch_row(landed_kg=600.0, best_date=date(2001, 2, 1)))
    assert run("top_localities", merged_catch=rows) == [
        ("396", 5, 11, 1, 1, 0.9, 0.9, 0.9)
    ]
    assert [
        row["locality"] for row in read_report_rows(tmp_path, "reference_areas")
    ] == ["1"]
    assert run("locality_catch_rates") == [(1, 5, 11, 1, 3, 0.9, 300, 1)]
    assert run("locality_yearly_series") == [
        (1, 2000, "5-11-1", "5+6", 3, 0.9, 300, 200, 424.264069, "Feb", 0.9, 0.75),
        (1, 2000, "5-11-2", "5+6", 1, 0.1, 100, 100, None, "Jun", 0.1, 0.25),
    ]


def test_cpue_arithmetic_geometric_and_harmonic_means(run):
    rows = [catch_row(landed_kg=kg) for kg in (0.0, 10.0, 40.0)] + [
        catch_row(best_date=date(2001, 1, 1))
    ]
    assert run("cpue_annual_means", merged_catch=rows) == [
        (5, 2000, 3, 2, 16.666667, 20, 16, 9.6, 0),
        (5, 2001, 1, 1, 100, 100, 100, None, 1),
    ]


def test_moving_average_windows_are_anchored_to_latest_date(run):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in (0, 16, 285)]
    rows = [
        catch_row(best_date=day, landed_kg=kg)
        for day, kg in zip(days, (1.0, 10.0, 30.0))
    ]
    expected = [
        (5, days[2] - timedelta(10), 1, days[1], 10),
        (5, days[2], 2, days[2], 20),
    ]
    assert run("cpue_moving_average", merged_catch=rows) == expected


def test_missing_depth_is_imputed_with_trip_mean(run):
    rows = [catch_row(depth_m=100.0), catch_row(depth_m=None, landed_kg=300.0)]
    rows.append(catch_row_with_duration(120, depth_m=200.0, landed_kg=0.0))
    assert run("depth_preference_profile", merged_catch=rows) == [
        (100, 1, 0.1, 1, 0.5, 0.25, 0.5, 0.25),
        (150, 1, 0.3, 1, 0.5, 0.25, 1, 1),
        (200, 0, 0, 2, 0, 0.5, 1, 1),
    ]


def test_dockside_landing_is_assigned_to_most_fished_area_of_trip(run):
    rows = [
        catch_row(),
        catch_row(locality_code=2),
        catch_row(major_code="09", minor_code="35", locality_code=7),
    ]
    rows.append(
        catch_row(log_type="DMP", major_code=None, species_code="418", landed_kg=70.0)
    )
    assert run("dockside_trip_areas", merged_catch=rows) == [
        (*EVENT_KEY, 5, 11, 2, 70, 0)
    ]


def test_qualified_vessels_meet_trip_and_year_thresholds(run):
    years_by_vessel = {1: (1999, 2001, 2002, 2004), 2: (2001, 2002)}
    trips = [
        (0, vessel, datetime(year, 1, 1))
        for vessel, years in years_by_vessel.items()
        for year in years
    ] * 5
    trips += [(0, 2, datetime(2003, 1, 1))] * 4
    assert run("qualified_vessels", fishing_trips=trips) == [
        (1, 4, 20, "1999, 2001-2002, and 2004")
    ]


def test_trip_category_correction_and_sector_labels(run):
    hake_category = "OPT A - HAKE QUOTA (SHORESIDE)"
    hake_trip = {
        "trip_category": hake_category,
        "trip_start": datetime(2021, 1, 1),
        "target_codes": ["225"],
    }
    licences = [
        {"code": 17, "name": "SABLEFISH"},
        {"code": 21, "name": "halibut"},
        {"code": 1, "name": "Crab"},
    ]
    trips = [
        {"trip_id": 1, **hake_trip, "fisheries": licences},
        {"trip_id": 2, **hake_trip, "hail_in_comment": "went BOTTOM fishing"},
        {"trip_id": 3, **hake_trip, "hail_out_comment": ""},
    ]
    categories = [
        category
        for _, category, _ in run("trip_category_correction", fishing_trips=trips)
    ]
    assert categories == [hake_category, "OPT A - QUOTA", None]
    assert run("trip_sector_labels") == [(1, 2, 2, "Sablefish & Halibut")]


def test_assigns_areas_by_code_and_coordinates(run):
    rows = [
        catch_row(event_id=1, mgmt_area=12, mgmt_subarea=14),
        catch_row(
            event_id=2,
            major_code="03",
            minor_code="23",
            longitude=-131.2,
            latitude=52.0,
            landed_kg=300.0,
        ),
    ]
    polygons = polygon(
        4, box(-132, 51.5, -130, 53), layer="locality", major=7, minor=2, locality=3
    )
    polygons[0] |= {"minor": 1, "locality": None}
    for polygon_id, (label, east) in enumerate(
        {"Mud": -129, "Rock": -130, "Land": -131.5}.items(), start=5
    ):
        polygons += polygon(
            polygon_id, box(-132, 51, east, 53), layer="substrate", label=label
        )
    assert run("stock_area_assignment", merged_catch=rows, area_polygons=polygons) == [
        (*EVENT_KEY, 1, "5AB", "GS", "gully-GS", 5, "5AB"),
        (*EVENT_KEY, 2, "3C", "", "major-3+4", 7, "5C"),
    ]
    assert run("management_area_coding") == [("5A", 2000, 1, 0.1), ("5C", 2000, 1, 0.3)]
    assert run("event_locality_assignment") == [
        (*EVENT_KEY, 1, None, 5, 11, 1, False),
        (*EVENT_KEY, 2, 4, 7, 1, 3, True),
    ]
    assert run("substrate_occurrence") == [
        ("Land", 0, 0, None, None),
        ("Mud", 2, 400, 66.666667, 57.142857),
        ("Rock", 1, 300, 33.333333, 42.857143),
    ]


def test_inshore_events_with_unknown_area_are_allocated_proportionally(run):
    minor_codes = ["12", "12", "20", "14", "00", "99", "00", "00"]
    rows = [
        catch_row(event_id=i, major_code="01", minor_code=code)
        for i, code in enumerate(minor_codes)
    ]
    stocks = [
        stock
        for *_, stock, is_allocated in run(
            "unknown_minor_allocation", merged_catch=rows
        )
        if is_allocated
    ]
    assert stocks == ["5AB", "5AB", "3CD", "4B"]


def test_dendrogram_merges_species_landed_together_first(run, tmp_path):
    # Catch shares of species 042, 396 and 418 by trip: (1/4, 3/4, 0), (1/2, 1/2, 0) and (0, 1/2, 1/2).
    landings = [
        (1, "042", 2),
        (1, "396", 3),
        (1, "396", 3),
        (2, "042", 4),
        (2, "396", 4),
        (3, "396", 7),
        (3, "418", 7),
    ]
    rows = [
        catch_row(trip_id=trip_id, species_code=code, landed_kg=kg)
        for trip_id, code, kg in landings
    ]
    rows += [
        catch_row(species_code="418", landed_kg=-1.0),
        catch_row(major_code="09"),
        catch_row(major_code="01"),
    ]
    merges = run("species_dendrogram", merged_catch=rows)
    assert merges == [("5AB", 1, "042", "396", 1.5, 2), ("5AB", 2, "042", "418", 3, 3)]
    assert [row["tree"] for row in read_report_rows(tmp_path, "species_trees")] == [
        "(('042':1.5,'396':1.5):1.5,'418':3);"
    ]
