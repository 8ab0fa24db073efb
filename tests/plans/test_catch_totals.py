"""Tests that commercial and research catch totals neither drop nor double-count rows."""

from datetime import date

from shoalmark.plans.catch import audits, composition, events, extracts, reports
from shoalmark.plans.spatial import communities
from shoalmark.plans.survey import catches
from shoalmark.sources import Workspace
from tests.rows import SPECIES, catch_row, stratum_row, tow_row
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_records,
    read_report_rows,
    write_source,
)


def test_dockside_deep_and_unlisted_catch_is_included_except_in_coastal_extract(
    spark, tmp_path
):
    rows = [
        catch_row(event_id=1),
        catch_row(event_id=1, species_code="XYZ", landed_kg=None, landed_pcs=7),
        catch_row(log_type="DMP", major_code=None, depth_m=None, landed_kg=20.0),
        catch_row(depth_m=5000.0, landed_kg=3.0),
    ]
    source = write_source(tmp_path, merged_catch=rows, species_codes=SPECIES)
    assert collect_by_key(
        extracts.trip_catch_totals(spark, source), "trip_id", value="species_kg"
    ) == {1: 123}
    assert collect_by_key(
        extracts.fishery_target_totals(spark, source), "fid", value="species_t"
    ) == {1: 0.123}
    companion_totals = collect_by_key(
        extracts.companion_species_catch(spark, source),
        "species_code",
        value="landed_t",
    )
    assert companion_totals == {"396": 0.123, "XYZ": 0.007}
    group_totals = collect_by_key(
        extracts.species_group_extract(spark, source), "species_group", value="landed_t"
    )
    assert group_totals == {"fish": 0.1, "rockfish": 0.1}
    assert collect_by_key(
        composition.concurrent_species_top(spark, source),
        "species_code",
        value="tonnes",
    ) == {"396": 0.1}


def test_boundary_region_catch_is_assigned_to_assessed_stock(spark, tmp_path):
    rows = [
        catch_row(major_code="06", longitude=-131.0, latitude=52.0),
        catch_row(major_code="09", minor_code="34"),
        catch_row(major_code="09", minor_code="34", species_code="405"),
    ]
    totals_df = reports.stock_gear_catch(
        spark, write_source(tmp_path, merged_catch=rows)
    )
    assert collect_by_key(totals_df, "species_code", "stock", value="bottom_t") == {
        ("396", "5C"): 0.2,
        ("405", "5E"): 0.1,
    }


def test_event_spanning_year_boundary_is_assigned_to_start_year(spark, tmp_path):
    dates_by_event = {
        1: (date(1996, 12, 31), date(1997, 1, 1)),
        2: (date(1997, 1, 1), None),
        3: (date(2005, 12, 31), date(2006, 1, 1)),
        4: (None, date(2006, 1, 1)),
    }
    rows = [
        catch_row(event_id=event_id, best_date=day)
        for event_id, dates in dates_by_event.items()
        for day in dates
    ]
    source = write_source(tmp_path, merged_catch=rows, species_codes=SPECIES)
    workspace = Workspace(spark, tmp_path)
    from_source_df = events.get_event_weights_between(
        workspace, source, "396", 1997, 2005
    )
    events.get_or_create_event_weights(workspace, source, "396")
    from_saved_df = events.get_event_weights_between(
        workspace, source, "396", 1997, 2005
    )
    for df, date_col in ((from_source_df, "best_date"), (from_saved_df, "event_date")):
        assert f"GreaterThanOrEqual({date_col},1997-01-01)" in get_physical_plan(df)
        assert collect_by_key(df, "event_id", value="landed") == {2: 200, 3: 200}


def test_species_matrix_keeps_target_and_top_species_and_groups_rest_as_other(
    spark, tmp_path
):
    weights = {"396": 1.0, "418": 50.0, "602": 20.0, "614": 5.0}
    rows = [
        catch_row(event_id=1, species_code=code, landed_kg=kg)
        for code, kg in weights.items()
    ]
    matrix_df = communities.event_species_matrix(
        spark, write_source(tmp_path, merged_catch=rows), top=1
    )
    assert collect_by_key(matrix_df, "species_code", value="kg") == {
        "396": 1,
        "418": 50,
        "other": 25,
    }


def test_inventory_includes_only_commercial_tables(spark, tmp_path):
    source = write_source(tmp_path, merged_catch=[catch_row()])
    spark.range(1).write.parquet(f"{source}/old_catch.parquet")
    assert {
        row["table_name"]
        for row in collect_records(audits.source_table_inventory(spark, source))
    } == {"merged_catch"}


def test_duplicate_tows_are_counted_once_unless_catches_differ(spark, tmp_path):
    tows = [
        tow_row(kg, set_no=set_no)
        for set_no, kg in ((1, 100), (1, 100), (2, 30), (2, 4), (3, 0))
    ]
    [row] = collect_records(
        catches.survey_catch_totals(spark, write_source(tmp_path, survey_sets=tows))
    )
    assert (row["n_sets"], row["tonnes"]) == (2, 0.134)


def test_research_removals_estimate_weight_from_piece_and_hook_counts(spark, tmp_path):
    weighed_catch = {"species_code": "396", "weight_kg": 20.0, "pieces": 10}
    count_only_catch = {"species_code": "396", "pieces": 3}
    hooks = [{"species_code": code} for code in ("396", "396", "614", None)]
    tows = [
        tow_row(set_no=-1, catches=[weighed_catch]),
        tow_row(
            set_no=-1,
            catches=[weighed_catch, {"species_code": "418", "weight_kg": 5.0}],
            survey_id=9,
        ),
        tow_row(catches=[count_only_catch, {"weight_kg": 99.0}], usability=9),
        tow_row(0, survey_id=2, survey_year=2006, hooks=hooks),
    ]
    source = write_source(
        tmp_path, survey_sets=tows, survey_strata=[stratum_row(1, survey_desc="Sound")]
    )
    actual = collect_by_key(
        catches.research_removals(spark, source, tmp_path), "survey_id", "species_code"
    )
    assert {key: (row["n_hauls"], row["tonnes"]) for key, row in actual.items()} == {
        (1, "396"): (2, 0.026),
        (1, "418"): (1, 0.005),
        (2, "396"): (1, 0.004),
        (2, "614"): (1, 0),
    }
    report_rows = read_report_rows(tmp_path, "research_removals", "species_code=396")
    assert [(row["survey_desc"], float(row["2005"])) for row in report_rows] == [
        ("Sound", 0.026),
        ("", 0),
    ]


def test_community_matrix_includes_sets_with_coordinates(spark, tmp_path):
    crab = {"species_code": "CRB", "weight_kg": 6.0, "pieces": 3}
    starfish = {"species_code": "STR", "pieces": 1}
    tows = [
        tow_row(set_id=1, catches=[crab], end_depth_m=250.0, lat_min=None),
        tow_row(
            set_id=2,
            catches=[{"species_code": "CRB", "pieces": 5}, starfish],
            end_depth_m=0.0,
        ),
        tow_row(set_id=3),
    ]
    species = [
        *SPECIES,
        *({"species_code": code, "taxon": "invertebrate"} for code in ("CRB", "STR")),
    ]
    source = write_source(tmp_path, survey_sets=tows, species_codes=species)
    actual = collect_by_key(
        catches.survey_community_matrix(spark, source, tmp_path),
        "set_id",
        "species_code",
    )
    assert {key: tuple(row.values())[4:] for key, row in actual.items()} == {
        (1, "CRB"): (-129, 0, 200, 6),
        (2, "CRB"): (-129, 51, 150, 10),
        (2, "STR"): (-129, 51, 150, 0),
    }
    [wide_row] = collect_records(Workspace(spark, tmp_path).saved("survey_communities"))
    assert (wide_row["set_id"], wide_row["CRB"], wide_row["STR"]) == (2, 10, 0)
