from datetime import datetime

import pytest

from shoalmark.plans.catch import (
    audits,
    databases,
    events,
    extracts,
    loads,
    reports,
    slips,
)
from shoalmark.sources import MissingColumnsError, Workspace, load
from shoalmark.sources.tables import CSV_OPTIONS
from tests.rows import SPECIES, catch_row
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_records,
    read_report_rows,
    table,
    write_source,
)


def test_area_levels_use_independent_modes_with_ties_broken_by_larger_code(spark):
    codes = [
        ("05", "11", 0),
        ("05", "08", 0),
        ("06", None, 0),
        ("00", "xx", 2),
        ("00", None, None),
        ("00", "00", 0),
    ]
    rows = [
        catch_row(
            event_id=1, major_code=major, minor_code=minor, locality_code=locality
        )
        for major, minor, locality in codes
    ]
    key_only_row = {"database_name": "A", "trip_id": 1, "event_id": 2}
    actual = collect_by_key(
        events.build_event_records(
            table(spark, "merged_catch", [*rows, key_only_row]).repartition(4)
        ),
        "event_id",
    )
    assert [actual[1][name] for name in ("major", "minor", "locality", "catch_kg")] == [
        5,
        11,
        2,
        600,
    ]
    assert [
        actual[2][name] for name in ("major", "fid", "x", "effort_min", "catch_kg")
    ] == [0, 0, None, 0, 0]


def test_event_records_use_single_shuffle_and_column_pruning(spark, tmp_path):
    catch_df = load(
        spark, write_source(tmp_path, merged_catch=[catch_row()]), "merged_catch"
    )
    assert (
        get_physical_plan(events.build_event_records(catch_df)).count("Exchange") == 1
    )
    assert "fishery_sector" not in get_physical_plan(
        events.build_event_records(catch_df).select("major", "catch_kg")
    )
    with pytest.raises(MissingColumnsError, match="depth_m"):
        events.build_event_records(catch_df.drop("depth_m"))


def test_filters_are_pushed_down_and_code_lookups_are_constant_folded(spark, tmp_path):
    catch_df = load(
        spark, write_source(tmp_path, merged_catch=[catch_row()]), "merged_catch"
    )
    plan = get_physical_plan(
        databases.extract_database_catch(catch_df, "ARCHIVE", "042")
    )
    assert (
        "EqualTo(database_name,ARCHIVE)" in plan and "EqualTo(species_code,042)" in plan
    )
    assert "from_json" not in plan


def test_saved_extracts_are_reused_until_refreshed(spark, tmp_path):
    source = write_source(
        tmp_path / "in", merged_catch=[catch_row()], species_codes=SPECIES
    )
    output_dir = tmp_path / "out"
    jobs = (
        events.catch_event_extract,
        events.density_map_points,
        databases.commercial_catch_merge,
    )
    assert [job(spark, source, output_dir).count() for job in jobs] == [1, 1, 1]
    write_source(tmp_path / "in", merged_catch=[catch_row(), catch_row()])
    assert [job(spark, source, output_dir).count() for job in jobs] == [1, 1, 1]
    assert [job(spark, source, output_dir, refresh=True).count() for job in jobs] == [
        2,
        2,
        2,
    ]


def test_source_can_be_overridden_per_database(spark, tmp_path):
    shared_rows = [
        catch_row(event_id=1),
        catch_row(database_name="ARCHIVE"),
        catch_row(database_name="FLEETOPS"),
    ]
    source = write_source(tmp_path / "shared", merged_catch=shared_rows)
    archive_source = write_source(
        tmp_path / "archive",
        merged_catch=[catch_row(database_name="ARCHIVE", event_id=2)],
    )
    merged_df = databases.commercial_catch_merge(
        spark, source, tmp_path, database_sources={"ARCHIVE": archive_source}
    )
    assert collect_by_key(merged_df, "database_name", "event_id", value="eid") == {
        ("ARCHIVE", 2): 1,
        ("TRAWLLOG", 1): 2,
    }


def test_named_extracts_accept_parameters_and_record_them_in_metadata(spark, tmp_path):
    rows = [catch_row(landed_kg=None, landed_pcs=1000), catch_row(depth_m=900.0)]
    source = write_source(tmp_path, merged_catch=rows, species_codes=SPECIES)
    result_df = extracts.run_extract(
        spark, source, "group_totals", groups=["rockfish"], max_depth_m=500
    )
    assert collect_by_key(result_df, "species_group", value="landed_t") == {
        "rockfish": 1.5
    }
    assert (
        result_df.schema[0].metadata.items()
        >= {"query": "group_totals", "source": source, "species": "396"}.items()
    )
    with pytest.raises(ValueError, match="Unknown catch query"):
        extracts.run_extract(spark, source, "nothing")
    with pytest.raises(ValueError, match="Unknown species group"):
        extracts.species_group_extract(spark, source, groups=["whales"])


def test_report_tables_use_wide_format_and_exclude_seamounts(spark, tmp_path):
    rows = [
        catch_row(),
        catch_row(gear="Bottom Trawl", best_date=None),
        catch_row(locality_code=8, landed_kg=500.0),
    ]
    reports.catch_report_tables(
        spark, write_source(tmp_path, merged_catch=rows), tmp_path
    )
    assert read_report_rows(tmp_path, "catch_by_gear") == [
        {"year": "999", "BOTTOM TRAWL": "0.0", "Bottom Trawl (2)": "0.1"},
        {"year": "2000", "BOTTOM TRAWL": "0.1", "Bottom Trawl (2)": "0.0"},
    ]
    expected_removal = {
        "year": "2000",
        "seamount": "Dellwood",
        "n_records": "1",
        "tonnes": "0.5",
    }
    assert read_report_rows(tmp_path, "seamount_removals") == [expected_removal]


def test_stock_totals_are_split_by_trawl_gear(spark):
    rows = [
        catch_row(major_code="07", landed_kg=3000.0),
        catch_row(
            major_code="07", landed_kg=None, discarded_kg=1000.0, gear="midwater trawl"
        ),
        catch_row(
            major_code="07",
            landed_kg=2000.0,
            gear=None,
            species_code="440",
            best_date=None,
        ),
        catch_row(major_code="07", landed_kg=-50.0),
        catch_row(locality_code=8),
    ]
    totals = {
        tuple(row.values())
        for row in collect_records(
            reports.compute_stock_gear_totals(table(spark, "merged_catch", rows))
        )
    }
    assert totals == {
        ("396", "5C", 2000, 3, 1, 0, 0.25),
        ("440", "5CD", 9999, 0, 0, 2, None),
    }


def test_inventory_counts_nulls_and_includes_empty_tables(spark, tmp_path):
    rows = [catch_row(gear=None), catch_row(gear="")]
    source = write_source(
        tmp_path, merged_catch=rows, landing_slips=[], species_codes=SPECIES
    )
    inventory = collect_by_key(
        audits.source_table_inventory(spark, source), "table_name", "column_name"
    )
    assert {name for name, _ in inventory} == {"merged_catch", "landing_slips"}
    assert list(inventory["merged_catch", "gear"].values())[2:] == [6, 2, 1]
    assert list(inventory["landing_slips", "slip_id"].values())[2:] == [1, 0, 0]


def test_cleaned_catch_has_no_duplicates(spark, tmp_path):
    early_load = datetime(2000, 6, 2)
    late_load = datetime(2001, 1, 1)
    duplicates = [(early_load, 1.0), (early_load, 2.0), (late_load, 9.0)]
    rows = [
        catch_row(event_id=1, species_code=None, loaded_at=loaded_at, landed_kg=kg)
        for loaded_at, kg in duplicates
    ]
    [audit_row] = collect_records(
        audits.repeated_catch_keys(
            spark, write_source(tmp_path, merged_catch=rows), tmp_path
        )
    )
    assert (
        audit_row["species_code"],
        audit_row["n_removed"],
        audit_row["removed_kg"],
        audit_row["kept_kg"],
    ) == ("NA", 2, 10, 2)
    cleaned_df = Workspace(spark, tmp_path).saved("cleaned_catch")
    [retained_row] = collect_records(cleaned_df)
    assert retained_row.items() >= {**rows[1], "species_code": "NA"}.items()
    assert audits.repeats(audits.deduplicate_catch(cleaned_df)).isEmpty()


def test_deduplication_sorts_only_duplicate_rows(spark, tmp_path):
    catch_df = load(
        spark, write_source(tmp_path, merged_catch=[catch_row()]), "merged_catch"
    )
    plan = get_physical_plan(audits.deduplicate_catch(catch_df))
    assert plan.count("ShuffledHashJoin") == 2
    assert "SortMergeJoin" not in plan and "Broadcast" not in plan
    assert plan.rindex("Sort ") < plan.index("LeftSemi") < plan.index("LeftAnti")


def test_deduplication_handles_null_keys_in_unique_and_duplicate_rows(
    spark, as_if_large
):
    key_cols = ("database_name", "trip_id", "event_id", "species_code")
    row_counts = {
        ("A", 1, 1, "396"): 3,
        ("A", 1, 1, "440"): 1,
        ("A", 1, 1, None): 1,
        ("A", 1, 1, "NA"): 1,
        (None, None, None, ""): 2,
        # These two event keys collide because the hash function skips nulls.
        ("A", None, 7, "396"): 1,
        ("A", 7, None, "396"): 1,
    }
    rows = [
        {**dict(zip(key_cols, values)), "landed_kg": 2.0}
        for values, n in row_counts.items()
        for _ in range(n)
    ]
    catch_df = table(spark, "merged_catch", rows).repartition(3)
    deduplicated_df = audits.deduplicate_catch(catch_df)
    assert deduplicated_df.dtypes == [
        *catch_df.dtypes,
        ("n_removed", "bigint"),
        ("removed_kg", "double"),
    ]
    assert sorted(
        map(
            tuple,
            deduplicated_df.select(*key_cols, "n_removed", "removed_kg").collect(),
        ),
        key=str,
    ) == [
        ("A", 1, 1, "396", 2, 4),
        ("A", 1, 1, "440", 0, 0),
        ("A", 1, 1, "NA", 1, 2),
        ("A", 7, None, "396", 0, 0),
        ("A", None, 7, "396", 0, 0),
        (None, None, None, "", 1, 2),
    ]
    assert audits.deduplicate_catch(catch_df.limit(0)).isEmpty()


def test_slips_round_trip_through_csv(spark, tmp_path):
    # Synthetic remarks that cover CSV parsing edge cases.
    remarks = [
        'a, "b"',
        "ends in \\",
        '\\"',
        " padded ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "é 🐟",
        "#x",
        None,
    ]
    base_slip = {
        "slip_year": 1990,
        "species_code": "042",
        "weight": 2.0,
        "weight_unit": "MET",
    }
    valid_rows = [
        {**base_slip, "slip_id": i, "remark": text} for i, text in enumerate(remarks)
    ]
    invalid_overrides = [
        {"species_code": None, "weight": None},
        {"weight": -1.0, "weight_unit": None},
        {"weight_unit": "TON"},
    ]
    invalid_rows = [
        {**valid_rows[0], "slip_id": 100 + i, **overrides}
        for i, overrides in enumerate(invalid_overrides)
    ]
    table(spark, "landing_slips", valid_rows + invalid_rows).write.options(
        **CSV_OPTIONS
    ).csv(str(tmp_path / "landing_slips.csv"))

    summary = collect_by_key(slips.ingest_slips(spark, tmp_path, tmp_path), "status")
    assert summary["ok"]["kg"] == 2000 * len(remarks)
    assert summary["ok"]["remark_chars"] == sum(len(text) for text in remarks if text)
    workspace = Workspace(spark, tmp_path)
    assert collect_by_key(
        workspace.saved("valid_slips"), "slip_id", value="remark"
    ) == dict(enumerate(remarks))
    rejected = collect_by_key(
        workspace.saved("rejected_slips"), "slip_id", value="status"
    )
    assert rejected == {100: "no_species", 101: "bad_weight", 102: "bad_unit"}


def test_event_totals_upsert_resumes_from_last_applied_load(spark, tmp_path):
    rows = [
        catch_row(event_id=1, loaded_at=datetime(year, 1, 1))
        for year in (1999, 2000, 2020)
    ]
    source = write_source(
        tmp_path,
        merged_catch=[*rows, catch_row(trip_id=99_999, loaded_at=datetime(2010, 1, 1))],
    )
    partial_df = loads.event_totals_upsert(
        spark,
        source,
        tmp_path,
        loads.LOAD_START_DATES[:1],
        until=loads.LOAD_START_DATES[1],
    )
    assert collect_by_key(partial_df, "trip_id", value="n_rows") == {1: 2}
    resumed_df = loads.event_totals_upsert(spark, source, tmp_path)
    landed_kg = collect_by_key(
        resumed_df, "trip_id", "first_load", "last_load", value="landed_kg"
    )
    assert landed_kg == {(1, 1, 4): 300, (99_999, 3, 3): 100}
    assert_same_rows(
        collect_records(loads.event_totals_upsert(spark, source, tmp_path)),
        collect_records(resumed_df),
    )
    with pytest.raises(
        ValueError, match="Load 4 was applied from 2016-07-01 to the end"
    ):
        loads.event_totals_upsert(
            spark, source, tmp_path, [*loads.LOAD_START_DATES, "2019-01-01"]
        )
