from pathlib import Path

import pytest

from shoalmark.cli import main, parse_parameter
from shoalmark.registry import UnknownJobError, get_all_jobs, run_job
from shoalmark.sources import Workspace
from tests.support import collect_by_key, write_source


def test_every_job_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in get_all_jobs().items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []


def test_unknown_job_is_rejected_with_a_suggestion(spark):
    with pytest.raises(UnknownJobError, match="catch_reconstruction"):
        run_job(spark, "catch_reconstructoin", "nowhere")


@pytest.mark.parametrize(
    "assignment, expected",
    [
        ("species=042", "042"),
        ("species=396", "396"),
        ("species=['042', '396']", ["042", "396"]),
        ("budget=250", 250),
        ("reference_years=(1997, 2005)", (1997, 2005)),
        ("reported_from=None", None),
        ("pattern=catch|slip", "catch|slip"),
        ("since=2020-11-12", "2020-11-12"),
    ],
)
def test_parameters_are_parsed_as_literals_or_strings(assignment, expected):
    assert parse_parameter(assignment)[1] == expected


def test_list_and_describe(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_jobs())
    main(["describe", "otolith_request"])
    assert "budget = 500" in capsys.readouterr().out


def test_run_saves_the_result(spark, tmp_path):
    rows = [
        {
            "database_name": "A",
            "trip_id": 1,
            "event_id": 1,
            "species_code": "042",
            "landed_kg": 5.0,
        }
    ]
    source_dir = write_source(tmp_path / "in", merged_catch=rows)
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "fishing_event_records",
            source_dir,
            "--out",
            output_dir,
            "--set",
            "species=042",
            "--show",
            "0",
        ]
    )
    saved_df = (
        Workspace(spark, output_dir).child("results").saved("fishing_event_records")
    )
    assert collect_by_key(saved_df, "trip_id", value="catch_kg") == {1: 5.0}


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "overlong_events", str(tmp_path)])
    assert "No table named merged_catch" in capsys.readouterr().err
