import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoalmark.sources.folders import Folder
from shoalmark.streaming.catch_totals import follow_catch_totals
from shoalmark.streaming.sensor_minutes import follow_sensor_minutes
from tests.rows import catch_row
from tests.support import make_arrow_table, collect_by_key, collect_records


@pytest.fixture
def arrivals(tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    return folder


def write_stream_file(folder, schema, rows):
    path = folder / f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(schema, rows), path)
    return path


@pytest.fixture(params=["before the table is written", "after the table is written"])
def crash(request, monkeypatch):
    """Run a stream and inject a failure into its next micro-batch."""
    original_write_json = Folder.write_json

    def failing_write_json(*args):
        if request.param.startswith("after"):
            original_write_json(*args)
        raise RuntimeError("Stopped by the test")

    def run_with_failure(run_stream):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "write_json", failing_write_json)
            run_stream()

    return run_with_failure


def test_catch_rows_are_counted_exactly_once_across_restart(
    spark, arrivals, tmp_path, crash
):
    def run_stream():
        return follow_catch_totals(spark, arrivals, tmp_path / "out", files_per_batch=1)

    assert collect_records(run_stream()) == []
    row = catch_row(landed_kg=1000.0, best_date=date(2020, 3, 31))
    write_stream_file(arrivals, "merged_catch", [row, row, catch_row(best_date=None)])
    assert collect_by_key(run_stream(), "fishing_year", value="landed_t") == {2019: 2}

    late_file = write_stream_file(
        arrivals,
        "merged_catch",
        [row, {**row, "best_date": date(1981, 4, 1), "major_code": None}],
    )
    os.utime(late_file, (1e9, 1e9))
    crash(run_stream)
    assert collect_by_key(
        run_stream(), "fishing_year", "major_code", value="landed_t"
    ) == {(2019, "05"): 3, (1981, "00"): 1}


def test_retransmitted_readings_are_deduplicated_across_restart(
    spark, arrivals, tmp_path, crash
):
    def run_stream():
        return follow_sensor_minutes(
            spark, arrivals, tmp_path / "out", files_per_batch=1, state_partitions=3
        )

    def make_reading(day, second, value):
        return "net.log", None, datetime(2020, 6, day, 8, 0, second), 1, value

    assert collect_records(run_stream()) == []
    write_stream_file(
        arrivals,
        "sensor_readings",
        [make_reading(9, 1, 4.0)] * 2
        + [make_reading(9, 2, 0.0), make_reading(9, 3, None)],
    )
    run_stream()
    write_stream_file(
        arrivals,
        "sensor_readings",
        [make_reading(9, 1, 4.0), make_reading(9, 1, 6.0), make_reading(1, 59, 7.0)],
    )
    crash(run_stream)
    write_stream_file(arrivals, "sensor_readings", [make_reading(9, 1, 6.0)])
    minute_stats = {
        start.day: list(row.values())[3:]
        for start, row in collect_by_key(run_stream(), "minute_start").items()
    }
    assert minute_stats == {9: [2, 5, 4, 6], 1: [1, 7, 7, 7]}
    assert (
        len(
            list(
                (tmp_path / "out" / "sensor_minutes.checkpoint").glob("state/0/[0-9]*")
            )
        )
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
