from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoalmark.sources import Report, Workspace, materialize
from shoalmark.sources.folders import Folder
from shoalmark.sources.folders import Folder
from shoalmark.sources.keyed import KeyedTable
from shoalmark.sources.scratch import get_checkpoint_folder, working_tables
from tests.support import collect_by_key, collect_records, read_report_rows, table


def never():
    raise AssertionError("The saved stage should have been reused")


@pytest.fixture
def stop_before_manifest(monkeypatch):
    """Run a step and interrupt it after writing the data files but before writing the manifest."""

    def run(step):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "write_json", MagicMock(side_effect=InterruptedError))
            step()

    return run


def test_stage_is_reused_only_when_settings_match(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.stage("rows", lambda: spark.range(1), {"years": {1: (1997, 2005)}})
    workspace.stage("rows", lambda: spark.range(2), {"years": {1: (1997, 2006)}})
    assert workspace.stage("rows", never, {"years": {1: (1997, 2005)}}).count() == 1
    assert workspace.saved("rows").count() == 2

    refreshed = Workspace(spark, tmp_path, refresh=True)
    assert (
        refreshed.stage(
            "rows", lambda: spark.range(3), {"years": {1: (1997, 2005)}}
        ).count()
        == 3
    )
    assert len(list(workspace.versions("rows"))) == 3


def test_incomplete_stage_is_rebuilt(spark, tmp_path, stop_before_manifest):
    workspace = Workspace(spark, tmp_path)
    stop_before_manifest(lambda: workspace.stage("rows", lambda: spark.range(1), {}))
    assert workspace.saved("rows") is None
    assert workspace.stage("rows", lambda: spark.range(2), {}).count() == 2


def test_partitioned_tables_preserve_leading_zeros_and_column_order(spark, tmp_path):
    df = table(spark, "species_code string, kg double", [("042", 1.0), ("396", 2.0)])
    Workspace(spark, tmp_path).save("fish", df, partition_by=["species_code"])
    saved_df = Workspace(spark, tmp_path).saved("fish")
    assert saved_df.dtypes == df.dtypes
    assert collect_by_key(saved_df, "species_code", value="kg") == {"042": 1, "396": 2}


def test_reports_are_sorted_within_partitions(spark, tmp_path):
    df = table(
        spark,
        "part string, n int, note string",
        [("a", 2, 'x, "y"'), ("b", 3, None), ("a", 1, " z ")],
    )
    Workspace(spark, tmp_path).report(
        Report("whole", df, ["n"]), Report("parts", df, ["n"], ["part"])
    )
    assert [row["note"] for row in read_report_rows(tmp_path, "whole")] == [
        " z ",
        'x, "y"',
        "",
    ]
    assert [row["n"] for row in read_report_rows(tmp_path, "parts", "part=a")] == [
        "1",
        "2",
    ]


def test_concurrent_step_exception_propagates(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        Workspace(spark, tmp_path).concurrently([lambda: 1, lambda: 1 / 0])


def test_materialize_writes_to_checkpoint_folder(spark):
    folder = get_checkpoint_folder(spark).path.removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_checkpoint_folder():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_loads_are_merged_exactly_once(spark, tmp_path, stop_before_manifest):
    totals = KeyedTable(Workspace(spark, tmp_path), "totals", ["key"], {"n": F.sum})

    def merge(load_id, *rows):
        totals.merge(load_id, table(spark, "key int, n bigint", rows))

    assert totals.read() is None
    merge(0)
    assert collect_records(totals.read()) == []
    merge(1, (1, 10), (2, 20), (2, 1), (None, 7))
    stop_before_manifest(lambda: merge(2, (2, 100), (6, 60)))
    assert collect_by_key(totals.read(), "key", value="n") == {1: 10, 2: 21, None: 7}

    for load_id in (2, 2, 1):
        merge(load_id, (2, 100), (6, 60))
    assert collect_by_key(totals.read(), "key", value="n") == {
        1: 10,
        2: 121,
        6: 60,
        None: 7,
    }
    assert sorted(totals.applied_loads()) == [0, 1, 2]


def test_small_sparse_loads_do_not_rewrite_table(spark, tmp_path):
    totals = KeyedTable(Workspace(spark, tmp_path), "totals", ["id"], {"n": F.sum})
    totals.merge(0, spark.range(10_000).withColumn("n", lit(1)))
    for load_id in range(1, 5):
        totals.merge(load_id, spark.range(0, 10_000, 500).withColumn("n", lit(1)))

    row_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in tmp_path.glob("totals/v00005/*/")
    }
    assert row_counts == {"load": 20, "compacted": 20}
    assert totals.superseded_folders() == [
        f"{tmp_path}/totals/v0000{version}/load" for version in range(2, 6)
    ]
    assert collect_by_key(totals.read().groupBy("n").count(), "n", value="count") == {
        1: 9980,
        5: 20,
    }


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as save:
        df = save(spark.range(3))
        files = df.inputFiles()
        materialized_df = materialize(df)
    assert materialized_df.count() == 3 and not any(
        Folder(spark, path).exists() for path in files
    )
