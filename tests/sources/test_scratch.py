"""Test temporary bucketed tables and shuffle file cleanup."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from shoalmark.sources import bucketed_tables, materialize, shuffles_released
from shoalmark.sources.scratch import SHUFFLE_CLEANUP_SETTING
from tests.support import collect_by_key, get_physical_plan


def test_bucketed_tables_join_without_shuffle_and_are_cleaned_up(spark, as_if_large):
    tables_before = spark.catalog.listTables()
    with bucketed_tables(spark, "id") as save:
        squares_df = save(spark.range(100).withColumn("square", col("id") * col("id")))
        joined_df = squares_df.join(save(spark.range(3, 100)), "id", "left_anti")
        assert "Exchange" not in get_physical_plan(joined_df)
        assert collect_by_key(save(joined_df), "id", value="square") == {
            0: 0,
            1: 1,
            2: 4,
        }
        files = [Path(urlparse(uri).path) for uri in squares_df.inputFiles()]
        assert len(files) == 8
    assert spark.catalog.listTables() == tables_before and not any(
        file.exists() for file in files
    )


def list_shuffle_files(spark):
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_shuffle_files_are_removed_after_query_completes(spark):
    files_before = list_shuffle_files(spark)
    with shuffles_released(spark):
        materialize(spark.range(100).repartition(3))
    # Poll because executors remove shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - files_before

    no_cleanup_df = spark.range(100).repartition(3)
    no_cleanup_df.collect()
    assert list_shuffle_files(spark) - files_before


def test_shuffle_cleanup_setting_is_restored_after_exception(spark):
    with pytest.raises(KeyError), shuffles_released(spark):
        raise KeyError
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
