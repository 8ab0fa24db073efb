"""Test published tables and views: listings, shuffle-free joins and persistence across sessions."""

import logging
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from shoalmark.plans.catch.publication import (
    publish_working_tables,
    saved_table_catalog,
    table_listing,
)
from shoalmark.sources import (
    Buckets,
    Catalog,
    Workspace,
    load_all,
    run_statement,
    table_sizes,
)
from shoalmark.sources.tables import EmptySourceError
from tests.rows import catch_row, fish_row, sample_row
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_records,
    table,
    write_source,
)


@pytest.fixture
def source(tmp_path):
    """Write a skewed source with a third of the specimens in one sample and no rows for the last two samples."""
    fish = [fish_row(i % 12 if i % 3 else 0, age=i % 5 or None) for i in range(120)]
    catch = [catch_row(), catch_row(species_code="418")]
    return write_source(
        tmp_path / "in",
        merged_catch=catch,
        bio_samples=map(sample_row, range(10)),
        specimens=fish,
    )


def sizes(df):
    return sorted(map(tuple, df.collect()))


def test_listings_exclude_unrelated_entries_and_are_idempotent(spark, source, tmp_path):
    Catalog(Workspace(spark, str(tmp_path / "other"))).save_table(
        "survey_sets", spark.range(1)
    )
    spark.range(1).createTempView("survey_view")
    try:
        first_run, second_run = (
            sizes(saved_table_catalog(spark, source, str(tmp_path / "it's out")))
            for _ in range(2)
        )
    finally:
        spark.catalog.dropTempView("survey_view")
    bio_tables = [("bio_fish", "TABLE", 16, 120), ("bio_samples", "TABLE", 20, 10)]
    tables = [*bio_tables, ("catch_events", "TABLE", 15, 2)]
    views = [("bio_aged", "VIEW", 3, 80)]
    views.append(("catch_positive", "VIEW", 15, 1))
    expected = {
        "all": tables + views,
        "tables": tables,
        "views": views,
        "bio_tables": bio_tables,
    }
    assert (
        first_run
        == second_run
        == sorted(
            (name, *entry) for name, entries in expected.items() for entry in entries
        )
    )


def test_bucketed_join_avoids_shuffle_after_catalog_recovery(
    spark, source, tmp_path, as_if_large
):
    workspace = Workspace(spark, str(tmp_path / "out"))
    database = publish_working_tables(workspace, source, buckets=4).database
    # Simulate a new session: the data files exist but the catalog entries do not.
    for entry in spark.catalog.listTables(database):
        spark.sql(
            f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {database}.{entry.name}"
        )

    def sum_ages_by_sample(fish_df, samples_df):
        return (
            fish_df.join(samples_df, "sample_id")
            .groupBy("sample_id", "species_code")
            .sum("age")
        )

    fish_df, samples_df, aged_df = load_all(
        spark, Catalog(workspace).source, "bio_fish", "bio_samples", "bio_aged"
    )
    unbucketed_df = sum_ages_by_sample(
        *load_all(spark, source, "specimens", "bio_samples")
    )
    assert "Exchange" in get_physical_plan(unbucketed_df)
    assert "Exchange" not in get_physical_plan(
        sum_ages_by_sample(fish_df, samples_df)
    ) + get_physical_plan(aged_df)
    assert_same_rows(
        collect_records(sum_ages_by_sample(fish_df, samples_df)),
        collect_records(unbucketed_df),
    )
    assert len(fish_df.inputFiles()) <= 4
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
        sum_ages_by_sample(fish_df, samples_df).where("sample_id = 7")
    )


def test_skew_join_spreads_hot_key_across_tasks_without_shuffle(
    spark, tmp_path, as_if_large, configure
):
    configure(
        {"parquet.block.size": "20000", "spark.sql.files.maxPartitionBytes": "50000"}
    )
    catalog = Catalog(Workspace(spark, str(tmp_path)))
    buckets = Buckets("sample_id", 16, 1000)
    n_fish = 120_000
    fish_df = spark.range(n_fish).selectExpr(
        "if(id % 3 = 0, -7, id % 1000) AS sample_id", "xxhash64(id) AS tag"
    )
    catalog.save_table("fish", fish_df, buckets)
    catalog.save_table(
        "samples",
        spark.range(-9, 1000).selectExpr("id AS sample_id", "2 * id AS twice"),
        buckets,
    )

    def get_max_partition_rows(statement):
        joined_df = catalog.define_view("joined", statement).withColumn(
            "task", spark_partition_id()
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
        pdf = joined_df.toPandas()
        assert (
            len(pdf) == pdf["tag"].nunique() == n_fish
            and (pdf["twice"] == 2 * pdf["sample_id"]).all()
        )
        return pdf["task"].value_counts().max()

    assert (
        get_max_partition_rows("SELECT * FROM fish JOIN samples USING (sample_id)")
        > n_fish / 3
    )
    assert (
        get_max_partition_rows(catalog.join_statement("fish", "samples")) < n_fish / 10
    )


@pytest.mark.parametrize(
    "room", [1000, 10], ids=["few_partners", "too_many_to_broadcast"]
)
def test_skew_join_handles_null_unmatched_and_special_character_keys(
    spark, tmp_path, monkeypatch, room
):
    monkeypatch.setattr("shoalmark.sources.catalog.HOT_PARTNER_BYTES", room)
    injection_key = "x') OR ('é' = '${a}\\"
    fish = list(enumerate([injection_key, "orphan", None] * 10 + ["rare"]))
    trays = list(enumerate([injection_key, injection_key, None, "rare", "empty"]))
    catalog = Catalog(Workspace(spark, str(tmp_path)))
    buckets = Buckets("tray", 8, hot_rows=0)
    catalog.save_table("fish", table(spark, "fish_no int, tray string", fish), buckets)
    catalog.save_table("trays", table(spark, "shelf int, tray string", trays), buckets)
    statement = catalog.join_statement("fish", "trays")
    assert ("BROADCAST" in statement) == (room == 1000)
    expected = sorted(
        (join_key, n, shelf)
        for n, join_key in fish
        for shelf, tray in trays
        if join_key and join_key == tray
    )
    assert sizes(run_statement(spark, catalog.source, statement).rows) == expected


def test_join_statement_requires_bucketed_table(spark, tmp_path):
    catalog = Catalog(Workspace(spark, str(tmp_path)))
    catalog.save_table("plain", spark.range(1))
    for name in ("plain", "unknown"):
        with pytest.raises(ValueError, match="with buckets"):
            catalog.join_statement(name, "plain")


def test_replacing_table_updates_catalog_and_preserves_old_files(spark, tmp_path):
    catalog = Catalog(Workspace(spark, str(tmp_path)))
    old_files = catalog.save_table("numbers", spark.range(5)).inputFiles()
    catalog.define_view("even", "SELECT id FROM numbers WHERE id % 2 = 0")
    assert collect_by_key(
        table_sizes(spark, catalog.source), "table_name", value="n_rows"
    ) == {"numbers": 5, "even": 3}
    catalog.save_table("numbers", spark.range(0))
    assert collect_by_key(
        table_sizes(spark, catalog.source), "table_name", value="n_rows"
    ) == {"numbers": 0, "even": 0}
    assert old_files and all(Path(urlparse(file).path).exists() for file in old_files)
    assert "Scan" not in get_physical_plan(
        table_sizes(spark, catalog.source, types="table")
    )


def test_listing_raises_for_empty_catalog_and_logs_when_nothing_matches(
    spark, tmp_path, caplog
):
    catalog = Catalog(Workspace(spark, str(tmp_path)))
    with pytest.raises(EmptySourceError, match="No tables in"):
        table_sizes(spark, catalog.source)
    catalog.define_view("one", "SELECT 1 AS id")
    with caplog.at_level(logging.INFO, "shoalmark"):
        assert (
            collect_records(table_sizes(spark, catalog.source, types=["TABLE"])) == []
        )
    assert "it has one" in caplog.text


def test_save_table_rejects_managed_table_and_invalid_name(spark, tmp_path):
    catalog = Catalog(Workspace(spark, str(tmp_path)))
    spark.range(3).write.saveAsTable(f"{catalog.database}.theirs")
    with pytest.raises(FileExistsError, match="managed"):
        catalog.save_table("theirs", spark.range(1))
    with pytest.raises(ValueError, match="underscores only"):
        catalog.save_table("../theirs", spark.range(1))
    assert sizes(table_sizes(spark, catalog.source)) == [("theirs", "TABLE", 1, 3)]


def test_table_listing_supports_directory_source(spark, source):
    assert sizes(table_listing(spark, source, "^(bio|spec)")) == [
        ("bio_samples", "TABLE", 20, 10),
        ("specimens", "TABLE", 16, 120),
    ]
