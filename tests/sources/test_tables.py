from unittest.mock import MagicMock

import pytest

from shoalmark.sources import (
    MissingColumnsError,
    MissingTableError,
    load,
    require_columns,
)
from shoalmark.sources.tables import list_tables, read_database, resolve_table
from tests.support import collect_by_key, collect_records, table, write_source

SPECIES_CSV = "species_code,common_name,taxon,is_fish,mean_kg,sampled_kg\n042,from text,shark,true,1.5,\n"


def names(df):
    return collect_by_key(df, "species_code", value="common_name")


def test_resolve_table_prefers_view_then_parquet_then_csv(spark, tmp_path):
    (tmp_path / "species_codes.csv").write_text(SPECIES_CSV)
    assert names(resolve_table(spark, tmp_path, "species_codes")) == {
        "042": "from text"
    }

    write_source(tmp_path, species_codes=[("042", "from parquet")])
    assert names(resolve_table(spark, tmp_path, "species_codes")) == {
        "042": "from parquet"
    }

    table(spark, "species_codes", [("042", "from a view")]).createTempView(
        "species_codes"
    )
    try:
        assert names(resolve_table(spark, tmp_path, "species_codes")) == {
            "042": "from a view"
        }
        assert names(load(spark, "catalog:", "species_codes")) == {"042": "from a view"}
        assert list_tables(spark, "catalog:", "^species") == ["species_codes"]
        assert names(load(spark, tmp_path, "species_codes")) == {"042": "from parquet"}
    finally:
        spark.catalog.dropTempView("species_codes")


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_loads_orc_and_json(spark, tmp_path, file_format):
    trips_df = table(
        spark,
        "fishing_trips",
        [{"trip_id": 1, "fisheries": [{"code": 23, "name": "trawl"}]}],
    )
    trips_df.write.format(file_format).save(
        str(tmp_path / f"fishing_trips.{file_format}")
    )
    assert collect_records(load(spark, tmp_path, "fishing_trips")) == collect_records(
        trips_df
    )


def test_rejects_csv_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "species_codes.csv").write_text(
        SPECIES_CSV.replace("common_name,taxon", "taxon,common_name")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(spark, tmp_path, "species_codes").collect()


def test_list_tables_returns_matches_or_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="No tables"):
        list_tables(spark, tmp_path)
    write_source(tmp_path, merged_catch=[], catch_history=[], specimens=[])
    (tmp_path / "catch_notes.md").touch()
    assert list_tables(spark, tmp_path, "catch") == ["catch_history", "merged_catch"]
    with pytest.raises(MissingTableError, match="matches 'slip'"):
        list_tables(spark, tmp_path, "slip")


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="trips lacks required columns: a, b"):
        require_columns(spark.range(1), ["a", "id", "b"], "trips")


def test_jdbc_reads_are_partitioned_across_connections():
    mock_spark = MagicMock()
    # The JDBC URL is a placeholder; no database connection is made.
    read_database(
        mock_spark,
        "jdbc:example:catch",
        "trips",
        ("trip_id", 1, 9000),
        connections=4,
        fetchsize="50",
    )
    mock_spark.read.format("jdbc").options.assert_called_once_with(
        url="jdbc:example:catch",
        dbtable="trips",
        fetchsize="50",
        partitionColumn="trip_id",
        lowerBound=1,
        upperBound=9000,
        numPartitions=4,
    )
