"""Publish the working tables used by most analyses to a catalog, and list the tables in a source."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.operators.reshape import union_all_columns
from shoalmark.plans.catch.events import build_event_records
from shoalmark.registry import job
from shoalmark.sources import Buckets, Catalog, Workspace, load_all, table_sizes

VIEWS = {
    "catch_positive": "SELECT * FROM catch_events WHERE catch_kg > 0",
    "bio_aged": "SELECT specimen_id, species_code, age FROM ({sampled_fish}) WHERE age > 0",
}

# Keyword arguments passed to ``table_sizes`` for each listing.
LISTING_FILTERS = {
    "all": {},
    "tables": {"types": ["TABLE"]},
    "views": {"types": ["VIEW"]},
    "bio_tables": {"types": ["TABLE"], "pattern": "^bio_"},
    "survey": {"pattern": "survey"},
}


def publish_working_tables(
    workspace: Workspace,
    source: str,
    database: str | None = None,
    species: str = DEFAULT_SPECIES,
    buckets: int | None = None,
) -> Catalog:
    """Publish a source's events, samples and specimens, with views of positive-catch events and aged specimens.

    Samples and specimens are bucketed by ``sample_id``, so they are shuffled once here and later joins need no
    shuffle. ``buckets`` defaults to the number of shuffle partitions. The aged specimens view handles skew by
    spreading a very large sample across tasks.
    """
    spark = workspace.spark
    catalog = Catalog(workspace, database)
    catch_df, samples_df, specimens_df = load_all(
        spark, source, "merged_catch", "bio_samples", "specimens"
    )
    bucket_spec = Buckets(
        "sample_id", buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    save_table = partial(
        catalog.save_table, settings={"source": source, "species": species}
    )
    workspace.concurrently(
        [
            partial(save_table, "catch_events", build_event_records(catch_df, species)),
            partial(save_table, "bio_samples", samples_df, bucket_spec),
            partial(save_table, "bio_fish", specimens_df, bucket_spec),
        ]
    )
    join_sql = catalog.join_statement("bio_fish", "bio_samples")
    for name, statement in VIEWS.items():
        catalog.define_view(name, statement.format(sampled_fish=join_sql))
    return catalog


@job
def saved_table_catalog(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    database: str | None = None,
    species: str = DEFAULT_SPECIES,
    buckets: int | None = None,
    listings: Mapping[str, Mapping] = LISTING_FILTERS,
) -> DataFrame:
    """Publish the event table and bucketed sample and specimen tables, then list the catalog with table sizes."""
    catalog = publish_working_tables(
        Workspace(spark, out), source, database, species, buckets
    )
    listing_dfs = {
        name: table_sizes(spark, catalog.source, **filters)
        for name, filters in listings.items()
    }
    return union_all_columns(
        df.select(lit(name).alias("listing"), "*") for name, df in listing_dfs.items()
    )


@job
def table_listing(
    spark: SparkSession,
    source: str,
    pattern: str = "",
    types: Collection[str] | None = None,
) -> DataFrame:
    """List a source's tables and views with column and row counts, filtered by type and name pattern."""
    return table_sizes(spark, source, pattern, types)
