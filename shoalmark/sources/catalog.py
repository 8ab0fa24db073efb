"""Register tables and views in the session catalog, and list the table sizes of any source.

A published table is an external table that points to a version in a workspace. Republishing a name
changes its location without deleting any files. The manifests store all the metadata needed to restore
the catalog, including bucketing, so later sessions do not need a metastore.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, struct, to_json
from pyspark.sql.types import StructType

from shoalmark.sources.folders import Folder
from shoalmark.sources.statements import find_referenced_tables, bind_table_relations
from shoalmark.sources.tables import (
    CATALOG_PREFIX,
    TABLE,
    NoMatchingTableError,
    list_tables,
    load,
    get_qualified_name,
    get_table_types,
)
from shoalmark.sources.workspace import MANIFEST_FILENAME, Workspace

log = logging.getLogger(__name__)

LISTING_SCHEMA = "table_name string, table_type string, n_columns int, n_rows bigint"

# Broadcast threshold for the lookup rows that match a join's hot keys, measured as serialised JSON.
HOT_PARTNER_BYTES = 10 * 1024 * 1024


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec that hashes rows by ``key`` into ``count`` sorted buckets.

    Identically bucketed tables are joined and grouped on the key without a shuffle, using one task per bucket.
    Choose the count so that each bucket of the largest table is a few hundred megabytes. A key is *hot* if its
    row count exceeds both the bucket average and ``hot_rows``; ``Catalog.join_statement`` mitigates this skew.
    """

    key: str
    count: int
    hot_rows: int = 100_000


class Catalog:
    """A workspace-backed database containing every table and view published to that workspace.

    The default database name is derived from the workspace path. Other jobs read it through ``source``.
    """

    def __init__(self, workspace: Workspace, database: str | None = None):
        default_database = (
            f"shoalmark_{hashlib.sha256(workspace.root.path.encode()).hexdigest()[:16]}"
        )
        self.spark = workspace.spark
        self.database = _validate_name(database or default_database)
        self.source = f"{CATALOG_PREFIX}{self.database}"
        self._store = workspace.child("catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION ?",
            [self._store.root.path],
        )
        self._restore()

    def save_table(
        self,
        name: str,
        df: DataFrame,
        buckets: Buckets | None = None,
        settings: Mapping | None = None,
    ) -> DataFrame:
        """Write and register a table, compute its statistics, and read it back from the catalog."""
        self._require_replaceable(name)
        version = self._store.new_version(name)
        metadata = {
            "schema": df.schema.jsonValue(),
            "buckets": buckets and asdict(buckets),
        }
        if buckets is None:
            df.write.parquet(version.path)
        else:
            self._write_buckets(df, buckets, version)
            metadata["hot_keys"] = _find_hot_keys(
                self.spark.read.schema(df.schema).parquet(version.path), buckets
            )
        version.write_json(
            MANIFEST_FILENAME, {**metadata, "settings": dict(settings or {})}
        )
        self._enter_table(name, version, metadata)
        return load(self.spark, self.source, name)

    def define_view(self, name: str, statement: str) -> DataFrame:
        """Create or replace a view over other entries in this catalog. It always reads their latest versions."""
        self._require_replaceable(name)
        dependencies = find_referenced_tables(
            statement, get_table_types(self.spark, self.source).keys() - {name}
        )
        self._enter_view(name, statement, dependencies)
        self._store.new_version(name).write_json(
            MANIFEST_FILENAME,
            {"statement": statement, "uses": dependencies, "settings": {}},
        )
        return load(self.spark, self.source, name)

    def join_statement(self, fact_table: str, lookup_table: str) -> str:
        """Build SQL that inner joins two tables on the bucket key of ``fact_table``, for use in a view or query.

        If both are bucketed identically, neither is shuffled. To mitigate skew, hot-key rows in ``fact_table``
        are read in regular input splits rather than by bucket, and the matching ``lookup_table`` rows are
        broadcast if small enough. The SQL stays correct after a table is republished, but should be
        regenerated to reflect the new sizes.
        """
        _, manifest = next(self._store.versions(_validate_name(fact_table)), (None, {}))
        if not manifest.get("buckets"):
            raise ValueError(
                f"{self.database}.{fact_table} is not a published table with buckets"
            )
        join_key = f"`{manifest['buckets']['key']}`"
        lookup_df = load(self.spark, self.source, _validate_name(lookup_table))
        join_sql = f"* FROM `{fact_table}` JOIN `{lookup_table}` USING ({join_key})"
        if not manifest.get("hot_keys"):
            return f"SELECT {join_sql}"

        ((_, key_type),) = (
            load(self.spark, self.source, fact_table).select(join_key).dtypes
        )
        # Views cannot take parameters, so hex-encode the values to prevent SQL injection.
        literals = (
            f"CAST(string(X'{value.encode().hex()}') AS {key_type})"
            for value in manifest["hot_keys"]
        )
        is_hot = f"{join_key} IN ({', '.join(literals)})"
        (broadcast_bytes,) = (
            lookup_df.filter(is_hot)
            .agg(F.sum(octet_length(to_json(struct("*")))))
            .first()
        )
        if (broadcast_bytes or 0) > HOT_PARTNER_BYTES:
            log.warning(
                "The hot keys of %s are common in %s too, so each is joined by one task",
                fact_table,
                lookup_table,
            )
            return f"SELECT {join_sql}"
        return f"SELECT {join_sql} WHERE NOT {is_hot} UNION ALL SELECT /*+ BROADCAST(`{lookup_table}`) */ {join_sql} WHERE {is_hot}"

    def _restore(self) -> None:
        """Register the latest version of each table or view missing from the session, in dependency order."""
        pending = {
            name: next(self._store.versions(name), (None, None))
            for name in self._store.root.names()
        }

        def restore_entry(name: str) -> None:
            version, manifest = pending.pop(name, (None, None))
            if manifest is None or self._kind(name):
                return
            if "statement" in manifest:
                for dependency in manifest["uses"]:
                    restore_entry(dependency)
                self._enter_view(name, manifest["statement"], manifest["uses"])
            else:
                self._enter_table(name, version, manifest)

        for name in list(pending):
            restore_entry(name)

    def _write_buckets(self, df: DataFrame, buckets: Buckets, version: Folder) -> None:
        """Write bucketed files through a staging table, since Spark only supports bucketing for named tables."""
        staging_table = self._qualified(f"draft_{uuid.uuid4().hex}")
        # The rebalance uses the same hash as bucketing, giving one file per bucket unless a large partition is split.
        writer = df.hint("rebalance", buckets.count, buckets.key).write
        writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key).saveAsTable(
            staging_table, "parquet", path=version.path
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _enter_table(self, name: str, version: Folder, metadata: Mapping) -> None:
        table = self._qualified(name)
        columns_ddl = StructType.fromJson(metadata["schema"]).toNullable().toDDL()
        bucket_clause = (
            "CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {count:d} BUCKETS"
        )
        bucket_clause = (
            bucket_clause.format(**metadata["buckets"]) if metadata["buckets"] else ""
        )
        self._withdraw(name)
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet {bucket_clause} LOCATION ?",
            [version.path],
        )
        self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")

    def _enter_view(
        self, name: str, statement: str, dependencies: Collection[str]
    ) -> None:
        query = bind_table_relations(
            statement, {table: self._qualified(table) for table in dependencies}
        )
        # Validate the query before dropping or replacing the existing entry.
        self.spark.sql(query)
        if self._kind(name) != "VIEW":
            self._withdraw(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")

    def _withdraw(self, name: str) -> None:
        if table_type := self._kind(name):
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self._qualified(name)}"
            )

    def _require_replaceable(self, name: str) -> None:
        if self._kind(name) not in (None, "EXTERNAL", "VIEW"):
            raise FileExistsError(
                f"{self.database}.{name} is a managed table, whose files would go with its name"
            )

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        table = self._qualified(name)
        return catalog.getTable(table).tableType if catalog.tableExists(table) else None

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_validate_name(name)}`"


def table_sizes(
    spark: SparkSession,
    source: str,
    pattern: str = "",
    types: Collection[str] | None = None,
) -> DataFrame:
    """Return the name, type, column count and row count of each table or view found by ``list_tables``.

    Row counts come from catalog statistics when available and are computed otherwise.
    An empty source raises an error. If nothing matches, this is logged and an empty DataFrame is returned.
    """
    sizes_df = spark.range(0).select(
        inline(lit(None).cast(f"array<struct<{LISTING_SCHEMA}>>"))
    )
    try:
        table_names = list_tables(spark, source, pattern, types=types)
    except NoMatchingTableError as error:
        log.info("%s", error)
        return sizes_df
    table_types = get_table_types(spark, source)
    for name in table_names:
        df = load(spark, source, name)
        table_type = table_types[name]
        stats_count = (
            _get_row_count_from_stats(spark, source, name)
            if table_type == TABLE
            else None
        )
        count_df = (
            df.groupBy().count()
            if stats_count is None
            else spark.range(stats_count, stats_count + 1, numPartitions=1)
        )
        entry_df = count_df.toDF("n_rows").select(
            lit(name), lit(table_type), lit(len(df.columns)), "n_rows"
        )
        sizes_df = sizes_df.union(entry_df)
    return sizes_df


def _find_hot_keys(df: DataFrame, buckets: Buckets) -> list[str]:
    """Return hot keys as strings. Each exceeds the average bucket size, so there are fewer hot keys than buckets."""
    key_col = col(f"`{buckets.key}`")
    n_rows = df.count()
    if n_rows <= buckets.hot_rows:
        return []
    key_counts_df = df.filter(key_col.isNotNull()).groupBy(key_col.alias("key")).count()
    hot_keys_df = key_counts_df.filter(
        col("count") > max(n_rows / buckets.count, buckets.hot_rows)
    )
    return sorted(
        value for (value,) in hot_keys_df.select(col("key").cast("string")).collect()
    )


def _get_row_count_from_stats(
    spark: SparkSession, source: str, name: str
) -> int | None:
    if not str(source).startswith(CATALOG_PREFIX):
        return None
    metadata_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [get_qualified_name(source, name)]
    )
    return json.loads(metadata_df.collect()[0][0]).get("statistics", {}).get("num_rows")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"A name in a catalog has lower-case letters, digits and underscores only, unlike {name!r}"
        )
    return name
