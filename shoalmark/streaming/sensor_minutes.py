"""Per-minute summaries of a net-sensor stream that contains duplicate and late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from shoalmark.functions.dates import minute_start
from shoalmark.registry import job
from shoalmark.sources import Workspace
from shoalmark.sources.keyed import KeyedTable
from shoalmark.sources.schemas import SENSOR_READINGS_SCHEMA
from shoalmark.streaming.feeds import read_file_stream, start

MINUTE_KEY = ("datafile", "attribute_code", "minute_start")
READING_KEY = ("datafile", "read_at", "attribute_code", "reading")


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Filter out sensor dropouts (zero or null readings) and deduplicate, for batch or streaming input."""
    return readings_df.filter(col("reading") != 0).select(*READING_KEY).dropDuplicates()


def aggregate_by_minute(readings_df: DataFrame) -> DataFrame:
    """Compute per-minute count, sum, min and max as partial aggregates that can be merged across batches."""
    return readings_df.groupBy(
        "datafile", "attribute_code", minute_start("read_at").alias("minute_start")
    ).agg(
        count("*").alias("n"),
        F.sum("reading").alias("sum_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )


def compute_minute_summaries(agg_df: DataFrame) -> DataFrame:
    """Replace the sum in the output of ``aggregate_by_minute`` with the mean."""
    mean = (col("sum_reading") / col("n")).alias("mean_reading")
    return agg_df.select(*MINUTE_KEY, "n", mean, "min_reading", "max_reading")


def get_minutes_table(workspace: Workspace) -> KeyedTable:
    """Return the table that each micro-batch's ``aggregate_by_minute`` output is merged into."""
    merge_funcs = {
        "n": F.sum,
        "sum_reading": F.sum,
        "min_reading": F.min,
        "max_reading": F.max,
    }
    return KeyedTable(workspace, "sensor_minutes", MINUTE_KEY, merge_funcs)


def start_sensor_minutes(
    table: KeyedTable,
    input_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that aggregates each micro-batch's new readings and merges them into ``table``.

    Duplicates can arrive at any time, so the state store retains every distinct reading. State is
    partitioned by the full reading key, not by file, into ``state_partitions`` partitions (one per core
    by default), and should be stored in RocksDB.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_df = aggregate_by_minute(batch_df).persist()
        try:
            # Materialise the batch to commit its state. This is required even if the batch was already merged.
            agg_df.count()
            table.merge(batch_id, agg_df)
        finally:
            agg_df.unpersist()

    spark = table.workspace.spark
    readings_df = read_file_stream(
        spark, input_dir, SENSOR_READINGS_SCHEMA, files_per_batch
    )
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    return start(
        deduplicate_readings(readings_df),
        table.workspace,
        table.name,
        "append",
        merge_batch,
        num_partitions,
        trigger_interval,
    )


@job
def follow_sensor_minutes(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update the per-minute sensor summaries from new files in the ``source`` directory."""
    table = get_minutes_table(Workspace(spark, out))
    start_sensor_minutes(
        table, source, files_per_batch, state_partitions
    ).awaitTermination()
    agg_df = table.read()
    return compute_minute_summaries(
        aggregate_by_minute(spark.createDataFrame([], SENSOR_READINGS_SCHEMA))
        if agg_df is None
        else agg_df
    )
