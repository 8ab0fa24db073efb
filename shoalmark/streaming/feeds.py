"""Shared Structured Streaming helpers for reading Parquet file sources and checkpointing to the workspace."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoalmark.sources import MissingTableError, Workspace, load
from shoalmark.sources.folders import Folder

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream with an explicit schema."""
    # By default Spark ignores files timestamped over a week before the newest one, which can drop late copies.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def read_table_stream(
    spark: SparkSession, source: str, table_name: str, batches: int
) -> DataFrame:
    """Read a source Parquet table as a stream, splitting its existing files into at most ``batches`` micro-batches."""
    source_dir = Folder(spark, source)
    file_name = f"{table_name}.parquet"
    if not (source_dir / file_name).exists():
        raise MissingTableError(f"No Parquet table named {table_name} in {source}")
    df = load(spark, source, table_name)
    # A file stream requires a directory or a glob, so use a glob for a single-file table.
    location = source_dir / (
        f"{{{file_name}}}" if (source_dir / file_name).is_file() else file_name
    )
    return read_file_stream(
        spark,
        location.path,
        df.schema.toDDL(),
        math.ceil(len(df.inputFiles()) / batches),
    )


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query. Without a ``trigger_interval``, it processes the available data and stops.

    After a failure Spark replays the last micro-batch with the same batch ID, so ``write_batch`` must be idempotent.
    Every micro-batch commits every state partition, and AQE cannot coalesce them, so the partition count
    is set independently of the batch jobs. It is fixed when the checkpoint is first written.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (workspace.root / f"{name}.checkpoint").path)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # The query copies the session config on start, so the original value can be restored right afterwards.
    conf = stream_df.sparkSession.conf
    original_partitions = conf.get(SHUFFLE_PARTITIONS_SETTING)
    conf.set(SHUFFLE_PARTITIONS_SETTING, state_partitions)
    try:
        return writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)
