"""Materialise intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shoalmark.sources.folders import Folder

Saver = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoalmark-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back to avoid recomputation.

    The table survives executor loss, supports column pruning, and gives the planner accurate size
    statistics. It is deleted when the application exits.
    """
    spark = frame.sparkSession
    return _materialise(
        _create_scratch_folder(spark, get_checkpoint_folder(spark).path), frame
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Saver]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    Call ``materialize`` itself on any result that is needed outside the context.
    """
    with get_checkpoint_folder(spark).temporary("shoalmark-work") as folder:
        yield partial(_materialise, folder)


@contextmanager
def bucketed_tables(spark: SparkSession, key: str) -> Iterator[Saver]:
    """Like ``working_tables``, but bucket the tables by ``key``, with one bucket per shuffle partition.

    These tables can be joined on ``key`` and saved again without a shuffle. A pipeline that filters or
    updates wide rows by ID therefore shuffles them only once, when writing the first table.
    """
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(config_key)) for config_key in config_keys)

    def save_bucketed(frame: DataFrame) -> DataFrame:
        # Spark only supports bucketing for named tables.
        table_name = f"shoalmark_work_{uuid.uuid4().hex}"
        writer = frame.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=(folder / table_name).path)
        cleanup_stack.callback(spark.sql, f"DROP TABLE {table_name}")
        return spark.table(table_name)

    with get_checkpoint_folder(spark).temporary(
        "shoalmark-work"
    ) as folder, ExitStack() as cleanup_stack:
        yield save_bucketed


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files as soon as the query finishes.

    They would otherwise remain until garbage collection runs on the driver. With eager cleanup, executor
    disks only need space for the largest step of a job rather than for all steps combined.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialise(folder: Folder, frame: DataFrame) -> DataFrame:
    path = (folder / uuid.uuid4().hex).path
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@cache
def _create_scratch_folder(spark: SparkSession, shared_path: str) -> Folder:
    return Folder(spark, shared_path).make_temporary("shoalmark-scratch")
