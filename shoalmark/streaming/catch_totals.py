"""In-season catch totals. Logbooks can arrive years late, so no watermark is set and late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from shoalmark.functions.aggregates import total
from shoalmark.functions.dates import fishing_year
from shoalmark.functions.numbers import fill_null
from shoalmark.registry import job
from shoalmark.sources import Workspace
from shoalmark.sources.schemas import MERGED_CATCH_SCHEMA
from shoalmark.streaming.feeds import read_file_stream, start

TABLE = "season_totals"
STATE_PARTITIONS = 4


def season_totals(catch_df: DataFrame) -> DataFrame:
    """Aggregate row counts and tonnes by fishing year, major area and species, for batch or streaming input."""
    return (
        catch_df.filter(col("best_date").isNotNull() & col("species_code").isNotNull())
        .withColumns(
            {
                "fishing_year": fishing_year("best_date"),
                "major_code": fill_null("major_code", "00"),
            }
        )
        .groupBy("fishing_year", "major_code", "species_code")
        .agg(
            count("*").alias("n_rows"),
            (total("landed_kg") / 1000).alias("landed_t"),
            (total("discarded_kg") / 1000).alias("discarded_t"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def start_catch_totals(
    workspace: Workspace,
    input_dir: str,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that saves the catch totals after every micro-batch.

    The state holds one row per year, area and species, regardless of input volume. Each micro-batch
    writes the complete result, so replaying a batch is idempotent.
    """

    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        workspace.save(TABLE, totals_df, {"source": input_dir, "batch": batch_id})

    catch_df = read_file_stream(
        workspace.spark, input_dir, MERGED_CATCH_SCHEMA, files_per_batch
    )
    return start(
        season_totals(catch_df),
        workspace,
        TABLE,
        "complete",
        write_batch,
        STATE_PARTITIONS,
        trigger_interval,
    )


@job
def follow_catch_totals(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the in-season catch totals from new files in the ``source`` directory."""
    workspace = Workspace(spark, out)
    start_catch_totals(workspace, source, files_per_batch).awaitTermination()
    totals_df = workspace.saved(TABLE)
    return (
        season_totals(spark.createDataFrame([], MERGED_CATCH_SCHEMA))
        if totals_df is None
        else totals_df
    )
