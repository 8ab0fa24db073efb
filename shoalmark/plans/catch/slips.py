"""Ingest buyers' landing slips, which arrive as delimited text with mixed weight units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from shoalmark.functions.aggregates import total
from shoalmark.functions.numbers import zero_if_null
from shoalmark.functions.rules import first_match
from shoalmark.functions.text import null_if_empty
from shoalmark.functions.weights import landing_slip_kg
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, materialize, require_columns
from shoalmark.sources.schemas import LANDING_SLIPS_SCHEMA
from shoalmark.sources.tables import resolve_table

VALID_STATUS = "ok"


def validate_slips(slips_df: DataFrame) -> DataFrame:
    """Add a ``status`` column with each slip's first failed validation rule, and a ``kg`` column for valid slips."""
    require_columns(
        slips_df,
        ["slip_year", "species_code", "weight", "weight_unit", "remark"],
        "landing_slips",
    )
    rejection_rules = [
        (null_if_empty("species_code").isNull(), "no_species"),
        (col("weight").isNull() | (col("weight") < 0), "bad_weight"),
        (landing_slip_kg().isNull(), "bad_unit"),
    ]
    validated_df = slips_df.withColumn(
        "status", first_match(rejection_rules, VALID_STATUS)
    )
    return validated_df.withColumn(
        "kg", when(col("status") == VALID_STATUS, landing_slip_kg())
    )


def summarise_slip_validation(validated_df: DataFrame) -> DataFrame:
    """Return slip counts, kilograms and total remark length by year and status, for source reconciliation."""
    return validated_df.groupBy("slip_year", "status").agg(
        count("*").alias("n_slips"),
        F.sum("kg").alias("kg"),
        total(length("remark")).alias("remark_chars"),
    )


def compute_period_totals(validated_df: DataFrame) -> DataFrame:
    """Count valid slips and sum their tonnes by year, period, area, gear and species. Null codes become 0."""
    code_cols = (
        zero_if_null(name).alias(name)
        for name in ("period_code", "area_code", "gear_code")
    )
    return (
        validated_df.filter(col("status") == VALID_STATUS)
        .groupBy("slip_year", *code_cols, "species_code")
        .agg(count("*").alias("n_slips"), (F.sum("kg") / 1000).alias("tonnes"))
    )


@job
def slip_period_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate landing slips at their finest recorded grain, as the basis for historical catch tables."""
    return compute_period_totals(validate_slips(load(spark, source, "landing_slips")))


@job
def ingest_slips(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    table: str = "landing_slips",
) -> DataFrame:
    """Load slips from a registered table, a binary table or text files; save valid and rejected rows separately."""
    workspace = Workspace(spark, out)
    validated_df = materialize(
        validate_slips(resolve_table(spark, source, table, LANDING_SLIPS_SCHEMA))
    )
    is_valid = col("status") == VALID_STATUS
    settings = {"source": source, "table": table}
    workspace.concurrently(
        [
            lambda: workspace.save(
                "valid_slips", validated_df.filter(is_valid).drop("status"), settings
            ),
            lambda: workspace.save(
                "rejected_slips", validated_df.filter(~is_valid).drop("kg"), settings
            ),
        ]
    )
    return summarise_slip_validation(validated_df)
