"""Aggregation of per-record ratios between two weight columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from shoalmark.functions.dates import fishing_year
from shoalmark.functions.numbers import fill_null
from shoalmark.registry import job
from shoalmark.sources import load

NEGLIGIBLE_KG = 0.000005
ALL_AREAS = "TOT"


def summarise_record_ratios(
    catch: DataFrame,
    numerator: str = "discarded_kg",
    denominator: str = "landed_kg",
    agg_func: Callable[[Column], Column] = avg,
    start_month: int = 1,
    keep_zeros: bool = True,
) -> DataFrame:
    """Aggregate per-record ratios by species, major area and year, with a ``TOT`` rollup across all areas.

    The ratio is 0 if the numerator is zero, and 1 if only the denominator is zero. If ``keep_zeros`` is false,
    both weights must be non-zero. ``all_years_ratio`` applies ``agg_func`` to the yearly values.
    """
    is_zero_numerator, is_zero_denominator = (
        F.abs(name) < NEGLIGIBLE_KG for name in (numerator, denominator)
    )
    record_ratio = (
        when(is_zero_numerator, 0.0)
        .when(is_zero_denominator, 1.0)
        .otherwise(try_divide(numerator, denominator))
    )
    records = catch.dropna(subset=["species_code", "best_date", numerator, denominator])
    if not keep_zeros:
        records = records.filter(~is_zero_numerator & ~is_zero_denominator)
    yearly_ratios = (
        records.withColumns(
            {
                "area": fill_null("major_code", "00"),
                "year": fishing_year("best_date", start_month),
            }
        )
        .groupingSets(
            [["species_code", "area", "year"], ["species_code", "year"]],
            "species_code",
            "area",
            "year",
        )
        .agg(count("*").alias("n_rows"), agg_func(record_ratio).alias("ratio"))
        .withColumn("area", fill_null("area", ALL_AREAS))
    )
    return yearly_ratios.withColumn(
        "all_years_ratio",
        agg_func(col("ratio")).over(Window.partitionBy("species_code", "area")),
    )


@job
def catch_ratio_by_area(
    spark: SparkSession, source: str, start_month: int = 1, keep_zeros: bool = True
) -> DataFrame:
    """Summarise the ratio of discards to landings by species, year and area, with a total over all areas."""
    return summarise_record_ratios(
        load(spark, source, "merged_catch"),
        start_month=start_month,
        keep_zeros=keep_zeros,
    )
