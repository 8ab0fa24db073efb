"""Process logs from net-mounted sensors, which have one row per timestamp and attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, ceil, col, count, when

from shoalmark.functions.numbers import null_if_zero, zero_if_null
from shoalmark.operators.ordering import keep_every_nth_row
from shoalmark.registry import job
from shoalmark.sources import Workspace, load

# Attribute codes for depth and the water properties.
DEPTH_ATTRIBUTE_CODE = 2
WATER_PROPERTY_CODES = {
    "temperature": 1,
    "salinity": 3,
    "oxygen": 4,
    "conductivity": 5,
    "ph": 6,
    "pressure": 11,
    "density": 12,
}


def compute_depth_profiles(readings: DataFrame) -> DataFrame:
    """Average each water property per set, file and one-metre depth bin. Zeros are ignored as sensor dropouts."""
    attribute_code = col("attribute_code")
    attributes = {"depth": DEPTH_ATTRIBUTE_CODE, **WATER_PROPERTY_CODES}
    pivoted = (
        readings.filter(col("set_id").isNotNull() & col("reading").isNotNull())
        .groupBy("set_id", "datafile", "read_at")
        .agg(
            *(
                avg(when(attribute_code == code, col("reading"))).alias(name)
                for name, code in attributes.items()
            )
        )
    )
    return pivoted.groupBy(
        "set_id", "datafile", zero_if_null(ceil("depth")).cast("int").alias("depth_m")
    ).agg(
        count("*").alias("n_moments"),
        *(avg(null_if_zero(name)).alias(name) for name in WATER_PROPERTY_CODES),
    )


def downsample_readings(readings: DataFrame, step: int = 30) -> DataFrame:
    """Keep every ``step``-th record of each file in timestamp order, and add its line number."""
    return keep_every_nth_row(
        readings,
        ["datafile"],
        ["read_at", "attribute_code", "reading"],
        step,
        "line_no",
    )


@job
def sensor_depth_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate raw net-sensor readings into water column profiles, with one value per metre of depth."""
    return compute_depth_profiles(load(spark, source, "sensor_readings"))


@job
def sensor_file_thinning(
    spark: SparkSession, source: str, out: str | None = None, step: int = 30
) -> DataFrame:
    """Downsample large sensor files to every ``step``-th record for quick inspection."""
    workspace = Workspace(spark, out)
    downsampled = downsample_readings(load(spark, source, "sensor_readings"), step)
    downsampled = workspace.save(
        "thinned_readings", downsampled, {"source": source, "step": step}
    )
    workspace.export("thinned_readings", downsampled)
    return downsampled
