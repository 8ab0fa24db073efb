"""Label specimens with their assessment area, gully, map polygon and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from shoalmark.functions.areas import (
    assessed_stock,
    assessment_area,
    gully,
    is_on_seamount,
    species_major,
)
from shoalmark.functions.numbers import fill_null
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.polygons import (
    layer,
    find_containing_polygons,
    aggregate_polygon_attributes,
)
from shoalmark.plans.biology.specimens import join_samples
from shoalmark.registry import job
from shoalmark.sources import Workspace, load_all

LABEL_COLUMNS = (
    "assessment_area",
    "gully",
    "polygon_id",
    "polygon_label",
    "major_adj",
    "stock",
)


def label_samples(samples: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add ``LABEL_COLUMNS`` to each coastal sample. If several polygons contain a sample, use the lowest ID."""
    return (
        find_containing_polygons(
            samples.filter(~is_on_seamount()), polygons, "longitude", "latitude"
        )
        .withColumns(
            {"polygon_id": get("polygon_ids", 0), "major_adj": species_major()}
        )
        .join(
            broadcast_if_small(aggregate_polygon_attributes(polygons, "label")),
            "polygon_id",
            "left",
        )
        .withColumns(
            {
                "assessment_area": assessment_area(),
                "gully": gully(),
                "polygon_label": fill_null("label", ""),
                "stock": assessed_stock("major_adj"),
            }
        )
    )


@job
def specimen_area_labels(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    polygon_layer: str = "locality",
) -> DataFrame:
    """Label specimens with their assessment area, gully, polygon and stock, and save them partitioned by stock."""
    specimens, samples, polygons = load_all(
        spark, source, "specimens", "bio_samples", "area_polygons"
    )
    labelled = join_samples(
        specimens,
        label_samples(samples, layer(polygons, polygon_layer)),
        *LABEL_COLUMNS,
    )
    result = labelled.select("specimen_id", "species_code", *LABEL_COLUMNS).hint(
        "rebalance", "stock"
    )
    settings = {"source": source, "polygon_layer": polygon_layer}
    return Workspace(spark, out).save(
        "labelled_specimens", result, settings, partition_by=["stock"]
    )
