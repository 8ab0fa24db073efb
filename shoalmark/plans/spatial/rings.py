"""Clean the polygon layers: measure rings, drop redundant holes, and resolve contour nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from shoalmark.functions.numbers import fill_null, zero_if_null
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.polygons import (
    RING_KEY,
    layer,
    find_containing_polygons,
    ring_measures,
)
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, materialize


def measure_rings(polygons: DataFrame, tolerance: float = 0.00001) -> DataFrame:
    """Compute each ring's vertex count, area and centroid, and flag redundant holes.

    A hole is ``redundant`` if an exterior ring in the same layer has the same centroid, within ``tolerance``.
    Centroids are bucketed on a grid sized from the tolerance and compared only in the same or adjacent buckets.
    """
    rings = materialize(ring_measures(polygons, ["layer"]))
    buckets = {
        f"bucket_{axis}": floor(col(f"centre_{axis}") / (2 * tolerance))
        for axis in "xy"
    }
    exteriors = rings.filter("NOT is_hole").withColumns(buckets)
    holes = rings.filter("is_hole")
    for name, bucket in buckets.items():
        holes = holes.withColumn(name, explode(sequence(bucket - 1, bucket + 1)))
    exterior_centroids = exteriors.select(
        "layer",
        *buckets,
        col("centre_x").alias("solid_x"),
        col("centre_y").alias("solid_y"),
    )
    distance = greatest(
        *(F.abs(col(f"centre_{axis}") - col(f"solid_{axis}")) for axis in "xy")
    )
    matches = holes.join(exterior_centroids.distinct(), ["layer", *buckets]).filter(
        distance <= tolerance
    )
    redundant = matches.select(*RING_KEY).distinct()
    return rings.join(
        redundant.withColumn("redundant", lit(True)), list(RING_KEY), "left"
    ).select(
        *RING_KEY,
        "n_vertices",
        "area_km2",
        "centre_x",
        "centre_y",
        fill_null("redundant", False).alias("redundant"),
    )


def nest_contours(contours: DataFrame, min_vertices: int = 25) -> DataFrame:
    """Return each contour ring's nesting depth, parent and hole flag.

    The depth is the number of other rings that contain all its vertices. The parent is the innermost of them.
    """
    vertex_counts = contours.groupBy("polygon_id").agg(count("*").alias("n_vertices"))
    rings = vertex_counts.filter(col("n_vertices") >= min_vertices)
    vertices = contours.join(broadcast_if_small(rings), "polygon_id").withColumn(
        "is_hole", lit(False)
    )
    containment = materialize(
        find_containing_polygons(vertices, vertices)
        .withColumn("parent_id", explode_outer("polygon_ids"))
        .groupBy("polygon_id", "parent_id", "n_vertices")
        .count()
        .filter("parent_id <> polygon_id AND count = n_vertices")
    )
    parent_depths = containment.groupBy(col("polygon_id").alias("parent_id")).agg(
        count("*").alias("parent_depth")
    )
    innermost_parent = min_by(
        "parent_id", struct(-zero_if_null("parent_depth"), "parent_id")
    )
    return (
        rings.join(
            containment.join(parent_depths, "parent_id", "left"), "polygon_id", "left"
        )
        .groupBy("polygon_id")
        .agg(
            count("parent_id").cast("int").alias("n_containers"),
            innermost_parent.alias("parent_id"),
        )
        .withColumn("is_hole", col("n_containers") % 2 == 1)
    )


def attach_holes(contours: DataFrame, nesting: DataFrame) -> DataFrame:
    """Rebuild the vertex table with holes as interior rings of their parents. ``source_id`` is the original id."""
    owner_id = when(col("is_hole"), col("parent_id")).otherwise(col("polygon_id"))
    running_hole_count = count_if("is_hole").over(
        Window.partitionBy(owner_id).orderBy("is_hole", "polygon_id")
    )
    ring_mapping = nesting.select(
        col("polygon_id").alias("source_id"),
        owner_id.alias("owner_id"),
        (running_hole_count + 1).cast("int").alias("ring_no"),
        "is_hole",
    )
    vertices = contours.drop("ring_no", "is_hole").withColumnRenamed(
        "polygon_id", "source_id"
    )
    rebuilt = vertices.join(ring_mapping, "source_id").withColumnRenamed(
        "owner_id", "polygon_id"
    )
    return rebuilt.select(*contours.columns, "source_id")


@job
def polygon_ring_areas(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Compute each ring's area and centroid, and save the polygons without holes that duplicate an exterior ring."""
    workspace = Workspace(spark, out)
    polygons = load(spark, source, "area_polygons")
    rings = workspace.save("ring_measures", measure_rings(polygons), {"source": source})
    deduplicated = polygons.join(
        rings.filter("redundant"), list(RING_KEY), "left_anti"
    ).select(*polygons.columns)
    workspace.save("area_polygons", deduplicated, {"source": source})
    return rings


@job
def contour_hole_nesting(
    spark: SparkSession, source: str, out: str | None = None, min_vertices: int = 25
) -> DataFrame:
    """Classify standalone depth contours as holes or exterior rings, and save the rebuilt polygons."""
    workspace = Workspace(spark, out)
    settings = {"source": source, "min_vertices": min_vertices}
    contours = layer(load(spark, source, "area_polygons"), "contour")
    nesting = workspace.save(
        "contour_nesting", nest_contours(contours, min_vertices), settings
    )
    workspace.save("contour_polygons", attach_holes(contours, nesting), settings)
    return nesting
