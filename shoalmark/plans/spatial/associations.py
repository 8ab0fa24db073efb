"""Hierarchical clustering of species that are landed together, per coastal region."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    max_by,
    struct,
    transform_values,
)

from shoalmark.functions.areas import format_major_codes
from shoalmark.functions.rules import classify
from shoalmark.operators.hierarchy import (
    cluster_agglomerative,
    compute_pairwise_distances,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, materialize

Regions = Mapping[str, Sequence[int]]

# Major areas by region.
REGIONS = {"3CD": (3, 4), "5AB": (5, 6), "5CD": (7, 8), "5E": (9,)}

OFFLOAD_KEY = ["region", "database_name", "trip_id"]

# Round distances so that floating-point summation order cannot affect tie-breaking.
DISTANCE_DECIMALS = 6


def compute_offload_shares(catch: DataFrame, regions: Regions = REGIONS) -> DataFrame:
    """Return one row per offload (a trip's landings from one region), with a ``shares`` map keyed by species."""
    codes_by_region = {
        name: format_major_codes(majors) for name, majors in regions.items()
    }
    in_any_region = col("major_code").isin(
        [code for codes in codes_by_region.values() for code in codes]
    )
    return (
        catch.filter(
            col("species_code").isNotNull() & (col("landed_kg") > 0) & in_any_region
        )
        .withColumn("region", classify("major_code", codes_by_region))
        .groupBy(*OFFLOAD_KEY, "species_code")
        .agg(F.sum("landed_kg").alias("kg"))
        .groupBy(*OFFLOAD_KEY)
        .agg(
            map_from_entries(collect_list(struct("species_code", "kg"))).alias("kg"),
            F.sum("kg").alias("whole"),
        )
        .select(
            *OFFLOAD_KEY,
            transform_values("kg", lambda _, kg: kg / col("whole")).alias("shares"),
        )
    )


def species_distances(
    offloads: DataFrame, metric: str = "canberra", min_presence: float = 0.05
) -> DataFrame:
    """Compute pairwise distances per region between the offload shares of species that meet ``min_presence``."""
    shares = materialize(offloads.select("region", "shares"))
    distances = compute_pairwise_distances(
        shares, ["region"], "shares", metric, min_presence
    )
    return distances.withColumn("distance", F.round("distance", DISTANCE_DECIMALS))


@job
def species_dendrogram(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    regions: Regions = REGIONS,
    metric: str = "canberra",
    linkage: str = "complete",
    min_presence: float = 0.05,
) -> DataFrame:
    """Build a dendrogram of species landed together in each region, and write it out for plotting.

    Species present in less than ``min_presence`` of a region's offloads are excluded. ``metric`` is one of canberra,
    euclidean, manhattan or binary. ``linkage`` is one of complete, single or average.
    """
    workspace = Workspace(spark, out)
    settings = {
        "source": source,
        "regions": regions,
        "metric": metric,
        "min_presence": min_presence,
    }
    offloads = compute_offload_shares(load(spark, source, "merged_catch"), regions)
    distances = workspace.save(
        "species_distances", species_distances(offloads, metric, min_presence), settings
    )
    column_renames = {"left": "left_code", "right": "right_code", "size": "n_species"}
    merges = cluster_agglomerative(distances, ["region"], linkage).withColumnsRenamed(
        column_renames
    )
    merges = workspace.save("species_merges", merges, {**settings, "linkage": linkage})
    trees = merges.groupBy("region").agg(
        F.max("n_species").alias("n_species"), max_by("tree", "step").alias("tree")
    )
    workspace.report(Report("species_trees", trees, ["region"]))
    return merges.drop("tree")
