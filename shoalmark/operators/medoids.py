"""Scalable k-medoids clustering that avoids computing all pairwise distances.

Medoids are initialized one at a time, as in greedy k-means++, then updated within their clusters until
convergence. Both phases evaluate a small set of candidate rows, selected and scored using the full
dataset. Only the candidates' vectors are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    desc,
    lit,
    pandas_udf,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from shoalmark.operators.ordering import top_n_per_group
from shoalmark.sources import materialize

NUM_CANDIDATES = 32


def cluster_k_medoids(
    df: DataFrame, id_cols: Sequence[str], vector_col: str, k: int, seed: int
) -> DataFrame:
    """Add each row's ``cluster``, its Euclidean ``distance`` to that cluster's medoid, and ``is_medoid``.

    The medoids are ``k`` rows with distinct vectors, or fewer if there are not enough distinct vectors.
    Clusters are numbered from 1 by descending size. ``df`` is scanned twice.
    """
    points_df = materialize(
        df.groupBy(col(vector_col).alias("vector")).agg(
            count("*").alias("copies"), F.min(struct(*id_cols)).alias("owner")
        )
    )
    medoids = _initialize_medoids(points_df, k, seed)
    if not medoids:
        null = lit(None)
        return df.withColumns(
            {
                "cluster": null.cast("int"),
                "is_medoid": null.cast("boolean"),
                "distance": null.cast("double"),
            }
        )
    while (updated_medoids := _update_medoids(points_df, medoids)) != medoids:
        medoids = updated_medoids

    cluster_sizes = dict(
        _assign_clusters(points_df, medoids)
        .groupBy("place")
        .agg(F.sum("copies"))
        .collect()
    )
    medoids = [
        medoids[cluster]
        for cluster in sorted(
            cluster_sizes, key=lambda cluster: (-cluster_sizes[cluster], cluster)
        )
    ]
    medoid_ids = [
        struct(*(lit(row["owner"][name]).alias(name) for name in id_cols))
        for row in medoids
    ]
    return df.withColumn("_nearest", _nearest(vector_col, medoids)).select(
        *df.columns,
        (col("_nearest.place") + 1).alias("cluster"),
        struct(*id_cols).isin(*medoid_ids).alias("is_medoid"),
        "_nearest.distance",
    )


def _initialize_medoids(points_df: DataFrame, k: int, seed: int) -> list[Row]:
    """Choose initial medoids greedily, adding the candidate that minimizes total cost at each step.

    Candidates are sampled with weights proportional to their distance from the nearest existing medoid.
    """
    medoids: list[Row] = []
    for step in range(k):
        uniform = (
            pmod(xxhash64(lit(seed), lit(step), "owner"), lit(2**52)) + 1
        ) / 2**52
        distances_df = (
            _assign_clusters(points_df, medoids)
            if medoids
            else points_df.withColumn("distance", lit(1.0))
        )
        sampled_rows = distances_df.orderBy(
            desc(col("copies") * col("distance") / uniform), "owner"
        ).take(NUM_CANDIDATES)
        candidates = [row for row in sampled_rows if row["distance"] > 0]
        if not candidates:
            break

        def compute_cost_if_added(
            candidate_distances: np.ndarray, medoid_distances: np.ndarray
        ) -> np.ndarray:
            return np.minimum(
                candidate_distances,
                medoid_distances.min(axis=1, initial=np.inf)[:, None],
            )

        medoids.append(
            candidates[
                _compute_total_costs(
                    points_df, candidates, medoids, compute_cost_if_added
                ).argmin()
            ]
        )
    return medoids


def _update_medoids(points_df: DataFrame, medoids: Sequence[Row]) -> list[Row]:
    """Replace each medoid with a point near its cluster's centroid if that lowers the total within-cluster distance."""
    assigned_df = _assign_clusters(points_df, medoids)
    weighted_sums = (
        F.sum(col("vector")[axis] * col("copies"))
        for axis in range(len(medoids[0]["vector"]))
    )
    centroids_df = assigned_df.groupBy("place").agg(
        array(*(total / F.sum("copies") for total in weighted_sums)).alias("mean")
    )
    squared_distance = aggregate(
        zip_with("vector", "mean", lambda a, b: (a - b) * (a - b)),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    # Safe to broadcast: there is only one centroid per cluster.
    assigned_df = assigned_df.join(broadcast(centroids_df), "place")
    nearest_df = top_n_per_group(
        assigned_df,
        ["place"],
        [squared_distance.cast("float"), "owner"],
        NUM_CANDIDATES,
    )
    swap_candidates = sorted(
        nearest_df.drop("mean").collect(), key=lambda row: (row["place"], row["rank"])
    )
    candidates = [*medoids, *swap_candidates]
    candidate_clusters = np.array(
        [*range(len(medoids)), *(row["place"] for row in swap_candidates)]
    )

    def compute_within_cluster_cost(
        candidate_distances: np.ndarray, medoid_distances: np.ndarray
    ) -> np.ndarray:
        return candidate_distances * (
            medoid_distances.argmin(axis=1)[:, None] == candidate_clusters
        )

    costs = _compute_total_costs(
        points_df, candidates, medoids, compute_within_cluster_cost
    )
    return [
        candidates[np.where(candidate_clusters == cluster, costs, np.inf).argmin()]
        for cluster in range(len(medoids))
    ]


def _compute_total_costs(
    points_df: DataFrame,
    candidates: Sequence[Row],
    medoids: Sequence[Row],
    cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum each candidate's cost over all rows. ``cost_fn`` takes the distances to the candidates and to the medoids."""
    centres = np.array([row["vector"] for row in [*candidates, *medoids]])
    n_candidates = len(candidates)

    def compute_partial_costs(batches):
        for batch in batches:
            distances = _euclidean_distances(np.stack(batch["vector"]), centres)
            costs = batch["copies"].to_numpy() @ cost_fn(
                distances[:, :n_candidates], distances[:, n_candidates:]
            )
            yield pd.DataFrame({"candidate": np.arange(n_candidates), "cost": costs})

    partial_costs_df = points_df.select("vector", "copies").mapInPandas(
        compute_partial_costs, "candidate long, cost double"
    )
    # Round to float32 so that floating-point noise from summation order does not break ties between candidates.
    return np.array(
        [
            total
            for _, total in sorted(
                partial_costs_df.groupBy("candidate").sum("cost").collect()
            )
        ],
        np.float32,
    )


def _assign_clusters(points_df: DataFrame, medoids: Sequence[Row]) -> DataFrame:
    return points_df.withColumn("_nearest", _nearest("vector", medoids)).select(
        *points_df.columns, "_nearest.*"
    )


def _nearest(vector_col: str, medoids: Sequence[Row]) -> Column:
    centres = np.array([row["vector"] for row in medoids])

    @pandas_udf("place int, distance double")
    def find_nearest_medoid(vectors: pd.Series) -> pd.DataFrame:
        distances = _euclidean_distances(np.stack(vectors), centres)
        return pd.DataFrame(
            {
                "place": distances.argmin(axis=1).astype("int32"),
                "distance": distances.min(axis=1),
            }
        )

    return find_nearest_medoid(vector_col)


def _euclidean_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(points - centre, axis=1) for centre in centres]
    )
