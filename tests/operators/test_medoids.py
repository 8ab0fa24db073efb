import numpy as np
import pytest

from shoalmark.operators.medoids import cluster_k_medoids
from tests.support import collect_by_key, collect_records, table


def make_vectors_df(spark, points):
    return table(
        spark,
        "id int, v array<double>",
        [(i, list(point)) for i, point in enumerate(points)],
    )


def compute_greedy_cost(points, k):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    min_distances = np.full(len(points), np.inf)
    for _ in range(k):
        candidate_distances = np.minimum(distances, min_distances)
        min_distances = candidate_distances[candidate_distances.sum(axis=1).argmin()]
    return min_distances.sum()


def test_k_medoids_cost_is_close_to_greedy_baseline_on_full_dataset(spark):
    rng = np.random.default_rng(9)
    mixtures = [
        rng.dirichlet(rng.gamma(1, 3, 6), size)
        for size in (1300, 800, 500, 300, 200, 100)
    ]
    points = np.vstack([*mixtures, np.tile(np.eye(6)[0], (500, 1))])
    assignments = collect_by_key(
        cluster_k_medoids(make_vectors_df(spark, points), ["id"], "v", 6, seed=1), "id"
    )
    medoids = {
        row["cluster"]: points[key]
        for key, row in assignments.items()
        if row["is_medoid"]
    }

    assert sum(row["is_medoid"] for row in assignments.values()) == 6 and set(
        medoids
    ) == set(range(1, 7))
    for key, row in assignments.items():
        distances = {
            cluster: np.linalg.norm(points[key] - medoid)
            for cluster, medoid in medoids.items()
        }
        assert (
            row["distance"]
            == pytest.approx(min(distances.values()))
            == distances[row["cluster"]]
        )
    cluster_sizes = list(
        np.bincount([row["cluster"] for row in assignments.values()])[1:]
    )
    assert cluster_sizes == sorted(cluster_sizes, reverse=True)
    assert sum(
        row["distance"] for row in assignments.values()
    ) <= 1.1 * compute_greedy_cost(points, 6)

    repartitioned_df = make_vectors_df(spark, points).repartition(5)
    assert (
        collect_by_key(
            cluster_k_medoids(repartitioned_df, ["id"], "v", 6, seed=1), "id"
        )
        == assignments
    )


def test_fewer_distinct_vectors_than_clusters(spark):
    rows = collect_records(
        cluster_k_medoids(
            make_vectors_df(spark, [[1.0], [2.0], [2.0]]), ["id"], "v", 8, seed=1
        )
    )
    assert [(row["cluster"], row["is_medoid"], row["distance"]) for row in rows] == [
        (2, True, 0),
        (1, True, 0),
        (1, False, 0),
    ]
    assert (
        collect_records(
            cluster_k_medoids(make_vectors_df(spark, []), ["id"], "v", 8, seed=1)
        )
        == []
    )
