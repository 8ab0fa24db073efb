"""Tests for pairwise distances and hierarchical clustering, checked against dense metrics and brute-force linkage."""

import statistics
from itertools import combinations, product

import numpy as np
import pytest

from shoalmark.operators.hierarchy import (
    cluster_agglomerative,
    compute_pairwise_distances,
)
from tests.support import group_by_key, collect_by_key, collect_records, table

DISTANCES_SCHEMA = "region string, left string, right string, distance double"


def canberra(a, b):
    either_present = a + b > 0
    return len(a) * np.mean(np.abs(a - b)[either_present] / (a + b)[either_present])


DENSE_METRICS = {
    "canberra": canberra,
    "euclidean": lambda a, b: np.linalg.norm(a - b),
    "manhattan": lambda a, b: np.abs(a - b).sum(),
    "binary": lambda a, b: np.sum((a > 0) != (b > 0)) / np.sum(a + b > 0),
}


def brute_force_merges(distances, linkage_fn):
    clusters = {name: [name] for pair in distances for name in pair}
    merges = []
    while len(clusters) > 1:
        height, left, right = min(
            (
                linkage_fn(
                    [
                        distances[min(pair), max(pair)]
                        for pair in product(clusters[a], clusters[b])
                    ]
                ),
                a,
                b,
            )
            for a, b in combinations(sorted(clusters), 2)
        )
        clusters[left] += clusters.pop(right)
        merges.append(
            (len(merges) + 1, left, right, pytest.approx(height), len(clusters[left]))
        )
    return merges


@pytest.mark.parametrize("metric", DENSE_METRICS)
def test_pairwise_distances_match_dense_reference(spark, as_if_large, metric):
    rng = np.random.default_rng(7)
    codes = ["042", "396", "4GA", "a", "b", "rare"]
    values = rng.random((40, 6)) * (rng.random((40, 6)) < [0.5, 1, 0.4, 0, 0, 0])
    # Two species are exactly at the presence threshold and never co-occur. Three units contain only a species below it.
    values[:4, 3], values[4:8, 4], values[8:11] = 0.5, 0.25, [0, 0, 0, 0, 0, 1]
    profiles = [
        [(code, value) for code, value in zip(codes, row) if value][::-1]
        for row in values
    ]
    rows = [*((None, profile) for profile in profiles), ("alone", [("396", 1.0)])]
    units_df = table(spark, "region string, shares map<string, double>", rows)
    actual = collect_by_key(
        compute_pairwise_distances(units_df, ["region"], "shares", metric, 0.1),
        "region",
        "left",
        "right",
        value="distance",
    )
    pairs = combinations(zip(codes[:5], values.T), 2)
    assert actual == pytest.approx(
        {
            (None, left, right): DENSE_METRICS[metric](a, b)
            for (left, a), (right, b) in pairs
        }
    )


@pytest.mark.parametrize(
    "linkage, link", [("complete", max), ("single", min), ("average", statistics.fmean)]
)
def test_merges_match_brute_force_including_ties(spark, linkage, link):
    rng = np.random.default_rng(8)
    # Means of equal distances can differ due to floating-point rounding, so only test ties for the other linkages.
    values = rng.random(999) if linkage == "average" else np.arange(4.0)
    distances_by_region = {
        f"of {size}": {
            pair: rng.choice(values)
            for pair in combinations(sorted(map(str, range(size))), 2)
        }
        for size in (2, 3, 7, 14)
    }
    rows = [
        (region, *pair, value)
        for region, distances in distances_by_region.items()
        for pair, value in distances.items()
    ]
    merges_by_region = group_by_key(
        collect_records(
            cluster_agglomerative(
                table(spark, DISTANCES_SCHEMA, rows[::-1]), ["region"], linkage
            )
        ),
        "region",
    )
    for region, distances in distances_by_region.items():
        assert [
            tuple(row.values())[1:-1] for row in merges_by_region[region]
        ] == brute_force_merges(distances, link)


def test_rejects_unsupported_linkage(spark):
    with pytest.raises(ValueError, match="complete, single, average"):
        cluster_agglomerative(table(spark, DISTANCES_SCHEMA, []), ["region"], "ward")
