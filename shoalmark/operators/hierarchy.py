"""Hierarchical clustering of co-occurring items: pairwise distances and agglomerative merging.

Items come from a bounded code list (e.g. species), while units grow with the data (e.g. trips). Each
distance is a sum over all units, most of which lack one or both items. To exploit this sparsity, each
item's terms are summed against zero, then corrected only for pairs that co-occur in a unit. The
corrections are aggregated map-side, and the result has one row per pair of codes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_entries,
    map_filter,
    posexplode,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
)

from shoalmark.functions.numbers import zero_if_null
from shoalmark.operators.joins import broadcast_if_small, join_null_safe
from shoalmark.operators.regression import build_keyed_schema
from shoalmark.sources import materialize

Choice = TypeVar("Choice")

MERGE_COLUMNS = (
    "step int, left string, right string, height double, size int, tree string"
)


@dataclass(frozen=True)
class DistanceMetric:
    """A distance metric expressed as a sum of per-unit terms.

    ``term`` takes two items' values in one unit. ``distance`` takes the sum of the terms, the number
    of units containing either item, and the total number of units.
    """

    term: Callable[[Column, Column], Column]
    distance: Callable[[Column, Column, Column], Column]


METRICS = {
    "canberra": DistanceMetric(
        lambda a, b: F.abs(a - b) / (a + b),
        lambda term_sum, n_either, n_units: n_units * term_sum / n_either,
    ),
    "euclidean": DistanceMetric(
        lambda a, b: (a - b) * (a - b),
        lambda term_sum, n_either, n_units: sqrt(term_sum),
    ),
    "manhattan": DistanceMetric(
        lambda a, b: F.abs(a - b), lambda term_sum, n_either, n_units: term_sum
    ),
    "binary": DistanceMetric(
        lambda a, b: F.abs(signum(a) - signum(b)),
        lambda term_sum, n_either, n_units: term_sum / n_either,
    ),
}

# Each linkage computes a merged cluster's distances from its two children's distance rows and sizes.
LINKAGES = {
    "complete": lambda distances, sizes: distances.max(axis=0),
    "single": lambda distances, sizes: distances.min(axis=0),
    "average": lambda distances, sizes: np.average(distances, axis=0, weights=sizes),
}


def compute_pairwise_distances(
    units_df: DataFrame,
    keys: Sequence[str],
    profile_col: str,
    metric: str = "canberra",
    min_presence: float = 0.0,
) -> DataFrame:
    """Compute the ``distance`` between each pair of items in a group, with ``left`` < ``right``.

    Each input row is a unit, and ``profile_col`` is a non-empty map from items to positive values.
    Missing items count as 0. Items present in less than the ``min_presence`` fraction of a group's
    units are excluded, but every unit still counts towards the total. ``units_df`` is scanned twice.
    """
    distance_metric = _get_option(METRICS, metric, "metric")
    zero = lit(0.0)
    item_stats_df = materialize(
        units_df.select(
            *keys, posexplode(profile_col).alias("_place", "_item", "_value")
        )
        .groupBy(*keys, "_item")
        .agg(
            count("*").alias("_n"),
            count_if(col("_place") == 0).alias("_leads"),
            F.sum(distance_metric.term(col("_value"), zero)).alias("_alone"),
        )
        .withColumn("_units", F.sum("_leads").over(Window.partitionBy(*keys)))
        .where(col("_n") / col("_units") >= min_presence)
        .groupBy(*keys, "_units")
        .agg(
            sort_array(
                collect_list(struct(col("_item").alias("key"), "_n", "_alone"))
            ).alias("_kept")
        )
    )

    codes_df = broadcast_if_small(
        item_stats_df.select(*keys, col("_kept.key").alias("_codes"))
    )
    filtered_profile = map_filter(
        profile_col, lambda item, _: array_contains("_codes", item)
    )
    a, b = col("_left.value"), col("_right.value")
    correction = (
        distance_metric.term(a, b)
        - distance_metric.term(a, zero)
        - distance_metric.term(zero, b)
    )
    cooccurrences_df = (
        _explode_pairs(
            join_null_safe(units_df, codes_df, keys),
            keys,
            sort_array(map_entries(filtered_profile)),
        )
        .groupBy(*keys, "left", "right")
        .agg(count("*").alias("_both"), F.sum(correction).alias("_correction"))
    )

    term_sum = greatest(
        col("_left._alone") + col("_right._alone") + zero_if_null("_correction"), zero
    )
    n_either = col("_left._n") + col("_right._n") - zero_if_null("_both")
    pairs_df = join_null_safe(
        _explode_pairs(item_stats_df, [*keys, "_units"], col("_kept")),
        cooccurrences_df,
        [*keys, "left", "right"],
        "left",
    )
    return pairs_df.select(
        *keys,
        "left",
        "right",
        distance_metric.distance(term_sum, n_either, col("_units")).alias("distance"),
    )


def cluster_agglomerative(
    distances_df: DataFrame, keys: Sequence[str], linkage: str = "complete"
) -> DataFrame:
    """Cluster each group from ``compute_pairwise_distances``, returning one row per merge ``step``.

    The two nearest clusters are merged until one remains. Clusters are labelled by their smallest item,
    and ties are broken by the smallest ``left`` label, then ``right``. ``height`` is the distance between
    the two clusters. ``size`` and ``tree`` (in Newick format) describe the merged cluster.
    """
    linkage_fn = _get_option(LINKAGES, linkage, "linkage")

    def cluster_group(key: tuple, pairs_pdf: pd.DataFrame) -> pd.DataFrame:
        labels = pd.Index(sorted({*pairs_pdf["left"], *pairs_pdf["right"]}))
        row_idx = labels.get_indexer(pairs_pdf["left"])
        col_idx = labels.get_indexer(pairs_pdf["right"])
        dist_matrix = np.full((len(labels), len(labels)), np.inf)
        dist_matrix[row_idx, col_idx] = dist_matrix[col_idx, row_idx] = pairs_pdf[
            "distance"
        ]
        sizes = np.ones(len(labels), int)
        heights = np.zeros(len(labels))
        trees = ["'" + label.replace("'", "''") + "'" for label in labels]
        merges = []
        for step in range(1, len(labels)):
            left, right = children = list(
                np.unravel_index(dist_matrix.argmin(), dist_matrix.shape)
            )
            height = dist_matrix[left, right]
            dist_matrix[left] = dist_matrix[:, left] = linkage_fn(
                dist_matrix[children], sizes[children]
            )
            dist_matrix[right] = dist_matrix[:, right] = dist_matrix[left, left] = (
                np.inf
            )
            trees[left] = (
                "("
                + ",".join(
                    f"{trees[child]}:{height - heights[child]:.12g}"
                    for child in children
                )
                + ")"
            )
            sizes[left], heights[left] = sizes[children].sum(), height
            merges.append(
                (
                    *key,
                    step,
                    labels[left],
                    labels[right],
                    height,
                    sizes[left],
                    f"{trees[left]};",
                )
            )
        return pd.DataFrame(merges)

    return distances_df.groupBy(*keys).applyInPandas(
        cluster_group, build_keyed_schema(distances_df, keys, MERGE_COLUMNS)
    )


def _explode_pairs(
    df: DataFrame, passthrough_cols: Sequence[str], entries: Column
) -> DataFrame:
    """Pair each entry of a sorted array (``_left``) with every later entry (``_right``), and extract their keys."""
    later_entries = F.slice("_entries", col("_place") + 2, size("_entries"))
    return (
        df.select(*passthrough_cols, entries.alias("_entries"))
        .select("*", posexplode("_entries").alias("_place", "_left"))
        .select(*passthrough_cols, "_left", explode(later_entries).alias("_right"))
        .withColumns({"left": col("_left.key"), "right": col("_right.key")})
    )


def _get_option(choices: Mapping[str, Choice], name: str, kind: str) -> Choice:
    if name not in choices:
        raise ValueError(f"Unknown {kind} {name!r}; choose from {', '.join(choices)}")
    return choices[name]
