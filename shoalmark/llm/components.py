"""Distributed connected components for graphs of any size, using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shoalmark.operators.joins import prepare_for_skew_join
from shoalmark.sources import Saver


def connected_components(edges: DataFrame, save: Saver) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` has the same two columns, with the larger id in ``node``. Each iteration takes a node's
    smallest neighbour as its parent, hooks its other neighbours to that parent, and then jumps to the
    grandparent. Path lengths shrink geometrically, and no task holds a node's full adjacency list.
    """
    edges = save(edges)
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        grandparents = parents.select(
            col("node").alias("lowest"), col("lowest").alias("above")
        )
        needs_hook = col("root") != col("lowest")
        edges = save(
            edges.join(
                parents.join(prepare_for_skew_join(grandparents), "lowest", "left"),
                "node",
            )
            .select(
                when(needs_hook, col("root")).otherwise(col("node")).alias("node"),
                coalesce("above", "lowest").alias("root"),
                (needs_hook | col("above").isNotNull()).alias("moved"),
            )
            .distinct()
        )
        if not edges.filter("moved").count():
            return edges.drop("moved")
