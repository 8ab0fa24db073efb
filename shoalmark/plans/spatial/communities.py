"""Fish community analysis: species co-occurrence by position, fishing event and grid cell."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.fleet import BOTTOM_TRAWL, DEFAULT_SPECIES, gear_number
from shoalmark.functions.numbers import (
    round_half_away_from_zero,
    null_if_zero,
    fill_null,
    zero_if_null,
    share,
    ternary_coordinates,
)
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.medoids import cluster_k_medoids
from shoalmark.operators.reshape import unpivot_columns
from shoalmark.plans.catch.events import EVENT_KEY
from shoalmark.plans.catch.extracts import TAXA
from shoalmark.registry import job
from shoalmark.sources import Workspace, load, load_all, materialize

CELL_KEY = ["cell_x", "cell_y"]

# Coordinates are recorded to 1/10,000 of a degree. Cell indices are computed in these integer units so
# that floating-point error cannot change which cell a position on a grid line is assigned to.
UNITS_PER_DEGREE = 10_000


@dataclass(frozen=True)
class MapGrid:
    """A grid of ``columns`` by ``rows`` cells, defined by its south-west corner and cell size in degrees."""

    west: float = -134.2
    south: float = 49.6
    width: float = 0.1
    height: float = 0.075
    columns: int = 72
    rows: int = 69

    def place(self, catch: DataFrame) -> DataFrame:
        """Add ``cell_x`` and ``cell_y`` indices to catch rows, dropping rows outside the grid."""
        axes = {
            "cell_x": ("longitude", self.west, self.width, self.columns),
            "cell_y": ("latitude", self.south, self.height, self.rows),
        }
        for index_col, (coordinate, origin, cell_size, n_cells) in axes.items():
            offset_units = round_half_away_from_zero(
                col(coordinate) * UNITS_PER_DEGREE
            ) - round(origin * UNITS_PER_DEGREE)
            catch = (
                catch.filter(
                    col(coordinate).between(
                        origin - cell_size, origin + (n_cells + 1) * cell_size
                    )
                )
                .withColumn(
                    index_col,
                    floor(offset_units / round(cell_size * UNITS_PER_DEGREE)).try_cast(
                        "int"
                    ),
                )
                .filter(col(index_col).between(0, n_cells - 1))
            )
        return catch


def aggregate_taxa_by_position(catch: DataFrame, species_codes: DataFrame) -> DataFrame:
    """Sum kilograms per taxon at each position, and add ternary coordinates for rockfish, flatfish and other taxa."""
    taxon_lookup = species_codes.filter(col("taxon").isin(*TAXA)).select(
        "species_code", "taxon"
    )
    taxon = fill_null("taxon", "other")
    rockfish, flatfish, *other_taxa = map(col, TAXA)
    return (
        catch.filter(_has_valid_position() & (total_catch_kg() > 0))
        .join(broadcast_if_small(taxon_lookup), "species_code", "left")
        .groupBy("longitude", "latitude")
        .agg(
            zero_if_null(avg(null_if_zero("depth_m"))).alias("depth_m"),
            *(total(total_catch_kg(), taxon == name).alias(name) for name in TAXA),
        )
        .withColumns(
            dict(
                zip(
                    ["ternary_x", "ternary_y"],
                    ternary_coordinates(rockfish, flatfish, sum(other_taxa)),
                )
            )
        )
    )


def pivot_species_by_event(
    catch: DataFrame,
    species: str = DEFAULT_SPECIES,
    gear_no: int = BOTTOM_TRAWL,
    top: int = 20,
) -> DataFrame:
    """Pivot kilograms by species for events that used the given gear, have a valid position and caught ``species``.

    ``species`` and the gear's ``top`` species by weight each get a column. The rest are summed into ``other``,
    so the columns add up to the event's total catch.
    """
    code = col("species_code")
    gear_catch = catch.filter(
        _has_valid_position()
        & code.isNotNull()
        & (total_catch_kg() > 0)
        & (gear_number() == gear_no)
    )
    ranked_species = (
        gear_catch.groupBy(code)
        .agg(F.sum(total_catch_kg()).alias("kg"))
        .orderBy(desc("kg"), code)
    )
    pivot_codes = list(
        dict.fromkeys(
            [species, *(row["species_code"] for row in ranked_species.take(top))]
        )
    )
    return (
        gear_catch.withColumn("kg", total_catch_kg())
        .groupBy(*EVENT_KEY)
        .agg(
            bool_or(code == species).alias("has_species"),
            avg("longitude").alias("x"),
            avg("latitude").alias("y"),
            avg(null_if_zero("depth_m")).alias("depth_m"),
            *(
                total("kg", code == pivot_code).alias(pivot_code)
                for pivot_code in pivot_codes
            ),
            total("kg", ~code.isin(pivot_codes)).alias("other"),
        )
        .filter("has_species")
        .drop("has_species")
    )


def compute_cell_shares(
    catch: DataFrame, grid: MapGrid = MapGrid(), min_presence: float = 0.1
) -> DataFrame:
    """Compute kilograms and share of total catch per cell for species in at least ``min_presence`` of occupied cells."""
    cells = materialize(
        grid.place(
            catch.filter(col("species_code").isNotNull() & (total_catch_kg() > 0))
        )
        .groupBy(*CELL_KEY, "species_code")
        .agg(F.sum(total_catch_kg()).alias("kg"))
        .withColumn("share", share("kg", CELL_KEY))
    )
    n_occupied = cells.agg(count_distinct(*CELL_KEY)).scalar()
    widespread_species = (
        cells.groupBy("species_code")
        .count()
        .filter(col("count") / n_occupied >= min_presence)
    )
    return cells.join(
        broadcast_if_small(widespread_species), "species_code", "left_semi"
    ).select(*cells.columns)


def cluster_assemblages(
    shares: DataFrame,
    clusters: int = 8,
    seed: int = 42,
    n_label_species: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Cluster cells by their species share vectors using k-medoids, and label each cluster with its top species.

    Clusters are numbered by descending size. If ``target`` is set, they are ordered first by that species'
    rank within each cluster, and clusters without it come last.
    """
    species_codes = shares.agg(sort_array(collect_set("species_code"))).scalar()
    cell_vectors = materialize(
        shares.groupBy(*CELL_KEY)
        .agg(
            map_from_entries(collect_list(struct("species_code", "share"))).alias(
                "shares"
            )
        )
        .withColumn("codes", species_codes)
        .withColumn(
            "vector",
            transform(
                "codes", lambda code: zero_if_null(try_element_at("shares", code))
            ),
        )
        .drop("shares")
    )
    clustered = materialize(
        cluster_k_medoids(cell_vectors, CELL_KEY, "vector", clusters, seed)
    )
    mean_shares = (
        clustered.select(
            "cluster",
            explode(map_from_arrays("codes", "vector")).alias("species_code", "share"),
        )
        .groupBy("cluster", "species_code")
        .agg(F.round(avg("share"), 14).alias("share"))
    )
    ranked_species = sort_array(collect_list(struct(-col("share"), "species_code")))[
        "species_code"
    ]
    target_code = lit(target).cast("string")
    has_target = bool_or((col("species_code") == target_code) & (col("share") > 0))
    # The unpartitioned window and the broadcast are safe because there is only one row per cluster.
    cluster_number = row_number().over(
        Window.orderBy(asc_nulls_last("target_rank"), "cluster")
    )
    labels = (
        mean_shares.groupBy("cluster")
        .agg(
            array_join(F.slice(ranked_species, 1, n_label_species), "-").alias("label"),
            when(has_target, array_position(ranked_species, target_code)).alias(
                "target_rank"
            ),
        )
        .withColumn("number", col("cluster") if target is None else cluster_number)
    )
    labelled = clustered.join(broadcast(labels), "cluster")
    return labelled.select(
        *CELL_KEY, col("number").alias("cluster"), "is_medoid", "distance", "label"
    )


@job
def position_taxa_matrix(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Build and save the wide position-by-taxon catch matrix for community analysis, with ternary plot coordinates."""
    matrix = aggregate_taxa_by_position(
        *load_all(spark, source, "merged_catch", "species_codes")
    )
    return Workspace(spark, out).save("position_taxa", matrix, {"source": source})


@job
def event_species_matrix(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    gear_no: int = BOTTOM_TRAWL,
    top: int = 20,
) -> DataFrame:
    """Save a matrix of the gear's top species in events that caught ``species``, and return its positive values unpivoted."""
    matrix = pivot_species_by_event(
        load(spark, source, "merged_catch"), species, gear_no, top
    )
    settings = {"source": source, "species": species, "gear_no": gear_no, "top": top}
    matrix = Workspace(spark, out).save("event_species", matrix, settings)
    species_cols = matrix.drop(*EVENT_KEY, "x", "y", "depth_m").columns
    return unpivot_columns(matrix, species_cols, "species_code", "kg").filter("kg > 0")


@job
def grid_species_shares(
    spark: SparkSession, source: str, min_presence: float = 0.1, **grid: float
) -> DataFrame:
    """Compute catch composition per grid cell for widespread species. Accepts ``MapGrid`` fields as keyword arguments."""
    return compute_cell_shares(
        load(spark, source, "merged_catch"), MapGrid(**grid), min_presence
    )


@job
def species_assemblage_clusters(
    spark: SparkSession,
    source: str,
    clusters: int = 8,
    seed: int = 42,
    min_presence: float = 0.1,
    target: str | None = None,
    **grid: float,
) -> DataFrame:
    """Cluster grid cells into fish communities and label each with its top species.

    If ``target`` is set, the communities in which that species ranks highest come first.
    Accepts ``MapGrid`` fields as keyword arguments.
    """
    shares = compute_cell_shares(
        load(spark, source, "merged_catch"), MapGrid(**grid), min_presence
    )
    return cluster_assemblages(shares, clusters, seed, target=target)


def _has_valid_position() -> Column:
    return (col("longitude") < 0) & (col("latitude") > 0)
