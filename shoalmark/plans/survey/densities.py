"""Compute rockfish densities by tow and stratum, and use them to optimise survey design."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    nullif,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from shoalmark.functions.aggregates import DeltaMoments, sample_stddev
from shoalmark.functions.dates import minute_boundaries_between
from shoalmark.functions.fleet import DEFAULT_SPECIES
from shoalmark.functions.numbers import fill_null, zero_if_null, positive_or_null, ratio
from shoalmark.functions.rules import first_match
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.plans.catch.composition import compute_bycatch_composition
from shoalmark.plans.catch.extracts import in_group
from shoalmark.plans.survey.sets import sum_species_catch, is_usable_tow, swept_density
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all

# Codes that explicitly mark a tow as usable, and the gear settings of a standard tow.
CONFIRMED_USABLE_CODES = (1, 2, 6)
STANDARD_SPEED_KMH = 5.7
STANDARD_DOOR_M = 72.0


def build_catch_matrix(sets: DataFrame, species: DataFrame) -> DataFrame:
    """Return one row per usable tow and species in the lookup table, with explicit zeros.

    Each tow's small catch array is aggregated within the row and then exploded by species, to avoid a shuffle.
    """
    codes = _caught_species_codes()
    totals = transform(
        codes,
        lambda code: struct(
            sum_species_catch(code).alias("kg"),
            sum_species_catch(code, "pieces", "bigint").alias("pieces"),
        ),
    )
    species_total = try_element_at("totals", "species_code")
    tows = _get_tows_with_swept_dimensions(sets).withColumn(
        "totals", map_from_arrays(codes, totals)
    )
    return _explode_by_species(tows, species).select(
        "set_id",
        "species_code",
        "stratum_id",
        zero_if_null(species_total["kg"]).alias("weight_kg"),
        zero_if_null(species_total["pieces"]).alias("pieces"),
        zero_if_null(swept_density(species_total["kg"], "length_km", "width_m")).alias(
            "density"
        ),
    )


def stratum_moments(
    sets: DataFrame, strata: DataFrame, species: DataFrame
) -> DataFrame:
    """Compute the ``DeltaMoments`` and variance of density in t/km2, and the biomass, by stratum and species.

    Zero catches are inferred from the tow count, so the dense catch matrix is never built.
    """
    tows = _get_tows_with_swept_dimensions(sets)
    tow_counts = tows.groupBy("stratum_id").agg(count("*").alias("n"))
    nonzero_stats = (
        tows.withColumn("species_code", explode(_caught_species_codes()))
        .join(
            broadcast_if_small(species.select("species_code")),
            "species_code",
            "left_semi",
        )
        .withColumn(
            "density",
            swept_density(
                sum_species_catch(col("species_code")), "length_km", "width_m"
            )
            / 1000,
        )
        .withColumn("density", nullif("density", lit(0.0)))
        .groupBy("stratum_id", "species_code")
        .agg(
            count("density").alias("m"),
            avg("density").alias("mean"),
            sample_stddev("density").alias("sd"),
        )
    )
    n = zero_if_null("n")
    m = zero_if_null("m")
    mean = zero_if_null("mean")
    sum_of_squares = greatest(m - 1, lit(0)) * zero_if_null(
        "sd"
    ) ** 2 + mean**2 * m * ratio(n - m, n)
    return (
        _explode_by_species(strata.join(tow_counts, "stratum_id", "left"), species)
        .join(nonzero_stats, ["stratum_id", "species_code"], "left")
        .select(
            "stratum_id",
            "survey_id",
            "area_km2",
            "species_code",
            *DeltaMoments.from_summary(n, m, col("mean"), col("sd")).named(),
            (mean * ratio(m, n) * col("area_km2")).alias("biomass_t"),
            (sum_of_squares / greatest(n - 1, lit(1))).alias("variance"),
        )
    )


def with_survey_totals(moments: DataFrame) -> DataFrame:
    """Append a ``Total`` row for each survey and species to the output of ``stratum_moments``."""
    totals = moments.groupBy("survey_id", "species_code").agg(
        *(
            F.sum(name).alias(name)
            for name in ("area_km2", "n", "biomass_t", "variance")
        )
    )
    combined = moments.unionByName(totals, allowMissingColumns=True)
    return combined.select(
        fill_null(col("stratum_id").cast("string"), "Total").alias("stratum"), "*"
    ).drop("stratum_id")


def allocate_tows(
    moments: DataFrame, budget: int = 100, preference: Mapping[int, float] | None = None
) -> DataFrame:
    """Allocate each survey's tows to strata, both in proportion to past effort and for minimum variance (Neyman).

    ``moments`` must cover a single species. Every stratum gets at least one tow. ``preference`` maps
    stratum ids to weights on their variance, which default to 1.
    """
    p = col("p")
    survey_window = Window.partitionBy("survey_id")
    sigma = zero_if_null(sqrt((1 - p) * (col("rho") ** 2 + p) * col("mu") ** 2))
    neyman_weight = col("area_km2") * sigma
    preference_weight = first_match(
        (
            (col("stratum_id") == key, weight)
            for key, weight in (preference or {}).items()
        ),
        1.0,
    )

    def allocate_by_weight(weight: Column) -> Column:
        return greatest(
            bround(ratio(budget * weight, F.sum(weight).over(survey_window), 0.0)),
            lit(1),
        ).cast("int")

    return (
        moments.filter("n > 0 AND area_km2 > 0")
        .withColumns(
            {
                "n_proportional": allocate_by_weight(col("n")),
                "n_optimal": allocate_by_weight(
                    neyman_weight * sqrt(preference_weight)
                ),
            }
        )
        .withColumns(
            {
                "sigma": sigma,
                "cv_optimal": ratio(neyman_weight / sqrt("n_optimal"), "biomass_t"),
            }
        )
    )


def compute_design_precision(allocation: DataFrame) -> DataFrame:
    """Compute each survey's tow count and total biomass CV under the actual, proportional and optimal designs."""
    designs = {"fished": "n", "proportional": "n_proportional", "optimal": "n_optimal"}
    biomass, agg_exprs = F.sum("biomass_t"), []
    for design, count_col in designs.items():
        std_error = sqrt(F.sum((col("area_km2") * col("sigma")) ** 2 / col(count_col)))
        agg_exprs += [
            F.sum(count_col).alias(f"n_{design}"),
            ratio(std_error, biomass).alias(f"cv_{design}"),
        ]
    return allocation.groupBy("survey_id").agg(biomass.alias("biomass_t"), *agg_exprs)


def compute_species_moments(
    spark: SparkSession, source: str, species: str, group: str
) -> DataFrame:
    """Load the survey tables from ``source`` and compute ``stratum_moments`` for one species of a group."""
    sets, strata, species_codes = load_all(
        spark, source, "survey_sets", "survey_strata", "species_codes"
    )
    return stratum_moments(
        sets,
        strata,
        species_codes.filter(in_group(group) & (col("species_code") == species)),
    )


@job
def survey_catch_matrix(
    spark: SparkSession, source: str, group: str = "rockfish"
) -> DataFrame:
    """List catch and swept-area density for every usable tow and species of a group, with explicit zeros."""
    sets, species_codes = load_all(spark, source, "survey_sets", "species_codes")
    return build_catch_matrix(sets, species_codes.filter(in_group(group)))


@job
def stratum_density_moments(
    spark: SparkSession, source: str, out: str | None = None, group: str = "rockfish"
) -> DataFrame:
    """Summarise density (zero proportion, mean, dispersion) by stratum and species, and write a table per survey."""
    workspace = Workspace(spark, out)
    sets, strata, species_codes = load_all(
        spark, source, "survey_sets", "survey_strata", "species_codes"
    )
    moments = stratum_moments(sets, strata, species_codes.filter(in_group(group)))
    moments = workspace.save(
        "stratum_moments", moments, {"source": source, "group": group}
    )
    order_by = ["species_code", col("stratum").try_cast("bigint").asc_nulls_last()]
    workspace.report(
        Report(
            "stratum_moments",
            with_survey_totals(moments),
            order_by,
            sections=["survey_id"],
        )
    )
    return moments.drop("survey_id", "area_km2")


@job
def survey_tow_allocation(
    spark: SparkSession,
    source: str,
    species: str = DEFAULT_SPECIES,
    budget: int = 100,
    group: str = "rockfish",
    preference: Mapping[int, float] | None = None,
) -> DataFrame:
    """Allocate a budget of tows among each survey's strata, for one species of a group, and predict the precision."""
    allocation = allocate_tows(
        compute_species_moments(spark, source, species, group), budget, preference
    )
    return allocation.select(
        "stratum_id", "survey_id", "sigma", "n_proportional", "n_optimal", "cv_optimal"
    )


@job
def survey_design_precision(
    spark: SparkSession,
    source: str,
    species: str = DEFAULT_SPECIES,
    budget: int = 100,
    group: str = "rockfish",
) -> DataFrame:
    """Compare each survey's actual precision with that of proportional and optimal allocations of a tow budget."""
    return compute_design_precision(
        allocate_tows(compute_species_moments(spark, source, species, group), budget)
    )


@job
def survey_bycatch_composition(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Compute the annual bycatch composition of the usable research tows that caught the species."""
    sets, species_codes = load_all(spark, source, "survey_sets", "species_codes")
    catches = sets.filter(is_usable_tow()).select(
        "set_id", col("survey_year").alias("year"), inline("catches")
    )
    return compute_bycatch_composition(
        catches.withColumn("kg", zero_if_null("weight_kg")),
        ["set_id"],
        species_codes,
        species,
    )


def _get_tows_with_swept_dimensions(sets: DataFrame) -> DataFrame:
    estimated_km = (
        fill_null(positive_or_null("speed_kmh"), STANDARD_SPEED_KMH)
        * minute_boundaries_between("start_time", "end_time")
        / 60
    )
    return sets.filter(is_usable_tow(CONFIRMED_USABLE_CODES)).select(
        "set_id",
        "stratum_id",
        "catches",
        coalesce(positive_or_null("distance_km"), positive_or_null(estimated_km)).alias(
            "length_km"
        ),
        fill_null(positive_or_null("door_m"), STANDARD_DOOR_M).alias("width_m"),
    )


def _caught_species_codes() -> Column:
    return array_distinct(array_compact("catches.species_code"))


def _explode_by_species(df: DataFrame, species: DataFrame) -> DataFrame:
    """Repeat each row for every code in the species lookup, collected into one array by a scalar subquery."""
    return df.withColumn(
        "species_code", explode(species.agg(collect_set("species_code")).scalar())
    )
