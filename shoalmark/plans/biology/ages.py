"""Age compositions. Samples are small and unevenly distributed, so each is weighted by the catch or area it represents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    year,
)

from shoalmark.functions.aggregates import weighted_mean
from shoalmark.functions.areas import (
    parse_area_codes,
    assessed_stock,
    species_major,
    stock,
)
from shoalmark.functions.dates import period_end, period_label, period_of_year
from shoalmark.functions.fleet import gear_number
from shoalmark.functions.numbers import fill_null, plus_group, positive_or_null, share
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.reshape import pivot_wide
from shoalmark.plans.biology.specimens import (
    BREAK_AND_BURN,
    COMMERCIAL_TRIP_TYPES,
    MALE,
    SURVEY_TRIP_TYPES,
    is_sexed,
    load_specimens_and_samples,
    filter_reliably_aged,
    add_grouping_columns,
    join_samples,
)
from shoalmark.plans.survey.sets import swept_density
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, load_all, materialize

PLUS_AGE = 60

# Compositions accept two ageing methods besides break-and-burn, and all non-selective sample types.
COMPOSITION_METHODS = (*BREAK_AND_BURN, 2, 4)
COMPOSITION_SAMPLE_TYPES = (0, 1, 2, 5, 6, 7, 8, 17)

# Maps each fleet to (sample gear codes, catch gear numbers). None matches any gear.
Fleets = Mapping[str, tuple[Sequence[int] | None, Sequence[int] | None]]
FLEETS = {
    "bottom trawl": ((1,), (1,)),
    "midwater trawl": ((6,), (3,)),
    "trap": ((2,), (2,)),
    "line": ((4, 5), (4, 5)),
    "all": (None, None),
}
UNIT_COLUMNS = {"trip": "bio_trip_id", "sample": "sample_id"}

SPECIES_YEAR_KEY = ["species_code", "year"]
SPECIES_QUARTER_KEY = [*SPECIES_YEAR_KEY, "quarter"]
SPECIES_SURVEY_KEY = ["species_code", "series_code", "survey_year"]


@dataclass(frozen=True)
class WeightingConfig:
    """Settings for weighting specimens by the catch of their ``unit`` (trip or sample), and periods by fishery catch.

    The default ``period_days`` gives quarterly periods. Ages above ``plus_age`` are pooled into the plus group.
    """

    plus_age: int = PLUS_AGE
    period_days: int = 90
    unit: str = "trip"

    def __post_init__(self) -> None:
        if self.unit not in UNIT_COLUMNS:
            raise ValueError(
                f"unit must be one of {', '.join(UNIT_COLUMNS)}, not {self.unit!r}"
            )


def aggregate_quarterly_catch(
    catch: DataFrame, by: Sequence[str] = (), period_days: int = 90
) -> DataFrame:
    """Sum fishery catch in ``kg`` by species, year, period (quarter by default) and any ``by`` columns."""
    period = period_of_year("best_date", period_days).alias("quarter")
    return (
        catch.filter(col("species_code").isNotNull() & col("best_date").isNotNull())
        .groupBy("species_code", *by, year("best_date").alias("year"), period)
        .agg(F.sum(total_catch_kg()).alias("kg"))
    )


def assign_stock_and_fleet(
    df: DataFrame,
    gear: Column,
    fleets: Mapping[str, Sequence[int] | None],
    areas: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Add ``stock`` to sample or catch rows, and explode to one row per matching fleet, named in the ``gear`` column.

    ``areas`` maps each stock to its major areas, overriding the species defaults. Rows with no stock are dropped.
    """
    fleet_names = (
        lit(name) if codes is None else when(gear.isin(*codes), name)
        for name, codes in fleets.items()
    )
    return (
        df.withColumns(
            {"major_adj": species_major(), "fleets": array_compact(array(*fleet_names))}
        )
        .withColumn(
            "stock",
            assessed_stock("major_adj") if areas is None else stock("major_adj", areas),
        )
        .withColumn("gear", explode(when(col("stock") != "UNK", col("fleets"))))
    )


def get_sampled_tows(
    samples: DataFrame, sets: DataFrame, strata: DataFrame
) -> DataFrame:
    """Return samples from survey sets in strata with a positive area, with the species' ``density`` where known."""
    stratum_areas = strata.filter("area_km2 > 0").select("stratum_id", "area_km2")
    tows = sets.select(
        "set_id", "series_code", "survey_year", "stratum_id", "distance_km", "door_m"
    )
    density = swept_density(
        positive_or_null("catch_kg"),
        positive_or_null("distance_km"),
        positive_or_null("door_m"),
    )
    return (
        samples.select("sample_id", "species_code", "set_id", "catch_kg")
        .join(tows.join(broadcast_if_small(stratum_areas), "stratum_id"), "set_id")
        .select(
            "sample_id",
            *SPECIES_SURVEY_KEY,
            "stratum_id",
            "area_km2",
            density.alias("density"),
        )
    )


def compute_two_stage_proportions(
    counts: DataFrame, group_keys: Sequence[str], stratum_col: str
) -> DataFrame:
    """Compute proportions by sex and age from the ``n``, ``unit_weight`` and ``stratum_weight`` columns.

    Unit weights adjust the age distribution within each stratum while preserving its total count.
    Stratum weights then combine the strata.
    """
    stratum_keys = [*group_keys, stratum_col]
    stratum_counts = counts.groupBy(*stratum_keys, "sex", "age").agg(
        F.sum("n").alias("n"),
        F.sum(col("n") * col("unit_weight")).alias("weight"),
        F.max("stratum_weight").alias("stratum_weight"),
    )
    weight = (
        share("weight", stratum_keys)
        * F.sum("n").over(Window.partitionBy(*stratum_keys))
        * col("stratum_weight")
    )
    return (
        stratum_counts.repartition(*group_keys)
        .withColumn("weight", weight)
        .groupBy(*group_keys, "sex", "age")
        .agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"))
        .select(
            *group_keys,
            "sex",
            "age",
            "n",
            share("weight", group_keys).alias("proportion"),
        )
    )


def commercial_ages(
    specimens: DataFrame,
    samples: DataFrame,
    catch: DataFrame,
    weighting: WeightingConfig = WeightingConfig(),
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return yearly proportions at age, weighted by trip catch and then by quarterly catch, and a summary by quarter.

    ``by`` lists grouping columns present in both ``samples`` and ``catch``. Each group is weighted independently.
    """
    eligible_samples = samples.filter(
        _is_composition_sample(COMMERCIAL_TRIP_TYPES) & col("sample_date").isNotNull()
    )
    eligible_samples = eligible_samples.withColumn(
        "unit", col(UNIT_COLUMNS[weighting.unit])
    )
    sample_cols = ("unit", "bio_trip_id", "set_id", "sample_date", "catch_kg")
    counts = materialize(
        _count_by_age(
            specimens.filter(is_sexed()),
            eligible_samples,
            sample_cols,
            weighting.plus_age,
            by,
        )
    )

    unit_keys = ["species_code", *by, "unit"]
    year_keys = ["species_code", *by, "year"]
    period_keys = [*year_keys, "quarter"]
    latest_date = F.max("sample_date")
    period_days = weighting.period_days
    unit_weights = (
        counts.groupBy(*unit_keys, "set_id")
        .agg(
            weighted_mean(fill_null(positive_or_null("catch_kg"), 1.0), "n").alias(
                "set_kg"
            ),
            latest_date.alias("sample_date"),
        )
        .groupBy(*unit_keys)
        .agg(F.sum("set_kg").alias("unit_weight"), latest_date.alias("unit_date"))
        .withColumns(
            {
                "year": year("unit_date"),
                "quarter": period_of_year("unit_date", period_days),
            }
        )
        .join(
            broadcast_if_small(aggregate_quarterly_catch(catch, by, period_days)),
            period_keys,
            "left",
        )
    )
    weighted_counts = counts.join(materialize(unit_weights), unit_keys).withColumn(
        "stratum_weight", fill_null(positive_or_null("kg") / 1000, 1.0)
    )
    sampling_summary = (
        weighted_counts.groupBy(
            *period_keys, "unit", "bio_trip_id", "unit_weight", "unit_date", "kg"
        )
        .agg(count_distinct("sample_id").alias("n_samples"), F.sum("n").alias("n_fish"))
        .groupBy(*period_keys)
        .agg(
            count_distinct("bio_trip_id").alias("n_trips"),
            F.sum("n_samples").alias("n_samples"),
            F.sum("n_fish").alias("n_fish"),
            (F.sum("unit_weight") / 1000).alias("sampled_t"),
            (F.max("kg") / 1000).alias("fishery_t"),
            period_label(F.max("unit_date"), period_days).alias("period"),
            period_end(F.max("unit_date"), period_days).alias("period_end"),
        )
    )
    return (
        compute_two_stage_proportions(weighted_counts, year_keys, "quarter"),
        sampling_summary,
    )


def survey_ages(
    specimens: DataFrame,
    samples: DataFrame,
    sets: DataFrame,
    strata: DataFrame,
    plus_age: int = PLUS_AGE,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return proportions at age per survey, weighted by tow density and then by stratum area, and a summary by stratum."""
    tows = get_sampled_tows(samples, sets, strata).withColumn(
        "density", fill_null("density", 1.0)
    )
    counts = materialize(
        _count_by_age(
            specimens,
            add_grouping_columns(samples, by),
            ("trip_type", "sample_type", *by),
            plus_age,
        )
        .filter(_is_composition_sample(SURVEY_TRIP_TYPES))
        .join(tows, ["sample_id", "species_code"])
    )
    stratum_keys = [*SPECIES_SURVEY_KEY, *by, "stratum_id", "area_km2"]
    sampling_summary = (
        counts.groupBy(*stratum_keys, "sample_id", "density")
        .agg(F.sum("n").alias("n"))
        .groupBy(*stratum_keys)
        .agg(
            count("*").alias("n_samples"),
            F.sum("n").alias("n_fish"),
            avg("density").alias("mean_density"),
        )
    )
    weighted_counts = counts.withColumnsRenamed(
        {"density": "unit_weight", "area_km2": "stratum_weight"}
    )
    return (
        compute_two_stage_proportions(
            weighted_counts, [*SPECIES_SURVEY_KEY, *by], "stratum_id"
        ),
        sampling_summary,
    )


def average_sample_age_proportions(
    specimens: DataFrame,
    samples: DataFrame,
    plus_age: int = PLUS_AGE,
    by_catch: bool = False,
) -> DataFrame:
    """Average per-sample proportions at age for each species and year, weighting samples equally or by their catch."""
    sample_window = Window.partitionBy("sample_id")
    year_window = Window.partitionBy(*SPECIES_YEAR_KEY)
    sample_proportions = (
        specimens.filter("age > 0")
        .groupBy("sample_id", plus_group("age", plus_age).alias("age"))
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "part": share("n", ["sample_id"]),
                "is_youngest": col("age") == F.min("age").over(sample_window),
            }
        )
    )
    weight = (
        fill_null(positive_or_null("catch_kg"), 1.0) if by_catch else lit(1.0)
    ).alias("weight")
    dated_samples = samples.filter(col("sample_date").isNotNull())
    return (
        join_samples(
            sample_proportions, dated_samples, year("sample_date").alias("year"), weight
        )
        .groupBy(*SPECIES_YEAR_KEY, "age")
        .agg(
            F.sum("n").alias("n"),
            count_if("is_youngest").alias("n_samples"),
            F.sum(col("part") * col("weight")).alias("proportion"),
        )
        .withColumns(
            {
                "n_samples": F.sum("n_samples").over(year_window),
                "proportion": share("proportion", SPECIES_YEAR_KEY),
            }
        )
    )


def compute_cumulative_age_distribution(
    specimens: DataFrame, samples: DataFrame, factor: str, plus_age: int = PLUS_AGE
) -> DataFrame:
    """Compute the cumulative age distribution per species, sex and ``level`` of the sample column ``factor``."""
    group_keys = ["species_code", "sex", "level"]
    group_window = Window.partitionBy(*group_keys)
    return (
        filter_reliably_aged(specimens, samples, factor)
        .filter(col(factor).isNotNull())
        .groupBy(
            "species_code",
            "sex",
            col(factor).alias("level"),
            plus_group("age", plus_age).alias("age"),
        )
        .agg(count("*").alias("n"))
        .withColumn(
            "cumulative",
            F.sum("n").over(group_window.orderBy("age"))
            / F.sum("n").over(group_window),
        )
    )


def pivot_age_composition(
    proportions: DataFrame, group_keys: Sequence[str], plus_age: int = PLUS_AGE
) -> DataFrame:
    """Pivot to the wide format that assessment models read: one row per year, with columns m1..mN and then f1..fN."""
    pivot_label = concat(
        when(col("sex") == MALE, "m").otherwise("f"), col("age").cast("string")
    )
    pivot_values = [f"{sex}{age}" for sex in "mf" for age in range(1, plus_age + 1)]
    return pivot_wide(
        proportions.withColumn("heading", pivot_label),
        group_keys,
        "heading",
        "proportion",
        pivot_values,
    )


@job
def commercial_age_composition(
    spark: SparkSession, source: str, out: str | None = None, **weighting: object
) -> DataFrame:
    """Compute yearly proportions at age from commercial samples, weighted by trip catch and quarterly fishery catch.

    Accepts any ``WeightingConfig`` field as a keyword argument.
    """
    config = WeightingConfig(**weighting)
    results = commercial_ages(
        *load_specimens_and_samples(spark, source),
        load(spark, source, "merged_catch"),
        config,
    )
    return _publish_proportions(
        Workspace(spark, out),
        "commercial_age",
        *results,
        {"source": source, **asdict(config)},
    )


@job
def stock_age_composition(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    areas: Mapping[str, Sequence[int]] | None = None,
    gears: Fleets = FLEETS,
    **weighting: object,
) -> DataFrame:
    """Compute catch-weighted yearly age compositions per stock and fleet for use in assessments.

    ``areas`` maps each stock to its major areas, overriding the species defaults. ``gears`` maps each fleet to
    its sample gear codes and catch gear numbers. Accepts any ``WeightingConfig`` field as a keyword argument.
    """
    config = WeightingConfig(**weighting)
    specimens, samples, catch = load_all(
        spark, source, "specimens", "bio_samples", "merged_catch"
    )
    sample_gears, catch_gears = (
        {name: codes[index] for name, codes in gears.items()} for index in (0, 1)
    )
    samples = materialize(
        assign_stock_and_fleet(samples, col("gear_code"), sample_gears, areas)
    )
    parsed_catch = catch.withColumns({**parse_area_codes(), "gear_no": gear_number()})
    catch = assign_stock_and_fleet(parsed_catch, col("gear_no"), catch_gears, areas)
    results = commercial_ages(specimens, samples, catch, config, by=("stock", "gear"))
    settings = {"source": source, "areas": areas, "gears": gears, **asdict(config)}
    return _publish_proportions(Workspace(spark, out), "stock_age", *results, settings)


@job
def survey_age_composition(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    plus_age: int = PLUS_AGE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute yearly proportions at age from survey samples, weighted by tow density and stratum area.

    ``by`` lists additional grouping columns: stock, major, gear_code or any other sample column.
    """
    workspace = Workspace(spark, out)
    survey_keys = [*SPECIES_SURVEY_KEY, *by]
    tables = load_all(
        spark, source, "specimens", "bio_samples", "survey_sets", "survey_strata"
    )
    proportions, sampling_summary = survey_ages(*tables, plus_age, by)
    proportions = workspace.save(
        "survey_ages", proportions, {"source": source, "plus_age": plus_age, "by": by}
    )
    workspace.report(
        Report(
            "survey_ages",
            pivot_age_composition(proportions, survey_keys, plus_age),
            survey_keys,
        ),
        Report("survey_age_sampling", sampling_summary, [*survey_keys, "stratum_id"]),
    )
    return proportions


@job
def proportions_at_age(
    spark: SparkSession, source: str, plus_age: int = PLUS_AGE, by_catch: bool = False
) -> DataFrame:
    """Compute yearly proportions at age, weighting samples equally regardless of size unless ``by_catch`` is set."""
    return average_sample_age_proportions(
        *load_specimens_and_samples(spark, source), plus_age, by_catch
    )


@job
def cumulative_age_curves(
    spark: SparkSession,
    source: str,
    factor: str = "gear_code",
    plus_age: int = PLUS_AGE,
) -> DataFrame:
    """Compare cumulative age distributions across gears, areas or trip types."""
    return compute_cumulative_age_distribution(
        *load_specimens_and_samples(spark, source), factor, plus_age
    )


def _is_composition_sample(trip_types: Sequence[int]) -> Column:
    return col("trip_type").isin(*trip_types) & col("sample_type").isin(
        *COMPOSITION_SAMPLE_TYPES
    )


def _count_by_age(
    specimens: DataFrame,
    samples: DataFrame,
    sample_cols: Sequence[str],
    plus_age: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate specimen counts before joining to samples, so that even a very large sample is only a few hundred rows."""
    sample_cols = list(dict.fromkeys(sample_cols))
    specimen_counts = specimens.groupBy(
        "sample_id", "sex", "age", "ageing_method", "has_otolith", "resolution_code"
    ).agg(count("*").alias("n"))
    counts = filter_reliably_aged(
        specimen_counts, samples, *sample_cols, methods=COMPOSITION_METHODS, by=by
    )
    pooled_age = plus_group("age", plus_age).alias("age")
    return counts.select(
        "species_code", *by, "sample_id", *sample_cols, "sex", pooled_age, "n"
    )


def _publish_proportions(
    workspace: Workspace,
    name: str,
    proportions: DataFrame,
    sampling_summary: DataFrame,
    settings: Mapping,
) -> DataFrame:
    """Save commercial proportions, and report them in wide format along with the sampling summary."""
    year_keys = proportions.drop("sex", "age", "n", "proportion").columns
    proportions = workspace.save(f"{name}s", proportions, settings)
    workspace.report(
        Report(
            f"{name}s",
            pivot_age_composition(proportions, year_keys, settings["plus_age"]),
            year_keys,
        ),
        Report(f"{name}_sampling", sampling_summary, [*year_keys, "quarter"]),
    )
    return proportions
