"""Estimate length and age at maturity separately for each sampling subset to check their consistency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    month,
    when,
    year,
)

from shoalmark.functions.areas import is_on_seamount
from shoalmark.functions.numbers import bin_number
from shoalmark.functions.rules import all_of
from shoalmark.operators.filters import filter_allowed_values
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.reshape import union_all_columns
from shoalmark.plans.biology.maturity import (
    fit_maturity_curves,
    is_mature,
    has_maturity_stage,
    maturity_curves,
    add_predictions,
)
from shoalmark.plans.biology.specimens import (
    COMMERCIAL_TRIP_TYPES,
    SPECIES_SEX_KEY,
    SURVEY_TRIP_TYPES,
    UNBIASED_SAMPLE_TYPES,
    UNSORTED,
    is_sexed,
    length_cm,
    filter_reliably_aged,
    join_samples,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load_all, materialize

FIT_KEY = [*SPECIES_SEX_KEY, "subset", "measure"]

# Multipliers for the upper bounds of the curve parameters, relative to the bounds for age.
MEASURE_SCALE_FACTORS = {"length": 3, "age": 1}


@dataclass(frozen=True)
class MaturitySubsetConfig:
    """Subset definitions and filters for maturity fits. Subsets may overlap, and None disables a filter.

    Attributes:
        subsets: The trip types of each named subset.
        series: The survey series to fit as separate subsets, named ``series-N``.
        years: The inclusive range of sampling years.
        months: The calendar months in which maturity staging is reliable, keyed by sex.
        bin_width: The bin width, in centimetres or years.
    """

    subsets: Mapping[str, Sequence[int]] = field(
        default_factory=lambda: {
            "commercial": COMMERCIAL_TRIP_TYPES,
            "research": SURVEY_TRIP_TYPES,
        }
    )
    series: Sequence[int] | None = None
    years: tuple[int, int] | None = None
    months: Mapping[int, Sequence[int]] | None = None
    bin_width: float = 1


def compute_subset_proportions(
    specimens: DataFrame,
    samples: DataFrame,
    sets: DataFrame,
    config: MaturitySubsetConfig,
) -> DataFrame:
    """Compute specimen counts, the ``mean`` value and the ``proportion`` mature per subset and length or age bin."""
    measured = specimens.filter(
        is_sexed() & has_maturity_stage() & (col("length_mm") > 0)
    )
    aged = filter_reliably_aged(specimens, samples).filter(has_maturity_stage())
    sample_counts = union_all_columns(
        _count_by_sample(df, value, config.bin_width).withColumn(
            "measure", lit(measure)
        )
        for measure, df, value in [
            ("length", measured, length_cm()),
            ("age", aged, col("age").cast("double")),
        ]
    )
    in_season = all_of(
        (col("sex") != sex) | month("sample_date").isin(list(months))
        for sex, months in (config.months or {}).items()
    )
    return (
        join_samples(
            sample_counts,
            _assign_subsets(samples, sets, config),
            "sample_date",
            "subsets",
        )
        .filter(in_season)
        .withColumn("subset", explode("subsets"))
        .groupBy(*FIT_KEY, "bin")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_mature").alias("n_mature"),
            (F.sum("total") / F.sum("n")).alias("mean"),
            (F.sum("n_mature") / F.sum("n")).alias("proportion"),
        )
    )


def fit_subsets(proportions: DataFrame) -> DataFrame:
    """Fit both maturity curves for each subset and measure with at least one mature specimen and enough bins."""
    group_counts = proportions.groupBy(*FIT_KEY).agg(
        F.sum("n").alias("n"), F.sum("n_mature").alias("n_mature")
    )
    fits = union_all_columns(
        fit_maturity_curves(
            proportions.filter(col("measure") == measure),
            FIT_KEY,
            "mean",
            maturity_curves(scale_factor),
        )
        for measure, scale_factor in MEASURE_SCALE_FACTORS.items()
    )
    return fits.join(group_counts.filter("n_mature > 0"), FIT_KEY).select(
        *FIT_KEY,
        "model",
        "n",
        col("n_points").alias("n_bins"),
        "p1",
        "p2",
        "x50",
        "ssq",
    )


@job
def maturity_subset_fits(
    spark: SparkSession, source: str, out: str | None = None, **settings: object
) -> DataFrame:
    """Estimate length and age at 50% maturity from commercial samples, research samples and each survey series.

    Accepts any ``MaturitySubsetConfig`` field as a keyword argument.
    """
    workspace = Workspace(spark, out)
    config = MaturitySubsetConfig(**settings)
    proportions = materialize(
        compute_subset_proportions(
            *load_all(spark, source, "specimens", "bio_samples", "survey_sets"), config
        )
    )
    fits = workspace.save(
        "subset_maturity_curves",
        fit_subsets(proportions),
        {"source": source, **asdict(config)},
    )
    workspace.report(
        Report(
            "subset_maturity",
            add_predictions(proportions, fits, FIT_KEY, "mean"),
            [*FIT_KEY, "bin"],
        )
    )
    return fits


def _count_by_sample(
    specimens: DataFrame, value: Column, bin_width: float
) -> DataFrame:
    grouped = specimens.withColumn("value", value).groupBy(
        "sample_id", "sex", bin_number("value", bin_width).alias("bin")
    )
    return grouped.agg(
        count("*").alias("n"),
        count_if(is_mature()).alias("n_mature"),
        F.sum("value").alias("total"),
    )


def _assign_subsets(
    samples: DataFrame, sets: DataFrame, config: MaturitySubsetConfig
) -> DataFrame:
    """Filter to dated, unsorted, unbiased coastal samples and add an array of the ``subsets`` each belongs to."""
    is_representative = col("sample_type").isin(*UNBIASED_SAMPLE_TYPES) & (
        col("category_code") == UNSORTED
    )
    samples = samples.filter(
        is_representative & col("sample_date").isNotNull() & ~is_on_seamount()
    )
    if config.years is not None:
        samples = samples.filter(year("sample_date").between(*config.years))
    series_lookup = filter_allowed_values(
        sets.select("set_id", "series_code"), series_code=config.series
    )
    subset_names = [
        when(col("trip_type").isin(*trip_types), name)
        for name, trip_types in config.subsets.items()
    ]
    subset_names.append(concat(lit("series-"), col("series_code").cast("string")))
    samples_with_series = samples.join(
        broadcast_if_small(series_lookup), "set_id", "left"
    )
    return samples_with_series.withColumn(
        "subsets", array_compact(array(*subset_names))
    )
