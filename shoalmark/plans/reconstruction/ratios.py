"""Estimate ratios by major area and fishery from well-recorded years, for use in reconstructing earlier catch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from shoalmark.functions.aggregates import (
    count_positive,
    delta_moments,
    geometric_mean,
    total,
    weighted_mean,
)
from shoalmark.functions.areas import AREA_LEVELS, MAJOR_AREAS, OFFSHORE_MAJOR_AREAS
from shoalmark.functions.fleet import (
    DEFAULT_SPECIES,
    DOGFISH_LINGCOD,
    FISHERIES,
    HALIBUT,
    LINE_ROCKFISH,
    SABLEFISH,
    TRAWL,
)
from shoalmark.functions.numbers import (
    bin_number,
    zero_if_null,
    positive_or_null,
    share,
)
from shoalmark.functions.rules import map_lookup
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.reshape import (
    build_level_grid,
    pivot_wide,
    union_all_columns,
    sum_by,
)
from shoalmark.plans.reconstruction.modern import (
    allocate_unknown_catch,
    load_logs_for_years,
    merge_sources,
    tabulate_source_catch,
)
from shoalmark.plans.reconstruction.scenario import (
    OBSERVER_YEARS,
    FisheryYears,
    Scenario,
    within,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace

AREA_FISHERY_KEY = ["major", "fid"]
HOOK_FISHERIES = (HALIBUT, DOGFISH_LINGCOD, LINE_ROCKFISH)
ROCKFISH_FISHERIES = (TRAWL, LINE_ROCKFISH)
DISCARD_BASES = ("landed", "target", "orf")

# A fishery is stratified if more than this fraction of its events have a depth. A depth zone needs
# at least ten events with a positive denominator; the two small fisheries have lower thresholds.
MIN_DEPTH_COVERAGE = 0.1
MIN_ZONE_EVENTS = {**dict.fromkeys(FISHERIES, 10), SABLEFISH: 3, DOGFISH_LINGCOD: 4}


def filter_reference_logs(
    logs: DataFrame, scenario: Scenario = Scenario(), grounds: DataFrame | None = None
) -> DataFrame:
    """Filter coastal logs to the reference years and gears and, optionally, to the given fishing grounds."""
    logs = _filter_known_codes(logs).filter(within(scenario.reference_years))
    for fid, gears in scenario.reference_gears.items():
        logs = logs.filter((col("fid") != fid) | col("gear_no").isin(*gears))
    if grounds is not None:
        ground_keys = grounds.select(*(col(level).cast("int") for level in AREA_LEVELS))
        logs = logs.join(
            broadcast_if_small(ground_keys), list(AREA_LEVELS), "left_semi"
        )
    return logs


def filter_observer_logs(
    logs: DataFrame, years: FisheryYears = OBSERVER_YEARS
) -> DataFrame:
    """Filter coastal logs to observer records in the given years, and add the discard rate denominator as ``base``."""
    return (
        _filter_known_codes(logs)
        .filter(col("observed") & within(years))
        .withColumn("base", discard_base())
    )


def discard_base() -> Column:
    """Return the discard rate denominator: the species' landings in rockfish fisheries, otherwise target landings."""
    return when(col("fid").isin(*ROCKFISH_FISHERIES), col("landed")).otherwise(
        col("target")
    )


def catch_ratios(
    reference_logs: DataFrame, rockfish_total_col: str = "trf"
) -> DataFrame:
    """Compute alpha, beta and gamma by major area and fishery.

    Gamma is returned as both the arithmetic and the geometric mean of the positive annual ratios.
    Annual ratios are capped at 1 when the rockfish total includes the species.
    """
    landed = col("landed")
    rockfish = col(rockfish_total_col)
    annual_totals = sum_by(
        reference_logs.select(*AREA_FISHERY_KEY, "year", landed, rockfish),
        [*AREA_FISHERY_KEY, "year"],
    )
    max_ratio = lit(1.0 if rockfish_total_col == "trf" else math.inf)
    annual_ratio = when(rockfish != 0, least(landed / rockfish, max_ratio)).when(
        landed != 0, 1.0
    )
    is_hook_fishery = col("fid").isin(*HOOK_FISHERIES)
    return (
        _group_by_area_and_fishery(annual_totals)
        .agg(
            total(landed).alias("landed"),
            zero_if_null(avg(positive_or_null(annual_ratio))).alias("gamma"),
            geometric_mean(annual_ratio).alias("gamma_geometric"),
        )
        .select(
            *AREA_FISHERY_KEY,
            share(landed, ["fid"], 0.0).alias("alpha"),
            when(is_hook_fishery, share(when(is_hook_fishery, landed), ["major"], 0.0))
            .otherwise(1.0)
            .alias("beta"),
            "gamma",
            "gamma_geometric",
        )
    )


def discard_rates(observer_logs: DataFrame, geometric: bool = False) -> DataFrame:
    """Compute delta, the mean of the positive annual discard rates. Discards with no positive base get a rate of 1."""
    annual_totals = observer_logs.groupBy(*AREA_FISHERY_KEY, "year").agg(
        F.sum("discard").alias("discard"), F.sum("base").alias("base")
    )
    rate = when(
        col("discard") > 0,
        coalesce(col("discard") / positive_or_null("base"), lit(1.0)),
    )
    mean_rate = geometric_mean(rate) if geometric else zero_if_null(avg(rate))
    return _group_by_area_and_fishery(annual_totals).agg(
        count(rate).cast("int").alias("n_years"), mean_rate.alias("delta")
    )


def compute_zone_ratios(
    events: DataFrame, numerator: str, denominators: Sequence[str], zone_m: float = 100
) -> DataFrame:
    """Compute the ratio of sums (``rate``) and ``n_events`` per ``base``, area, fishery, year and depth ``zone``.

    A fishery with low depth coverage is treated as a single zone. Zones with too few events are dropped.
    """
    sum_cols = ("n_events", "n_informative", "above", "below")
    denominator_aggs = (
        struct(
            lit(name).alias("base"),
            count_positive(name).alias("n_informative"),
            F.sum(name).alias("below"),
        )
        for name in denominators
    )
    zone_totals = (
        events.groupBy(
            *AREA_FISHERY_KEY,
            "year",
            bin_number(positive_or_null("depth_m"), zone_m).alias("zone"),
        )
        .agg(
            count("*").alias("n_events"),
            F.sum(numerator).alias("above"),
            array(*denominator_aggs).alias("bases"),
        )
        .select("*", inline("bases"))
    )
    fishery_window = Window.partitionBy("base", "fid")
    has_depth = col("zone").isNotNull()
    depth_coverage = zero_if_null(
        F.sum(when(has_depth, col("n_events"))).over(fishery_window)
    ) / F.sum("n_events").over(fishery_window)
    rate = coalesce(try_divide("above", "below"), (col("above") > 0).cast("double"))
    return (
        zone_totals.withColumn("stratified", depth_coverage > MIN_DEPTH_COVERAGE)
        .filter(has_depth | ~col("stratified"))
        .groupBy(
            "base",
            *AREA_FISHERY_KEY,
            "year",
            when(col("stratified"), col("zone")).alias("zone"),
        )
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn(
            "zone_events",
            F.sum("n_informative").over(Window.partitionBy("base", "fid", "zone")),
        )
        .filter(col("zone_events") >= map_lookup("fid", MIN_ZONE_EVENTS))
        .select(
            "base", *AREA_FISHERY_KEY, "year", "zone", "n_events", rate.alias("rate")
        )
    )


def compute_depth_stratified_ratio(
    events: DataFrame,
    numerator: str,
    denominator: str,
    output_col: str,
    zone_m: float = 100,
) -> DataFrame:
    """Average the ``compute_zone_ratios`` rates over years and depth zones, weighted by event count."""
    return _group_by_area_and_fishery(
        compute_zone_ratios(events, numerator, [denominator], zone_m)
    ).agg(
        total("n_events").alias("n_events"),
        zero_if_null(weighted_mean("rate", "n_events")).alias(output_col),
    )


def stratified_discard_rates(zone_rates: DataFrame) -> DataFrame:
    """Average the discard rates from ``compute_zone_ratios`` for each base, weighted by event count.

    ``delta`` uses the fishery's own base, as in ``discard_base``.
    """
    fishery_base = when(col("fid").isin(*ROCKFISH_FISHERIES), "landed").otherwise(
        "target"
    )

    def compute_mean_rate(base: Column | str) -> Column:
        return zero_if_null(
            weighted_mean(when(col("base") == base, col("rate")), "n_events")
        )

    return _group_by_area_and_fishery(zone_rates).agg(
        total("n_events", col("base") == fishery_base).alias("n_events"),
        *(compute_mean_rate(base).alias(f"delta_{base}") for base in DISCARD_BASES),
        compute_mean_rate(fishery_base).alias("delta"),
    )


def event_ratio(events: DataFrame, rockfish_total_col: str = "trf") -> DataFrame:
    """Estimate gamma as a binomial-gamma expectation: the probability of a nonzero share times the mean nonzero share."""
    shares = events.filter(col(rockfish_total_col) > 0).withColumn(
        "part", try_divide("landed", rockfish_total_col)
    )
    moments = shares.groupBy(*AREA_FISHERY_KEY).agg(*delta_moments("part").named())
    return moments.withColumn("gamma", zero_if_null((1 - col("p")) * col("mu")))


def compute_running_gamma(
    modern_series: DataFrame, fid: int = TRAWL, years: tuple[int, int] = (1996, 2019)
) -> DataFrame:
    """Compute the species' annual share of a fishery's rockfish and its running geometric mean, per offshore area."""
    cumulative_window = Window.partitionBy("major").orderBy("year")
    return (
        modern_series.filter(
            (col("fid") == fid)
            & col("major").isin(*OFFSHORE_MAJOR_AREAS)
            & within(years)
            & (col("trf") > 0)
        )
        .select(
            "major", "year", least(try_divide("landed", "trf"), lit(1.0)).alias("ratio")
        )
        .withColumns(
            {
                "n_positive": count_positive("ratio")
                .over(cumulative_window)
                .cast("int"),
                "running_mean": exp(
                    avg(log(positive_or_null("ratio"))).over(cumulative_window)
                ),
            }
        )
    )


def build_ratio_reports(ratios: DataFrame, *ratio_cols: str) -> list[Report]:
    """Build one pivoted report per ratio, with major areas as rows and fisheries as columns."""
    return [
        Report(name, pivot_wide(ratios, ["major"], "fid", name, FISHERIES), ["major"])
        for name in ratio_cols
    ]


@job
def reference_catch_ratios(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    reference_years: FisheryYears = Scenario.reference_years,
) -> DataFrame:
    """Estimate area, fishery and species ratios from the reference years, to apply to historical records."""
    workspace = Workspace(spark, out)
    ratios = catch_ratios(
        _load_reference_events(workspace, source, species, reference_years)
    )
    ratios = workspace.save(
        "catch_ratios",
        ratios,
        {"source": source, "species": species, "years": reference_years},
    )
    workspace.report(
        *build_ratio_reports(ratios, "alpha", "beta", "gamma", "gamma_geometric")
    )
    return ratios


@job
def observer_discard_rates(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    observer_years: FisheryYears = OBSERVER_YEARS,
) -> DataFrame:
    """Estimate discard rates by area and fishery from observer records."""
    workspace = Workspace(spark, out)
    rates = discard_rates(
        _load_observer_events(workspace, source, species, observer_years)
    )
    rates = workspace.save(
        "discard_rates",
        rates,
        {"source": source, "species": species, "years": observer_years},
    )
    workspace.report(*build_ratio_reports(rates, "delta"))
    return rates


@job
def depth_stratified_discard_rates(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    observer_years: FisheryYears = OBSERVER_YEARS,
    zone_m: float = 100,
) -> DataFrame:
    """Estimate discard rates from observer records, weighting years and depth zones by event count."""
    workspace = Workspace(spark, out)
    settings = {
        "source": source,
        "species": species,
        "years": observer_years,
        "zone_m": zone_m,
    }
    zone_rates = compute_zone_ratios(
        _load_observer_events(workspace, source, species, observer_years),
        "discard",
        DISCARD_BASES,
        zone_m,
    )
    zone_rates = workspace.save("zone_discard_rates", zone_rates, settings)
    rates = workspace.save(
        "stratified_discard_rates", stratified_discard_rates(zone_rates), settings
    )
    workspace.report(
        *build_ratio_reports(
            rates, "delta", *(f"delta_{base}" for base in DISCARD_BASES)
        )
    )
    return rates


@job
def depth_stratified_gamma(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    reference_years: FisheryYears = Scenario.reference_years,
    zone_m: float = 100,
) -> DataFrame:
    """Estimate the species' share of rockfish landings, weighting depth zones by event count."""
    events = _load_reference_events(
        Workspace(spark, out), source, species, reference_years
    )
    return compute_depth_stratified_ratio(events, "landed", "trf", "gamma", zone_m)


@job
def event_ratio_gamma(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
    reference_years: FisheryYears = Scenario.reference_years,
) -> DataFrame:
    """Estimate the species' share of rockfish landings from zero-inflated, event-level shares."""
    return event_ratio(
        _load_reference_events(Workspace(spark, out), source, species, reference_years)
    )


@job
def running_gamma_means(
    spark: SparkSession,
    source: str,
    species: str = DEFAULT_SPECIES,
    years: tuple[int, int] = (1996, 2019),
) -> DataFrame:
    """Compute the species' annual share of trawled rockfish and its running mean, to help choose reference years."""
    return compute_running_gamma(
        merge_sources(
            allocate_unknown_catch(tabulate_source_catch(spark, source, species))
        ),
        years=years,
    )


def _load_reference_events(
    workspace: Workspace, source: str, species: str, years: FisheryYears
) -> DataFrame:
    return filter_reference_logs(
        load_logs_for_years(workspace, source, species, years), Scenario(species, years)
    )


def _load_observer_events(
    workspace: Workspace, source: str, species: str, years: FisheryYears
) -> DataFrame:
    return filter_observer_logs(
        load_logs_for_years(workspace, source, species, years), years
    )


def _filter_known_codes(logs: DataFrame) -> DataFrame:
    return logs.filter(col("major").isin(*MAJOR_AREAS) & col("fid").isin(*FISHERIES))


def _group_by_area_and_fishery(summary: DataFrame) -> GroupedData:
    """Group by major area and fishery, padding each group with a null row so all 40 combinations are present."""
    grid = build_level_grid(summary.sparkSession, major=MAJOR_AREAS, fid=FISHERIES)
    return union_all_columns([summary, grid]).groupBy(*AREA_FISHERY_KEY)
