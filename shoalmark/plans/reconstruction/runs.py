"""End-to-end reconstruction pipelines, checkpointed by stage so runs can resume and scenarios can share extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoalmark.functions.areas import MAJOR_AREA_NAMES
from shoalmark.functions.fleet import BOTTOM_TRAWL, TRAWL
from shoalmark.functions.numbers import ratio
from shoalmark.functions.rules import map_lookup
from shoalmark.functions.text import zero_pad_code
from shoalmark.operators.reshape import pivot_wide, union_all_columns
from shoalmark.plans.catch.events import (
    EVENT_STAGE,
    EXTRACT_COLUMNS,
    SPECIES_COLUMNS,
    get_extract_settings,
    get_or_create_event_weights,
)
from shoalmark.plans.fishery.grounds import rank_grounds
from shoalmark.plans.reconstruction import modern, ratios
from shoalmark.plans.reconstruction.early import (
    build_gear_share_reports,
    compute_gear_shares,
    split_early_landings,
)
from shoalmark.plans.reconstruction.history import HISTORY_COLUMNS, merge_history
from shoalmark.plans.reconstruction.scenario import REPORTED_FROM, Scenario
from shoalmark.plans.reconstruction.series import splice
from shoalmark.plans.reconstruction.slips import (
    SLIP_COLUMNS,
    SLIP_STAGE,
    saved_slip_catch,
)
from shoalmark.plans.reconstruction.supplements import (
    densify_series,
    supplement_landings,
    supplement_targets,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, require_columns

HISTORY_STAGE = "history"
REQUIRED_COLUMNS = {
    "merged_catch": EXTRACT_COLUMNS,
    "species_codes": SPECIES_COLUMNS,
    "landing_slips": SLIP_COLUMNS,
    "catch_history": HISTORY_COLUMNS,
}

BASE_SCENARIO = "base"
STANDARD_SCENARIOS = {
    BASE_SCENARIO: {},
    "automatic_start": {"reported_from": None},
    "supplemental_history": {
        "supplemental_history": "catch_history",
        "reported_from": {**REPORTED_FROM, TRAWL: 1956},
    },
    "core_grounds_and_gear": {
        "reference_share": 0.95,
        "reference_gears": {TRAWL: (BOTTOM_TRAWL,)},
    },
    "without_experiment": {"keep_experiment": False},
    "boundary_moved": {"move_boundary_grounds": True},
    "largest_database": {"database_overlap": "largest"},
    "depth_stratified": {
        "gamma_method": "depth_stratified",
        "delta_method": "depth_stratified",
    },
    "species_418": {"species": "418"},
}


@dataclass(frozen=True)
class Extracts:
    """Source table extracts for reconstructing one species. Only ``events`` scales with the source data size."""

    events: DataFrame
    logs: DataFrame
    slips: DataFrame
    history: DataFrame
    editions: Sequence[str]


def extract_sources(
    workspace: Workspace, source: str, species: str, positioned: bool = False
) -> Extracts:
    """Validate required columns, then extract and checkpoint each source, reusing existing checkpoints.

    ``positioned`` must be true for any scenario that reassigns the boundary region.
    """
    settings = {"source": source, "species": species}
    event_settings = get_extract_settings(source, species, positioned)
    tables = {name: load(workspace.spark, source, name) for name in REQUIRED_COLUMNS}
    for name, columns in REQUIRED_COLUMNS.items():
        require_columns(tables[name], columns, name)

    def extract_logbooks() -> tuple[DataFrame, DataFrame]:
        events = get_or_create_event_weights(workspace, source, species, positioned)
        dependencies = {"events": workspace.edition(EVENT_STAGE, event_settings)}
        return modern.with_year(events), workspace.stage(
            "log_summary", partial(modern.log_summary, events), dependencies
        )

    def extract_history() -> DataFrame:
        return workspace.stage(
            HISTORY_STAGE,
            partial(merge_history, tables["catch_history"], species),
            settings,
        )

    (events, logs), slips, history = workspace.concurrently(
        [
            extract_logbooks,
            partial(saved_slip_catch, workspace, source, species),
            extract_history,
        ]
    )
    stages = {
        EVENT_STAGE: event_settings,
        SLIP_STAGE: settings,
        HISTORY_STAGE: settings,
    }
    stage_versions = [workspace.edition(*stage) for stage in stages.items()]
    return Extracts(events, logs, slips, history, stage_versions)


def modern_catch(extracts: Extracts, source: str, scenario: Scenario) -> DataFrame:
    """Build the merged modern catch series for a scenario."""
    tabulated_catch = modern.tabulate_catch(
        modern.filter_coastal_logs(extracts.logs, scenario),
        extracts.slips,
        scenario.database_overlap,
    )
    series = modern.merge_sources(modern.allocate_unknown_catch(tabulated_catch))
    if scenario.supplemental_history:
        supplemental_history = load(
            series.sparkSession, source, scenario.supplemental_history
        )
        series = supplement_landings(
            densify_series(series), supplemental_history, scenario.species
        )
    return series


def scenario_rates(extracts: Extracts, source: str, scenario: Scenario) -> DataFrame:
    """Compute alpha, beta, gamma and delta for every area and fishery using the scenario's estimation methods."""
    logs, events = (
        modern.filter_coastal_logs(df, scenario)
        for df in (extracts.logs, extracts.events)
    )
    grounds = _select_reference_grounds(logs, source, scenario)
    reference_ratios = ratios.catch_ratios(
        ratios.filter_reference_logs(logs, scenario, grounds), scenario.rockfish_total
    )

    if scenario.gamma_method == "geometric":
        reference_ratios = reference_ratios.withColumn("gamma", col("gamma_geometric"))
    elif scenario.gamma_method != "arithmetic":
        reference_events = ratios.filter_reference_logs(events, scenario, grounds)
        if scenario.gamma_method == "event_ratio":
            gamma = ratios.event_ratio(reference_events, scenario.rockfish_total)
        else:
            gamma = ratios.compute_depth_stratified_ratio(
                reference_events, "landed", scenario.rockfish_total, "gamma"
            )
        reference_ratios = reference_ratios.drop("gamma").join(
            gamma.select(*ratios.AREA_FISHERY_KEY, "gamma"),
            ratios.AREA_FISHERY_KEY,
            "left",
        )

    if scenario.delta_method == "depth_stratified":
        observer_logs = ratios.filter_observer_logs(events, scenario.observer_years)
        delta = ratios.compute_depth_stratified_ratio(
            observer_logs, "discard", "base", "delta"
        )
    else:
        observer_logs = ratios.filter_observer_logs(logs, scenario.observer_years)
        delta = ratios.discard_rates(
            observer_logs, geometric=scenario.delta_method == "geometric"
        )
    rates = reference_ratios.join(delta, ratios.AREA_FISHERY_KEY).select(
        *ratios.AREA_FISHERY_KEY, "alpha", "beta", "gamma", "delta"
    )
    return rates.fillna(0.0, ["gamma"])


def reconstruct(
    workspace: Workspace, extracts: Extracts, source: str, scenario: Scenario
) -> tuple[DataFrame, DataFrame]:
    """Return a scenario's reconstructed series and rates, reusing checkpoints built from the same extracts."""
    dependencies = {"source": source, "extracts": extracts.editions}
    settings = {**dependencies, **asdict(scenario)}
    catch_settings = {**dependencies, **scenario.catch_settings()}
    series, rates = workspace.concurrently(
        [
            lambda: workspace.stage(
                "modern_catch",
                partial(modern_catch, extracts, source, scenario),
                catch_settings,
            ),
            lambda: workspace.stage(
                "rates", partial(scenario_rates, extracts, source, scenario), settings
            ),
        ]
    )

    def build_reconstruction() -> DataFrame:
        modern_series = series
        if scenario.supplemental_targets:
            supplemental_targets = load(
                workspace.spark, source, scenario.supplemental_targets
            )
            modern_series = supplement_targets(
                densify_series(series), supplemental_targets
            )
        early_landings = split_early_landings(
            extracts.history,
            compute_gear_shares(extracts.history),
            rates,
            scenario.rockfish_total,
        )
        return splice(modern_series, extracts.history, early_landings, rates, scenario)

    return workspace.stage("reconstruction", build_reconstruction, settings), rates


@job
def catch_reconstruction(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    refresh: bool = False,
    **settings: object,
) -> DataFrame:
    """Reconstruct a rockfish species' total catch since 1918 by year, area and fishery from history, slips and logs.

    Accepts any ``Scenario`` setting, such as ``species``, ``reference_years`` and ``discard_years``.
    Rerunning with the same ``out`` resumes an interrupted run from its last checkpoint.
    """
    workspace = Workspace(spark, out, refresh)
    scenario = Scenario(**settings)
    workspace.record("run_settings", {"source": source, **asdict(scenario)})
    extracts = extract_sources(
        workspace, source, scenario.species, scenario.move_boundary_grounds
    )
    series, rates = reconstruct(workspace, extracts, source, scenario)

    labeled_series = series.withColumn("area", map_lookup("major", MAJOR_AREA_NAMES))
    catch_by_area = pivot_wide(
        labeled_series, ["fid", "year"], "area", "total", MAJOR_AREA_NAMES.values()
    )
    workspace.report(
        *ratios.build_ratio_reports(rates, "alpha", "beta", "gamma", "delta"),
        *build_gear_share_reports(compute_gear_shares(extracts.history)),
        Report("catch_by_area", catch_by_area, ["year"], sections=["fid"]),
    )
    return series


@job
def reconstruction_sensitivity_runs(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    scenarios: Mapping[str, Mapping[str, object]] = STANDARD_SCENARIOS,
    refresh: bool = False,
) -> DataFrame:
    """Run the reconstruction under named scenarios to measure its sensitivity to each assumption.

    A scenario is a mapping of ``Scenario`` settings. The source tables are read once per species.
    ``change`` is the relative difference from the ``base`` scenario for the same species, year, area and fishery.
    """
    workspace = Workspace(spark, out, refresh)
    scenarios_by_name = {
        name: Scenario(**settings) for name, settings in scenarios.items()
    }
    species_codes = sorted(
        {scenario.species for scenario in scenarios_by_name.values()}
    )
    species_needing_positions = {
        scenario.species
        for scenario in scenarios_by_name.values()
        if scenario.move_boundary_grounds
    }
    extract_tasks = (
        partial(
            extract_sources,
            workspace.child(f"extracts_{code}"),
            source,
            code,
            code in species_needing_positions,
        )
        for code in species_codes
    )
    extracts = dict(zip(species_codes, workspace.concurrently(extract_tasks)))

    def run_scenario(name: str, scenario: Scenario) -> DataFrame:
        series, _ = reconstruct(
            workspace.child(f"scenario_{name}"),
            extracts[scenario.species],
            source,
            scenario,
        )
        return series.select(
            lit(name).alias("scenario"),
            lit(scenario.species).alias("species_code"),
            "*",
        )

    results = union_all_columns(
        workspace.concurrently(
            partial(run_scenario, *item) for item in scenarios_by_name.items()
        )
    )
    cell_window = Window.partitionBy("species_code", *modern.CELL_KEY)
    baseline_total = F.max(when(col("scenario") == BASE_SCENARIO, col("total"))).over(
        cell_window
    )
    totals = results.groupBy("scenario", "species_code", "fid").agg(
        *(F.sum(name).alias(name) for name in ("landed", "discard", "total"))
    )
    workspace.report(
        Report("scenario_totals", totals, ["species_code", "fid", "scenario"])
    )
    return results.withColumn("change", ratio("total", baseline_total) - 1)


def _select_reference_grounds(
    logs: DataFrame, source: str, scenario: Scenario
) -> DataFrame | None:
    if scenario.reference_areas:
        grounds = load(logs.sparkSession, source, scenario.reference_areas)
        if "species_code" in grounds.columns:
            # Zero-pad the codes because these lists are maintained in spreadsheets, which strip leading zeros.
            grounds = grounds.filter(zero_pad_code("species_code") == scenario.species)
        return grounds
    if scenario.reference_share is None:
        return None
    species_catch = logs.withColumns(
        {"species_code": lit(scenario.species), "kg": col("landed") + col("discard")}
    )
    return rank_grounds(species_catch, scenario.reference_share)
