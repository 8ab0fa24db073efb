"""Run user-supplied SQL, with standard defaults for omitted parameters.

| Parameter | Default |
| --- | --- |
| ``min_depth``, ``max_depth`` | 0 and 1,200 m |
| ``majors``, ``fisheries``, ``gears`` | the coastal areas, and all fishery and gear numbers |
| ``log_type``, ``door_m``, ``speed_kmh`` | fisher logs, and the gear settings of a standard tow |
| ``top``, ``skip`` | 20, and an empty string |
| ``fish``, ``rockfish``, ``other_rockfish`` and so on | the codes of that species group in the source |
| ``piece_kg`` | the default per-fish weight, averaged over the given ``species`` |
| ``surveys``, ``series`` | all survey IDs and series codes in the source |

``species`` has no default.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, lit, sort_array

from shoalmark.functions.areas import MAJOR_AREAS
from shoalmark.functions.numbers import fill_null
from shoalmark.functions.rules import span
from shoalmark.operators.reshape import union_all_columns
from shoalmark.plans.catch.extracts import (
    COASTAL_LIMITS,
    STANDARD_GROUPS,
    TAXA,
    default_piece_kg,
    in_group,
)
from shoalmark.plans.survey.densities import STANDARD_DOOR_M, STANDARD_SPEED_KMH
from shoalmark.registry import job
from shoalmark.sources import StatementError, Workspace, load, run_statement
from shoalmark.sources.folders import Folder

ParameterValues = Mapping[str, object]

FIXED_DEFAULTS = {
    "min_depth": COASTAL_LIMITS["min_depth_m"],
    "max_depth": COASTAL_LIMITS["max_depth_m"],
    "majors": MAJOR_AREAS,
    "fisheries": span(0, 9),
    "gears": span(0, 99),
    "log_type": "FISHER LOG",
    "door_m": STANDARD_DOOR_M,
    "speed_kmh": STANDARD_SPEED_KMH,
    "top": 20,
    "skip": "",
}

# Pre-aggregate before joining to fishing_trips, so a trip of any size contributes one row per species to the join.
CATCH_BY_CATEGORY_SQL = """
WITH trip_catch AS (
    SELECT species_code, trip_id, count(*) AS n_rows, sum(coalesce(landed_kg, 0) + coalesce(discarded_kg, 0)) AS kg
    FROM merged_catch
    WHERE species_code IN (:species)
      AND try_cast(major_code AS int) IN (:majors)
      AND coalesce(depth_m, 0) BETWEEN :min_depth AND :max_depth
    GROUP BY species_code, trip_id
)
SELECT species_code, coalesce(trip_category, 'UNKNOWN') AS category,
       sum(n_rows) AS n_rows, count(*) AS n_trips, sum(kg) AS catch_kg
FROM trip_catch LEFT JOIN fishing_trips USING (trip_id)
WHERE coalesce(trip_category, 'UNKNOWN') <> :skip
GROUP BY ALL
"""

# The last run passes a SQL injection string as ``skip``. It is bound as a literal, so the totals match the first run.
CATEGORY_PARAMETER_SETS = {
    "defaults": {"species": ["396"]},
    "slope": {
        "species": ["042", "394", "440"],
        "majors": [5, 6, 7],
        "min_depth": 150,
        "max_depth": 435,
        "skip": "OPT B",
    },
    "quoted": {"species": ["396"], "skip": "x' OR 'a'='a"},
}


def get_standard_defaults(spark: SparkSession, source: str) -> dict[str, object]:
    """Return defaults for all standard parameters. Those read from the source's lookup tables are resolved lazily."""

    def get_group_codes(group: str, given: ParameterValues) -> list:
        return _codes(
            load(spark, source, "species_codes").filter(in_group(group)), "species_code"
        )

    def get_survey_codes(col_name: str, given: ParameterValues) -> list:
        return _codes(load(spark, source, "survey_strata"), col_name)

    def get_piece_kg(given: ParameterValues) -> float:
        if "species" not in given:
            raise StatementError(
                "Parameter piece_kg has a default only where species are given"
            )
        requested_species = (
            [given["species"]]
            if isinstance(given["species"], str)
            else list(given["species"])
        )
        species_df = load(spark, source, "species_codes").filter(
            col("species_code").isin(requested_species)
        )
        return species_df.agg(fill_null(avg(default_piece_kg()), 1.0)).first()[0]

    return {
        **FIXED_DEFAULTS,
        **{
            group: partial(get_group_codes, group)
            for group in (*STANDARD_GROUPS, *TAXA)
        },
        "surveys": partial(get_survey_codes, "survey_id"),
        "series": partial(get_survey_codes, "series_code"),
        "piece_kg": get_piece_kg,
    }


@job
def caller_statement(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    statement: str | None = None,
    file: str | None = None,
    **given: object,
) -> DataFrame:
    """Run a SQL query from a string or file, and save the result with the statement and parameter values.

    Extra keyword arguments are bound to the statement's ``:name`` parameters and may be scalars or lists.
    """
    if (statement is None) == (file is None):
        raise StatementError("Give either a statement or the file that holds one")
    statement = statement if file is None else Folder(spark, file).read_text()
    result = run_statement(
        spark, source, statement, given, get_standard_defaults(spark, source)
    )
    settings = {
        "statement": statement,
        "file": file,
        "source": source,
        "tables": result.tables,
        "values": result.values,
    }
    return Workspace(spark, out).save("statement_result", result.rows, settings)


@job
def caller_statement_runs(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    statement: str = CATCH_BY_CATEGORY_SQL,
    file: str | None = None,
    runs: Mapping[str, ParameterValues] = CATEGORY_PARAMETER_SETS,
) -> DataFrame:
    """Run one SQL query with several named parameter sets, and save the combined results for comparison.

    The query can be passed as a string or file. The default query sums catch by species and trip category.
    """
    statement = statement if file is None else Folder(spark, file).read_text()
    defaults = get_standard_defaults(spark, source)
    results = {
        name: run_statement(spark, source, statement, parameters, defaults)
        for name, parameters in runs.items()
    }
    combined_df = union_all_columns(
        result.rows.select(lit(name).alias("run"), "*")
        for name, result in results.items()
    )
    values_by_run = {name: result.values for name, result in results.items()}
    settings = {
        "statement": statement,
        "file": file,
        "source": source,
        "values": values_by_run,
    }
    return Workspace(spark, out).save("statement_runs", combined_df, settings)


def _codes(lookup_df: DataFrame, col_name: str) -> list:
    """Collect the sorted distinct codes of a lookup table, whose size does not grow with the number of records."""
    return lookup_df.agg(sort_array(collect_set(col_name))).first()[0]
