"""Standard catch report tables for a stock assessment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    explode,
    trunc,
    when,
    year,
)

from shoalmark.functions.aggregates import total
from shoalmark.functions.areas import (
    GULLIES,
    MAJOR_AREA_NAMES,
    OFFSHORE_MAJOR_AREAS,
    parse_area_codes,
    gully,
    format_major_codes,
    is_on_seamount,
    seamount_name,
    species_major,
    species_stock,
)
from shoalmark.functions.dates import (
    UNKNOWN_YEAR,
    decade,
    fishing_year,
    month_starts,
    year_or_default,
)
from shoalmark.functions.fleet import (
    BOTTOM_TRAWL,
    DEFAULT_SPECIES,
    FISHERIES,
    MIDWATER_TRAWL,
    fishery_number,
    gear_number,
)
from shoalmark.functions.numbers import fill_null, ratio
from shoalmark.functions.weights import total_catch_kg
from shoalmark.operators.reshape import (
    MISSING_TEXT,
    aggregate_by_each_factor,
    densify,
    expand_by_levels,
    assign_print_blocks,
    pivot_print_blocks,
    pivot_wide,
    tonnes,
    zero_fill,
)
from shoalmark.registry import job
from shoalmark.sources import Report, Workspace, load, materialize

REPORT_FACTORS = ("database_name", "fishery_sector", "gear", "log_type", "major_code")


def build_factor_tables(
    catch_df: DataFrame, species: str = DEFAULT_SPECIES
) -> tuple[DataFrame, DataFrame]:
    """Return dense tables of a species' offshore tonnes by year and factor, plus the excluded seamount totals.

    All five tables and the exclusions are computed in a single scan of the catch table.
    """
    offshore_df = (
        catch_df.filter(
            (col("species_code") == species)
            & col("major_code").isin(format_major_codes(OFFSHORE_MAJOR_AREAS))
        )
        .filter(total_catch_kg() > 0)
        .withColumns(parse_area_codes())
        .withColumns(
            {
                "seamount": when(is_on_seamount(), seamount_name()),
                "year": year("best_date"),
            }
        )
    )
    agg_exprs = count("*").alias("n_records"), tonnes(total_catch_kg()).alias("tonnes")
    totals_df = materialize(
        aggregate_by_each_factor(
            offshore_df, ["seamount", "year"], REPORT_FACTORS, *agg_exprs
        )
    )
    is_coastal = col("seamount") == MISSING_TEXT
    seamount_df = (
        totals_df.filter(~is_coastal & (col("factor") == REPORT_FACTORS[0]))
        .groupBy("year", "seamount")
        .agg(F.sum("n_records").alias("n_records"), F.sum("tonnes").alias("tonnes"))
    )
    coastal_df = totals_df.filter(is_coastal).select(
        "factor", "year", "level", "tonnes"
    )
    return densify(coastal_df, ["year", "level"], within=["factor"]), seamount_df


def fishing_year_areas(catch_df: DataFrame, start_month: int = 4) -> DataFrame:
    """Pivot tonnes by species and fishing year into one column per major area, null where there are no records."""
    season = fill_null(fishing_year("best_date", start_month), UNKNOWN_YEAR)
    code, kg = col("major_code"), total_catch_kg()
    area_conditions = {
        name.lower(): code == major
        for major, name in zip(format_major_codes(), MAJOR_AREA_NAMES.values())
    }
    area_conditions["unknown"] = ~fill_null(code.isin(format_major_codes()), False)
    return (
        catch_df.filter(col("species_code").isNotNull())
        .groupBy("species_code", season.alias("fishing_year"))
        .agg(
            *(
                tonnes(when(in_area, kg)).alias(f"area_{name}")
                for name, in_area in area_conditions.items()
            ),
            tonnes(kg).alias("total"),
        )
    )


def pivot_catch_by_gully(
    catch_df: DataFrame, species: str = DEFAULT_SPECIES, start_month: int = 4
) -> DataFrame:
    """Pivot a species' tonnes by fishing year into one column per gully, null where there are no records."""
    season = fill_null(fishing_year("best_date", start_month), UNKNOWN_YEAR).alias(
        "fishing_year"
    )
    gully_cols = {
        **{name: f"gully_{name.lower()}" for name in GULLIES},
        "": "elsewhere",
    }
    return (
        catch_df.filter(col("species_code") == species)
        .withColumns(parse_area_codes())
        .withColumn("gully", gully())
        .groupBy(season)
        .agg(
            *(
                tonnes(when(col("gully") == name, total_catch_kg())).alias(col_name)
                for name, col_name in gully_cols.items()
            )
        )
    )


def build_monthly_series(
    catch_df: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Build a zero-filled monthly series of a species' tonnes by area and fishery, with fishing year totals."""
    filtered_df = catch_df.filter(
        (col("species_code") == species) & col("major_code").isin(format_major_codes())
    )
    monthly_df = materialize(
        filtered_df.withColumns(
            {"fid": fishery_number(), "month": trunc("best_date", "month")}
        )
        .filter(col("best_date").isNotNull() & col("fid").isin(*FISHERIES))
        .groupBy("month", "major_code", "fid")
        .agg(tonnes(total_catch_kg()).alias("tonnes"))
    )
    calendar_df = monthly_df.agg(
        month_starts(F.min("month"), F.max("month")).alias("months")
    )
    grid_df = expand_by_levels(
        calendar_df.select(explode("months").alias("month")),
        major_code=format_major_codes(),
        fid=FISHERIES,
    )
    season_window = Window.partitionBy("major_code", "fid", fishing_year("month"))
    return zero_fill(monthly_df, grid_df).select(
        "major_code",
        "fid",
        date_format("month", "yyyy-MM").alias("year_month"),
        fishing_year("month").alias("fishing_year"),
        "tonnes",
        F.sum("tonnes").over(season_window).alias("fishing_year_tonnes"),
    )


def summarise_by_decade(catch_df: DataFrame, blocks: int = 3) -> DataFrame:
    """Return yearly tonnes per species with the decade mean and each year's print block and line number."""
    yearly_df = (
        catch_df.dropna(subset=["species_code", "best_date"])
        .groupBy("species_code", year("best_date").alias("year"))
        .agg(tonnes(total_catch_kg()).alias("tonnes"))
        .withColumn("decade", decade("year"))
    )
    decade_mean = avg("tonnes").over(Window.partitionBy("species_code", "decade"))
    return assign_print_blocks(yearly_df, ["species_code"], ["year"], blocks).select(
        *yearly_df.columns, decade_mean.alias("decade_mean"), "block_no", "line_no"
    )


def compute_stock_gear_totals(catch_df: DataFrame) -> DataFrame:
    """Yearly tonnes of every species' own stocks, split into bottom trawl, midwater trawl and other gear."""
    gear = col("gear_no")
    area_totals_df = (
        catch_df.filter(col("species_code").isNotNull() & (total_catch_kg() > 0))
        .withColumns(parse_area_codes())
        .filter(~is_on_seamount())
        .withColumn("major", species_major())
        .groupBy(
            "species_code",
            year_or_default("best_date").alias("year"),
            "major",
            "minor",
            gear_number().alias("gear_no"),
        )
        .agg(tonnes(total_catch_kg()).alias("tonnes"))
    )
    return (
        area_totals_df.groupBy("species_code", species_stock().alias("stock"), "year")
        .agg(
            total("tonnes", gear == BOTTOM_TRAWL).alias("bottom_t"),
            total("tonnes", gear == MIDWATER_TRAWL).alias("midwater_t"),
            total("tonnes", ~gear.isin(BOTTOM_TRAWL, MIDWATER_TRAWL)).alias("other_t"),
        )
        .withColumn(
            "midwater_share", ratio("midwater_t", col("bottom_t") + col("midwater_t"))
        )
    )


@job
def catch_report_tables(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    species: str = DEFAULT_SPECIES,
) -> DataFrame:
    """Write reports of a species' yearly catch by database, sector, gear, log type and area, excluding seamounts."""
    workspace = Workspace(spark, out)
    totals_df, seamount_df = build_factor_tables(
        load(spark, source, "merged_catch"), species
    )
    totals_df = workspace.save(
        "catch_report_tables", totals_df, {"source": source, "species": species}
    )

    def write_factor_report(factor: str) -> None:
        wide_df = pivot_wide(
            totals_df.filter(col("factor") == factor), ["year"], "level", "tonnes"
        )
        workspace.report(Report(f"catch_by_{factor}", wide_df, ["year"]))

    write_seamount_report = partial(
        workspace.report, Report("seamount_removals", seamount_df, ["year", "seamount"])
    )
    workspace.concurrently(
        [
            write_seamount_report,
            *(partial(write_factor_report, factor) for factor in REPORT_FACTORS),
        ]
    )
    return totals_df


@job
def fishing_year_area_table(
    spark: SparkSession, source: str, out: str | None = None, start_month: int = 4
) -> DataFrame:
    """Report tonnes by fishing year with the major areas as columns, in one section per species."""
    report_df = fishing_year_areas(load(spark, source, "merged_catch"), start_month)
    return Workspace(spark, out).publish(
        "fishing_year_areas", report_df, ["fishing_year"], sections=["species_code"]
    )


@job
def gully_catch_table(
    spark: SparkSession,
    source: str,
    species: str = DEFAULT_SPECIES,
    start_month: int = 4,
) -> DataFrame:
    """Tabulate the species' catch in the three gullies by fishing year. Use ``start_month=1`` for calendar years."""
    return pivot_catch_by_gully(
        load(spark, source, "merged_catch"), species, start_month
    )


@job
def monthly_catch_series(
    spark: SparkSession, source: str, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """Build a species' zero-filled monthly catch series by area and fishery, with fishing year totals."""
    return build_monthly_series(load(spark, source, "merged_catch"), species)


@job
def decade_catch_summary(
    spark: SparkSession, source: str, out: str | None = None, blocks: int = 3
) -> DataFrame:
    """Compute each species' yearly catch with decade means, and write a report in side-by-side blocks."""
    workspace = Workspace(spark, out)
    summary_df = workspace.save(
        "decade_catch", summarise_by_decade(load(spark, source, "merged_catch"), blocks)
    )
    report_df = pivot_print_blocks(
        summary_df, ["species_code"], ["year", "tonnes", "decade_mean"], blocks
    )
    workspace.report(Report("decade_catch", report_df, ["species_code", "line_no"]))
    return summary_df


@job
def stock_gear_catch(spark: SparkSession, source: str) -> DataFrame:
    """Sum yearly catch by species and stock, with the midwater share of the trawl catch."""
    return compute_stock_gear_totals(load(spark, source, "merged_catch"))
