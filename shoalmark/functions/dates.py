"""Fishing calendars and durations. Timestamps are timezone-naive, so results ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    concat,
    date_format,
    date_part,
    dayofyear,
    expr,
    floor,
    lit,
    lpad,
    make_dt_interval,
    month,
    sequence,
    trunc,
    when,
)

from shoalmark.functions.numbers import ColumnOrName, column, fill_null

UNKNOWN_YEAR = 9999
MONTH_PATTERNS = {"number": "MM", "abbreviation": "MMM", "name": "MMMM"}


def year_or_default(date: ColumnOrName, default: int = UNKNOWN_YEAR) -> Column:
    """Return the calendar year, or a sentinel for null dates so that undated records still count in totals."""
    return fill_null(F.year(date), default)


def fishing_year(date: ColumnOrName, start_month: int = 4) -> Column:
    """Return the starting year of the twelve-month fishing season that contains a date."""
    return F.year(date) - (month(date) < start_month).cast("int")


def quota_year(date: ColumnOrName) -> Column:
    """Return the quota year of a catch: the calendar year through 1996 and the fishing year afterwards.

    The three-month transition between the two calendars was a separate season, coded 19967.
    """
    season = when(fishing_year(date) == 1996, 19967).otherwise(fishing_year(date))
    return fill_null(
        when(F.year(date) <= 1996, F.year(date)).otherwise(season), UNKNOWN_YEAR
    )


def period_of_year(date: ColumnOrName, days: int = 90) -> Column:
    """Return a date's 1-based period, splitting a 366-day year into equal periods of about ``days`` days.

    The default gives quarters.
    """
    return ceil((dayofyear(date) - 0.5) / (366 / _periods_per_year(days))).cast("int")


def period_end(date: ColumnOrName, days: int = 90) -> Column:
    """Return the end of a date's period as a decimal year, e.g. 2009.25 for the first quarter of 2009."""
    return bround(
        F.year(date) + period_of_year(date, days) / _periods_per_year(days), 2
    )


def period_label(date: ColumnOrName, days: int = 90) -> Column:
    """Return a sortable label for a date's period, such as ``2009-03``."""
    width = len(str(_periods_per_year(days)))
    padded_period = lpad(period_of_year(date, days).cast("string"), width, "0")
    return concat(F.year(date).cast("string"), lit("-"), padded_period)


def month_starts(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates, from the month of ``start`` through the month of ``end``."""
    return sequence(
        trunc(start, "month"), trunc(end, "month"), expr("INTERVAL 1 MONTH")
    )


def format_month(date: ColumnOrName, style: str = "abbreviation") -> Column:
    """Format a date's month as a two-digit ``number``, an ``abbreviation`` or a ``name``."""
    return date_format(date, MONTH_PATTERNS[style])


def decade(year: ColumnOrName) -> Column:
    """Bin years into right-closed decades, e.g. 1991 through 2000 map to 1990."""
    return (floor((column(year) - 1) / 10) * 10).cast("int")


def minute_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    timestamp = column(timestamp)
    return timestamp - make_dt_interval(secs=date_part(lit("SECOND"), timestamp))


def minute_boundaries_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed between two timestamps, e.g. 1 from 10:00:59 to 10:01:00."""
    return _to_minute_index(end) - _to_minute_index(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from ``start`` to ``end`` in fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def _periods_per_year(days: int) -> int:
    return round(366 / days)


def _to_minute_index(timestamp: ColumnOrName) -> Column:
    # Using year 1 as the epoch keeps the interval positive, so truncation is equivalent to flooring.
    elapsed = column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("interval minute").cast("bigint")
