from datetime import date, datetime

from shoalmark.functions import dates


def test_fishing_year_starts_in_april(evaluate):
    days = [date(2009, month, 15) for month in range(1, 13)]
    assert evaluate(dates.fishing_year("d"), "d date", [*days, None]) == [2008] * 3 + [
        2009
    ] * 9 + [None]


def test_periods_are_labelled_by_end_date(evaluate):
    days = [date(2009, 3, 31), date(2009, 6, 30), date(2009, 9, 30), date(2009, 12, 30)]
    assert evaluate(dates.period_end("d", 30), "d date", days) == [
        2009.25,
        2009.5,
        2009.75,
        2010.0,
    ]
    assert evaluate(dates.period_label("d", 30), "d date", days) == [
        "2009-03",
        "2009-06",
        "2009-09",
        "2009-12",
    ]


def test_quarters_divide_a_leap_year_evenly(evaluate):
    days = [date(2020, 1, 1), date(2020, 4, 1), date(2020, 4, 2), date(2020, 12, 31)]
    assert evaluate(dates.period_of_year("d"), "d date", days) == [1, 1, 2, 4]


def test_month_starts_and_formatting(evaluate):
    months = evaluate(
        dates.month_starts("a", "b"),
        "a date, b date",
        [(date(2009, 11, 30), date(2010, 1, 1))],
    )
    assert months == [[date(2009, 11, 1), date(2009, 12, 1), date(2010, 1, 1)]]
    labels = [
        evaluate(dates.format_month("d", style), "d date", [date(2009, 7, 4)])
        for style in dates.MONTH_PATTERNS
    ]
    assert labels == [["07"], ["Jul"], ["July"]]


def test_decades_are_right_closed(evaluate):
    assert evaluate(dates.decade("y"), "y int", [1990, 1991, 2000, 2001]) == [
        1980,
        1990,
        1990,
        2000,
    ]


def test_quota_year_handles_short_transition_season(evaluate):
    days = [
        date(1996, 1, 1),
        date(1996, 12, 31),
        date(1997, 3, 31),
        date(1997, 4, 1),
        date(1998, 3, 31),
        None,
    ]
    assert evaluate(dates.quota_year("d"), "d date", days) == [
        1996,
        1996,
        19967,
        1997,
        1997,
        9999,
    ]


def test_durations_ignore_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/Vancouver"})
    schema = "a timestamp_ntz, b timestamp_ntz"
    intervals = [
        (datetime(2020, 1, 1, 10, 0, 59), datetime(2020, 1, 1, 10, 1)),
        (datetime(2020, 1, 1, 10, 1), datetime(2020, 1, 1, 10, 0, 59, 500000)),
        (datetime(1969, 12, 31, 23, 59, 30), datetime(1970, 1, 1, 0, 0, 30)),
        # 02:30 falls in the daylight saving time gap in America/Vancouver on this date.
        (datetime(2021, 3, 14, 1, 30), datetime(2021, 3, 14, 2, 30, 15)),
        (None, datetime(2020, 1, 1)),
    ]
    assert evaluate(dates.minute_boundaries_between("a", "b"), schema, intervals) == [
        1,
        -1,
        1,
        60,
        None,
    ]
    assert evaluate(dates.seconds_between("a", "b"), schema, intervals) == [
        1,
        -0.5,
        60,
        3615,
        None,
    ]
    assert evaluate(dates.minute_start("b"), schema, intervals) == [
        b.replace(second=0, microsecond=0) for _, b in intervals
    ]
