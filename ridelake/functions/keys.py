"""Date and time keys of the star schema and the calendar attributes derived from them.

Keys are computed, not looked up: a date key is the epoch second of that day's
midnight in UTC and a time key is the number of seconds since midnight.  Facts
therefore never need a join to the date or time dimension; the attributes a
question groups by come from the same functions that build those dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Default calendar of the date dimension, both ends included.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """Epoch second of the day's midnight (UTC) as BIGINT; widened before multiplying."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def date_of_key(k: str | Column) -> Column:
    """DATE named by a date key."""
    return F.date_from_unix_date(F.floor(_col(k) / SECONDS_PER_DAY).cast("int"))


def time_key(ts: str | Column) -> Column:
    """Seconds since midnight of a timestamp, 0 to 86399."""
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def hour_of_key(t: str | Column) -> Column:
    """Hour of day, 0 to 23, of a time key."""
    return F.floor(_col(t) / 3600).cast("int")


def time_parts(ts: str | Column) -> tuple[Column, Column, Column]:
    ts = _col(ts)
    return F.hour(ts), F.minute(ts), F.second(ts)


def weekday_code(d: str | Column) -> Column:
    """Weekday as digit text, '1' for Sunday to '7' for Saturday."""
    return F.dayofweek(_col(d)).cast("string")


def in_calendar(d: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    d = _col(d)
    return d.between(F.lit(start), F.lit(end))


def calendar_weekday(d: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The date dimension's ``day_of_week`` for a date: NULL when the date is outside the calendar."""
    return F.when(in_calendar(d, start, end), weekday_code(d))


def month_index(d: str | Column) -> Column:
    """Months since year 0, so that month differences are plain subtraction."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def age_years(birthday: str | Column, as_of: str | Column) -> Column:
    """Whole years from birthday to as_of: elapsed days over 365.25, rounded down."""
    return F.floor(F.datediff(_col(as_of), _col(birthday)) / F.lit(365.25)).cast("int")


def floor_div(a: str | Column, b: str | Column) -> Column:
    """Integer division rounding toward negative infinity, exact for a positive divisor."""
    a, b = _col(a), _col(b)
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def duration_seconds(
    start_day: Column, start_time: Column, end_day: Column, end_time: Column, source_tz: str | None = None
) -> Column:
    """End minus start in whole seconds from (date, seconds of day) wall-clock parts.

    With ``source_tz`` unset the wall clock is UTC and the difference is plain
    arithmetic.  Otherwise both wall-clock times are read in that zone, so a
    daylight-saving jump shortens or lengthens the ride as the clock does.  A difference
    of more than 68 years, which INT can't hold, is NULL.
    """
    if source_tz is None or source_tz.upper() == "UTC":
        diff = (F.unix_date(end_day) - F.unix_date(start_day)).cast("bigint") * SECONDS_PER_DAY + (
            end_time - start_time
        )
        return diff.try_cast("int")

    def utc_seconds(day: Column, secs: Column) -> Column:
        local = F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.floor(secs / 3600).cast("int"), F.floor(F.pmod(secs, 3600) / 60).cast("int"), F.lit(0),
        )
        utc = F.convert_timezone(F.lit(source_tz), F.lit("UTC"), local)
        return F.unix_date(utc.cast("date")).cast("bigint") * SECONDS_PER_DAY + (
            F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc)
        )

    return (utc_seconds(end_day, end_time) - utc_seconds(start_day, start_time)).try_cast("int")
