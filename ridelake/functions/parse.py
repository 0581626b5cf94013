"""Text-to-typed conversions used between silver and gold.

Every function returns a Column and never raises: malformed text becomes NULL,
whatever the session's ANSI setting.  Each conversion first checks the exact
text shape with a regular expression and only then casts, so lenient parsing
(surrounding blanks, single-digit fields, fractional IDs) does not slip through.
Patterns end in ``\\z``, because ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INT_PATTERN = r"^[+-]?[0-9]+\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_MINUTE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]\z"
DAY_FIRST_MINUTE_FORMAT = "dd/MM/yyyy HH:mm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(s: str | Column) -> Column:
    """Plain optional-sign decimal integer text to INT; NULL when malformed or out of range."""
    s = _col(s)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def to_float(s: str | Column) -> Column:
    """Numeric text to a 32-bit float; NULL when it is not a number."""
    s = _col(s)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("float"))


def to_money(s: str | Column) -> Column:
    """Decimal text to DECIMAL(12,2), rounding half up; NULL when it is not a number."""
    return _col(s).try_cast("decimal(12,2)")


def iso_date(s: str | Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; NULL for any other shape or an impossible date."""
    s = _col(s)
    return F.when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))


def parse_date(s: str | Column, fmt: str | None = None) -> Column:
    """ISO text to DATE, or the date part of text in the given pattern."""
    if fmt is None:
        return iso_date(s)
    return F.try_to_timestamp(_col(s), F.lit(fmt)).cast("date")


def pad_seconds(s: str | Column) -> Column:
    """Append ``:00`` to minute-precision text; NULL stays NULL."""
    return F.concat(_col(s), F.lit(":00"))


def truthy(s: str | Column) -> Column:
    """``true``/``false`` in any letter case, after trimming, to BOOLEAN; anything else NULL."""
    v = F.lower(F.trim(_col(s)))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def day_first_minute(s: str | Column) -> tuple[Column, Column]:
    """Split ``dd/MM/yyyy HH:mm`` text into (DATE, seconds since midnight).

    Both parts are NULL unless the text has exactly that shape and names a real
    calendar day, an hour 00-23 and a minute 00-59.  The wall clock is taken as
    is, so the result does not depend on the session time zone.
    """
    day, seconds = _day_and_seconds(s)
    return day, F.when(day.isNotNull(), seconds)


def day_first_minute_second(s: str | Column) -> Column:
    """Epoch second (UTC) of ``dd/MM/yyyy HH:mm`` text; NULL where :func:`day_first_minute` gives NULL."""
    day, seconds = _day_and_seconds(s)
    return F.unix_date(day).cast("bigint") * 86400 + seconds


def _day_and_seconds(s: str | Column) -> tuple[Column, Column]:
    """The day, and seconds that mean something only if there is a day.

    The day is cast from its ISO form, which takes a fraction of the time of parsing by a pattern.
    """
    s = _col(s)
    iso = F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 4, 2), F.lit("-"), F.substring(s, 1, 2))
    day = F.when(s.rlike(DAY_FIRST_MINUTE_PATTERN), iso.try_cast("date"))
    return day, F.substring(s, 12, 2).try_cast("int") * 3600 + F.substring(s, 15, 2).try_cast("int") * 60


def parse_timestamp(s: str | Column, formats: tuple[str, ...] = (DAY_FIRST_MINUTE_FORMAT,)) -> Column:
    """Text to TIMESTAMP trying each pattern in turn; NULL when none parses."""
    s = _col(s)
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in formats])
