"""Date and time expressions with calendar semantics that Spark lacks built in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: str | dt.date | Column | None) -> Column:
    """A DATE literal; None means today's date at query start."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10]))


def ntz(value: dt.datetime) -> Column:
    """A zone-free TIMESTAMP literal with exactly this wall-clock value.

    ``F.lit(datetime)`` makes a zone-aware timestamp, which the session time
    zone then shifts when it meets a zone-free column; going through the ISO
    text keeps the wall clock unchanged under any session zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_lit(value: str | dt.datetime | Column | None) -> Column:
    """A zone-free TIMESTAMP literal; None means the current local time."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return ntz(value)
    text = str(value)
    if len(text) == 10:
        text += " 00:00:00"
    return F.to_timestamp_ntz(F.lit(text))


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of week of the stored wall-clock time: Monday 1 .. Sunday 7.

    ``dayofweek`` numbers Sunday 1, so it cannot be used for ISO day lists.
    """
    return F.weekday(_c(ts)) + F.lit(1)


def completed_years(birth: str | Column, as_of: Column) -> Column:
    """Whole years lived from ``birth`` to ``as_of`` (an age as people count it).

    Subtract one when the anniversary (month, day) is still ahead, so
    1976-02-29 to 2026-02-28 is 49. ``months_between / 12`` would give 50.
    """
    b = _c(birth)
    ahead = (F.month(as_of) < F.month(b)) | (
        (F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b))
    )
    return (F.year(as_of) - F.year(b) - F.when(ahead, 1).otherwise(0)).cast("int")


def past_anniversary(birth: str | Column, as_of: Column, years: int) -> Column:
    """True when ``birth`` plus ``years`` calendar years lies strictly before ``as_of``.

    ``add_months`` maps a 29 February anniversary to 28 February in common
    years, so inclusion starts the day after the anniversary.
    """
    return F.add_months(_c(birth), 12 * years) < as_of


def anniversary_floor(as_of, years: int) -> dt.date | None:
    """The latest birth date that can be strictly past its ``years``-th
    anniversary on ``as_of``: ``as_of`` minus ``years`` calendar years, with
    29 February moved to 28 February. None when ``as_of`` is not a fixed date.

    ``past_anniversary`` implies ``birth <= anniversary_floor``; the bound is a
    plain comparison with a literal, so it reaches the Parquet reader.
    """
    if as_of is None or isinstance(as_of, Column):
        return None
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    if not isinstance(day, dt.date):
        day = dt.date.fromisoformat(str(day)[:10])
    year = day.year - years
    if day.month == 2 and day.day == 29 and not (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)):
        return dt.date(year, 2, 28)
    return dt.date(year, day.month, day.day)


def hour_start(ts: str | Column) -> Column:
    """The stored time truncated to its clock hour, kept zone-free."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a stored time or date."""
    return F.trunc(_c(ts).cast("date"), "month")
