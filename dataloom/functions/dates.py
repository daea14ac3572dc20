"""Date and time column expressions. Dates are compared as dates, never as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(c: Column, formats: Sequence[str]) -> Column:
    """Text to a date: the first format that reads the whole value wins; otherwise null."""
    out = [F.try_to_date(c, fmt) for fmt in formats]
    return out[0] if len(out) == 1 else F.coalesce(*out)


def parse_date_strict(c: Column, fmt: str, width: int | None = None) -> Column:
    """Text to a date under one format, also requiring the text length (so ``1-2-2024`` is not
    read as ``MM-dd-yyyy``)."""
    parsed = F.try_to_date(c, fmt)
    if width is None:
        return parsed
    return F.when(F.length(c) == width, parsed)


def parse_timestamp(c: Column, fmt: str) -> Column:
    return F.try_to_timestamp(c, F.lit(fmt))


def iso_date(c: Column) -> Column:
    """The date in the first 10 characters of an ISO timestamp text."""
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def date_parts(c: Column) -> dict[str, Column]:
    """Year, month and day of month, year and week (Sunday is 1)."""
    return {"year": F.year(c), "month": F.month(c), "day_of_month": F.dayofmonth(c),
            "day_of_year": F.dayofyear(c), "day_of_week": F.dayofweek(c)}


def date_bounds(c: Column, weekday: str = "Sun") -> dict[str, Column]:
    """Month start, month end and the first given weekday strictly after the date."""
    return {"month_start": F.trunc(c, "month"), "month_end": F.last_day(c),
            "next_" + {"Sun": "sunday", "Mon": "monday", "Tue": "tuesday", "Wed": "wednesday",
                       "Thu": "thursday", "Fri": "friday", "Sat": "saturday"}[weekday]: F.next_day(c, weekday)}


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def date_offsets(c: Column, days: int, as_of: Column) -> dict[str, Column]:
    """The date plus and minus ``days``, and the days and months elapsed until ``as_of``."""
    return {"plus_days": F.date_add(c, days), "minus_days": F.date_sub(c, days),
            "days_elapsed": F.datediff(as_of, c), "months_elapsed": F.months_between(as_of, c)}


def format_date(c: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Date or timestamp to text (24-hour ``HH`` by default)."""
    return F.date_format(c, pattern)


def format_amount(c: Column, places: int = 2) -> Column:
    """Rounded half up, with comma thousands separators."""
    return F.format_number(F.round(c.cast("decimal(38,10)"), places), places)


def age_in_years(dob: Column, as_of: Column) -> Column:
    """Completed years between a birth date and ``as_of``."""
    years = F.year(as_of) - F.year(dob)
    return (years - F.when(F.add_months(dob, years * 12) > as_of, 1).otherwise(0)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def add_audit_columns(as_of_date: str | None = None, as_of_ts: str | None = None) -> dict[str, Column]:
    """Load date and load time, fixed by the caller or taken from the clock."""
    return {"load_date": F.lit(as_of_date).cast("date") if as_of_date else F.current_date(),
            "load_ts": F.lit(as_of_ts).cast("timestamp") if as_of_ts else F.current_timestamp()}
