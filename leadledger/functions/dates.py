"""Date, timestamp and period label helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    datediff,
    dayofyear,
    floor,
    lit,
    lpad,
    regexp_extract,
    trunc,
    unix_micros,
    weekday,
    when,
)

from leadledger.config import Cadence
from leadledger.functions.columns import as_column, reusable
from leadledger.functions.text import matches

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_ISO_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?)"
    r"(?:Z|([+-](?:[01][0-9]|2[0-3]):[0-5][0-9]))?\z"
)


def as_utc(dt: date | datetime) -> datetime:
    """Convert to an aware UTC datetime. Naive datetimes are assumed UTC; dates become midnight."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


@reusable
def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid."""
    text = as_column(text)
    return when(matches(text, _ISO_DATE_PATTERN), text.try_cast("date"))


@reusable
def parse_compact_date(text: Column | str) -> Column:
    """Parse a strict YYYYMMDD date, returning null if invalid."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(matches(text, "(?!0000)[0-9]{8}"), iso_text.try_cast("date"))


@reusable
def parse_iso_time(text: Column | str) -> Column:
    """Parse a YYYY-MM-DDThh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm] timestamp, returning null if invalid.

    A timestamp without an offset is treated as UTC.
    """
    wall_clock = concat(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), lit("Z")
    ).try_cast("timestamp")
    offset = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    offset = when(offset == "", "00:00").otherwise(offset)
    return wall_clock - offset.cast("interval hour to minute")


@reusable
def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


@reusable
def week_label(day: Column | str) -> Column:
    """Format a date as its ISO week, such as '2026-W01'."""
    thursday = date_add(day, 3 - weekday(day))
    week = floor((dayofyear(thursday) + 6) / 7)
    return concat(_zero_pad(F.year(thursday), 4), lit("-W"), _zero_pad(week, 2))


@reusable
def month_key(year: Column | str, month: Column | str) -> Column:
    """Format a year and a month number as 'YYYY-MM'."""
    return concat(_zero_pad(year, 4), lit("-"), _zero_pad(month, 2))


@reusable
def month_label(day: Column | str) -> Column:
    """Format a date's calendar month as 'YYYY-MM'."""
    return month_key(F.year(day), F.month(day))


@reusable
def utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC calendar month as 'YYYY-MM'."""
    return month_label(utc_day(timestamp))


def month_index(label: Column | str) -> Column:
    """Convert a 'YYYY-MM' label to an integer index in which consecutive months differ by 1."""
    label = as_column(label)
    return label.substr(1, 4).cast("int") * 12 + label.substr(6, 2).cast("int")


def period_start(day: Column | str, cadence: Cadence) -> Column:
    """Truncate a date to the first day of its reporting period."""
    return week_start(day) if cadence is Cadence.WEEKLY else trunc(day, "month")


def period_labels(
    start: Column | str, cadence: Cadence = Cadence.WEEKLY
) -> dict[str, Column]:
    """Return the `period` and `month` labels. A week is assigned to the month of its Monday."""
    month = month_label(start)
    return {
        "period": week_label(start) if cadence is Cadence.WEEKLY else month,
        "month": month,
    }


def in_lookback(
    day: Column | str, timestamp: Column | str, lookback_days: int
) -> Column:
    """Check whether a date is 0 to `lookback_days` days (inclusive) before a timestamp's UTC date."""
    return datediff(utc_day(timestamp), day).between(0, lookback_days)


def _zero_pad(number: Column | str, width: int) -> Column:
    return lpad(as_column(number).cast("string"), width, "0")
