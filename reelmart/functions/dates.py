"""Helpers for dates, date ranges and week keys. Invalid dates parse to null.

Dates are validated with a regex and then cast. This is several times faster than parsing with a
date format, and is independent of the session's time zone and parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.expressions import SqlFunction

_COMPACT_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{8}"
_COMPACT_DATE_PATTERN = rf"{_COMPACT_DATE_PREFIX_PATTERN}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_WEEK_KEY_PATTERN = r"\A(?!0000)[0-9]{6}\z"
_SECONDS_PER_DAY = 24 * 60 * 60


def _parse_date_prefix(text: str, pattern: str) -> str:
    iso_text = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({iso_text} AS DATE) END"


@SqlFunction
def iso_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


@SqlFunction
def compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date."""
    return _parse_date_prefix(text, _COMPACT_DATE_PATTERN)


@SqlFunction
def either_date(text: str) -> str:
    """Parse ``yyyy-MM-dd`` or ``yyyyMMdd``, the two formats used for load and release dates."""
    return (
        f"if(octet_length({text}) = 8, {compact_date.sql(text)}, {iso_date.sql(text)})"
    )


@SqlFunction
def coerce_date(text: str) -> str:
    """Parse an API date in ISO or compact format, ignoring surrounding spaces."""
    return either_date.sql(f"trim({text})")


@SqlFunction
def respell_as_iso(text: str) -> str:
    """Reformat a ``yyyyMMdd`` date as ``yyyy-MM-dd``, leaving any other text unchanged."""
    return f"coalesce(string({compact_date.sql(text)}), {text})"


@SqlFunction
def chart_day(show_range: str) -> str:
    """Parse a daily chart's date from the first eight characters of its date range."""
    return _parse_date_prefix(show_range, _COMPACT_DATE_PREFIX_PATTERN)


def parse_range_bounds(show_range: str) -> tuple[Column, Column]:
    """Parse the start and end dates of a ``yyyyMMdd~yyyyMMdd`` range independently."""
    start, end = (
        f"trim(split_part({show_range}, '~', {part_number}))" for part_number in (1, 2)
    )
    return compact_date(start), compact_date(end)


def format_compact_date(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(day.cast("string"), F.lit("-"))


def week_monday(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def week_midpoint(week_start: Column) -> Column:
    """Return the middle day of the week that begins on ``week_start``."""
    return F.date_add(week_start, 3)


def week_key(day: Column) -> Column:
    """Format a date as its ISO week-year and two-digit week: 2025-12-29 becomes ``202601``."""
    year_week = F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)
    return F.lpad(year_week.cast("string"), 6, "0")


def week_key_monday(key: Column) -> Column:
    """Return the Monday of the ISO week identified by ``key``, or null if the key is invalid."""
    january_4 = F.concat(key.substr(1, 4), F.lit("-01-04")).try_cast("date")
    monday = F.date_add(
        week_monday(january_4), (key.substr(5, 2).try_cast("int") - 1) * 7
    )
    return F.when(key.rlike(_WEEK_KEY_PATTERN) & (week_key(monday) == key), monday)


def local_date(timestamp: Column, timezone: str) -> Column:
    """Return the calendar date of a timestamp in ``timezone``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, timezone))
    return F.date_from_unix_date(F.floor(local_seconds / _SECONDS_PER_DAY).cast("int"))
