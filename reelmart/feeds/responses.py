"""Shared helpers for logs of saved API responses."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns that order responses from oldest to newest.
RECENCY_COLUMNS = ("fetched_at", "response_id")
MIN_ERROR_STATUS = 400

# The dates for a job to process: one, several, or None for all.
Dates = date | Collection[date] | None


def is_successful_response() -> Column:
    """Check whether the API responded without a timeout or an HTTP error status."""
    return F.coalesce(F.col("http_status") < MIN_ERROR_STATUS, F.lit(False))


def is_accepted() -> Column:
    """Check whether a validated response or file has no rejection reason."""
    return F.col("reason").isNull()


def to_iso_dates(dates: Dates) -> list[str] | None:
    """Return the dates as sorted, distinct ``yyyy-MM-dd`` strings, or None if given None."""
    if dates is None:
        return None
    return sorted(
        {day.isoformat() for day in ([dates] if isinstance(dates, date) else dates)}
    )


def to_target_dates(dates: Dates) -> list[str]:
    """Return the dates in the API's ``yyyyMMdd`` format."""
    return [day.replace("-", "") for day in to_iso_dates(dates) or ()]


def filter_by_target_date(df: DataFrame, dates: Dates) -> DataFrame:
    """Return rows whose ``target_dt`` is in ``dates``, or all rows if ``dates`` is None."""
    return (
        df
        if dates is None
        else df.filter(F.col("target_dt").isin(to_target_dates(dates)))
    )
