"""Parse landed daily CSV files by column position and report errors that would fail a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reelmart.feeds.charts import DAILY, exceeds_column_width
from reelmart.feeds.responses import Dates, filter_by_target_date
from reelmart.functions.dates import compact_date
from reelmart.functions.numbers import is_plain_number
from reelmart.functions.text import non_empty
from reelmart.operators.joins import semi_join, lookup_join
from reelmart.operators.latest import latest_per_key, top_per_key
from reelmart.schemas import (
    BIGINT,
    DAILY_BOXOFFICE,
    INT,
    PERCENT,
    TEXT,
    get_chart_column_width,
)
from reelmart.sources.csv_text import parse_csv_records

# The columns that order the versions of a file from oldest to newest.
VERSION_ORDER = ("landed_at", "file_id")
ERROR_SAMPLE_SIZE = 100

# For each type, a regex matching numbers with too few digits to overflow it.
_SAFE_NUMBER_PATTERNS = {
    INT: r"-?\d{1,9}",
    BIGINT: r"-?\d{1,18}",
    PERCENT: r"-?\d{1,15}(?:\.\d+)?",
}
_NUMERIC_FIELDS = [field for field in DAILY_BOXOFFICE if field.dataType != TEXT]


def get_latest_versions(files: DataFrame, dates: Dates = None) -> DataFrame:
    """Return the latest version of each file, optionally filtered by that version's target date."""
    latest = latest_per_key(files, ["object_key"], VERSION_ORDER)
    if dates is None:
        return latest
    # A later version may change a file's target date, so rank all versions, using metadata only.
    # File contents are read only for the requested dates.
    return semi_join(
        filter_by_target_date(files, dates),
        filter_by_target_date(latest, dates),
        "file_id",
    )


def _error_struct(column: str, value: str, reason: str) -> Column:
    return F.expr(
        f"struct('{column}' AS column_name, {value} AS raw_value, {reason} AS reason)"
    )


def _cell_error(field: StructField) -> Column:
    """Build the validation error struct for a cell. The reason is null if the cell is valid."""
    column, data_type = field.name, field.dataType
    if data_type == TEXT:
        reason = f"CASE WHEN octet_length({column}) > {get_chart_column_width(column)} THEN 'too_long' END"
    else:
        reason = f"""CASE
            WHEN {column} IS NULL THEN NULL
            WHEN NOT {is_plain_number.sql(column, data_type)} THEN 'not_numeric'
            WHEN try_cast({column} AS {data_type.simpleString()}) IS NULL THEN 'out_of_range'
        END"""
    return _error_struct(column, column, reason)


def _passes_fast_check() -> Column:
    """Check widths and match all numbers with one regex, so most records skip per-cell checks."""
    numeric_values = ", ".join(
        f"coalesce({field.name}, '0')" for field in _NUMERIC_FIELDS
    )
    pattern = ",".join(
        _SAFE_NUMBER_PATTERNS[field.dataType] for field in _NUMERIC_FIELDS
    )
    return F.expr(f"concat_ws(',', {numeric_values})").rlike(
        rf"\A{pattern}\z"
    ) & ~exceeds_column_width(DAILY)


def _validation_errors() -> Column:
    is_malformed = (F.size("cells") != len(DAILY_BOXOFFICE)) | F.element_at(
        "cells", -1
    ).isNull()
    cell_errors = F.array(*map(_cell_error, DAILY_BOXOFFICE))
    return (
        F.when(
            is_malformed, F.array(_error_struct("*", "string(NULL)", "'field_count'"))
        )
        .when(_passes_fast_check(), F.array())
        .otherwise(F.filter(cell_errors, lambda error: error["reason"].isNotNull()))
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with the raw table's columns and an ``errors`` array.

    ``load_dt`` is overwritten with the file's snapshot date.
    """
    raw_columns = {
        name: non_empty(f"get(cells, {i})")
        for i, name in enumerate(DAILY_BOXOFFICE.names)
    }
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in _NUMERIC_FIELDS
    }
    snapshot_date = compact_date("target_dt").cast("string")
    return (
        parse_csv_records(files, "file_text")
        .withColumns(raw_columns)
        .withColumns(
            {**typed_columns, "load_dt": snapshot_date, "errors": _validation_errors()}
        )
        .drop("cells")
    )


def first_error_reason() -> Column:
    """Return the reason for a validated record's first error, or null if it has none."""
    return F.get("errors", 0)["reason"]


def explode_record_errors(records: DataFrame) -> DataFrame:
    """Explode validated records into one row per invalid cell, or one per malformed record."""
    errors = records.select(
        "target_dt", "file_id", "record_no", F.inline_outer("errors")
    )
    return errors.filter(F.col("reason").isNotNull())


def sample_errors(errors: DataFrame, sample_size: int = ERROR_SAMPLE_SIZE) -> DataFrame:
    """Return each load's first ``sample_size`` errors, numbered, with its total error count."""
    order_by = ["file_id", "record_no", "column_name"]
    first_errors = top_per_key(errors, ["target_dt"], order_by, sample_size, "error_no")
    totals = errors.groupBy("target_dt").agg(F.count("*").alias("total_errors"))
    return lookup_join(first_errors, totals, "target_dt").select(
        "target_dt", "error_no", "total_errors", *order_by, "raw_value", "reason"
    )
