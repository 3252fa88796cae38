"""Parse CSV file contents stored in a string column.

Spark's CSV reader works on paths and cannot report which record or field is malformed, so landed
files are parsed with column expressions that preserve both positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.columns import with_pushdown_barrier

# Possessive quantifiers avoid backtracking regardless of file size.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"\x{FEFF}"
_RECORD_PATTERN = (
    rf"(?:\A{_BYTE_ORDER_MARK})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_UNCLOSED_QUOTE_PATTERN = rf'\A"{_QUOTED_CONTENT_PATTERN}\z'


def _unquote_field(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(~cell.startswith('"'), cell).when(
        ~cell.rlike(_UNCLOSED_QUOTE_PATTERN), unquoted
    )


def _split_fields(record: Column) -> Column:
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    plain_fields = F.split(record, ",")
    return F.when(
        record.contains('"'), F.transform(regex_fields, _unquote_field)
    ).otherwise(plain_fields)


def parse_csv_records(files: DataFrame, text_column: str) -> DataFrame:
    """Explode files into one row per record, replacing ``text_column`` with parsed columns.

    Adds ``record_no`` and ``cells``. The byte order mark, header and blank lines are skipped. Lines
    end in LF or CRLF, quotes are escaped by doubling, and quoted commas and line breaks are
    preserved. A field with an unclosed quote at the end of the file is null.
    """
    lines = F.array_remove(
        F.regexp_extract_all(F.col(text_column), F.lit(_RECORD_PATTERN), 1), ""
    )
    passthrough_columns = [column for column in files.columns if column != text_column]
    records = files.select(
        *passthrough_columns, F.posexplode(lines).alias("record_no", "_record")
    )
    data_records = records.filter(F.col("record_no") > 0)
    return with_pushdown_barrier(
        data_records, "cells", _split_fields(F.col("_record"))
    ).drop("_record")
