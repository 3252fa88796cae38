"""DuckDB SQL equivalents of the column expressions, used to build reference queries for tests."""

from pyspark.sql.types import DataType, DecimalType


def _parse_date(text: str, pattern: str, date_format: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_strptime({text}, '{date_format}')::DATE END"""


def parse_compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date."""
    return _parse_date(text, r"\d{8}", "%Y%m%d")


def parse_iso_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date."""
    return _parse_date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def parse_compact_or_iso_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` date."""
    return f"coalesce({parse_iso_date(text)}, {parse_compact_date(text)})"


def parse_range_bound(text: str, part_number: int) -> str:
    """Parse the start (part 1) or end (part 2) of a date range."""
    return parse_compact_date(f"trim(split_part({text}, '~', {part_number}), ' ')")


def coerce_number(text: str, data_type: DataType) -> str:
    """Parse a numeric API value as ``data_type``."""
    trimmed = f"trim({text}, ' ')"
    decimal_value = f"TRY_CAST({trimmed} AS DECIMAL(38, 19))"
    has_valid_scale = (
        "true"
        if isinstance(data_type, DecimalType)
        else f"{decimal_value} = floor({decimal_value})"
    )
    return rf"""
        CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND {has_valid_scale}
        THEN TRY_CAST({trimmed} AS {data_type.simpleString()}) END"""


def parse_padded_integer(text: str) -> str:
    """Parse an optionally signed integer, ignoring surrounding spaces."""
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN TRY_CAST({text} AS INT) END"


def truncate_to_bytes(text: str, width: int) -> str:
    """Truncate text to at most ``width`` bytes without splitting a code point."""
    valid_lengths = (
        f"list_filter(range({width + 1}), lambda n: strlen(left({text}, n)) <= {width})"
    )
    return (
        f"if(strlen({text}) > {width}, left({text}, list_max({valid_lengths})), {text})"
    )


def json_object(text: str) -> str:
    """Parse text as JSON, returning null unless it is a single object."""
    document = f"if(json_valid({text}), {text}, NULL)"
    return f"if(json_type({document}) = 'OBJECT', {document}, NULL)::JSON"


def is_list_of_objects(value: str) -> str:
    """Check whether a JSON value is an array containing only objects."""
    non_objects = (
        f"list_filter(json_type({value}, '$[*]'), lambda kind: kind <> 'OBJECT')"
    )
    return f"coalesce(json_type({value}) = 'ARRAY' AND len({non_objects}) = 0, false)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide, returning null for a zero divisor."""
    return f"({dividend})::DOUBLE / nullif({divisor}, 0)"
