"""Parse numbers from text. Invalid or out-of-range values become null.

Strictness depends on the source: API values may be padded or have a zero fractional part,
stored details may only be padded, and CSV cells must be plain numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from reelmart.functions.expressions import SqlFunction, unfused

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_PADDED_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


@SqlFunction
def coerce_number(text: str, kind: DataType) -> str:
    """Parse a numeric API value.

    Decimals round half away from zero. Integer types accept ``12.0`` but not ``12.7``.
    """
    sql_type = kind.simpleString()
    is_numeric = f"{text} RLIKE r'{_NUMBER_PATTERN}'"
    direct_cast = f"try_cast({text} AS {sql_type})"
    if isinstance(kind, DecimalType):
        # The decimal cast would expand every digit of a tiny value such as 1e-999999999.
        is_near_zero = f"abs(try_cast({text} AS DOUBLE)) < 1e-40"
        return f"CASE WHEN {is_numeric} THEN if({is_near_zero}, CAST(0 AS {sql_type}), {direct_cast}) END"
    digit_count = (
        f"length(trim(TRAILING '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', '')))"
    )
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)') AS DOUBLE), 0)"
    integer_digit_count = (
        f"length(regexp_extract({text}, '^[ +-]*([0-9]*)')) + {exponent}"
    )
    validated_cast = f"""CASE WHEN NOT {is_numeric} THEN NULL WHEN {digit_count} = 0 THEN 0
        WHEN {digit_count} <= {integer_digit_count} THEN try_cast(try_cast({text} AS DECIMAL(38)) AS {sql_type})
    END"""
    # Fast path: nearly every value is plain digits and needs no regex match.
    return f"if(string({direct_cast}) = {text}, {direct_cast}, {unfused.sql(validated_cast)})"


@SqlFunction
def padded_integer(text: str) -> str:
    """Parse an optionally signed integer, ignoring surrounding spaces."""
    return f"CASE WHEN {text} RLIKE r'{_PADDED_INTEGER_PATTERN}' THEN try_cast({text} AS INT) END"


@SqlFunction
def is_plain_number(cell: str, kind: DataType) -> str:
    """Check whether a CSV cell is optionally signed digits. Only decimal types allow a fraction."""
    pattern = (
        _PLAIN_DECIMAL_PATTERN
        if isinstance(kind, DecimalType)
        else _PLAIN_INTEGER_PATTERN
    )
    return f"({cell} RLIKE r'{pattern}')"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace a null or negative value with zero."""
    return F.greatest(value, F.lit(0))
