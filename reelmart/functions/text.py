"""Text normalization and truncation by byte length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.expressions import SqlFunction, unfused

_MAX_CODE_POINT_BYTES = 4


@SqlFunction
def non_empty(text: str) -> str:
    """Replace an empty string with null."""
    return f"CASE WHEN {text} != '' THEN {text} END"


@SqlFunction
def cut_to_width(text: str, width: int) -> str:
    """Truncate text to at most ``width`` UTF-8 bytes without splitting a code point."""
    prefixes = ", ".join(
        f"try_validate_utf8(string(substr(binary({text}), 1, {width - offset})))"
        for offset in range(_MAX_CODE_POINT_BYTES)
    )
    longest_valid = unfused.sql(f"coalesce({prefixes})")
    return f"if(octet_length({text}) > {width}, {longest_valid}, {text})"


def title_key(title: Column) -> Column:
    """Normalize a title for matching: apply Unicode NFC, lowercase and remove whitespace.

    Spark has no NFC normalization function, so this calls its bundled ICU library.
    """
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        F.coalesce(title, F.lit("")),
        F.lit(False),
    )
    return F.regexp_replace(F.lower(normalized), r"\p{IsWhite_Space}", "")
