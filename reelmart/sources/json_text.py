"""Parse JSON documents stored in a string column.

Spark's JSON parser reformats numbers, accepts trailing content, and misparses the fields that
follow a type mismatch. These helpers preserve numeric literals, require exactly one JSON object,
and prevent a type mismatch or duplicate key from affecting other fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from reelmart.functions.expressions import SqlFunction
from reelmart.schemas import BOOLEAN

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'misfit')"
)
_SENTINEL_FIELD = "_seal"

# Each match is anchored to the end of the previous one, so string contents are never read as JSON.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
_NEXT_STRING_VALUE_PATTERN = rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+")'


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null unless it is one JSON object.

    Keys are case-sensitive, and duplicate keys take the last value. A field that does not match
    ``schema``, such as a string in place of an array, becomes null without affecting other fields.
    """
    sentinel_schema = (
        f"{schema.simpleString().removesuffix('>')},{_SENTINEL_FIELD}:string>"
    )
    fields = ", ".join(
        f"'{field}', get(frame.documents, 1).{field}" for field in schema.names
    )
    # Typed parsing is the fast path. The few records it flags as corrupt are reparsed per field.
    fallback = _let(
        _parse_single_document(json_col, "string"),
        "part",
        json_value.sql("part", schema),
    )
    document = f"""CASE WHEN frame.misfit IS NOT NULL THEN {fallback}
        WHEN get(frame.documents, 1) IS NULL THEN NULL
        WHEN {_has_valid_sentinels(json_col, f"frame.documents.{_SENTINEL_FIELD}")} THEN named_struct({fields})
    END"""
    # Exploding a single-element array parses each document once, however often the result is used.
    wrapped = f"array({_wrap_with_sentinels(json_col, _quote_numbers(json_col), sentinel_schema)})"
    return df.withColumn(
        output_col, F.expr(f"explode(transform({wrapped}, frame -> {document}))")
    )


def with_json_members(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse ``json_col`` into the map ``output_col``, or null unless it is one JSON object.

    The map preserves key order and duplicate keys. Decode its values with :func:`json_value`.
    """
    members = _parse_single_document(json_col, "map<string,string>")
    return df.withColumn(output_col, F.expr(f"explode(array({members}))"))


@SqlFunction
def json_value(part: str, kind: DataType) -> str:
    """Decode a :func:`with_json_members` value as type ``kind``, or null on a type mismatch."""
    if kind == BOOLEAN:
        return f"CASE {part} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if isinstance(kind, ArrayType):
        decoder = f"part -> {json_value.sql('part', kind.elementType)}"
        prefix = "["
        value = f"transform(from_json({part}, 'array<string>'), {decoder})"
    elif isinstance(kind, MapType):
        decoder = f"(name, part) -> {json_value.sql('part', kind.valueType)}"
        prefix = "{"
        value = f"transform_values(from_json({part}, 'map<string,string>'), {decoder})"
    elif isinstance(kind, StructType):
        raw_struct = (
            f"from_json({part}, '{', '.join(f'{name} string' for name in kind.names)}')"
        )
        fields = (
            f"'{f.name}', {json_value.sql(f'parts.{f.name}', f.dataType)}" for f in kind
        )
        prefix = "{"
        value = _let(raw_struct, "parts", f"named_struct({', '.join(fields)})")
    else:
        return f"regexp_replace({part}, r'(?s)\\A=(.*)|{_NEXT_STRING_VALUE_PATTERN}=({_STRING_TAIL_PATTERN})', '$1$2$3')"
    return f"CASE WHEN startswith({part}, '{prefix}') THEN {value} END"


def json_part(json_col: str, *keys: str) -> Column:
    """Extract the JSON text at a key path. Assumes that every parent on the path is an object."""
    value = F.col(json_col)
    for key in keys:
        value = F.from_json(value, f"{key} string")[key]
    return value


def _let(value: str, name: str, body: str) -> str:
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _quote_numbers(json_col: str) -> str:
    return f"regexp_replace({json_col}, r'{_NEXT_NUMBER_PATTERN}', '$1\"$2\"')"


def _wrap_with_sentinels(json_col: str, preprocessed: str, kind: str) -> str:
    """Build SQL that parses the preprocessed JSON in an array, between two sentinel objects.

    Each sentinel holds the hash of the original text. Spark ignores anything after the first JSON
    value, but inside the wrapper, trailing content either fails to parse or displaces a sentinel.
    """
    sentinel = f"""'{{"{_SENTINEL_FIELD}":"', hex(xxhash64({json_col})), '"}}'"""
    wrapped = f"""concat('{{"documents":[', {sentinel}, ',', {preprocessed}, ',', {sentinel}, ']}}')"""
    return f"from_json({wrapped}, 'documents array<{kind}>, misfit string', {_STRICT_JSON_OPTIONS})"


def _has_valid_sentinels(json_col: str, elements: str) -> str:
    checks = (
        f"contains(string(get({elements}, {i})), hex(xxhash64({json_col})))"
        for i in (0, 2)
    )
    return " AND ".join([f"size({elements}) = 3", *checks])


def _parse_single_document(json_col: str, kind: str) -> str:
    """Build SQL to parse one JSON value, tagging strings with ``=`` to tell them from nested JSON."""
    tagged = f"regexp_replace({_quote_numbers(json_col)}, r'{_NEXT_STRING_VALUE_PATTERN}({_STRING_TAIL_PATTERN})', '$1=$2')"
    is_valid = (
        f"frame.misfit IS NULL AND {_has_valid_sentinels(json_col, 'frame.documents')}"
    )
    document = f"CASE WHEN {is_valid} THEN get(frame.documents, 1) END"
    return _let(_wrap_with_sentinels(json_col, tagged, kind), "frame", document)
