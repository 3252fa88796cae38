"""Validate movie detail responses and convert them to documents and detail table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.feeds.responses import (
    RECENCY_COLUMNS,
    is_accepted,
    is_successful_response,
)
from reelmart.functions.lists import take_first, coalesce_empty
from reelmart.functions.text import cut_to_width
from reelmart.operators.columns import with_pushdown_barrier
from reelmart.operators.joins import lookup_join
from reelmart.operators.latest import latest_per_key
from reelmart.schemas import (
    DETAIL_ARRAY_FIELDS,
    DETAIL_RECORD,
    DETAIL_COLUMN_WIDTHS,
    struct,
)
from reelmart.sources.json_text import (
    json_part,
    json_value,
    with_json_members,
    with_json_object,
)

MAX_LEAD_ACTORS = 10

_ENVELOPE_SCHEMA = struct(movieInfoResult=struct(movieInfo=struct(**DETAIL_RECORD)))


def validate_detail_responses(responses: DataFrame) -> DataFrame:
    """Add the movie's ``info`` and the first rejection ``reason`` (null if accepted).

    Missing or malformed fields do not cause rejection. Only rejected responses retain ``body``.
    """
    info = F.col("envelope.movieInfoResult.movieInfo")
    # An all-null struct is not necessarily an empty object; reparse only when the title is null.
    is_empty = info["movieNm"].isNull() & (
        json_part("body", "movieInfoResult", "movieInfo") == "{}"
    )
    reason = (
        F.when(~is_successful_response(), "http_error")
        .when(F.col("envelope").isNull(), "not_json")
        .when(info.isNull(), "no_info")
        .when(is_empty, "empty_info")
    )
    return (
        with_json_object(responses, "envelope", "body", _ENVELOPE_SCHEMA)
        .withColumns({"info": info, "reason": reason})
        .withColumn("body", F.when(~is_accepted(), F.col("body")))
        .drop("envelope")
    )


def get_accepted_details(responses: DataFrame) -> DataFrame:
    """Return the responses that pass validation, with the parsed movie ``info``."""
    return validate_detail_responses(responses.filter(is_successful_response())).filter(
        is_accepted()
    )


def with_recovered_flag(rejected: DataFrame, validated: DataFrame) -> DataFrame:
    """Add ``recovered``: whether a later response for the same movie was accepted."""
    recency_key = F.struct(*RECENCY_COLUMNS)
    accepted = validated.filter(is_accepted())
    latest_accepted = accepted.groupBy("movie_cd").agg(
        F.max(recency_key).alias("last_good")
    )
    recovered = F.coalesce(F.col("last_good") > recency_key, F.lit(False)).alias(
        "recovered"
    )
    return lookup_join(rejected, latest_accepted, "movie_cd").select(
        *rejected.columns, recovered
    )


def get_latest_documents(validated: DataFrame) -> DataFrame:
    """Return one document per movie from its latest accepted response, using API field names.

    The movie code comes from the request, since the one in the body may be missing or wrong.
    """
    normalized_columns = {name: coalesce_empty(name) for name in DETAIL_ARRAY_FIELDS}
    normalized_columns.update(
        movieCd=F.col("movie_cd"), actors=take_first("actors", MAX_LEAD_ACTORS)
    )
    accepted = validated.filter(is_accepted()).select(
        "movie_cd", "info.*", *RECENCY_COLUMNS
    )
    documents = accepted.withColumns(normalized_columns)
    return latest_per_key(documents, ["movieCd"], RECENCY_COLUMNS).drop(
        "movie_cd", *RECENCY_COLUMNS
    )


def to_stored_code(code_column: str) -> Column:
    """Truncate a movie code to its column width in the detail table."""
    return cut_to_width(code_column, DETAIL_COLUMN_WIDTHS["movieCd"])


def to_detail_rows(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, then the detail table columns with strings truncated to fit."""
    truncated_columns = [
        f"{cut_to_width.sql(name, width)} AS {name.lower()}"
        for name, width in DETAIL_COLUMN_WIDTHS.items()
    ]
    return documents.selectExpr(
        *passthrough_columns, *truncated_columns, *DETAIL_ARRAY_FIELDS
    )


def parse_detail_documents(files: DataFrame, json_column: str) -> DataFrame:
    """Replace ``json_column`` with the parsed detail fields, matching keys case-insensitively.

    If several keys match, the first is used. ``movieCd`` is null if a document is not a JSON object.
    """
    parsed = with_json_members(files, "_members", json_column)
    parsed = with_pushdown_barrier(
        parsed, "_keys", F.transform(F.map_keys("_members"), F.lower)
    )

    def extract_field_sql(field: str) -> str:
        member_sql = f"get(map_values(_members), int(array_position(_keys, '{field.lower()}')) - 1)"
        return json_value.sql(member_sql, DETAIL_RECORD[field])

    return parsed.selectExpr(
        f"* EXCEPT ({json_column}, _members, _keys)",
        *(f"{extract_field_sql(field)} AS {field}" for field in DETAIL_COLUMN_WIDTHS),
        *(
            f"coalesce({extract_field_sql(field)}, array()) AS {field}"
            for field in DETAIL_ARRAY_FIELDS
        ),
    )
