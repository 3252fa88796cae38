"""Validate chart responses and parse them into typed rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reelmart import schemas
from reelmart.feeds.responses import (
    RECENCY_COLUMNS,
    is_accepted,
    is_successful_response,
)
from reelmart.functions.dates import coerce_date, compact_date, parse_range_bounds
from reelmart.functions.lists import is_list_of_objects
from reelmart.functions.numbers import coerce_number
from reelmart.functions.text import non_empty
from reelmart.operators.columns import with_pushdown_barrier
from reelmart.operators.joins import lookup_join
from reelmart.operators.latest import latest_per_key
from reelmart.schemas import TEXT, Fields, struct
from reelmart.sources.json_text import json_part, with_json_object

# Columns of :func:`explode_chart_entries` that order entries per period and movie, oldest first.
ENTRY_RECENCY_COLUMNS = ("target_dt", *RECENCY_COLUMNS, "position")


@dataclass(frozen=True)
class ChartFeed:
    """Configuration for a chart feed. Each has its own raw table to avoid week key collisions."""

    name: str
    list_key: str
    headers: Fields
    entry: Fields
    record: Fields
    week_mode: str | None = None

    @property
    def is_weekly(self) -> bool:
        """Whether the chart comes from the weekly API."""
        return self.week_mode is not None

    @property
    def raw_schema(self) -> StructType:
        """The schema of the feed's raw table."""
        return struct(**schemas.raw_fields(self.record))

    @property
    def sent_entry(self) -> StructType:
        """The schema of an entry as returned by the API, with every field as a string."""
        return struct(**dict.fromkeys(self.entry, TEXT))


DAILY = ChartFeed(
    "daily",
    "dailyBoxOfficeList",
    schemas.DAILY_HEADERS,
    schemas.DAILY_ENTRY,
    schemas.DAILY_RECORD,
)
WEEKLY = ChartFeed(
    "weekly",
    "weeklyBoxOfficeList",
    schemas.WEEKLY_HEADERS,
    schemas.WEEKLY_ENTRY,
    schemas.WEEKLY_RECORD,
    week_mode="0",
)
WEEKEND = replace(WEEKLY, name="weekend", week_mode="1")
WEEKDAY = replace(WEEKLY, name="weekday", week_mode="2")

# Weekly API modes: Monday to Sunday, Friday to Sunday and Monday to Thursday.
WEEK_MODES = {feed.week_mode: feed for feed in (WEEKLY, WEEKEND, WEEKDAY)}


def parse_chart_entries(
    responses: DataFrame, feed: ChartFeed, entry_type: DataType
) -> DataFrame:
    """Parse each body into ``envelope`` and its chart list into ``entries`` of the given type."""
    result_schema = struct(**feed.headers, **{feed.list_key: ArrayType(entry_type)})
    parsed = with_json_object(
        responses, "envelope", "body", struct(boxOfficeResult=result_schema)
    )
    return parsed.withColumn("entries", _box_office_result()[feed.list_key])


def _box_office_result() -> Column:
    return F.col("envelope.boxOfficeResult")


def _incomplete_reason(feed: ChartFeed) -> Column:
    """Return the rejection reason for a missing header (weekly) or column (daily), else null."""
    if feed.is_weekly:
        headers = F.array(*(_box_office_result()[header] for header in feed.headers))
        return F.when(F.exists(headers, F.isnull), "missing_header")
    all_columns_populated = " AND ".join(
        f"array_max(entries.{key}) IS NOT NULL" for key in feed.entry
    )
    # An all-null column may be missing or explicitly null. Only then reparse the body for its keys.
    entries_json = json_part("body", "boxOfficeResult", feed.list_key)
    entry_maps = F.from_json(entries_json, "array<map<string, string>>")
    missing_keys = F.array_except(
        F.lit(list(feed.entry)), F.flatten(F.transform(entry_maps, F.map_keys))
    )
    return F.when(
        ~F.expr(all_columns_populated) & (F.array_size(missing_keys) > 0),
        "missing_column",
    )


def validate_chart_responses(responses: DataFrame, feed: ChartFeed) -> DataFrame:
    """Add ``headers``, ``entries`` and the first rejection ``reason`` (null if accepted).

    Each response is validated independently, and invalid entry values do not cause rejection. To
    keep rows small, only rejected responses retain ``body`` and only accepted ones have entries.
    """
    reason = (
        F.when(compact_date("target_dt").isNull(), "bad_date")
        .when(~is_successful_response(), "http_error")
        .when(F.col("envelope").isNull(), "not_json")
        .when(_box_office_result().isNull(), "no_result")
        .when(~is_list_of_objects(F.col("entries")), "no_list")
        .when(F.size("entries") == 0, "empty_list")
        .otherwise(_incomplete_reason(feed))
    )
    output_columns = {
        "headers": _box_office_result().dropFields(feed.list_key),
        "entries": F.when(is_accepted(), F.col("entries")),
        "body": F.when(~is_accepted(), F.col("body")),
    }
    validated = with_pushdown_barrier(
        parse_chart_entries(responses, feed, feed.sent_entry), "reason", reason
    )
    return validated.withColumns(output_columns).drop("envelope")


def drop_superseded(validated: DataFrame) -> DataFrame:
    """Keep the latest accepted response per request, and all rejected responses."""
    rejected_response_id = F.when(~is_accepted(), F.col("response_id"))
    return latest_per_key(
        validated, ["request_id", rejected_response_id], RECENCY_COLUMNS
    )


def cast_entry_field(field: str, data_type: DataType) -> Column:
    """Cast a field of ``entry`` to its raw table type. Empty and unparseable values become null."""
    field_path = f"entry.{field}"
    if field == "openDt":
        return coerce_date(field_path).cast("string")
    return (
        non_empty(field_path)
        if data_type == TEXT
        else coerce_number(field_path, data_type)
    )


def explode_chart_entries(validated: DataFrame, feed: ChartFeed) -> DataFrame:
    """Return one row per entry, with its 1-based ``position`` and the raw table columns.

    ``load_dt`` is the requested date. Response columns are preserved, and a rejected response
    yields one row with its ``reason``, so a single pass feeds both the table and the quarantine.
    """
    shared_columns = {
        header.lower(): non_empty(f"headers.{header}") for header in feed.headers
    }
    shared_columns["load_dt"] = compact_date("target_dt").cast("string")
    if feed.is_weekly:
        start, end = parse_range_bounds("headers.showRange")
        shared_columns.update(
            startrange=start.cast("string"), endrange=end.cast("string")
        )
    entry_columns = {
        field.lower(): cast_entry_field(field, data_type)
        for field, data_type in feed.entry.items()
    }
    return (
        validated.withColumns(shared_columns)
        .select("*", F.posexplode_outer("entries").alias("position", "entry"))
        .withColumns({**entry_columns, "position": F.col("position") + 1})
        .drop("headers", "entries", "entry")
    )


def _width_checks(feed: ChartFeed) -> dict[str, str]:
    string_columns = [field.name for field in feed.raw_schema if field.dataType == TEXT]
    return {
        name: f"octet_length({name}) > {schemas.get_chart_column_width(name)}"
        for name in string_columns
    }


def exceeds_column_width(feed: ChartFeed) -> Column:
    """Return whether any string in a raw chart row exceeds its column width in bytes."""
    return F.expr(f"({' OR '.join(_width_checks(feed).values())}) IS TRUE")


def find_width_errors(raw_chart: DataFrame, feed: ChartFeed) -> DataFrame:
    """Return one row per value exceeding its column width, with its row number and movie code."""
    stack_args = ", ".join(
        f"'{name}', {name}, {check}" for name, check in _width_checks(feed).items()
    )
    stack_expr = f"stack({len(_width_checks(feed))}, {stack_args}) AS (column_name, raw_value, is_wide)"
    oversized_rows = raw_chart.filter(exceeds_column_width(feed))
    unpivoted = oversized_rows.selectExpr(
        "load_dt", "rnum", "moviecd", stack_expr, "'too_long' AS reason"
    )
    return unpivoted.filter("is_wide").drop("is_wide")


def sightings(daily_responses: DataFrame) -> DataFrame:
    """Return each movie code occurrence in successful daily responses, with 1-based ``position``.

    This is more lenient than :func:`validate_chart_responses`: a code is worth looking up even if
    the rest of its response fails validation.
    """
    parsed = parse_chart_entries(
        daily_responses.filter(is_successful_response()), DAILY, struct(movieCd=TEXT)
    )
    codes = F.posexplode(F.col("entries.movieCd")).alias("position", "movie_cd")
    return (
        parsed.select("response_id", "target_dt", "fetched_at", codes)
        .filter(F.col("movie_cd") != "")
        .withColumn("position", F.col("position") + 1)
    )


def get_first_occurrences(daily_responses: DataFrame) -> DataFrame:
    """Return one row per movie code, with its first occurrence and total occurrence count."""
    occurrence = F.struct(
        F.col("target_dt").alias("first_target_dt"),
        F.col("response_id").alias("first_response_id"),
        F.col("position").alias("first_position"),
    )
    return (
        sightings(daily_responses)
        .groupBy("movie_cd")
        .agg(F.min(occurrence).alias("first"), F.count("*").alias("sightings"))
        .select("movie_cd", "first.*", "sightings")
    )


def discover_codes(daily_responses: DataFrame, details: DataFrame) -> DataFrame:
    """Return :func:`get_first_occurrences`, flagging codes without stored details as ``is_new``."""
    stored_codes = details.select(
        F.col("moviecd").alias("movie_cd"), F.lit(False).alias("is_new")
    )
    codes = lookup_join(
        get_first_occurrences(daily_responses), stored_codes.distinct(), "movie_cd"
    )
    return codes.fillna({"is_new": True})
