"""Specs for the tables maintained by the batch jobs."""

from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.feeds.charts import DAILY, WEEKLY, ChartFeed
from reelmart.functions.dates import either_date, week_key_monday
from reelmart.schemas import BIGINT, DATE, TIMESTAMP, INT, TEXT, struct
from reelmart.sources.warehouse import Partitioning, TableSpec

# load_dt is free text and is stored as received. Unparseable values go to the null partition.
BY_LOAD_DAY = Partitioning("load_day", lambda: either_date("load_dt"))
BY_DAY = Partitioning("dt")
BY_WEEK_KEY = Partitioning("monday", lambda: week_key_monday(F.col("year_week_time")))

_REJECTION_FIELDS = {
    "fetched_at": TIMESTAMP,
    "http_status": INT,
    "body": TEXT,
    "reason": TEXT,
}


def raw_chart(feed: ChartFeed) -> TableSpec:
    """Return the spec for a feed's raw table, which holds rows as loaded, including restatements."""
    return TableSpec(f"{feed.name}_boxoffice", feed.raw_schema, BY_LOAD_DAY)


def chart_quarantine(feed: ChartFeed) -> TableSpec:
    """Return the spec for a feed's quarantine table of rejected responses and their bodies."""
    schema = struct(
        response_id=BIGINT, request_id=BIGINT, target_dt=TEXT, **_REJECTION_FIELDS
    )
    return TableSpec(f"{feed.name}_quarantine", schema)


def chart_errors(feed: ChartFeed) -> TableSpec:
    """Return the spec for a feed's table of cell errors from each date's last failed load."""
    error_fields = {"column_name": TEXT, "raw_value": TEXT, "reason": TEXT}
    schema = struct(load_dt=TEXT, rnum=INT, moviecd=TEXT, **error_fields)
    return TableSpec(f"{feed.name}_load_errors", schema, BY_LOAD_DAY)


MOVIE_DETAILS = TableSpec("movie_details", schemas.MOVIE_DETAILS)

RAW_TABLES = (raw_chart(DAILY), raw_chart(WEEKLY), MOVIE_DETAILS)

DETAIL_QUARANTINE = TableSpec(
    "detail_quarantine", struct(response_id=BIGINT, movie_cd=TEXT, **_REJECTION_FIELDS)
)

LOAD_ERRORS = TableSpec(
    "load_errors",
    struct(
        target_dt=TEXT,
        file_id=BIGINT,
        record_no=INT,
        column_name=TEXT,
        raw_value=TEXT,
        reason=TEXT,
    ),
)

FAILED_MANIFESTS = TableSpec(
    "failed_manifests",
    struct(
        manifest_id=BIGINT, listed=BIGINT, missing=BIGINT, broken=BIGINT, outcome=TEXT
    ),
)

COMPACTED_DAILY = TableSpec(
    "daily_boxoffice_compacted",
    struct(**schemas.raw_fields(schemas.DAILY_RECORD), copies=BIGINT),
    BY_LOAD_DAY,
)

DIM_MOVIE = TableSpec("dim_movie", struct(**schemas.DIM_MOVIE), is_mart=True)

DAILY_FACT = TableSpec(
    "fact_daily_movie_stats", struct(**schemas.DAILY_FACT), BY_DAY, is_mart=True
)

WEEKLY_FACT = TableSpec(
    "fact_weekly_movie_stats",
    struct(**schemas.WEEKLY_FACT),
    Partitioning("week_start_dt"),
    is_mart=True,
)

# Raw columns retained in the current fact tables only to break ties with later-arriving rows.
TIE_BREAKERS = {
    "boxoffice_type": TEXT,
    "show_range": TEXT,
    "rnum": INT,
    "reported_nm": TEXT,
    "open_dt": TEXT,
}

CURRENT_DAILY_FACT = TableSpec(
    "fact_daily_current",
    struct(**schemas.DAILY_FACT, load_dt=DATE, **TIE_BREAKERS),
    BY_DAY,
    is_mart=True,
)

CURRENT_WEEKLY_FACT = TableSpec(
    "fact_weekly_current",
    struct(
        **schemas.WEEKLY_FACT,
        load_dt=DATE,
        **TIE_BREAKERS,
        start_range=TEXT,
        end_range=TEXT,
    ),
    BY_WEEK_KEY,
    is_mart=True,
)

# Movie attributes tracked in the SCD Type 2 history table.
TRACKED_ATTRIBUTES = {
    "movie_nm": TEXT,
    "prdt_stat_nm": TEXT,
    "open_dt": DATE,
    "genre_nm": TEXT,
    "nation_nm": TEXT,
}

MOVIE_HISTORY = TableSpec(
    "dim_movie_history",
    struct(
        movie_cd=TEXT,
        version_no=INT,
        **TRACKED_ATTRIBUTES,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
    is_mart=True,
)
