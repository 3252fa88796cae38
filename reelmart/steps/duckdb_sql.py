"""DuckDB reference queries that define each step's expected output for the tests."""

from reelmart.feeds import duckdb_sql as feeds
from reelmart.feeds.charts import DAILY, WEEKLY, ChartFeed
from reelmart.functions.duckdb_sql import (
    parse_compact_date,
    parse_compact_or_iso_date,
    parse_iso_date,
    parse_padded_integer,
    parse_range_bound,
)
from reelmart.models import duckdb_sql as models
from reelmart.plans import duckdb_sql as plans
from reelmart.schemas import DETAIL_ARRAY_FIELDS, DETAIL_RECORD, TEXT, snake_case

_LOAD_COLUMNS = "movie_cd, load_dt, rank, sales_amt, audi_cnt"
_ARRAY_COLUMNS = ", ".join(DETAIL_ARRAY_FIELDS)


def _build_flatten_sql(feed: ChartFeed) -> str:
    columns = ", ".join(feed.raw_schema.names)
    return f"SELECT response_id, target_dt, position, {columns} FROM ({feeds.all_chart_rows_sql(feed)})"


TABLE_SCAN = "SELECT * FROM daily_boxoffice"

ENVELOPE_GUARD = f"""
    SELECT response_id, if(reason IS NULL, json_array_length(items), NULL)::INT AS entries, reason
    FROM ({feeds.validated_charts_sql(DAILY)})
"""

FLATTEN_DAILY_CHART = _build_flatten_sql(DAILY)

FLATTEN_WEEKLY_CHART = _build_flatten_sql(WEEKLY)

STAMP_LOAD_DATE = f"""
    SELECT response_id, position, showrange, target_dt, load_dt FROM ({FLATTEN_DAILY_CHART})
"""

PROJECT_STRICT = (
    f"SELECT * EXCLUDE (response_id, target_dt, position) FROM ({FLATTEN_DAILY_CHART})"
)

CONFORM_SCHEMA = (
    "(FROM weekly_boxoffice WHERE false) UNION ALL BY NAME (FROM daily_boxoffice)"
)

RENAME_SNAKE_CASE = f"""
    SELECT {", ".join(f"{name} AS {snake_case(name)}" for name in DAILY.record)}
    FROM daily_boxoffice
"""

EXTRACT_MOVIE_CODES = feeds.MOVIE_OCCURRENCES

QUARANTINE_BAD_DETAILS = (
    f"SELECT response_id, movie_cd, reason FROM ({feeds.VALIDATED_DETAILS})"
)

PROJECT_MOVIE_DETAIL = feeds.LATEST_DOCUMENTS

JSON_IGNORECASE_BIND = feeds.PARSED_DOCUMENTS

COERCE_NUMERIC = f"""
    SELECT response_id, position,
        {", ".join(field for field, data_type in DAILY.entry.items() if data_type != TEXT)}
    FROM ({FLATTEN_DAILY_CHART})
"""

COERCE_DATE = f"""
    SELECT response_id, {feeds.entry_text_sql("openDt")} AS sent,
        {parse_compact_or_iso_date("trim(sent, ' ')")} AS open_dt
    FROM ({feeds.unnest_entries_sql(feeds.accepted_charts_sql(DAILY))})
"""

TRY_CAST_INT = f"""
    SELECT moviecd, prdtyear, showtm, {parse_padded_integer("prdtyear")} AS prdt_year,
        {parse_padded_integer("showtm")} AS show_tm
    FROM movie_details
"""

SPLIT_DATE_RANGE = f"""
    SELECT moviecd, showrange, {parse_range_bound("showrange", 1)} AS start_dt,
        {parse_range_bound("showrange", 2)} AS end_dt
    FROM weekly_boxoffice
"""

PERIOD_DATE = f"""
    SELECT moviecd, showrange, {parse_compact_date("left(showrange, 8)")} AS dt FROM daily_boxoffice
"""

PARSE_COMPACT_DATE = f"""
    SELECT moviecd, opendt, {parse_compact_date("opendt")} AS open_dt FROM movie_details
"""

PARSE_ISO_DATE = f"""
    SELECT moviecd, opendt, {parse_iso_date("trim(opendt, ' ')")} AS open_dt FROM daily_boxoffice
"""

PARSE_LOAD_DATE = f"""
    SELECT moviecd, load_dt, {parse_compact_or_iso_date("load_dt")} AS loaded_on FROM daily_boxoffice
"""

WEEK_CENTER_DATE = f"""
    SELECT year_week_time, movie_cd, start_range, start_range + 3 AS week_center_dt
    FROM ({models.STG_WEEKLY_BOXOFFICE})
"""

COALESCE_NAME = f"""
    SELECT show_range, movie_cd, chart.movie_nm AS reported_nm,
        coalesce(chart.movie_nm, movie.movie_nm) AS movie_nm
    FROM ({models.STG_DAILY_BOXOFFICE}) chart LEFT JOIN ({models.DIM_MOVIE}) movie USING (movie_cd)
"""

DEFAULT_EMPTY_ARRAY = f"""
    SELECT response_id, {_ARRAY_COLUMNS}
    FROM (SELECT response_id, {feeds.INFO_FIELDS} FROM ({feeds.ACCEPTED_DETAILS}))
"""

CAP_ARRAY = f"SELECT response_id, actors[:10] AS actors FROM ({DEFAULT_EMPTY_ARRAY})"

JSON_SERIALIZE = f"""
    SELECT moviecd, {", ".join(f"to_json({name})::VARCHAR AS {name}" for name in DETAIL_ARRAY_FIELDS)}
    FROM movie_details
"""

FIRST_ELEMENT_FIELD = f"""
    SELECT moviecd,
        {", ".join(f"{name}[1].{field} AS {name}" for name, field in DETAIL_ARRAY_FIELDS.items())}
    FROM movie_details
"""

TRUNCATE_TO_WIDTH = f"""
    SELECT * EXCLUDE ({_ARRAY_COLUMNS})
    FROM (SELECT url, {feeds.TRUNCATED_DETAIL_COLUMNS} FROM ({feeds.PARSED_DOCUMENTS}))
"""

FORMAT_REQUEST_KEYS = f"""
    WITH runs AS ({feeds.REQUEST_CALENDAR})
    SELECT 'daily' AS feed, 'boxoffice/searchDailyBoxOfficeList.json?' || request_query AS resource,
        'daily/daily_' || target_dt || '.csv' AS object_key
    FROM runs WHERE job_name IN ('daily_extract', 'detail_load')
    UNION
    SELECT 'weekly',
        'boxoffice/searchWeeklyBoxOfficeList.json?targetDt=' || target_dt || '&weekGb=' || mode,
        object_key
    FROM (SELECT *, unnest([0, 1, 2]) AS mode FROM runs WHERE job_name = 'weekly_load')
    UNION
    SELECT 'detail', 'movie/searchMovieInfo.json?movieCd=' || code,
        'movie_details/' || code || '.json'
    FROM (SELECT replace(url_encode(movie_cd), '%20', '+') AS code FROM ({feeds.FIRST_SEEN_KEYS}))
"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM movie_details"

DISTINCT_KEYS = "SELECT DISTINCT moviecd FROM movie_details"

FIRST_SEEN_KEYS = feeds.FIRST_SEEN_KEYS

KNOWN_MOVIES_SEMI = (
    f"SELECT movie_cd FROM ({feeds.MOVIE_OCCURRENCES}) INTERSECT {DISTINCT_KEYS}"
)

NEW_MOVIES_ANTI = (
    f"SELECT movie_cd FROM ({feeds.MOVIE_OCCURRENCES}) EXCEPT {DISTINCT_KEYS}"
)

LATEST_DAILY_SNAPSHOT = (
    f"SELECT show_range, {_LOAD_COLUMNS} FROM ({models.STG_DAILY_BOXOFFICE})"
)

LATEST_WEEKLY_SNAPSHOT = (
    f"SELECT year_week_time, {_LOAD_COLUMNS} FROM ({models.STG_WEEKLY_BOXOFFICE})"
)

ENRICH_DAILY = f"""
    SELECT chart.*, genre_nm, nation_nm
    FROM ({LATEST_DAILY_SNAPSHOT}) chart LEFT JOIN ({models.DIM_MOVIE}) USING (movie_cd)
"""

ENRICH_WEEKLY = f"""
    SELECT chart.*, genre_nm, nation_nm
    FROM ({LATEST_WEEKLY_SNAPSHOT}) chart LEFT JOIN ({models.DIM_MOVIE}) USING (movie_cd)
"""

_LATEST_DAY = f"(SELECT max(dt) FROM ({models.DAILY_LOADS}) WHERE {plans.FIRST_BATCH})"
_LATEST_WEEK = f"""
    (SELECT max(year_week_time) FROM ({models.WEEKLY_LOADS}) WHERE {plans.FIRST_BATCH})
"""

HIGH_WATER_MARK = f"SELECT {_LATEST_DAY} AS dt, {_LATEST_WEEK} AS year_week_time"

INCREMENTAL_BY_DATE = f"""
    SELECT * FROM ({models.STG_DAILY_BOXOFFICE}) WHERE dt > {_LATEST_DAY} OR {_LATEST_DAY} IS NULL
"""

INCREMENTAL_BY_WEEK = f"""
    SELECT * FROM ({models.STG_WEEKLY_BOXOFFICE})
    WHERE year_week_time > {_LATEST_WEEK} OR {_LATEST_WEEK} IS NULL
"""

CSV_SNAPSHOT_WRITE = feeds.latest_chart_rows_sql(WEEKLY)

SNAPSHOT_PUBLISH = (
    f"SELECT load_dt, count(*) AS row_count FROM ({CSV_SNAPSHOT_WRITE}) GROUP BY ALL"
)

CSV_BULK_LOAD = plans.loadable_rows(WEEKLY)

JSON_DOCUMENT_WRITE = f"""
    SELECT json_object({", ".join(f"'{field}', {field}" for field in DETAIL_RECORD)})::VARCHAR
        AS document
    FROM ({feeds.LATEST_DOCUMENTS})
"""

MANIFEST_BUILD = f"""
    SELECT count(*) AS documents, 0 AS optional_files FROM ({feeds.LATEST_DOCUMENTS})
"""

ENSURE_RAW_TABLES = """
    SELECT 'daily_boxoffice' AS table_name, 21 AS column_count, count(*) AS row_count
    FROM daily_boxoffice
    UNION ALL SELECT 'weekly_boxoffice', 24, count(*) FROM weekly_boxoffice
    UNION ALL SELECT 'movie_details', 13, count(*) FROM movie_details
"""

REPLACE_LOAD_PARTITION = plans.overwrite_load_dates(
    "weekly_boxoffice", CSV_SNAPSHOT_WRITE
)

SKIP_EMPTY_BATCH = plans.normalize_load_dates("weekly_boxoffice")

APPEND_BATCH = f"""
    SELECT * FROM movie_details
    UNION ALL SELECT {feeds.TRUNCATED_DETAIL_COLUMNS} FROM ({feeds.PARSED_DOCUMENTS})
    WHERE moviecd IS NOT NULL
"""

MATERIALIZE_VIEW = models.STG_DAILY_BOXOFFICE

MATERIALIZE_TABLE = models.DIM_MOVIE

WAREHOUSE_JDBC = models.DIM_MOVIE

REFRESH_STAR_SCHEMA = models.FACT_DAILY_MOVIE_STATS

INCREMENTAL_FILE_INGEST = f"""
    SELECT file_id, object_key,
        file_id IN (SELECT file_id FROM ({feeds.CSV_ROWS}) WHERE load_dt IS NOT NULL)
            AND file_id NOT IN (SELECT file_id FROM ({feeds.CSV_ERRORS})) AS is_usable
    FROM daily_files
"""
