"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from reelmart.feeds import duckdb_sql as feeds
from reelmart.feeds.charts import DAILY, WEEKDAY, WEEKEND, WEEKLY, ChartFeed
from reelmart.functions.duckdb_sql import (
    parse_compact_date,
    truncate_to_bytes,
    parse_iso_date,
)
from reelmart.models import duckdb_sql as models
from reelmart.schemas import TEXT, get_chart_column_width

FIRST_BATCH = "load_dt <= DATE '2026-02-07'"


def normalize_load_dates(table: str) -> str:
    """Return SQL that reads a raw chart table with compact load dates converted to ISO format."""
    iso_load_date = f"coalesce({parse_compact_date('load_dt')}::VARCHAR, load_dt)"
    return f"SELECT * REPLACE ({iso_load_date} AS load_dt) FROM {table}"


def loadable_rows(feed: ChartFeed) -> str:
    """Return SQL for a feed's latest rows, excluding dates with column width violations."""
    text_columns = [field.name for field in feed.raw_schema if field.dataType == TEXT]
    exceeds_width = " OR ".join(
        f"strlen({name}) > {get_chart_column_width(name)}" for name in text_columns
    )
    return f"""
        SELECT * FROM ({feeds.latest_chart_rows_sql(feed)})
        QUALIFY count(*) FILTER ({exceeds_width}) OVER (PARTITION BY load_dt) = 0
    """


def overwrite_load_dates(table: str, new_rows_sql: str) -> str:
    """Return SQL for a raw chart table after new rows overwrite their load date partitions."""
    return f"""
        WITH new_rows AS MATERIALIZED ({new_rows_sql})
        SELECT * FROM ({normalize_load_dates(table)}) ANTI JOIN new_rows USING (load_dt)
        UNION ALL SELECT * FROM new_rows
    """


DAILY_CHART_TO_SNAPSHOTS = feeds.latest_chart_rows_sql(DAILY)

INGEST_DAILY = overwrite_load_dates("daily_boxoffice", loadable_rows(DAILY))

INGEST_WEEKLY = overwrite_load_dates("weekly_boxoffice", loadable_rows(WEEKLY))

INGEST_WEEKEND_CHARTS = f"""
    SELECT '1' AS week_gb, * FROM ({loadable_rows(WEEKEND)})
    UNION ALL SELECT '2', * FROM ({loadable_rows(WEEKDAY)})
"""

_LATEST_ERRORS = (
    f"SELECT * FROM ({feeds.CSV_ERRORS}) WHERE file_id IN ({feeds.LATEST_FILE_IDS})"
)

DAILY_SNAPSHOTS_TO_RAW = overwrite_load_dates(
    "daily_boxoffice",
    f"""
    SELECT * EXCLUDE (file_id) FROM ({feeds.CSV_ROWS})
    WHERE file_id IN ({feeds.LATEST_FILE_IDS}) AND load_dt IS NOT NULL
        AND replace(load_dt, '-', '') NOT IN (SELECT target_dt FROM ({_LATEST_ERRORS}))
    """,
)

LOAD_ERROR_REPORT = f"SELECT * EXCLUDE (target_dt) FROM ({_LATEST_ERRORS})"

LOAD_ERROR_SAMPLE = f"""
    SELECT target_dt,
        (row_number() OVER (PARTITION BY target_dt ORDER BY file_id, record_no, column_name))::INT
            AS error_no,
        count(*) OVER (PARTITION BY target_dt) AS total_errors, * EXCLUDE (target_dt)
    FROM ({_LATEST_ERRORS}) QUALIFY error_no <= 100
"""

CHART_RESPONSE_QUARANTINE = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, response_id, target_dt, reason
    FROM ({feeds.validated_charts_sql(feed)}) WHERE reason IS NOT NULL
    """ for feed in (DAILY, WEEKLY))

DETAIL_RESPONSE_QUARANTINE = f"""
    SELECT response_id, movie_cd, reason,
        bool_or(reason IS NULL) OVER (PARTITION BY movie_cd ORDER BY {feeds.NEWEST_FIRST})
            AS recovered
    FROM ({feeds.VALIDATED_DETAILS}) QUALIFY reason IS NOT NULL
"""

DETAIL_DOCUMENTS_EXPORT = feeds.LATEST_DOCUMENTS

_FRESH_DETAILS = (
    f"SELECT {feeds.TRUNCATED_DETAIL_COLUMNS} FROM ({feeds.LATEST_DOCUMENTS}) document"
)

_CHARTED_DETAILS = f"""
    {_FRESH_DETAILS} WHERE document.moviecd IN (SELECT movie_cd FROM ({feeds.MOVIE_OCCURRENCES}))
"""

INGEST_MOVIE_DETAILS = f"""
    SELECT * FROM movie_details
    UNION ALL SELECT * FROM ({_CHARTED_DETAILS}) ANTI JOIN movie_details USING (moviecd)
"""

MOVIE_DETAILS_UPSERT = f"""
    WITH fresh AS ({_FRESH_DETAILS}), kept AS (SELECT DISTINCT * FROM movie_details)
    SELECT *, 'kept' AS change_kind FROM kept ANTI JOIN fresh USING (moviecd)
    UNION ALL
    SELECT *, CASE WHEN moviecd NOT IN (SELECT moviecd FROM kept) THEN 'inserted'
        WHEN moviecd IN (SELECT moviecd FROM (FROM kept EXCEPT FROM fresh)) THEN 'updated'
        ELSE 'unchanged' END
    FROM fresh
"""

JSON_MANIFEST_LOAD = f"""
    SELECT * EXCLUDE (url)
    FROM (SELECT url, {feeds.TRUNCATED_DETAIL_COLUMNS} FROM ({feeds.PARSED_DOCUMENTS}))
    WHERE url IN (
        SELECT url FROM ({feeds.MANIFEST_LISTINGS})
        JOIN ({feeds.MANIFEST_AUDIT}) USING (manifest_id)
        WHERE outcome = 'loaded'
    )
    QUALIFY row_number() OVER (PARTITION BY moviecd ORDER BY url) = 1
"""

REFRESH_STAGING_VIEWS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relation_name, count(*) AS row_count, count(DISTINCT movie_cd) AS movies,
        min({date_column}) AS first_dt, max({date_column}) AS last_dt, sum({sales})::BIGINT AS sales_amt
    FROM ({view})
    """
    for name, view, date_column, sales in (
        ("stg_daily_boxoffice", models.STG_DAILY_BOXOFFICE, "dt", "sales_amt"),
        (
            "stg_weekly_boxoffice",
            models.STG_WEEKLY_BOXOFFICE,
            "start_range",
            "sales_amt",
        ),
        ("stg_movie_info", models.STG_MOVIE_INFO, "open_dt", "NULL"),
    )
)

REFRESH_MARTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relation_name, count(*) AS row_count, count(DISTINCT movie_cd) AS movies,
        count(genre_nm) AS rows_with_genre, sum({sales})::BIGINT AS sales_amt,
        sum({audience})::BIGINT AS audi_cnt
    FROM ({mart})
    """
    for name, mart, sales, audience in (
        ("dim_movie", models.DIM_MOVIE, "NULL", "NULL"),
        (
            "fact_daily_movie_stats",
            models.FACT_DAILY_MOVIE_STATS,
            "sales_amt",
            "audi_cnt",
        ),
        (
            "fact_weekly_movie_stats",
            models.FACT_WEEKLY_MOVIE_STATS,
            "sales_amt",
            "audi_cnt",
        ),
    )
)

BACKFILL_RESPONSES_TO_MARTS = f"""
    WITH daily_boxoffice AS ({loadable_rows(DAILY)}), weekly_boxoffice AS ({loadable_rows(WEEKLY)}),
        movie_details AS ({_CHARTED_DETAILS})
    SELECT 'daily' AS grain, dt::VARCHAR AS period_key, * EXCLUDE (dt)
    FROM ({models.FACT_DAILY_MOVIE_STATS})
    UNION ALL
    SELECT 'weekly', * EXCLUDE (week_start_dt, week_end_dt, week_center_dt)
    FROM ({models.FACT_WEEKLY_MOVIE_STATS})
"""


def _incremental_append_sql(
    first_run_sql: str, second_run_sql: str, watermark_column: str
) -> str:
    return f"""
        WITH first_run AS ({first_run_sql})
        SELECT * FROM first_run UNION ALL SELECT * FROM ({second_run_sql})
        WHERE {watermark_column} > (SELECT max({watermark_column}) FROM first_run)
            OR (SELECT count({watermark_column}) FROM first_run) = 0
    """


FACT_DAILY_INCREMENTAL = _incremental_append_sql(
    models.daily_fact(models.staged_daily(FIRST_BATCH)),
    models.FACT_DAILY_MOVIE_STATS,
    "dt",
)

FACT_WEEKLY_INCREMENTAL = _incremental_append_sql(
    models.weekly_fact(models.staged_weekly(FIRST_BATCH)),
    models.FACT_WEEKLY_MOVIE_STATS,
    "year_week_time",
)

FACT_DAILY_UPSERT = f"""
    SELECT dt, movie_cd, coalesce(movie_nm, stored_nm) AS movie_nm, {models.MEASURE_LIST},
        genre_nm, nation_nm, load_dt
    FROM ({models.CURRENT_DAILY}) LEFT JOIN ({models.MOVIE_PROFILES}) USING (movie_cd)
"""

FACT_WEEKLY_UPSERT = f"""
    SELECT year_week_time, movie_cd, coalesce(movie_nm, stored_nm) AS movie_nm,
        {parse_iso_date("trim(start_range, ' ')")} AS week_start_dt,
        {parse_iso_date("trim(end_range, ' ')")} AS week_end_dt, week_start_dt + 3 AS week_center_dt,
        {models.MEASURE_LIST}, genre_nm, nation_nm, load_dt
    FROM ({models.CURRENT_WEEKLY}) LEFT JOIN ({models.MOVIE_PROFILES}) USING (movie_cd)
"""

RAW_DAILY_COMPACTION = f"""
    SELECT *, count(*) AS copies FROM ({normalize_load_dates("daily_boxoffice")}) GROUP BY ALL
"""

LATE_DIMENSION_REPAIR = f"""
    SELECT fact.* REPLACE (
            coalesce(movie_nm, title) AS movie_nm,
            coalesce(genre_nm, genres[1].genreNm) AS genre_nm,
            coalesce(nation_nm, nations[1].nationNm) AS nation_nm
        ), moviecd IS NOT NULL AS repaired
    FROM ({models.FACT_DAILY_MOVIE_STATS}) fact LEFT JOIN (
        SELECT moviecd, {truncate_to_bytes("movienm", 256)} AS title, genres, nations
        FROM ({feeds.LATEST_DOCUMENTS}) ANTI JOIN movie_details USING (moviecd)
    ) ON moviecd = movie_cd
"""

DIM_MOVIE_HISTORY = f"""
    WITH observed AS (
        SELECT movie_cd, fetched_at, struct_pack(
            movie_nm := json_extract_string(info, '$.movieNm'),
            prdt_stat_nm := json_extract_string(info, '$.prdtStatNm'),
            open_dt := {parse_compact_date("json_extract_string(info, '$.openDt')")},
            genre_nm := json_extract_string(info, '$.genres[0].genreNm'),
            nation_nm := json_extract_string(info, '$.nations[0].nationNm')
        ) AS state
        FROM ({feeds.ACCEPTED_DETAILS})
        QUALIFY response_id = max(response_id) OVER (PARTITION BY movie_cd, fetched_at)
    ), changes AS (
        SELECT * FROM observed
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_cd ORDER BY fetched_at)
    )
    SELECT movie_cd, (row_number() OVER history)::INT AS version_no, state.*,
        fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY movie_cd ORDER BY fetched_at)
"""

WAREHOUSE_ROUND_TRIP = models.FACT_WEEKLY_MOVIE_STATS
