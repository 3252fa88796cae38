"""DuckDB reference queries that define the expected output of the streaming jobs in tests."""

from reelmart.feeds import duckdb_sql as feeds
from reelmart.feeds.charts import DAILY
from reelmart.functions.duckdb_sql import parse_compact_date
from reelmart.models import duckdb_sql as models
from reelmart.schemas import MEASURES

STREAM_SNAPSHOT_INGEST = f"""
    WITH records AS ({feeds.CSV_ROWS})
    SELECT * FROM records WHERE file_id IN (
        SELECT file_id FROM daily_files
        WHERE file_id IN (SELECT file_id FROM records WHERE load_dt IS NOT NULL)
            AND file_id NOT IN (SELECT file_id FROM ({feeds.CSV_ERRORS}))
        QUALIFY row_number() OVER (
            PARTITION BY object_key ORDER BY landed_at DESC, file_id DESC) = 1
    )
"""

_RENAMED_MEASURES = ", ".join(f"{name.replace('_', '')} AS {name}" for name in MEASURES)

STREAM_DAILY_FACT = f"""
    SELECT dt, moviecd AS movie_cd, coalesce(movienm, stored_nm) AS movie_nm, {_RENAMED_MEASURES},
        genre_nm, nation_nm
    FROM (SELECT *, {parse_compact_date("left(showrange, 8)")} AS dt FROM ({feeds.all_chart_rows_sql(DAILY)}))
    LEFT JOIN ({models.MOVIE_PROFILES}) movie ON movie.movie_cd = moviecd
    WHERE dt IS NOT NULL AND moviecd IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, moviecd ORDER BY target_dt DESC, {feeds.NEWEST_FIRST}, position DESC) = 1
"""

STREAM_WEEKLY_CHART = f"""
    SELECT year_week_time, movie_cd, rank, sales_amt, audi_cnt, audi_acc, load_dt, first_load_dt,
        rows_seen
    FROM ({models.CURRENT_WEEKLY}) JOIN (
        SELECT year_week_time, movie_cd, min(load_dt) AS first_load_dt, count(*) AS rows_seen
        FROM ({models.WEEKLY_LOADS}) GROUP BY ALL
    ) USING (year_week_time, movie_cd)
"""

STREAM_GENRE_TOTALS = f"""
    SELECT dt, genre_nm, count(*) AS movies, coalesce(sum(sales_amt), 0)::BIGINT AS sales_amt,
        coalesce(sum(audi_cnt), 0)::BIGINT AS audi_cnt
    FROM ({models.CURRENT_DAILY}) LEFT JOIN ({models.MOVIE_PROFILES}) USING (movie_cd) GROUP BY ALL
"""

STREAM_NEW_MOVIE_QUEUE = f"""
    SELECT movie_cd, first_seen_at, details_at, details_at IS NULL AS is_pending,
        if(is_pending, NULL, greatest(epoch_us(details_at) - epoch_us(first_seen_at), 0) // 1000000)
            AS wait_seconds
    FROM (SELECT movie_cd, min(fetched_at) AS first_seen_at FROM ({feeds.MOVIE_OCCURRENCES}) GROUP BY ALL)
    LEFT JOIN (
        SELECT movie_cd, min(fetched_at) AS details_at FROM ({feeds.ACCEPTED_DETAILS}) GROUP BY ALL
    ) USING (movie_cd)
    WHERE movie_cd NOT IN (SELECT moviecd FROM movie_details)
"""

STREAM_FEED_HEALTH = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
        count(*) AS responses, count(*) - count(http_status) AS timeouts,
        count(*) FILTER (http_status >= 400) AS http_errors,
        (timeouts + http_errors) / responses AS failure_rate,
        coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM {feed}_responses GROUP BY hour_start
    """ for feed in ("daily", "weekly", "detail"))
