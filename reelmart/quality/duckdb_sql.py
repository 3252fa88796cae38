"""DuckDB reference queries that produce the expected audit results for tests."""

from reelmart.feeds import duckdb_sql as feeds
from reelmart.feeds.charts import DAILY, WEEKLY, ChartFeed
from reelmart.models import duckdb_sql as models
from reelmart.models.duckdb_sql import (
    CURRENT_DAILY,
    CURRENT_WEEKLY,
    DAILY_LOADS,
    DAILY_ORDER,
)
from reelmart.schemas import MOVIE_DETAILS, TEXT


def _coercion_losses(feed: ChartFeed) -> str:
    field_structs = ", ".join(
        f"""{{field_name: '{field}', text: {feeds.entry_text_sql(field)},
            unread: {feeds.entry_value_sql(feed, field)} IS NULL}}"""
        for field, data_type in feed.entry.items()
        if data_type != TEXT or field == "openDt"
    )
    return f"""
        SELECT '{feed.name}' AS feed, field_name, count(*) AS entry_count,
            count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS blank,
            count(*) FILTER (unread AND trim(text, ' ') <> '') AS lost,
            min(text) FILTER (unread AND trim(text, ' ') <> '') AS example
        FROM (
            SELECT unnest([{field_structs}], recursive := true)
            FROM ({feeds.unnest_entries_sql(feeds.accepted_charts_sql(feed))})
        ) GROUP BY field_name
    """


COERCION_LOSS_REPORT = f"{_coercion_losses(DAILY)} UNION ALL {_coercion_losses(WEEKLY)}"


def _schema_drift(feed: ChartFeed) -> str:
    expected_fields = str(list(feed.entry))
    successful_responses_sql = f"""
        SELECT * FROM ({feeds.parsed_charts_sql(feed)})
        WHERE http_status < 400 AND {feeds.is_list_of_objects("items")}
    """
    return f"""
        SELECT '{feed.name}' AS feed, field_name,
            if(field_name IN {expected_fields}, 'missing', 'extra') AS drift, count(*) AS entry_count,
            count(DISTINCT response_id) AS response_count,
            min(target_dt) AS first_target_dt, max(target_dt) AS last_target_dt
        FROM (
            SELECT response_id, target_dt, json_keys(entry) AS present,
                unnest(list_distinct(json_keys(entry) || {expected_fields})) AS field_name
            FROM ({feeds.unnest_entries_sql(successful_responses_sql)})
        ) WHERE (field_name IN {expected_fields}) <> (field_name IN present) GROUP BY field_name
    """


RESPONSE_SCHEMA_DRIFT = f"{_schema_drift(DAILY)} UNION ALL {_schema_drift(WEEKLY)}"

INGEST_COUNTS = f"""
    SELECT target_dt, count(movie_cd) AS codes_received,
        count(*) FILTER (unstored AND NOT (usable AND seen_before)) AS codes_new,
        count(*) FILTER (unstored AND usable AND NOT seen_before) AS documents_written
    FROM (SELECT DISTINCT target_dt FROM daily_responses) LEFT JOIN (
        SELECT *, movie_cd NOT IN (SELECT moviecd FROM movie_details) AS unstored,
            movie_cd IN (SELECT movie_cd FROM ({feeds.ACCEPTED_DETAILS})) AS usable,
            row_number() OVER (PARTITION BY movie_cd ORDER BY target_dt) > 1 AS seen_before
        FROM (SELECT DISTINCT target_dt, movie_cd FROM ({feeds.MOVIE_OCCURRENCES}))
    ) USING (target_dt) GROUP BY target_dt
"""

DAILY_CHART_AS_OF = f"""
    SELECT dt, movie_cd, known.load_dt AS known_load_dt, known.sales_amt AS known_sales_amt,
        known.audi_cnt AS known_audi_cnt, today.load_dt, today.sales_amt, today.audi_cnt,
        CASE WHEN known.load_dt IS NULL THEN 'not_yet_known'
            WHEN known.sales_amt IS DISTINCT FROM today.sales_amt
                OR known.audi_cnt IS DISTINCT FROM today.audi_cnt THEN 'restated'
            ELSE 'same' END AS standing
    FROM ({CURRENT_DAILY}) today LEFT JOIN (
        SELECT * FROM ({DAILY_LOADS}) WHERE load_dt <= DATE '2026-02-07'
        QUALIFY row_number() OVER (PARTITION BY dt, movie_cd ORDER BY {DAILY_ORDER}) = 1
    ) known USING (dt, movie_cd)
"""

RESTATEMENT_LOG = f"""
    SELECT dt, movie_cd, load_dt, lag(load_dt) OVER loads AS previous_load_dt, sales_amt, audi_cnt,
        sales_amt - lag(sales_amt) OVER loads AS sales_delta,
        audi_cnt::BIGINT - lag(audi_cnt) OVER loads AS audi_delta, (load_dt - dt)::INT AS days_late
    FROM (
        SELECT * FROM ({DAILY_LOADS})
        WHERE dt IS NOT NULL AND movie_cd IS NOT NULL AND load_dt IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY dt, movie_cd, load_dt ORDER BY {DAILY_ORDER}) = 1
    )
    WINDOW loads AS (PARTITION BY dt, movie_cd ORDER BY load_dt)
    QUALIFY previous_load_dt IS NOT NULL AND (
        sales_amt IS DISTINCT FROM lag(sales_amt) OVER loads
        OR audi_cnt IS DISTINCT FROM lag(audi_cnt) OVER loads)
"""

REPORTED_CHANGE_AUDIT = f"""
    WITH chart AS ({CURRENT_DAILY})
    SELECT * FROM (
        SELECT now.dt, now.movie_cd,
            unnest(['salesinten', 'audiinten', 'rankinten', 'salesacc', 'audiacc']) AS measure_name,
            unnest([now.sales_inten, now.audi_inten, now.rank_inten, now.sales_acc, now.audi_acc])
                AS reported,
            unnest([
                now.sales_amt - eve.sales_amt, now.audi_cnt::BIGINT - eve.audi_cnt,
                eve.rank::BIGINT - now.rank, eve.sales_acc + now.sales_amt,
                eve.audi_acc + now.audi_cnt
            ]) AS expected
        FROM chart now JOIN chart eve ON eve.movie_cd = now.movie_cd AND eve.dt = now.dt - 1
    ) WHERE reported <> expected
"""

DAILY_WEEKLY_RECONCILIATION = f"""
    SELECT year_week_time, movie_cd, coalesce(days, 0) AS daily_rows, daily_sales, daily_audi,
        sales_amt AS weekly_sales, audi_cnt AS weekly_audi,
        CASE WHEN weekly.movie_cd IS NULL THEN 'daily_only' WHEN days IS NULL THEN 'weekly_only'
            WHEN daily_sales IS DISTINCT FROM sales_amt OR daily_audi IS DISTINCT FROM audi_cnt
            THEN 'differs' ELSE 'match' END AS verdict
    FROM (
        SELECT strftime(dt, '%G%V') AS year_week_time, movie_cd, count(*) AS days,
            sum(sales_amt)::BIGINT AS daily_sales, sum(audi_cnt)::BIGINT AS daily_audi
        FROM ({CURRENT_DAILY}) GROUP BY ALL
    ) FULL JOIN ({CURRENT_WEEKLY}) weekly USING (year_week_time, movie_cd)
"""

_FACT_CHECKS = {
    "orphan_movie": "movie_cd IS NOT NULL AND movie_cd NOT IN (SELECT moviecd FROM movie_details)",
    "bad_flag": "coalesce(rank_old_and_new, '') NOT IN ('NEW', 'OLD')",
    "negative_measure": "sales_amt < 0 OR audi_cnt < 0 OR scrn_cnt < 0 OR show_cnt < 0",
}


def _checks_sql(
    relation_name: str,
    source_sql: str,
    key_columns: list[str],
    extra_checks: dict[str, str],
) -> str:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key_columns)
    checks = {
        "null_key": has_null_key,
        "duplicate_key": f"NOT ({has_null_key}) AND copies > 1",
        **extra_checks,
    }
    failure_counts = ", ".join(
        f"count(*) FILTER ({condition})" for condition in checks.values()
    )
    return f"""
        SELECT '{relation_name}' AS relation_name, unnest({list(checks)}) AS check_name,
            count(*) AS total_rows, unnest([{failure_counts}]) AS failing_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY {", ".join(key_columns)}) AS copies FROM ({source_sql}))
    """


STAR_SCHEMA_CHECKS = " UNION ALL ".join(
    [
        _checks_sql("dim_movie", models.DIM_MOVIE, ["movie_cd"], {}),
        _checks_sql(
            "fact_daily_movie_stats",
            models.FACT_DAILY_MOVIE_STATS,
            ["dt", "movie_cd"],
            _FACT_CHECKS,
        ),
        _checks_sql(
            "fact_weekly_movie_stats",
            models.FACT_WEEKLY_MOVIE_STATS,
            ["year_week_time", "movie_cd"],
            _FACT_CHECKS,
        ),
    ]
)

MOVIES_MISSING_DETAILS = f"""
    SELECT movie_cd, count(dt) AS chart_days, count(year_week_time) AS chart_weeks,
        (sum(sales_amt) FILTER (dt IS NOT NULL))::BIGINT AS daily_sales,
        (sum(sales_amt) FILTER (dt IS NULL))::BIGINT AS weekly_sales,
        min(dt) AS first_dt, chart_days = 0 AS weekly_only
    FROM (({CURRENT_DAILY}) UNION ALL BY NAME ({CURRENT_WEEKLY}))
    WHERE movie_cd NOT IN (SELECT moviecd FROM movie_details) GROUP BY movie_cd
"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
    for column in MOVIE_DETAILS.names
)

DETAIL_KEY_CONFLICTS = f"""
    SELECT movie_cd, stored_rows, variants, differing_columns,
        coalesce(staged_rows, 0) * (variants - 1) AS extra_fact_rows,
        (coalesce(sales, 0) * (variants - 1))::BIGINT AS extra_sales
    FROM (
        SELECT moviecd AS movie_cd, count(*) AS stored_rows, count(DISTINCT detail) AS variants,
            concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
        FROM movie_details detail GROUP BY moviecd HAVING variants > 1
    ) LEFT JOIN (
        SELECT movie_cd, count(*) AS staged_rows, sum(sales_amt) AS sales
        FROM ({models.STG_DAILY_BOXOFFICE}) GROUP BY movie_cd
    ) USING (movie_cd)
"""

REQUEST_COVERAGE = f"""
    SELECT feed, week_gb, target_dt, count(DISTINCT request_id) AS requests,
        count(DISTINCT request_id) FILTER (reason IS NULL) AS answered,
        count(*) AS responses, count(reason) AS rejected,
        CASE answered WHEN requests THEN 'complete' WHEN 0 THEN 'unanswered' ELSE 'partial'
        END AS verdict
    FROM (
        SELECT 'daily' AS feed, * FROM ({feeds.validated_charts_sql(DAILY)})
        UNION ALL BY NAME SELECT 'weekly' AS feed, * FROM ({feeds.validated_charts_sql(WEEKLY)})
    ) GROUP BY feed, week_gb, target_dt
"""

SOURCE_FRESHNESS = f"""
    SELECT *, (due_dt - last_load_dt)::INT AS days_behind FROM (
        SELECT 'daily' AS feed, max(dt) AS last_period_dt, max(load_dt) AS last_load_dt, (
            SELECT max(day) FROM ({feeds.RUN_TARGET_DAYS}) WHERE job_name = 'daily_extract'
        ) AS due_dt
        FROM ({DAILY_LOADS})
        UNION ALL
        SELECT 'weekly', max(monday::DATE), max(load_dt),
            (SELECT max(day) FROM ({feeds.RUN_TARGET_DAYS}) WHERE job_name = 'weekly_load')
        FROM ({models.WEEKLY_LOADS})
        LEFT JOIN range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 7 DAY) weeks(monday)
            ON strftime(monday, '%G%V') = year_week_time
    )
"""
