"""DuckDB reference queries that compute the expected feed output for tests."""

from pyspark.sql.types import DecimalType, StructField

from reelmart.feeds.charts import ChartFeed
from reelmart.functions.duckdb_sql import (
    coerce_number,
    parse_compact_date,
    truncate_to_bytes,
    parse_compact_or_iso_date,
    is_list_of_objects,
    json_object,
    parse_range_bound,
)
from reelmart.schemas import (
    DAILY_BOXOFFICE,
    DETAIL_ARRAY_FIELDS,
    DETAIL_COLUMN_WIDTHS,
    TEXT,
    get_chart_column_width,
)

NEWEST_FIRST = "fetched_at DESC, response_id DESC"


def parsed_charts_sql(feed: ChartFeed) -> str:
    """Return SQL for a feed's responses with the body, result and chart list parsed as JSON."""
    return f"""
        SELECT *, json_extract(result, '$.{feed.list_key}') AS items FROM (
            SELECT *, json_extract(document, '$.boxOfficeResult') AS result FROM (
                SELECT *, {json_object("body")} AS document
                FROM {"weekly" if feed.is_weekly else "daily"}_responses
            )
        )
    """


def validated_charts_sql(feed: ChartFeed) -> str:
    """Return SQL for a feed's responses with their rejection reason (null if accepted)."""
    if feed.is_weekly:
        missing_field_checks = [
            f"json_extract_string(result, '$.{header}') IS NULL"
            for header in feed.headers
        ]
    else:
        missing_field_checks = [
            f"len(json_extract(items, '$[*].{field}')) = 0" for field in feed.entry
        ]
    return f"""
        SELECT *, CASE
            WHEN {parse_compact_date("target_dt")} IS NULL THEN 'bad_date'
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(result) IS DISTINCT FROM 'OBJECT' THEN 'no_result'
            WHEN NOT {is_list_of_objects("items")} THEN 'no_list'
            WHEN json_array_length(items) = 0 THEN 'empty_list'
            WHEN {" OR ".join(missing_field_checks)} THEN 'missing_{"header" if feed.is_weekly else "column"}'
        END AS reason
        FROM ({parsed_charts_sql(feed)})
    """


def accepted_charts_sql(feed: ChartFeed) -> str:
    """Return SQL for a feed's accepted responses, regardless of week mode."""
    return f"SELECT * FROM ({validated_charts_sql(feed)}) WHERE reason IS NULL"


def unnest_entries_sql(responses_sql: str) -> str:
    """Return SQL that unnests parsed responses into one row per entry, with a 1-based position."""
    return f"""
        SELECT * EXCLUDE (body, document, items, result, entries),
            json_extract_string(result, '$.boxofficeType') AS header_boxofficeType,
            json_extract_string(result, '$.showRange') AS header_showRange,
            json_extract_string(result, '$.yearWeekTime') AS header_yearWeekTime,
            unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS position
        FROM (SELECT *, json_extract(items, '$[*]') AS entries FROM ({responses_sql}))
    """


def entry_text_sql(field: str) -> str:
    """Return SQL that extracts a field of the current entry as a string."""
    return f"json_extract_string(entry, '$.{field}')"


def entry_value_sql(feed: ChartFeed, field: str) -> str:
    """Return SQL that casts a field of the current entry to its raw table type."""
    text_sql = entry_text_sql(field)
    data_type = feed.entry[field]
    if field == "openDt":
        return parse_compact_or_iso_date(f"trim({text_sql}, ' ')") + "::VARCHAR"
    return (
        f"nullif({text_sql}, '')"
        if data_type == TEXT
        else coerce_number(text_sql, data_type)
    )


def raw_columns_sql(feed: ChartFeed) -> str:
    """Return the select list that computes the raw table columns from the current entry."""
    columns = [
        f"nullif(header_{header}, '') AS {header.lower()}" for header in feed.headers
    ]
    columns += [
        f"{entry_value_sql(feed, field)} AS {field.lower()}" for field in feed.entry
    ]
    if feed.is_weekly:
        columns.append(
            f"{parse_range_bound('header_showRange', 1)}::VARCHAR AS startrange"
        )
        columns.append(
            f"{parse_range_bound('header_showRange', 2)}::VARCHAR AS endrange"
        )
    return ", ".join(
        [*columns, f"{parse_compact_date('target_dt')}::VARCHAR AS load_dt"]
    )


def all_chart_rows_sql(feed: ChartFeed) -> str:
    """Return SQL for the typed entries of all accepted responses, including response columns."""
    return f"SELECT *, {raw_columns_sql(feed)} FROM ({unnest_entries_sql(accepted_charts_sql(feed))})"


def latest_chart_rows_sql(feed: ChartFeed) -> str:
    """Return SQL for the typed entries of the latest accepted response per request."""
    week_mode_filter = f"week_gb = '{feed.week_mode}'" if feed.is_weekly else "true"
    latest_responses_sql = f"""
        SELECT * FROM ({accepted_charts_sql(feed)}) WHERE {week_mode_filter}
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_FIRST}) = 1
    """
    return f"SELECT {raw_columns_sql(feed)} FROM ({unnest_entries_sql(latest_responses_sql)})"


MOVIE_OCCURRENCES = f"""
    SELECT response_id, target_dt, fetched_at, position, {entry_text_sql("movieCd")} AS movie_cd FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS position FROM (
            SELECT response_id, target_dt, fetched_at, json_extract(
                {json_object("body")}, '$.boxOfficeResult.dailyBoxOfficeList[*]') AS entries
            FROM daily_responses WHERE http_status < 400
        )
    ) WHERE movie_cd <> ''
"""

FIRST_SEEN_KEYS = f"""
    SELECT movie_cd, target_dt AS first_target_dt, response_id AS first_response_id,
        position AS first_position, count(*) OVER (PARTITION BY movie_cd) AS sightings
    FROM ({MOVIE_OCCURRENCES})
    QUALIFY row_number() OVER (PARTITION BY movie_cd ORDER BY target_dt, response_id, position) = 1
"""

DISCOVER_MOVIE_CODES = f"""
    SELECT *, movie_cd NOT IN (SELECT moviecd FROM movie_details) AS is_new FROM ({FIRST_SEEN_KEYS})
"""

VALIDATED_DETAILS = f"""
    SELECT *, json_extract(document, '$.movieInfoResult.movieInfo') AS info, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(info) IS DISTINCT FROM 'OBJECT' THEN 'no_info'
        WHEN len(json_keys(info)) = 0 THEN 'empty_info'
    END AS reason
    FROM (SELECT *, {json_object("body")} AS document FROM detail_responses)
"""

ACCEPTED_DETAILS = f"SELECT * FROM ({VALIDATED_DETAILS}) WHERE reason IS NULL"


def _typed_list_sql(json_sql: str, name: str) -> str:
    field = DETAIL_ARRAY_FIELDS[name]
    element = f"struct_pack({field} := json_extract_string(item, '$.{field}'))"
    return f"""list_transform(
        coalesce(json_extract({json_sql}, '$[*]'), []),
        lambda item: CASE WHEN json_type(item) = 'OBJECT' THEN {element} END)"""


INFO_FIELDS = ", ".join(
    [
        f"json_extract_string(info, '$.{field}') AS {field.lower()}"
        for field in DETAIL_COLUMN_WIDTHS
    ]
    + [
        _typed_list_sql(f"json_extract(info, '$.{name}')", name) + f" AS {name}"
        for name in DETAIL_ARRAY_FIELDS
    ]
)

LATEST_DOCUMENTS = f"""
    SELECT * EXCLUDE (movie_cd) REPLACE (movie_cd AS moviecd, actors[:10] AS actors) FROM (
        SELECT movie_cd, {INFO_FIELDS} FROM ({ACCEPTED_DETAILS})
        QUALIFY row_number() OVER (PARTITION BY movie_cd ORDER BY {NEWEST_FIRST}) = 1
    )
"""

TRUNCATED_DETAIL_COLUMNS = ", ".join(
    [
        f"{truncate_to_bytes(field, width)} AS {field.lower()}"
        for field, width in DETAIL_COLUMN_WIDTHS.items()
    ]
    + list(DETAIL_ARRAY_FIELDS)
)


def _case_insensitive_field_sql(field: str) -> str:
    key = f"list_filter(json_keys(document), lambda key: lower(key) = '{field.lower()}')[1]"
    return f"json_extract(document, '$.' || {key})"


_PARSED_FIELDS = ", ".join(
    [
        f"json_extract_string({_case_insensitive_field_sql(field)}, '$') AS {field.lower()}"
        for field in DETAIL_COLUMN_WIDTHS
    ]
    + [
        f"{_typed_list_sql(_case_insensitive_field_sql(name), name)} AS {name}"
        for name in DETAIL_ARRAY_FIELDS
    ]
)

PARSED_DOCUMENTS = f"""
    SELECT url, {_PARSED_FIELDS}
    FROM (SELECT url, {json_object("file_text")} AS document FROM detail_files)
"""

_MANIFESTS = f"""
    SELECT manifest_id, items, {is_list_of_objects("items")} AS readable FROM (
        SELECT manifest_id, json_extract({json_object("file_text")}, '$.entries') AS items
        FROM load_manifests
    )
"""

MANIFEST_LISTINGS = f"""
    SELECT manifest_id, {entry_text_sql("url")} AS url, {entry_text_sql("mandatory")} = 'true' AS mandatory
    FROM (
        SELECT manifest_id, unnest(json_extract(items, '$[*]')) AS entry
        FROM ({_MANIFESTS}) WHERE readable
    ) WHERE url IS NOT NULL
"""

MANIFEST_AUDIT = f"""
    SELECT manifest_id,
        if(readable, count(DISTINCT listing.url), NULL) AS listed,
        if(readable, count(DISTINCT listing.url) FILTER (file.url IS NULL), NULL) AS missing,
        if(readable, count(DISTINCT file.url) FILTER (moviecd IS NULL), NULL) AS broken,
        CASE WHEN NOT readable THEN 'bad_manifest' WHEN listed = 0 THEN 'skipped'
            WHEN bool_or(mandatory AND file.url IS NULL) THEN 'missing_file'
            WHEN broken > 0 THEN 'bad_file' ELSE 'loaded' END AS outcome
    FROM ({_MANIFESTS}) LEFT JOIN ({MANIFEST_LISTINGS}) listing USING (manifest_id)
    LEFT JOIN ({PARSED_DOCUMENTS}) file ON file.url = listing.url
    GROUP BY manifest_id, readable
"""

LATEST_FILE_IDS = """
    SELECT file_id FROM daily_files
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, file_id DESC) = 1
"""

_CSV_RECORDS = r"""
    SELECT file_id, target_dt, record_no,
        CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 0 THEN list_transform(
            regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
            lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        ) END AS cells
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS record_no FROM (
            SELECT file_id, target_dt, list_filter(list_transform(
                regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*(?:"|$)|[^"\n])+'),
                lambda text: regexp_replace(text, '\r$', '')
            ), lambda text: text <> '')[2:] AS lines
            FROM daily_files
        )
    )
"""


def _cell_error_sql(position: int, field: StructField) -> str:
    cell = f"cells[{position}]"
    if field.dataType == TEXT:
        error_cases = f"WHEN strlen({cell}) > {get_chart_column_width(field.name)} THEN 'too_long'"
    else:
        fraction_pattern = (
            r"(\.\d+)?" if isinstance(field.dataType, DecimalType) else ""
        )
        error_cases = rf"""
            WHEN NOT regexp_full_match({cell}, '[+-]?\d+{fraction_pattern}') THEN 'not_numeric'
            WHEN {cell} IS NOT NULL AND TRY_CAST({cell} AS {field.dataType.simpleString()}) IS NULL
            THEN 'out_of_range'"""
    return f"{{column_name: '{field.name}', raw_value: {cell}, reason: CASE {error_cases} END}}"


_CELL_ERRORS = ", ".join(
    _cell_error_sql(*column) for column in enumerate(DAILY_BOXOFFICE, 1)
)

CSV_ERRORS = f"""
    SELECT * FROM (
        SELECT target_dt, file_id, record_no, unnest(
            CASE WHEN len(cells) = {len(DAILY_BOXOFFICE)} THEN [{_CELL_ERRORS}]
            ELSE [{{column_name: '*', raw_value: NULL, reason: 'field_count'}}] END,
            recursive := true)
        FROM ({_CSV_RECORDS})
    ) WHERE reason IS NOT NULL
"""

_TYPED_CELLS = ", ".join(
    f"TRY_CAST(cells[{position}] AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(DAILY_BOXOFFICE[:-1], 1)
)

CSV_ROWS = f"""
    SELECT {_TYPED_CELLS}, {parse_compact_date("target_dt")}::VARCHAR AS load_dt, file_id
    FROM ({_CSV_RECORDS})
"""

RUN_TARGET_DAYS = """
    SELECT *, timezone('Asia/Seoul', coalesce(data_interval_end, execution_date))::DATE - 1 AS day
    FROM job_runs
"""

REQUEST_CALENDAR = f"""
    SELECT run_id, job_name, strftime(day, '%Y%m%d') AS target_dt,
        CASE WHEN job_name IN ('daily_extract', 'detail_load') THEN 'targetDt=' || target_dt
            WHEN job_name = 'weekly_load' THEN 'targetDt=' || target_dt || '&weekGb=0'
        END AS request_query,
        CASE job_name WHEN 'daily_extract' THEN 'staging/daily_'
            WHEN 'weekly_load' THEN 'staging/weekly_' END || target_dt || '.csv' AS staging_key,
        CASE WHEN job_name IN ('daily_extract', 'daily_load') THEN 'daily/daily_'
            WHEN job_name = 'weekly_load' THEN 'weekly/weekly_'
        END || target_dt || '.csv' AS object_key
    FROM ({RUN_TARGET_DAYS})
"""

BACKFILL_REQUEST_PLAN = f"""
    WITH runs AS ({RUN_TARGET_DAYS}), days AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM runs
    ), gaps AS (
        SELECT 'daily' AS feed, 'daily_extract' AS job_name, day FROM days
        ANTI JOIN daily_boxoffice ON left(showrange, 8) = strftime(day, '%Y%m%d')
        UNION ALL
        SELECT 'weekly', 'weekly_load', day FROM days
        ANTI JOIN weekly_boxoffice ON yearweektime = strftime(day, '%G%V') WHERE isodow(day) = 7
    )
    SELECT feed, strftime(day, '%Y%m%d') AS target_dt, strftime(day, '%G%V') AS year_week_time,
        count(run_id) AS runs
    FROM gaps LEFT JOIN runs USING (job_name, day) GROUP BY feed, day
"""
