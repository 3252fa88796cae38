"""Staging models: raw tables renamed to snake_case, cast to proper types and deduplicated.

They are published as persistent views, so each is defined once as SQL over a named source. The
DataFrame functions run the same SQL.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.functions.dates import chart_day, compact_date, either_date, iso_date
from reelmart.functions.numbers import padded_integer
from reelmart.schemas import (
    DAILY_ENTRY,
    DAILY_RECORD,
    DETAIL_ARRAY_FIELDS,
    MOVIE_DETAILS,
    WEEKLY_RECORD,
    Fields,
    raw_fields,
    snake_case,
)

_ENTRY_COLUMNS = {
    **{snake_case(field): field.lower() for field in DAILY_ENTRY},
    "open_dt": iso_date.sql("trim(opendt)"),
}


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def _latest_loads_sql(
    source: str, fields: Fields, period: str, columns: dict[str, str]
) -> str:
    """Build SQL for the latest load per period and movie, with deterministic tie-breaking."""
    tiebreakers = [
        col for col in raw_fields(fields) if col not in (period, "moviecd", "load_dt")
    ]
    order = ", ".join(f"{col} DESC NULLS LAST" for col in ["loaded_on", *tiebreakers])
    return f"""
        SELECT {_select_list(columns)}, loaded_on AS load_dt
        FROM (
            SELECT *, row_number() OVER (PARTITION BY moviecd, {period} ORDER BY {order}) AS recency
            FROM (SELECT *, {either_date.sql("load_dt")} AS loaded_on FROM {source})
        )
        WHERE recency = 1
    """


def daily_chart_sql(source: str) -> str:
    """Build SQL for the typed daily chart, with one row per date range string and movie."""
    columns = {
        "show_range": "showrange",
        "dt": chart_day.sql("showrange"),
        **_ENTRY_COLUMNS,
    }
    return _latest_loads_sql(source, DAILY_RECORD, "showrange", columns)


def weekly_chart_sql(source: str) -> str:
    """Build SQL for the typed weekly chart with week bounds, one row per week key and movie."""
    columns = {
        "show_range": "showrange",
        "year_week_time": "yearweektime",
        **_ENTRY_COLUMNS,
        "start_range": iso_date.sql("trim(startrange)"),
        "end_range": iso_date.sql("trim(endrange)"),
    }
    return _latest_loads_sql(source, WEEKLY_RECORD, "yearweektime", columns)


def movie_info_sql(source: str) -> str:
    """Build SQL for typed movie details with the primary nation and genre.

    Only exact duplicates are removed, before casting, so conflicting rows for a code are all kept.
    """
    columns = {
        "movie_cd": "moviecd",
        "movie_nm": "movienm",
        "movie_nm_en": "movienmen",
        "movie_nm_og": "movienmog",
        "prdt_year": padded_integer.sql("prdtyear"),
        "show_tm": padded_integer.sql("showtm"),
        "open_dt": compact_date.sql("opendt"),
        "prdt_stat_nm": "prdtstatnm",
        "type_nm": "typenm",
        **{name: name for name in DETAIL_ARRAY_FIELDS},
        "nation_nm": "get(nations, 0).nationNm",
        "genre_nm": "get(genres, 0).genreNm",
    }
    return f"""
        SELECT {_select_list(columns)}
        FROM (SELECT DISTINCT {", ".join(MOVIE_DETAILS.names)} FROM {source})
    """


def _apply_model_sql(build_sql: Callable[[str], str], raw_df: DataFrame) -> DataFrame:
    # Spark binds the DataFrame with Python string formatting, so regex braces must be escaped.
    query = build_sql("source").replace("{", "{{").replace("}", "}}")
    return raw_df.sparkSession.sql(
        "WITH source AS (SELECT * FROM {raw}) " + query, raw=raw_df
    )


def stage_daily_chart(raw_df: DataFrame) -> DataFrame:
    """Apply :func:`daily_chart_sql` to raw daily rows."""
    return _apply_model_sql(daily_chart_sql, raw_df)


def stage_weekly_chart(raw_df: DataFrame) -> DataFrame:
    """Apply :func:`weekly_chart_sql` to raw weekly rows."""
    return _apply_model_sql(weekly_chart_sql, raw_df)


def stage_movie_info(raw_df: DataFrame) -> DataFrame:
    """Apply :func:`movie_info_sql` to raw movie details."""
    return _apply_model_sql(movie_info_sql, raw_df)
