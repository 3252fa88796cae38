"""DuckDB reference queries that define the expected model output for tests."""

from reelmart.functions.duckdb_sql import (
    parse_compact_date,
    truncate_to_bytes,
    parse_compact_or_iso_date,
    parse_iso_date,
    parse_padded_integer,
)
from reelmart.schemas import DAILY_RECORD, MEASURES, WEEKLY_RECORD, Fields, snake_case

MEASURE_LIST = ", ".join(MEASURES)


def _snake_case_select_list(fields: Fields) -> str:
    return ", ".join(
        f"{name} AS {snake_case(name)}" for name in fields if name != "load_dt"
    )


def _latest_first_order(fields: Fields) -> str:
    return ", ".join(
        f"{snake_case(name)} DESC NULLS LAST" for name in ["load_dt", *fields]
    )


DAILY_ORDER = _latest_first_order(DAILY_RECORD)
WEEKLY_ORDER = _latest_first_order(WEEKLY_RECORD)

DAILY_LOADS = f"""
    SELECT {_snake_case_select_list(DAILY_RECORD)}, {parse_compact_or_iso_date("raw.load_dt")} AS load_dt,
        {parse_compact_date("left(showrange, 8)")} AS dt
    FROM daily_boxoffice raw
"""

WEEKLY_LOADS = f"""
    SELECT {_snake_case_select_list(WEEKLY_RECORD)}, {parse_compact_or_iso_date("raw.load_dt")} AS load_dt
    FROM weekly_boxoffice raw
"""

CURRENT_DAILY = f"""
    SELECT * FROM ({DAILY_LOADS}) WHERE dt IS NOT NULL AND movie_cd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, movie_cd ORDER BY {DAILY_ORDER}) = 1
"""

CURRENT_WEEKLY = f"""
    SELECT * FROM ({WEEKLY_LOADS}) WHERE year_week_time IS NOT NULL AND movie_cd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year_week_time, movie_cd ORDER BY {WEEKLY_ORDER}) = 1
"""

MOVIE_PROFILES = f"""
    SELECT moviecd AS movie_cd, min(movienm) AS stored_nm, min(genres[1].genreNm) AS genre_nm,
        min(nations[1].nationNm) AS nation_nm, min({parse_compact_date("opendt")}) AS released
    FROM movie_details GROUP BY moviecd
"""

MOVIE_TRAITS = """
    SELECT DISTINCT moviecd AS movie_cd, kind, trim(name, ' ') AS name FROM (
        SELECT moviecd, 'director' AS kind, unnest(directors).peopleNm AS name FROM movie_details
        UNION ALL SELECT moviecd, 'actor', unnest(actors).peopleNm FROM movie_details
        UNION ALL SELECT moviecd, 'genre', unnest(genres).genreNm FROM movie_details
        UNION ALL SELECT moviecd, 'nation', unnest(nations).nationNm FROM movie_details
    ) WHERE trim(name, ' ') <> ''
"""

MOVIE_PEOPLE = f"""
    SELECT DISTINCT movie_cd, name AS person_nm FROM ({MOVIE_TRAITS})
    WHERE kind IN ('director', 'actor')
"""

_STAGED_ENTRY = f"""
    rnum, rank, rank_inten, rank_old_and_new, movie_cd, movie_nm,
    {parse_iso_date("trim(open_dt, ' ')")} AS open_dt,
    sales_amt, sales_share, sales_inten, sales_change, sales_acc,
    audi_cnt, audi_inten, audi_change, audi_acc, scrn_cnt, show_cnt
"""


def staged_daily(condition: str = "true") -> str:
    """Build the daily staging query over the loads that match ``condition``."""
    return f"""
        SELECT show_range, dt, {_STAGED_ENTRY}, load_dt FROM (
            SELECT * FROM ({DAILY_LOADS}) WHERE {condition}
            QUALIFY row_number() OVER (PARTITION BY show_range, movie_cd ORDER BY {DAILY_ORDER}) = 1
        )
    """


def staged_weekly(condition: str = "true") -> str:
    """Build the weekly staging query over the loads that match ``condition``."""
    return f"""
        SELECT show_range, year_week_time, {_STAGED_ENTRY},
            {parse_iso_date("trim(start_range, ' ')")} AS start_range,
            {parse_iso_date("trim(end_range, ' ')")} AS end_range, load_dt
        FROM (
            SELECT * FROM ({WEEKLY_LOADS}) WHERE {condition}
            QUALIFY row_number() OVER (
                PARTITION BY year_week_time, movie_cd ORDER BY {WEEKLY_ORDER}) = 1
        )
    """


STG_DAILY_BOXOFFICE = staged_daily()

STG_WEEKLY_BOXOFFICE = staged_weekly()

STG_MOVIE_INFO = f"""
    SELECT moviecd AS movie_cd, movienm AS movie_nm, movienmen AS movie_nm_en,
        movienmog AS movie_nm_og, {parse_padded_integer("prdtyear")} AS prdt_year,
        {parse_padded_integer("showtm")} AS show_tm, {parse_compact_date("opendt")} AS open_dt,
        prdtstatnm AS prdt_stat_nm, typenm AS type_nm, nations, genres, directors, actors,
        nations[1].nationNm AS nation_nm, genres[1].genreNm AS genre_nm
    FROM (SELECT DISTINCT * FROM movie_details)
"""

DIM_MOVIE = f"""
    SELECT movie_cd, movie_nm, movie_nm_en, prdt_year, show_tm, open_dt, prdt_stat_nm, type_nm,
        genre_nm, nation_nm
    FROM ({STG_MOVIE_INFO})
"""


def daily_fact(staging_sql: str) -> str:
    """Build the daily fact query from a staging query."""
    return f"""
        SELECT dt, movie_cd, coalesce(chart.movie_nm, movie.movie_nm) AS movie_nm, {MEASURE_LIST},
            genre_nm, nation_nm
        FROM ({staging_sql}) chart LEFT JOIN ({DIM_MOVIE}) movie USING (movie_cd)
    """


def weekly_fact(staging_sql: str) -> str:
    """Build the weekly fact query from a staging query."""
    return f"""
        SELECT year_week_time, movie_cd, coalesce(chart.movie_nm, movie.movie_nm) AS movie_nm,
            start_range AS week_start_dt, end_range AS week_end_dt,
            start_range + 3 AS week_center_dt, {MEASURE_LIST}, genre_nm, nation_nm
        FROM ({staging_sql}) chart LEFT JOIN ({DIM_MOVIE}) movie USING (movie_cd)
    """


FACT_DAILY_MOVIE_STATS = daily_fact(STG_DAILY_BOXOFFICE)

FACT_WEEKLY_MOVIE_STATS = weekly_fact(STG_WEEKLY_BOXOFFICE)

MOVIE_LISTS_AS_JSON = f"""
    SELECT movie_cd, {truncate_to_bytes("nations", 500)} AS nations_json,
        {truncate_to_bytes("genres", 500)} AS genres_json,
        coalesce(strlen(nations) > 500 OR strlen(genres) > 500, false) AS was_cut
    FROM (
        SELECT DISTINCT moviecd AS movie_cd, to_json(nations)::VARCHAR AS nations,
            to_json(genres)::VARCHAR AS genres
        FROM movie_details
    )
"""
