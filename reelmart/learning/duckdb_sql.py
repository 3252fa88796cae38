"""DuckDB reference queries used in tests to verify the examples that the models score."""

from reelmart.models.duckdb_sql import CURRENT_DAILY

OPENING_WEEKS = f"""
    SELECT movie_cd, first_dt, sum(audience)::BIGINT AS total,
        [sum(audience * (week = 0)::INT), sum(audience * (week = 1)::INT),
            sum(audience * (week = 2)::INT), sum(audience * (week = 3)::INT)]::BIGINT[] AS weeks
    FROM (
        SELECT movie_cd, greatest(audi_cnt, 0) AS audience, max(dt) OVER () AS latest,
            min(dt) OVER (PARTITION BY movie_cd) AS first_dt, (dt - first_dt) // 7 AS week
        FROM ({CURRENT_DAILY})
    ) WHERE week < 4 AND first_dt + 27 <= latest GROUP BY movie_cd, first_dt
"""

FOUR_WEEK_EXAMPLES = f"""
    SELECT movie_cd, first_dt, weeks[1] AS week1_audi, total AS actual_audi
    FROM ({OPENING_WEEKS}) WHERE first_dt >= DATE '2026-01-19'
"""

FOUR_WEEK_MULTIPLE = f"""
    SELECT sum(total) / sum(weeks[1]) FROM ({OPENING_WEEKS}) WHERE first_dt + 27 < DATE '2026-01-19'
"""

RUN_SHAPES = f"""
    SELECT movie_cd, weeks[1] / total AS share1, weeks[2] / total AS share2,
        weeks[3] / total AS share3, weeks[4] / total AS share4
    FROM ({OPENING_WEEKS}) WHERE total > 0
"""

NEXT_DAY_EXAMPLES = f"""
    WITH chart AS (SELECT * FROM ({CURRENT_DAILY}) WHERE audi_cnt >= 0)
    SELECT now.dt, now.movie_cd, now.audi_cnt, next.audi_cnt AS actual_next
    FROM chart now LEFT JOIN chart next ON next.movie_cd = now.movie_cd AND next.dt = now.dt + 1
    WHERE now.dt >= DATE '2026-02-01'
"""

DROPOUT_EXAMPLES = f"""
    WITH weeks AS (
        SELECT DISTINCT date_trunc('week', dt)::DATE AS week_start, movie_cd FROM ({CURRENT_DAILY})
    )
    SELECT now.*, next.movie_cd IS NULL AS dropped
    FROM weeks now LEFT JOIN weeks next
        ON next.movie_cd = now.movie_cd AND next.week_start = now.week_start + 7
    WHERE now.week_start >= DATE '2026-02-02'
        AND now.week_start < (SELECT max(week_start) FROM weeks)
"""
