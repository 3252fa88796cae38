"""What the reports must return, stated in DuckDB SQL for the tests to compare with.

These take the plainest way, pairing up rows where the reports must not.
"""

from reelmart.feeds.charts import WEEKLY
from reelmart.feeds.duckdb_sql import NEWEST_FIRST, all_chart_rows_sql
from reelmart.functions.duckdb_sql import safe_divide
from reelmart.models.duckdb_sql import (
    CURRENT_DAILY,
    CURRENT_WEEKLY,
    MOVIE_PEOPLE,
    MOVIE_PROFILES,
    MOVIE_TRAITS,
)

PROFILED_DAILY = f"""
    SELECT *, date_trunc('month', dt)::DATE AS month_start, dt - released AS age
    FROM ({CURRENT_DAILY}) LEFT JOIN ({MOVIE_PROFILES}) USING (movie_cd)
"""

_MOVIE_TOTALS = f"""
    SELECT movie_cd, count(*) AS days, sum(sales_amt) AS sales, sum(audi_cnt) AS audience
    FROM ({CURRENT_DAILY}) GROUP BY movie_cd
"""

DAILY_MARKET_TREND = f"""
    WITH days AS (
        SELECT dt, count(*) AS movies, sum(sales_amt)::BIGINT AS sales_amt,
            sum(audi_cnt)::BIGINT AS audi_cnt, sum(show_cnt)::BIGINT AS show_cnt
        FROM ({CURRENT_DAILY}) GROUP BY dt
    )
    SELECT *, {safe_divide("sales_amt", "audi_cnt")} AS ticket_price,
        (SELECT avg(audi_cnt) FROM days WHERE dt BETWEEN day.dt - 6 AND day.dt) AS audi_avg_7d,
        {safe_divide("sales_amt", "(SELECT sales_amt FROM days WHERE dt = day.dt - 7)")}
            AS sales_vs_last_week
    FROM days day
"""

MARKET_CONCENTRATION = f"""
    SELECT dt, max(share) AS top1_share, list_sum(max(share, 3)) AS top3_share,
        sum(share * share) AS sales_hhi,
        first(movie_cd ORDER BY shows DESC, movie_cd) AS most_shown_cd,
        {safe_divide("max(shows)", "sum(shows)")} AS most_shown_share
    FROM (
        SELECT dt, movie_cd, greatest(show_cnt, 0) AS shows, greatest(sales_amt, 0) AS sales,
            {safe_divide("sales", "sum(sales) OVER (PARTITION BY dt)")} AS share
        FROM ({CURRENT_DAILY})
    ) GROUP BY dt
"""

NUMBER_ONE_REIGNS = f"""
    WITH leaders AS (
        SELECT * FROM ({CURRENT_DAILY}) WHERE rank IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY dt ORDER BY rank, audi_cnt DESC NULLS LAST, movie_cd) = 1
    ), takeovers AS (
        SELECT *, movie_cd IS DISTINCT FROM lag(movie_cd) OVER (ORDER BY dt) AS took_over
        FROM leaders
    )
    SELECT min(dt) AS start_dt, max(dt) AS end_dt, movie_cd, count(*) AS days_on_top,
        sum(audi_cnt)::BIGINT AS audi_cnt, lead(movie_cd) OVER (ORDER BY spell) AS successor_cd
    FROM (SELECT *, sum(took_over::INT) OVER (ORDER BY dt) AS spell FROM takeovers)
    GROUP BY spell, movie_cd
"""

CHART_RANK_REBUILD = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER (PARTITION BY dt ORDER BY audi_cnt DESC NULLS LAST))::INT AS place,
            dt = min(dt) OVER (PARTITION BY movie_cd) AS is_new,
            100 * {safe_divide("sales_amt", "sum(sales_amt) OVER (PARTITION BY dt)")} AS sales_pct
        FROM ({CURRENT_DAILY})
    )
    SELECT now.dt, now.movie_cd, now.rank AS reported_rank, now.place AS chart_rank,
        eve.place - now.place AS rank_gain, now.is_new, now.sales_pct
    FROM ranked now LEFT JOIN ranked eve ON eve.movie_cd = now.movie_cd AND eve.dt = now.dt - 1
"""

RANK_TRANSITIONS = f"""
    WITH calendar AS (
        SELECT strftime(DATE '1900-01-01' + 7 * week::INT, '%G%V') AS year_week_time, week
        FROM range(20000) weeks(week)
    ), placed AS (
        SELECT week, movie_cd,
            CASE WHEN coalesce(rank, 0) < 1 THEN 'unranked' WHEN rank = 1 THEN '1'
            WHEN rank < 4 THEN '2-3' WHEN rank < 11 THEN '4-10' WHEN rank < 51 THEN '11-50'
            ELSE '51+' END AS band
        FROM ({CURRENT_WEEKLY}) JOIN calendar USING (year_week_time)
    )
    SELECT coalesce(earlier.band, 'out') AS from_band, coalesce(later.band, 'out') AS to_band,
        count(*) AS moves, moves / sum(moves) OVER (PARTITION BY from_band) AS probability
    FROM placed earlier
    FULL JOIN (SELECT * REPLACE (week - 1 AS week) FROM placed) later USING (week, movie_cd)
    WHERE week IN (SELECT week FROM placed) AND week + 1 IN (SELECT week FROM placed)
    GROUP BY from_band, to_band
"""

WEEKEND_SHARE = f"""
    SELECT yearweektime AS year_week_time, moviecd AS movie_cd,
        max(audicnt) FILTER (week_gb = '0') AS week_audi,
        max(audicnt) FILTER (week_gb = '1') AS weekend_audi,
        max(audicnt) FILTER (week_gb = '2') AS weekday_audi,
        {safe_divide("weekend_audi", "week_audi")} AS weekend_ratio
    FROM (
        SELECT * FROM ({all_chart_rows_sql(WEEKLY)})
        WHERE week_gb IN ('0', '1', '2') AND yearweektime IS NOT NULL AND moviecd IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY week_gb, yearweektime, moviecd
            ORDER BY target_dt DESC, {NEWEST_FIRST}, position DESC) = 1
    ) GROUP BY yearweektime, moviecd
"""

MONTHLY_TOP_MOVIES = f"""
    SELECT month_start, genre_nm, (row_number() OVER (PARTITION BY month_start, genre_nm
            ORDER BY sum(sales_amt) DESC NULLS LAST, movie_cd))::INT AS place,
        movie_cd, sum(sales_amt)::BIGINT AS sales_amt, sum(audi_cnt)::BIGINT AS audi_cnt,
        count(*) AS chart_days
    FROM ({PROFILED_DAILY}) GROUP BY month_start, genre_nm, movie_cd QUALIFY place <= 10
"""

GENRE_NATION_CUBE = f"""
    SELECT grouping(month_start, genre_nm, nation_nm)::INT AS rolled_up,
        month_start, genre_nm, nation_nm, count(DISTINCT movie_cd) AS movies,
        sum(sales_amt)::BIGINT AS sales_amt, sum(audi_cnt)::BIGINT AS audi_cnt,
        sum(show_cnt)::BIGINT AS show_cnt,
        {safe_divide("sum(audi_cnt)", "sum(show_cnt)")} AS audi_per_show
    FROM ({PROFILED_DAILY}) GROUP BY CUBE (month_start, genre_nm, nation_nm) HAVING count(*) > 0
"""

WEEKLY_GENRE_SHARE = f"""
    SELECT year_week_time, genre_nm, count(*) AS movies, sum(sales / ways) AS sales_amt,
        {safe_divide("sum(sales / ways)", "max(week_sales)")} AS market_share
    FROM (
        SELECT *, count(*) OVER (PARTITION BY year_week_time, movie_cd) AS ways FROM (
            SELECT year_week_time, movie_cd, coalesce(sales_amt, 0) AS sales,
                sum(sales) OVER (PARTITION BY year_week_time) AS week_sales
            FROM ({CURRENT_WEEKLY})
        ) LEFT JOIN (
            SELECT DISTINCT * FROM (
                SELECT moviecd AS movie_cd, unnest(genres).genreNm AS genre_nm FROM movie_details
            ) WHERE genre_nm <> ''
        ) USING (movie_cd)
    ) GROUP BY year_week_time, genre_nm
"""

WEEKDAY_SEASONALITY = f"""
    WITH chart AS ({PROFILED_DAILY}), genres AS (
        SELECT genre_nm AS genre, coalesce(sum(audi_cnt), 0) / count(DISTINCT dt) AS mean
        FROM chart GROUP BY genre_nm
    )
    SELECT genre_nm, isodow(dt)::INT AS iso_weekday, count(DISTINCT dt) AS chart_days,
        coalesce(sum(audi_cnt), 0)::BIGINT AS audi_cnt,
        coalesce(sum(audi_cnt), 0) / chart_days AS audi_per_day,
        {safe_divide("audi_per_day", "max(mean)")} AS weekday_index
    FROM chart JOIN genres ON genre IS NOT DISTINCT FROM genre_nm GROUP BY genre_nm, iso_weekday
"""

AUDIENCE_DECAY_CURVE = f"""
    WITH weeks AS (
        SELECT movie_cd, genre_nm, (age // 7 + 1)::INT AS week_no,
            coalesce(sum(audi_cnt), 0) AS audience
        FROM ({PROFILED_DAILY}) WHERE age >= 0 GROUP BY ALL
    )
    SELECT genre_nm, week_no, count(*) AS movies, avg(audience / opening) AS mean_retention,
        median(audience / opening) AS median_retention
    FROM weeks JOIN (
        SELECT movie_cd, audience AS opening FROM weeks WHERE week_no = 1 AND audience > 0
    ) USING (movie_cd) GROUP BY genre_nm, week_no
"""

MOVIE_LIFETIME_SUMMARY = f"""
    SELECT movie_cd, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS chart_days,
        sum(sales_amt)::BIGINT AS sales_amt, sum(audi_cnt)::BIGINT AS audi_cnt,
        min(rank) AS best_rank, max(scrn_cnt) AS max_screens,
        first(dt ORDER BY audi_cnt DESC, dt) FILTER (audi_cnt IS NOT NULL) AS peak_dt,
        last(sales_acc ORDER BY dt) FILTER (sales_acc IS NOT NULL) AS sales_acc,
        last(audi_acc ORDER BY dt) FILTER (audi_acc IS NOT NULL) AS audi_acc
    FROM ({CURRENT_DAILY}) GROUP BY movie_cd
"""

OPENING_WEEK_PERFORMANCE = f"""
    WITH chart AS ({PROFILED_DAILY})
    SELECT movie_cd, released AS open_dt,
        coalesce(sum(audi_cnt) FILTER (age < 0), 0)::BIGINT AS preview_audi,
        coalesce(sum(audi_cnt) FILTER (age = 0), 0)::BIGINT AS opening_day_audi,
        coalesce(sum(audi_cnt) FILTER (age BETWEEN 0 AND 6), 0)::BIGINT AS week1_audi,
        coalesce(sum(audi_cnt) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS week2_audi,
        coalesce(sum(audi_cnt), 0)::BIGINT AS total_audi,
        {safe_divide("week2_audi", "week1_audi")} AS second_week_hold,
        {safe_divide("total_audi", "week1_audi")} AS opening_multiple,
        released >= (SELECT min(dt) FROM chart) AND released + 13 <= (SELECT max(dt) FROM chart)
            AS fully_observed
    FROM chart WHERE released IS NOT NULL GROUP BY movie_cd, released
"""

AUDIENCE_MILESTONES = f"""
    SELECT movie_cd, milestone, min(dt) AS reached_dt, arg_min(audi_acc, dt) AS audi_acc,
        min(dt - first_dt)::INT AS days_taken,
        (rank() OVER (PARTITION BY milestone ORDER BY days_taken))::INT AS speed_rank
    FROM (
        SELECT *, min(dt) OVER (PARTITION BY movie_cd) AS first_dt,
            unnest([10000, 100000, 1000000, 10000000])::BIGINT AS milestone
        FROM ({CURRENT_DAILY})
    ) WHERE audi_acc >= milestone GROUP BY movie_cd, milestone
"""

CHART_RUNS = f"""
    SELECT movie_cd, (row_number() OVER runs)::INT AS run_no,
        min(dt) AS start_dt, max(dt) AS end_dt,
        count(*) AS chart_days, min(rank) AS best_rank, sum(audi_cnt)::BIGINT AS audi_cnt,
        (min(dt) - lag(max(dt)) OVER runs - 1)::INT AS days_away
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY dt)
            - row_number() OVER (PARTITION BY movie_cd ORDER BY dt) AS days_missed
        FROM ({CURRENT_DAILY})
    ) GROUP BY movie_cd, days_missed WINDOW runs AS (PARTITION BY movie_cd ORDER BY days_missed)
"""

MOVIE_DAILY_SERIES = f"""
    WITH chart AS ({CURRENT_DAILY})
    SELECT movie_cd, dt, chart.dt IS NOT NULL AS charted, coalesce(chart.audi_cnt, 0) AS audi_cnt,
        coalesce(sum(chart.audi_cnt) OVER (history ROWS 6 PRECEDING), 0)::BIGINT AS audi_7d,
        coalesce(sum(chart.audi_cnt) OVER history, 0)::BIGINT AS audi_running,
        last_value(chart.audi_acc IGNORE NULLS) OVER history AS audi_acc
    FROM (
        SELECT movie_cd, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
        FROM chart GROUP BY movie_cd
    ) LEFT JOIN chart USING (movie_cd, dt) WINDOW history AS (PARTITION BY movie_cd ORDER BY dt)
"""

AUDIENCE_SPIKES = f"""
    WITH chart AS ({CURRENT_DAILY})
    SELECT now.dt, now.movie_cd, now.audi_cnt, count(past.audi_cnt) AS history_days,
        max(past.audi_cnt) AS history_max, now.audi_cnt / history_max AS spike_ratio
    FROM chart now JOIN chart past
        ON past.movie_cd = now.movie_cd AND past.dt BETWEEN now.dt - 7 AND now.dt - 1
    GROUP BY now.dt, now.movie_cd, now.audi_cnt
    HAVING history_days >= 5 AND history_max > 0 AND now.audi_cnt >= 2::BIGINT * history_max
"""

RELEASE_COMPETITION = f"""
    WITH releases AS (
        SELECT movie_cd, genre_nm, released AS open_dt, coalesce(audience, 0)::BIGINT AS audi_cnt
        FROM ({MOVIE_PROFILES}) LEFT JOIN ({_MOVIE_TOTALS}) USING (movie_cd)
        WHERE genre_nm IS NOT NULL AND released IS NOT NULL
    )
    SELECT own.*, count(rival.movie_cd) AS rivals,
        coalesce(sum(rival.audi_cnt), 0)::BIGINT AS rival_audi,
        first(rival.movie_cd ORDER BY rival.audi_cnt DESC, rival.movie_cd) AS top_rival_cd
    FROM releases own LEFT JOIN releases rival ON rival.genre_nm = own.genre_nm
        AND rival.movie_cd <> own.movie_cd AND abs(rival.open_dt - own.open_dt) <= 7
    GROUP BY ALL
"""

PEOPLE_BOX_OFFICE = f"""
    SELECT name AS person_nm, kind AS credit, count(*) AS movies, count(days) AS charted_movies,
        coalesce(sum(sales), 0)::BIGINT AS sales_amt,
        coalesce(sum(audience), 0)::BIGINT AS audi_cnt,
        first(movie_cd ORDER BY coalesce(sales, 0) DESC, movie_cd) AS top_movie_cd
    FROM ({MOVIE_TRAITS}) LEFT JOIN ({_MOVIE_TOTALS}) USING (movie_cd)
    WHERE kind IN ('director', 'actor') GROUP BY name, kind
"""

COMPARABLE_MOVIES = f"""
    WITH people AS ({MOVIE_PEOPLE}), traits AS (
        SELECT movie_cd,
            list(DISTINCT if(kind IN ('director', 'actor'), 'person', kind) || '/' || name) AS names
        FROM ({MOVIE_TRAITS}) GROUP BY movie_cd
    ), scored AS (
        SELECT pair.*, len(list_intersect(own.names, other.names))::INT AS shared_traits,
            shared_traits / len(list_distinct(own.names || other.names)) AS similarity
        FROM (
            SELECT DISTINCT a.movie_cd, b.movie_cd AS other_cd
            FROM people a JOIN people b USING (person_nm) WHERE a.movie_cd <> b.movie_cd
        ) pair JOIN traits own USING (movie_cd) JOIN traits other ON other.movie_cd = other_cd
    )
    SELECT movie_cd,
        (row_number() OVER (PARTITION BY movie_cd ORDER BY similarity DESC, other_cd))::INT
            AS place,
        other_cd, shared_traits, similarity
    FROM scored QUALIFY place <= 5
"""

# Spreads the least label along the rows of a table "links" until none changes.
_MIN_LABELS_CTE = """
    labels(node, label) USING KEY (node) AS (
        SELECT DISTINCT a, a FROM links
        UNION ALL
        SELECT b, min(changed.label) FROM labels changed JOIN links ON a = changed.node
        JOIN recurring.labels known ON known.node = b WHERE changed.label < known.label GROUP BY b
    )
"""

DUPLICATE_MOVIE_GROUPS = rf"""
    WITH RECURSIVE marks AS (
        SELECT DISTINCT movie_cd, name AS director,
            regexp_replace(lower(nfc_normalize(title)), '[\s\pZ\x0B\x85]', '', 'g') AS title
        FROM (SELECT moviecd AS movie_cd, unnest([movienm, movienmen]) AS title FROM movie_details)
        JOIN ({MOVIE_TRAITS}) USING (movie_cd) WHERE kind = 'director'
    ), links AS (
        SELECT DISTINCT one.movie_cd AS a, other.movie_cd AS b
        FROM marks one JOIN marks other USING (title, director) WHERE title <> ''
    ), {_MIN_LABELS_CTE}
    SELECT moviecd AS movie_cd, coalesce(label, moviecd) AS canonical_cd,
        count(*) OVER (PARTITION BY canonical_cd) AS group_size
    FROM (SELECT DISTINCT moviecd FROM movie_details) LEFT JOIN labels ON node = moviecd
"""

COLLABORATION_GROUPS = f"""
    WITH RECURSIVE people AS ({MOVIE_PEOPLE}), links AS (
        SELECT DISTINCT one.person_nm AS a, other.person_nm AS b
        FROM people one JOIN people other USING (movie_cd)
    ), {_MIN_LABELS_CTE}
    SELECT node AS person_nm, label AS group_nm, group_people, group_movies
    FROM labels JOIN (
        SELECT label, count(DISTINCT node) AS group_people, count(DISTINCT movie_cd) AS group_movies
        FROM labels JOIN people ON person_nm = node GROUP BY label
    ) USING (label)
"""

PEOPLE_INFLUENCE = f"""
    WITH RECURSIVE people AS ({MOVIE_PEOPLE}), ties AS MATERIALIZED (
        SELECT one.person_nm AS a, other.person_nm AS b, count(*) AS weight
        FROM people one JOIN people other USING (movie_cd)
        WHERE one.person_nm <> other.person_nm GROUP BY ALL
    ), nodes AS MATERIALIZED (
        SELECT a, count(*) AS partners, sum(weight)::BIGINT AS strength, count(*) OVER () AS total
        FROM ties GROUP BY a
    ), scores(step, a, score) AS (
        SELECT 0, a, 1 / total FROM nodes
        UNION ALL
        SELECT step + 1, b, 0.15::DOUBLE / max(total) + 0.85 * sum(score * weight / strength)
        FROM scores JOIN ties USING (a) JOIN nodes USING (a) WHERE step < 20 GROUP BY step, b
    )
    SELECT a AS person_nm, partners, strength, score AS influence
    FROM scores JOIN nodes USING (a) WHERE step = 20
"""

EXACT_DISTINCT_MOVIES = f"""
    SELECT ['month_genre', 'month', 'genre', 'all'][grouping(month_start, genre_nm) + 1] AS grain,
        month_start, genre_nm, count(DISTINCT movie_cd) AS movies
    FROM ({PROFILED_DAILY}) GROUP BY CUBE (month_start, genre_nm)
"""

SORTED_AUDIENCE_PER_SHOW = f"""
    SELECT genre_nm, list_sort(list(audi_cnt / show_cnt)) AS audience_per_show
    FROM ({PROFILED_DAILY}) WHERE audi_cnt >= 0 AND show_cnt > 0 GROUP BY genre_nm
"""

WEEKLY_CHART_FROM_DAILY = f"""
    SELECT *, rank() OVER (PARTITION BY year_week_time ORDER BY audi_cnt DESC)::INT AS rank FROM (
        SELECT strftime(dt, '%G%V') AS year_week_time, movie_cd, count(*) AS chart_days,
            coalesce(sum(sales_amt), 0)::BIGINT AS sales_amt,
            coalesce(sum(audi_cnt), 0)::BIGINT AS audi_cnt,
            coalesce(sum(show_cnt), 0)::BIGINT AS show_cnt
        FROM ({CURRENT_DAILY}) GROUP BY ALL
    ) ANTI JOIN weekly_boxoffice ON year_week_time = yearweektime
"""
