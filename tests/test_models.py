"""Tests for the staging models and star schema, using cases small enough to verify by hand."""

from datetime import date

from reelmart.models import current, marts, staging
from tests.rows import daily_row, frame, movie, values, weekly_row


def _build_movie_dimension(spark, *movies):
    return marts.build_movie_dimension(
        staging.stage_movie_info(frame(spark, "movie_details", *movies))
    )


def _build_daily_chart(spark, *rows):
    return staging.stage_daily_chart(frame(spark, "daily_boxoffice", *rows))


def test_builds_daily_fact_from_raw_rows(spark):
    chart_df = _build_daily_chart(
        spark,
        daily_row("001", movienm="Alpha", salesamt=100),
        daily_row("001", movienm="Alpha", salesamt=90, load_dt="2025-10-02"),
        *[daily_row("002", salesamt=50)] * 2,
        daily_row("003", movienm="Gamma", salesamt=10),
    )
    dim_df = _build_movie_dimension(
        spark,
        *[
            movie(
                "001",
                movienm="Alpha II",
                genres=["Drama", "Comedy"],
                nations=["KR", "FR"],
            )
        ]
        * 2,
        movie("002", movienm="Beta", genres=[], nations=["US"]),
        movie("004", movienm="Delta", genres=["Action"]),
    )
    fact_df = marts.daily_fact(chart_df, dim_df)
    assert values(fact_df, "dt") == [date(2025, 10, 1)] * 3
    assert values(
        fact_df, "movie_cd", "movie_nm", "sales_amt", "genre_nm", "nation_nm"
    ) == [
        ("001", "Alpha", 90, "Drama", "KR"),
        ("002", "Beta", 50, None, "US"),
        ("003", "Gamma", 10, None, None),
    ]


def test_deduplication_orders_by_parsed_load_date_and_breaks_ties_on_other_columns(
    spark,
):
    chart_df = _build_daily_chart(
        spark,
        daily_row("spelling", load_dt="20251001", salesamt=9),
        daily_row("spelling", load_dt="2025-10-02", salesamt=1),
        daily_row("spelling", load_dt="NaT", salesamt=99),
        *(daily_row("tie", salesamt=amount) for amount in (5, None, 7)),
    )
    assert values(chart_df, "movie_cd", "sales_amt") == [("spelling", 1), ("tie", 7)]


def test_staging_keeps_date_format_variants_and_current_chart_deduplicates_them(spark):
    rows = [
        daily_row("1", audicnt=1),
        daily_row("1", showrange="20251001", audicnt=2),
        daily_row(None),
    ]
    raw_df = frame(spark, "daily_boxoffice", *rows)
    assert staging.stage_daily_chart(raw_df).count() == 3
    assert values(current.current_daily(raw_df, "audi_cnt")) == [
        (date(2025, 10, 1), "1", 1)
    ]


def test_conflicting_details_fan_out_fact_rows(spark):
    dim_df = _build_movie_dimension(
        spark, movie("1", actors=["a"]), movie("1", actors=["b"], movienm="B")
    )
    fact_df = marts.daily_fact(
        _build_daily_chart(spark, daily_row("1", movienm="")), dim_df
    )
    assert values(fact_df, "movie_nm") == ["", ""]


def test_extracts_primary_genre_from_long_array(spark):
    dim_df = _build_movie_dimension(
        spark, movie("1", genres=[f"genre {i}" for i in range(60)])
    )
    assert values(dim_df, "genre_nm") == ["genre 0"]


def test_movie_missing_from_later_weekly_load_is_retained(spark):
    raw_df = frame(
        spark,
        "weekly_boxoffice",
        weekly_row("dropped", load_dt="20251004", rank=1),
        weekly_row("risen", load_dt="20251004", rank=2),
        weekly_row("risen", load_dt="20251005", rank=1),
    )
    fact_df = marts.weekly_fact(
        staging.stage_weekly_chart(raw_df), _build_movie_dimension(spark)
    )
    thursday = date(2025, 10, 2)
    assert values(fact_df, "movie_cd", "rank", "week_center_dt") == [
        ("dropped", 1, thursday),
        ("risen", 1, thursday),
    ]
