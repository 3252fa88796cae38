"""Tests for building, refreshing and repairing the star schema in a warehouse."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelmart.feeds.charts import DAILY, WEEKLY
from reelmart.operators.columns import conform_to_schema
from reelmart.plans import maintenance, refresh, tables
from reelmart.plans.backfill import backfill
from reelmart.sources.warehouse import Table
from tests.rows import (
    daily_response,
    daily_row,
    detail_response,
    entry,
    frame,
    movie,
    values,
    weekly_response,
    weekly_row,
)
from tests.support import measure_shuffle_bytes


@pytest.fixture
def add_raw(spark, warehouse):
    """Publish staging views over empty raw tables; return a function to append rows by table name."""
    specs = (tables.raw_chart(DAILY), tables.raw_chart(WEEKLY), tables.MOVIE_DETAILS)
    raw_tables = {spec.name: warehouse.table(spec) for spec in specs}
    refresh.publish_staging(warehouse)
    return lambda name, *rows: raw_tables[name].append(frame(spark, name, *rows))


def test_staging_requires_raw_tables(warehouse):
    warehouse.table(tables.raw_chart(DAILY))
    with pytest.raises(AnalysisException, match="weekly_boxoffice"):
        refresh.publish_staging(warehouse)


def test_staging_view_reflects_new_loads_without_refresh(warehouse, add_raw):
    add_raw("daily_boxoffice", daily_row("1", salesamt=5))
    assert values(
        refresh.read_staging_view(warehouse, "stg_daily_boxoffice"), "sales_amt"
    ) == [5]
    add_raw("daily_boxoffice", daily_row("1", salesamt=4, load_dt="2025-10-02"))
    assert values(
        refresh.read_staging_view(warehouse, "stg_daily_boxoffice"), "sales_amt"
    ) == [4]


def test_rebuild_uses_refreshed_dimension_and_drops_stale_rows(warehouse, add_raw):
    add_raw(
        "daily_boxoffice", daily_row("gone"), daily_row("1", "20251002", "2025-10-02")
    )
    add_raw("weekly_boxoffice", weekly_row("1"))
    refresh.rebuild_marts(warehouse)
    warehouse.table(tables.raw_chart(DAILY)).clear("2025-10-01")
    add_raw("movie_details", movie("1", genres=["SF"]))
    for table in refresh.rebuild_marts(warehouse):
        assert values(table.read(), "movie_cd", "genre_nm") == [("1", "SF")]


def test_summary_of_empty_marts_has_zero_counts_and_null_totals(warehouse, add_raw):
    summary_df = refresh.mart_summary(refresh.rebuild_marts(warehouse))
    assert values(summary_df.drop("relation_name")) == [(0, 0, 0, None, None)] * 3


def test_summary_includes_null_codes_in_totals_and_counts_distinct_movies(
    warehouse, add_raw
):
    duplicate_row = daily_row("1", salesamt=5)
    invalid_rows = daily_row(None, salesamt=7), daily_row("", "x", salesamt=-1)
    add_raw(
        "daily_boxoffice",
        duplicate_row,
        duplicate_row,
        daily_row("1", "20251002"),
        *invalid_rows,
    )
    add_raw("weekly_boxoffice", weekly_row(None, audicnt=3))
    add_raw("movie_details", movie("1", genres=["SF"]), movie("1"), movie("1"))
    assert values(refresh.mart_summary(refresh.rebuild_marts(warehouse))) == [
        ("dim_movie", 2, 1, 1, None, None),
        ("fact_daily_movie_stats", 6, 2, 2, 16, None),
        ("fact_weekly_movie_stats", 1, 0, 0, None, 3),
    ]


def test_summary_does_not_shuffle_per_movie_totals(spark, warehouse):
    def measure_summary_shuffle(sales_expr) -> int:
        fact = warehouse.table(tables.DAILY_FACT)
        columns = {"movie_cd": F.col("id").cast("string"), "sales_amt": sales_expr}
        fact.replace(
            conform_to_schema(
                spark.range(20_000).withColumns(columns), fact.spec.schema
            )
        )
        return measure_shuffle_bytes(refresh.mart_summary([fact]))

    assert measure_summary_shuffle(F.hash("id")) < 1.05 * measure_summary_shuffle(
        F.lit(0)
    )


def test_incremental_refresh_appends_later_periods_only(warehouse, add_raw):
    add_raw(
        "daily_boxoffice", daily_row("stored", "20251002"), daily_row("undated", "x")
    )
    add_raw("weekly_boxoffice", weekly_row("stored", "202552"))
    refresh.extend_marts(warehouse)
    days = {
        "earlier": "20251001",
        "same day": "20251002",
        "later": "20251003",
        "no day": "x",
    }
    weeks = {"same week": "202552", "later": "202601", "no week": None}
    add_raw("daily_boxoffice", *(daily_row(*row) for row in days.items()))
    add_raw("weekly_boxoffice", *(weekly_row(*row) for row in weeks.items()))
    for _ in range(2):
        _, daily_fact, weekly_fact = refresh.extend_marts(warehouse)
        assert values(daily_fact.read(), "movie_cd") == ["later", "stored", "undated"]
        assert values(weekly_fact.read(), "movie_cd") == ["later", "stored"]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_upserts_do_not_depend_on_batch_order(spark, warehouse, order):
    # The last two batches tie on load date. The raw title must break the tie, not the enriched one.
    batches = [
        [daily_row("1", salesamt=1), daily_row("1", "20250930", salesamt=9)],
        [daily_row("1", load_dt="2025-10-02", salesamt=3)],
        [daily_row("1", load_dt="20251002", movienm="A", salesamt=2)],
    ]
    details_df = frame(spark, "movie_details", movie("1", movienm="Z"))
    for batch_index in order:
        raw_df = frame(spark, "daily_boxoffice", *batches[batch_index])
        table = maintenance.upsert_daily_fact(warehouse, raw_df, details_df)
    assert values(table.read(), "movie_nm", "sales_amt") == [("A", 2), ("Z", 9)]


def test_repair_rewrites_only_partitions_with_late_arriving_movies(
    spark, warehouse, add_raw
):
    add_raw(
        "daily_boxoffice",
        daily_row("late"),
        daily_row("known"),
        daily_row("known", "20251002"),
    )
    add_raw("movie_details", movie("known", genres=["SF"]))
    _, fact, _ = refresh.rebuild_marts(warehouse)
    original_files = set(values(spark.table(fact.name), "_metadata.file_path"))

    info = {"movieNm": "Title", "genres": [{"genreNm": "Drama"}]}
    responses_df = frame(
        spark,
        "detail_responses",
        detail_response(1, "late", info),
        detail_response(2, "known", info),
    )
    late_df = maintenance.find_late_arriving_movies(
        warehouse.table(tables.MOVIE_DETAILS).read(), responses_df
    )
    maintenance.repair_daily_fact(warehouse, late_df)
    assert values(fact.read(), "movie_cd", "movie_nm", "genre_nm") == [
        *[("known", None, "SF")] * 2,
        ("late", "Title", "Drama"),
    ]
    (unchanged_file,) = original_files & set(
        values(spark.table(fact.name), "_metadata.file_path")
    )
    assert "dt=2025-10-02" in unchanged_file


@pytest.mark.parametrize("stopped_at", ["movie_details", "fact_weekly_movie_stats"])
def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch, stopped_at
):
    info = {"genres": [{"genreNm": "SF"}]}
    response_dfs = (
        frame(spark, "daily_responses", daily_response(1, "20251001", entry("both"))),
        frame(
            spark,
            "weekly_responses",
            weekly_response(1, entry("both"), entry("weekly")),
        ),
        frame(
            spark,
            "detail_responses",
            detail_response(1, "both", info),
            detail_response(2, "weekly", info),
        ),
    )
    original_write = Table._write

    def write_or_interrupt(table, *args, **kwargs):
        if table.spec.name == stopped_at:
            raise InterruptedError
        original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", write_or_interrupt)
        backfill(warehouse, *response_dfs)
    backfill(warehouse, *response_dfs)
    daily_df, weekly_df = (
        warehouse.table(spec).read() for spec in (tables.DAILY_FACT, tables.WEEKLY_FACT)
    )
    assert values(daily_df, "movie_cd", "genre_nm") == [("both", "SF")]
    assert values(weekly_df, "movie_cd", "genre_nm") == [
        ("both", "SF"),
        ("weekly", None),
    ]
