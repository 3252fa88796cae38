"""Tests for incremental jobs: batch-scoped work, mid-swap crash recovery and temp data cleanup."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.feeds import schedule
from reelmart.feeds.responses import filter_by_target_date
from reelmart.plans import collection, maintenance
from reelmart.runtime import get_materialized_folder, materialize, release
from reelmart.sources.datasets import DataFolder
from reelmart.sources.service import ServiceResponse, Fetcher
from reelmart.sources.warehouse import Table
from reelmart.steps import relations, storage
from reelmart.steps.values import format_request_keys
from reelmart.streaming import charts, monitors, snapshots
from tests import awkward
from tests.rows import (
    csv_line,
    daily_response,
    daily_row,
    detail_response,
    entry,
    frame,
    landed_file,
    movie,
    values,
    weekly_row,
)


def _append_input_file(data_dir: Path, dataset: str, *rows: dict) -> None:
    index = len(list(data_dir.glob(f"{dataset}.parquet/*")))
    awkward.write_rows(
        data_dir / f"{dataset}.parquet" / f"{index}.parquet", dataset, list(rows)
    )


def test_date_filter_prunes_response_log_partitions(spark, tmp_path):
    days = [date(2025, 10, 1), date(2025, 10, 2)]
    reader = DataFolder(spark, str(tmp_path))
    requests_df = schedule.build_date_requests(spark, days, ["0"])
    fetcher = Fetcher(lambda *_: ServiceResponse(200, "{}"), workers=2)
    collection.collect_feeds(
        fetcher, requests_df, frame(spark, "movie_details"), reader
    )
    filtered_df = filter_by_target_date(reader.read("daily_responses"), days[1])
    assert values(filtered_df, "target_dt") == ["20251002"]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "20251002" in plan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_new_file_version_does_not_rewrite_other_partitions(spark, warehouse, tmp_path):
    def ingest(*files: dict):
        _append_input_file(tmp_path, "daily_files", *files)
        stream_df = DataFolder(spark, str(tmp_path)).stream("daily_files")
        return snapshots.ingest_landed_files(warehouse, stream_df)

    table = ingest(
        landed_file(1, "a", "20251001", csv_line("1")),
        landed_file(2, "b", "20251002", csv_line("2")),
        landed_file(3, "c", "20251002", csv_line("3")),
    )
    original_files = table.read(["2025-10-01"]).inputFiles()
    table = ingest(landed_file(4, "b", "20251002", csv_line("4")))
    assert values(table.read(), "moviecd") == ["1", "3", "4"]
    assert table.read(["2025-10-01"]).inputFiles() == original_files


def test_queue_writes_only_movies_with_changed_timestamps(spark, warehouse, tmp_path):
    def update_queue(*responses: dict):
        _append_input_file(tmp_path, "daily_responses", *responses)
        reader = DataFolder(spark, str(tmp_path))
        streams = map(reader.stream, ("daily_responses", "detail_responses"))
        monitors.maintain_movie_queue(
            warehouse, *streams, frame(spark, "movie_details", movie("old"))
        )
        return warehouse.table(monitors.MOVIE_QUEUE).read()

    _append_input_file(
        tmp_path, "detail_responses", detail_response(1, "1", {"movieNm": "One"})
    )
    original_files = set(
        update_queue(daily_response(1, "20251001", entry("1"), entry("2"))).inputFiles()
    )
    queue_df = update_queue(
        daily_response(24 * 60, "20251002", entry("1"), entry("3"), entry("old"))
    )
    assert values(queue_df, "movie_cd") == ["1", "2", "3"]
    assert original_files < set(queue_df.inputFiles())


def test_upsert_recovers_from_crash_during_partition_swap(
    spark, warehouse, monkeypatch
):
    def upsert(movie_code: str) -> Table:
        raw_df = frame(spark, "daily_boxoffice", daily_row(movie_code))
        return maintenance.upsert_daily_fact(
            warehouse, raw_df, frame(spark, "movie_details")
        )

    def clear_partition_and_crash(table: Table, *_, **__) -> None:
        table.clear("2025-10-01")
        raise InterruptedError

    table = upsert("1")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", clear_partition_and_crash)
        upsert("2")
    assert table.read().isEmpty()
    assert values(upsert("2").read(), "movie_cd") == ["1", "2"]


@pytest.fixture
def genre_totals(spark, warehouse, tmp_path):
    """Provide a helper that appends raw daily rows, runs the genre stream and returns totals."""
    details_df = frame(spark, "movie_details", movie("1", genres=["SF"]), movie("1"))

    def run_genre_stream(*rows: dict) -> list:
        _append_input_file(tmp_path, "daily_boxoffice", *rows)
        stream_df = DataFolder(spark, str(tmp_path)).stream("daily_boxoffice")
        totals_df = charts.maintain_genre_totals(
            warehouse, stream_df, details_df
        ).read()
        return [
            (day.day, *fields) for day, *fields in values(totals_df.drop("audi_cnt"))
        ]

    return run_genre_stream


def test_genre_totals_ignore_empty_batches_duplicates_and_null_keys(genre_totals):
    assert genre_totals() == []
    assert (
        genre_totals(daily_row(None, salesamt=1), daily_row("1", "x", salesamt=1)) == []
    )
    rows = [daily_row("1", salesamt=5), daily_row("")] * 2
    for _ in range(2):
        assert genre_totals(*rows) == [(1, None, 1, 0), (1, "SF", 1, 5)]


def test_contributions_are_staged_only_for_existing_partitions_and_not_reread(
    genre_totals, monkeypatch
):
    staged_sales = []

    def capture_and_discard_contributions(df):
        if "movie_cd" not in df.columns:
            return materialize(df)
        staged_sales.append(values(df, "sales_amt"))
        return materialize(df.limit(0))

    monkeypatch.setattr(
        "reelmart.sources.warehouse.materialize", capture_and_discard_contributions
    )
    genre_totals(daily_row("1", salesamt=5))
    genre_totals(daily_row("1", "20251002", salesamt=7))
    assert staged_sales == []
    genre_totals(daily_row("2", salesamt=1))
    totals = genre_totals(daily_row("1", load_dt="2025-10-03", salesamt=4))
    assert staged_sales == [[1, 5], [1, 4]]
    assert totals == [(1, None, 1, 1), (1, "SF", 1, 4), (2, "SF", 1, 7)]


def test_genre_totals_scan_cached_contributions_once(genre_totals, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    for module in ("sources.warehouse", "streaming.charts"):
        monkeypatch.setattr(
            f"reelmart.{module}.materialize", capture_plan, raising=False
        )
    assert genre_totals(daily_row("1", salesamt=5)) == [(1, "SF", 1, 5)]
    assert "".join(plans).count("InMemoryRelation") == 1


@pytest.mark.parametrize("day", [1, 2], ids=["stored day", "new day"])
def test_contributions_recover_from_crash_during_partition_swap(
    genre_totals, monkeypatch, day
):
    original_write = Table._write

    def crash_with_missing_partition(table: Table, *args, **kwargs) -> None:
        original_write(table, *args, **kwargs)
        if table.spec is charts.GENRE_CONTRIBUTIONS:
            table.clear(f"2025-10-0{day}")
            raise InterruptedError

    genre_totals(daily_row("1", salesamt=5))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_write", crash_with_missing_partition)
        genre_totals(daily_row("2", f"2025100{day}"), daily_row("2", "20251003"))
    assert genre_totals(
        daily_row("3", f"2025100{day}"), daily_row("3", "20251003")
    ) == sorted(
        [(day, None, 2, 0), (1, "SF", 1, 5), (3, None, 2, 0)], key=lambda row: row[0]
    )


def test_release_deletes_only_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(3))
    path = get_materialized_folder(materialized_df)
    release(spark.read.parquet(path), materialized_df.select("id"))
    assert materialized_df.count() == 3
    release(materialized_df)
    assert not Path(path.removeprefix("file:")).exists()


def test_high_water_marks_raw_tables_and_request_keys_match_known_values(
    spark, tmp_path
):
    late_row = daily_row("1", "20251003", "2025-10-09")
    _append_input_file(
        tmp_path,
        "daily_boxoffice",
        daily_row("1"),
        daily_row("1", "20251002", "20251005"),
        late_row,
    )
    _append_input_file(
        tmp_path,
        "weekly_boxoffice",
        weekly_row("1"),
        weekly_row("1", "202541", "20251012"),
    )
    _append_input_file(tmp_path, "movie_details", movie("1"))
    _append_input_file(
        tmp_path, "daily_responses", daily_response(1, "20251001", entry("a/1"))
    )
    interval_end = datetime(2025, 10, 1, 15, tzinfo=UTC)
    _append_input_file(
        tmp_path,
        "job_runs",
        {"job_name": "daily_extract", "data_interval_end": interval_end},
    )
    data_dir = str(tmp_path)
    cutoff = date(2025, 10, 5)

    high_water_mark_df = relations.high_water_mark(spark, data_dir, cutoff)
    assert values(high_water_mark_df) == [(date(2025, 10, 2), "202540")]
    assert values(relations.incremental_by_date(spark, data_dir, cutoff), "dt") == [
        date(2025, 10, 3)
    ]
    new_weeks_df = relations.incremental_by_week(spark, data_dir, cutoff)
    assert values(new_weeks_df, "year_week_time") == ["202541"]
    assert values(storage.ensure_raw_tables(spark, data_dir)) == [
        ("daily_boxoffice", 21, 3),
        ("movie_details", 13, 1),
        ("weekly_boxoffice", 24, 2),
    ]
    assert values(format_request_keys(spark, data_dir), "resource", "object_key") == [
        (
            "boxoffice/searchDailyBoxOfficeList.json?targetDt=20251001",
            "daily/daily_20251001.csv",
        ),
        ("movie/searchMovieInfo.json?movieCd=a%2F1", "movie_details/a%2F1.json"),
    ]
