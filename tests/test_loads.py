"""Tests that loads are idempotent and that failures leave existing rows unchanged."""

import json
from datetime import date

from reelmart.feeds.charts import DAILY, WEEKEND, WEEKLY
from reelmart.plans import chart_loads, detail_loads, tables
from reelmart.plans.chart_loads import LoadReport
from reelmart.plans.detail_loads import DetailReport
from tests.rows import (
    answer,
    csv_line,
    daily_response,
    daily_row,
    detail_response,
    entry,
    frame,
    landed_file,
    movie,
    values,
    weekly_response,
)


def _seed_history(warehouse):
    load_dates = ["20251001", "2025-10-01", "2025-10-02", "2025-10-03", "", "NaT"]
    history = [daily_row("old", load_dt=day) for day in load_dates]
    return chart_loads.import_history(
        warehouse, DAILY, frame(warehouse.spark, "daily_boxoffice", *history)
    )


FIRST_DATE_RELOADED = [
    ("", "old"),
    ("2025-10-01", "new"),
    ("2025-10-01", "new"),
    ("2025-10-02", "old"),
    ("2025-10-03", "old"),
    ("NaT", "old"),
]


def test_responses_overwrite_date_partitions_unless_failed_or_empty(spark, warehouse):
    table = _seed_history(warehouse)
    responses_df = frame(
        spark,
        "daily_responses",
        daily_response(1, "20251001", entry("new"), entry("new")),
        daily_response(2, "20251002", entry("new")),
        daily_response(3, "20251002", entry("new", movieNm="한" * 86)),
        answer(4, "{}", target_dt="20251003"),
    )
    for _ in range(2):
        report = chart_loads.load_daily_responses(warehouse, responses_df)
        assert report == LoadReport(
            loaded={"2025-10-01": 2}, failed={"2025-10-02": 1}, empty={"2025-10-03"}
        )
        assert values(table.read(), "load_dt", "moviecd") == FIRST_DATE_RELOADED
    quarantine_df = warehouse.table(tables.chart_quarantine(DAILY)).read()
    assert values(quarantine_df, "response_id", "body", "reason") == [
        (4, "{}", "no_result")
    ]


def test_load_accepts_single_or_multiple_dates(spark, warehouse):
    responses = [
        daily_response(day, f"2025100{day}", entry(str(day))) for day in (1, 2, 3)
    ]
    responses_df = frame(spark, "daily_responses", *responses)
    report = chart_loads.load_daily_responses(
        warehouse, responses_df, date(2025, 10, 2)
    )
    assert report.loaded == {"2025-10-02": 1}
    load_dates = [date(2025, 10, 1), date(2025, 10, 3), date(2025, 10, 4)]
    publish_report = chart_loads.publish_snapshots(
        warehouse, DAILY, responses_df, load_dates
    )
    assert publish_report == LoadReport(
        {"2025-10-01": 1, "2025-10-03": 1}, {}, {"2025-10-04"}
    )
    report = chart_loads.load_snapshots(warehouse, DAILY, load_dates[1:])
    assert report == LoadReport({"2025-10-03": 1}, {}, {"2025-10-04"})
    assert values(warehouse.table(tables.raw_chart(DAILY)).read(), "moviecd") == [
        "2",
        "3",
    ]


def test_file_moved_to_new_date_is_not_loaded_under_old_date(spark, warehouse):
    files_df = frame(
        spark,
        "daily_files",
        landed_file(1, "a", "20251001", csv_line("moved")),
        landed_file(2, "a", "20251002", csv_line("moved")),
        landed_file(3, "b", "20251001", csv_line("stayed")),
    )
    report = chart_loads.load_landed_files(warehouse, files_df, date(2025, 10, 1))
    assert report == LoadReport({"2025-10-01": 1}, {}, set())
    assert values(warehouse.table(tables.raw_chart(DAILY)).read(), "moviecd") == [
        "stayed"
    ]


def test_landed_files_load_by_date_and_errors_are_recorded(spark, warehouse):
    table = _seed_history(warehouse)
    files_df = frame(
        spark,
        "daily_files",
        landed_file(1, "a", "20251001", csv_line("superseded", rank="x")),
        landed_file(2, "a", "20251001", csv_line("new"), csv_line("new")),
        landed_file(3, "b", "20251002", csv_line("new")),
        landed_file(4, "c", "20251002", csv_line("new", rank="12.0")),
        landed_file(5, "d", "20251003"),
        landed_file(6, "e", "20251032", csv_line("new")),
    )
    for _ in range(2):
        report = chart_loads.load_landed_files(warehouse, files_df)
        assert report == LoadReport(
            loaded={"2025-10-01": 2},
            failed={"2025-10-02": 1, None: 1},
            empty={"2025-10-03"},
        )
        assert values(table.read(), "load_dt", "moviecd") == FIRST_DATE_RELOADED
    errors_df = warehouse.table(tables.LOAD_ERRORS).read()
    assert values(errors_df, "file_id", "raw_value") == [(4, "12.0")]


def test_week_modes_load_into_separate_tables(spark, warehouse):
    responses = [
        weekly_response(mode, entry("1", audiCnt=mode), week_gb=str(mode))
        for mode in (0, 1, 2)
    ]
    responses_df = frame(spark, "weekly_responses", *responses)
    chart_loads.load_weekly_responses(warehouse, responses_df)
    for _ in range(2):
        chart_loads.load_weekly_responses(warehouse, responses_df, week_mode="1")
    assert values(warehouse.table(tables.raw_chart(WEEKLY)).read(), "audicnt") == [0]
    assert values(warehouse.table(tables.raw_chart(WEEKEND)).read(), "audicnt") == [1]


def test_loads_details_for_new_movies_only_and_retries_failures(spark, warehouse):
    table = warehouse.table(tables.MOVIE_DETAILS)
    table.append(
        frame(spark, "movie_details", *[movie("stored", movienm="as it was")] * 2)
    )
    chart_response = daily_response(
        1, "20251001", *map(entry, ["stored", "new", "failing"])
    )
    responses = [
        detail_response(1, "stored", {"movieNm": "changed"}),
        detail_response(2, "new", {"movieNm": "한" * 86}),
        detail_response(3, "failing", {}),
        detail_response(4, "uncharted", {"movieNm": "x"}),
    ]

    def run_load(*detail_responses):
        chart_responses_df = frame(spark, "daily_responses", chart_response)
        return detail_loads.add_new_movies(
            warehouse,
            chart_responses_df,
            frame(spark, "detail_responses", *detail_responses),
        )

    assert run_load(*responses) == DetailReport(
        codes_received=3, codes_new=2, documents_written=1
    )
    assert run_load(*responses) == DetailReport(
        codes_received=3, codes_new=1, documents_written=0
    )
    assert (
        run_load(
            *responses, detail_response(5, "failing", {"movieNm": "at last"})
        ).documents_written
        == 1
    )
    assert values(table.read(), "movienm") == [
        "as it was",
        "as it was",
        "at last",
        "한" * 85,
    ]
    assert values(warehouse.table(tables.DETAIL_QUARANTINE).read(), "reason") == [
        "empty_info"
    ]


def test_manifest_load_is_idempotent_and_reports_failures(spark, warehouse):
    files_df = frame(
        spark, "detail_files", {"url": "a", "file_text": '{"MOVIECD": "1"}'}
    )
    texts = [
        json.dumps({"entries": [{"url": url, "mandatory": True}]})
        for url in ("a", "a", "gone")
    ]
    manifests_df = frame(
        spark,
        "load_manifests",
        *({"manifest_id": n, "file_text": t} for n, t in enumerate(texts)),
    )
    for _ in range(2):
        failed_df = detail_loads.load_manifests(warehouse, manifests_df, files_df)
        assert values(failed_df, "manifest_id", "outcome") == [(2, "missing_file")]
    assert values(warehouse.table(tables.MOVIE_DETAILS).read(), "moviecd") == ["1"]


def test_detail_refresh_resolves_conflicts_and_is_idempotent(spark, warehouse):
    table = warehouse.table(tables.MOVIE_DETAILS)
    empty_arrays = {"nations": [], "genres": [], "directors": [], "actors": []}
    existing_rows = [
        *[movie("same", movienm="x", **empty_arrays)] * 2,
        movie("null lists", movienm="x"),
        *(
            movie(code, movienm=title, **empty_arrays)
            for code in ("conflict", "kept")
            for title in "xy"
        ),
    ]
    table.append(frame(spark, "movie_details", *existing_rows))
    expected = {
        "same": "unchanged",
        "null lists": "updated",
        "conflict": "updated",
        "new": "inserted",
    }
    responses = [
        detail_response(n, code, {"movieNm": "x"}) for n, code in enumerate(expected)
    ]
    responses_df = frame(spark, "detail_responses", *responses)

    assert (
        dict(values(detail_loads.refresh_details(warehouse, responses_df))) == expected
    )
    refreshed_rows = values(table.read())
    assert [row[0] for row in refreshed_rows] == [
        "conflict",
        "kept",
        "kept",
        "new",
        "null lists",
        "same",
    ]
    changes_df = detail_loads.refresh_details(warehouse, responses_df)
    assert set(values(changes_df, "change_kind")) == {"unchanged"}
    assert values(table.read()) == refreshed_rows
