"""Test reports and audits against hand-computed results for a few days around New Year.

The input covers ties, nulls, zero divisors, a day that was never loaded, and the rollover from week
202552 to 202601.
"""

from datetime import UTC, date, datetime, timedelta

import pytest

from reelmart import catalogue
from tests import awkward
from tests.rows import (
    daily_response,
    daily_row,
    detail_response,
    entry,
    movie,
    values,
    weekly_response,
    weekly_row,
)

DEC, D26, D27, D28, D30 = (date(2025, 12, day) for day in (1, 26, 27, 28, 30))
JAN, J2, J3 = (date(2026, 1, day) for day in (1, 2, 3))
RESTATED_DATE = date(2026, 2, 8)


def _make_daily_row(
    code: str, day: date, *metrics: int | None, load_dt: str = "2026-02-07", **overrides
) -> dict:
    metric_fields = dict(
        zip(("rank", "audicnt", "salesamt", "showcnt", "audiacc"), metrics)
    )
    return daily_row(code, f"{day:%Y%m%d}", load_dt, **metric_fields, **overrides)


def _make_weekly_row(
    code: str, week: str, rank: int | None, audience: int, sales: int | None
) -> dict:
    return weekly_row(code, week, rank=rank, audicnt=audience, salesamt=sales)


def _make_sci_fi_movie(code: str, opening_date: date, **overrides) -> dict:
    return movie(
        code,
        opendt=f"{opening_date:%Y%m%d}",
        **{"genres": ["SF"], "actors": ["Kim"], **overrides},
    )


INPUTS = {
    "daily_boxoffice": [
        _make_daily_row("A", D26, 1, 100, 900, load_dt="20251226"),
        _make_daily_row(
            "A", D26, 1, 100, 1000, 10, 9_999, load_dt="2026-02-08", salesacc=2**63 - 1
        ),
        _make_daily_row("B", D26, 2, 100, 3000, 10, 10_000),
        _make_daily_row("A", D27, 1, 50, 500, 5, 100_000, salesinten=-500, salesacc=5),
        _make_daily_row("B", D27, 1, 50, None, 15, rankinten=0),
        _make_daily_row("B", D28, None, 0, 0, 0),
        _make_daily_row("B", D30, 1, 20, 200, 4, 500, audiinten=999),
        _make_daily_row("C", D30, 2, None, -100, load_dt="never"),
        _make_daily_row("A", J2, 2, 30, 600, 3),
        _make_daily_row("B", J2, 1, 10, 1400, 1),
    ],
    "weekly_boxoffice": [
        _make_weekly_row("A", "202552", 1, 150, 1500),
        _make_weekly_row("B", "202552", 3, 151, 3000),
        _make_weekly_row("B", "202601", 4, 30, None),
        _make_weekly_row("E", "202601", None, 0, 0),
        _make_weekly_row("A", "202603", 1, 1, 10),
    ],
    "movie_details": [
        _make_sci_fi_movie(
            "A", D26, genres=["SF", "Drama"], actors=["Kim", " Kim"], directors=["Lee"]
        ),
        _make_sci_fi_movie("B", D27),
        _make_sci_fi_movie("B", D27),
        _make_sci_fi_movie("B", D27, movienm="Another title"),
        _make_sci_fi_movie("D", J3),
    ],
    "daily_responses": [
        daily_response(
            1,
            "20251001",
            entry("A", salesAmt="1,000"),
            entry("N", salesAmt=" "),
            entry("M", salesAmt="12.7", note="new"),
        ),
        daily_response(2, "20251002", entry("N"), entry("M")),
        daily_response(3, "20251002", entry("X"), http_status=500),
        daily_response(4, "20251003", entry("X"), http_status=500),
    ],
    "weekly_responses": [
        weekly_response(1, entry("A", audiCnt="10.0"), entry("B", audiCnt="0")),
        weekly_response(2, entry("A", audiCnt="4"), entry("B"), week_gb="1"),
    ],
    "detail_responses": [detail_response(1, "N", {"movieNm": "New"})],
}

# These queries return many rows, so expected values cover only the rows matching each filter.
RESULT_FILTERS = {
    "genre_nation_cube": "rolled_up IN (5, 7)",
    "movie_daily_series": "movie_cd = 'A' AND year(dt) = 2026",
    "coercion_loss_report": "blank + lost > 0",
    "request_coverage": "feed = 'daily'",
    "daily_chart_as_of": "standing != 'same'",
    "star_schema_checks": "failing_rows > 0",
}

EXPECTED = {
    "daily_market_trend": [
        (D26, 2, 4000, 200, 20, 20, 200, None),
        (D27, 2, 500, 100, 20, 5, 150, None),
        (D28, 1, 0, 0, 0, None, 100, None),
        (D30, 2, 100, 20, 4, 5, 80, None),
        (J2, 2, 2000, 40, 4, 50, 40, 0.5),
    ],
    "market_concentration": [
        (D26, 0.75, 1, 0.625, "A", 0.5),
        (D27, 1, 1, 1, "B", 0.75),
        (D28, None, None, None, "B", None),
        (D30, 1, 1, 1, "B", 1),
        (J2, 0.7, 1, 0.58, "A", 0.75),
    ],
    "number_one_reigns": [(D26, D27, "A", 2, 150, "B"), (D30, J2, "B", 2, 30, None)],
    "chart_rank_rebuild": [
        (D26, "A", 1, 1, None, True, 25),
        (D26, "B", 2, 1, None, True, 75),
        (D27, "A", 1, 1, 0, False, 100),
        (D27, "B", 1, 1, 0, False, None),
        (D28, "B", None, 1, 0, False, None),
        (D30, "B", 1, 1, None, False, 200),
        (D30, "C", 2, 2, None, True, -100),
        (J2, "A", 2, 1, None, False, 30),
        (J2, "B", 1, 2, None, False, 70),
    ],
    "rank_transitions": [
        ("1", "out", 1, 1),
        ("2-3", "4-10", 1, 1),
        ("out", "unranked", 1, 1),
    ],
    "weekend_share": [
        ("202540", "A", 10, 4, None, 0.4),
        ("202540", "B", 0, 1, None, None),
    ],
    "monthly_top_movies": [
        (DEC, None, 1, "C", -100, None, 1),
        (DEC, "SF", 1, "B", 3200, 170, 4),
        (DEC, "SF", 2, "A", 1500, 150, 2),
        (JAN, "SF", 1, "B", 1400, 10, 1),
        (JAN, "SF", 2, "A", 600, 30, 1),
    ],
    "genre_nation_cube": [
        (5, None, None, None, 1, -100, None, None, None),
        (5, None, "SF", None, 2, 6700, 360, 48, 7.5),
        (7, None, None, None, 3, 6600, 360, 48, 7.5),
    ],
    "weekly_genre_share": [
        ("202552", "Drama", 1, 750, 1 / 6),
        ("202552", "SF", 2, 3750, 5 / 6),
        ("202601", None, 1, 0, None),
        ("202601", "SF", 1, 0, None),
        ("202603", "Drama", 1, 5, 0.5),
        ("202603", "SF", 1, 5, 0.5),
    ],
    "weekday_seasonality": [
        (None, 2, 1, 0, 0, None),
        ("SF", 2, 1, 20, 20, 20 / 72),
        ("SF", 5, 2, 240, 120, 120 / 72),
        ("SF", 6, 1, 100, 100, 100 / 72),
        ("SF", 7, 1, 0, 0, 0),
    ],
    "audience_decay_curve": [("SF", 1, 2, 1, 1), ("SF", 2, 1, 0.2, 0.2)],
    "movie_lifetime_summary": [
        ("A", D26, J2, 3, 2100, 180, 1, None, D26, 5, 100_000),
        ("B", D26, J2, 5, 4600, 180, 1, None, D26, None, 500),
        ("C", D30, D30, 1, -100, None, 2, None, None, None, None),
    ],
    "opening_week_performance": [
        ("A", D26, 0, 100, 150, 30, 180, 0.2, 1.2, False),
        ("B", D27, 100, 50, 80, 0, 180, 0, 2.25, False),
    ],
    "audience_milestones": [
        ("A", 10_000, D27, 100_000, 1, 2),
        ("A", 100_000, D27, 100_000, 1, 1),
        ("B", 10_000, D26, 10_000, 0, 1),
    ],
    "chart_runs": [
        ("A", 1, D26, D27, 2, 1, 150, None),
        ("A", 2, J2, J2, 1, 2, 30, 5),
        ("B", 1, D26, J2, 5, 1, 180, None),
        ("C", 1, D30, D30, 1, 2, None, None),
    ],
    "movie_daily_series": [
        ("A", JAN, False, 0, 150, 150, 100_000),
        ("A", J2, True, 30, 80, 180, 100_000),
    ],
    "release_competition": [
        ("A", "SF", D26, 180, 1, 180, "B"),
        ("B", "SF", D27, 180, 2, 180, "A"),
        ("D", "SF", J3, 0, 1, 180, "B"),
    ],
    "people_box_office": [
        ("Kim", "actor", 3, 2, 6700, 360, "B"),
        ("Lee", "director", 1, 1, 2100, 180, "A"),
    ],
    "coercion_loss_report": [("daily", "salesAmt", 5, 1, 2, "1,000")],
    "response_schema_drift": [("daily", "note", "extra", 1, 1, "20251001", "20251001")],
    "request_coverage": [
        ("daily", None, "20251001", 1, 1, 1, 0, "complete"),
        ("daily", None, "20251002", 2, 1, 2, 1, "partial"),
        ("daily", None, "20251003", 1, 0, 1, 1, "unanswered"),
    ],
    "ingest_counts": [
        ("20251001", 3, 2, 1),
        ("20251002", 2, 1, 0),
        ("20251003", 0, 0, 0),
    ],
    "daily_chart_as_of": [
        (D26, "A", D26, 900, 100, RESTATED_DATE, 1000, 100, "restated"),
        (D30, "C", None, None, None, None, -100, None, "not_yet_known"),
    ],
    "restatement_log": [(D26, "A", RESTATED_DATE, D26, 1000, 100, 100, 0, 44)],
    "reported_change_audit": [
        (D27, "A", "audiacc", 100_000, 10_049),
        (D27, "B", "rankinten", 0, 1),
    ],
    "daily_weekly_reconciliation": [
        ("202552", "A", 2, 1500, 150, 1500, 150, "match"),
        ("202552", "B", 3, 3000, 150, 3000, 151, "differs"),
        ("202601", "A", 1, 600, 30, None, None, "daily_only"),
        ("202601", "B", 2, 1600, 30, None, 30, "differs"),
        ("202601", "C", 1, -100, None, None, None, "daily_only"),
        ("202601", "E", 0, None, None, 0, 0, "weekly_only"),
        ("202603", "A", 0, None, None, 10, 1, "weekly_only"),
    ],
    "star_schema_checks": [
        ("dim_movie", "duplicate_key", 4, 2),
        ("fact_daily_movie_stats", "bad_flag", 14, 14),
        ("fact_daily_movie_stats", "duplicate_key", 14, 10),
        ("fact_daily_movie_stats", "negative_measure", 14, 1),
        ("fact_daily_movie_stats", "orphan_movie", 14, 1),
        ("fact_weekly_movie_stats", "bad_flag", 7, 7),
        ("fact_weekly_movie_stats", "duplicate_key", 7, 4),
        ("fact_weekly_movie_stats", "orphan_movie", 7, 1),
    ],
    "movies_missing_details": [
        ("C", 1, 0, -100, None, D30, False),
        ("E", 0, 1, None, 0, None, True),
    ],
    "detail_key_conflicts": [("B", 3, 2, "movienm", 5, 4600)],
}


def _round_floats(rows: list[tuple]) -> list[list]:
    return [
        [round(value, 9) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("new_year"), INPUTS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    result_df = catalogue.queries()[name](spark, data_dir).filter(
        RESULT_FILTERS.get(name, "true")
    )
    assert _round_floats(values(result_df)) == _round_floats(EXPECTED[name])


def test_spike_baseline_uses_seven_day_window(spark, tmp_path):
    audience_by_day = {1: 1000, 2: 10, 5: 10, 6: 10, 7: 10, 8: 10, 9: 20, 10: 39}
    rows = [
        _make_daily_row("S", date(2026, 1, day), 1, audience)
        for day, audience in audience_by_day.items()
    ]
    input_dir = awkward.write_data_dir(tmp_path, {"daily_boxoffice": rows})
    result_df = catalogue.queries()["audience_spikes"](spark, input_dir)
    assert values(result_df) == [(date(2026, 1, 9), "S", 20, 5, 10, 2.0)]


def test_freshness_is_measured_from_last_complete_day_in_seoul_time(spark, tmp_path):
    seoul_midnight = datetime(2026, 2, 10, 15, tzinfo=UTC)
    interval_ends = {
        "daily_extract": None,
        "weekly_load": seoul_midnight - timedelta(microseconds=1),
        "detail_load": seoul_midnight + timedelta(30),
    }
    runs = [
        {
            "run_id": n,
            "job_name": job,
            "execution_date": seoul_midnight,
            "data_interval_end": end,
        }
        for n, (job, end) in enumerate(interval_ends.items())
    ]
    input_dir = awkward.write_data_dir(tmp_path, {**INPUTS, "job_runs": runs})
    assert values(catalogue.queries()["source_freshness"](spark, input_dir)) == [
        ("daily", J2, RESTATED_DATE, date(2026, 2, 10), 2),
        ("weekly", date(2026, 1, 12), date(2025, 10, 5), date(2026, 2, 9), 127),
    ]


def test_only_missing_weeks_are_aggregated_from_daily_rows(spark, tmp_path):
    weekly_rows = [_make_weekly_row("A", "202552", 1, 150, 1500)]
    input_dir = awkward.write_data_dir(
        tmp_path, {**INPUTS, "weekly_boxoffice": weekly_rows}
    )
    result_df = catalogue.queries()["weekly_chart_from_daily"](spark, input_dir)
    metric_columns = ("rank", "chart_days", "audi_cnt", "sales_amt", "show_cnt")
    assert values(result_df, "year_week_time", "movie_cd", *metric_columns) == [
        ("202601", "A", 1, 1, 30, 600, 3),
        ("202601", "B", 1, 2, 30, 1600, 5),
        ("202601", "C", 3, 1, 0, -100, 0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [_make_daily_row(None, D26, 1, 5), daily_row("A", "x")]]
)
def test_rank_rebuild_requires_valid_date_and_movie_code(spark, tmp_path, rows):
    input_dir = awkward.write_data_dir(tmp_path, {"daily_boxoffice": rows})
    assert values(catalogue.queries()["chart_rank_rebuild"](spark, input_dir)) == []


def test_rank_rebuild_deduplicates_and_keeps_edge_case_rows(spark, tmp_path):
    # The Gregorian calendar cutover skipped this date, and some date formats shift or reject it.
    cutover_gap_date = date(1582, 10, 10)
    rows = [
        _make_daily_row("A", D26, 2, 5, 10),
        _make_daily_row("", D26),
        _make_daily_row("", D27, 1, -1, 0),
        _make_daily_row("A", cutover_gap_date),
    ]
    input_dir = awkward.write_data_dir(tmp_path, {"daily_boxoffice": rows * 2})
    assert values(catalogue.queries()["chart_rank_rebuild"](spark, input_dir)) == [
        (cutover_gap_date, "A", None, 1, None, True, None),
        (D26, "", None, 2, None, True, None),
        (D26, "A", 2, 1, None, False, 100.0),
        (D27, "", 1, 1, 1, False, None),
    ]
