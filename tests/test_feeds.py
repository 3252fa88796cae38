"""Tests for validating and parsing responses, landed files and manifests. Bad data is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from reelmart.feeds import charts, details, landed, manifests, schedule
from reelmart.feeds.charts import DAILY, WEEKLY
from reelmart.operators.columns import conform_to_schema, project
from reelmart.sources.csv_text import parse_csv_records
from tests.awkward import BYTE_ORDER_MARK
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
    create_df,
    values,
    weekly_response,
)


def _make_daily_payload(entries) -> dict:
    return {"boxOfficeResult": {"dailyBoxOfficeList": entries}}


def test_chart_validation_reports_first_failed_check(spark):
    valid_body = json.dumps(_make_daily_payload([entry("1")]))
    incomplete_entry = {
        key: value for key, value in entry("1").items() if key != "scrnCnt"
    }
    cases = [
        ("bad_date", None, {"target_dt": "20250631", "http_status": 500}),
        ("http_error", valid_body, {"http_status": 400}),
        ("http_error", None, {"http_status": None}),
        ("not_json", valid_body[:-1], {}),
        ("not_json", valid_body + "}", {}),
        ("not_json", valid_body + valid_body, {}),
        ("not_json", f"[{valid_body}]", {}),
        ("not_json", valid_body.replace('"', "'"), {}),
        ("no_result", valid_body.replace("boxOfficeResult", "boxofficeresult"), {}),
        ("no_result", {"boxOfficeResult": "{}"}, {}),
        ("no_list", _make_daily_payload(entry("1")), {}),
        ("no_list", _make_daily_payload([entry("1"), 2]), {}),
        ("empty_list", _make_daily_payload([]), {}),
        ("missing_column", _make_daily_payload([incomplete_entry]), {}),
        (None, _make_daily_payload([incomplete_entry, entry("2", scrnCnt=None)]), {}),
    ]
    responses = [
        answer(n, body, **overrides) for n, (_, body, overrides) in enumerate(cases)
    ]
    validated_df = charts.validate_chart_responses(
        frame(spark, "daily_responses", *responses), DAILY
    )
    assert values(validated_df, "response_id", "reason") == [
        (n, case[0]) for n, case in enumerate(cases)
    ]


def test_weekly_charts_require_headers_but_allow_missing_columns(spark):
    missing_header = weekly_response(2, entry("1"))
    missing_header["body"] = missing_header["body"].replace('"202540"', "null")
    responses_df = frame(
        spark,
        "weekly_responses",
        weekly_response(1, {"audiCnt": 3_000_000_000}),
        missing_header,
    )
    entries_df = charts.explode_chart_entries(
        charts.validate_chart_responses(responses_df, WEEKLY), WEEKLY
    )
    assert values(
        entries_df, "reason", "audicnt", "scrncnt", "endrange", "load_dt"
    ) == [
        (None, 3_000_000_000, None, "2025-10-05", "2025-10-01"),
        ("missing_header", None, None, "2025-10-05", "2025-10-01"),
    ]


def test_failed_retry_does_not_supersede_valid_response(spark):
    responses_df = frame(
        spark,
        "daily_responses",
        daily_response(1, "20251001", entry("old"), request_id=7),
        daily_response(2, "20251001", entry("new"), request_id=7),
        answer(3, None, request_id=7),
        answer(4, "{}", request_id=7),
    )
    result_df = charts.drop_superseded(
        charts.validate_chart_responses(responses_df, DAILY)
    )
    assert values(result_df, "response_id") == [2, 3, 4]


def test_discover_codes_tracks_first_occurrence(spark):
    response = daily_response(1, "20251001", *map(entry, ["B", "", "A", None, "B"]))
    details_df = frame(spark, "movie_details", movie("A"), movie("A"))
    codes_df = charts.discover_codes(
        frame(spark, "daily_responses", response), details_df
    )
    assert values(codes_df, "movie_cd", "first_position", "sightings", "is_new") == [
        ("A", 3, 1, False),
        ("B", 1, 2, True),
    ]


def test_missing_column_fails_projection_but_is_added_by_conform_to_schema(spark):
    incomplete_df = frame(spark, "daily_boxoffice", daily_row("1")).drop("scrncnt")
    with pytest.raises(AnalysisException):
        project(incomplete_df, DAILY.raw_schema)
    assert conform_to_schema(incomplete_df, DAILY.raw_schema).schema == DAILY.raw_schema


def test_details_use_requested_code_and_normalise_arrays(spark):
    cast = [{"peopleNm": f"actor {n}", "role": "x"} for n in range(12)]
    responses_df = frame(
        spark,
        "detail_responses",
        detail_response(1, "1", {"movieCd": "wrong", "showTm": 95, "actors": cast}),
        detail_response(
            2, "2", {"actors": "none", "genres": {"genreNm": "SF"}, "showTm": ""}
        ),
        detail_response(3, "3", {"unknown": 1}),
        detail_response(4, "4", {}),
        detail_response(5, "5", None),
    )
    validated_df = details.validate_detail_responses(responses_df)
    assert values(validated_df.dropna(subset="reason"), "reason") == [
        "empty_info",
        "no_info",
    ]
    documents_df = details.get_latest_documents(validated_df)
    assert values(documents_df, "movieCd", "showTm", "genres", "actors.peopleNm") == [
        ("1", "95", [], [f"actor {n}" for n in range(10)]),
        ("2", "", [], []),
        ("3", None, [], []),
    ]


def test_document_keys_resolve_to_first_case_insensitive_match(spark):
    documents = [
        '{"MOVIECD": "1", "moviecd": "x", "GENRES": [{"genreNm": "SF"}, {"GENRENM": "y"}]}',
        '{"moviecd": 2, "genres": "[{}]"}',
        '{"movieCd": "3"',
    ]
    parsed_df = details.parse_detail_documents(
        create_df(spark, "text string", zip(documents)), "text"
    )
    assert values(parsed_df, "movieCd", "genres.genreNm") == [
        (None, []),
        ("1", ["SF", None]),
        ("2", []),
    ]


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    tokens = ["a", "한", " ", ",", '"', '""', "\n", "\r\n", "\\", "$1"]
    files, expected = [], []
    for file_id in range(200):
        records = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randrange(2, 5))
            ]
            for _ in range(rng.randrange(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"])
        ).writerows(records)
        files.append((file_id, rng.choice([BYTE_ORDER_MARK, ""]) + buffer.getvalue()))
        expected += [
            (file_id, index, cells) for index, cells in enumerate(records) if index
        ]
    assert (
        values(
            parse_csv_records(create_df(spark, "id int, text string", files), "text")
        )
        == expected
    )


def test_long_csv_field_is_not_truncated(spark):
    cell = 'a"\n,' * 200_000
    text = 'header\n"' + cell.replace('"', '""') + '",end\n'
    assert values(
        parse_csv_records(create_df(spark, "text string", [(text,)]), "text"), "cells"
    ) == [[cell, "end"]]


def test_load_errors_identify_record_and_column(spark):
    lines = [
        csv_line("good", salesShare="0.125", rank=""),
        csv_line("two faults", rank="12.0", audiCnt="2147483648"),
        csv_line("한" * 7),
        "too,few",
        csv_line("open quote", load_dt='"2025'),
    ]
    files_df = frame(spark, "daily_files", landed_file(1, "a.csv", "20251001", *lines))
    errors_df = landed.explode_record_errors(landed.validate_records(files_df))
    assert values(errors_df, "record_no", "column_name", "raw_value", "reason") == [
        (2, "audicnt", "2147483648", "out_of_range"),
        (2, "rank", "12.0", "not_numeric"),
        (3, "moviecd", "한" * 7, "too_long"),
        (4, "*", None, "field_count"),
        (5, "*", None, "field_count"),
    ]


def test_error_sample_preserves_total_count(spark):
    invalid_file = landed_file(1, "a.csv", "20251001", *[csv_line("1", rank="x")] * 150)
    errors_df = landed.explode_record_errors(
        landed.validate_records(frame(spark, "daily_files", invalid_file))
    )
    sample = values(
        landed.sample_errors(errors_df), "error_no", "record_no", "total_errors"
    )
    assert sample == [(n, n, 150) for n in range(1, 101)]


def test_manifest_loads_only_without_invalid_or_missing_mandatory_files(spark):
    def make_manifest(manifest_id, **mandatory_by_url):
        entries = [
            {"url": url, "mandatory": flag} for url, flag in mandatory_by_url.items()
        ]
        return {
            "manifest_id": manifest_id,
            "file_text": json.dumps({"entries": entries}),
        }

    contents = {"a": '{"movieCd": "a"}', "b": '{"movieCd": "b"}', "cut": '{"movieCd"'}
    files_df = frame(
        spark,
        "detail_files",
        *({"url": u, "file_text": t} for u, t in contents.items()),
    )
    manifests_df = frame(
        spark,
        "load_manifests",
        make_manifest(1, a=True, gone=False),
        make_manifest(2, b=True, gone=True),
        make_manifest(3, b=True, cut=False),
        make_manifest(4),
        {"manifest_id": 5, "file_text": '{"entries": ['},
    )
    listings_df = manifests.validate_listings(manifests_df, files_df)
    assert values(manifests.summarise_manifests(listings_df)) == [
        (1, 2, 1, 0, "loaded"),
        (2, 2, 1, 0, "missing_file"),
        (3, 2, 0, 1, "bad_file"),
        (4, 0, 0, 0, "skipped"),
        (5, None, None, None, "bad_manifest"),
    ]
    assert values(manifests.get_loadable_details(listings_df, files_df), "moviecd") == [
        "a"
    ]


def test_runs_request_previous_day_in_seoul_timezone(spark):
    seoul_midnight = datetime(2025, 10, 1, 15, tzinfo=UTC)
    runs_df = frame(
        spark,
        "job_runs",
        {"run_id": 1, "job_name": "weekly_load", "data_interval_end": seoul_midnight},
        {
            "run_id": 2,
            "job_name": "daily_load",
            "execution_date": seoul_midnight - timedelta(microseconds=1),
        },
    )
    assert values(
        schedule.build_run_requests(runs_df), "run_id", "request_query", "object_key"
    ) == [
        (1, "targetDt=20251001&weekGb=0", "weekly/weekly_20251001.csv"),
        (2, None, "daily/daily_20250930.csv"),
    ]
