"""Tests for API fetching with fake transports. No test opens a network connection."""

import io
import json
import uuid
from datetime import UTC, datetime
from urllib.error import HTTPError, URLError

import pytest

from reelmart.feeds import schedule
from reelmart.plans import collection, tables
from reelmart.plans.backfill import backfill
from reelmart.sources.datasets import DataFolder
from reelmart.sources.service import (
    ServiceResponse,
    Fetcher,
    HttpTransport,
    RequestPolicy,
)
from tests.rows import (
    daily_response,
    entry,
    frame,
    movie,
    create_df,
    values,
    weekly_response,
)

# Dummy API key and base URL for these tests.
API_KEY = "made-up-key"
BASE_URL = "https://charts.invalid/rest/"


def test_fetches_each_unknown_code_once_and_records_failures_as_rows(spark, tmp_path):
    def fake_transport(request, timeout):
        (tmp_path / uuid.uuid4().hex).write_text(f"{request['resource']} {timeout}")
        if request["movie_cd"] == "slow":
            raise TimeoutError
        if request["movie_cd"] == "broken":
            raise OSError(f"cannot reach ?key={API_KEY}")
        return ServiceResponse(500 if request["movie_cd"] == "refused" else 200, "한")

    codes = ["a&b", "a&b", "slow", "broken", "refused", "stored", "", None]
    codes_df = create_df(spark, "movie_cd string", zip(codes))
    existing_df = frame(spark, "movie_details", movie("stored"))
    responses_df = collection.fetch_unknown_details(
        Fetcher(fake_transport, workers=2), codes_df, existing_df
    )
    for _ in range(2):
        assert values(responses_df.drop("fetched_at")) == [
            ("a&b", 200, "한", None),
            ("broken", None, None, "transport_error"),
            ("refused", 500, None, "http_error"),
            ("slow", None, None, "timeout"),
        ]
    sent_requests = sorted(path.read_text() for path in tmp_path.iterdir())
    assert len(sent_requests) == 4
    assert sent_requests[0] == "movie/searchMovieInfo.json?movieCd=a%26b 20.0"


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([503, 429, 200], 200), ([404, 200], 404), ([500, 500, 500, 200], 500)],
)
def test_retries_only_transient_failures(statuses, final):
    responses = (ServiceResponse(status, "") for status in statuses)
    assert (
        RequestPolicy(attempts=3).send(lambda *_: next(responses), {}).http_status
        == final
    )


class _FakeResponse(io.BytesIO):
    status = 200


def test_http_transport_adds_api_key_without_exposing_it():
    calls = []

    def open_url(url, timeout):
        calls.append((url, timeout))
        return _FakeResponse("한".encode())

    transport = HttpTransport(BASE_URL, API_KEY, open_url)
    assert transport({"resource": "a.json?b=1"}, 20) == ServiceResponse(200, "한")
    assert calls == [(f"{BASE_URL}a.json?b=1&key={API_KEY}", 20)]
    assert API_KEY not in repr(Fetcher(transport))
    with pytest.raises(TimeoutError):
        transport({"resource": "a.json?b=1"}, -1)


@pytest.mark.parametrize(
    ("failure", "status", "error"),
    [
        (HTTPError(API_KEY, 403, "refused", None, None), 403, "http_error"),
        (URLError(TimeoutError()), None, "timeout"),
        (URLError(API_KEY), None, "transport_error"),
    ],
)
def test_classifies_http_failures(failure, status, error):
    def open_url(url, timeout):
        raise failure

    outcome = RequestPolicy().send(
        HttpTransport(BASE_URL, API_KEY, open_url), {"resource": "a?b"}
    )
    assert outcome[1:] == (status, None, error)


def test_backfill_loads_collected_responses(spark, warehouse, tmp_path):
    bodies = {
        "boxoffice/searchDailyBoxOfficeList.json?targetDt=20251001": daily_response(
            1, "20251001", entry("1")
        )["body"],
        "boxoffice/searchWeeklyBoxOfficeList.json?targetDt=20251001&weekGb=0": weekly_response(
            1, entry("1")
        )[
            "body"
        ],
        "movie/searchMovieInfo.json?movieCd=1": json.dumps(
            {"movieInfoResult": {"movieInfo": {"genres": [{"genreNm": "SF"}]}}}
        ),
    }
    fetcher = Fetcher(
        lambda request, _: ServiceResponse(200, bodies[request["resource"]]), workers=2
    )
    interval_end = datetime(2025, 10, 1, 15, tzinfo=UTC)
    jobs = [
        "daily_extract",
        "daily_extract",
        "detail_load",
        "weekly_load",
        "daily_load",
    ]
    runs_df = frame(
        spark,
        "job_runs",
        *({"job_name": job, "data_interval_end": interval_end} for job in jobs),
    )
    requests_df = schedule.build_chart_requests(runs_df)
    reader = DataFolder(spark, str(tmp_path))
    for _ in range(2):
        outcomes_df = collection.collect_feeds(
            fetcher, requests_df, frame(spark, "movie_details"), reader
        )
        assert values(outcomes_df, "feed", "error") == [
            ("daily", None),
            ("detail", None),
            ("weekly", None),
        ]

    response_dfs = [
        reader.read(f"{feed}_responses") for feed in ("daily", "weekly", "detail")
    ]
    assert [len(set(values(df, "response_id"))) for df in response_dfs] == [2, 2, 2]
    assert backfill(warehouse, *response_dfs)["daily"].loaded == {"2025-10-01": 1}
    fact_df = warehouse.table(tables.WEEKLY_FACT).read()
    assert values(fact_df, "movie_cd", "genre_nm") == [("1", "SF")]
