"""End-to-end CLI tests, from API responses to marts and reports."""

import json
import uuid
from datetime import UTC, date, datetime

import pytest

from reelmart import commands
from reelmart.cli import main
from reelmart.sources.datasets import SCHEMAS
from reelmart.sources.jdbc import SqlWarehouse
from reelmart.sources.service import ServiceResponse
from tests import awkward
from tests.rows import (
    csv_line,
    daily_response,
    daily_row,
    detail_response,
    entry,
    landed_file,
    movie,
    values,
    weekly_response,
    weekly_row,
)


@pytest.fixture
def data_dir(tmp_path):
    inputs = {
        "daily_responses": [
            daily_response(1, "20251001", entry("1")),
            daily_response(2, "20251002", entry("1")),
            daily_response(3, "20251003", entry("1", movieNm="x" * 257)),
        ],
        "weekly_responses": [weekly_response(1, entry("1"))],
        "detail_responses": [detail_response(1, "1", {"genres": [{"genreNm": "SF"}]})],
        "daily_boxoffice": [daily_row("1", "20250930", "20250930")] * 2,
        "weekly_boxoffice": [weekly_row("1", "202539", "20250928")],
        "movie_details": [movie("2")],
        "daily_files": [
            landed_file(1, "a", "20251004", csv_line("1", showRange="20251004"))
        ],
        "detail_files": [{"url": "a", "file_text": '{"movieCd": "3"}'}],
        "load_manifests": [
            {"manifest_id": 1, "file_text": '{"entries": [{"url": "a"}]}'}
        ],
        "job_runs": [
            {"run_id": 1, "execution_date": datetime(2025, 10, 12, 15, tzinfo=UTC)}
        ],
    }
    for name in SCHEMAS:
        awkward.write_rows(
            tmp_path / "inputs" / f"{name}.parquet" / "0.parquet", name, inputs[name]
        )
    return str(tmp_path / "inputs")


class CliRunner:
    """Runs CLI commands against a single warehouse and reads its tables."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.raw, self.mart = (
            f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "mart")
        )

    def run(self, command: str) -> int:
        schema_args = ["--raw-schema", self.raw, "--mart-schema", self.mart]
        return main([*command.split(), "--warehouse", str(self.root), *schema_args])

    def raw_values(self, table: str, *columns: str) -> list:
        return values(self.spark.table(f"{self.raw}.{table}"), *columns)

    def mart_values(self, table: str, *columns: str) -> list:
        return values(self.spark.table(f"{self.mart}.{table}"), *columns)


@pytest.fixture
def shell(spark, tmp_path, data_dir):
    return CliRunner(spark, tmp_path)


def test_daily_pipeline_end_to_end(spark, shell, tmp_path):
    assert shell.run("backfill --date 2025-10-01") == 0
    assert shell.run("load-daily --date 2025-10-02 --date 2025-10-03") == 1
    assert shell.run("load-weekly --date 2025-10-09") == 1
    assert shell.run("extend-marts") == 0
    assert shell.run("upsert-fact --date 2025-10-02") == 0
    assert shell.mart_values("fact_daily_movie_stats", "genre_nm") == ["SF", "SF"]
    assert shell.mart_values("fact_daily_current", "movie_cd") == ["1"]
    assert shell.run("refresh-reports --report monthly_top_movies") == 0
    assert shell.mart_values("monthly_top_movies", "genre_nm", "chart_days") == [
        ("SF", 1)
    ]

    raw_dir = str(tmp_path / shell.raw)
    output_dir = str(tmp_path / "top")
    assert (
        main(["query", "monthly_top_movies", "--data", raw_dir, "--out", output_dir])
        == 0
    )
    assert values(spark.read.parquet(output_dir), "genre_nm", "chart_days") == [
        ("SF", 2)
    ]


def test_file_load_and_table_maintenance_commands(shell, monkeypatch, capsys):
    database = SqlWarehouse.embedded(shell.spark)
    monkeypatch.setattr(SqlWarehouse, "configured", lambda _: database)
    command_lines = [
        "import-raw",
        "publish-snapshots --date 2025-10-01..2025-10-02",
        "load-snapshots",
        "load-files",
        "load-manifests",
        "refresh-marts",
        "repair-fact",
        "check-marts",
        "publish-marts",
        "export-documents",
        "refresh-details",
        "upsert-weekly-fact",
        "compact",
    ]
    assert {line: shell.run(line) for line in command_lines} == dict.fromkeys(
        command_lines, 0
    )
    assert "orphan_movie" in capsys.readouterr().out
    assert shell.raw_values("movie_details", "moviecd") == ["1", "2", "3"]
    assert shell.raw_values("daily_boxoffice_compacted", "copies") == [1, 1, 1, 2]
    assert shell.mart_values("fact_weekly_current", "genre_nm") == ["SF"]
    fact_df = shell.spark.table(f"{shell.mart}.fact_daily_movie_stats")
    published_df = database.read("fact_daily_movie_stats", fact_df.schema, "dt")
    assert values(published_df, "genre_nm") == ["SF"] * 4


def test_streaming_commands(shell):
    stream_jobs = [name for name in commands.COMMANDS if name.startswith("stream-")]
    assert {name: shell.run(name) for name in stream_jobs} == dict.fromkeys(
        stream_jobs, 0
    )
    assert shell.mart_values("fact_daily_live", "movie_cd") == ["1"] * 3
    assert shell.raw_values("new_movie_queue", "movie_cd", "is_pending") == [
        ("1", False)
    ]


def test_collects_requested_and_missing_dates(shell, monkeypatch):
    def fake_transport(request, _):
        if "movie_cd" in request:
            return ServiceResponse(
                200, json.dumps({"movieInfoResult": {"movieInfo": {"movieNm": "New"}}})
            )
        return ServiceResponse(200, chart_body)

    chart_body = daily_response(1, "20251012", entry("new"))["body"]
    monkeypatch.setattr(commands, "HttpTransport", lambda *_: fake_transport)
    # The API key and URL are dummy test values.
    monkeypatch.setenv(commands.SERVICE_KEY_VARIABLE, "made-up-key")
    service_args = "--service-url https://charts.invalid --workers 2"
    assert shell.run(f"collect --date 2025-10-11 {service_args}") == 0
    assert shell.run(f"collect-missing {service_args}") == 0
    assert shell.run("load-daily --date 2025-10-11..2025-10-12") == 0
    assert shell.run("load-details --date 2025-10-12") == 0
    assert shell.raw_values("daily_boxoffice", "load_dt") == [
        "2025-10-11",
        "2025-10-12",
    ]
    assert shell.raw_values("movie_details", "moviecd", "movienm") == [("new", "New")]


def test_lists_queries_and_writes_query_output(spark, tmp_path, data_dir, capsys):
    assert main(["list"]) == 0
    assert "discover_movie_codes" in capsys.readouterr().out
    output_dir = str(tmp_path / "codes")
    assert (
        main(["query", "discover_movie_codes", "--data", data_dir, "--out", output_dir])
        == 0
    )
    assert values(spark.read.parquet(output_dir), "movie_cd", "sightings") == [("1", 3)]


def test_cutoff_is_accepted_only_by_queries_that_support_it(spark, data_dir, capsys):
    options = ["--data", data_dir, "--cutoff", "2025-09-29"]
    assert main(["query", "daily_chart_as_of", *options]) == 0
    assert "not_yet_known" in capsys.readouterr().out
    assert main(["query", "dim_movie", *options]) == 2


def test_jobs_report_invalid_arguments_and_missing_prerequisites(
    shell, monkeypatch, caplog
):
    monkeypatch.delenv(commands.SERVICE_KEY_VARIABLE, raising=False)
    for command in (
        "collect",
        "compact --date 2025-10-01",
        "load-daily --date 2025-10-02..2025-10-01",
    ):
        with pytest.raises(SystemExit, match="2"):
            shell.run(command)
    assert shell.run("collect --service-url https://charts.invalid") == 2
    assert shell.run("publish-marts") == 2
    assert shell.run("refresh-marts") == 2
    assert commands.SERVICE_KEY_VARIABLE in caplog.text
    assert "spark.reelmart.jdbc.url" in caplog.text


def test_repair_fact_backfills_late_arriving_details(shell):
    command_lines = ["import-raw", "refresh-marts", "load-details", "extend-marts"]
    assert [shell.run(line) for line in command_lines] == [0] * 4
    assert shell.mart_values("fact_daily_movie_stats", "genre_nm") == [None]
    assert shell.run("repair-fact") == 0
    assert shell.mart_values("fact_daily_movie_stats", "genre_nm") == ["SF"]


def test_rejected_daily_load_reports_invalid_row_and_column(shell):
    assert shell.run("load-daily") == 1
    expected = [
        ("2025-10-03", 1, "1", "movienm", "x" * 257, "too_long", date(2025, 10, 3))
    ]
    assert shell.raw_values("daily_load_errors") == expected


def test_collect_fails_when_chart_requests_fail(shell, monkeypatch, caplog):
    monkeypatch.setattr(
        commands, "HttpTransport", lambda *_: lambda *_: ServiceResponse(404, None)
    )
    # The API key and URL are dummy test values.
    monkeypatch.setenv(commands.SERVICE_KEY_VARIABLE, "made-up-key")
    assert (
        shell.run("collect --date 2025-10-11 --service-url https://charts.invalid") == 1
    )
    assert "daily 20251011, weekly 20251011" in caplog.text


def test_loads_files_from_landing_directories(shell, tmp_path):
    bucket = tmp_path / "bucket"
    manifest_entry = {
        "url": (bucket / "movie_details/7.json").as_uri(),
        "mandatory": True,
    }
    files = {
        "daily/daily_20251004.csv": landed_file(1, "", "", csv_line("영화"))[
            "file_text"
        ],
        "movie_details/7.json": '{"MOVIECD": 7}',
        "movie_details/8.json": '{"movieCd": "8"}',
        "manifests/latest.manifest": json.dumps({"entries": [manifest_entry]}),
    }
    for name, text in files.items():
        (bucket / name).parent.mkdir(parents=True, exist_ok=True)
        (bucket / name).write_text(text, encoding="utf-8-sig")
    for command in ("load-files", "stream-files", "load-manifests"):
        assert shell.run(f"{command} --data {bucket}") == 0
    for table in ("daily_boxoffice", "daily_boxoffice_landed"):
        assert shell.raw_values(table, "moviecd", "load_dt") == [("영화", "2025-10-04")]
    assert shell.raw_values("movie_details", "moviecd") == ["7"]
