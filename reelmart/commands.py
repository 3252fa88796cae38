"""Scheduler jobs, each taking a warehouse and only the options it needs.

A function's name defines its CLI command, its docstring the help text, and its parameters the
options. Every job is safe to rerun after a failure.
"""

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.feeds import schedule
from reelmart.feeds.charts import DAILY, WEEKLY
from reelmart.feeds.responses import Dates, to_iso_dates
from reelmart.plans import (
    chart_loads,
    collection,
    detail_loads,
    maintenance,
    refresh,
    tables,
)
from reelmart.plans.backfill import backfill as run_backfill
from reelmart.plans.chart_loads import LoadReport
from reelmart.quality import integrity
from reelmart.reports import dashboards
from reelmart.sources.datasets import DataFolder
from reelmart.sources.jdbc import SETTING_PREFIX, SqlWarehouse
from reelmart.sources.service import Fetcher, HttpTransport, RequestPolicy
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming import charts as live_charts
from reelmart.streaming import monitors, snapshots

SERVICE_KEY_VARIABLE = "REELMART_SERVICE_KEY"

COMMANDS: dict[str, Callable[..., None]] = {}

_LIVE_POLICY = RequestPolicy(attempts=3, pause_seconds=0.2)

log = logging.getLogger(__name__)


class MissingSetting(Exception):
    """Raised when a job cannot start because a required setting is missing."""


class IncompleteLoad(Exception):
    """Raised when a job finishes without loading all of its input."""


def _command(job: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def _require_complete(*reports: LoadReport) -> None:
    for report in reports:
        log.info(
            "Stored %d rows on %d dates",
            sum(report.loaded.values()),
            len(report.loaded),
        )
    skipped_dates = [day for report in reports for day in report.left_out]
    if skipped_dates:
        raise IncompleteLoad(
            f"These dates failed or had no rows: {', '.join(skipped_dates)}"
        )


def _read_movie_details(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(tables.MOVIE_DETAILS).read()


def _create_live_fetcher(service_url: str, workers: int) -> Fetcher:
    if SERVICE_KEY_VARIABLE not in os.environ:
        raise MissingSetting(f"Put the service key in {SERVICE_KEY_VARIABLE}.")
    transport = HttpTransport(service_url, os.environ[SERVICE_KEY_VARIABLE])
    return Fetcher(transport, _LIVE_POLICY, workers)


def _require_chart_responses(request_log: DataFrame) -> None:
    """Fail the job if any chart request failed. Failed movie detail requests are retried later."""
    request_log.groupBy("feed", "error").count().orderBy("feed", "error").show()
    failed_requests = request_log.filter(
        "feed != 'detail' AND error IS NOT NULL"
    ).select("feed", "target_dt")
    if failed_charts := sorted(
        f"{feed} {day}" for feed, day in failed_requests.distinct().collect()
    ):
        raise IncompleteLoad(f"These charts got no answer: {', '.join(failed_charts)}")


@_command
def collect(
    warehouse: Warehouse,
    inputs: DataFolder,
    dates: Dates,
    week_mode: str,
    service_url: str,
    workers: int,
) -> None:
    """Fetch and save API responses for the given dates, defaulting to those in the run log."""
    fetcher = _create_live_fetcher(service_url, workers)
    if dates is None:
        requests = schedule.build_chart_requests(inputs.read("job_runs"), [week_mode])
    else:
        requests = schedule.build_date_requests(warehouse.spark, dates, [week_mode])
    _require_chart_responses(
        collection.collect_feeds(
            fetcher, requests, _read_movie_details(warehouse), inputs
        )
    )


@_command
def collect_missing(
    warehouse: Warehouse, inputs: DataFolder, service_url: str, workers: int
) -> None:
    """Refetch the scheduled days and weeks that are missing from the raw tables."""
    fetcher = _create_live_fetcher(service_url, workers)
    raw_charts = [
        warehouse.table(tables.raw_chart(feed)).read() for feed in (DAILY, WEEKLY)
    ]
    requests = schedule.build_backfill_requests(
        schedule.find_missing_charts(inputs.read("job_runs"), *raw_charts)
    )
    _require_chart_responses(
        collection.collect_feeds(
            fetcher, requests, _read_movie_details(warehouse), inputs
        )
    )


@_command
def import_raw(warehouse: Warehouse, inputs: DataFolder) -> None:
    """Import the raw daily, weekly and movie detail tables from the inputs."""
    for feed in (DAILY, WEEKLY):
        chart_loads.import_history(
            warehouse, feed, inputs.read(tables.raw_chart(feed).name)
        )
    warehouse.table(tables.MOVIE_DETAILS).append_new(
        inputs.read("movie_details"), "moviecd"
    )


@_command
def publish_snapshots(warehouse: Warehouse, inputs: DataFolder, dates: Dates) -> None:
    """Publish the daily responses as one CSV snapshot per date."""
    responses = inputs.read("daily_responses")
    _require_complete(chart_loads.publish_snapshots(warehouse, DAILY, responses, dates))


@_command
def load_snapshots(warehouse: Warehouse, dates: Dates) -> None:
    """Load the published daily snapshots into the raw daily table."""
    _require_complete(chart_loads.load_snapshots(warehouse, DAILY, dates))


@_command
def load_daily(warehouse: Warehouse, inputs: DataFolder, dates: Dates) -> None:
    """Load the daily responses directly into the raw daily table."""
    responses = inputs.read("daily_responses")
    _require_complete(chart_loads.load_daily_responses(warehouse, responses, dates))


@_command
def load_files(warehouse: Warehouse, inputs: DataFolder, dates: Dates) -> None:
    """Load the landed CSV files into the raw daily table."""
    _require_complete(
        chart_loads.load_landed_files(warehouse, inputs.read("daily_files"), dates)
    )


@_command
def load_weekly(
    warehouse: Warehouse, inputs: DataFolder, dates: Dates, week_mode: str
) -> None:
    """Load one week mode's responses into its raw table."""
    responses = inputs.read("weekly_responses")
    _require_complete(
        chart_loads.load_weekly_responses(warehouse, responses, dates, week_mode)
    )


@_command
def load_details(warehouse: Warehouse, inputs: DataFolder, dates: Dates) -> None:
    """Load details for charted movies that are missing from the detail table."""
    responses = map(inputs.read, ("daily_responses", "detail_responses"))
    detail_loads.add_new_movies(warehouse, *responses, dates)


@_command
def load_manifests(warehouse: Warehouse, inputs: DataFolder) -> None:
    """Load the movie documents listed in the landed manifests."""
    landed_inputs = map(inputs.read, ("load_manifests", "detail_files"))
    failed_count = detail_loads.load_manifests(warehouse, *landed_inputs).count()
    if failed_count:
        raise IncompleteLoad(
            f"{failed_count} manifests failed; see {tables.FAILED_MANIFESTS.name}"
        )


@_command
def export_documents(warehouse: Warehouse, inputs: DataFolder) -> None:
    """Export each movie's latest fetched details as JSON documents with a manifest."""
    document_count = detail_loads.export_documents(
        warehouse, inputs.read("detail_responses")
    )
    log.info("Wrote %d documents", document_count)


@_command
def refresh_details(warehouse: Warehouse, inputs: DataFolder) -> None:
    """Replace stored details with the latest responses, and rebuild the movie history."""
    responses = inputs.read("detail_responses")
    detail_loads.refresh_details(warehouse, responses)
    maintenance.rebuild_movie_history(warehouse, responses)


@_command
def refresh_staging(warehouse: Warehouse) -> None:
    """Publish the staging views."""
    for spec in tables.RAW_TABLES:
        warehouse.existing(spec)
    refresh.publish_staging(warehouse)


@_command
def refresh_marts(warehouse: Warehouse) -> None:
    """Publish the staging views, and rebuild the dimension and both fact tables."""
    refresh_staging(warehouse)
    refresh.mart_summary(refresh.rebuild_marts(warehouse)).show(truncate=False)


@_command
def extend_marts(warehouse: Warehouse) -> None:
    """Rebuild the dimension, and append only newer days and weeks to the fact tables."""
    refresh_staging(warehouse)
    refresh.extend_marts(warehouse)


@_command
def check_marts(warehouse: Warehouse) -> None:
    """Show counts of mart rows that violate key, referential integrity or range constraints."""
    specs = (tables.DIM_MOVIE, tables.DAILY_FACT, tables.WEEKLY_FACT)
    marts = [warehouse.existing(spec).read() for spec in specs]
    integrity.check_star_schema(*marts).show(truncate=False)


@_command
def upsert_fact(warehouse: Warehouse, dates: Dates) -> None:
    """Upsert the raw daily rows for the given load dates into the current daily fact table."""
    raw_daily = warehouse.existing(tables.raw_chart(DAILY)).read(to_iso_dates(dates))
    maintenance.upsert_daily_fact(warehouse, raw_daily, _read_movie_details(warehouse))


@_command
def upsert_weekly_fact(warehouse: Warehouse, dates: Dates) -> None:
    """Upsert the raw weekly rows for the given load dates into the current weekly fact table."""
    raw_weekly = warehouse.existing(tables.raw_chart(WEEKLY)).read(to_iso_dates(dates))
    maintenance.upsert_weekly_fact(
        warehouse, raw_weekly, _read_movie_details(warehouse)
    )


@_command
def refresh_reports(warehouse: Warehouse, reports: list[str] | None) -> None:
    """Rebuild the dashboard report tables from the current facts maintained by the upsert jobs."""
    dashboards.store_reports(warehouse, reports)


@_command
def repair_fact(warehouse: Warehouse, inputs: DataFolder) -> None:
    """Backfill daily fact rows with late-arriving movie details, whether fetched or stored."""
    stored_details = _read_movie_details(warehouse)
    daily_fact = warehouse.table(tables.DAILY_FACT).read()
    fetched_movies = maintenance.find_late_arriving_movies(
        stored_details, inputs.read("detail_responses")
    )
    late_movies = fetched_movies.unionByName(
        maintenance.find_late_stored_movies(daily_fact, stored_details)
    )
    maintenance.repair_daily_fact(warehouse, late_movies)


@_command
def compact(warehouse: Warehouse) -> None:
    """Write a copy of the raw daily table with exact duplicates removed."""
    maintenance.compact_daily(
        warehouse, warehouse.existing(tables.raw_chart(DAILY)).read()
    )


@_command
def backfill(warehouse: Warehouse, inputs: DataFolder, dates: Dates) -> None:
    """Load all three feeds from their responses, and rebuild the star schema."""
    responses = map(
        inputs.read, ("daily_responses", "weekly_responses", "detail_responses")
    )
    reports = run_backfill(warehouse, *responses, dates)
    _require_complete(reports["daily"], reports["weekly"])


@_command
def publish_marts(warehouse: Warehouse) -> None:
    """Publish the stored star schema to the database configured by spark.reelmart.jdbc.*."""
    database = SqlWarehouse.configured(warehouse.spark)
    if database is None:
        raise MissingSetting(f"Set {SETTING_PREFIX}url to the database to publish to.")
    for spec in (tables.DIM_MOVIE, tables.DAILY_FACT, tables.WEEKLY_FACT):
        database.publish(warehouse.existing(spec).read(), spec.name)


@_command
def stream_files(
    warehouse: Warehouse, inputs: DataFolder, files_per_batch: int
) -> None:
    """Load the CSV files that have landed since the last run."""
    snapshots.ingest_landed_files(
        warehouse, inputs.stream("daily_files", files_per_batch)
    )


@_command
def stream_daily_fact(
    warehouse: Warehouse, inputs: DataFolder, files_per_batch: int
) -> None:
    """Update the live daily fact table from newly saved responses."""
    responses = inputs.stream("daily_responses", files_per_batch)
    live_charts.maintain_daily_fact(
        warehouse, responses, _read_movie_details(warehouse)
    )


@_command
def stream_weekly_chart(
    warehouse: Warehouse, inputs: DataFolder, files_per_batch: int
) -> None:
    """Update the live weekly chart from new raw rows."""
    live_charts.maintain_weekly_chart(
        warehouse, inputs.stream("weekly_boxoffice", files_per_batch)
    )


@_command
def stream_genre_totals(
    warehouse: Warehouse, inputs: DataFolder, files_per_batch: int
) -> None:
    """Update the daily genre totals from new raw rows."""
    raw_daily = inputs.stream("daily_boxoffice", files_per_batch)
    live_charts.maintain_genre_totals(
        warehouse, raw_daily, _read_movie_details(warehouse)
    )


@_command
def stream_movie_queue(
    warehouse: Warehouse, inputs: DataFolder, files_per_batch: int
) -> None:
    """Update the queue of movies with pending details."""
    streams = [
        inputs.stream(f"{feed}_responses", files_per_batch)
        for feed in ("daily", "detail")
    ]
    monitors.maintain_movie_queue(warehouse, *streams, _read_movie_details(warehouse))


@_command
def stream_feed_health(
    warehouse: Warehouse, inputs: DataFolder, files_per_batch: int
) -> None:
    """Update the hourly failure counts for each feed."""
    feeds = ("daily", "weekly", "detail")
    streams = {
        feed: inputs.stream(f"{feed}_responses", files_per_batch) for feed in feeds
    }
    monitors.maintain_feed_health(warehouse, streams)
