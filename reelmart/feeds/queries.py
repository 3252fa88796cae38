"""Feed queries that run directly on a data directory, without a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.feeds import charts, manifests, schedule
from reelmart.sources.datasets import read_inputs


def request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's target chart date, request parameters and file names.

    A chart is final once its day ends in Seoul, so each run requests the previous day. The date
    depends only on the run's logical time, so a rerun requests the same date.
    """
    return schedule.build_run_requests(*read_inputs(spark, data_dir, "job_runs"))


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled days and weeks that have no chart rows and need a backfill.

    The range spans the earliest to the latest target date of any run, and weeks are requested by
    their Sunday. ``runs`` distinguishes failed dates from dates that were never attempted.
    """
    inputs = read_inputs(
        spark, data_dir, "job_runs", "daily_boxoffice", "weekly_boxoffice"
    )
    return schedule.find_missing_charts(*inputs)


def discover_movie_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie code in the daily responses, when it was first seen and whether it is new.

    New codes need their details fetched. Superseded responses are included, since a movie dropped
    by a restatement may still have rows.
    """
    return charts.discover_codes(
        *read_inputs(spark, data_dir, "daily_responses", "movie_details")
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manifest's expected load outcome and its missing and broken file counts.

    A manifest fails if it cannot be parsed, lacks a mandatory file or lists a document that is not
    a JSON object with a movie code. Empty manifests are skipped. This is a dry run.
    """
    inputs = read_inputs(spark, data_dir, "load_manifests", "detail_files")
    return manifests.summarise_manifests(manifests.validate_listings(*inputs))
