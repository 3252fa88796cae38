"""Fetch charts and movie details from the APIs and log the responses for downstream loads.

Fetching is decoupled from loading so that a load can be rerun without further API requests.
"""

import time
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.feeds import charts
from reelmart.operators.columns import union_all
from reelmart.operators.joins import anti_join
from reelmart.sources.datasets import SCHEMAS, DataFolder
from reelmart.sources.paths import any_path_matches
from reelmart.sources.service import chart_resource, resource

_CHART_REQUEST = ("feed", "request_id", "target_dt", "week_gb")
_MAX_WRITERS = 256


class Service(Protocol):
    """Client that sends a DataFrame of requests, like :class:`reelmart.sources.service.Fetcher`."""

    def fetch(self, requests: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return each request's ``passthrough_columns`` with its saved response."""


def fetch_chart_requests(service: Service, requests: DataFrame) -> DataFrame:
    """Fetch a chart for each row of ``feed``, ``request_id``, ``target_dt`` and ``week_gb``."""
    return service.fetch(
        requests.withColumn("resource", chart_resource()), *_CHART_REQUEST
    )


def fetch_unknown_details(
    service: Service, chart_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Fetch details for each distinct ``movie_cd`` in ``chart_df`` missing from ``stored_df``."""
    codes = chart_df.select("movie_cd").filter(F.col("movie_cd") != "").distinct()
    new_codes = anti_join(
        codes, stored_df.select(F.col("moviecd").alias("movie_cd")), "movie_cd"
    )
    return service.fetch(
        new_codes.withColumn("resource", resource("detail")), "movie_cd"
    )


def collect_feeds(
    service: Service, requests: DataFrame, stored_details: DataFrame, logs: DataFolder
) -> DataFrame:
    """Fetch the requested charts, then the details of any new movies in the daily charts.

    All responses, including failures, are appended to the three response logs in ``logs``. Returns
    one row per request with its HTTP status, error and body size.
    """
    chart_df = fetch_chart_requests(service, requests)
    responses = {
        feed: _append_to_log(
            logs, f"{feed}_responses", chart_df.filter(F.col("feed") == feed)
        )
        for feed in ("daily", "weekly")
    }
    detail_df = fetch_unknown_details(
        service, charts.sightings(responses["daily"]), stored_details
    )
    responses["detail"] = _append_to_log(logs, "detail_responses", detail_df)
    feed_dfs = (df.withColumn("feed", F.lit(feed)) for feed, df in responses.items())
    return union_all(feed_dfs, fill_missing=True).select(
        "feed",
        "target_dt",
        "week_gb",
        "movie_cd",
        "http_status",
        "error",
        F.octet_length("body").alias("body_bytes"),
    )


def _append_to_log(logs: DataFolder, name: str, responses: DataFrame) -> DataFrame:
    """Append responses to a log, partitioned by ``target_dt`` where applicable.

    IDs start at the current time in nanoseconds and grow more slowly than the clock advances during
    the write, so they exceed all earlier IDs without having to read the log.
    """
    partition_id = F.spark_partition_id()
    row_offset = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("long"), 33
    )
    response_id = time.time_ns() + row_offset * _MAX_WRITERS + partition_id
    log_df = responses.coalesce(_MAX_WRITERS).withColumn("response_id", response_id)
    columns = SCHEMAS[name].names
    path = logs.path(name)
    # Spark would ignore an imported log's top-level files if partition directories were added.
    is_partitioned = "target_dt" in columns and not any_path_matches(
        logs.spark, f"{path}/*.parquet"
    )
    log_df.select(*columns).write.parquet(
        path, "append", "target_dt" if is_partitioned else None
    )
    return log_df
