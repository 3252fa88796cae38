"""Run each streaming job on a data directory and return its output from a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.datasets import DataFolder
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming import charts, monitors, snapshots


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the latest valid version of each landed CSV file.

    Unlike the batch load, this validates files independently, so a bad file does not block others.
    An invalid version is recorded with its rejection reason and never overwrites existing data.
    """
    files = DataFolder(spark, data_dir).stream("daily_files")
    return snapshots.ingest_landed_files(Warehouse.scratch(spark), files).read()


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table from a stream of chart responses.

    For each day and movie, the most recently requested and fetched entry is kept, regardless of
    arrival order. Invalid responses are quarantined.
    """
    reader = DataFolder(spark, data_dir)
    responses = reader.stream("daily_responses")
    details = reader.read("movie_details")
    table = charts.maintain_daily_fact(Warehouse.scratch(spark), responses, details)
    return table.read().drop(*charts.ENTRY_LINEAGE_FIELDS)


def stream_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's latest weekly metrics from a stream of provisional and restated loads.

    ``rows_seen`` counts the rows received per week and movie; ``first_load_dt`` is their first load date.
    """
    raw_stream = DataFolder(spark, data_dir).stream("weekly_boxoffice")
    chart = charts.maintain_weekly_chart(Warehouse.scratch(spark), raw_stream).read()
    metric_cols = ("rank", "sales_amt", "audi_cnt", "audi_acc")
    return chart.select(
        "year_week_time",
        "movie_cd",
        *metric_cols,
        "load_dt",
        "first_load_dt",
        "rows_seen",
    )


def stream_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per genre from a stream of chart rows.

    A restated row replaces its earlier version, so totals can decrease and duplicates are not
    double-counted.
    """
    reader = DataFolder(spark, data_dir)
    raw_stream = reader.stream("daily_boxoffice")
    details = reader.read("movie_details")
    return charts.maintain_genre_totals(
        Warehouse.scratch(spark), raw_stream, details
    ).read()


def stream_new_movie_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly charted movies with their pending status and wait time for details.

    Wait time is measured from a movie's first chart appearance to its first valid detail response,
    and is zero if the details arrived first.
    """
    reader = DataFolder(spark, data_dir)
    streams = reader.stream("daily_responses"), reader.stream("detail_responses")
    return monitors.maintain_movie_queue(
        Warehouse.scratch(spark), *streams, reader.read("movie_details")
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly timeout and HTTP error metrics for the three feeds.

    Hours are in UTC and retries are counted. Response bodies are measured but not validated, so
    the metrics show outages rather than data quality issues.
    """
    reader = DataFolder(spark, data_dir, spread_documents=False)
    streams = {
        feed: reader.stream(f"{feed}_responses")
        for feed in ("daily", "weekly", "detail")
    }
    return monitors.maintain_feed_health(Warehouse.scratch(spark), streams).read()
