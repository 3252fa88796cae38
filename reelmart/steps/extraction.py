"""Extraction steps that turn API responses and landed documents into raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.feeds import charts, details
from reelmart.feeds.charts import DAILY, WEEKLY, ChartFeed
from reelmart.feeds.responses import is_accepted
from reelmart.operators.columns import conform_to_schema, project, with_model_names
from reelmart.schemas import MOVIE_DETAILS
from reelmart.sources.datasets import DataFolder


def _read_validated_charts(
    spark: SparkSession, data_dir: str, feed: ChartFeed
) -> DataFrame:
    return charts.validate_chart_responses(
        DataFolder(spark, data_dir).read(f"{feed.name}_responses"), feed
    )


def _read_flattened_charts(
    spark: SparkSession, data_dir: str, feed: ChartFeed
) -> DataFrame:
    entries_df = charts.explode_chart_entries(
        _read_validated_charts(spark, data_dir, feed).filter(is_accepted()), feed
    )
    return entries_df.select(
        "response_id", "target_dt", "position", *feed.raw_schema.names
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily table with its declared schema."""
    return DataFolder(spark, data_dir).read("daily_boxoffice")


def envelope_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily response and return its entry count or rejection reason."""
    entry_count = F.array_size("entries").alias("entries")
    return _read_validated_charts(spark, data_dir, DAILY).select(
        "response_id", entry_count, "reason"
    )


def flatten_daily_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted daily responses to one row per entry, including the chart header fields."""
    return _read_flattened_charts(spark, data_dir, DAILY)


def flatten_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted weekly responses to one row per entry, including the chart header fields."""
    return _read_flattened_charts(spark, data_dir, WEEKLY)


def stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily entry's reporting period and the load date derived from its request."""
    entries_df = _read_flattened_charts(spark, data_dir, DAILY)
    return entries_df.select(
        "response_id", "position", "showrange", "target_dt", "load_dt"
    )


def project_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select exactly the raw table's columns from the daily entries."""
    return project(_read_flattened_charts(spark, data_dir, DAILY), DAILY.raw_schema)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw daily rows to the weekly schema, filling weekly-only columns with null."""
    return conform_to_schema(table_scan(spark, data_dir), WEEKLY.raw_schema)


def rename_snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw daily columns to the snake_case names used by the models."""
    return with_model_names(table_scan(spark, data_dir), DAILY.record)


def extract_movie_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every occurrence of a movie code from the daily responses."""
    return charts.sightings(DataFolder(spark, data_dir).read("daily_responses"))


def quarantine_bad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each detail response and return its rejection reason, or null if it is valid."""
    validated_df = details.validate_detail_responses(
        DataFolder(spark, data_dir).read("detail_responses")
    )
    return validated_df.select("response_id", "movie_cd", "reason")


def project_movie_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 13 detail fields from each movie's latest accepted response."""
    validated_df = details.validate_detail_responses(
        DataFolder(spark, data_dir).read("detail_responses")
    )
    return details.get_latest_documents(validated_df).toDF(*MOVIE_DETAILS.names)


def json_ignorecase_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the detail fields of each landed document, matching keys case-insensitively."""
    parsed_df = details.parse_detail_documents(
        DataFolder(spark, data_dir).read("detail_files"), "file_text"
    )
    return parsed_df.toDF("url", *MOVIE_DETAILS.names)
