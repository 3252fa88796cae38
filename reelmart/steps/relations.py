"""Join, deduplication and filtering steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.feeds import charts
from reelmart.functions.dates import chart_day
from reelmart.models import marts, staging
from reelmart.models import queries as models
from reelmart.operators.joins import semi_join
from reelmart.plans import refresh
from reelmart.plans.detail_loads import filter_new_movies
from reelmart.plans.queries import FIRST_BATCH_THROUGH, loaded_by
from reelmart.sources.datasets import DataFolder, read_inputs
from reelmart.sources.warehouse import Warehouse

_LOAD_COLUMNS = ("movie_cd", "load_dt", "rank", "sales_amt", "audi_cnt")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored movie details on all columns, including arrays."""
    return DataFolder(spark, data_dir).read("movie_details").distinct()


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie codes that have stored details."""
    return (
        DataFolder(spark, data_dir).read("movie_details").select("moviecd").distinct()
    )


def first_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each movie code in the daily responses."""
    return charts.get_first_occurrences(
        DataFolder(spark, data_dir).read("daily_responses")
    )


def known_movies_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie codes in the daily responses that have stored details."""
    stored_codes = distinct_keys(spark, data_dir).toDF("movie_cd")
    return semi_join(
        first_seen_keys(spark, data_dir).select("movie_cd"), stored_codes, "movie_cd"
    )


def new_movies_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie codes in the daily responses that have no stored details."""
    movie_codes = first_seen_keys(spark, data_dir).select("movie_cd")
    return filter_new_movies(movie_codes, distinct_keys(spark, data_dir))


def latest_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load for each daily range and movie."""
    return models.stg_daily_boxoffice(spark, data_dir).select(
        "show_range", *_LOAD_COLUMNS
    )


def latest_weekly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load for each week and movie."""
    return models.stg_weekly_boxoffice(spark, data_dir).select(
        "year_week_time", *_LOAD_COLUMNS
    )


def enrich_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged daily rows with genre and nation from the movie dimension."""
    staged = models.stg_daily_boxoffice(spark, data_dir)
    dimension = models.dim_movie(spark, data_dir)
    return marts.enrich_chart(staged, dimension).select(
        "show_range", *_LOAD_COLUMNS, "genre_nm", "nation_nm"
    )


def enrich_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged weekly rows with genre and nation from the movie dimension."""
    staged = models.stg_weekly_boxoffice(spark, data_dir)
    dimension = models.dim_movie(spark, data_dir)
    return marts.enrich_chart(staged, dimension).select(
        "year_week_time", *_LOAD_COLUMNS, "genre_nm", "nation_nm"
    )


def high_water_mark(
    spark: SparkSession, data_dir: str, loaded_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Return the latest day and week in the fact tables after loading up to ``loaded_through``."""
    warehouse = Warehouse.scratch(spark)
    dimension = models.dim_movie(spark, data_dir)
    raw_dfs = read_inputs(spark, data_dir, "daily_boxoffice", "weekly_boxoffice")
    daily, weekly = (df.filter(loaded_by(loaded_through)) for df in raw_dfs)
    daily_fact = refresh.extend_daily_fact(
        warehouse, staging.stage_daily_chart(daily), dimension
    )
    weekly_fact = refresh.extend_weekly_fact(
        warehouse, staging.stage_weekly_chart(weekly), dimension
    )
    latest_day = F.lit(daily_fact.last_partition()).cast("date").alias("dt")
    return weekly_fact.read().agg(
        latest_day, F.max("year_week_time").alias("year_week_time")
    )


def incremental_by_date(
    spark: SparkSession, data_dir: str, loaded_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Select staged daily rows incrementally, using the high-water mark as of ``loaded_through``."""
    raw = DataFolder(spark, data_dir).read("daily_boxoffice")
    latest_day = (
        raw.filter(loaded_by(loaded_through))
        .agg(F.max(chart_day("showrange")))
        .first()[0]
    )
    return refresh.days_after(staging.stage_daily_chart(raw), latest_day)


def incremental_by_week(
    spark: SparkSession, data_dir: str, loaded_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Select staged weekly rows incrementally, using the high-water mark as of ``loaded_through``."""
    raw = DataFolder(spark, data_dir).read("weekly_boxoffice")
    latest_week = (
        raw.filter(loaded_by(loaded_through)).agg(F.max("yearweektime")).first()[0]
    )
    return refresh.weeks_after(staging.stage_weekly_chart(raw), latest_week)
