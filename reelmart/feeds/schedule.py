"""Build chart requests from the run log or explicit dates, never from wall-clock time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.feeds.responses import Dates, to_target_dates
from reelmart.functions.dates import (
    chart_day,
    format_compact_date,
    local_date,
    week_key,
)
from reelmart.functions.numbers import coalesce_zero

MARKET_TIMEZONE = "Asia/Seoul"

# The job that fetches each feed's chart.
CHART_JOBS = {"daily": "daily_extract", "weekly": "weekly_load"}

_FULL_WEEK_MODE = "0"
_SUNDAY = 6

# Per-job templates for the query string and snapshot keys, formatted with the target date.
_TEMPLATES_BY_JOB = {
    "request_query": {
        "daily_extract": "targetDt=%s",
        "detail_load": "targetDt=%s",
        "weekly_load": "targetDt=%s&weekGb=0",
    },
    "staging_key": {
        "daily_extract": "staging/daily_%s.csv",
        "weekly_load": "staging/weekly_%s.csv",
    },
    "object_key": {
        "daily_extract": "daily/daily_%s.csv",
        "daily_load": "daily/daily_%s.csv",
        "weekly_load": "weekly/weekly_%s.csv",
    },
}


def target_day(timezone: str = MARKET_TIMEZONE, lag_days: int = 1) -> Column:
    """Return a run's target date: by default the last complete day in the market's time zone."""
    return F.date_sub(
        local_date(F.coalesce("data_interval_end", "execution_date"), timezone),
        lag_days,
    )


def build_run_requests(
    runs: DataFrame, timezone: str = MARKET_TIMEZONE, lag_days: int = 1
) -> DataFrame:
    """Return each run's target date and the request parameters and file names derived from it."""
    run_dates = runs.select(
        "run_id",
        "job_name",
        format_compact_date(target_day(timezone, lag_days)).alias("target_dt"),
    )

    def render_for_job(templates: dict[str, str]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("job_name") == job, F.format_string(template, "target_dt"))
                for job, template in templates.items()
            )
        )

    return run_dates.withColumns(
        {
            name: render_for_job(templates)
            for name, templates in _TEMPLATES_BY_JOB.items()
        }
    )


def snapshot_key() -> Column:
    """Build the object key for a chart snapshot from ``feed`` and ``target_dt``."""
    return F.format_string("%s/%s_%s.csv", "feed", "feed", "target_dt")


def document_key() -> Column:
    """Build the object key for a movie detail document from ``movie_cd``."""
    return F.format_string("movie_details/%s.json", F.url_encode("movie_cd"))


def _with_request_keys(requests: DataFrame) -> DataFrame:
    """Add ``feed`` and a deterministic ``request_id`` to each target date and week mode pair."""
    return requests.select(
        "target_dt",
        "week_gb",
        F.when(F.col("week_gb").isNull(), "daily").otherwise("weekly").alias("feed"),
        F.concat_ws("", "target_dt", "week_gb").cast("bigint").alias("request_id"),
    )


def build_chart_requests(
    runs: DataFrame, week_modes: Sequence[str] = (_FULL_WEEK_MODE,)
) -> DataFrame:
    """Build the distinct chart requests for the given runs."""
    job = F.col("job_name")
    modes = F.when(job == "weekly_load", F.lit(list(week_modes))).when(
        job.isin("daily_extract", "detail_load"), F.lit([None])
    )
    target_dt = format_compact_date(target_day()).alias("target_dt")
    return _with_request_keys(
        runs.select(target_dt, F.explode(modes).alias("week_gb")).distinct()
    )


def build_date_requests(
    spark: SparkSession, dates: Dates, week_modes: Sequence[str]
) -> DataFrame:
    """For each date, build one daily request and one weekly request per week mode."""
    requests = [
        (day, mode) for day in to_target_dates(dates) for mode in (None, *week_modes)
    ]
    return _with_request_keys(
        spark.createDataFrame(requests, "target_dt string, week_gb string")
    )


def build_backfill_requests(gaps: DataFrame) -> DataFrame:
    """Build requests to backfill the gaps returned by :func:`find_missing_charts`."""
    return _with_request_keys(
        gaps.withColumn("week_gb", F.when(F.col("feed") == "weekly", _FULL_WEEK_MODE))
    )


def find_missing_charts(
    runs: DataFrame, daily: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Return scheduled daily and weekly (Sunday) dates with no chart rows, and their run counts."""
    runs_per_day = runs.groupBy(target_day().alias("day")).agg(
        *(
            F.count_if(F.col("job_name") == job).alias(feed)
            for feed, job in CHART_JOBS.items()
        )
    )
    date_spine = (
        runs_per_day.select(F.sequence(F.min("day"), F.max("day")).alias("days"))
        .select(F.explode("days").alias("day"))
        .join(runs_per_day, "day", "left")
        .withColumn("year_week_time", week_key(F.col("day")))
    )
    loaded_days = daily.select("showrange").distinct().select(chart_day("showrange"))
    loaded_weeks = weekly.select("yearweektime").distinct()
    sundays = date_spine.filter(F.weekday("day") == _SUNDAY)

    def find_gaps(
        feed: str, expected: DataFrame, loaded: DataFrame, join_key: str
    ) -> DataFrame:
        return expected.join(loaded.toDF(join_key), join_key, "left_anti").select(
            F.lit(feed).alias("feed"),
            format_compact_date(F.col("day")).alias("target_dt"),
            "year_week_time",
            coalesce_zero(feed).alias("runs"),
        )

    return find_gaps("daily", date_spine, loaded_days, "day").unionByName(
        find_gaps("weekly", sundays, loaded_weeks, "year_week_time")
    )
