"""Freshness checks that measure how far the raw chart tables lag behind the job schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.feeds.schedule import CHART_JOBS, target_day
from reelmart.functions.dates import chart_day, either_date, week_key_monday


def _feed_freshness(
    feed_name: str,
    raw_df: DataFrame,
    period_column: str,
    period_start: Column,
    job_runs: DataFrame,
) -> DataFrame:
    due_date = (
        job_runs.filter(F.col("job_name") == CHART_JOBS[feed_name])
        .select(F.max(target_day()))
        .scalar()
    )
    # Deduplicate first to avoid parsing the same date strings for every row.
    distinct_dates = raw_df.select(period_column, "load_dt").distinct()
    latest_dates = distinct_dates.select(
        F.lit(feed_name).alias("feed"),
        F.max(period_start).alias("last_period_dt"),
        F.max(either_date("load_dt")).alias("last_load_dt"),
    )
    days_behind = F.date_diff("due_dt", "last_load_dt")
    return latest_dates.withColumn("due_dt", due_date).withColumn(
        "days_behind", days_behind
    )


def chart_freshness(
    job_runs: DataFrame, raw_daily: DataFrame, raw_weekly: DataFrame
) -> DataFrame:
    """Report each chart's latest period, latest load and lag behind its job's latest target date."""
    chart_date = chart_day("showrange")
    week_start = week_key_monday(F.col("yearweektime"))
    daily_freshness = _feed_freshness(
        "daily", raw_daily, "showrange", chart_date, job_runs
    )
    return daily_freshness.unionByName(
        _feed_freshness("weekly", raw_weekly, "yearweektime", week_start, job_runs)
    )
