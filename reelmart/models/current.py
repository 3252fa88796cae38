"""Current-state charts, deduplicated to one row per period and movie for reports to aggregate.

The staging views key on the raw range string and retain rows with null keys. These models key on
the parsed date instead and drop rows with a null period or movie.

Reports take a current chart as input. It can be computed from the raw rows on demand, or read from
the current fact tables maintained by the upserts, which avoids each report's largest shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import chart_day, either_date
from reelmart.operators.columns import with_pushdown_barrier, with_model_names
from reelmart.operators.latest import latest_per_key
from reelmart.schemas import (
    DAILY_RECORD,
    DATE,
    MEASURES,
    WEEKLY_RECORD,
    Fields,
    model_fields,
)
from reelmart.sources.datasets import DataFolder

DAILY_KEY = ("movie_cd", "dt")
WEEKLY_KEY = ("movie_cd", "year_week_time")


def precedence_columns(fields: Fields, selected: Sequence[str] = ()) -> list[str]:
    """Return the columns that rank row versions: the load date, then tie-breakers in table order.

    Columns after the last ``selected`` one cannot affect the result, so they are pruned and never
    read.
    """
    order = [
        "load_dt",
        *(n for n in model_fields(fields) if n not in ("movie_cd", "load_dt")),
    ]
    return order[: max(map(order.index, selected)) + 1] if selected else order


def version_fields(fields: Fields) -> Fields:
    """Return the model names and types of a chart's raw columns, with ``load_dt`` as a date."""
    return {**model_fields(fields), "load_dt": DATE}


def daily_versions(raw: DataFrame) -> DataFrame:
    """Return all raw daily rows with a non-null key, adding ``dt`` and parsing ``load_dt``."""
    df = with_model_names(raw, DAILY_RECORD)
    return (
        with_pushdown_barrier(df, "dt", chart_day("show_range"))
        .withColumn("load_dt", either_date("load_dt"))
        .filter(F.col("movie_cd").isNotNull() & F.col("dt").isNotNull())
    )


def weekly_versions(raw: DataFrame) -> DataFrame:
    """Return all raw weekly rows with a non-null key, parsing ``load_dt``."""
    return (
        with_model_names(raw, WEEKLY_RECORD)
        .withColumn("load_dt", either_date("load_dt"))
        .filter(F.col("movie_cd").isNotNull() & F.col("year_week_time").isNotNull())
    )


def current_daily(raw: DataFrame, *measures: str) -> DataFrame:
    """Return the latest ``measures`` (all by default) per ``dt`` and ``movie_cd``."""
    latest = latest_per_key(
        daily_versions(raw), DAILY_KEY, precedence_columns(DAILY_RECORD, measures)
    )
    return latest.select("dt", "movie_cd", *(measures or MEASURES))


def current_weekly(raw: DataFrame, *measures: str) -> DataFrame:
    """Return the latest ``measures`` (all by default) per ``year_week_time`` and ``movie_cd``."""
    latest = latest_per_key(
        weekly_versions(raw), WEEKLY_KEY, precedence_columns(WEEKLY_RECORD, measures)
    )
    return latest.select("year_week_time", "movie_cd", *(measures or MEASURES))


def read_daily_chart(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the raw daily chart from ``data_dir`` and apply :func:`current_daily`."""
    return current_daily(DataFolder(spark, data_dir).read("daily_boxoffice"), *measures)


def read_weekly_chart(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the raw weekly chart from ``data_dir`` and apply :func:`current_weekly`."""
    return current_weekly(
        DataFolder(spark, data_dir).read("weekly_boxoffice"), *measures
    )
