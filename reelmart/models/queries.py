"""The models, computed directly from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import marts, movies, staging
from reelmart.sources.datasets import DataFolder


def stg_daily_boxoffice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed daily chart, deduplicated to the latest load per day and movie.

    Reruns and restatements leave several raw rows per date range string and movie. Deduplication is
    per movie, so a movie missing from a later load keeps its earlier row. Rows with unparseable
    dates are kept, with those dates set to null.
    """
    return staging.stage_daily_chart(
        DataFolder(spark, data_dir).read("daily_boxoffice")
    )


def stg_weekly_boxoffice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed weekly chart, deduplicated to the latest load per week and movie.

    A week is loaded on several dates, initially with provisional figures. Deduplication is per
    movie, so two movies in the same week can share a rank.
    """
    return staging.stage_weekly_chart(
        DataFolder(spark, data_dir).read("weekly_boxoffice")
    )


def stg_movie_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed movie details with their array columns, primary nation and primary genre.

    The primary value is the first element of its array. Only exact duplicates are removed, so
    conflicting rows for a movie code stay visible instead of being resolved silently.
    """
    return staging.stage_movie_info(DataFolder(spark, data_dir).read("movie_details"))


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened movie dimension.

    It has one row per staged detail row, whether or not the movie ever charted. A movie code with
    conflicting details therefore appears more than once.
    """
    return marts.build_movie_dimension(stg_movie_info(spark, data_dir))


def fact_daily_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's reported daily metrics, enriched with its title, genre and nation.

    Dashboards read this table. Movies without details are kept, with a null genre and nation. The
    chart's title takes precedence unless it is null.
    """
    return marts.daily_fact(
        stg_daily_boxoffice(spark, data_dir), dim_movie(spark, data_dir)
    )


def fact_weekly_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's reported weekly metrics, enriched with its title, genre and nation.

    Movies are joined as in the daily fact table. The week's midpoint provides a single date for
    plotting on a time axis.
    """
    return marts.weekly_fact(
        stg_weekly_boxoffice(spark, data_dir), dim_movie(spark, data_dir)
    )


def movie_lists_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each movie's nations and genres to JSON for consumers that need flat columns.

    Strings are truncated to 500 bytes. ``was_cut`` flags rows whose JSON is invalid as a result.
    """
    return movies.lists_as_json(DataFolder(spark, data_dir).read("movie_details"))
