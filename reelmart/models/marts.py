"""The star schema: a movie dimension and daily and weekly fact tables.

Fact tables store the measures as reported by the source. A movie with conflicting details has
several dimension rows, which fans out its fact rows; ``detail_key_conflicts`` reports these movies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import week_midpoint
from reelmart.operators.joins import salted_left_join
from reelmart.schemas import DAILY_FACT, DIM_MOVIE, WEEKLY_FACT


def build_movie_dimension(movie_info: DataFrame) -> DataFrame:
    """Select the scalar dimension columns from the staged movie details."""
    return movie_info.select(*DIM_MOVIE)


def enrich_chart(chart: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add genre and nation to chart rows and fill in missing titles. Unmatched rows are kept."""
    movies = dimension.select(
        "movie_cd", F.col("movie_nm").alias("stored_nm"), "genre_nm", "nation_nm"
    )
    enriched = salted_left_join(chart, movies, "movie_cd")
    return enriched.withColumn("movie_nm", F.coalesce("movie_nm", "stored_nm")).drop(
        "stored_nm"
    )


def daily_fact(daily_chart: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the fact table of box office measures per movie and day."""
    return enrich_chart(daily_chart, dimension).select(*DAILY_FACT)


def week_date_columns(start: Column, end: Column) -> dict[str, Column]:
    """Return the start, end and midpoint date columns of the weekly fact table."""
    return {
        "week_start_dt": start,
        "week_end_dt": end,
        "week_center_dt": week_midpoint(start),
    }


def weekly_fact(weekly_chart: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the fact table of box office measures per movie and week."""
    chart = weekly_chart.withColumns(
        week_date_columns(F.col("start_range"), F.col("end_range"))
    )
    return enrich_chart(chart, dimension).select(*WEEKLY_FACT)
