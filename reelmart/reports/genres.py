"""Reports by genre and nation. Movies without a known genre are grouped under null."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import coalesce_zero
from reelmart.models.movies import with_profile
from reelmart.operators.joins import lookup_join
from reelmart.operators.latest import top_per_key
from reelmart.operators.ranking import exact_medians


def _aggregate_by_movie_month(chart: DataFrame, *measures: str) -> DataFrame:
    return chart.groupBy("movie_cd", F.trunc("dt", "month").alias("month_start")).agg(
        *(F.sum(name).alias(name) for name in measures),
        F.count("*").alias("chart_days")
    )


def monthly_top(chart: DataFrame, details: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` movies by revenue for each month and genre."""
    monthly_df = with_profile(
        _aggregate_by_movie_month(chart, "sales_amt", "audi_cnt"), details, "genre_nm"
    )
    top_df = top_per_key(
        monthly_df,
        ["month_start", "genre_nm"],
        [F.desc("sales_amt"), "movie_cd"],
        count,
    )
    return top_df.select(
        "month_start",
        "genre_nm",
        "place",
        "movie_cd",
        "sales_amt",
        "audi_cnt",
        "chart_days",
    )


def month_genre_nation_cube(chart: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate by month, genre and nation with all subtotals; ``rolled_up`` is the grouping ID.

    A movie has one genre and one nation, so movie counts are additive except across months, where
    each movie is counted only in its first month. This lets the cube run on pre-aggregated data
    instead of individual rows.
    """
    measures = ("sales_amt", "audi_cnt", "show_cnt")
    dimensions = ("month_start", "genre_nm", "nation_nm")
    totals = [F.sum(name).alias(name) for name in measures]
    is_first_month = F.col("month_start") == F.min("month_start").over(
        Window.partitionBy("movie_cd")
    )
    monthly_df = _aggregate_by_movie_month(chart, *measures).withColumn(
        "is_first", is_first_month
    )
    preaggregated_df = (
        with_profile(monthly_df, details, "genre_nm", "nation_nm")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("charted"),
            F.count_if("is_first").alias("entered"),
            *totals
        )
    )
    movie_count = F.when(F.grouping("month_start") == 1, F.sum("entered")).otherwise(
        F.sum("charted")
    )
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            movie_count.alias("movies"),
            *totals
        )
        .select("rolled_up", *dimensions, "movies", *measures)
        .withColumn("audi_per_show", F.try_divide("audi_cnt", "show_cnt"))
    )


def weekly_shares(weekly_chart: DataFrame, details: DataFrame) -> DataFrame:
    """Compute weekly market share by genre, splitting a movie's revenue evenly among its genres."""
    movie_window = Window.partitionBy("movie_cd")
    genres_df = (
        details.select("moviecd", F.explode("genres.genreNm"))
        .toDF("movie_cd", "genre_nm")
        .filter(F.col("genre_nm") != "")
        .distinct()
        .withColumn("ways", F.count("*").over(movie_window))
        .withColumn(
            "is_first", F.col("genre_nm") == F.min("genre_nm").over(movie_window)
        )
    )
    enriched_df = lookup_join(weekly_chart, genres_df, "movie_cd").fillna(
        {"sales_amt": 0, "ways": 1, "is_first": True}
    )
    # Sum the integer amounts before dividing so that the weekly total stays exact.
    by_genre_count_df = enriched_df.groupBy("year_week_time", "genre_nm", "ways").agg(
        F.count("*").alias("movies"),
        F.sum("sales_amt").alias("unsplit"),
        F.sum(F.when(F.col("is_first"), F.col("sales_amt"))).alias("counted_once"),
    )
    genre_totals_df = by_genre_count_df.groupBy("year_week_time", "genre_nm").agg(
        F.sum("movies").alias("movies"),
        F.sum(F.col("unsplit") / F.col("ways")).alias("sales_amt"),
        F.sum("counted_once").alias("counted_once"),
    )
    week_total = F.sum("counted_once").over(Window.partitionBy("year_week_time"))
    market_share = F.try_divide("sales_amt", week_total)
    return genre_totals_df.withColumn("market_share", market_share).drop("counted_once")


def weekday_profile(chart: DataFrame, details: DataFrame) -> DataFrame:
    """Compute the day-of-week seasonality of admissions for each genre."""
    daily_totals_df = (
        with_profile(chart, details, "genre_nm")
        .groupBy("genre_nm", "dt")
        .agg(F.sum(coalesce_zero("audi_cnt")).alias("audi_cnt"))
    )
    genre_window = Window.partitionBy("genre_nm")
    genre_mean = F.sum("audi_cnt").over(genre_window) / F.sum("chart_days").over(
        genre_window
    )
    return (
        daily_totals_df.groupBy("genre_nm", (F.weekday("dt") + 1).alias("iso_weekday"))
        .agg(F.count("*").alias("chart_days"), F.sum("audi_cnt").alias("audi_cnt"))
        .withColumn("audi_per_day", F.col("audi_cnt") / F.col("chart_days"))
        .withColumn("weekday_index", F.try_divide("audi_per_day", genre_mean))
    )


def decay_curves(chart: DataFrame, details: DataFrame) -> DataFrame:
    """Compute audience retention relative to the opening week, by genre and week since release."""
    days_since_release = F.date_diff("dt", "open_dt")
    weekly_df = (
        with_profile(chart, details, "genre_nm", "open_dt")
        .filter(days_since_release >= 0)
        .groupBy(
            "movie_cd",
            "genre_nm",
            (F.floor(days_since_release / 7) + 1).cast("int").alias("week_no"),
        )
        .agg(F.sum(coalesce_zero("audi_cnt")).alias("audience"))
    )
    opening_audience = F.max(F.when(F.col("week_no") == 1, F.col("audience")))
    retention_df = (
        weekly_df.withColumn(
            "opening", opening_audience.over(Window.partitionBy("movie_cd"))
        )
        .filter(F.col("opening") > 0)
        .withColumn("retention", F.try_divide("audience", "opening"))
    )
    return exact_medians(
        retention_df, ["genre_nm", "week_no"], "retention"
    ).withColumnsRenamed(
        {"count": "movies", "mean": "mean_retention", "median": "median_retention"}
    )
