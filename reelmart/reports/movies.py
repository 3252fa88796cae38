"""Movie-level reports: chart runs, opening performance, milestones and competition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import coalesce_zero
from reelmart.models.movies import movie_profiles, with_profile
from reelmart.operators.joins import lookup_join
from reelmart.operators.latest import top_per_key
from reelmart.operators.ranking import with_day_number, with_rank

MILESTONES = (10_000, 100_000, 1_000_000, 10_000_000)


def lifetimes(chart: DataFrame) -> DataFrame:
    """Aggregate each movie's chart date range, totals, peaks and latest cumulative totals."""
    audience = F.col("audi_cnt")
    # Highest audience, then earliest date. A packed numeric key avoids the sort a struct needs.
    peak_sort_key = F.shiftleft(audience.cast("bigint"), 31) - F.unix_date("dt")

    def get_latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("dt"))).alias(name)

    return chart.groupBy("movie_cd").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("chart_days"),
        F.sum("sales_amt").alias("sales_amt"),
        F.sum(audience).alias("audi_cnt"),
        F.min("rank").alias("best_rank"),
        F.max("scrn_cnt").alias("max_screens"),
        F.max_by("dt", peak_sort_key).alias("peak_dt"),
        get_latest_non_null("sales_acc"),
        get_latest_non_null("audi_acc"),
    )


def openings(chart: DataFrame, details: DataFrame) -> DataFrame:
    """Compute preview, opening-day, week 1 and week 2 admissions and retention per release."""
    days_since_release = F.date_diff("dt", "open_dt")
    period_conditions = {
        "preview_audi": days_since_release < 0,
        "opening_day_audi": days_since_release == 0,
        "week1_audi": days_since_release.between(0, 6),
        "week2_audi": days_since_release.between(7, 13),
        "total_audi": F.lit(True),
    }
    audience_aggs = [
        coalesce_zero(F.sum(F.when(condition, F.col("audi_cnt")))).alias(name)
        for name, condition in period_conditions.items()
    ]
    date_range = chart.select(
        F.struct(F.min("dt").alias("first"), F.max("dt").alias("last"))
    )
    is_fully_observed = F.col("open_dt").between(
        F.col("span.first"), F.date_sub("span.last", 13)
    )
    return (
        with_profile(chart, details, "open_dt")
        .filter(F.col("open_dt").isNotNull())
        .groupBy("movie_cd", "open_dt")
        .agg(*audience_aggs)
        .withColumn("span", date_range.scalar())
        .withColumn("second_week_hold", F.try_divide("week2_audi", "week1_audi"))
        .withColumn("opening_multiple", F.try_divide("total_audi", "week1_audi"))
        .withColumn("fully_observed", is_fully_observed)
        .drop("span")
    )


def milestones_reached(
    chart: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Find the date each movie's reported audience reached each milestone, ranked by days taken."""

    def build_milestone_struct(milestone: int) -> Column:
        qualifying_date = F.when(F.col("audi_acc") >= milestone, F.col("dt"))
        return F.struct(
            F.lit(milestone).cast("bigint").alias("milestone"),
            F.min(qualifying_date).alias("reached_dt"),
            F.min_by("audi_acc", qualifying_date).alias("audi_acc"),
            F.date_diff(F.min(qualifying_date), F.min("dt")).alias("days_taken"),
        )

    reached_milestones = (
        chart.groupBy("movie_cd")
        .agg(F.array(*map(build_milestone_struct, milestones)).alias("passings"))
        .select("movie_cd", F.inline("passings"))
        .filter(F.col("reached_dt").isNotNull())
    )
    return with_rank(reached_milestones, "milestone", F.col("days_taken"), "speed_rank")


def runs(chart: DataFrame) -> DataFrame:
    """Find each movie's runs of consecutive chart days. Unloaded dates do not break a run."""
    # Safe to broadcast: one row per date, regardless of the number of chart entries.
    calendar = F.broadcast(with_day_number(chart.select("dt").distinct()))
    movie_window = Window.partitionBy("movie_cd")
    run_window = movie_window.orderBy("start_dt")
    return (
        chart.join(calendar, "dt")
        .withColumn(
            "run", F.col("day_no") - F.row_number().over(movie_window.orderBy("dt"))
        )
        .groupBy("movie_cd", "run")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count("*").alias("chart_days"),
            F.min("rank").alias("best_rank"),
            F.sum("audi_cnt").alias("audi_cnt"),
        )
        .withColumnRenamed("run", "run_no")
        .withColumn("run_no", F.row_number().over(run_window))
        .withColumn(
            "days_away", F.date_diff("start_dt", F.lag("end_dt").over(run_window)) - 1
        )
    )


def daily_series(chart: DataFrame) -> DataFrame:
    """Build a gap-filled daily time series per movie, forward-filling cumulative totals."""
    movie_window = Window.partitionBy("movie_cd").orderBy("dt")
    cumulative_window = movie_window.rowsBetween(Window.unboundedPreceding, 0)
    gap_days = coalesce_zero(F.date_diff(F.lead("dt").over(movie_window), "dt") - 1)
    is_charted = F.col("days_since") == 0
    gap_filled = (
        chart.withColumn("gap_days", gap_days)
        .withColumn("days_since", F.explode(F.sequence(F.lit(0), "gap_days")))
        .select(
            "movie_cd",
            F.date_add("dt", "days_since").alias("dt"),
            is_charted.alias("charted"),
            coalesce_zero(F.when(is_charted, F.col("audi_cnt"))).alias("audi_cnt"),
            "audi_acc",
        )
    )
    return gap_filled.select(
        "movie_cd",
        "dt",
        "charted",
        "audi_cnt",
        F.sum("audi_cnt").over(movie_window.rowsBetween(-6, 0)).alias("audi_7d"),
        F.sum("audi_cnt").over(cumulative_window).alias("audi_running"),
        F.last("audi_acc", ignorenulls=True).over(cumulative_window).alias("audi_acc"),
    )


def spikes(
    chart: DataFrame, least_history_days: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find days when a movie's admissions were at least ``factor`` times its prior 7-day peak."""
    lookback_window = (
        Window.partitionBy("movie_cd").orderBy(F.unix_date("dt")).rangeBetween(-7, -1)
    )
    history_columns = {
        "history_days": F.count("audi_cnt").over(lookback_window),
        "history_max": F.max("audi_cnt").over(lookback_window),
    }
    return (
        chart.select("dt", "movie_cd", "audi_cnt")
        .withColumns(history_columns)
        .filter(
            (F.col("history_days") >= least_history_days) & (F.col("history_max") > 0)
        )
        .filter(F.col("audi_cnt") >= float(factor) * F.col("history_max"))
        .withColumn("spike_ratio", F.try_divide("audi_cnt", "history_max"))
    )


def competition(
    chart: DataFrame, details: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compute the count, audience and top movie of same-genre competitors around each release.

    To avoid a pairwise self-join, totals per genre and release date are summed over a sliding
    window and each movie's own contribution is subtracted. The top two movies are kept so that
    the first-ranked movie also gets a top competitor.
    """
    audience_totals = chart.groupBy("movie_cd").agg(F.sum("audi_cnt").alias("audi_cnt"))
    group_keys = ["genre_nm", "open_dt"]
    profiles = movie_profiles(details).select("movie_cd", *group_keys).dropna()
    releases = profiles.join(audience_totals, "movie_cd", "left").fillna(
        {"audi_cnt": 0}
    )

    sort_key = F.struct((-F.col("audi_cnt")).alias("order"), "movie_cd")
    top_movies = (
        top_per_key(releases, group_keys, [F.desc("audi_cnt"), "movie_cd"], 2)
        .groupBy(*group_keys)
        .agg(F.collect_list(sort_key).alias("leaders"))
    )
    release_totals = releases.groupBy(*group_keys).agg(
        F.count("*").alias("movies"), F.sum("audi_cnt").alias("audi")
    )
    release_window = (
        Window.partitionBy("genre_nm")
        .orderBy(F.unix_date("open_dt"))
        .rangeBetween(-within_days, within_days)
    )
    sorted_candidates = F.sort_array(
        F.flatten(F.collect_list("leaders").over(release_window))
    )
    window_stats = release_totals.join(top_movies, group_keys).select(
        *group_keys,
        F.sum("movies").over(release_window).alias("movies"),
        F.sum("audi").over(release_window).alias("audi"),
        F.slice(sorted_candidates, 1, 2)["movie_cd"].alias("leaders"),
    )
    return lookup_join(releases, window_stats, group_keys).select(
        *releases.columns,
        (F.col("movies") - 1).alias("rivals"),
        (F.col("audi") - F.col("audi_cnt")).alias("rival_audi"),
        F.get(F.array_remove("leaders", F.col("movie_cd")), 0).alias("top_rival_cd"),
    )
