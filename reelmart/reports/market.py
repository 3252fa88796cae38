"""Market-level reports: totals, concentration, chart leaders and rank changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.feeds import charts
from reelmart.feeds.charts import WEEKDAY, WEEKEND, WEEKLY
from reelmart.functions.dates import week_monday, week_key, week_key_monday
from reelmart.functions.numbers import clamp_non_negative, coalesce_zero
from reelmart.operators.latest import latest_per_key, top_per_key
from reelmart.operators.ranking import with_day_number, with_rank

# Weekly chart band label -> inclusive upper bound on the rank.
RANK_BANDS = {"1": 1, "2-3": 3, "4-10": 10, "11-50": 50}

_BAND_NAMES = ["out", "unranked", *RANK_BANDS, f"{max(RANK_BANDS.values()) + 1}+"]
_NULL_AUDIENCE_SENTINEL = -(2**31) - 1


def daily_trend(chart: DataFrame) -> DataFrame:
    """Compute daily totals, ticket price, 7-day mean audience and week-over-week revenue ratio."""
    measures = ("sales_amt", "audi_cnt", "show_cnt")
    daily_totals_df = chart.groupBy("dt").agg(
        F.count("*").alias("movies"), *(F.sum(name).alias(name) for name in measures)
    )

    def get_daily_value(name: str, days_ago: int = 0) -> Column:
        return F.max(F.when(F.col("days_ago") == days_ago, F.col(name)))

    # Explode each day onto its own date and the next seven, so each group holds its lookback rows.
    return (
        daily_totals_df.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(7)))
        )
        .groupBy(F.date_add("dt", "days_ago").alias("dt"))
        .agg(
            *(get_daily_value(name).alias(name) for name in ("movies", *measures)),
            F.try_divide(
                get_daily_value("sales_amt"), get_daily_value("audi_cnt")
            ).alias("ticket_price"),
            F.avg(F.when(F.col("days_ago") < 7, F.col("audi_cnt"))).alias(
                "audi_avg_7d"
            ),
            F.try_divide(
                get_daily_value("sales_amt"), get_daily_value("sales_amt", 7)
            ).alias("sales_vs_last_week"),
        )
        .filter(F.col("movies").isNotNull())
    )


def concentration(chart: DataFrame) -> DataFrame:
    """Compute the daily market concentration of revenue and screenings."""
    clamped_df = chart.select(
        "dt",
        "movie_cd",
        clamp_non_negative("sales_amt").alias("sales"),
        clamp_non_negative("show_cnt").alias("shows"),
    )
    daily_totals_df = clamped_df.groupBy("dt").agg(
        F.sum("sales").alias("sales"),
        F.sum(F.pow("sales", 2)).alias("squares"),
        F.sum("shows").alias("shows"),
        F.min(F.struct(-F.col("shows"), "movie_cd", "shows")).alias("most_shown"),
    )
    top_sales_df = (
        top_per_key(clamped_df, ["dt"], [F.desc("sales")], 3)
        .groupBy("dt")
        .agg(F.max("sales").alias("top1"), F.sum("sales").alias("top3"))
    )
    return daily_totals_df.join(top_sales_df, "dt").select(
        "dt",
        F.try_divide("top1", "sales").alias("top1_share"),
        F.try_divide("top3", "sales").alias("top3_share"),
        F.try_divide("squares", F.pow("sales", 2)).alias("sales_hhi"),
        F.col("most_shown.movie_cd").alias("most_shown_cd"),
        F.try_divide("most_shown.shows", "shows").alias("most_shown_share"),
    )


def reigns(chart: DataFrame) -> DataFrame:
    """Return each movie's streaks as chart leader. Days without a leader do not break a streak."""
    ranked_df = chart.filter(F.col("rank").isNotNull())
    leaders_df = top_per_key(
        ranked_df, ["dt"], ["rank", F.desc("audi_cnt"), "movie_cd"], 1
    )
    numbered_df = with_day_number(leaders_df.select("dt", "movie_cd", "audi_cnt"))
    streak_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy("movie_cd").orderBy("day_no")
    )
    streaks_df = (
        numbered_df.withColumn("spell", streak_id)
        .groupBy("movie_cd", "spell")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count("*").alias("days_on_top"),
            F.sum("audi_cnt").alias("audi_cnt"),
            (F.max("day_no") + 1).alias("day_no"),
        )
    )
    successors_df = numbered_df.select(
        "day_no", F.col("movie_cd").alias("successor_cd")
    )
    return streaks_df.join(successors_df, "day_no", "left").select(
        "start_dt", "end_dt", "movie_cd", "days_on_top", "audi_cnt", "successor_cd"
    )


def rebuilt_ranks(chart: DataFrame) -> DataFrame:
    """Recompute daily ranks, revenue shares and new-entry flags from the current values."""
    audience = F.coalesce("audi_cnt", F.lit(_NULL_AUDIENCE_SENTINEL))
    ranked_df = with_rank(chart, "dt", -audience, "chart_rank")
    daily_totals_df = chart.groupBy("dt").agg(F.sum("sales_amt").alias("day_sales"))

    movie_window = Window.partitionBy("movie_cd").orderBy("dt")
    previous_dt = F.lag("dt").over(movie_window)
    rank_gain = F.lag("chart_rank").over(movie_window) - F.col("chart_rank")
    # Safe to broadcast: one row per calendar day, regardless of chart size.
    return ranked_df.join(F.broadcast(daily_totals_df), "dt", "left").select(
        "dt",
        "movie_cd",
        F.col("rank").alias("reported_rank"),
        "chart_rank",
        F.when(F.date_diff("dt", previous_dt) == 1, rank_gain).alias("rank_gain"),
        previous_dt.isNull().alias("is_new"),
        F.try_divide(100.0 * F.col("sales_amt"), "day_sales").alias("sales_pct"),
    )


def roll_up_missing_weeks(chart: DataFrame, raw_weekly_df: DataFrame) -> DataFrame:
    """Aggregate the daily chart into a weekly chart for weeks that have no raw weekly rows."""
    loaded_weeks_df = raw_weekly_df.select("yearweektime").distinct()
    # Drop invalid week keys so that the broadcast is bounded by the number of calendar weeks.
    week_starts_df = loaded_weeks_df.select(
        week_key_monday(F.col("yearweektime")).alias("monday")
    ).dropna()
    measures = ("sales_amt", "audi_cnt", "show_cnt")
    weekly_totals_df = (
        chart.join(
            F.broadcast(week_starts_df),
            week_monday(F.col("dt")) == F.col("monday"),
            "left_anti",
        )
        .groupBy(week_key(F.col("dt")).alias("year_week_time"), "movie_cd")
        .agg(
            F.count("*").alias("chart_days"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in measures),
        )
    )
    return with_rank(weekly_totals_df, "year_week_time", -F.col("audi_cnt"), "rank")


def _rank_band_index(rank: Column) -> Column:
    """Return the index in ``_BAND_NAMES`` of a charted movie's rank band."""
    bounds_exceeded = sum(
        (rank > bound).cast("int") for bound in (0, *RANK_BANDS.values())
    )
    return _BAND_NAMES.index("unranked") + coalesce_zero(bounds_exceeded)


def band_transitions(weekly_chart: DataFrame) -> DataFrame:
    """Compute week-to-week transitions between rank bands, including chart entries and exits."""
    banded_df = weekly_chart.select(
        "movie_cd",
        week_key_monday(F.col("year_week_time")).alias("monday"),
        _rank_band_index(F.col("rank")).alias("band_no"),
    )

    def get_band_at_offset(days_back: int) -> Column:
        return coalesce_zero(
            F.max(F.when(F.col("days_back") == days_back, F.col("band_no")))
        )

    # Each row is the source of its own week's transition and the target of the previous week's.
    transitions_df = (
        banded_df.withColumn("days_back", F.explode(F.lit([0, 7])))
        .groupBy("movie_cd", F.date_sub("monday", "days_back").alias("left_on"))
        .agg(
            get_band_at_offset(0).alias("from_band"),
            get_band_at_offset(7).alias("to_band"),
        )
    )
    band_columns = ("from_band", "to_band")
    week_window = Window.partitionBy("left_on")
    from_band_window = Window.partitionBy("from_band")
    both_weeks_charted = (
        F.least(*(F.max(name).over(week_window) for name in band_columns)) > 0
    )
    return (
        transitions_df.groupBy("left_on", *band_columns)
        .count()
        .withColumn("counts", both_weeks_charted & F.col("left_on").isNotNull())
        .filter("counts")
        .groupBy(
            *(F.get(F.lit(_BAND_NAMES), name).alias(name) for name in band_columns)
        )
        .agg(F.sum("count").alias("moves"))
        .withColumn(
            "probability", F.col("moves") / F.sum("moves").over(from_band_window)
        )
    )


def weekend_audiences(weekly_responses: DataFrame) -> DataFrame:
    """Pivot each movie's weekly audience into full-week, weekend and weekday columns."""
    feeds_by_column = {
        "week_audi": WEEKLY,
        "weekend_audi": WEEKEND,
        "weekday_audi": WEEKDAY,
    }
    known_modes_df = weekly_responses.filter(
        F.col("week_gb").isin(list(charts.WEEK_MODES))
    )
    entries_df = (
        charts.explode_chart_entries(
            charts.validate_chart_responses(known_modes_df, WEEKLY), WEEKLY
        )
        .withColumnsRenamed({"yearweektime": "year_week_time", "moviecd": "movie_cd"})
        .dropna(subset=["year_week_time", "movie_cd"])
    )
    audience_aggs = [
        F.max(F.when(F.col("week_gb") == feed.week_mode, F.col("audicnt"))).alias(name)
        for name, feed in feeds_by_column.items()
    ]
    return (
        latest_per_key(
            entries_df,
            ["movie_cd", "year_week_time", "week_gb"],
            charts.ENTRY_RECENCY_COLUMNS,
        )
        .groupBy("year_week_time", "movie_cd")
        .agg(*audience_aggs)
        .withColumn("weekend_ratio", F.try_divide("weekend_audi", "week_audi"))
    )
