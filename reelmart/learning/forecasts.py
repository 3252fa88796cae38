"""Admissions forecasts. Both models predict log growth so large releases do not dominate."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import clamp_non_negative
from reelmart.learning.features import (
    OPENING_DAYS,
    build_feature_array,
    log_ratio,
    get_opening_days,
    fit_predict_linear,
    sum_between_ages,
    weekday_flags,
)
from reelmart.runtime import materialize


def _apply_predicted_growth(base_column: str) -> Column:
    return F.expm1(F.log1p(base_column) + F.col("prediction"))


def four_weeks(chart: DataFrame, split_on: date) -> DataFrame:
    """Predict four-week audience from week one for movies first charting on or after ``split_on``.

    The model is trained on movies whose first four weeks ended before that date. Features include
    first-week audience and the retention of audience and screenings within that week.
    """
    week1_audience = sum_between_ages("audi_cnt", 0, 6)
    retention_ratios = [
        log_ratio(
            sum_between_ages(metric, *late_range),
            sum_between_ages(metric, *early_range),
        )
        for metric in ("audi_cnt", "show_cnt")
        for early_range, late_range in (((0, 2), (4, 6)), ((0, 6), (6, 6)))
    ]
    is_still_showing = (
        sum_between_ages("show_cnt", 5, 6) + sum_between_ages("audi_cnt", 5, 6) > 0
    )
    features = [
        F.lit(1),
        F.log1p(week1_audience),
        *retention_ratios,
        *map(F.tanh, retention_ratios),
        *weekday_flags("first_dt"),
    ]
    examples = materialize(
        get_opening_days(chart, "audi_cnt", "show_cnt")
        .groupBy("movie_cd", "first_dt")
        .agg(
            week1_audience.alias("week1_audi"),
            F.sum("audi_cnt").alias("actual_audi"),
            build_feature_array(
                [F.when(is_still_showing, feature) for feature in features]
            ),
        )
        .withColumn("label", log_ratio("actual_audi", "week1_audi"))
    )
    train_df = examples.filter(F.date_add("first_dt", OPENING_DAYS - 1) < split_on)
    predicted = F.greatest(
        _apply_predicted_growth("week1_audi"), F.col("week1_audi").cast("double")
    )
    return fit_predict_linear(
        train_df, examples.filter(F.col("first_dt") >= split_on)
    ).select(
        "movie_cd",
        "first_dt",
        "week1_audi",
        "actual_audi",
        predicted.alias("predicted_audi"),
    )


def next_day(chart: DataFrame, split_on: date) -> DataFrame:
    """Predict next-day audience for each movie and day from ``split_on`` onward.

    The model is trained on pairs of consecutive days that both precede that date. Features use the
    day of the week and the movie's audience on that day, one day earlier and seven days earlier.
    """
    window = Window.partitionBy("movie_cd").orderBy(F.unix_date("dt"))

    def get_audience_at(day_offset: int) -> Column:
        return F.max("audi_cnt").over(window.rangeBetween(day_offset, day_offset))

    features = [
        *weekday_flags("dt"),
        F.log1p("audi_cnt"),
        F.col("audi_cnt") == 0,
        F.tanh(log_ratio("audi_cnt", get_audience_at(-7))),
        get_audience_at(-7).isNull(),
        get_audience_at(-1).isNull(),
    ]
    examples = materialize(
        chart.filter(F.col("audi_cnt") >= 0)
        .select(
            "*", get_audience_at(1).alias("actual_next"), build_feature_array(features)
        )
        .withColumn("label", log_ratio("actual_next", "audi_cnt"))
    )
    train_df = examples.filter(
        (F.date_add("dt", 1) < split_on) & F.col("label").isNotNull()
    )
    predicted = clamp_non_negative(_apply_predicted_growth("audi_cnt"))
    return fit_predict_linear(
        train_df, examples.filter(F.col("dt") >= split_on)
    ).select(
        "dt", "movie_cd", "audi_cnt", "actual_next", predicted.alias("predicted_next")
    )
