"""Predict the probability that a movie drops off the chart the following week."""

from calendar import FRIDAY, SATURDAY, SUNDAY
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import week_monday
from reelmart.functions.numbers import clamp_non_negative
from reelmart.learning.features import (
    RIDGE_PENALTY,
    build_feature_array,
    last_chart_day,
    linear_score,
    log_ratio,
    vectorise_features,
)
from reelmart.runtime import materialize

_FIT_ITERATIONS = 25


def _build_weekly_examples(chart: DataFrame) -> DataFrame:
    """Build one example per movie and week, with features from that week and earlier only."""
    audience = clamp_non_negative("audi_cnt")
    weekly_stats = chart.groupBy(
        "movie_cd", week_monday(F.col("dt")).alias("week_start")
    ).agg(
        F.count("*").alias("days"),
        F.count_if(F.weekday("dt") >= FRIDAY.value).alias("closing_days"),
        F.avg(audience).alias("mean_audience"),
        F.max(F.weekday("dt")).alias("last_weekday"),
        F.max_by(audience, F.when(audience > 0, F.col("dt"))).alias("last_audience"),
    )
    window = Window.partitionBy("movie_cd").orderBy("week_start")
    is_retained = (
        F.lead("week_start").over(window).eqNullSafe(F.date_add("week_start", 7))
    )
    prev_mean_audience = F.lag("mean_audience").over(window)
    weeks_since_first = F.date_diff("week_start", F.min("week_start").over(window)) / 7
    # A single weekend appearance does not indicate that a run continues into the next week.
    run_end_weekday = F.when(F.col("days") > 1, F.col("last_weekday"))
    features = [
        F.col("days"),
        F.col("closing_days"),
        run_end_weekday == SUNDAY.value,
        run_end_weekday == SATURDAY.value,
        F.log1p(weeks_since_first),
        F.log1p("mean_audience"),
        F.log1p("last_audience"),
        F.tanh(log_ratio("mean_audience", prev_mean_audience)),
        prev_mean_audience.isNull(),
    ]
    examples = weekly_stats.select(
        "week_start",
        "movie_cd",
        (~is_retained).alias("dropped"),
        build_feature_array(features),
    )
    return examples.filter(F.date_add("week_start", 6) < last_chart_day(chart))


def dropout_risk(chart: DataFrame, split_on: date) -> DataFrame:
    """Return the dropout risk and actual outcome per movie and week from ``split_on`` onward.

    The model is trained on weeks whose following week ended before that date.
    """
    examples = materialize(_build_weekly_examples(chart)).withColumn(
        "label", F.col("dropped").cast("double")
    )
    train_df = examples.filter(F.date_add("week_start", 13) < split_on)
    test_df = examples.filter(F.col("week_start") >= split_on)

    train_count, dropout_count = train_df.agg(
        F.count("*"), F.count_if("dropped")
    ).first()
    if 0 < dropout_count < train_count:
        model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=_FIT_ITERATIONS).fit(
            vectorise_features(train_df)
        )
        risk = 1 / (1 + F.exp(-linear_score(model)))
    else:
        risk = F.lit((dropout_count + 1) / (train_count + 2))
    return test_df.select("week_start", "movie_cd", "dropped", risk.alias("risk"))
