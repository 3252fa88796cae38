"""Queries that train and apply the models on a data directory's raw daily table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.learning import dropout, forecasts, shapes
from reelmart.models.current import read_daily_chart


def four_week_audience_forecast(
    spark: SparkSession, data_dir: str, split_on: date = date(2026, 1, 19)
) -> DataFrame:
    """Predict each new movie's first four weeks of admissions from its first week.

    The model is trained on movies whose first four weeks ended before ``split_on`` and scores those
    that first chart on or after it. ``actual_audi`` is included for evaluation.
    """
    return forecasts.four_weeks(
        read_daily_chart(spark, data_dir, "audi_cnt", "show_cnt"), split_on
    )


def next_day_audience_forecast(
    spark: SparkSession, data_dir: str, split_on: date = date(2026, 2, 1)
) -> DataFrame:
    """Predict next-day admissions for each charting movie.

    The model is trained on days before ``split_on``. Each prediction uses only calendar features
    and the movie's metrics up to the day the prediction is made.
    """
    return forecasts.next_day(read_daily_chart(spark, data_dir, "audi_cnt"), split_on)


def chart_dropout_risk(
    spark: SparkSession, data_dir: str, split_on: date = date(2026, 2, 2)
) -> DataFrame:
    """Predict the probability that each movie is absent from the following week's daily charts.

    This indicates which screens are likely to become available. The model is trained on outcomes
    known before ``split_on``. The latest week is excluded because its outcome is not yet known.
    """
    return dropout.dropout_risk(read_daily_chart(spark, data_dir, "audi_cnt"), split_on)


def run_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies by their four-week run shape, from one-off screenings to gradual growth.

    A run shape is each week's share of the first four weeks' audience, so it is independent of
    audience size. Cluster 0 is the most front-loaded.
    """
    return shapes.cluster_run_shapes(read_daily_chart(spark, data_dir, "audi_cnt"))
