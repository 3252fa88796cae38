"""Feature engineering, training and scoring helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import clamp_non_negative, coalesce_zero

OPENING_DAYS = 28

# Light L2 regularization keeps the fit stable with collinear features or few examples.
RIDGE_PENALTY = 1e-3


def last_chart_day(chart: DataFrame) -> Column:
    """Return the latest chart date as a scalar subquery."""
    return chart.select(F.max("dt")).scalar()


def get_opening_days(chart: DataFrame, *metrics: str) -> DataFrame:
    """Return rows from each movie's first four weeks, adding ``first_dt`` and ``age`` in days.

    Movies whose first four weeks have not ended are excluded. Null and negative metrics become zero.
    """
    return (
        chart.withColumn("first_dt", F.min("dt").over(Window.partitionBy("movie_cd")))
        .withColumn("age", F.date_diff("dt", "first_dt"))
        .filter(F.col("age") < OPENING_DAYS)
        .filter(F.date_add("first_dt", OPENING_DAYS - 1) <= last_chart_day(chart))
        .withColumns({name: clamp_non_negative(name) for name in metrics})
    )


def sum_between_ages(metric: str, min_age: int, max_age: int) -> Column:
    """Sum a metric over an inclusive ``age`` range."""
    return coalesce_zero(
        F.sum(F.when(F.col("age").between(min_age, max_age), F.col(metric)))
    )


def log_ratio(after: Column | str, before: Column | str) -> Column:
    """Return the log growth between two counts, using ``log1p`` to handle zeros."""
    return F.log1p(after) - F.log1p(before)


def weekday_flags(day: Column | str) -> list[Column]:
    """One-hot encode the day of the week, dropping Monday as the baseline."""
    return [F.weekday(day) == weekday for weekday in range(1, 7)]


def build_feature_array(values: Sequence[Column]) -> Column:
    """Assemble values into a ``features`` array of doubles, replacing nulls with zero."""
    return F.array(*(coalesce_zero(value.cast("double")) for value in values)).alias(
        "features"
    )


def vectorise_features(examples: DataFrame) -> DataFrame:
    """Convert the ``features`` array to an MLlib vector."""
    return examples.withColumn("features", array_to_vector(F.col("features")))


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Inline a fitted model's coefficients and intercept into an expression over ``features``."""
    terms = (
        float(weight) * F.col("features")[i]
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def fit_predict_linear(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a linear regression on ``train_df`` and add a ``prediction`` column to ``test_df``.

    Predictions are clipped to the training ``label`` range, or zero if there is no training data.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn("prediction", F.lit(min_label or 0.0))
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
        vectorise_features(train_df)
    )
    clipped_prediction = F.greatest(
        F.lit(min_label), F.least(F.lit(max_label), linear_score(model))
    )
    return test_df.withColumn("prediction", clipped_prediction)
