"""Tests that models score the expected rows, beat baselines on holdout data and avoid leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.functions.dates import chart_day
from reelmart.learning import dropout, duckdb_sql, forecasts, queries, shapes
from reelmart.models.current import current_daily
from reelmart.sources.datasets import DataFolder
from tests import awkward
from tests.rows import daily_row, frame, values
from tests.support import assert_same_rows, connect_duckdb


def _generate_decaying_runs() -> list[dict]:
    """Generate chart runs with one of four decay rates, weekend peaks and a low-audience cutoff."""
    rng, rows = random.Random(6), []
    for movie_id in range(600):
        day = date(2025, 11, 1) + timedelta(rng.randrange(120))
        audience = rng.uniform(300, 3_000)
        decay_factor = rng.choice([0.3, 0.82, 0.92, 0.98])
        while audience > 60 and day < date(2026, 3, 9):
            audi_cnt = round(
                audience * (2.5 if day.weekday() >= 5 else 1) * rng.uniform(0.95, 1.05)
            )
            code, day_str = str(movie_id), f"{day:%Y%m%d}"
            rows.append(
                daily_row(
                    code, day_str, f"{day}", audicnt=audi_cnt, showcnt=audi_cnt // 20
                )
            )
            day = day + timedelta(1)
            audience = audience * decay_factor
    invalid_values = [
        {"audicnt": None},
        {"audicnt": -5},
        {"moviecd": None},
        {"showrange": "20260230"},
    ]
    for row in rng.sample(rows, 200):
        row.update(rng.choice(invalid_values))
    stale_rows = [
        {**row, "load_dt": "unknown", "audicnt": 10**9} for row in rng.sample(rows, 200)
    ]
    return rows + stale_rows + rng.sample(rows, 200)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "built"])
def data_dir(request, samples, tmp_path_factory):
    if request.param != "built":
        return str(samples / request.param)
    output_dir = tmp_path_factory.mktemp("fading")
    return awkward.write_data_dir(
        output_dir, {"daily_boxoffice": _generate_decaying_runs()}
    )


def _get_verified_predictions(spark, data_dir, query, expected_sql):
    """Return the query result after checking all but its last (prediction) column against DuckDB."""
    actual = query(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(expected_sql).to_arrow_table()
    assert_same_rows(actual.drop_columns(actual.column_names[-1]), expected)
    scored_pdf = actual.to_pandas()
    assert np.isfinite(scored_pdf.iloc[:, -1]).all()
    return scored_pdf


def _mean_absolute_log_error(predicted, actual) -> float:
    return (np.log1p(predicted) - np.log1p(actual)).abs().mean()


def test_four_week_forecast_beats_fixed_multiplier_baseline(spark, data_dir):
    pdf = _get_verified_predictions(
        spark,
        data_dir,
        queries.four_week_audience_forecast,
        duckdb_sql.FOUR_WEEK_EXAMPLES,
    )
    ((multiplier,),) = (
        connect_duckdb(data_dir).sql(duckdb_sql.FOUR_WEEK_MULTIPLE).fetchall()
    )
    assert (pdf.predicted_audi >= pdf.week1_audi).all()
    baseline_error = _mean_absolute_log_error(
        pdf.week1_audi * multiplier, pdf.actual_audi
    )
    assert (
        _mean_absolute_log_error(pdf.predicted_audi, pdf.actual_audi)
        <= 0.9 * baseline_error
    )


def test_next_day_forecast_beats_naive_baseline(spark, data_dir):
    pdf = _get_verified_predictions(
        spark,
        data_dir,
        queries.next_day_audience_forecast,
        duckdb_sql.NEXT_DAY_EXAMPLES,
    )
    assert (pdf.predicted_next >= 0).all()
    baseline_error = _mean_absolute_log_error(pdf.audi_cnt, pdf.actual_next)
    assert (
        _mean_absolute_log_error(pdf.predicted_next, pdf.actual_next)
        <= 0.75 * baseline_error
    )


def _compute_auc(pdf) -> float:
    positives = pdf.dropped.sum()
    negatives = (~pdf.dropped).sum()
    u_statistic = pdf.risk.rank()[pdf.dropped].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_dropout_risk_meets_auc_threshold(spark, data_dir):
    pdf = _get_verified_predictions(
        spark, data_dir, queries.chart_dropout_risk, duckdb_sql.DROPOUT_EXAMPLES
    )
    assert pdf.risk.between(0, 1).all()
    assert _compute_auc(pdf) >= 0.85


def test_dropout_risk_is_robust_to_one_off_sunday_screenings(
    spark, samples, record_property
):
    raw_df = DataFolder(spark, str(samples / "sf0.01")).read("daily_boxoffice")
    chart_df = current_daily(raw_df, "audi_cnt")
    runs_df = chart_df.groupBy("movie_cd").agg(
        F.max("dt").alias("end"), F.avg("audi_cnt").alias("mean")
    )
    rescreenings_df = runs_df.where(F.col("end") < date(2026, 1, 26)).select(
        F.lit(date(2026, 2, 15)), "movie_cd", F.col("mean").cast("int")
    )
    pdf = dropout.dropout_risk(
        chart_df.union(rescreenings_df), date(2026, 2, 2)
    ).toPandas()
    record_property("share", auc := _compute_auc(pdf))
    assert auc >= 0.85


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    pdf = _get_verified_predictions(
        spark, data_dir, queries.run_shape_clusters, duckdb_sql.RUN_SHAPES
    )
    shares = pdf[list(shapes.SHARE_COLUMNS)]
    by_cluster = shares.groupby(pdf.cluster_no)
    assert list(by_cluster.groups) == [0, 1, 2, 3]
    assert by_cluster.share1.mean().is_monotonic_decreasing
    within_cluster_sse = ((shares - by_cluster.transform("mean")) ** 2).to_numpy().sum()
    assert within_cluster_sse <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 4


@pytest.mark.parametrize(
    ("model", "day", "days_seen"),
    [
        (forecasts.four_weeks, "first_dt", 7),
        (forecasts.next_day, "dt", 1),
        (dropout.dropout_risk, "week_start", 7),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, samples, model, day, days_seen
):
    split_date = date(2026, 1, 26)
    cutoff_date = date(2026, 2, 9)
    raw_df = DataFolder(spark, str(samples / "sf0.01")).read("daily_boxoffice")
    is_later = chart_day("showrange") >= cutoff_date
    perturbed_df = raw_df.withColumns(
        {c: F.when(is_later, 7).otherwise(F.col(c)) for c in ("audicnt", "showcnt")}
    )

    def predict_before_cutoff(df):
        is_earlier = F.date_add(day, days_seen) <= cutoff_date
        scored_df = model(current_daily(df), split_date).where(is_earlier)
        return {(row.movie_cd, row[day]): row[-1] for row in scored_df.collect()}

    expected = predict_before_cutoff(raw_df)
    assert len(set(expected.values())) > 5
    assert predict_before_cutoff(perturbed_df) == pytest.approx(expected, rel=1e-6)


def test_models_fall_back_to_baselines_without_training_data(spark):
    rows = [daily_row("1", day, audicnt=10) for day in ("20260202", "20260401")]
    chart_df = current_daily(frame(spark, "daily_boxoffice", *rows))
    split_date = date(2026, 2, 1)
    assert values(
        forecasts.four_weeks(chart_df, split_date), "predicted_audi"
    ) == pytest.approx([10])
    assert values(
        forecasts.next_day(chart_df, split_date), "predicted_next"
    ) == pytest.approx([10, 10])
    assert values(dropout.dropout_risk(chart_df, split_date), "dropped", "risk") == [
        (True, 0.5)
    ]
    assert values(shapes.cluster_run_shapes(chart_df), "share1", "cluster_no") == [
        (1.0, 0)
    ]


def test_nearly_identical_run_shapes_use_all_clusters(spark):
    rows = [daily_row("last", "20251028")]
    for movie_id in range(300):
        week2_audience = 2_000 * (movie_id % 4) + movie_id
        rows.append(
            daily_row(str(movie_id), "20251001", audicnt=1_000_000 - week2_audience)
        )
        rows.append(daily_row(str(movie_id), "20251008", audicnt=week2_audience))
    clustered_df = shapes.cluster_run_shapes(
        current_daily(frame(spark, "daily_boxoffice", *rows))
    )
    clusters = dict(values(clustered_df, "movie_cd", "cluster_no"))
    assert clusters == {str(movie_id): movie_id % 4 for movie_id in range(300)}
