"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from reelmart.reports import queries
from reelmart.reports.duckdb_sql import EXACT_DISTINCT_MOVIES, SORTED_AUDIENCE_PER_SHOW
from reelmart.reports.estimates import QUANTILES
from tests.support import connect_duckdb


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def test_approx_distinct_movies_within_tolerance(spark, data_dir):
    exact = {
        tuple(row[:3]): row[3]
        for row in connect_duckdb(data_dir).sql(EXACT_DISTINCT_MOVIES).fetchall()
    }
    rows = queries.approx_distinct_movies(spark, data_dir).collect()
    assert len(rows) == len(exact)
    assert {tuple(row[:3]): row[3] for row in rows} == pytest.approx(exact, rel=0.05)


def test_approx_audience_quantiles_within_tolerance(spark, data_dir):
    exact = dict(connect_duckdb(data_dir).sql(SORTED_AUDIENCE_PER_SHOW).fetchall())
    rows = queries.approx_audience_quantiles(spark, data_dir).collect()
    assert {row.genre_nm: row.value_count for row in rows} == {
        g: len(v) for g, v in exact.items()
    }
    for row in rows:
        sorted_values = exact[row.genre_nm]
        tolerance = 0.005 * row.value_count + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * row.value_count
                <= max_rank + tolerance
            )


def test_approx_heavy_keys_within_tolerance(spark, data_dir):
    raw_pdf = connect_duckdb(data_dir).table("daily_boxoffice").df()
    rows = queries.approx_heavy_keys(spark, data_dir).collect()
    for column in ("moviecd", "showrange", "load_dt"):
        shares = raw_pdf[column].value_counts() / len(raw_pdf)
        estimates = {
            row.key_value: row.rows_estimate
            for row in rows
            if row.column_name == column
        }
        assert (
            set(shares[shares >= 0.01].index)
            <= set(estimates)
            <= set(shares[shares >= 0.005].index)
        )
        for value, estimate in estimates.items():
            assert estimate / len(raw_pdf) == pytest.approx(shares[value], abs=0.0025)
