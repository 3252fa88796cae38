"""Tests that reports built from the current fact tables match those computed from raw data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.plans import maintenance, tables
from reelmart.reports.dashboards import REPORTS, store_report
from reelmart.sources.datasets import DataFolder
from reelmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, compute_expected_rows


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    reader = DataFolder(spark, awkward_dir)
    warehouse = Warehouse.scratch(spark)
    details_df = reader.read("movie_details")
    warehouse.table(tables.MOVIE_DETAILS).append(details_df)
    maintenance.upsert_daily_fact(warehouse, reader.read("daily_boxoffice"), details_df)
    maintenance.upsert_weekly_fact(
        warehouse, reader.read("weekly_boxoffice"), details_df
    )
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(store_report, warehouse, name) for name in REPORTS}


@pytest.mark.parametrize("name", REPORTS)
def test_stored_report_matches_query_result(stored, awkward_dir, name):
    assert_same_rows(
        stored[name].result().read().toArrow(), compute_expected_rows(name, awkward_dir)
    )


def test_report_requires_current_fact_table(warehouse):
    with pytest.raises(LookupError, match="fact_daily_current"):
        store_report(warehouse, "daily_market_trend")
