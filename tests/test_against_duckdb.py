"""Test that every query with an exact result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart import catalogue
from tests.support import assert_same_rows, compute_expected_rows, get_expected_sql

QUERIES = catalogue.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_expected_sql(name)]
# Individual steps also run as part of other queries, so the edge-case dataset is enough for them.
CASES = [
    *(("awkward", name) for name in QUERIES_WITH_SQL),
    *(
        ("sample", name)
        for name in QUERIES_WITH_SQL
        if ".steps." not in QUERIES[name].__module__
    ),
]


@pytest.fixture(scope="module")
def folders(samples, awkward_dir):
    return {"sample": str(samples / "sf0.01"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected cases to a thread pool up front, as one alone leaves most cores idle."""

    def run_query(dataset, query_name):
        return QUERIES[query_name](spark, folders[dataset]).toArrow()

    items = [
        item for item in request.session.items if item.originalname == "test_same_rows"
    ]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_same_rows(results, folders, data, name):
    expected = compute_expected_rows(name, folders[data])
    assert expected.num_rows > 0
    assert_same_rows(results.pop((data, name)).result(), expected)


def test_only_approximate_and_ml_queries_lack_reference_sql():
    for name in QUERIES.keys() - QUERIES_WITH_SQL:
        assert name.startswith("approx_") or ".learning." in QUERIES[name].__module__
