"""Test catalog queries against reference SQL on sample and edge-case data, and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from plumeline.catalog import QUERIES
from plumeline.sql import get_query_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
CASES = [
    (folder, name)
    for folder in ("sample_dir", "awkward_dir")
    for name in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the query results needed by the selected tests.

    Small queries spend most of their time waiting, so they are run concurrently.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), str(data_dir)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["folder"], case["name"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, name", CASES)
def test_query_matches_reference_sql(request, results, folder, name):
    expected = run_sql(get_query_sql(QUERIES[name]), request.getfixturevalue(folder))
    assert expected.num_rows > 0
    assert_same_rows(results[folder, name].result(), expected)


@pytest.mark.parametrize("folder, name", [("empty_dir", name) for name in QUERIES])
def test_query_returns_no_rows_for_empty_tables(results, folder, name):
    assert results[folder, name].result().num_rows == 0
