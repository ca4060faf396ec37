"""Tests that every query with a SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from flightmart.catalog import all_queries
from flightmart.sql_definitions import get_query_sql
from tests.sql_check import assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if get_query_sql(query)}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases in a thread pool, since job scheduling dominates runtime on tables this small."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
