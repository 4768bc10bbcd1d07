"""Test that every query with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from panelrisk.cli import all_queries
from tests.support import assert_same_rows, data_dir, run_sql, small_limits


def statement_of(query) -> str | None:
    module = f"{query.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), query.__name__.upper(), None
    )


@pytest.fixture(
    scope="module", params=["sample_tables", "odd_rows_with_the_plans_for_huge_data"]
)
def results(request, spark, odd_dir):
    """Run the selected queries concurrently; return the input directory and a future per query."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected = [case["query"] for case in cases if case.get("results") == request.param]
    if request.param == "sample_tables":
        input_dir, limits = data_dir("sf0.001"), nullcontext()
    else:
        input_dir, limits = odd_dir, small_limits(spark, group_rows=20)

    def run_query(query):
        return query(spark, input_dir).toArrow()

    with limits, ThreadPoolExecutor(4) as pool:
        return input_dir, {query: pool.submit(run_query, query) for query in selected}


@pytest.mark.parametrize(
    "query", list(filter(statement_of, all_queries())), ids=lambda query: query.__name__
)
def test_query_matches_sql(results, query):
    input_dir, futures = results
    assert_same_rows(futures[query].result(), run_sql(input_dir, statement_of(query)))
