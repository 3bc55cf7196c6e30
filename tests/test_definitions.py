"""Tests that every query with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import DEFINITIONS, assert_same_rows, run_sql_definition, to_arrow
from wakeline.cli import discover_queries

DEFINED_QUERIES = {
    name: query for name, query in discover_queries().items() if name in DEFINITIONS
}


@pytest.fixture(scope="module")
def answers(request, spark, any_data):
    """Yield a future per selected query. They run concurrently, as one query on small data leaves most cores idle."""

    def run_query(name: str):
        return to_arrow(DEFINED_QUERIES[name](spark, any_data))

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in DEFINED_QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(answers, any_data, name):
    assert_same_rows(answers[name].result(), run_sql_definition(name, any_data))


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_sql_definition_returns_rows_on_edge_case_data(awkward_data, name):
    assert run_sql_definition(name, awkward_data).num_rows > 0
