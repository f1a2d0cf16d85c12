"""Check every query with an exact result against an independent DuckDB SQL implementation."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from marketframe.queries import all_queries
from tests.support import assert_same_table, get_data_dir, run_sql, shrunken_limits

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def answers(request, spark, awkward_dir):
    """Map each selected query to a future of its Spark and DuckDB results.

    Queries run concurrently because a single small query leaves most cores idle.
    """
    is_edge_case = request.param == "awkward"
    data_dir = awkward_dir if is_edge_case else get_data_dir(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["answers"] == request.param
    ]

    def run_query_and_reference(name: str):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(data_dir, SQL[name])

    with shrunken_limits(spark) if is_edge_case else nullcontext():
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_query_and_reference, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql(answers, name):
    actual, expected = answers[name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
