"""Check that every query with an exact result matches its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import assert_same_table, connect_duckdb

LAYERS = ["ingest", "silver", "gold", "kpis", "dashboard", "insights"]
PACKAGES = [*(f"plans.{layer}" for layer in LAYERS), "streaming"]

# Each query's reference SQL is defined in the sibling ``sql`` module under the query's uppercased name.
QUERY_SQL_PAIRS = {
    name: (query, sql)
    for package in PACKAGES
    for name, query in vars(import_module(f"viewlake.{package}.queries")).items()
    if callable(query)
    and (sql := getattr(import_module(f"viewlake.{package}.sql"), name.upper(), None))
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Yield a dataset path and a future per selected query. Queries run concurrently as each leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    ]

    def run_query(name: str):
        return QUERY_SQL_PAIRS[name][0](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(results, name):
    data_dir, futures = results
    assert_same_table(
        futures[name].result(),
        connect_duckdb(data_dir).sql(QUERY_SQL_PAIRS[name][1]).to_arrow_table(),
    )
