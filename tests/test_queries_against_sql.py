"""Compare each query that has reference SQL against it, row by row, on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.queries import all_queries
from tests.odd_tables import write_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_records,
    run_sql,
    settings,
)

NON_DEFAULT_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.ansi.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def get_query_sql_pairs() -> list:
    """Pair each query with the same-named SQL constant in its sibling ``_sql`` module, skipping those without one."""
    return [
        pytest.param(query, sql, id=name)
        for name, query in all_queries().items()
        if (
            sql := getattr(
                importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
            )
        )
    ]


parametrize_queries = pytest.mark.parametrize(("query", "sql"), get_query_sql_pairs())


def run_selected_queries(request, spark, data_dir) -> dict:
    """Run the queries of all selected tests using this fixture concurrently, since small jobs are latency-bound."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn=query: collect_records(query_fn(spark, str(data_dir)))
            )
            for query in queries
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root):
    return run_selected_queries(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with settings(spark, NON_DEFAULT_SETTINGS):
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@parametrize_queries
def test_matches_sql_on_sample_tables(sample_results, data_root, query, sql):
    expected = run_sql(sql, data_root / "sf0.01")
    assert expected
    assert_same_rows(sample_results[query].result(), expected)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_data_settings(
    odd_results, odd_dir, query, sql
):
    expected = run_sql(sql, odd_dir)
    assert expected
    assert_same_rows(odd_results[query].result(), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(empty_results, empty_dir, query, sql):
    assert_same_rows(empty_results[query].result(), run_sql(sql, empty_dir))
