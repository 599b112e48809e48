"""Check that every query with a fixed result matches its DuckDB reference SQL and has a scalable plan."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from lorelake.queries.catalog import discover_queries
from tests.awkward import RECORDS, write_tables
from tests.helpers import LARGE_DATA_CONF, get_executed_plan, recorded_plans, settings
from tests.oracle import assert_same_rows, run_sql

QUERIES = discover_queries()
SQL_BY_QUERY_NAME = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
STATIC_SQL_QUERY_NAMES = [name for name, sql in SQL_BY_QUERY_NAME.items() if sql]


def check(spark, name: str, data_dir: str) -> str:
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(result.toArrow(), run_sql(SQL_BY_QUERY_NAME[name], data_dir))
    return get_executed_plan(result)


def submit_selected_query_checks(request, spark, data_dir: str) -> dict[str, Future]:
    """Check the queries of all selected tests concurrently, since each uses at most one core on small data.

    Assert that no final or intermediate plan uses a Cartesian product, nested loop join or row-at-a-time Python UDF.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with recorded_plans() as plans, ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check, spark, name, data_dir) for name in names}
    plans += [future.result() for future in futures.values() if not future.exception()]
    assert not [
        plan
        for plan in plans
        if re.search("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan)
    ]
    return futures


@pytest.fixture(scope="module")
def on_generated_data(request, spark, tiny):
    return submit_selected_query_checks(request, spark, tiny.data_dir)


@pytest.fixture(scope="module")
def on_edge_cases(request, spark, tmp_path_factory):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        return submit_selected_query_checks(
            request, spark, write_tables(tmp_path_factory.mktemp("awkward"))
        )


@pytest.fixture(scope="module")
def with_large_plans(request, spark, tiny):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        return submit_selected_query_checks(request, spark, tiny.data_dir)


@pytest.mark.parametrize("name", STATIC_SQL_QUERY_NAMES)
def test_plans_for_large_input(with_large_plans, name):
    with_large_plans[name].result()


@pytest.mark.parametrize("name", STATIC_SQL_QUERY_NAMES)
def test_generated_data(on_generated_data, name):
    on_generated_data[name].result()


@pytest.mark.parametrize("name", STATIC_SQL_QUERY_NAMES)
def test_edge_cases_in_another_time_zone(on_edge_cases, name):
    on_edge_cases[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "operations_kpi_trend",
        "explorer_drilldown",
        "service_status",
        "semantic_measures",
    ],
)
def test_totals_are_returned_for_empty_input(spark, tmp_path, name):
    check(spark, name, write_tables(tmp_path, dict.fromkeys(RECORDS, [])))


def test_only_queries_without_fixed_results_lack_reference_sql():
    assert QUERIES.keys() - STATIC_SQL_QUERY_NAMES == {
        "ask_and_record",
        "conform_chunks",
        "embed_chunks",
        "generate_answers",
        "latency_percentiles_approx",
        "learned_domain_guard",
        "learned_layer_suggestion",
        "technology_audience_approx",
        "vector_search_approx",
    }
