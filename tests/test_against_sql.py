"""Tests comparing each query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from afterclick.catalog import entry_points
from afterclick.plain_sql import plain_sql
from tests.comparing import assert_matches_sql

QUERIES = entry_points()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
# Physical plan operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small data."""
    status_store, lock = spark._jsparkSession.sharedState().statusStore(), Lock()
    last_id = (
        status_store.executionsList().last().executionId()
        if status_store.executionsCount()
        else -1
    )

    def get_new_plans():
        """Return the physical plans executed since the last call, including intermediate table writes."""
        nonlocal last_id
        with lock:
            first_id, last_id = (
                last_id + 1,
                status_store.executionsList().last().executionId(),
            )
            executions = [
                status_store.execution(execution_id)
                for execution_id in range(first_id, last_id + 1)
            ]
        return [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]

    def check_query(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), plain_sql(QUERIES[name]), data_dir
        )
        assert not [
            (node, plan)
            for plan in get_new_plans()
            for node in UNSCALABLE_OPERATORS
            if node in plan
        ]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            check_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
