"""Tests for queries on the sample tables: results against reference SQL, where available, and physical plans."""

import re

import pytest

from afterclick.llm import queries
from tests.comparing import assert_matches_sql, sort_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.benchmark_contamination,
        queries.exact_copies,
        queries.near_copies,
    ],
)
def test_query_matches_reference_sql(spark, sample_data, query):
    assert_matches_sql(
        query(spark, sample_data), queries.get_reference_sql(query), sample_data
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.personal_data, queries.exact_copies]
)
def test_relational_query_returns_every_document_without_python_udfs_or_cross_joins(
    spark, sample_data, query
):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    doc_ids = sort_rows(
        queries.read_table(spark, sample_data, "documents").select("doc_id")
    )
    baseline_execution_id = get_last_execution_id()
    assert sort_rows(row[:1] for row in query(spark, sample_data).collect()) == doc_ids
    for execution_id in range(baseline_execution_id, get_last_execution_id()):
        plan = status_store.execution(execution_id + 1).get().physicalPlanDescription()
        assert not re.search(
            "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
        )
