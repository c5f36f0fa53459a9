"""Tests that compare each deterministic catalog query with its reference SQL."""

import pytest

from tests.comparing import assert_tables_equal, data_dir, run_sql
from tests.plans import get_explain_output
from tillflow.plans.catalog import QUERIES
from tillflow.plans.definitions import load_sql_definition

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_sql_definition(query)
]


def check(spark, query_name: str, source_dir: str) -> None:
    result = QUERIES[query_name](spark, source_dir)
    expected = run_sql(source_dir, load_sql_definition(QUERIES[query_name]))
    assert expected.num_rows, "the tables give this query nothing to find"
    assert_tables_equal(result, expected)
    plan = get_explain_output(result)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_shared_tables(spark, name):
    check(spark, name, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "anonymize_lapsed_customers",
        "consumer_group_lag",
        "frequent_product_sets",
        "match_returns_to_sales",
        "price_outlier_lines",
        "product_copurchase_rank",
        "stream_price_check",
        "upsert_corrected_invoices",
    ],
)
def test_query_matches_sql_without_broadcast_joins(
    spark, nothing_is_small, awkward_dir, name
):
    check(spark, name, awkward_dir)
