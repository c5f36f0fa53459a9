"""Tests for the reusable operators, compared with their native Spark equivalents."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_tables_equal, rows
from tests.plans import largest_task_share, get_explain_output
from tests.samples import columns
from tillflow.operators.copies import content_fingerprint, repeat_rows
from tillflow.operators.graph import connected_components
from tillflow.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable, salted_join
from tillflow.operators.running import (
    running_max,
    row_count,
    running_sum,
    group_total,
    with_running_aggregates,
    with_global_running_aggregates,
)


@pytest.fixture
def many_tasks(configure) -> None:
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and some keys are null."""
    key = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN int(id % 500) END AS key"
    return spark.range(4000, numPartitions=16).selectExpr("id", key)


@pytest.fixture
def labels(spark):
    return spark.range(0, 300).selectExpr(
        "id AS key", "repeat('x', 100) || id AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(facts, labels, how):
    salted = salted_join(facts, labels, ["key"], how, rows_per_salt=50)
    assert_tables_equal(salted, facts.join(labels, "key", how))


def test_salted_join_reduces_skew(many_tasks, facts, labels):
    assert largest_task_share(facts.join(labels.hint("merge"), "key")) > 0.6
    assert largest_task_share(salted_join(facts, labels, ["key"], "inner", 50)) < 0.25


def test_lookup_table_is_broadcast_only_within_size_limit(configure, facts, labels):
    configure(BROADCAST_LIMIT_SETTING, 30_000)
    assert "SortMergeJoin" not in get_explain_output(
        LookupTable(labels.select("key"), "key").join(facts)
    )
    assert "SortMergeJoin" in get_explain_output(LookupTable(labels, "key").join(facts))


def test_running_aggregates_match_window_functions(spark):
    value = "if(id % 5 = 0, NULL, hash(id) % 100) AS value"
    df = spark.range(-200, 300).selectExpr("id", "id % 2 AS side", value)
    aggregates = {
        "position": row_count(),
        "before": running_sum("value"),
        "peak": running_max("value"),
        "total": group_total("value"),
    }

    def compute_expected(*partition_cols: str):
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy("id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            "*",
            F.count("*").over(preceding).alias("position"),
            F.coalesce(F.sum("value").over(preceding), F.lit(0)).alias("before"),
            F.max("value").over(preceding).alias("peak"),
            F.sum("value").over(Window.partitionBy(*partition_cols)).alias("total"),
        )

    block = F.shiftright("id", 3)
    grouped = with_running_aggregates(
        df, by=["side"], order=["id"], block=block, **aggregates
    )
    assert_tables_equal(grouped, compute_expected("side"))
    assert_tables_equal(
        with_global_running_aggregates(df, order=["id"], **aggregates),
        compute_expected(),
    )


def test_global_row_numbering_is_distributed_across_tasks(spark, many_tasks):
    numbered = with_global_running_aggregates(
        spark.range(4000), order=["id"], position=row_count()
    )
    assert largest_task_share(numbered.filter("position = id")) < 0.3


def test_fingerprint_is_sensitive_to_duplicates_and_nulls_but_not_row_order(spark):
    groups = [
        [("a", "b"), ("c", None)],
        [("c", None), ("a", "b")],
        [("a", "b"), (None, "c")],
        [("a", "b"), ("c", None), ("c", None), ("c", None)],
        [("ab", ""), ("c", None)],
    ]
    group_ids, x, y = zip(
        *((n, *row) for n, group in enumerate(groups) for row in group), strict=True
    )
    df = columns(spark, group=group_ids, x=x, y=y)
    first, *others = (
        f for _, f in rows(df.groupBy("group").agg(content_fingerprint("x", "y")))
    )
    assert [other == first for other in others] == [True, False, False, False]


def test_repeat_rows_distributes_large_counts_across_tasks(spark, many_tasks):
    repeated = repeat_rows(
        columns(spark, name="abcd", times=[-1, 0, 2, 1_000_001]), "times"
    )
    assert rows(repeated.groupBy("name").count()) == [("c", 2), ("d", 1_000_001)]
    assert largest_task_share(repeated) < 0.4


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = Random(0).sample(range(200), 200)
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    a, b = zip(*pairwise(chain), *star, (-1, -2), (-2, -1), (-9, -9), strict=True)
    components = connected_components(columns(spark, a=a, b=b))
    stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert rows(stats.drop("component")) == [
        (-2, -1, 2),
        (0, 199, 200),
        (1000, 1299, 300),
    ]
