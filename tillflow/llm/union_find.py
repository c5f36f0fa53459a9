"""Connected components by union-find over an edge table, using only SQL functions.

Every edge points from a node to a smaller one, its parent. Each iteration runs the two union-find
steps, known in distributed form as large-star and small-star (Kiveris et al., 2014), until every
node has a single parent that is a root. Even a long chain converges in a logarithmic number of
iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import observe_count, materialize


def union_find(edges: DataFrame) -> LookupTable:
    """Map each `node` in the edges (`a`, `b`) to its `component`, labelled by its smallest node."""
    while True:
        directed_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = materialize(directed_edges.distinct(), "links")
        endpoints = edges.selectExpr("stack(2, a, 1, b, 0) AS (node, is_child)", "b")
        is_converged = F.expr("sum(is_child) = 0 OR count(*) = 1 AS is_settled")
        components = endpoints.groupBy("node").agg(
            F.min("b").alias("component"), is_converged
        )
        components, get_unconverged_count = observe_count(
            components, F.count_if(~F.col("is_settled"))
        )
        components = LookupTable(components.drop("is_settled"), "node")
        if not components.row_count or not get_unconverged_count():
            return components

        # Find (path halving): redirect each edge from its parent to that parent's smallest parent.
        halved_edges = components.join(edges, node="b").selectExpr(
            "a", "component AS b"
        )
        # Union: if a node has several parents, attach the others to the smallest one.
        min_parents = LookupTable(
            halved_edges.groupBy("a").agg(F.min("b").alias("root")), "a"
        )
        merged_edges = min_parents.join(halved_edges).selectExpr(
            "explode(array(a, b)) AS node", "root"
        )
        edges = merged_edges.toDF("a", "b")
