import random

from tests.llm.corpora import find_connected_components, to_sorted_tuples
from tillflow.llm.union_find import union_find


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *((n, n + 1) for n in range(-150, -1)),
        *((500, n) for n in range(400, 600)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(160)),
    ]
    component_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    ]
    edges_df = spark.createDataFrame([*edges, *edges[:9], (None, 1)], "a long, b long")
    assert to_sorted_tuples(union_find(edges_df).rows) == to_sorted_tuples(expected)
