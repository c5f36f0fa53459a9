import random
from collections import Counter, defaultdict

from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.sharding import assign_shards, build_duplicate_edges


def assign_and_validate_shards(
    docs, edges_df, num_shards: int, **options
) -> dict[int, int]:
    """Map each id to its shard, asserting that all rows are assigned evenly to contiguous slots."""
    assigned_rows = assign_shards(docs, edges_df, num_shards, **options).collect()
    slots_by_shard = defaultdict(list)
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in assigned_rows
    ) == to_sorted_tuples(docs, "doc_id", "text")
    for row in assigned_rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assigned_rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {row.doc_id: row.shard for row in assigned_rows}


def test_duplicate_texts_are_assigned_to_same_shard(spark):
    docs = create_documents_df(
        spark,
        [*((n, generate_text(n % 200, 5)) for n in range(260)), *make_edge_case_rows()],
    )
    shard_by_id = assign_and_validate_shards(docs, build_duplicate_edges(docs), 5)
    assert all(shard_by_id[n] == shard_by_id[n + 200] for n in range(60))
    assert shard_by_id[9000] == shard_by_id[9001]


def test_oversized_duplicate_group_fills_a_shard(spark, nothing_is_small):
    docs = create_documents_df(
        spark, [(n, generate_text(max(n, 99), 5)) for n in range(300)]
    )
    shard_by_id = assign_and_validate_shards(docs, build_duplicate_edges(docs), 6)
    assert max(Counter(shard_by_id[n] for n in range(100)).values()) == 50


def test_label_propagation_reduces_edge_cut_when_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(4)
    ]
    invalid_edges = [(1, None), (None, None), (1, 777)]
    edges_df = spark.createDataFrame(edges + invalid_edges, "a long, b long")
    docs = create_documents_df(spark, [(n, "") for n in range(400)])
    initial_shards, propagated_shards = (
        assign_and_validate_shards(docs, edges_df, 4, rounds=rounds)
        for rounds in (0, 5)
    )
    cut_before, cut_after = (
        sum(shard_by_id[a] != shard_by_id[b] for a, b in edges)
        for shard_by_id in (initial_shards, propagated_shards)
    )
    assert cut_after < cut_before / 3


def test_handles_fewer_rows_than_shards(spark):
    docs = create_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")])
    assert (
        len(
            set(
                assign_and_validate_shards(
                    docs, build_duplicate_edges(docs), 16
                ).values()
            )
        )
        == 3
    )
