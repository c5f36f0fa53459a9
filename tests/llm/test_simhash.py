import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.simhash import (
    find_pairs_within_distance,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillflow.llm.vantage_tree import VantageTree

ROWS = [
    *(
        (n, f"{generate_text(n % 3, 900)} {generate_text(100 + n, n // 9)}")
        for n in range(45)
    ),
    *((n, generate_text(n, n - 49)) for n in range(50, 60)),
    (60, generate_text(0, 900).upper().replace(" ", "\t\n")),
    *make_edge_case_rows(),
]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def expected_components() -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    components = find_connected_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2),
    )
    assert max(map(len, components.values())) > 2
    id_fingerprint_pairs = [
        (row[0], fingerprint)
        for row, fingerprint in zip(ROWS, fingerprints)
        if row[0] is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in id_fingerprint_pairs
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(ROWS, fingerprints)
    ]


def test_components_match_brute_force(spark):
    assert to_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, ROWS))
    ) == to_sorted_tuples(expected_components())


def test_dedup_keeps_lowest_id_per_component(spark):
    docs = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id") == to_sorted_tuples(
        (doc_id,)
        for doc_id, _, component_id in expected_components()
        if doc_id == component_id
    )


@pytest.mark.parametrize("reach", [1, 2, 4])
def test_finds_cross_shard_pairs_exactly_once(spark, reach):
    rng, fingerprints = random.Random(reach), set()
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(40):
            fingerprint ^= 1 << rng.randrange(64)
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    actual = find_pairs_within_distance(fingerprints_df, reach, shard_size=70).collect()
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= reach
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_vantage_tree_search_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    tree = VantageTree(points, 16)
    leaf_visits = sum(len(leaf_queries) for _, leaf_queries in tree.search(points, 2))
    assert leaf_visits / len(points) < 0.05 * len(tree.leaves)
