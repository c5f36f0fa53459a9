"""Tests comparing basket analysis with brute force, using low size limits to force splitting."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest

from tests.comparing import data_dir, rows, run_sql
from tests.plans import largest_task_share, get_explain_output
from tests.samples import create_df, make_line
from tillflow.baskets.contents import Baskets
from tillflow.baskets.cooccurrence import count_product_pairs, build_product_edges
from tillflow.baskets.frequent_sets import find_frequent_itemsets
from tillflow.baskets.similarity import find_similar_baskets
from tillflow.operators import graph
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize
from tillflow.plans.baskets.queries import approx_similar_baskets


def generate_baskets() -> dict[str, set[str]]:
    """Generate skewed data: a hot product, a recurring order with variants, and three huge baskets."""
    rng = Random(0)
    products = [f"P{n:02}" for n in range(60)]
    contents = [
        {"TOP", *rng.sample(products[:25], rng.randrange(6))} for _ in range(120)
    ]
    recurring = set(products[20:28])
    contents += (
        [recurring] * 9
        + [recurring | {"TOP"}] * 4
        + [recurring - {"P20"}, recurring - {"P21"}]
    )
    contents += [set(products), set(products[1:]), set(products[10:])]
    return {f"{invoice_no:03}": codes for invoice_no, codes in enumerate(contents)}


BASKET_CONTENTS = generate_baskets()


@pytest.fixture(scope="module")
def baskets(session) -> Baskets:
    lines = [
        make_line(invoice_no=no, stock_code=c)
        for no, codes in BASKET_CONTENTS.items()
        for c in codes
    ]
    ignored_lines = [
        make_line(invoice_no="nan"),
        make_line(stock_code="nan"),
        make_line(quantity=-1),
    ]
    return Baskets.of(
        create_df(session, lines + lines[:50] + ignored_lines), lines_per_slice=12
    )


def brute_force_product_edges(min_cooccurrences: int) -> list[tuple]:
    counts = Counter(
        pair for codes in BASKET_CONTENTS.values() for pair in permutations(codes, 2)
    )
    return sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_cooccurrences
    )


def brute_force_similar_pairs(contents: dict[str, set[str]]) -> set[tuple]:
    eligible_invoices = sorted(no for no, codes in contents.items() if len(codes) >= 5)
    overlaps = (
        (a, b, len(contents[a] & contents[b]), len(contents[a] | contents[b]))
        for a, b in combinations(eligible_invoices, 2)
        if len(contents[a] & contents[b]) >= 4
    )
    return {
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in overlaps
        if 5 * overlap >= 4 * union
    }


def assert_high_recall(actual: list[tuple], expected: set[tuple]) -> None:
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= len(expected) / 20
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


@pytest.mark.parametrize(
    ("min_together", "pairs_per_task"), [(1, 10**6), (3, 400), (5, 400)]
)
def test_product_edges_match_brute_force(baskets, min_together, pairs_per_task):
    edges_df = build_product_edges(baskets, min_together, pairs_per_task=pairs_per_task)
    assert rows(edges_df) == brute_force_product_edges(min_together)


def test_pair_counting_avoids_task_skew_on_large_baskets(spark, nothing_is_small):
    lines = [
        make_line(invoice_no=str(no), stock_code=str(n))
        for no in range(5)
        for n in range(no, 300)
    ]
    large_baskets = Baskets.of(create_df(spark, lines), lines_per_slice=20)
    product_ids = LookupTable(
        large_baskets.product_counts().selectExpr("*", "int(stock_code) id"),
        "stock_code",
    )
    assert (
        largest_task_share(
            count_product_pairs(
                large_baskets.slices, product_ids, pairs_per_task=10_000
            )
        )
        < 0.12
    )


def test_pagerank_shuffles_only_scores_between_iterations(
    spark, nothing_is_small, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(scores_df, label):
        plans.append(get_explain_output(scores_df))
        return materialize(scores_df, label)

    monkeypatch.setattr(graph, "materialize", capture_plan_and_materialize)
    star_edges_df = spark.range(1, 41).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (node, other)", "1 weight"
    )
    ranks_df = graph.pagerank(star_edges_df, iterations=1, links_per_slice=4)
    assert ranks_df.filter("node = 0").first().score == pytest.approx(
        (0.15 + 0.85 * 40) / 41
    )
    plan_above_edge_scan = plans[0].partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_edge_scan
    assert "Exchange" not in plan_above_edge_scan.partition("SortMergeJoin")[2]


@pytest.mark.parametrize("subsets_at_once", [0, 10**6])
def test_frequent_itemsets_of_all_sizes_match_brute_force(baskets, subsets_at_once):
    expected, frequent_itemsets = [], [[]]
    while frequent_itemsets:
        extensions = (
            [*codes, c]
            for codes in frequent_itemsets
            for c in set().union(*BASKET_CONTENTS.values())
        )
        candidates = (codes for codes in extensions if codes == sorted(set(codes)))
        support_counts = [
            (s, sum(basket.issuperset(s) for basket in BASKET_CONTENTS.values()))
            for s in candidates
        ]
        frequent_itemsets = [codes for codes, count in support_counts if count >= 6]
        expected += [
            (codes, count)
            for codes, count in support_counts
            if count >= 6 and len(codes) > 1
        ]

    itemsets_df = find_frequent_itemsets(
        baskets, min_baskets=6, subsets_at_once=subsets_at_once
    )
    assert rows(itemsets_df.select("stock_codes", "baskets")) == sorted(expected)
    assert max(len(codes) for codes, _ in expected) == 8


@pytest.mark.parametrize("band_depth", [2, 6])
def test_similar_baskets_recall_with_small_tiles(baskets, band_depth):
    actual = rows(find_similar_baskets(baskets, tile_size=2, band_depth=band_depth))
    assert_high_recall(actual, brute_force_similar_pairs(BASKET_CONTENTS))


def test_similar_baskets_recall_on_shared_dataset(spark):
    query = """
        SELECT invoice_no, list(stock_code) FROM invoice_lines
        WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
            AND 'nan' NOT IN (invoice_no, stock_code)
        GROUP BY invoice_no
    """
    contents = {
        no: set(codes) for no, codes in rows(run_sql(data_dir("sf0.01"), query))
    }
    actual = rows(approx_similar_baskets(spark, data_dir("sf0.01")))
    assert_high_recall(actual, brute_force_similar_pairs(contents))
