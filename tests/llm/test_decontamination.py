import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.decontamination import (
    MatchRule,
    find_benchmark_matches,
    drop_contaminated,
)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items, clashing=False).withColumnRenamed(
        "doc_id", "item_id"
    )


def normalize_text(text: str | None) -> str:
    return " ".join(
        "".join(c.lower()[0] if c.isalnum() else " " for c in text or "").split()
    )


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to a substring of `text`, using full DP."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != char))
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())


def brute_force_matches(rows, items, rule: MatchRule):
    for item_id, item in ((item_id, normalize_text(item)) for item_id, item in items):
        last_start = max(len(item) - rule.passage_chars, 0)
        passages = [
            item[n : n + rule.passage_chars]
            for n in {*range(0, last_start, rule.stride), last_start}
        ]
        for doc_id, text in rows if len(item) >= rule.min_chars else ():
            distances = [
                substring_edit_distance(passage, normalize_text(text))
                for passage in passages
            ]
            if match_distances := [
                n for n in distances if n <= rule.edit_budget(len(passages[0]))
            ]:
                yield doc_id, item_id, len(match_distances), min(match_distances)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Return `text` with random insertions, deletions and substitutions applied."""
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
    return "".join(chars)


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 25, 12, 5, 4)])
def test_matches_agree_with_brute_force_alignment(spark, rule):
    rng = random.Random(rule.q)
    item_texts = [
        *(generate_text(n, n, "abcdé") for n in (2, 6, 9, 14, 30)),
        "ab " * 30,
        None,
    ]
    items = list(enumerate(item_texts))
    rows = []
    for n in range(120):
        item = items[n % 6][1]
        edited_item = apply_random_edits(item, rng.randint(0, len(item) // 3), rng)
        prefix = generate_text(n + 50, n % 4, "abcdé")
        suffix = generate_text(n + 90, n % 3, "abcdé")
        rows.append((n, f"{prefix} {edited_item} {suffix}"))
    expected = to_sorted_tuples(brute_force_matches(rows, items, rule))
    assert 30 < len(expected) < 120
    docs = create_documents_df(spark, rows)
    matches_df = find_benchmark_matches(
        docs, create_benchmark_df(spark, items), rule, block_chars=300
    )
    assert to_sorted_tuples(matches_df) == expected


def test_drops_reformatted_and_partial_copies_and_keeps_clean_rows(spark):
    item = generate_text(1, 60)
    contaminated_rows = [
        (1, item.upper().replace(" ", ",\n ")),
        (2, f"{generate_text(2, 200_000)} {item[100:180]}"),
        (2, f"{generate_text(2, 200_000)} {item[100:180]}"),
    ]
    clean_rows = [(3, item[:40]), (4, item[40:80]), *make_edge_case_rows()]
    docs = (
        create_documents_df(spark, contaminated_rows + clean_rows)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, [(None, item), (2, ""), (3, "?!")])
    )
    assert clean_df.dtypes == docs.dtypes
    assert to_sorted_tuples(clean_df, "doc_id", "text") == to_sorted_tuples(clean_rows)


def test_text_matching_at_every_position_is_searched_in_chunks(spark):
    docs = create_documents_df(spark, [(1, "a" * 100_000)])
    assert to_sorted_tuples(
        find_benchmark_matches(docs, create_benchmark_df(spark, [(7, "a" * 80)]))
    ) == [(1, 7, 2, 0)]


def test_empty_benchmark_returns_no_matches(spark):
    assert find_benchmark_matches(
        create_documents_df(spark, make_edge_case_rows()),
        create_benchmark_df(spark, []),
    ).isEmpty()
