import random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.substrings import remove_repeats


def brute_force_substring_dedup(rows, min_words: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram, results = {}, []
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for n in range(len(words) - min_words + 1):
            first_doc_by_ngram.setdefault(b" ".join(words[n : n + min_words]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - min_words + 1) if doc_id is not None else ()
        duplicate_starts = (
            n
            for n in starts
            if first_doc_by_ngram[b" ".join(words[n : n + min_words])] < doc_id
        )
        removed = {n + offset for n in duplicate_starts for offset in range(min_words)}
        retained_words = [word for n, word in enumerate(words) if n not in removed]
        span_starts = sorted(n for n in removed if n - 1 not in removed)
        span_ends = sorted(n + 1 for n in removed if n + 1 not in removed)
        results.append(
            (
                doc_id,
                retained_words,
                len(words),
                len(removed),
                list(zip(span_starts, span_ends)),
            )
        )
    return to_sorted_tuples(results)


def collect_dedup_results(spark, rows, **options) -> list[tuple]:
    deduplicated_rows = remove_repeats(
        create_documents_df(spark, rows), **options
    ).collect()
    return to_sorted_tuples(
        (
            r.doc_id,
            r.text.encode().split(),
            r.n_words,
            r.n_removed,
            list(map(tuple, r.repeats)),
        )
        for r in deduplicated_rows
    )


@pytest.mark.parametrize("min_words, anchor_words", [(9, 1), (9, 3), (9, 9), (12, 4)])
def test_matches_brute_force_on_two_word_vocabulary(spark, min_words, anchor_words):
    rng = random.Random(anchor_words)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(60)]
    rows += [(60, "a " * 40), (61, "a " * 30), (62, "a b " * 30)]
    expected = brute_force_substring_dedup(rows, min_words)
    assert (
        collect_dedup_results(
            spark, rows, min_words=min_words, anchor_words=anchor_words
        )
        == expected
    )


def test_removes_only_duplicate_spans_of_at_least_fifty_words(spark, nothing_is_small):
    passage = generate_text(1, 120).split()
    spans = [(0, 49), (20, 69), (0, 120), (10, 60), (11, 60), (0, 120), (70, 120)]
    rows = [
        (n, f"{generate_text(20 + n, 30)} {' '.join(passage[a:b])}")
        for n, (a, b) in enumerate(spans)
    ]
    rows += [
        (9100 + n, (text or "")[-900:])
        for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows += make_edge_case_rows()
    expected = brute_force_substring_dedup(rows, 50)
    assert [row[3] for row in expected if row[0] in range(7)] == [
        0,
        0,
        0,
        50,
        0,
        120,
        50,
    ]
    assert collect_dedup_results(spark, rows) == expected


def test_preserves_whitespace_in_retained_text(spark):
    docs_df = create_documents_df(spark, [(1, "a b c"), (2, " x\n\ny a\tb\nc  z\n")])
    deduplicated_df = remove_repeats(docs_df, min_words=3, anchor_words=2)
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\n\ny z\n"),
    ]
