import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.exact import drop_exact_duplicates, exact_copies
from tillflow.llm.quotient_filter import QuotientFilter

ROWS = [
    *((n, generate_text(n % 40, 5)) for n in range(60)),
    (60, generate_text(0, 5).upper()),
    (61, generate_text(0, 5) + " "),
    (62, "ärger"),
    (63, "Ärger"),
    (None, "ärger"),
    *make_edge_case_rows(),
]


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def expected_dedup_results() -> list[tuple]:
    results = []
    for doc_id, text in ROWS:
        matching_ids = [
            other_id
            for other_id, other_text in ROWS
            if to_lowercase_bytes(other_text) == to_lowercase_bytes(text)
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = hashlib.sha256(to_lowercase_bytes(text)).hexdigest()
        results.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest))
    return results


FINGERPRINT_STRATEGY = (
    st.integers(0, 2**64 - 1) | st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1)
)


@given(st.lists(st.lists(FINGERPRINT_STRATEGY, min_size=1), min_size=1))
def test_quotient_filters_of_any_size_merge_losslessly(batches):
    filters = (QuotientFilter.of(np.array(batch, np.uint64)) for batch in batches)
    fingerprints, counts = QuotientFilter.merged(filters).entries()
    expected = Counter(fingerprint for batch in batches for fingerprint in batch)
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())


@pytest.mark.parametrize("bits", [64, 5])
def test_fingerprint_collisions_do_not_affect_results(spark, bits):
    assert to_sorted_tuples(
        exact_copies(create_documents_df(spark, ROWS), fingerprint_bits=bits)
    ) == to_sorted_tuples(expected_dedup_results())


def test_dedup_keeps_one_unchanged_row_per_text(spark, nothing_is_small):
    docs = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {row for row, result in zip(ROWS, expected_dedup_results()) if result[3]}
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == to_sorted_tuples(expected)
