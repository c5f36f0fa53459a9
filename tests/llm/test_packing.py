import os
import struct
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm.packing import assemble_sequences, pack_pieces
from tillflow.llm.packing_plan import (
    solve_knapsack,
    plan_sequences,
    solve_configurations,
)
from tillflow.llm.plans.queries import TOKENIZER_FILE
from tillflow.llm.tokens import tokenize_into_pieces

ROWS = [
    *((n, generate_text(n % 50, 3 * (n % 50))) for n in range(120)),
    *make_edge_case_rows(),
]


def create_token_pieces(
    spark, by_word: bool = True, tokenizer_file: str = TOKENIZER_FILE
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    return tokenize_into_pieces(
        create_documents_df(spark, ROWS),
        path,
        end_id=1,
        max_length=256,
        by_word=by_word,
    )


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    layouts = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for piece_counts, num_sequences in layouts:
        assert (
            0
            < sum(length * count for length, count in piece_counts.items())
            <= capacity
        )
        packed_counts.update(
            {length: count * num_sequences for length, count in piece_counts.items()}
        )
    assert packed_counts == Counter(histogram)
    return sum(layout.sequences for layout in layouts)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = []
    for doc_id, text in ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 256)):
            chunk = token_ids[start : start + 256]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    assert to_sorted_tuples(
        create_token_pieces(spark, by_word, name)
    ) == to_sorted_tuples(expected)


def test_pieces_round_trip_through_packed_sequences(spark):
    pieces_df = create_token_pieces(spark)
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 256)
    assert to_sorted_tuples(packed_df, *pieces_df.columns) == to_sorted_tuples(
        pieces_df
    )
    sequences = defaultdict(bytes)
    for piece in packed_df.orderBy("offset").collect():
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) <= sum(map(len, sequences.values())) // (4 * 256) + 3
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_pieces_with_invalid_lengths_have_null_offsets(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]
    packed_df = pack_pieces(
        spark.createDataFrame(rows, "doc_id long, piece int, length long"), 8
    )
    assert to_sorted_tuples(packed_df, "doc_id", "offset") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    ]


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_covers_histogram_exactly(histogram):
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        total_tokens / 100
        <= count_planned_sequences(histogram, 100)
        <= 2 * total_tokens / 100 + 1
    )


@given(st.dictionaries(st.integers(3, 20), st.floats(0.01, 1), min_size=1, max_size=4))
def test_knapsack_finds_highest_value_configuration(items):
    sizes, prices = map(np.array, zip(*sorted(items.items())))
    candidates = np.array(list(product(*(range(20 // size + 1) for size in sizes))))
    counts = solve_knapsack(sizes, prices, 20)
    assert counts @ sizes <= 20
    assert counts @ prices == pytest.approx(
        (candidates[candidates @ sizes <= 20] @ prices).max()
    )


def test_linear_program_is_optimal_on_first_fit_decreasing_worst_case():
    histogram = {23: 1200, 26: 600, 27: 600, 51: 600}
    sequence_counts = solve_configurations(
        np.array([*histogram]), np.array([*histogram.values()]), 100
    )
    assert sum(sequence_counts.values()) == pytest.approx(900, rel=0.05)
    assert count_planned_sequences(histogram, 100) == 900


def test_realistic_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 100_000).astype(int) % 4096 + 1
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 4096)
        < 1.0005 * lengths.sum() / 4096
    )
