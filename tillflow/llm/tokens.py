"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillflow.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
)
from tillflow.llm.tables import select_utf8_texts, broadcast_with_code

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = " ~ "

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Return `doc_id`, `piece`, `start`, `length` and `ids` for each piece of every document.

    Each document is encoded using a `tokenizers` file, without special tokens, and `end_id` is
    appended. Only documents longer than `max_length` are split, into pieces of that length plus a
    remainder. `start` is the piece's token offset in the document, and `ids` holds little-endian
    unsigned 32-bit integers.

    Set `by_word` if the tokenizer discards whitespace and tokenizes each word independently. Each
    word is then encoded once and cached, which produces the same ids several times faster.

    Null or empty text produces one piece containing only `end_id`. Document ids are passed through,
    including nulls, and duplicate rows produce duplicate pieces. Other columns are ignored. Text is
    never truncated, and empty input returns no rows.
    """
    encoder = (_CachingWordEncoder if by_word else _Encoder)(
        Tokenizer.from_file(tokenizer_file)
    )
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)
    return select_utf8_texts(docs).mapInArrow(
        partial(_tokenize_and_split, broadcast_encoder, end_id, max_length),
        _PIECE_SCHEMA,
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return pa.array(self._ids_of(column.to_pylist()), _TOKEN_IDS_TYPE)

    def _ids_of(self, strings: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _CachingWordEncoder(_Encoder):
    """Caches token ids for the first words a worker sees, which include all the frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, column: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(column.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._of_distinct(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _of_distinct(self, words: pa.Array) -> pa.ListArray:
        cache_hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_hits.drop_null()] = np.flatnonzero(cache_hits.is_valid())
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_batches = batched(uncached_words.to_pylist(), _WORDS_PER_CALL)
        ids = pa.concat_arrays([self._ids, *map(self._of_new, word_batches)])
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _of_new(self, words: Sequence[str]) -> pa.ListArray:
        """Encode the words as one joined string and split the ids on the separator token.

        Falls back to encoding each word separately if any word also produces the separator's id.
        """
        separator_ids, joined_ids = self._ids_of(
            [_SEPARATOR, _SEPARATOR.join([*words, ""])]
        )
        ids = np.array(joined_ids, np.uint32)
        separator_positions = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(separator_positions) != len(words):
            return pa.array(self._ids_of(words), _TOKEN_IDS_TYPE)
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))


def _tokenize_and_split(
    encoder: Broadcast, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each task runs on one core, so a thread pool only adds overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in rebatch_by_size(batches, 1 << 22):
        encoded = encoder.value.encode(batch["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_length)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * max_length, max_length
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(columns)
