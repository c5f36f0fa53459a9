"""Deduplicate long substrings across documents using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
window of words as its anchor, so identical windows have identical anchors. An anchor shared by
several documents is a seed. Each seed is joined only to the first occurrence of its anchor, rather
than to all of them, and the match is extended word by word in both directions. Overlapping or
adjacent matches are merged into maximal repeats.

Two later documents may share a window that the first one lacks, so windows not covered by an
extension are reseeded, using the entire window as the anchor.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.batches import (
    WordIndex,
    rebatch_by_size,
    concat_ranges,
    find_run_starts,
)
from tillflow.llm.tables import (
    join_document_attributes,
    select_keyed_texts,
    materialize_document_scan,
    settle,
)
from tillflow.operators.lookup import salted_join
from tillflow.operators.staging import scratch_path, scratch_scope, write_parquet_table

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]
_OCCURRENCE_SCHEMA = "doc_id long, text_key int, anchor long"
_ANCHOR_SCHEMA = f"{_OCCURRENCE_SCHEMA}, at long"
_SEED_SCHEMA = (
    f"{_OCCURRENCE_SCHEMA}, earliest boolean, start long, lead long, context binary"
)
_EXTENDED_SEED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "window": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_words`, `n_removed` and `repeats` for every row.

    A word and its trailing whitespace are removed if it is part of `min_words` consecutive words
    that also occur in a document with a smaller id. Words are split on ASCII whitespace and
    compared exactly. `repeats` lists the removed word ranges (`start`, `end`). `anchor_words`
    trades off the number of anchors against false-positive seeds and never changes the result.

    Null text is treated as empty. Repeats within one id are ignored, so duplicate rows get the same
    result. Rows with a null id are excluded from matching and keep their text. Other columns are
    ignored. Text is never truncated, and empty input returns no rows.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = select_keyed_texts(docs)
    seeds = _find_seeds(texts.where("doc_id IS NOT NULL"), min_words, anchor_words)
    first_seed = F.min(F.struct("doc_id", "lead", "context")).alias("first")
    first_seeds = (
        seeds.where("earliest")
        .groupBy("anchor")
        .agg(first_seed)
        .select("anchor", "first.*")
    )
    first_seeds = first_seeds.toDF("anchor", "first_id", "first_lead", "first_context")
    extended = salted_join(seeds, first_seeds, ["anchor"], "inner").mapInArrow(
        partial(_extend, min_words), from_arrow_schema(_EXTENDED_SEED_SCHEMA)
    )
    extended = settle(extended, "extended")

    reseeded = _filter_shared_keys(
        extended.where("window IS NOT NULL"), "window"
    ).where("doc_id > first_id")
    matches = extended.where("window IS NULL").unionByName(reseeded.drop("first_id"))
    repeats = matches.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        _merge_ranges().alias("repeats")
    )
    schema = "doc_id long, text string, n_words long, n_removed long, repeats "
    return join_document_attributes(texts, repeats, "left").mapInArrow(
        _remove_repeated_spans, schema + repeats.dtypes[-1][1]
    )


def _find_seeds(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return anchors shared by several documents, along with their surrounding words.

    `context` spans the windows that selected the anchor. It begins at word offset `start` in the
    document, and the anchor begins `lead` words into it. A seed is `earliest` if no document with a
    smaller id has the same anchor.
    """
    anchors = texts.mapInArrow(
        partial(_extract_anchors, window, anchor_words), _ANCHOR_SCHEMA
    )
    positions_agg = F.expr(
        "collect_set(struct(at, doc_id = first_id AS earliest)) AS wanted"
    )
    path = scratch_path(texts.sparkSession, "wanted")
    with scratch_scope(texts.sparkSession):
        shared_anchors = _filter_shared_keys(
            materialize_document_scan(anchors, "anchors"), "anchor"
        )
        seed_positions = write_parquet_table(
            shared_anchors.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(positions_agg), path
        )
    seeded_texts = texts.join(seed_positions.hint("merge"), _DOCUMENT_KEY_COLUMNS)
    return settle(
        seeded_texts.mapInArrow(
            partial(_extract_seeds, window, anchor_words), _SEED_SCHEMA
        ),
        "seeds",
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs under multiple ids, adding the smallest id as `first_id`."""
    id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return salted_join(
        df, id_bounds.where("first_id < last_id").drop("last_id"), [key], "inner"
    )


def _merge_ranges() -> Column:
    """Return an aggregate expression that merges overlapping or adjacent (`start`, `end`) ranges.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    ranges = F.collect_set(F.struct("start", "end"))
    sorted_bounds = F.struct(
        *(F.sort_array(ranges[field]).alias(field) for field in ("start", "end"))
    )

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: start > F.coalesce(F.get(ends, i - 1), F.lit(-1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: end < F.coalesce(F.get(starts, i + 1), end + 1)
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return F.transform(F.array(sorted_bounds), merge_bounds)[0]


class _Anchors(NamedTuple):
    """Each anchor's row index, hash and word offset, and the span of windows that selected it."""

    row: np.ndarray
    hash: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _winnow(words: WordIndex, window: int, anchor_words: int) -> _Anchors:
    positions = np.arange(max(words.first[-1] - anchor_words + 1, 0))
    hashes = words.hashes(positions, positions + anchor_words).view(np.int64)
    # Pack the position into the low bits so the sliding minimum also gives its first occurrence.
    min_hashes = hashes >> 32 << 32 | positions
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while width < ngrams_per_window:
        shift = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        width = width + shift

    window_starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - window + 1, 0)
    )
    selected_positions = min_hashes[window_starts] & 0xFFFFFFFF
    run_starts = find_run_starts(selected_positions)
    anchor_positions = selected_positions[run_starts]
    last_window_starts = window_starts[np.roll(run_starts, -1) - 1]
    row_indices = np.searchsorted(words.first, anchor_positions, "right") - 1
    return _Anchors(
        row_indices,
        hashes[anchor_positions],
        anchor_positions,
        window_starts[run_starts],
        last_window_starts + window,
    )


def _extract_anchors(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = WordIndex(batch["text"])
        anchors = _winnow(words, window, anchor_words)
        doc_keys = {
            name: batch[name].take(anchors.row) for name in _DOCUMENT_KEY_COLUMNS
        }
        word_offsets = anchors.at - words.first[anchors.row]
        yield pa.record_batch({**doc_keys, "anchor": anchors.hash, "at": word_offsets})


def _extract_seeds(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = WordIndex(batch["text"])
        anchors = _winnow(words, window, anchor_words)
        word_offsets, is_earliest = map(np.asarray, batch["wanted"].flatten().flatten())
        seed_positions = (
            words.first[pc.list_parent_indices(batch["wanted"])] + word_offsets
        )
        anchors = _Anchors(*np.array(anchors)[:, np.isin(anchors.at, seed_positions)])
        seeds = {
            **{name: batch[name].take(anchors.row) for name in _DOCUMENT_KEY_COLUMNS},
            "anchor": anchors.hash,
            "earliest": np.isin(anchors.at, seed_positions[is_earliest]),
            "start": anchors.start - words.first[anchors.row],
            "lead": anchors.at - anchors.start,
            "context": pa.array(words.phrases(anchors.start, anchors.end), pa.binary()),
        }
        yield pa.record_batch(seeds)


def _extend(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each seed, emitting its match if long enough and a 128-bit hash per uncovered window."""
    for batch in batches:
        spans = []
        for seed in batch.to_pylist():
            words = seed["context"].split()
            reference_words = seed["first_context"].split()
            anchor_offset = seed["lead"]
            reference_offset = seed["first_lead"]
            left = anchor_offset - _common_prefix_length(
                words[:anchor_offset][::-1], reference_words[:reference_offset][::-1]
            )
            right = anchor_offset + _common_prefix_length(
                words[anchor_offset:], reference_words[reference_offset:]
            )
            doc_key = (seed["doc_id"], seed["text_key"])
            start = seed["start"]
            if right - left >= window and seed["doc_id"] > seed["first_id"]:
                spans.append((*doc_key, start + left, start + right, None))
            for offset in range(len(words) - window + 1):
                if offset < left or offset + window > right:
                    digest = xxhash.xxh3_128_digest(
                        b" ".join(words[offset : offset + window])
                    )
                    spans.append(
                        (*doc_key, start + offset, start + offset + window, digest)
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(spans, pa.struct(_EXTENDED_SEED_SCHEMA))
        )


def _common_prefix_length(words: list[bytes], other_words: list[bytes]) -> int:
    min_length = min(len(words), len(other_words))
    if words[:min_length] == other_words[:min_length]:
        return min_length
    return next(i for i in range(min_length) if words[i] != other_words[i])


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    word_pattern = re.compile(rb"\S+\s*")
    for batch in rebatch_by_size(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        repeats = [spans or [] for spans in batch["repeats"].to_pylist()]
        for row in np.flatnonzero(batch["repeats"].is_valid()):
            words = word_pattern.findall(texts[row])
            leading_whitespace = texts[row][
                : len(texts[row]) - len(texts[row].lstrip())
            ]
            for repeat in reversed(repeats[row]):
                del words[repeat["start"] : repeat["end"]]
            texts[row] = leading_whitespace + b"".join(words)
        columns = {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": WordIndex(batch["text"]).counts,
            "n_removed": [
                sum(span["end"] - span["start"] for span in spans) for spans in repeats
            ],
            "repeats": pa.array(repeats, batch["repeats"].type),
        }
        yield pa.record_batch(columns)
