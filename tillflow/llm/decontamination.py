"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of m characters and a text within k edits of it share at least
m - q + 1 - kq q-grams, which lie on k + 1 adjacent diagonals. Shared q-grams are counted in
overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only bands that reach this
threshold are aligned. The filter has no false negatives, and alignment removes all false positives.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import (
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
    iter_runs,
)
from tillflow.llm.tables import (
    IdSet,
    select_utf8_texts,
    materialize_document_scan,
    broadcast_with_code,
)

_HITS_PER_BATCH = 2_000_000
_BANDS_PER_BATCH = 8192
_MAX_TABLE_BITS = 23

# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MATCH_SCHEMA = "doc_id long, item_id long, passages long, edits long"


@dataclass(frozen=True)
class MatchRule:
    """Parameters for matching benchmark passages against documents.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    Each item is split into sliding windows (passages) of `passage_chars` characters: one every
    `stride` characters, plus one at the end. A shorter item forms a single passage. Items below
    `min_chars` are skipped because they could match by chance. One edit is allowed per
    `chars_per_edit` characters, capped so that at least one q-gram always stays intact.
    """

    passage_chars: int = 64
    stride: int = 16
    min_chars: int = 24
    chars_per_edit: int = 10
    q: int = 8

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_chars <= self.passage_chars
            or self.chars_per_edit < 4
        ):
            raise ValueError(
                "need 0 < q <= min_chars <= passage_chars, and chars_per_edit >= 4"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum Levenshtein distance allowed for a passage of `length` characters."""
        return np.minimum(length // self.chars_per_edit, length // self.q - 1)


DEFAULT_RULE = MatchRule()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    *,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `passages` and `edits` for each matching document-item pair.

    `passages` counts the item's passages found in the document, and `edits` is their minimum edit
    distance. The `benchmark` (`item_id`, `text`) is indexed and broadcast in blocks of about
    `block_chars` characters. Each block requires one scan of the documents and no shuffle.

    Null and empty texts on either side never match. IDs are passed through, including nulls, and
    duplicate documents or items produce duplicate rows. Other columns are ignored. Texts are never
    truncated, and empty input returns no rows.
    """
    valid_text = F.make_valid_utf8("text").alias("text")
    items_df = benchmark.select(F.col("item_id").cast("long"), valid_text).filter(
        "text != ''"
    )
    num_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_chars + 1
    texts_df = select_utf8_texts(docs)
    match_dfs = []
    for block in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = broadcast_with_code(
            docs.sparkSession, _PassageIndex(block_df.toArrow(), rule)
        )
        match_dfs.append(
            materialize_document_scan(
                texts_df.mapInArrow(partial(_match_batches, index), _MATCH_SCHEMA),
                "matches",
            )
        )
        index.destroy()
    return reduce(lambda acc, df: acc.union(df), match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents flagged by `find_benchmark_matches`, leaving other rows unchanged.

    Rows with the same ID (including null) are all dropped if any of them matches.
    """
    return IdSet(find_benchmark_matches(docs, benchmark, rule)).outside(docs)


def _match_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, 1 << 18):
        matches = pa.table(index.value.matches(batch["text"].to_pylist()))
        best_matches = matches.group_by(["row", "item", "passage"], False).aggregate(
            [("edits", "min")]
        )
        aggregations = [("passage", "count"), ("edits_min", "min")]
        pairs = best_matches.group_by(["row", "item"], False).aggregate(aggregations)
        columns = {
            "doc_id": batch["doc_id"].take(pairs["row"]),
            "item_id": index.value.item_ids.take(pairs["item"]),
            "passages": pairs["passage_count"],
            "edits": pairs["edits_min_min"],
        }
        yield from pa.table(columns).to_batches()


class _PassageIndex:
    """An inverted index from q-grams to their positions in benchmark passages."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self.item_ids = items["item_id"].combine_chunks()
        self._rule = rule
        # Bands start `_step` diagonals apart and are twice as wide, so any alignment fits in one.
        self._step = max(int(rule.edit_budget(rule.passage_chars)), 1)
        self._gap = rule.passage_chars + 2 * self._step
        case_folded = (
            c.lower()[0] if c.isalnum() else " "
            for c in map(chr, range(sys.maxunicode + 1))
        )
        self._folded = _to_code_points("".join(case_folded))

        chars, starts, ends = self._laid_out(items["text"].to_pylist())
        max_offsets = np.maximum(ends - starts - rule.passage_chars, 0)
        passage_counts = (-(-max_offsets // rule.stride) + 1) * (
            ends - starts >= rule.min_chars
        )
        self._item = item_indices = np.repeat(np.arange(len(items)), passage_counts)
        offsets = np.minimum(
            rule.stride * concat_ranges(np.zeros_like(passage_counts), passage_counts),
            max_offsets[item_indices],
        )
        self._chars = chars
        self._starts = starts[item_indices] + offsets
        self._lengths = np.minimum(ends - starts, rule.passage_chars)[item_indices]
        self._budgets = rule.edit_budget(self._lengths)
        qgram_counts = self._lengths - rule.q + 1
        self._needed = qgram_counts - self._budgets * rule.q

        self._bits = min(len(chars).bit_length() + 5, _MAX_TABLE_BITS)
        positions = concat_ranges(self._starts, qgram_counts)
        buckets = self._buckets(chars)[positions]
        passage_ids = np.repeat(np.arange(len(item_indices)), qgram_counts)
        # Adding a text position to an entry gives its passage and diagonal packed into one integer.
        entries = (passage_ids << 32) * self._step - (
            positions - self._starts[passage_ids]
        )
        self._entries = entries[np.argsort(buckets)]
        bucket_sizes = np.bincount(buckets, minlength=1 << self._bits)
        self._used = bucket_sizes > 0
        self._bounds = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def matches(self, documents: list[str]) -> dict[str, np.ndarray]:
        """Return `row`, `item`, `passage` and `edits` per band matching within the edit budget."""
        chars, starts, _ = self._laid_out(documents)
        bands = self._bands(chars)
        passage_ids = bands >> 32
        diagonals = (bands & 0xFFFFFFFF) * self._step
        edits = np.empty(len(bands), np.int64)
        for chunk_start in range(0, len(bands), _BANDS_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _BANDS_PER_BATCH)
            edits[chunk], diagonals[chunk] = self._align(
                chars, passage_ids[chunk], diagonals[chunk]
            )
        row_indices = (
            np.searchsorted(starts, diagonals + self._lengths[passage_ids], "right") - 1
        )
        candidates = {
            "row": row_indices,
            "item": self._item[passage_ids],
            "passage": passage_ids,
            "edits": edits,
        }
        return {
            name: values[edits <= self._budgets[passage_ids]]
            for name, values in candidates.items()
        }

    def _laid_out(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and concatenate texts, returning code points and start and end offsets.

        Zero padding around each text prevents an alignment from spanning two texts.
        """
        chars = self._folded.take(_to_code_points(" ".join([*texts, ""])))
        in_word = chars != ord(" ")
        keep_mask = in_word | np.roll(in_word, 1)
        offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        offsets = lengths_to_offsets(
            np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        )
        padding = np.zeros(self._gap, np.uint32)
        segments = [
            segment[:-1] for segment in np.split(chars[keep_mask], offsets[1:])[:-1]
        ]
        lengths = np.array([len(segment) for segment in segments], np.int64)
        ends = np.cumsum(lengths + self._gap)
        padded_chars = np.concatenate(
            [padding, *(part for segment in segments for part in (segment, padding))]
        )
        return padded_chars, ends - lengths, ends

    def _buckets(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only increase a band's count."""
        hashes = np.zeros(len(chars) - self._rule.q + 1, np.uint32)
        for shift in range(self._rule.q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> 32 - self._bits

    def _bands(self, chars: np.ndarray) -> np.ndarray:
        """Return bands that meet the q-gram threshold, encoded as `passage << 32 | band`."""
        buckets = self._buckets(chars)
        positions = np.flatnonzero(self._used.take(buckets))
        bucket_starts = self._bounds[buckets[positions]]
        hit_counts = self._bounds[buckets[positions] + 1] - bucket_starts
        candidates = [np.empty(0, np.int64)]
        for start, end in iter_runs(
            np.cumsum(hit_counts, dtype=np.int64) // _HITS_PER_BATCH
        ):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._gap)
            )
            entries = self._entries[
                concat_ranges(bucket_starts[chunk], hit_counts[chunk])
            ]
            diagonals = entries + np.repeat(positions[chunk], hit_counts[chunk])
            half_bands, counts = np.unique(diagonals // self._step, return_counts=True)
            next_counts = np.append(counts[1:] * (np.diff(half_bands) == 1), 0)
            thresholds = self._needed[half_bands >> 32]
            candidates += [
                half_bands[counts + next_counts >= thresholds],
                half_bands[counts >= thresholds] - 1,
            ]
        return np.unique(np.concatenate(candidates))

    def _align(
        self, chars: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum edit distance within each band and the diagonal where it occurs."""
        band_offsets = np.arange(2 * self._step, dtype=np.int16)[:, None]
        windows = chars.take(diagonals + np.arange(self._gap)[:, None], mode="clip")
        starts = self._starts[passage_ids]
        lengths = self._lengths[passage_ids]
        costs = np.zeros((len(band_offsets), len(passage_ids)), np.int16)
        for position in range(lengths.max()):
            mismatches = (
                windows[position : position + len(band_offsets)]
                != self._chars[starts + position]
            )
            next_costs = costs + mismatches
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            np.copyto(costs, next_costs, where=position < lengths)
        return costs.min(axis=0), diagonals + costs.argmin(axis=0)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
