"""Exact deduplication that shuffles only the texts that are likely duplicates.

Each task counts its fingerprints in quotient filters, one per segment of the fingerprint space.
Each segment's filters are merged in a single task. This avoids skew: even a text that makes up a
third of the corpus contributes only one entry per filter. Texts with a repeated fingerprint are
then compared byte by byte, so hash collisions cannot merge distinct texts.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import rebatch_by_size, iter_runs
from tillflow.llm.quotient_filter import QuotientFilter
from tillflow.llm.tables import (
    IdSet,
    ascii_lower,
    pack_passthrough_columns,
    materialize_document_scan,
    select_texts,
)
from tillflow.operators.lookup import LookupTable

_FILTER_SCHEMA = "quotient_bits long, occupied binary, run_ends binary, remainders binary, counts binary"
_FINGERPRINTS_PER_SEGMENT = 2_000_000


def exact_copies(docs: DataFrame, *, fingerprint_bits: int = 64) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are duplicates if they are identical after ASCII lowercasing, and `text_sha256` is the
    digest of the lowercased text. `keep_id` is the largest ID in each duplicate group. Lowering
    `fingerprint_bits` produces more candidates to compare but never changes the result.

    Null text is treated as empty, and null IDs sort first. Duplicate rows each count towards
    `group_size` and get the same result. Other columns are ignored. Texts are never truncated,
    and empty input returns no rows.
    """
    digests_df = _compute_digests(docs)
    candidate_ids = _find_duplicate_candidates(digests_df, fingerprint_bits)
    lowercased_df = candidate_ids.among(select_texts(docs)).withColumn(
        "text", ascii_lower("text")
    )
    candidates_df = materialize_document_scan(lowercased_df, "suspects")
    aggregations = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    group_lookup = LookupTable(candidates_df.groupBy("text").agg(*aggregations), "text")

    verified_df = group_lookup.join(candidates_df).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "sha2(text, 256) AS text_sha256",
    )
    unique_df = candidate_ids.outside(digests_df)
    return verified_df.union(
        unique_df.selectExpr("doc_id", "doc_id", "1L", "true", "lower(hex(digest))")
    )


def drop_exact_duplicates(docs: DataFrame, *, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows `exact_copies` marks as kept, unchanged. Duplicate rows appear only once."""
    candidate_ids = _find_duplicate_candidates(_compute_digests(docs), fingerprint_bits)
    candidates_df = select_texts(
        candidate_ids.among(docs), pack_passthrough_columns(docs)
    )
    max_id_row = F.max_by("row", F.struct("doc_id")).alias("row")
    deduplicated_df = (
        candidates_df.groupBy(ascii_lower("text")).agg(max_id_row).select("row.*")
    )
    return candidate_ids.outside(docs).union(deduplicated_df)


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize_document_scan(
        select_texts(docs).mapInArrow(_digest_batches, "doc_id long, digest binary"),
        "digests",
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        lowercased_texts = pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
        digests = [hashlib.sha256(text).digest() for text in lowercased_texts]
        yield pa.record_batch({"doc_id": batch["doc_id"], "digest": digests})


def _find_duplicate_candidates(digests_df: DataFrame, fingerprint_bits: int) -> IdSet:
    """Return the IDs of documents whose fingerprint occurs more than once."""
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("fingerprint_bits must be between 1 and 64")
    fingerprint = F.shiftleft(F.xxhash64("digest"), 64 - fingerprint_bits).alias(
        "fingerprint"
    )
    parallelism = digests_df.sparkSession.sparkContext.defaultParallelism
    num_segments = max(parallelism, digests_df.count() // _FINGERPRINTS_PER_SEGMENT + 1)
    filters_df = digests_df.select(fingerprint).mapInArrow(
        partial(_build_filters, num_segments), f"segment long, {_FILTER_SCHEMA}"
    )
    duplicates_df = filters_df.groupBy("segment").applyInArrow(
        _find_duplicate_fingerprints, "fingerprint long"
    )
    fingerprints_df = digests_df.select("doc_id", fingerprint)
    return IdSet(
        LookupTable(duplicates_df, "fingerprint").join(fingerprints_df, "left_semi")
    )


def _build_filters(
    segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column = pa.chunked_array([batch["fingerprint"] for batch in batches], pa.int64())
    fingerprints = column.to_numpy().view(np.uint64)
    fingerprints = fingerprints[np.argsort(fingerprints % segments)]
    segment_ids = fingerprints % segments
    filters = [
        {
            "segment": int(segment_ids[start]),
            **QuotientFilter.of(fingerprints[start:end])._asdict(),
        }
        for start, end in iter_runs(segment_ids)
    ]
    if filters:
        yield pa.RecordBatch.from_pylist(filters)


def _find_duplicate_fingerprints(filters: pa.Table) -> pa.Table:
    filter_rows = filters.select(QuotientFilter._fields).to_pylist()
    merged = QuotientFilter.merged(QuotientFilter(**row) for row in filter_rows)
    fingerprints, counts = merged.entries()
    return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})
