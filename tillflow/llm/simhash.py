"""Near-duplicate detection with SimHash (Charikar, 2002) and exact vantage-point tree search.

A small tree partitions the distinct fingerprints into shards. Each fingerprint is also replicated,
with `visitor` set, to other shards that its search radius may overlap. Each shard indexes its own
fingerprints in a local tree and queries it with both those and the replicas. Identical fingerprints
are searched once, regardless of how many documents share them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import WordIndex, rebatch_by_size, concat_ranges, iter_runs
from tillflow.llm.tables import (
    IdSet,
    materialize_document_scan,
    broadcast_with_code,
    select_texts,
)
from tillflow.llm.union_find import union_find
from tillflow.llm.vantage_tree import VantageTree
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize

_SEED = 42
_SAMPLE_PER_SHARD = 64
_MAX_SHARDS = 1 << 16
_LEAF_SIZE = 128


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, a 64-bit `fingerprint` and `component_id` for every row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, including the document's own.

    Null or blank text has fingerprint 0 and is matched like any other. A row with a null id belongs
    to its component but never supplies `component_id`, which is null if no member has an id.
    Duplicate rows get the same result. Other columns are ignored. Text is never truncated, and
    empty input returns no rows.
    """
    fingerprints = materialize_document_scan(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    by_fingerprint = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*")
    )
    distinct = materialize(
        by_fingerprint.toDF("fingerprint", "first", "copies"), "distinct-prints"
    )
    components = union_find(find_pairs_within_distance(distinct, max_distance))

    with_components = components.join(distinct, "left", node="fingerprint")
    duplicates = with_components.filter(
        "component IS NOT NULL OR copies > 1"
    ).selectExpr(
        "fingerprint", "first", "coalesce(component, fingerprint) AS component"
    )
    duplicates = materialize(duplicates, "grouped-prints")
    min_doc_ids = duplicates.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    component_ids = (
        LookupTable(min_doc_ids, "component")
        .join(duplicates)
        .select("fingerprint", "component_id")
    )
    return (
        LookupTable(component_ids, "fingerprint")
        .join(fingerprints, "left")
        .selectExpr(
            "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` component.

    Rows are returned unchanged. Rows that share an id, including a null id, are kept or dropped
    together: all are kept if any one of them would be.
    """
    components = find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    is_representative = F.expr("bool_or(doc_id <=> component_id) AS leads")
    return IdSet(
        components.groupBy("doc_id").agg(is_representative).filter("NOT leads")
    ).outside(docs)


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` of each document.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Each shingle is
    `shingle_words` words, ASCII-lowercased, joined by spaces and hashed with XXH64. Repeated
    shingles count every time. A text with fewer words forms a single shingle.
    """
    return select_texts(docs).mapInArrow(
        partial(_simhash, shingle_words), "doc_id long, fingerprint long"
    )


def find_pairs_within_distance(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int = 500_000
) -> DataFrame:
    """Return all pairs (`a`, `b`) of the distinct `fingerprint` values within `max_distance` bits.

    Shard boundaries come from a sample of 64 fingerprints per shard, about four million at most.
    The sample only affects which shard finds a pair, never the result.
    """
    points = distinct_fingerprints.select("fingerprint")
    spark, count = points.sparkSession, points.count()
    num_shards = min(
        max(spark.sparkContext.defaultParallelism, count // shard_size), _MAX_SHARDS
    )
    sample = points.sample(
        min(1.0, num_shards * _SAMPLE_PER_SHARD / max(count, 1)), _SEED
    ).toArrow()
    shard_tree = VantageTree(_as_uint64(sample["fingerprint"]), _SAMPLE_PER_SHARD)
    route = partial(
        _route_to_shards, broadcast_with_code(spark, shard_tree), max_distance
    )
    return (
        points.mapInArrow(route, "shard long, visitor boolean, fingerprint long")
        .repartition(len(shard_tree.leaves), "shard")
        .sortWithinPartitions("shard", "visitor")
        .mapInArrow(partial(_search_shards, max_distance), "a long, b long")
    )


def _simhash(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    for batch in rebatch_by_size(batches):
        words = WordIndex(pc.ascii_lower(batch["text"]))
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        row_indices = np.repeat(np.arange(len(batch)), shingle_counts)
        starts = concat_ranges(words.first[:-1], shingle_counts)
        ends = np.minimum(starts + shingle_words, words.first[row_indices + 1])
        hash_bytes = words.hashes(starts, ends, _SEED).view(np.uint8).reshape(-1, 8)
        # Deriving bit counts from per-byte histograms takes 8 passes instead of 64.
        histograms = (
            np.bincount(256 * row_indices + byte, minlength=256 * len(batch))
            for byte in hash_bytes.T
        )
        bit_counts = np.hstack(
            [counts.reshape(-1, 256) @ byte_to_bits for counts in histograms]
        )
        fingerprints = np.packbits(2 * bit_counts > shingle_counts[:, None]).view(
            np.int64
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _route_to_shards(
    borders: Broadcast, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _as_uint64(batch["fingerprint"])
        primary_shards = np.empty(len(points), np.int64)
        for shard, member_indices in borders.value.search(points, 0):
            primary_shards[member_indices] = shard
        indices_by_shard = dict(borders.value.search(points, reach))
        point_indices = np.concatenate(list(indices_by_shard.values()))
        shard = np.repeat(
            list(indices_by_shard),
            [len(indices) for indices in indices_by_shard.values()],
        )
        routed = {
            "shard": shard,
            "visitor": shard > primary_shards[point_indices],
            "fingerprint": _as_int64(points[point_indices]),
        }
        # Nearby fingerprints each overlap the other's shard, so replicating one way finds the pair.
        yield pa.record_batch(routed).filter(shard >= primary_shards[point_indices])


def _search_shards(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's own fingerprints, then query the tree with them and streamed replicas."""
    trees: dict[int, VantageTree] = {}
    for (shard, is_replica), runs in groupby(
        _iter_shard_runs(batches), key=lambda run: run[0]
    ):
        queries = (points for _, points in runs)
        if not is_replica:
            queries = list(queries)
            trees = {shard: VantageTree(np.concatenate(queries), _LEAF_SIZE)}
        for points in queries if shard in trees else ():
            a, b = _find_neighbours(trees[shard], points, reach)
            yield pa.record_batch({"a": _as_int64(a), "b": _as_int64(b)}).filter(
                is_replica | (a < b)
            )


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    for batch in batches:
        shard, is_replica = (np.asarray(batch[name]) for name in ("shard", "visitor"))
        for start, end in iter_runs(2 * shard + is_replica):
            yield (shard[start], is_replica[start]), _as_uint64(batch["fingerprint"])[
                start:end
            ]


def _find_neighbours(tree: VantageTree, queries: np.ndarray, reach: int) -> np.ndarray:
    pairs = []
    for leaf, query_indices in tree.search(queries, reach):
        leaf_points = tree.leaves[leaf]
        matches = np.flatnonzero(
            np.bitwise_count(queries[query_indices, None] ^ leaf_points) <= reach
        )
        query_positions, leaf_positions = np.divmod(matches, len(leaf_points))
        pairs.append(
            [queries[query_indices[query_positions]], leaf_points[leaf_positions]]
        )
    return np.hstack(pairs)


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _as_int64(points: np.ndarray) -> np.ndarray:
    return points.view(np.int64)
