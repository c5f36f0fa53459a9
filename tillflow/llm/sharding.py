"""Balanced sharding that co-locates linked documents.

Uses balanced label propagation (Ugander and Backstrom, 2013). Linked documents are first assigned
round-robin. In each round, they propose moving to the shard with most of their neighbours, and
quotas limit the accepted moves to keep every shard within capacity. Unlinked documents fill the
remaining capacity. Only counts per pair of shards are collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import lengths_to_offsets
from tillflow.llm.tables import (
    pack_passthrough_columns,
    with_group_row_number,
    materialize_document_scan,
    select_texts,
)
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize


def build_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) from each duplicate to the lowest document ID with the same text.

    Null text is treated as empty.
    """
    digests = select_texts(docs).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
    )
    digests = materialize_document_scan(digests, "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("size")
    )
    canonical = LookupTable(groups.filter("size > 1").drop("size"), "digest")
    return canonical.join(digests).selectExpr("doc_id AS a", "b").filter("a != b")


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, *, rounds: int = 10
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive position within the shard, to every row of `docs`.

    Shard row counts differ by at most one, and few `links`, undirected edges (`a`, `b`) between
    `doc_id` values, cross shards. Propagation stops after `rounds` iterations or on convergence.

    Duplicate links count once. Self-loops are ignored, as are links with an endpoint that is null
    or does not match exactly one row, so rows with null or duplicate IDs are treated as unlinked.
    Existing `shard` and `slot` columns are replaced; other columns are preserved. Empty input
    returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    node = F.col("doc_id").cast("long").alias("node")
    keyed_docs = materialize_document_scan(
        docs.select(pack_passthrough_columns(docs, "shard", "slot"), node), "rows"
    )
    base_size, remainder = divmod(keyed_docs.count(), num_shards)
    capacity = base_size + (np.arange(num_shards) < remainder)
    labels = _propagate_labels(
        _build_symmetric_edges(links, keyed_docs), capacity, rounds
    )
    loads = _compute_shard_loads(labels, num_shards)

    # Rank unlinked rows in placeholder shard -1, then split the ranks by each shard's free capacity.
    labelled = labels.join(keyed_docs, "left").fillna(-1, ["shard"])
    ranked = with_group_row_number(
        labelled, "rank", by=["shard"], key=F.xxhash64("node")
    )
    bounds = lengths_to_offsets(capacity - loads)
    free_ranges = {
        "room": np.arange(num_shards),
        "load": loads,
        "first": bounds[:-1],
        "end": bounds[1:],
    }
    free_ranges = docs.sparkSession.createDataFrame(
        pa.table({**free_ranges, "of": np.full(num_shards, -1)})
    )
    join_condition = F.expr("shard = of AND rank >= first AND rank < end")
    return ranked.join(F.broadcast(free_ranges), join_condition, "left").selectExpr(
        "row.*",
        "int(coalesce(room, shard)) AS shard",
        "coalesce(load + rank - first, rank) AS slot",
    )


def _build_symmetric_edges(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the valid links as distinct (`node`, `other`) edges in both directions."""
    unique_nodes = LookupTable(
        docs.groupBy("node").count().filter("count = 1").drop("count"), "node"
    )
    edges = links.selectExpr("bigint(a) AS a", "bigint(b) AS b").filter("a != b")
    valid_edges = unique_nodes.join(
        unique_nodes.join(edges, "left_semi", node="a"), "left_semi", node="b"
    )
    symmetric_edges = valid_edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return materialize(symmetric_edges.distinct(), "edges")


def _propagate_labels(
    edges: DataFrame, capacity: np.ndarray, rounds: int
) -> LookupTable:
    """Run label propagation and return `node`, `degree` and `shard` for each node with an edge."""
    nodes = edges.groupBy("node").agg(F.count("*").alias("degree"))
    ranked = with_group_row_number(nodes, "rank", by=[], key=F.xxhash64("node"))
    initial_shard = (F.col("rank") % len(capacity)).alias("shard")
    labels = LookupTable(ranked.select("node", "degree", initial_shard), "node")
    idle_rounds = 0
    for iteration in range(rounds):
        proposals = LookupTable(_propose_moves(edges, labels), "node")
        if not proposals.row_count:
            break
        moves = materialize(
            _drop_swap_moves(proposals, edges, hubs_wait=iteration % 2 == 0), "movers"
        )
        quotas = _compute_move_quotas(
            moves, capacity - _compute_shard_loads(labels, len(capacity))
        )
        idle_rounds = 0 if quotas.any() else idle_rounds + 1
        if idle_rounds == 2:
            break
        if not idle_rounds:
            labels = LookupTable(_apply_moves(labels, moves, quotas, iteration), "node")
    return labels


def _compute_shard_loads(labels: LookupTable, num_shards: int) -> np.ndarray:
    counts = dict(labels.rows.groupBy("shard").count().collect())
    return np.array([counts.get(shard, 0) for shard in range(num_shards)])


def _propose_moves(edges: DataFrame, labels: LookupTable) -> DataFrame:
    """Return the nodes that have more neighbours in another shard, `target`, than in their own."""
    neighbour_counts = (
        labels.join(edges, node="other", shard="target")
        .groupBy("node", "target")
        .count()
    )
    is_current_shard = F.col("target") == F.col("shard")
    best_shard = F.max(
        F.struct("count", is_current_shard, F.hash("node", "target"), "target")
    )["target"]
    by_node = labels.join(neighbour_counts).groupBy("node", "degree", "shard")
    return by_node.agg(best_shard.alias("target")).filter(~is_current_shard)


def _drop_swap_moves(
    proposals: LookupTable, edges: DataFrame, hubs_wait: bool
) -> DataFrame:
    """Drop one move from each pair of neighbours that would otherwise just swap shards."""
    neighbour_aliases = {
        "node": "other",
        "degree": "its_degree",
        "shard": "its_shard",
        "target": "its_target",
    }
    pairs = proposals.join(proposals.join(edges), **neighbour_aliases)
    is_hub = F.expr("degree > its_degree OR degree = its_degree AND node > other")
    swaps = pairs.filter("target = its_shard AND shard = its_target")
    deferred_nodes = swaps.filter(is_hub == hubs_wait).select("node").distinct()
    return proposals.rows.join(deferred_nodes, "node", "left_anti")


def _compute_move_quotas(moves: DataFrame, free_capacity: np.ndarray) -> np.ndarray:
    """Compute move quotas per shard pair: balanced exchanges plus what free capacity allows."""
    requested = np.zeros((len(free_capacity), len(free_capacity)), np.int64)
    counts = moves.groupBy("shard", "target").count().toArrow()
    requested[counts["shard"].to_numpy(), counts["target"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    quotas = np.minimum(requested, requested.T)
    while True:
        available = free_capacity + quotas.sum(axis=1) - quotas.sum(axis=0)
        accepted = np.diff(
            np.minimum((requested - quotas).cumsum(axis=0), available),
            axis=0,
            prepend=0,
        )
        quotas += accepted
        # Outgoing moves free up capacity for others; stop once an iteration adds at most 1%.
        if accepted.sum() <= quotas.sum() // 100:
            return quotas


def _apply_moves(
    labels: LookupTable, moves: DataFrame, quotas: np.ndarray, iteration: int
) -> DataFrame:
    sources, targets = np.nonzero(quotas)
    quota_table = pa.table(
        {"shard": sources, "target": targets, "quota": quotas[sources, targets]}
    )
    join_keys = ["shard", "target"]
    ranked = with_group_row_number(
        moves, "place", by=join_keys, key=F.xxhash64("node", F.lit(iteration))
    )
    with_quotas = ranked.join(
        F.broadcast(moves.sparkSession.createDataFrame(quota_table)), join_keys
    )
    accepted = with_quotas.filter("place < quota").select("node", "target")
    updated = labels.rows.join(accepted, "node", "left")
    return updated.selectExpr("node", "degree", "coalesce(target, shard) AS shard")
