"""Connected components and PageRank over edge lists."""

import io
import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.lookup import LookupTable, fits_broadcast
from tillflow.operators.staging import cached, materialize, materialize_with_metrics
from tillflow.session import short_scans

# Pickle the Arrow functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODES_PER_BLOCK = 500_000
_SCORE_BYTES = 8
_SCORES_SCHEMA = "block int, scores array<double>"
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges (`a`, `b`).

    Returns `node` and `component` for every node connected to another. The component ID is one of
    its nodes. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into
    its lowest-hash neighbour, with a new hash on every iteration. The graph shrinks by a constant
    factor per iteration, so long chains converge in logarithmic time.
    """
    mappings: list[LookupTable] = []
    while True:
        canonical = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            canonical.distinct(), "edges", edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        a, b = (
            F.struct(F.xxhash64(F.lit(len(mappings)), n), F.col(n).alias("id"))
            for n in "ab"
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("low")
        )
        mapping = LookupTable(
            endpoints.groupBy("node").agg(F.min("low")["id"].alias("root")), "node"
        )
        mappings.append(mapping)
        contracted = mapping.join(
            mapping.join(edges, node="a", root="a_root"), node="b", root="b_root"
        )
        edges = contracted.selectExpr("a_root AS a", "b_root AS b")

    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")
    # Compose the node-to-root mappings in reverse so only the last join is as large as the graph.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = roots.join(
            mapping.rows.withColumnRenamed("root", "via"), "left", node="via"
        )
        roots = LookupTable(
            joined.selectExpr("node", "coalesce(root, via) AS root"), "node"
        )
    return roots.rows.withColumnRenamed("root", "component")


def pagerank(
    edges: DataFrame,
    *,
    iterations: int,
    damping: float = 0.85,
    links_per_slice: int = 2_000_000,
) -> DataFrame:
    """Run weighted PageRank from uniform initial scores and return `node`, `degree` and `score`.

    `edges` (`node`, `other`, `weight`) must list every edge in both directions. Nodes are hashed
    into blocks, and the edges from one block to another form a matrix slice that is serialised and
    partitioned once. Each iteration transfers only the per-block score vectors. The edges of a
    high-degree node are spread over one slice per block. `edges` is scanned twice.
    """
    spark = edges.sparkSession
    slice_keys = ["source", "target"]
    node_stats = edges.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("total")
    )
    with short_scans(spark):
        metric_exprs = {"nodes": F.count("*"), "links": F.sum("degree")}
        node_stats, metrics = materialize_with_metrics(
            node_stats, "nodes", **metric_exprs
        )
    num_nodes = metrics["nodes"] or 1
    num_edges = metrics["links"] or 1
    num_blocks = math.ceil(
        max(math.sqrt(num_edges / links_per_slice), num_nodes / _NODES_PER_BLOCK)
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def hash_to_block(node_col: str) -> Column:
        return F.pmod(
            F.hash(F.col(node_col).cast(edges.schema["node"].dataType)),
            F.lit(num_blocks),
        )

    members = F.sort_array(F.collect_list(F.struct(*node_stats.columns))).alias(
        "members"
    )
    blocks = node_stats.groupBy(hash_to_block("node").alias("block")).agg(members)
    sources = blocks.selectExpr(
        "block AS source", "members.node AS nodes", "members.total totals"
    )
    targets = blocks.selectExpr("block AS target", "members.node AS others").hint(
        "merge"
    )
    slice_nodes = sources.withColumn("target", block_ids)
    slice_nodes = slice_nodes.join(targets.withColumn("source", block_ids), slice_keys)
    slice_edges = edges.withColumns(
        {"source": hash_to_block("node"), "target": hash_to_block("other")}
    )
    can_broadcast = fits_broadcast(edges, _SCORE_BYTES * num_nodes)
    # With fewer partitions than its default, Spark would reshuffle the edges to match the scores.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_blocks * num_blocks
    )
    slices = (
        slice_edges.repartition(num_partitions, *slice_keys)
        .groupBy(*slice_keys)
        .cogroup(
            slice_nodes.repartition(num_partitions, *slice_keys).groupBy(*slice_keys)
        )
        .applyInArrow(_pack_edge_slice, "source int, target int, links binary")
    )
    slices = (
        slices.coalesce(num_blocks * num_blocks)
        if can_broadcast
        else slices.repartition(num_partitions, *slice_keys)
    )

    initial_scores = F.array_repeat(F.lit(1 / num_nodes), F.size("members"))
    scores = blocks.select("block", initial_scores.alias("scores"))
    update_scores = partial(_sum_contributions, (1 - damping) / num_nodes, damping)
    with cached(slices):
        # Spark only knows a cached table's partitioning once the cache is populated.
        with short_scans(spark):
            slices.count()
        for iteration in range(1, iterations + 1):
            src_scores = scores.withColumnRenamed("block", "source")
            if can_broadcast:
                joined = slices.join(F.broadcast(src_scores), "source")
            else:
                joined = slices.join(
                    src_scores.withColumn("target", block_ids).hint("merge"), slice_keys
                )
            contribs = joined.mapInArrow(
                _compute_contributions, _SCORES_SCHEMA
            ).repartitionById(num_blocks, "block")
            scores = contribs.mapInArrow(update_scores, _SCORES_SCHEMA)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    scored_blocks = blocks.join(scores.hint("merge"), "block")
    nodes = scored_blocks.select(F.inline(F.arrays_zip("members", "scores")))
    return nodes.selectExpr("members.node", "members.degree", "scores AS score")


def _pack_edge_slice(links: pa.Table, margins: pa.Table) -> pa.Table:
    """Serialise a slice into one row of source indices, normalised weights and target in-degrees.

    `margins` holds the nodes of the source and target blocks and each source node's total weight.
    """
    if not links.num_rows or not margins.num_rows:
        return links.select(["source", "target"])[:0].append_column(
            "links", pa.array([], "binary")
        )
    sources, total_weights, targets = (
        margins[name][0].values for name in ("nodes", "totals", "others")
    )
    indices = {
        "from": pc.index_in(links["node"], sources),
        "to": pc.index_in(links["other"], targets),
    }
    sorted_edges = (
        pa.table({**indices, "weight": links["weight"]}).drop_null().sort_by("to")
    )
    src_idx = sorted_edges["from"].to_numpy()
    weights = np.array(sorted_edges["weight"], float)
    norm_weights = weights / np.array(total_weights, float)[src_idx]
    in_degrees = np.bincount(sorted_edges["to"].to_numpy(), minlength=len(targets))
    buffer = io.BytesIO()
    for array in (src_idx, norm_weights, in_degrees):
        np.save(buffer, array)
    return margins.select(["source", "target"]).append_column(
        "links", [[buffer.getvalue()]]
    )


def _compute_contributions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Multiply each slice by its source scores to get its contribution to the target block."""
    for batch in batches:
        for target, packed_edges, scores in zip(
            *batch.select(["target", "links", "scores"]).columns
        ):
            buffer = io.BytesIO(packed_edges.as_py())
            src_idx, norm_weights, in_degrees = (np.load(buffer) for _ in range(3))
            contribs = scores.values.to_numpy()[src_idx] * norm_weights
            has_edges = in_degrees > 0
            totals = np.zeros(len(in_degrees))
            totals[has_edges] = np.add.reduceat(
                contribs, (np.cumsum(in_degrees) - in_degrees)[has_edges]
            )
            yield _to_score_batch(target.as_py(), totals)


def _sum_contributions(
    base: float, damping: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the contributions to each block and apply damping to get the next iteration's scores."""
    totals = {}
    for batch in batches:
        for block, scores in zip(
            batch["block"].to_pylist(), batch["scores"], strict=True
        ):
            totals[block] = totals.get(block, 0) + scores.values.to_numpy()
    for block, total in totals.items():
        yield _to_score_batch(block, base + damping * total)


def _to_score_batch(block: int, scores: np.ndarray) -> pa.RecordBatch:
    score_array = pa.ListArray.from_arrays([0, len(scores)], scores)
    return pa.record_batch(
        {"block": pa.array([block], pa.int32()), "scores": score_array}
    )
