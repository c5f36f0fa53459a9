"""Product co-occurrence counts, equivalent to multiplying the basket matrix by its transpose.

Infrequent products are pruned, the rest get integer IDs, and identical baskets are merged. Pairs
are partitioned by their less frequent product, with each basket emitting one neighbour list per
product. Counts are therefore final within a partition, so the many pairs below the threshold are
dropped without being shuffled. Only hot products are salted across partitions, and their partial
counts are summed afterwards.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.baskets.contents import Baskets
from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import row_count, with_global_running_aggregates
from tillflow.operators.staging import materialize, materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_TASK = 4_000_000

_MAX_BITMASK_BASKETS = 62
_ID_BITS = 31
_ID_MASK = (1 << _ID_BITS) - 1
_REDUCERS_PER_MAPPER = 4
_PAIR_COUNT_SCHEMA = "a int, b int, baskets bigint, is_partial boolean"


def build_product_edges(
    baskets: Baskets, min_cooccurrences: int, *, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Return edges between products that share at least `min_cooccurrences` baskets.

    The columns are `stock_code`, `other_code` and `together`. Counts are exact, and every edge is
    listed in both directions.
    """
    edges, products = build_indexed_edges(
        baskets, min_cooccurrences, pairs_per_task=pairs_per_task
    )
    code_lookup = LookupTable(products.select("id", "stock_code"), "id")
    enriched = code_lookup.join(
        code_lookup.join(edges, id="a"), id="b", stock_code="other_code"
    )
    return symmetrize_edges(enriched, "stock_code", "other_code")


def symmetrize_edges(
    edges: DataFrame, src_col: str = "a", dst_col: str = "b"
) -> DataFrame:
    """Return each edge in both directions, with its `together` count."""
    return edges.selectExpr(
        f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS ({src_col}, {dst_col})",
        "together",
    )


def build_indexed_edges(
    baskets: Baskets, min_cooccurrences: int, *, pairs_per_task: int = PAIRS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Return the edges (`a`, `b`, `together`) and product index (`id`, `stock_code`, `baskets`).

    Each edge is listed once. IDs have the same sort order as their stock codes.

    Pair counting is quadratic in basket size. An edge needs `min_cooccurrences` baskets, so up to
    `min_cooccurrences - 1` oversized baskets can be excluded from pair generation without losing
    any edges. They are checked only against the candidate pairs from the remaining baskets.
    """
    bitmask_invoices = baskets.largest_sliced(
        min(min_cooccurrences - 1, _MAX_BITMASK_BASKETS)
    )
    frequent = baskets.product_counts().filter(F.col("baskets") >= min_cooccurrences)
    indexed = with_global_running_aggregates(
        frequent, order=["stock_code"], id=row_count()
    )
    id_lookup = LookupTable(
        indexed.withColumn("id", F.col("id").cast("int")), "stock_code"
    )
    remaining_slices = baskets.slices.filter(
        ~F.col("invoice_no").isin(bitmask_invoices)
    )
    pairs = count_product_pairs(
        remaining_slices,
        id_lookup,
        pairs_per_task,
        min_cooccurrences - len(bitmask_invoices),
    )
    pairs = _with_bitmask_counts(pairs, baskets.items(), id_lookup, bitmask_invoices)
    pairs = materialize(
        pairs.filter(f"is_partial OR baskets + aside >= {min_cooccurrences}"), "pairs"
    )
    summed_partials = (
        pairs.filter("is_partial").groupBy("a", "b", "aside").agg(F.sum("baskets"))
    )
    counts = (
        pairs.filter("NOT is_partial")
        .select("a", "b", "aside", "baskets")
        .union(summed_partials)
    )
    edges = counts.selectExpr("a", "b", "baskets + aside AS together")
    return edges.filter(F.col("together") >= min_cooccurrences), id_lookup.rows


def count_product_pairs(
    slices: DataFrame, id_lookup: LookupTable, pairs_per_task: int, min_baskets: int = 1
) -> DataFrame:
    """Count the `baskets` containing each product ID pair (`a`, `b`), balancing work across tasks.

    Rows flagged `is_partial` hold one partition's partial count. Final counts below `min_baskets`
    are dropped.
    """
    items = slices.withColumn("stock_code", F.explode("products")).drop("products")
    frequency_rank = F.expr(f"shiftleft(-floor(log2(baskets)), {_ID_BITS}) + id")
    encoded_slices, metrics = materialize_with_metrics(
        id_lookup.join(items)
        .groupBy("invoice_no", "slice", "slice_count")
        .agg(F.sort_array(F.collect_list(frequency_rank)).alias("ranks")),
        "numbered-baskets",
        pairs=F.expr("coalesce(sum(slice_count * size(ranks) * size(ranks)), 0) DIV 2"),
    )
    parallelism = slices.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["pairs"] // pairs_per_task)
    salt_counts = (
        encoded_slices.select("slice_count", F.posexplode("ranks"))
        .groupBy(F.expr(f"{_id_from_rank('col')} AS a"))
        .agg(
            F.ceil(F.expr("2 * sum(slice_count * (pos + 1))") / pairs_per_task).alias(
                "shares"
            )
        )
    )
    neighbours = _build_partner_lists(
        encoded_slices, max(parallelism, num_partitions // _REDUCERS_PER_MAPPER)
    )
    neighbours = (
        LookupTable(salt_counts.filter("shares > 1"), "a")
        .join(neighbours, "left")
        .fillna(1, ["shares"])
    )
    partition_id = F.expr(
        f"int(pmod(hash(a) + pmod(tile, shares), {num_partitions})) AS task"
    )
    salted = neighbours.select(
        "a", "partners", "baskets", F.expr("shares > 1 AS is_partial"), partition_id
    )
    return salted.repartitionById(num_partitions, "task").mapInArrow(
        partial(_count_partition_pairs, min_baskets), _PAIR_COUNT_SCHEMA
    )


def _id_from_rank(rank: str) -> str:
    return f"int({rank} & {_ID_MASK})"


def _build_partner_lists(encoded_slices: DataFrame, num_partitions: int) -> DataFrame:
    """List the neighbours (`partners`) ranked before each product `a` in a slice pair (`tile`)."""
    same_slice = encoded_slices.selectExpr("ranks", "slice(ranks, 1, 0) AS facing")
    left = encoded_slices.filter("slice_count > 1").selectExpr(
        "invoice_no", "ranks", "slice", "explode(sequence(0, slice_count - 1)) AS other"
    )
    right = left.toDF("invoice_no", "facing", "other", "slice").hint("merge")
    cross_slice = left.filter("slice != other").join(
        right, ["invoice_no", "slice", "other"]
    )
    neighbour_ids = f"transform(if(size(facing) = 0, ranks, facing), rank -> {_id_from_rank('rank')})"
    prefix_length = (
        "if(size(facing) = 0, pos, size(filter(facing, rank -> rank < col)))"
    )
    return (
        same_slice.union(cross_slice.select("ranks", "facing"))
        .groupBy("ranks", "facing")
        .agg(F.count("*").alias("baskets"))
        .withColumn("tile", F.xxhash64("ranks", "facing"))
        .repartition(num_partitions, "tile")
        .withColumn("faced", F.expr(neighbour_ids))
        .select("*", F.posexplode("ranks"))
        .selectExpr(
            f"{_id_from_rank('col')} AS a",
            f"slice(faced, 1, {prefix_length}) partners",
            "baskets",
            "tile",
        )
    )


def _count_partition_pairs(
    min_baskets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the product pairs in one partition's neighbour lists."""
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    src_ids = table["a"].to_numpy().astype(np.int64)
    weights = table["baskets"].to_numpy()
    lengths = pc.list_value_length(table["partners"]).to_numpy()
    packed_pairs = (
        np.repeat(src_ids << _ID_BITS, lengths)
        | pc.list_flatten(table["partners"]).to_numpy()
    )
    pairs, counts = np.unique(packed_pairs, return_counts=True)
    is_duplicated = weights > 1
    indices = np.searchsorted(pairs, packed_pairs[np.repeat(is_duplicated, lengths)])
    np.add.at(
        counts, indices, np.repeat(weights[is_duplicated] - 1, lengths[is_duplicated])
    )

    is_partial = np.isin(
        pairs >> _ID_BITS, np.unique(src_ids[table["is_partial"].to_numpy()])
    )
    keep_mask = is_partial | (counts >= min_baskets)
    id_columns = (
        ids.astype(np.int32)
        for ids in (pairs[keep_mask] >> _ID_BITS, pairs[keep_mask] & _ID_MASK)
    )
    columns = [*id_columns, counts[keep_mask], is_partial[keep_mask]]
    yield pa.record_batch(columns, names=["a", "b", "baskets", "is_partial"])


def _with_bitmask_counts(
    pairs: DataFrame, items: DataFrame, id_lookup: LookupTable, invoices: list[str]
) -> DataFrame:
    """Add `aside`, the number of `invoices` containing both products, using one bit per invoice."""
    if not invoices:
        return pairs.withColumn("aside", F.lit(0))
    index = F.array_position(F.lit(invoices), F.col("invoice_no")).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), index - 1)
    items_by_product = id_lookup.join(
        items.filter(F.col("invoice_no").isin(invoices))
    ).groupBy("id")
    masks = LookupTable(items_by_product.agg(F.bit_or(bit).alias("mask")), "id")
    pairs_with_masks = masks.join(
        masks.join(pairs, "left", id="a"), "left", id="b", mask="other_mask"
    )
    overlap_count = F.coalesce(
        F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))), F.lit(0)
    )
    return pairs_with_masks.select(*pairs.columns, overlap_count.alias("aside"))
