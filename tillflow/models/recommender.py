"""Recommend products that a customer has not purchased yet."""

import logging
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.functions.clock import truncate_to_day
from tillflow.functions.lines import is_known
from tillflow.operators.lines import filter_customer_sales
from tillflow.operators.lookup import LookupTable
from tillflow.operators.ranking import top_per_group
from tillflow.operators.running import row_count, with_global_running_aggregates
from tillflow.operators.staging import enable_checkpoints, materialize

# Pickle the scoring functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

PRODUCTS_PER_BLOCK = 8192

_RECOMMENDATION_SCHEMA = pa.schema(
    {"customer_id": pa.int64(), "stock_code": pa.string(), "score": pa.float64()}
)
_PURCHASES_PER_BLOCK = 2_000_000
_CUSTOMERS_PER_PRODUCT_MATRIX = 512
_CUSTOMERS_PER_TILE = 50_000


def split_purchase_history(
    lines: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split customer-product pairs into training and holdout sets at `cutoff`.

    The training set covers purchases before `cutoff` and includes their count as `sales`. The
    holdout set covers purchases on or after it.
    """
    purchase_counts = (
        filter_customer_sales(lines.where(is_known("stock_code")))
        .groupBy("customer_id", "stock_code")
        .agg(
            F.count_if(truncate_to_day("invoice_time") < F.lit(cutoff)).alias("sales"),
            F.count("*").alias("ever"),
        )
    )
    purchases = materialize(purchase_counts, "purchases")
    holdout = purchases.where("ever > sales").drop("sales", "ever")
    return purchases.where("sales > 0").drop("ever"), holdout


@dataclass(frozen=True)
class Recommender:
    """Matrix factorisation model that scores by the dot product of customer and product factors."""

    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls, purchases: DataFrame, rank: int = 16, iterations: int = 6, seed: int = 0
    ) -> "Recommender":
        """Fit latent factors with implicit-feedback ALS (Hu, Koren and Volinsky, 2008)."""
        customer_index = _numbered(purchases, "customer_id", "user")
        if not customer_index.row_count:
            return cls.by_popularity(purchases)
        product_index = _numbered(purchases, "stock_code", "item")
        ratings = product_index.join(customer_index.join(purchases))
        num_blocks = max(4, math.ceil(purchases.count() / _PURCHASES_PER_BLOCK))
        enable_checkpoints(purchases.sparkSession)
        estimator = ALS(
            implicitPrefs=True, rank=rank, maxIter=iterations, regParam=0.2, seed=seed
        )
        model = estimator.setNumBlocks(num_blocks).fit(
            ratings.withColumn("rating", F.log2(F.col("sales") + 1))
        )
        user_factors = model.userFactors.toDF("user", "factors").join(
            customer_index.rows, "user"
        )
        item_factors = model.itemFactors.toDF("item", "factors").join(
            product_index.rows, "item"
        )
        return cls(
            user_factors.select("customer_id", "factors"),
            item_factors.select("stock_code", "factors"),
        )

    @classmethod
    def by_popularity(cls, purchases: DataFrame) -> "Recommender":
        """Build a popularity baseline that scores each product by its number of buyers."""
        customers = purchases.select(
            "customer_id", F.lit([1.0]).alias("factors")
        ).distinct()
        buyer_count = F.array(F.count("*").cast("double")).alias("factors")
        return cls(customers, purchases.groupBy("stock_code").agg(buyer_count))

    def save(self, path: str) -> None:
        """Write the factors as two Parquet tables under the new directory `path`."""
        self.customers.write.parquet(f"{path}/customers")
        self.products.write.parquet(f"{path}/products")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        """Read a model written by `save`."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{table}")
                for table in ("customers", "products")
            )
        )

    def recommend(
        self,
        purchases: DataFrame,
        count: int = 10,
        products_per_block: int = PRODUCTS_PER_BLOCK,
    ) -> DataFrame:
        """Return each customer's exact top `count` products not in `purchases`, with `pick_rank`.

        To avoid scoring the full catalogue, products are sorted by descending factor norm and split
        into blocks of bounded size. Every customer is scored against the first block. A score is at
        most the product of the two norms (as in Teflioudi et al., 2015), so a single join then
        matches each customer to only the blocks that could still improve their top-k.
        """
        products = self.products.withColumn("length", _l2_norm("factors"))
        top_by_norm = products.orderBy(_order_by_norm_desc()).take(
            products_per_block + 1
        )
        scored = _top_k_in_block(
            self.customers, top_by_norm[:products_per_block], purchases, count
        )
        top_k = _select_top_k(scored, count)
        if len(top_by_norm) > products_per_block:
            pending = _with_norm_threshold(self.customers, top_k, count)
            pending = pending.where(F.col("needed") < top_by_norm[-1].length)
            candidates = _top_k_in_remaining_blocks(
                pending, products, purchases, count, products_per_block
            )
            top_k = _select_top_k(
                candidates.unionByName(top_k.drop("pick_rank")), count
            )
        return top_k.select("customer_id", "pick_rank", "stock_code", "score")


def count_held_out_hits(
    holdout: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """Log and return the number of recommendations in each set that appear in `holdout`."""
    hits = {
        name: df.join(holdout, ["customer_id", "stock_code"], "left_semi").count()
        for name, df in recommendations.items()
    }
    log.info("recommendations, held-out hits: %s", hits)
    return hits


def _numbered(purchases: DataFrame, key: str, id_col: str) -> LookupTable:
    """Map each distinct key to a 32-bit ID, as ALS requires. Key order makes IDs deterministic."""
    indexed = with_global_running_aggregates(
        purchases.select(key).distinct(), order=[key], n=row_count()
    )
    return LookupTable(indexed.selectExpr(key, f"int(n) AS {id_col}"), key)


def _l2_norm(vector_col: str) -> Column:
    return F.sqrt(
        F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _order_by_norm_desc() -> list[Column]:
    return [F.desc("length"), F.asc("stock_code")]


def _select_top_k(scored: DataFrame, count: int) -> DataFrame:
    order = [F.desc("score"), "stock_code"]
    top_k = top_per_group(
        scored, by=["customer_id"], order=order, count=count, rank="pick_rank"
    )
    return materialize(top_k, "picks")


def _with_norm_threshold(
    customers: DataFrame, top_k: DataFrame, count: int
) -> DataFrame:
    """Add `needed`, the factor norm a product must exceed to beat the customer's k-th score."""
    kth_scores = top_k.where(F.col("pick_rank") == count).select("customer_id", "score")
    threshold = F.coalesce(F.try_divide("score", _l2_norm("factors")), F.lit(-math.inf))
    return customers.join(kth_scores, "customer_id", "left").withColumn(
        "needed", threshold
    )


def _top_k_in_remaining_blocks(
    customers: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    count: int,
    block_size: int,
) -> DataFrame:
    """Return each customer's top unpurchased products in every block after the first.

    Blocks whose maximum norm does not exceed the customer's threshold are pruned.
    """
    pending = LookupTable(customers, "customer_id")
    num_tiles = pending.row_count // _CUSTOMERS_PER_TILE + 1
    ranked = with_global_running_aggregates(
        products, order=_order_by_norm_desc(), rank=row_count()
    )
    indexed = ranked.selectExpr(
        "*", f"rank DIV {block_size} block", f"rank % {block_size} column"
    )
    remaining = LookupTable(indexed.where("block > 0"), "stock_code")

    block_max_norms = (
        remaining.rows.where("column = 0").agg(F.collect_list("length")).scalar()
    )
    customer_blocks = pending.rows.withColumn("lengths", block_max_norms).selectExpr(
        "customer_id",
        "factors",
        "explode(sequence(1L, size(filter(lengths, length -> length > needed)))) AS block",
        f"pmod(xxhash64(customer_id), {num_tiles}) AS tile",
    )
    excluded = (
        remaining.join(
            pending.join(purchases.select("customer_id", "stock_code"), "left_semi")
        )
        .groupBy("customer_id", "block")
        .agg(F.collect_list("column").alias("bought"))
    )
    candidates = customer_blocks.join(
        excluded.hint("merge"), ["customer_id", "block"], "left"
    )
    product_blocks = remaining.rows.selectExpr(
        "*", f"explode(sequence(0L, {num_tiles - 1})) AS tile"
    )

    def score_tile(tile: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("column").combine_chunks().to_batches()[0]
        matrix = np.array(block["factors"].to_pylist(), np.float64)
        top_k = _top_scores(block["stock_code"], matrix, count, tile.to_batches())
        return pa.Table.from_batches(top_k, _RECOMMENDATION_SCHEMA)

    cogrouped = candidates.groupBy("block", "tile").cogroup(
        product_blocks.groupBy("block", "tile")
    )
    return cogrouped.applyInArrow(score_tile, from_arrow_schema(_RECOMMENDATION_SCHEMA))


def _top_k_in_block(
    customers: DataFrame, block: list, purchases: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top unpurchased products in `block`, a list of rows with `factors`."""
    block = sorted(block, key=lambda product: product.stock_code)
    codes = pa.array([product.stock_code for product in block], pa.string())
    code_index = pa.table(
        {"stock_code": codes, "column": np.arange(len(block), dtype=np.int32)}
    )
    excluded = (
        purchases.join(
            F.broadcast(customers.sparkSession.createDataFrame(code_index)),
            "stock_code",
        )
        .groupBy("customer_id")
        .agg(F.collect_list("column").alias("bought"))
    )
    matrix = np.array([product.factors for product in block], np.float64)
    candidates = customers.join(excluded.hint("merge"), "customer_id", "left")
    score_batches = partial(_top_scores, codes, matrix, count)
    return candidates.mapInArrow(
        score_batches, from_arrow_schema(_RECOMMENDATION_SCHEMA)
    )


def _top_scores(
    codes: pa.Array, matrix: np.ndarray, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CUSTOMERS_PER_PRODUCT_MATRIX):
            customers = batch.slice(start, _CUSTOMERS_PER_PRODUCT_MATRIX)
            factors = (
                customers["factors"]
                .flatten()
                .to_numpy()
                .reshape(customers.num_rows, -1)
            )
            scores = factors.astype(np.float64) @ matrix.T
            excluded = customers["bought"]
            scores[
                pc.list_parent_indices(excluded).to_numpy(),
                excluded.flatten().to_numpy(),
            ] = -np.inf
            row_idx = np.arange(customers.num_rows)
            for _ in range(count):
                best_idx = scores.argmax(axis=1)
                best_scores, scores[row_idx, best_idx] = (
                    scores[row_idx, best_idx],
                    -np.inf,
                )
                arrays = [
                    customers["customer_id"],
                    codes.take(best_idx),
                    pa.array(best_scores),
                ]
                names = ["customer_id", "stock_code", "score"]
                yield pa.record_batch(arrays, names).filter(np.isfinite(best_scores))
