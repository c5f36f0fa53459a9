"""Frequent itemset mining over invoice baskets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.baskets.contents import Baskets
from tillflow.baskets.cooccurrence import build_product_edges
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import expand_once, materialize_with_metrics

MAX_ENUMERATED_SUBSETS = 200_000


def find_frequent_itemsets(
    baskets: Baskets,
    min_support: float = 0.002,
    min_baskets: int = 5,
    subsets_at_once: int = MAX_ENUMERATED_SUBSETS,
) -> DataFrame:
    """Return all itemsets of two or more products that meet `min_baskets` and `min_support`.

    Uses pattern growth over projected baskets, adding one product per pass in stock code order.
    Each frequent itemset keeps the suffixes of its baskets, pruned to its frequent extensions, with
    identical suffixes merged. Once the projections have at most `subsets_at_once` subsets, a final
    pass counts them all. Unlike MLlib's FP-growth, this does not hold a tree in a single task or
    recurse deeply on long baskets.
    """
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))

    def count_frequent(itemsets: DataFrame, *keys: str) -> DataFrame:
        counts = itemsets.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
        return counts.filter(f"baskets >= {min_count}")

    pairs = build_product_edges(baskets, min_count).filter("stock_code < other_code")
    extensions = _group_by_prefix(
        pairs.selectExpr(
            "array(stock_code) AS prefix", "other_code AS code", "together AS baskets"
        )
    )
    itemset_dfs = [_explode_itemsets(extensions)]
    projections = _build_initial_projections(baskets, extensions.rows)
    subset_count = F.expr("coalesce(sum(pow(2, size(rest))), 0)")
    while extensions.row_count:
        projections, metrics = materialize_with_metrics(
            _project_frequent_extensions(projections, extensions),
            "remainders",
            subsets=subset_count,
        )
        if metrics["subsets"] <= subsets_at_once:
            itemset_dfs.append(
                count_frequent(_enumerate_subsets(projections), "stock_codes")
            )
            break
        candidates = _extend_prefixes(projections).withColumn("code", F.explode("rest"))
        extensions = _group_by_prefix(count_frequent(candidates, "prefix", "code"))
        itemset_dfs.append(_explode_itemsets(extensions))

    return reduce(DataFrame.union, itemset_dfs).select(
        "stock_codes",
        F.size("stock_codes").alias("set_size"),
        "baskets",
        (F.col("baskets") / baskets.count).alias("support"),
    )


def _group_by_prefix(itemsets: DataFrame) -> LookupTable:
    """Group frequent itemsets by prefix (all products except the last).

    Minimum support bounds the collected lists: at most mean basket size / `min_support` products
    can be frequent.
    """
    extensions = F.collect_list(F.struct("code", "baskets")).alias("extensions")
    return LookupTable(itemsets.groupBy("prefix").agg(extensions), "prefix")


def _explode_itemsets(extensions: LookupTable) -> DataFrame:
    """Explode `_group_by_prefix` output into one (`stock_codes`, `baskets`) row per itemset."""
    itemsets = extensions.rows.select("prefix", F.inline("extensions"))
    return itemsets.selectExpr("array_append(prefix, code) AS stock_codes", "baskets")


def _build_initial_projections(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Project baskets on the empty prefix, keeping only products that occur in a frequent pair."""
    paired_products = pairs.select(
        F.explode(F.concat("prefix", "extensions.code")).alias("stock_code")
    )
    return (
        LookupTable(paired_products.distinct(), "stock_code")
        .join(baskets.items(), "left_semi")
        .groupBy("invoice_no")
        .agg(F.sort_array(F.collect_list("stock_code")).alias("rest"))
        .selectExpr("CAST(array() AS array<string>) AS prefix", "rest", "1 AS baskets")
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix product, using the products after it as the new suffix."""
    exploded = projections.filter("size(rest) > 1").select("*", F.posexplode("rest"))
    return exploded.selectExpr(
        "array_append(prefix, col) AS prefix",
        "slice(rest, pos + 2, size(rest)) AS rest",
        "baskets",
    )


def _enumerate_subsets(projections: DataFrame) -> DataFrame:
    """Combine each prefix with every subset of two or more products from its suffix."""
    subset_masks = projections.selectExpr(
        "*", "explode(sequence(1, (1L << size(rest)) - 1)) AS bits"
    )
    return subset_masks.filter("bit_count(bits) > 1").selectExpr(
        "prefix || filter(rest, (code, n) -> getbit(bits, n) = 1) AS stock_codes",
        "baskets",
    )


def _project_frequent_extensions(
    projections: DataFrame, extensions: LookupTable
) -> DataFrame:
    """Extend each prefix by one product and prune its suffixes to the frequent extensions."""
    pruned_suffix = F.array_intersect("rest", "extensions.code").alias("rest")
    return (
        extensions.join(_extend_prefixes(projections))
        .select("prefix", expand_once(F.struct(pruned_suffix)), "baskets")
        .filter(F.size("rest") > 1)
        .groupBy("prefix", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )
