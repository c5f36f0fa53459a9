"""Market basket analysis over the landed invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.baskets.affinity import get_top_cooccurring_products, compute_pagerank
from tillflow.baskets.contents import Baskets
from tillflow.baskets.frequent_sets import find_frequent_itemsets
from tillflow.baskets.similarity import find_similar_baskets
from tillflow.plans.inputs import read_landed_lines


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, with confidence and lift."""
    return get_top_cooccurring_products(Baskets.of(read_landed_lines(spark, data_dir)))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return compute_pagerank(Baskets.of(read_landed_lines(spark, data_dir)))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent product itemsets, of any size."""
    return find_frequent_itemsets(Baskets.of(read_landed_lines(spark, data_dir)))


def approx_similar_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of invoices with nearly identical product sets."""
    return find_similar_baskets(Baskets.of(read_landed_lines(spark, data_dir)))
