"""Product affinity: top co-occurring products and centrality in the co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.baskets.contents import Baskets
from tillflow.baskets.cooccurrence import symmetrize_edges, build_indexed_edges
from tillflow.operators.graph import pagerank
from tillflow.operators.lookup import LookupTable
from tillflow.operators.ranking import top_per_group
from tillflow.operators.staging import materialize
from tillflow.session import short_scans

MIN_COOCCURRENCES = 3


def get_top_cooccurring_products(
    baskets: Baskets, top_n: int = 5, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return the `top_n` co-occurring products for each product, with confidence and lift.

    Edges are ranked using integer product IDs, so stock codes are joined only to the top edges.
    """
    edges, products = build_indexed_edges(baskets, min_cooccurrences)
    top_edges = top_per_group(
        symmetrize_edges(edges),
        by=["a"],
        order=[F.desc("together"), "b"],
        count=top_n,
        rank="pair_rank",
    )
    with short_scans(top_edges.sparkSession):
        top_edges = materialize(top_edges, "companions")
    product_lookup = LookupTable(products, "id")
    enriched = product_lookup.join(top_edges, id="a")
    enriched = product_lookup.join(
        enriched, id="b", stock_code="other_code", baskets="other_baskets"
    )
    confidence = F.col("together") / F.col("baskets")
    return enriched.select(
        "stock_code",
        "pair_rank",
        "other_code",
        "together",
        confidence.alias("confidence"),
        (confidence * baskets.count / F.col("other_baskets")).alias("lift"),
    )


def compute_pagerank(
    baskets: Baskets, iterations: int = 20, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return each connected product's degree (`neighbours`) and PageRank `score`.

    Edges are weighted by co-occurrence count.
    """
    edges, products = build_indexed_edges(baskets, min_cooccurrences)
    scores = pagerank(
        symmetrize_edges(edges).toDF("node", "other", "weight"), iterations=iterations
    )
    enriched = scores.toDF("id", "neighbours", "score").join(
        products.hint("merge"), "id"
    )
    return enriched.select("stock_code", "neighbours", "score")
