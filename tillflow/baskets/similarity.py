"""Detection of near-duplicate baskets, such as standing orders and re-entered invoices."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.baskets.contents import Baskets, get_slice_index
from tillflow.operators.copies import content_fingerprint
from tillflow.operators.lookup import LookupTable, salted_join
from tillflow.operators.staging import materialize

TILE_SIZE = 500
ROWS_PER_BAND = 5

_MISS_RATE_AT_THRESHOLD = 0.002
_CANDIDATES_PER_SALT = 10_000
_BASKETS_PER_TASK = 50_000
_PARITY_COLUMNS = ["parity_0", "parity_1"]


def find_similar_baskets(
    baskets: Baskets,
    min_jaccard: float = 0.8,
    min_products: int = 5,
    tile_size: int = TILE_SIZE,
    band_depth: int = ROWS_PER_BAND,
) -> DataFrame:
    """Return invoice pairs with Jaccard similarity >= `min_jaccard`, and their exact overlap.

    Identical baskets are deduplicated before the search and always match. Other candidates come
    from MinHash LSH and are verified exactly; the false negative rate is about 1 in 500 at the
    threshold and lower above it. Buckets are not capped: large ones are split across tasks in tiles
    of about `tile_size`. Each additional hash per band (`band_depth`) makes random collisions about
    ten times rarer, but requires more bands for the same false negative rate.
    """
    eligible_slices = baskets.slices.filter(
        f"slice_count > 1 OR size(products) >= {min_products}"
    )
    parallelism = eligible_slices.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, baskets.count // _BASKETS_PER_TASK)
    # Shuffle before hashing, since a typical basket is smaller than its MinHash signature.
    single_slice = eligible_slices.filter("slice_count = 1").repartition(
        num_partitions, "invoice_no"
    )
    multi_slice = eligible_slices.filter("slice_count > 1")
    bands = _band_keys(band_depth, min_jaccard)
    signatures = _compute_signatures(single_slice, bands).union(
        _compute_signatures(multi_slice, bands)
    )
    invoices = materialize(
        signatures.filter(F.col("size") >= min_products), "signatures"
    )
    content_groups = invoices.groupBy("content", "size").agg(
        F.min("invoice_no").alias("basket"), F.count("*").alias("copies")
    )
    members = (
        LookupTable(content_groups.filter("copies > 1"), "content", "size")
        .join(invoices, "left")
        .fillna(1, ["copies"])
        .withColumn("basket", F.coalesce("basket", "invoice_no"))
        .withColumn("tiles", F.ceil(F.col("copies") / tile_size))
    )

    basket_id = F.struct("basket", "size", "slice_count", "tiles")
    distinct_baskets = members.filter("invoice_no = basket").withColumn("id", basket_id)
    candidates = _find_lsh_candidates(
        distinct_baskets, min_jaccard, tile_size, num_partitions
    ).distinct()
    overlaps = _with_overlap(materialize(candidates, "candidates"), baskets)
    exact_matches = distinct_baskets.filter("copies > 1").select("id", "id", "size")
    shared_count = F.col("shared_products")
    jaccard = shared_count / (F.col("a.size") + F.col("b.size") - shared_count)
    matches = overlaps.union(exact_matches).withColumn("jaccard", jaccard)
    return _expand_to_invoice_pairs(
        matches.filter(F.col("jaccard") >= min_jaccard), members
    )


def _compute_signatures(slices: DataFrame, bands: Column) -> DataFrame:
    """Compute each basket's `size`, `content` fingerprint, `bands` and parity bitmap.

    Each product flips one bit of the bitmap.
    """
    items = slices.withColumn("stock_code", F.explode("products"))
    hashed = items.withColumn("product_hash", F.xxhash64("stock_code"))
    word_index = f"pmod(product_hash >> 6, {len(_PARITY_COLUMNS)})"
    bit_mask = "1L << int(product_hash & 63)"
    return hashed.groupBy("invoice_no", "slice_count").agg(
        F.count("*").alias("size"),
        content_fingerprint("stock_code").alias("content"),
        bands.alias("bands"),
        *(
            F.expr(f"bit_xor(if({word_index} = {i}, {bit_mask}, 0)) {name}")
            for i, name in enumerate(_PARITY_COLUMNS)
        ),
    )


def _band_keys(band_depth: int, min_jaccard: float) -> Column:
    """Aggregate a basket into one key per LSH band, using enough bands for the target miss rate."""
    collision_prob = min(min_jaccard**band_depth, 1 - _MISS_RATE_AT_THRESHOLD)
    num_bands = math.ceil(
        math.log(_MISS_RATE_AT_THRESHOLD) / math.log1p(-collision_prob)
    )

    def hash_band(band: int) -> Column:
        minhashes = (
            f"min(xxhash64({band * band_depth + i}, product_hash))"
            for i in range(band_depth)
        )
        return F.expr(f"xxhash64({', '.join(minhashes)})")

    return F.array(*map(hash_band, range(num_bands)))


def _find_lsh_candidates(
    baskets: DataFrame, min_jaccard: float, tile_size: int, num_partitions: int
) -> DataFrame:
    """Return candidate pairs (`a`, `b`), once for each band in which their keys collide.

    Popular products make random collisions grow quadratically with the basket count. These false
    positives are pruned in the task that generates them, so they are never shuffled or stored.
    """
    entries = baskets.select("id", *_PARITY_COLUMNS, F.explode("bands").alias("key"))
    hot_keys = LookupTable(
        entries.groupBy("key").count().filter(F.col("count") > tile_size), "key"
    )
    num_tiles = F.ceil(F.coalesce("count", F.lit(1)) / tile_size)
    tiled = hot_keys.join(entries, "left").select(
        "*",
        _tile_index("id.basket", num_tiles).alias("own"),
        _explode_tile_indices(num_tiles).alias("facing"),
    )
    tile_pair_key = F.xxhash64(
        "key", F.least("own", "facing"), F.greatest("own", "facing")
    )
    side = F.signum(F.col("own") - F.col("facing")).cast("int").alias("side")
    return (
        tiled.select(tile_pair_key.alias("meeting"), *_PARITY_COLUMNS, side, "id")
        .repartition(num_partitions, "meeting")
        .groupBy("meeting")
        .agg(F.collect_list(F.struct(*_PARITY_COLUMNS, "side", "id")).alias("met"))
        .filter("size(met) > 1")
        .select("met", F.explode("met").alias("a"))
        .select("a", F.explode("met").alias("b"))
        .filter("a.side + b.side = 0")
        .filter(_jaccard_upper_bound() >= min_jaccard)
        .filter("a.id.basket < b.id.basket")
        .selectExpr("a.id AS a", "b.id AS b")
    )


def _jaccard_upper_bound() -> Column:
    """Return an upper bound on the Jaccard similarity of non-identical baskets `a` and `b`.

    Each differing parity bit implies at least one product in their symmetric difference.
    """
    parity_bound = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _PARITY_COLUMNS
    )
    size_bound = "if(a.id.size = b.id.size, 2, abs(a.id.size - b.id.size))"
    min_difference = F.expr(f"greatest({parity_bound}, {size_bound})")
    total_size = F.expr("a.id.size + b.id.size")
    return (total_size - min_difference) / (total_size + min_difference)


def _with_overlap(candidates: DataFrame, baskets: Baskets) -> DataFrame:
    """Add the exact `shared_products` count, shuffling only the candidates' baskets.

    Each slice of `a` is joined only to the slices of `b` that could contain its products.
    """
    candidate_invoices = candidates.selectExpr(
        "explode(array(a.basket, b.basket)) AS invoice_no"
    ).distinct()
    slices = LookupTable(candidate_invoices, "invoice_no").join(
        baskets.slices, "left_semi"
    )
    slices_a = slices.selectExpr("invoice_no AS basket_a", "products AS in_a")
    slices_b = slices.selectExpr("invoice_no AS basket_b", "slice", "products AS in_b")
    slice_indices_b = F.array_distinct(
        F.transform("in_a", lambda code: get_slice_index(code, "b.slice_count"))
    )
    pairs = candidates.selectExpr("*", "a.basket AS basket_a", "b.basket AS basket_b")
    pairs_with_a = salted_join(
        pairs, slices_a, ["basket_a"], "inner", _CANDIDATES_PER_SALT
    )
    pairs_with_a = materialize(
        pairs_with_a.withColumn("slice", F.explode(slice_indices_b)), "facing-slices"
    )
    return (
        salted_join(
            pairs_with_a, slices_b, ["basket_b", "slice"], "inner", _CANDIDATES_PER_SALT
        )
        .groupBy("a", "b")
        .agg(F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("shared_products"))
    )


def _expand_to_invoice_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matches between deduplicated baskets into the corresponding invoice pairs."""
    tiles = members.groupBy("basket", _tile_index("invoice_no", F.col("tiles"))).agg(
        F.collect_list("invoice_no")
    )
    for side in "ab":
        join_keys = [f"basket_{side}", f"tile_{side}"]
        matches = matches.select(
            "*",
            F.col(side)["basket"].alias(join_keys[0]),
            _explode_tile_indices(F.col(side)["tiles"]).alias(join_keys[1]),
        ).join(tiles.toDF(*join_keys, f"invoices_{side}").hint("merge"), join_keys)
    return (
        matches.withColumn("one", F.explode("invoices_a"))
        .withColumn("other", F.explode("invoices_b"))
        .filter("basket_a != basket_b OR one < other")
        .select(
            F.least("one", "other").alias("invoice_a"),
            F.greatest("one", "other").alias("invoice_b"),
            F.col("shared_products").cast("int"),
            "jaccard",
        )
    )


def _tile_index(invoice_col: str, num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64(invoice_col), num_tiles)


def _explode_tile_indices(num_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1))
