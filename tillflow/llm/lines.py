"""Exact and near-duplicate line removal using only built-in Spark SQL functions.

Each distinct line gets a MinHash signature over its character shingles, split into LSH bands. Lines
that match in a band share a bucket and become candidates, which are verified by exact Jaccard
similarity. Matches are clustered into connected components, and the first line of each is kept.

To avoid generating all pairs in a bucket, its lines are first compared with a single pivot, which
clusters nearly all duplicates. A second pass compares the lines still in different components.
"""

import math
from dataclasses import dataclass
from itertools import batched, product
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import (
    IdSet,
    join_document_attributes,
    select_keyed_texts,
    materialize_document_scan,
    settle,
)
from tillflow.llm.union_find import union_find
from tillflow.operators.lookup import LookupTable, salted_join
from tillflow.operators.staging import expand_once, materialize
from tillflow.session import with_defaults

# Two 64-bit hashes identify a line's text.
_LINE_KEY_COLUMNS = ["high", "low"]
_LINES_PER_TILE = 512
_CHAR_BYTES = 4
_PARITY_COLUMNS = [f"parity_{i}" for i in range(16)]

# Expected number of shingles per line considered for each MinHash value. With all-distinct shingles,
# about one long line in 600 ends up with a missing value and needs a second signature pass.
_CONTENDERS = 10

_SIGNATURE_CONF = {
    # Each shingle probes the aggregation map, so a task's lines should fit in the fast hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    # Each MinHash value is a field; keep codegen enabled for signatures longer than the default.
    "spark.sql.codegen.maxFields": "500",
    # Omit stage IDs from class names so both passes reuse the same compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Hashes rarely repeat, so dictionary encoding does not help.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings for near-duplicate line detection.

    Two lines match if their sets of `shingle_chars`-character shingles have a Jaccard similarity of
    at least `threshold`. A pair with similarity s becomes a candidate with probability of about
    1 - (1 - s^band_rows)^bands. The defaults give about 99% recall at 0.8, even for short lines,
    and higher recall above that.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 9
    band_rows: int = 4


DEFAULT_SIMILARITY = LineSimilarity()


def remove_similar_lines(
    docs: DataFrame, config: LineSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, cleaned `text`, `n_lines` and `n_removed` per row.

    Text is split on line feeds and compared without normalization. A line shorter than a shingle is
    treated as a single shingle. In each cluster of directly or transitively similar lines, the one
    with the lowest document ID and line number is kept. Duplicates within a document are removed
    too. Blank lines are always kept.

    Null text is treated as empty, which counts as one blank line. Rows with the same ID and text
    are one document and get the same result. Rows with a null ID are excluded from matching. Other
    columns are ignored. Lines are never truncated, and empty input returns no rows.
    """
    keyed_docs = select_keyed_texts(docs)
    with with_defaults(docs.sparkSession, _SIGNATURE_CONF):
        signatures = _compute_signatures(keyed_docs, config)
        members = _find_shared_buckets(signatures)

    candidates = members.selectExpr("node", "true AS compared").distinct()
    flagged = LookupTable(candidates, "node").join(signatures, "left")
    possible_duplicates = flagged.filter("compared OR copies > 1").drop(
        "copies", "buckets"
    )
    occurrences = LookupTable(possible_duplicates, *_LINE_KEY_COLUMNS).join(
        _split_lines(keyed_docs)
    )
    occurrences = occurrences.withColumn(
        "in_first_doc", F.expr("place.doc_id = doc_id")
    ).selectExpr(
        "node",
        "place",
        "in_first_doc",
        "if(compared AND in_first_doc, line, NULL) AS line",
    )
    occurrences = materialize_document_scan(occurrences, "lines")
    line_texts = occurrences.select("node", "line").dropna().dropDuplicates(["node"])

    components = _cluster_similar_lines(
        members, materialize(line_texts, "wording"), config
    )
    clustered = _with_component(occurrences.drop("line"), components)
    first_position = F.min("place").alias("first")
    canonical = LookupTable(
        clustered.filter("in_first_doc").groupBy("component").agg(first_position),
        "component",
    )
    duplicates = canonical.join(clustered).filter("place != first").select("place.*")
    removals = duplicates.groupBy("doc_id", "text_key").agg(
        F.collect_set("line_no").alias("removed")
    )
    return _remove_lines(join_document_attributes(keyed_docs, removals, "left"))


def _split_lines(docs: DataFrame) -> DataFrame:
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    return lines.filter(F.ltrim("line", F.lit(" \t\v\f\r")) != "").selectExpr(
        "struct(doc_id, line_no, text_key) AS place",
        "xxhash64(1, line) AS high",
        "xxhash64(2, line) AS low",
        "line",
    )


def _encode_fixed_width(line_col: str) -> Column:
    """Encode a line as UTF-32 so shingles can be sliced by byte offset without scanning."""
    return F.encode(line_col, "UTF-32")


def _shingle_starts(encoded: Column, config: LineSimilarity) -> Column:
    last_start = F.greatest(
        F.length(encoded) - _CHAR_BYTES * config.shingle_chars + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_start, F.lit(_CHAR_BYTES))


def _hash_shingle(encoded: Column, start: Column, config: LineSimilarity) -> Column:
    return F.xxhash64(F.substring(encoded, start, _CHAR_BYTES * config.shingle_chars))


def _hash_line_shingles(line_col: str, config: LineSimilarity) -> Column:
    """Hash a line's shingles, keeping duplicates. The outer transform encodes the line only once."""

    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            _shingle_starts(encoded, config),
            lambda start: _hash_shingle(encoded, start, config),
        )

    return F.transform(F.array(_encode_fixed_width(line_col)), hash_shingles)[0]


def _compute_signatures(docs: DataFrame, config: LineSimilarity) -> DataFrame:
    """Return the key, `node` ID, `copies`, lowest `doc_id` and LSH `buckets` of each distinct line.

    The first pass can leave a signature incomplete, by chance or because the line is repetitive.
    Those lines are reread and processed using all their shingles, so every MinHash value is exact.
    """
    first_pass = settle(
        _run_signature_pass(_split_lines(docs), config, _CONTENDERS), "signatures"
    )
    complete = first_pass.filter("is_whole").drop("is_whole")
    incomplete = LookupTable(
        first_pass.filter("NOT is_whole").drop("is_whole", "buckets"),
        *_LINE_KEY_COLUMNS,
    )
    if not incomplete.row_count:
        return complete
    retry_lines = incomplete.join(
        _split_lines(IdSet(incomplete.rows).among(docs)), "left_semi"
    )
    second_pass = materialize_document_scan(
        _run_signature_pass(retry_lines, config, math.inf), "signatures"
    )
    return complete.unionByName(
        materialize(
            incomplete.join(second_pass.select(*_LINE_KEY_COLUMNS, "buckets")), "rest"
        )
    )


def _run_signature_pass(
    lines: DataFrame, config: LineSimilarity, sample_size: float
) -> DataFrame:
    """Run one pass of `_compute_signatures`. `buckets` is valid only where `is_whole` is true.

    As in one-permutation hashing (Li, Owen and Zhang, 2012), each shingle is hashed once and
    assigned to a bin by its hash. Each bin yields several MinHash values using different XOR masks.

    The minimum over many shingles is small, and a comparison is much cheaper than an aggregate
    update, so only ranks below `limit` are aggregated: about `sample_size` per MinHash value. A
    signature is complete if every value has at least one rank, or if no ranks were filtered out.
    """
    # The leading bits hold the bin, so a shingle ranks below `bin_width` only under that bin's masks.
    bin_bits = config.band_rows.bit_length() + 1
    bin_width = 1 << 64 - bin_bits
    text = F.min("line")
    shingles_per_bin = (
        F.greatest(F.length(text) - config.shingle_chars + 1, F.lit(1))
        / config.band_rows
    )
    rank_limit = (F.least(sample_size / shingles_per_bin, F.lit(1.0)) * bin_width).cast(
        "long"
    )
    line_aggs = {
        "copies": F.count("*"),
        "doc_id": F.min("place.doc_id"),
        "limit": rank_limit,
    }
    distinct_lines = lines.groupBy(*_LINE_KEY_COLUMNS).agg(
        _encode_fixed_width(text).alias("wide"),
        *(agg.alias(name) for name, agg in line_aggs.items()),
    )

    encoded = F.col("wide")
    start = F.col("start")
    shingle_hash = F.col("hash")
    starts = distinct_lines.withColumn(
        "start", F.explode(_shingle_starts(encoded, config))
    )
    bin_id = F.shiftright(shingle_hash.bitwiseAND(0xFFFF) * config.band_rows, 16)
    binned_hash = F.shiftleft(bin_id, 64 - bin_bits).bitwiseOR(
        F.shiftrightunsigned(shingle_hash, bin_bits)
    )
    shingles = starts.withColumn(
        "hash", _hash_shingle(encoded, start, config)
    ).withColumn("hash", binned_hash)

    # In a short line, a bin's only shingle may be absent from a near-duplicate. If every band used
    # every bin, no band would match, so MinHash values are assigned to bands in random order.
    signature_layout = list(product(range(config.band_rows), range(config.bands)))
    Random(0).shuffle(signature_layout)
    ranks = {
        f"least_{bin_index}_{mask_index}": f"(hash ^ {bin_index * bin_width + mask_index * bin_width // config.bands}L)"
        for bin_index, mask_index in signature_layout
    }
    minhashes = shingles.groupBy(*_LINE_KEY_COLUMNS).agg(
        *(
            F.expr(f"min({name}) FILTER (WHERE start = 1) AS {name}")
            for name in line_aggs
        ),
        *(
            F.expr(f"min({rank}) FILTER (WHERE {rank} < limit) AS {name}")
            for name, rank in ranks.items()
        ),
    )
    bands = batched(ranks, config.band_rows)
    buckets = F.array(
        *(F.when(F.coalesce(*band).isNotNull(), F.xxhash64(*band)) for band in bands)
    )
    is_complete = F.expr(
        f"limit = {bin_width} OR "
        + " AND ".join(f"{name} IS NOT NULL" for name in ranks)
    )
    signatures = minhashes.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "buckets": buckets,
            "is_whole": is_complete,
        }
    )
    return signatures.drop("limit", *ranks)


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `copies` for LSH buckets containing more than one line."""
    members = signatures.select(F.explode("buckets").alias("bucket"), "node", "copies")
    members = members.filter("bucket IS NOT NULL")
    shared_buckets = members.groupBy("bucket").count().filter("count > 1").drop("count")
    return materialize(
        LookupTable(shared_buckets, "bucket").join(members, "left_semi"), "members"
    )


def _cluster_similar_lines(
    members: DataFrame, line_texts: DataFrame, config: LineSimilarity
) -> LookupTable:
    """Return `node` and `component` for each line that matches another in one of its buckets.

    Each bucket's pivot is its most frequent line, as the others are most likely variants of it.
    """
    most_frequent = F.max(F.struct("copies", "node"))["node"].alias("pivot")
    pivots = members.groupBy("bucket").agg(most_frequent, F.count("*").alias("size"))
    members = LookupTable(pivots, "bucket").join(members.drop("copies"))
    members = materialize(members.filter("node != pivot"), "members")
    pivot_edges = _filter_similar_pairs(
        members.selectExpr("node AS a", "pivot AS b"), line_texts, config
    )
    pivot_components = union_find(pivot_edges)

    non_pivots = materialize(
        _with_component(members.filter("size > 2"), pivot_components), "others"
    )
    cross_edges = _filter_similar_pairs(
        _find_cross_component_candidates(non_pivots, line_texts, config),
        line_texts,
        config,
    )
    return union_find(cross_edges.union(pivot_components.rows))


def _with_component(df: DataFrame, components: LookupTable) -> DataFrame:
    return components.join(df, "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_cross_component_candidates(
    members: DataFrame, line_texts: DataFrame, config: LineSimilarity
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) that share a bucket but are in different components.

    At least one line of each pair is outside the bucket's largest component. These lines are joined
    to the bucket in tiles of bounded size, so no task has to process a whole large bucket. Each
    differing bit in two parity bitmaps implies a shingle found in only one of the lines, so
    filtering on Hamming distance prunes nearly all pairs.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    tile_grids = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / _LINES_PER_TILE).alias("rows"),
        F.ceil(F.sum("count") / _LINES_PER_TILE).alias("columns"),
    )
    mixed_buckets = LookupTable(tile_grids.filter("rows > 0"), "bucket").join(members)
    candidate_lines = line_texts.join(
        mixed_buckets.select("node").distinct().hint("merge"), "node"
    )
    with_bitmaps = salted_join(
        mixed_buckets,
        _compute_parity_bitmaps(candidate_lines, config),
        ["node"],
        "inner",
    )
    # Non-nullable columns avoid null checks, keeping the comparison small enough to JIT-compile.
    with_bitmaps = materialize(with_bitmaps, "divided-buckets")
    with_bitmaps = with_bitmaps.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in _PARITY_COLUMNS}
    )
    minority_members = with_bitmaps.filter("component != largest").selectExpr(
        "*",
        "pmod(hash(node), rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
    )
    all_members = with_bitmaps.selectExpr(
        "*",
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(hash(node), columns) AS column",
    )

    hamming_terms = (f"bit_count(x.{name} ^ y.{name})" for name in _PARITY_COLUMNS)
    max_distance = (
        F.expr("x.shingles + y.shingles")
        * (1 - config.threshold)
        / (1 + config.threshold)
    )
    return (
        minority_members.alias("x")
        .join(all_members.hint("merge").alias("y"), ["bucket", "row", "column"])
        .filter("y.component = y.largest OR y.component > x.component")
        .filter(F.expr(" + ".join(hamming_terms)) < max_distance + 0.5)
        .selectExpr("x.node AS a", "y.node AS b")
    )


def _compute_parity_bitmaps(lines: DataFrame, config: LineSimilarity) -> DataFrame:
    """Count each line's distinct `shingles` and build a bitmap in which each toggles one bit."""
    hashes = lines.select(
        "node",
        expand_once(F.struct(_hash_line_shingles("line", config).alias("hashes"))),
    )
    bit_masks = hashes.selectExpr(
        "node", "explode(array_distinct(hashes)) AS hash"
    ).selectExpr(
        "node",
        f"hash >> 6 & {len(_PARITY_COLUMNS) - 1} AS word",
        "1L << int(hash & 63) AS bit",
    )
    parity_aggs = (
        F.expr(f"bit_xor(if(word = {i}, bit, 0)) AS {name}")
        for i, name in enumerate(_PARITY_COLUMNS)
    )
    return bit_masks.groupBy("node").agg(F.count("*").alias("shingles"), *parity_aggs)


def _filter_similar_pairs(
    pairs: DataFrame, line_texts: DataFrame, config: LineSimilarity
) -> DataFrame:
    """Return the distinct pairs (`a`, `b`) whose Jaccard similarity meets the threshold."""
    ordered_pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    candidates = materialize(ordered_pairs.distinct(), "candidates")
    for node_col, line_col in ("a", "x"), ("b", "y"):
        candidates = salted_join(
            candidates, line_texts.toDF(node_col, line_col), [node_col], "inner"
        )

    hashes = F.struct(
        *(_hash_line_shingles(line_col, config).alias(line_col) for line_col in "xy")
    )
    union_size = F.expr("struct(size(array_union(x, y)) AS either)")
    hashed_pairs = candidates.select("a", "b", expand_once(hashes)).select(
        "*", expand_once(union_size)
    )
    # The union size gives an upper bound on similarity, so most dissimilar pairs skip the intersection.
    may_meet_threshold = (
        F.expr("(size(x) + size(y) - either) / either") >= config.threshold
    )
    meets_threshold = F.expr("size(array_intersect(x, y)) / either") >= config.threshold
    return hashed_pairs.filter(may_meet_threshold & meets_threshold).select("a", "b")


def _remove_lines(docs: DataFrame) -> DataFrame:
    """Rebuild each `text` without the lines whose numbers are listed in `removed`."""
    with_lines = docs.withColumn("lines", F.split("text", "\n"))
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
    return with_lines.selectExpr(
        "doc_id",
        f"if(removed IS NULL, text, array_join(transform({retained_indices}, n -> lines[n]), '\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
    )
