"""Classify URLs against an arbitrarily large list of rules.

A rule is a canonical URL: a host and a path prefix. Each URL is expanded into the few candidate
join keys that a rule could match. A blocked Bloom filter built from the rules discards nearly all
candidates map-side, so only the remainder reach the exact join with the rules.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import ascii_lower, pack_passthrough_columns
from tillflow.operators.lookup import LookupTable

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# A block is one cache line of eight 64-bit words, and a key sets one bit in each of them.
_BLOCK_WORD_INDICES = range(8)
_KEYS_PER_BLOCK = 32


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; empty if none."""
    return F.coalesce(
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), F.lit("")
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


class BlockedBloomFilter:
    """A Bloom filter sized for `count` keys that stores all of a key's bits in one block.

    The filter is a table of at most `max_blocks` 72-byte rows, so it can always be broadcast. The
    false-positive rate is about 0.1% at up to 32 keys per block and increases beyond that.
    """

    def __init__(self, rows: DataFrame, keys: list[str], count: int, max_blocks: int):
        num_blocks = min(count // _KEYS_PER_BLOCK + 1, max_blocks)
        self._block = F.pmod(F.xxhash64(*keys), F.lit(num_blocks))
        bit_positions = F.xxhash64(F.lit("bits"), *keys)
        self._bits = [
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), _extract_six_bits(bit_positions, i)
            )
            for i in _BLOCK_WORD_INDICES
        ]
        words = (F.bit_or(bit) for bit in self._bits)
        self._table = rows.groupBy(self._block.alias("_block")).agg(
            F.array(*words).alias("_words")
        )

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose keys are in the filter, plus a few false positives."""
        probed = rows.join(F.broadcast(self._table), self._block == F.col("_block"))
        bit_checks = (
            F.col("_words")[i].bitwiseAND(self._bits[i]) != 0
            for i in _BLOCK_WORD_INDICES
        )
        return probed.filter(reduce(and_, bit_checks)).drop("_block", "_words")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    max_blocks: int = 1 << 19
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages`, based on its `url`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest matching rule applies, with ties broken by the longer
    host. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Rules without
    a host or verdict are ignored, and a null rule path is treated as empty. If a rule is listed
    with both `allow` and `block`, `block` takes precedence. Duplicate pages are all classified.
    Existing columns with the same names as the added ones are replaced. Empty `pages` returns no
    rows, and empty `rules` matches nothing.
    """
    rule_lookup = LookupTable(
        _normalize_rules(rules),
        "rule_host",
        "rule_path",
        depths=F.collect_set(F.size(F.split("rule_host", r"\."))),
        lengths=F.collect_set(F.length("rule_path")),
    )
    bloom = BlockedBloomFilter(
        rule_lookup.rows, rule_lookup.keys, rule_lookup.row_count, max_blocks
    )
    urls = pages.select(
        pack_passthrough_columns(pages, "host", "path", "rule", "verdict"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    candidates = _candidate_join_keys(
        urls, rule_lookup.measured["depths"], rule_lookup.measured["lengths"]
    )
    matches = rule_lookup.join(bloom.possible_hits(candidates))

    rule = F.concat("rule_host", "rule_path").alias("rule")
    longest_match = F.max(
        F.struct(F.length(rule), F.length("rule_host"), rule, "verdict")
    )
    best_matches = matches.groupBy("host", "path").agg(longest_match.alias("winner"))
    verdict_lookup = LookupTable(
        best_matches.select("host", "path", "winner.rule", "winner.verdict"),
        "host",
        "path",
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return verdict_lookup.join(urls, "left").select(
        "row.*", "host", "path", "rule", verdict
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL")
    host = ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    by_rule = valid_rules.groupBy(host.alias("rule_host"), path.alias("rule_path"))
    return by_rule.agg(F.max("verdict").alias("verdict"))


def _candidate_join_keys(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Expand URLs into host suffixes and path prefixes at every depth and length the rules use."""
    depth, length = (
        F.explode(F.lit(sorted(v)).cast("array<int>")) for v in (depths, lengths)
    )
    return (
        urls.select("host", "path", depth.alias("depth"))
        .withColumn("rule_host", F.expr("substring_index(host, '.', -depth)"))
        .select("host", "path", "rule_host", length.alias("length"))
        .filter("length <= length(path)")
        .selectExpr("host", "path", "rule_host", "left(path, length) AS rule_path")
    )


def _extract_six_bits(value: Column, index: int) -> Column:
    return F.shiftright(value, 6 * index).bitwiseAND(63).cast("int")
