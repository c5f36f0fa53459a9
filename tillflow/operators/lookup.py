"""Many-to-one joins that handle key skew in the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillflow.operators.staging import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tillflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
ROWS_PER_SALT = 100_000

# Any key outside the top N holds less than 1/N of the rows, which Spark's skew join can handle.
_MAX_SALTED_KEYS = 100_000

_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 20


class LookupTable:
    """A table with unique `keys`, materialized and sized once for joining to a larger table.

    It is broadcast if its estimated size is within the broadcast limit. Otherwise it uses a shuffle
    join with salted hot keys. Any extra metrics are collected during materialization and exposed
    in `measured`.
    """

    def __init__(self, rows: DataFrame, *keys: str, **metrics: Column):
        self.keys = list(keys)
        self.rows, self.measured = materialize_with_metrics(
            rows, "lookup", rows=F.count("*"), size=estimate_size_bytes(rows), **metrics
        )
        self.row_count = self.measured["rows"]
        self._is_small = fits_broadcast(rows, self.measured["size"])

    @property
    def join_strategy(self) -> str:
        """The join hint for any table with the same keys and rows no wider than this one's."""
        return "broadcast" if self._is_small else "merge"

    def join(self, facts: DataFrame, how: str = "inner", **renames: str) -> DataFrame:
        """Join to `facts` (inner, left, left_semi or left_anti), renaming lookup columns first."""
        lookup = self.rows.withColumnsRenamed(renames) if renames else self.rows
        join_keys = [renames.get(key, key) for key in self.keys]
        if self._is_small:
            return facts.join(F.broadcast(lookup), join_keys, how)
        return salted_join(facts, lookup, join_keys, how)

    def join_sparse(self, facts: DataFrame, how: str) -> DataFrame:
        """Like `join`, but optimised for materialized `facts` with a low match rate.

        A broadcast Bloom filter of bounded size keeps definite non-matches out of the shuffle. Rows
        that pass the filter go through an exact join.
        """
        if self._is_small:
            return self.join(facts, how)
        key_hash = F.xxhash64(
            *(F.col(key).cast(self.rows.schema[key].dataType) for key in self.keys)
        )
        num_words = min(self.row_count // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
        word_idx = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
        one = F.lit(1).cast("bigint")
        mask = F.lit(0).cast("bigint")
        for shift in (0, 6, 12):
            bit_idx = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_idx))
        bloom_filter = self.rows.groupBy(word_idx.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        bloom_filter = F.broadcast(materialize(bloom_filter, "key-filter"))
        probed = facts.withColumn("_word", word_idx).join(bloom_filter, "_word", "left")
        may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = self.join(probed.filter(may_match).drop("_word", "_bits"), how)
        if how in ("inner", "left_semi"):
            return joined
        unmatched = probed.filter(~may_match).drop("_word", "_bits")
        return joined.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    facts: DataFrame,
    rows: DataFrame,
    keys: list[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Shuffle-join `rows` to `facts`, salting hot keys to spread them across tasks.

    A first pass counts the fact rows per key. The lookup row for each hot key is then replicated
    once per salt, and each fact row joins to one replica. Only a bounded list of key hashes is
    broadcast.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    num_salts = F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    salt_counts = (
        facts.groupBy(key_hash.alias("_key_hash")).agg(num_salts).filter("_salts > 1")
    )
    hot_keys = materialize(
        salt_counts.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS), "hot-keys"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.fillna(1, ["_salts"]).select(
            *df.columns, F.expr(salt_expr).alias("_salt")
        )

    # Salting by partition ID separates even identical rows and is stable across task retries.
    salted_facts = add_salt(facts, "pmod(spark_partition_id(), _salts)")
    salted_lookup = add_salt(rows, "explode(sequence(0, _salts - 1))")
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of `rows` as a hash table."""
    size_exprs = [f"{32 + 16 * len(rows.columns)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"4L * coalesce(octet_length(string(`{field.name}`)), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def fits_broadcast(rows: DataFrame, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the broadcast limit of the session that owns `rows`."""
    limit = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return size_bytes <= int(limit)
