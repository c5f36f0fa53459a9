"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import row_count, with_running_aggregates
from tillflow.operators.staging import materialize
from tillflow.session import with_defaults

# Spark's default batch sizes suit rows of a few dozen bytes, not full documents.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid name collisions.

    Null text becomes an empty string.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *extra_cols)


def select_utf8_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply `select_texts` and replace invalid UTF-8 bytes, for character-level processing."""
    return select_texts(docs, *extra_cols).withColumn("text", F.make_valid_utf8("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and add a `text_key` hash to distinguish texts that share an id."""
    return select_texts(docs).withColumn("text_key", F.hash("text"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def materialize_document_scan(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a plan that reads full documents, using small batch sizes."""
    with with_defaults(rows.sparkSession, SMALL_BATCH_CONF):
        return materialize(rows, label)


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a plan that shuffles text, cleaning up finished shuffles before and after.

    Spark deletes shuffle files only once their plan is garbage collected, which can take half an
    hour, so this wraps `materialize_document_scan` in explicit JVM garbage collections.
    """
    collect_garbage = rows.sparkSession._jvm.System.gc
    collect_garbage()
    materialized = materialize_document_scan(rows, label)
    # Spark's listeners may still reference the last executed plan, so run a trivial one after it.
    materialized.isEmpty()
    collect_garbage()
    return materialized


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame, how: str
) -> DataFrame:
    """Join `attributes`, one row per document, onto the output of `select_keyed_texts`.

    The attributes are broadcast if their measured size is small, which avoids shuffling the text.
    """
    lookup = LookupTable(attributes, "doc_id", "text_key")
    return docs.join(lookup.rows.hint(lookup.join_strategy), lookup.keys, how)


class IdSet:
    """A set of `doc_id` values, including null, for filtering documents with null-safe joins."""

    def __init__(self, rows: DataFrame):
        lookup = LookupTable(rows.select("doc_id").distinct(), "doc_id")
        self._ids = lookup.rows.hint(lookup.join_strategy)

    def among(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` whose `doc_id` is in the set."""
        return docs.join(
            self._ids, docs["doc_id"].eqNullSafe(self._ids["doc_id"]), "left_semi"
        )

    def outside(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` whose `doc_id` is not in the set."""
        return docs.join(
            self._ids, docs["doc_id"].eqNullSafe(self._ids["doc_id"]), "left_anti"
        )


def with_group_row_number(
    rows: DataFrame, name: str, *, by: Sequence[str], key: Column
) -> DataFrame:
    """Add a zero-based row number per group, in an order determined by the 64-bit hash `key`.

    Each group is distributed across tasks, whatever its size. `rows` is scanned twice.
    """
    block = F.pmod(
        key, F.lit(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    return with_running_aggregates(
        rows, by=by, order=[key], block=block, **{name: row_count()}
    )


def pack_passthrough_columns(rows: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a `row` struct to avoid name collisions."""
    escaped_names = (
        name.replace("`", "``") for name in rows.columns if name.lower() not in excluded
    )
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("row")
