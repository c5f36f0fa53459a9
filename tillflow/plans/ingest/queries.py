"""Ingestion queries: parse CSV exports into records, and encode and decode topic messages.

Queries that populate a topic write it to `output`, which must not exist yet, and quarantine
rejected rows in a sibling directory. If `output` is omitted, they use scratch space.
"""

import logging
import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.ingest import messages, records
from tillflow.operators.running import integer_block, row_count, with_running_aggregates
from tillflow.operators.staging import scratch_path, write_parquet_table
from tillflow.plans.inputs import (
    read_landed_lines,
    new_path,
    new_topic,
    read_stored_export_rows,
    open_stored_topic,
)
from tillflow.schema import FIELDS, POSITION_COLUMNS
from tillflow.sources.exports import export_rows, report_rejected_files, unpack_exports
from tillflow.sources.tables import read_table

log = logging.getLogger(__name__)


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of every loadable export, with their file ID and row number."""
    exports = read_table(spark, data_dir, "csv_files")
    report_rejected_files(exports)
    loadable_rows = export_rows(exports).filter("NOT refused")
    return loadable_rows.select("file_id", "row_no", "overlong", *FIELDS)


def normalize_csv_rows(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Convert the valid rows of an export to typed records."""
    rows = read_table(spark, data_dir, "csv_rows")
    records.count_rejected(rows)
    return records.normalize(rows, strict=strict)


def enrich_landed_lines(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Add the parsed invoice time and line total to the landed lines."""
    return records.enrich(read_landed_lines(spark, data_dir), strict=strict)


def encode_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the landed lines to a new topic and return its messages."""
    topic = new_topic(spark, output)
    sent_count = topic.publish(messages.encode(read_landed_lines(spark, data_dir)))
    log.info("%d messages sent to %s", sent_count, topic.path)
    return topic.read(spark).select("msg_key", "msg_value")


def decode_messages(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Decode every message into typed columns, with a status of ok, tombstone or malformed."""
    decoded = messages.decode(open_stored_topic(data_dir).read(spark), strict=strict)
    return decoded.select(*POSITION_COLUMNS, "status", *FIELDS)


def decode_with_newer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's records, including the sales channel found only in newer payloads."""
    decoded = messages.decode_evolved(open_stored_topic(data_dir).read(spark))
    return decoded.select(*POSITION_COLUMNS, *FIELDS, "schema_version", "channel")


def repartition_topic_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 24,
    output: str | None = None,
) -> DataFrame:
    """Repartition messages by key into a new topic; return them with old and new positions."""
    path = new_path(spark, output, "topic")
    repartitioned = messages.repartition_messages(
        open_stored_topic(data_dir).read(spark), partitions
    )
    return write_parquet_table(repartitioned, path).selectExpr(
        "source_partition AS partition_id",
        "source_offset AS msg_offset",
        "CAST(partition_id AS int) AS new_partition",
        "msg_offset AS new_offset",
        "msg_key",
        "msg_value",
    )


def _new_quarantine_path(spark: SparkSession, output: str | None) -> str:
    return new_path(spark, output and f"{output.rstrip('/')}_quarantine", "bad-rows")
