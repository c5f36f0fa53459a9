"""Enrichment consumer: decode the topic, add invoice time and line total, and append to Parquet.

All queries are stateless and shuffle-free. Each output is a separate query on Spark's file sink,
which gives exactly-once semantics to any reader that uses `spark.read.parquet`.
"""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillflow.ingest.messages import (
    MALFORMED,
    OK,
    decode,
    decode_messages,
    get_malformed_messages,
)
from tillflow.ingest.records import enrich
from tillflow.schema import ENRICHED_SCHEMA, MESSAGE_SCHEMA, with_position
from tillflow.sources.topics import Topic
from tillflow.streaming.job import StreamingJob, parquet_output, start_job
from tillflow.streaming.positions import ConsumerGroup, OffsetRecorder

COMMIT_INTERVAL_SECONDS = 10
DEAD_LETTER_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("reason", StringType())])


def start_enriching(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
    keep_position: bool = False,
    group: ConsumerGroup | None = None,
    interval: float | None = COMMIT_INTERVAL_SECONDS,
    name: str = "enrich_lines",
) -> StreamingJob:
    """Land the topic, from its earliest offsets, as `schema.ENRICHED` partitioned by country.

    A tombstone lands as a row of nulls. Malformed messages go to `quarantine`, by default
    `<output>_quarantine`. With `strict` they fail the job instead, as do invalid dates.
    `keep_position` also stores each row's partition and offset. After each batch, the positions
    reached are stored for `group`.
    """
    messages = topic.stream(spark)
    schema = with_position(ENRICHED_SCHEMA) if keep_position else ENRICHED_SCHEMA
    decoded_df = decode(messages, strict=strict).filter(F.col("status") != MALFORMED)
    lines = enrich(decoded_df, strict=strict).select(*schema.names)
    outputs = [parquet_output("lines", lines, output, ["country"])]
    if not strict:
        quarantine = quarantine or default_quarantine_path(output)
        outputs.append(
            parquet_output("quarantine", get_malformed_messages(messages), quarantine)
        )
    recorder = group and OffsetRecorder(spark, group, topic, f"{checkpoint}/lines")
    return start_job(
        spark,
        outputs,
        name=name,
        checkpoint=checkpoint,
        interval=interval,
        after_batch=recorder,
    )


def default_quarantine_path(output: str) -> str:
    """Return the default path for a consumer's malformed messages."""
    return f"{output.rstrip('/')}_quarantine"


def start_enriching_with_dead_letters(
    spark: SparkSession,
    topic: Topic,
    output: str,
    dead_letters: str,
    checkpoint: str,
    *,
    keep_position: bool = False,
    interval: float | None = COMMIT_INTERVAL_SECONDS,
    name: str = "route_lines",
) -> StreamingJob:
    """Write valid lines, and route all other messages to `dead_letters` with a reason, for replay."""
    reason = F.when(F.col("status") != OK, F.col("status")).when(
        F.col("invoice_date_parsed").isNull(), "bad_date"
    )
    classified_df = enrich(decode(topic.stream(spark))).withColumn("reason", reason)
    schema = with_position(ENRICHED_SCHEMA) if keep_position else ENRICHED_SCHEMA
    valid_df = classified_df.filter(F.col("reason").isNull()).select(*schema.names)
    dead_letter_df = classified_df.filter(F.col("reason").isNotNull()).select(
        *DEAD_LETTER_SCHEMA.names
    )
    outputs = [
        parquet_output("lines", valid_df, output, ["country"]),
        parquet_output("dead_letters", dead_letter_df, dead_letters),
    ]
    return start_job(
        spark, outputs, name=name, checkpoint=checkpoint, interval=interval
    )


def start_reprocessing(
    spark: SparkSession,
    topic: Topic,
    start_time: datetime,
    output: str,
    checkpoint: str,
    *,
    interval: float | None = COMMIT_INTERVAL_SECONDS,
    name: str = "reprocess_lines",
) -> StreamingJob:
    """Reprocess each partition from `start_time`, writing enriched lines with partition and offset.

    Starting offsets are resolved on the first run and saved with the checkpoint, so a restart
    ignores `start_time`.
    """
    messages = topic.stream_since(spark, start_time, checkpoint)
    lines = enrich(decode_messages(messages)).select(
        *with_position(ENRICHED_SCHEMA).names
    )
    outputs = [parquet_output("lines", lines, output)]
    return start_job(
        spark, outputs, name=name, checkpoint=checkpoint, interval=interval
    )
