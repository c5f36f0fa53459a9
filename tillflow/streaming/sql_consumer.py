"""SQL consumer that streams the decoded topic through a SQL statement into a partitioned table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillflow.functions.delay import register_delay_function
from tillflow.ingest.messages import decode_messages, get_malformed_messages
from tillflow.schema import RECORD_SCHEMA
from tillflow.sources.topics import Topic
from tillflow.streaming.enriching import default_quarantine_path
from tillflow.streaming.job import (
    StreamingJob,
    parquet_output,
    restore_savepoint,
    start_job,
)
from tillflow.streaming.positions import ConsumerGroup, OffsetRecorder

CHECKPOINT_INTERVAL_SECONDS = 5
SOURCE_VIEW = "topic_lines"


@dataclass(frozen=True)
class Statement:
    """A SELECT statement over `SOURCE_VIEW`, with its source and sink schemas.

    `text` may reference `:delay`, the job's per-row delay, and any of `parameters`. `source` may
    include the record's fields and the columns of `schema.MESSAGE_SCHEMA`.
    """

    text: str
    source: StructType = RECORD_SCHEMA
    sink: StructType = RECORD_SCHEMA
    parameters: Mapping[str, object] = field(default_factory=dict)


PASS_THROUGH = Statement(f"""
    SELECT delay_string(invoice_no, CAST(:delay AS DOUBLE)) AS invoice_no, * EXCEPT (invoice_no)
    FROM {SOURCE_VIEW}
    """)


def register_source(
    spark: SparkSession,
    topic: Topic,
    schema: StructType = RECORD_SCHEMA,
    *,
    strict: bool = False,
) -> None:
    """Register the topic's decodable messages, from the earliest offset, as view `SOURCE_VIEW`."""
    lines_df = decode_messages(topic.stream(spark), strict=strict)
    lines_df.to(schema.toNullable()).createOrReplaceTempView(SOURCE_VIEW)


def start_sql_consumer(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    statement: Statement = PASS_THROUGH,
    delay: float = 0.0,
    table: str | None = None,
    savepoint: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    group: ConsumerGroup | None = None,
    progress: str | None = None,
    interval: float | None = CHECKPOINT_INTERVAL_SECONDS,
    name: str = "land_lines",
) -> StreamingJob:
    """Start inserting the statement's rows into `output`, partitioned by country, exactly once.

    `delay` is the wait per row in seconds. `table` also declares the output in the catalog. With
    `savepoint`, the job resumes from there and `checkpoint` must be new. Malformed messages go to
    `quarantine`, by default `<output>_quarantine`, or with `strict` fail the job. After each batch,
    its positions are stored for `group`, and its figures in the folder `progress`.
    """
    register_delay_function(spark)
    register_source(spark, topic, statement.source, strict=strict)
    result_df = spark.sql(statement.text, args={"delay": delay, **statement.parameters})
    output_df = result_df.select(*statement.sink.names).to(statement.sink.toNullable())
    outputs = [parquet_output("lines", output_df, output, ["country"], table)]
    if not strict:
        malformed_df = get_malformed_messages(topic.stream(spark))
        quarantine = quarantine or default_quarantine_path(output)
        outputs.append(parquet_output("quarantine", malformed_df, quarantine))
    if savepoint:
        restore_savepoint(spark, savepoint, checkpoint)
    return start_job(
        spark,
        outputs,
        name=name,
        checkpoint=checkpoint,
        interval=interval,
        progress=progress,
        after_batch=group
        and OffsetRecorder(spark, group, topic, f"{checkpoint}/lines"),
    )
