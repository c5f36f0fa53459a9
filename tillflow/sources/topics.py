"""Topics of keyed messages, backed by Kafka or, when there is no broker, by a Parquet folder.

Both backends return rows of `schema.MESSAGE_SCHEMA`, so jobs can use them interchangeably.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import unquote

import pyspark
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.clock import to_utc_timestamp_ntz, timestamp_ntz_literal
from tillflow.operators.staging import observe_count
from tillflow.schema import MESSAGE_SCHEMA
from tillflow.sources import files
from tillflow.sources.tables import stream_parquet

KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently on the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offsets."""

    def stream_since(
        self, spark: SparkSession, since: datetime, checkpoint: str
    ) -> DataFrame:
        """Stream each partition from its first message at or after `since`, or its end if none.

        The starting offsets are saved in the job's `checkpoint`, so a restart ignores `since`.
        """

    def publish(self, messages: DataFrame, order: Column | None = None) -> int:
        """Append rows of `msg_key` and `msg_value`, and return the number sent.

        `order` holds unique, non-negative sequence numbers that define the delivery order per key.
        """

    def positions_after(
        self, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> dict[int, int]:
        """Return each partition's next offset after batch `batch_id` of the checkpointed query."""

    def default_quarantine(self, spark: SparkSession) -> str:
        """Return the default quarantine path for records that a producer cannot send."""


@dataclass
class FolderTopic:
    """A Parquet-backed topic that supports one producer at a time and any number of consumers.

    The file and byte limits cap how much of a backlog each micro-batch reads.
    """

    path: str
    partitions: int = 8
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    _next_offset: int | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        limits = _non_null_options(
            maxFilesPerTrigger=self.max_files_per_batch,
            maxBytesPerTrigger=self.max_bytes_per_batch,
        )
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, **limits)

    def stream_since(
        self, spark: SparkSession, since: datetime, checkpoint: str
    ) -> DataFrame:
        messages = self.stream(spark)
        offsets_path = f"{checkpoint}/start_offsets.json"
        if not files.exists(spark, offsets_path):
            files.write_text(
                spark,
                offsets_path,
                json.dumps(offsets_for_time(self.read(spark), since)),
            )
        offsets = F.from_json(
            F.lit(files.read_text(spark, offsets_path)), "map<string, bigint>"
        )
        start_offset = F.try_element_at(offsets, F.col("partition_id").cast("string"))
        return messages.filter(
            F.coalesce(F.col("msg_offset") >= start_offset, F.lit(True))
        )

    def publish(self, messages: DataFrame, order: Column | None = None) -> int:
        """Append messages without a shuffle. Offsets are increasing but not consecutive."""
        first_offset = self.end_offset(messages.sparkSession)
        sequence_number = F.monotonically_increasing_id() if order is None else order
        with_offsets_df = messages.withColumn(
            "msg_offset", sequence_number + first_offset
        )
        output_df = with_offsets_df.withColumns(
            {
                "partition_id": partition_for_key(self.partitions),
                "sent_at": to_utc_timestamp_ntz("current_timestamp()"),
            }
        )
        metrics = Observation()
        self._next_offset = None
        self.append(
            output_df.observe(
                metrics, F.count("*").alias("sent"), F.max("msg_offset").alias("last")
            )
        )
        sent_count = metrics.get["sent"]
        self._next_offset = metrics.get["last"] + 1 if sent_count else first_offset
        return sent_count

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, an offset and a send time."""
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(self.path, mode="append")
        self._next_offset = None

    def positions_after(
        self, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> dict[int, int]:
        """Return the next offsets, scanning only the files in the source log for this batch."""
        source_log = f"{checkpoint}/sources/0"
        log_offset = _read_batch_end_offsets(spark, checkpoint, batch_id)["logOffset"]
        (log_file,) = files.glob_paths(
            spark, source_log, f"{{{log_offset},{log_offset}.compact}}"
        )
        entries = map(json.loads, files.read_text(spark, log_file).splitlines()[1:])
        paths = (
            unquote(entry["path"])
            for entry in entries
            if entry["batchId"] == log_offset
        )
        escaped_paths = map(files.escape_pattern, paths)
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(*escaped_paths)
        return dict(
            messages.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect()
        )

    def default_quarantine(self, spark: SparkSession) -> str:
        return f"{self.path.rstrip('/')}_quarantine"

    def end_offset(self, spark: SparkSession) -> int:
        """Return the offset at which `publish` resumes, which is above all existing offsets."""
        if self._next_offset is not None:
            return self._next_offset
        if not files.exists(spark, self.path):
            return 0
        return (
            self.read(spark)
            .agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0)))
            .first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires `KAFKA_PACKAGE` on the session's classpath.

    `client_settings` are passed through to the Kafka client. Delivery is at-least-once: a failed
    send fails the job, and a retried task may resend its messages.
    """

    servers: str
    name: str
    group_id: str | None = None
    max_messages_per_batch: int | None = None
    max_messages_per_task: int = 1_000_000
    client_settings: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.consumer_options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.consumer_options())
        )

    def stream_since(
        self, spark: SparkSession, since: datetime, checkpoint: str
    ) -> DataFrame:
        """Stream from `since`. The broker resolves the offsets and Spark checkpoints them."""
        return from_kafka(
            spark.readStream.load(format="kafka", **self.consumer_options(since))
        )

    def publish(self, messages: DataFrame, order: Column | None = None) -> int:
        kafka_df, get_count = observe_count(to_kafka(messages, order))
        kafka_df.write.format("kafka").options(**self.producer_options()).save()
        return get_count()

    def positions_after(
        self, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> dict[int, int]:
        end_offsets = _read_batch_end_offsets(spark, checkpoint, batch_id)[self.name]
        return {int(partition): offset for partition, offset in end_offsets.items()}

    def default_quarantine(self, spark: SparkSession) -> str:
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.name}_quarantine"

    def consumer_options(self, since: datetime | None = None) -> dict[str, str]:
        """Build connector read options, starting at the earliest offsets or the UTC time `since`.

        The group id is used as a prefix, because a job's queries must not share a consumer group.
        """
        start_options = {"startingOffsets": "earliest"}
        if since:
            start_options = {
                "startingTimestamp": math.ceil(
                    since.replace(tzinfo=UTC).timestamp() * 1000
                ),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return self._client_options() | _non_null_options(
            **start_options,
            subscribe=self.name,
            groupIdPrefix=self.group_id,
            maxOffsetsPerTrigger=self.max_messages_per_batch,
            maxRecordsPerPartition=self.max_messages_per_task,
        )

    def producer_options(self) -> dict[str, str]:
        """Build connector write options. A short linger batches messages for better compression."""
        batching_options = {"kafka.linger.ms": "50", "kafka.compression.type": "snappy"}
        return batching_options | self._client_options() | {"topic": self.name}

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{name}": value for name, value in settings.items()}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to `schema.MESSAGE_SCHEMA`, with send times in UTC."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_utc_timestamp_ntz("timestamp").alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame, order: Column | None = None) -> DataFrame:
    """Convert messages to Kafka connector rows. With `order`, one task sends each key in order."""
    if order is not None:
        messages = messages.repartition("msg_key").sortWithinPartitions(order)
    return messages.selectExpr("msg_key AS key", "msg_value AS value")


def offsets_for_time(messages: DataFrame, since: datetime) -> dict[int, int]:
    """Return each partition's first offset sent at or after `since`, or its end offset if none."""
    eligible_offset = F.when(
        F.col("sent_at") >= timestamp_ntz_literal(since), F.col("msg_offset")
    )
    start_offset = F.coalesce(F.min(eligible_offset), F.max("msg_offset") + 1)
    return dict(messages.groupBy("partition_id").agg(start_offset).collect())


def partition_for_key(num_partitions: int) -> Column:
    """Compute a message's partition from the CRC-32 of its key, or its offset if it has no key."""
    return F.pmod(
        F.coalesce(F.crc32("msg_key"), F.col("msg_offset")), F.lit(num_partitions)
    )


def _read_batch_end_offsets(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> dict:
    """Read a batch's end offsets from the offset log of a single-source query."""
    return json.loads(
        files.read_text(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[-1]
    )


def _non_null_options(**options: object) -> dict[str, str]:
    return {name: str(value) for name, value in options.items() if value is not None}
