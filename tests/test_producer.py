"""Tests for publishing CSV exports and for their target topics. Invalid rows are synthetic."""

import threading
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import rows
from tests.samples import CSV_HEADER_LINE, create_df, make_line
from tillflow.ingest.messages import decode_messages
from tillflow.schema import EXPORT_FILE_SCHEMA, MESSAGE_SCHEMA
from tillflow.sources.exports import export_rows
from tillflow.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka


def make_csv_export(*quantities: object) -> bytes:
    lines = (
        ",".join(map(str, make_line(quantity=quantity).values()))
        for quantity in quantities
    )
    return "\n".join([CSV_HEADER_LINE, *lines]).encode()


def parse_exports(spark, contents: dict[int, bytes]):
    files = (
        {"file_id": n, "file_name": f"{n}.csv", "file_bytes": b}
        for n, b in contents.items()
    )
    return export_rows(create_df(spark, files, EXPORT_FILE_SCHEMA))


def read_published_quantities(spark, topic) -> list[int]:
    published = decode_messages(topic.read(spark)).select("msg_offset", "quantity")
    return [quantity for _, quantity in rows(published)]


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(f"{tmp_path}/topic")


class FakeClock(threading.Event):
    """A fake clock and unset stop event whose `wait` advances time instead of blocking."""

    now = 0.0

    def monotonic(self) -> float:
        return self.now

    def wait(self, timeout=None):
        self.now += timeout


def test_to_kafka_partitions_by_key_and_orders_messages(spark):
    messages = spark.range(99, -1, -1, 4).selectExpr(
        "id % 2 AS msg_key", "id AS msg_value", "id"
    )
    records = (
        to_kafka(messages, F.col("id"))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.value for row in records if row.key] == list(range(1, 100, 2))
    assert len({row.task for row in records if row.key}) == 1


def test_kafka_options():
    topic = KafkaTopic(
        "broker.invalid:9092", "lines", "audit", 5, client_settings={"acks": "all"}
    )
    client_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.acks": "all",
    }
    assert topic.consumer_options() == client_options | {
        "subscribe": "lines",
        "startingOffsets": "earliest",
        "groupIdPrefix": "audit",
        "maxOffsetsPerTrigger": "5",
        "maxRecordsPerPartition": "1000000",
    }
    replay_options = topic.consumer_options(since=datetime(1970, 1, 1, 0, 1))
    assert (
        replay_options["startingTimestamp"] == "60000"
        and "startingOffsets" not in replay_options
    )
    assert topic.producer_options() == client_options | {
        "topic": "lines",
        "kafka.linger.ms": "50",
        "kafka.compression.type": "snappy",
    }


def test_from_kafka_returns_messages_with_utc_timestamps(spark):
    connector_row = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 'lines' AS topic, 3 AS partition, 9L AS `offset`,
        TIMESTAMP '2024-07-01 12:00:00Z' AS timestamp"""
    )
    messages = from_kafka(connector_row)
    assert messages.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert rows(messages) == [(3, 9, datetime(2024, 7, 1, 12), b"\x01", b"\x02")]
