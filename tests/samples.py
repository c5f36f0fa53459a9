"""Helpers for building small synthetic test inputs."""

import struct
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.schema import CSV_HEADERS, MESSAGE_SCHEMA, RECORD_SCHEMA
from tillflow.sources.tables import TABLE_SCHEMAS, table_path
from tillflow.sources.topics import FolderTopic

CSV_HEADER_LINE = ",".join(CSV_HEADERS.values())
NOON = datetime(2024, 3, 7, 12)


def make_line(**overrides) -> dict:
    """Return an invoice line for a typical sale, with optional field overrides."""
    return {
        "invoice_no": "700001",
        "stock_code": "40112",
        "description": "ENAMEL JUG",
        "quantity": 2,
        "invoice_date": "3/7/2024 9:05",
        "unit_price": 1.5,
        "customer_id": 41,
        "country": "Norway",
    } | overrides


def format_invoice_date(dt: datetime) -> str:
    """Format a datetime in the invoice date format used by the CSV exports."""
    return f"{dt.month}/{dt.day}/{dt.year:04} {dt.hour}:{dt.minute:02}"


def encode_varint(value: int) -> bytes:
    """Encode an integer as an Avro zigzag varint."""
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, remaining])


def encode_payload(record: dict) -> bytes:
    """Encode a record as Avro binary, independently of the library's encoder."""
    encoded = b""
    for field in RECORD_SCHEMA:
        value = record[field.name]
        if field.nullable:
            encoded += encode_varint(int(value is not None))
        if isinstance(value, str):
            encoded += encode_varint(len(value.encode())) + value.encode()
        elif isinstance(value, float):
            encoded += struct.pack("<d", value)
        elif value is not None:
            encoded += encode_varint(value)
    return encoded


def make_message(offset: int, value: dict | bytes | None, **overrides) -> dict:
    """Build a topic message from a record, raw bytes or None (a tombstone)."""
    is_record = isinstance(value, dict)
    return {
        "partition_id": 0,
        "msg_offset": offset,
        "sent_at": NOON,
        "msg_key": value["invoice_no"].encode() if is_record else None,
        "msg_value": encode_payload(value) if is_record else value,
    } | overrides


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def columns(spark: SparkSession, **column_values: Iterable) -> DataFrame:
    """Create a DataFrame from one iterable of values per column."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in column_values.items()})
    )


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write the retail source tables as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            table_path(str(directory), name),
        )
    return str(directory)


def publish_messages(topic: FolderTopic, messages: Iterable[dict]) -> None:
    """Atomically append messages to a topic as a new Parquet file."""
    topic_dir = Path(topic.path)
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(messages, MESSAGE_SCHEMA), topic_dir / "_incoming"
    )
    (topic_dir / "_incoming").rename(
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet"
    )
