"""Schemas for each pipeline stage, from the export to the landed table."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One invoice line. Field order and nullability also define its Avro payload.
RECORD_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType(), nullable=False),
        StructField("stock_code", StringType(), nullable=False),
        StructField("description", StringType()),
        StructField("quantity", IntegerType(), nullable=False),
        StructField("invoice_date", StringType(), nullable=False),
        StructField("unit_price", DoubleType(), nullable=False),
        StructField("customer_id", LongType()),
        StructField("country", StringType(), nullable=False),
    ]
)
FIELDS = tuple(RECORD_SCHEMA.names)

# Maps each field to its column name in an export's CSV header.
CSV_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}

# Sentinel for a missing value in a required string field.
UNKNOWN = "nan"

ENRICHED_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        StructField("invoice_date_parsed", TimestampNTZType()),
        StructField("total_amount", DoubleType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("partition_id", LongType()),
        StructField("msg_offset", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
    ]
)
POSITION_COLUMNS = ("partition_id", "msg_offset")

OFFSET_COMMIT_SCHEMA = StructType(
    [
        StructField("commit_id", LongType()),
        StructField("group_name", StringType()),
        StructField("partition_id", LongType()),
        StructField("next_offset", LongType()),
        StructField("committed_at", TimestampNTZType()),
        StructField("is_savepoint", BooleanType()),
    ]
)

EXPORT_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("file_bytes", BinaryType()),
    ]
)

EXPORT_ROW_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        *(StructField(name, StringType()) for name in FIELDS),
    ]
)


def with_position(schema: StructType) -> StructType:
    """Prepend the source topic partition and offset columns to `schema`."""
    return StructType([*(MESSAGE_SCHEMA[name] for name in POSITION_COLUMNS), *schema])
