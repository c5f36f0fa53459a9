"""Topic message encoding and decoding. All functions but `repartition_messages` support streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillflow.functions.avro import from_payload, to_payload
from tillflow.operators.running import integer_block, row_count, with_running_aggregates
from tillflow.operators.staging import expand_once
from tillflow.schema import FIELDS, POSITION_COLUMNS, RECORD_SCHEMA
from tillflow.sources.topics import partition_for_key

OK = "ok"
TOMBSTONE = "tombstone"
MALFORMED = "malformed"

# Optional fields appended to the schema since version 1, one per version.
ADDED_FIELDS = StructType([StructField("channel", StringType())])


def encode(records: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Encode each record as a message, keyed by invoice so an invoice's lines share a partition.

    Columns in `passthrough_cols` are retained alongside `msg_key` and `msg_value`.
    """
    key = F.col("invoice_no").cast("binary")
    return records.select(
        *passthrough_cols,
        key.alias("msg_key"),
        to_payload(RECORD_SCHEMA).alias("msg_value"),
    )


def decode(
    messages: DataFrame, fields: Sequence[str] = FIELDS, *, strict: bool = False
) -> DataFrame:
    """Add `status` and the decoded `fields`, which are null unless the status is `ok`.

    A message with a null value is a `tombstone`. A message that cannot be decoded is marked
    `malformed`, or fails the job if `strict` is set.
    """
    error_template = (
        "format_string('malformed payload in partition %s at offset %s', {}, {})"
    )
    malformed_sql = (
        f"raise_error({error_template.format(*POSITION_COLUMNS)})"
        if strict
        else f"'{MALFORMED}'"
    )
    status_sql = f"""struct(CASE
        WHEN fields_read = {len(FIELDS)} THEN '{OK}'
        WHEN msg_value IS NULL THEN '{TOMBSTONE}'
        ELSE {malformed_sql}
    END AS status)"""
    decoded = messages.select(
        "*", expand_once(from_payload("msg_value", RECORD_SCHEMA, keep=fields))
    )
    return decoded.select(*messages.columns, expand_once(F.expr(status_sql)), *fields)


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = FIELDS, *, strict: bool = False
) -> DataFrame:
    """Return the successfully decoded messages, with the record's `fields` added."""
    return (
        decode(messages, fields, strict=strict)
        .filter(f"status = '{OK}'")
        .drop("status")
    )


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose non-null value cannot be decoded, preserving their raw bytes."""
    return decode(messages, fields=()).filter(f"status = '{MALFORMED}'").drop("status")


def decode_evolved(
    messages: DataFrame, added_fields: StructType = ADDED_FIELDS
) -> DataFrame:
    """Decode a topic whose schema has evolved by appending fields.

    Adds the base fields, `schema_version` (1 plus the number of added fields present) and
    `added_fields`, which are null in older payloads. Messages that cannot be decoded are dropped.
    """
    payload = from_payload(
        "msg_value", StructType([*RECORD_SCHEMA, *added_fields]), required=len(FIELDS)
    )
    version = F.col("fields_read") - len(FIELDS) + 1
    return (
        messages.select("*", expand_once(payload))
        .filter(version >= 1)
        .select(
            *messages.columns,
            *FIELDS,
            version.alias("schema_version"),
            *added_fields.names,
        )
    )


def repartition_messages(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Reassign messages to `num_partitions` topic partitions, with contiguous offsets from 0.

    Messages with the same key share a partition and keep their order. `source_partition` and
    `source_offset` record the original position so that consumers can migrate their offsets.
    """
    reassigned = messages.withColumns(
        {
            "source_partition": F.col("partition_id"),
            "source_offset": F.col("msg_offset"),
            "partition_id": partition_for_key(num_partitions),
        }
    )
    with_offsets = with_running_aggregates(
        reassigned.drop("msg_offset"),
        by=["partition_id"],
        order=["source_offset"],
        block=F.struct(
            "source_partition", integer_block("source_offset").alias("offsets")
        ),
        msg_offset=row_count(),
    )
    return with_offsets.select(*messages.columns, "source_partition", "source_offset")
