"""Tests for Avro payload encoding and decoding. Corrupt payloads are synthetic."""

import io
import json
import math
import struct
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import BooleanType, StructField, StructType

from tests.comparing import assert_tables_equal, rows
from tests.samples import (
    create_arrow_table,
    create_df,
    make_line,
    make_message,
    encode_payload,
    encode_varint,
)
from tillflow.functions.avro import avro_schema
from tillflow.ingest.messages import decode, decode_evolved, decode_messages, encode
from tillflow.schema import FIELDS, MESSAGE_SCHEMA, RECORD_SCHEMA

EDGE_CASE_RECORDS = [
    make_line(),
    make_line(description=None, customer_id=None),
    make_line(
        invoice_no="", stock_code="", description="", invoice_date="", country=""
    ),
    make_line(
        description="蜂蜜 \U0001f36f\x00" * 3000,
        quantity=-(2**31),
        customer_id=-(2**63),
    ),
    make_line(
        description="x" * 64,
        quantity=2**31 - 1,
        customer_id=2**63 - 1,
        unit_price=5e-324,
    ),
    make_line(quantity=64, customer_id=0, unit_price=math.nan),
    make_line(quantity=-64, unit_price=-math.inf),
]


def encode_with_java_avro(spark, record: dict) -> bytes:
    """Encode a record with Spark's bundled Java Avro library, using the published schema."""
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(json.dumps(avro_schema(RECORD_SCHEMA)))
    union_types = {"description": "string", "customer_id": "long"}
    tagged_unions = {
        n: {avro_type: record[n]}
        for n, avro_type in union_types.items()
        if record[n] is not None
    }
    decoder = avro.io.DecoderFactory.get().jsonDecoder(
        schema, json.dumps(record | tagged_unions)
    )
    datum = avro.generic.GenericDatumReader(schema).read(None, decoder)
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output_stream, None)
    avro.generic.GenericDatumWriter(schema).write(datum, encoder)
    return bytes(output_stream.toByteArray())


def read_plainly(value: bytes) -> dict | None:
    """Decode a payload in pure Python as a reference, returning None if it is malformed."""
    stream = io.BytesIO(value)

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(value) - stream.tell():
            raise ValueError
        return stream.read(count)

    def read_varint(bits: int = 64) -> int:
        encoded = read_bytes(1)
        while encoded[-1] > 127:
            encoded += read_bytes(1)
        unsigned = sum((byte % 128) * 128**i for i, byte in enumerate(encoded))
        if unsigned >> bits or len(encoded) > 10:
            raise ValueError
        return -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2

    readers = {
        "string": lambda: read_bytes(read_varint()).decode(),
        "int": lambda: read_varint(32),
        "bigint": read_varint,
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
    }
    record = {}
    try:
        for field in RECORD_SCHEMA:
            is_present = {0: False, 1: True}[read_varint()] if field.nullable else True
            record[field.name] = (
                readers[field.dataType.simpleString()]() if is_present else None
            )
    except (KeyError, ValueError):
        return None
    return record


def create_messages_df(spark, values):
    return create_df(
        spark,
        (make_message(offset, value) for offset, value in enumerate(values)),
        MESSAGE_SCHEMA,
    )


def test_encoded_payloads_match_java_avro(spark):
    finite_records = [
        record for record in EDGE_CASE_RECORDS if math.isfinite(record["unit_price"])
    ]
    expected = [
        (record["invoice_no"].encode(), encode_with_java_avro(spark, record))
        for record in finite_records
    ]
    assert rows(encode(create_df(spark, finite_records))) == sorted(expected)


def test_round_trip_preserves_all_values(spark):
    records_df = create_df(spark, EDGE_CASE_RECORDS)
    assert_tables_equal(decode(encode(records_df)).select(*FIELDS), records_df)


def test_encode_canonicalizes_nan(spark):
    (noncanonical_nan,) = struct.unpack("<d", bytes.fromhex("010000000000f8ff"))
    payload = (
        encode(create_df(spark, [make_line(unit_price=noncanonical_nan)]))
        .first()
        .msg_value
    )
    assert "000000000000f87f" in payload.hex()


def test_encode_rejects_null_in_required_field(spark):
    with pytest.raises(PySparkException, match="whose country is null"):
        encode(create_df(spark, [make_line(country=None)])).collect()


def test_decoding_fuzzed_payloads_matches_reference_decoder(spark):
    rng, fuzzed_payloads = Random(0), []
    valid_payloads = [
        encode_payload(record)
        for record in EDGE_CASE_RECORDS
        if len(record["description"] or "") < 100
    ]
    valid_payloads.append(
        encode_payload(make_line(description="蜂蜜 \U0001f36f é", customer_id=-(2**63)))
    )
    for payload in valid_payloads:
        fuzzed_payloads += [payload[:length] for length in range(len(payload))]
        for _ in range(1500):
            position = rng.randrange(len(payload))
            replacement = rng.randbytes(rng.choice([1, 1, 2]))
            replacement = rng.choice(
                [replacement, replacement, replacement, b"\xff" * rng.randrange(12)]
            )
            fuzzed_payloads.append(
                payload[:position] + replacement + payload[position + 1 :]
            )

    expected = list(filter(None, map(read_plainly, fuzzed_payloads)))
    assert 1000 < len(expected) < len(fuzzed_payloads) - 1000
    decoded_df = decode_messages(create_messages_df(spark, fuzzed_payloads)).select(
        *FIELDS
    )
    assert_tables_equal(decoded_df, create_arrow_table(expected, RECORD_SCHEMA))


@pytest.mark.parametrize(("value", "status"), [(None, "tombstone"), (b"", "malformed")])
def test_decodes_batch_with_only_null_or_empty_payloads(spark, value, status):
    decoded_df = decode(create_messages_df(spark, [value])).select("status", *FIELDS)
    assert rows(decoded_df) == [(status, *[None] * 8)]


def test_decode_validates_unselected_fields(spark):
    surrogate_payload = encode_payload(make_line(description="abc")).replace(
        b"abc", b"\xed\xa0\x80"
    )
    decoded_df = decode(
        create_messages_df(spark, [make_line(), surrogate_payload]), ["quantity"]
    )
    assert rows(decoded_df.drop(*MESSAGE_SCHEMA.names)) == [
        ("malformed", None),
        ("ok", 2),
    ]


def test_strict_decode_error_includes_partition_and_offset(spark):
    assert (
        decode(create_messages_df(spark, [make_line(), None]), strict=True).count() == 2
    )
    with pytest.raises(PySparkException, match="partition 0 at offset 1"):
        decode(create_messages_df(spark, [make_line(), b"\x0cab"]), strict=True).count()


def test_schema_evolution_reads_added_field_only_when_valid(spark):
    suffixes = [
        b"",
        b"\x00",
        b"\x02\x06web!",
        b"\x02\x06we",
        encode_varint(2),
        b"\x02\x02\xff",
    ]
    decoded_df = decode_evolved(
        create_messages_df(
            spark, [encode_payload(make_line()) + suffix for suffix in suffixes]
        )
    )
    actual = [
        row[1:]
        for row in rows(decoded_df.select("msg_offset", "schema_version", "channel"))
    ]
    assert actual == [(1, None), (2, None), (2, "web"), (1, None), (1, None), (1, None)]


def test_unsupported_type_error_includes_field_name():
    with pytest.raises(TypeError, match="gift must be one of"):
        avro_schema(StructType([StructField("gift", BooleanType())]))
