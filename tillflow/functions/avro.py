"""Headerless Avro binary encoding for flat records of string, int, long and double fields.

A Spark schema defines the record; nullable fields map to the union [null, type]. Spark's built-in
`from_avro` requires a separate package, accepts invalid UTF-8 and cannot report how much of a
payload was readable, so the encoder and decoder are Arrow UDFs. Both are vectorized: they process
one field at a time across a whole batch and never loop over rows.
"""

import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AVRO_TYPES = {"string": "string", "int": "int", "bigint": "long", "double": "double"}
_MAX_VARINT_BYTES = 10

# Matches well-formed UTF-8 byte sequences as defined in RFC 3629.
_UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def avro_schema(schema: StructType, name: str = "InvoiceLine") -> dict:
    """Return the Avro schema of the payloads, for other applications that share the topic."""
    fields = [
        (
            {"name": field_name, "type": ["null", avro_type], "default": None}
            if nullable
            else {"name": field_name, "type": avro_type}
        )
        for field_name, avro_type, nullable in _get_field_specs(schema)
    ]
    return {"type": "record", "name": name, "fields": fields}


def to_payload(schema: StructType) -> Column:
    """Encode the columns in `schema` as Avro. A null in a required field fails the job."""
    field_specs = _get_field_specs(schema)

    @F.arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        encoded_fields = []
        for (name, avro_type, nullable), values in zip(
            field_specs, columns, strict=True
        ):
            if values.null_count and not nullable:
                raise ValueError(f"cannot encode a record whose {name} is null")
            encoded = _WRITERS[avro_type](
                values.fill_null("" if avro_type == "string" else 0)
            )
            if nullable:
                encoded = pc.if_else(
                    values.is_valid(), _concat(b"\x02", encoded), b"\x00"
                )
            encoded_fields.append(encoded)
        return _concat(*encoded_fields)

    return encode_avro(*(F.col(field.name).cast(field.dataType) for field in schema))


def from_payload(
    payload: Column | str,
    schema: StructType,
    *,
    required: int | None = None,
    keep: Collection[str] | None = None,
) -> Column:
    """Decode Avro to a struct of `fields_read` (the count of valid leading fields) and the fields.

    The first malformed field and all later fields are null. If any of the first `required` fields
    (all by default) is malformed, every field is null. Trailing bytes are ignored. Spark cannot
    prune UDF output, so `keep` selects the fields to return; all fields are still validated.
    """
    field_specs = _get_field_specs(schema)
    num_required = len(field_specs) if required is None else required
    selected_fields = [
        field for field in schema.toNullable() if keep is None or field.name in keep
    ]
    output_schema = StructType(
        [StructField("fields_read", IntegerType()), *selected_fields]
    )

    @F.arrow_udf(output_schema)
    def decode_avro(payloads: pa.Array) -> pa.Array:
        reader = _PayloadReader(payloads)
        fields_read = np.zeros(len(payloads), np.int32)
        decoded_fields = []
        for ordinal, (name, avro_type, nullable) in enumerate(field_specs, start=1):
            rows = reader.read_branch() if nullable else np.flatnonzero(reader.intact)
            values = _READERS[avro_type](reader, rows)
            fields_read += reader.intact
            if name in output_schema.names:
                decoded_fields.append((ordinal, rows, values))

        columns = [pa.array(fields_read)]
        for ordinal, rows, values in decoded_fields:
            value_indices = np.full(len(payloads), -1)
            value_indices[rows] = np.arange(len(rows))
            null_mask = (value_indices < 0) | (fields_read < max(ordinal, num_required))
            columns.append(values.take(pa.array(value_indices, mask=null_mask)))
        return pa.StructArray.from_arrays(columns, output_schema.names)

    return decode_avro(payload)


def _get_field_specs(schema: StructType) -> list[tuple[str, str, bool]]:
    """Return the name, Avro type and nullability of each field."""
    field_specs = []
    for field in schema:
        avro_type = _AVRO_TYPES.get(field.dataType.simpleString())
        if avro_type is None:
            raise TypeError(f"{field.name} must be one of {', '.join(_AVRO_TYPES)}")
        field_specs.append((field.name, avro_type, field.nullable))
    return field_specs


class _PayloadReader:
    """Vectorized reader that tracks a byte offset for each payload in a batch.

    Value readers take row indices and return one value per row. For a malformed row, `intact` is
    set to False and the returned value is undefined.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        # Pad the buffer so a read can safely overrun the last payload before the bounds check.
        self.data = np.pad(np.frombuffer(data, np.uint8), (0, _MAX_VARINT_BYTES))
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.intact = np.ones(len(payloads), bool)

    def _require(self, rows: np.ndarray, condition: np.ndarray) -> None:
        self.intact[rows[~condition]] = False

    def _varints(self, rows: np.ndarray) -> np.ndarray:
        position = self.position[rows]
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self.data[position[pending]]
            position[pending] += 1
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            if byte_index == _MAX_VARINT_BYTES - 1:
                self._require(rows[pending], byte <= 1)
            pending = pending[byte >= 0x80]
            if not len(pending):
                break
        self.position[rows] = position
        self._require(rows, position <= self.end[rows])
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def read_branch(self) -> np.ndarray:
        """Read the union branch of each valid row and return the indices of the non-null rows."""
        rows = np.flatnonzero(self.intact)
        branch = self._varints(rows)
        self._require(rows, (branch == 0) | (branch == 1))
        return rows[(branch == 1) & self.intact[rows]]

    def read_long(self, rows: np.ndarray) -> pa.Array:
        return pa.array(self._varints(rows))

    def read_int(self, rows: np.ndarray) -> pa.Array:
        int64_values = self._varints(rows)
        int32_values = int64_values.astype(np.int32)
        self._require(rows, int32_values == int64_values)
        return pa.array(int32_values)

    def read_double(self, rows: np.ndarray) -> pa.Array:
        start = self.position[rows]
        self.position[rows] = start + 8
        self._require(rows, start + 8 <= self.end[rows])
        return pa.array(self.data[start[:, None] + np.arange(8)].ravel().view("<f8"))

    def read_string(self, rows: np.ndarray) -> pa.Array:
        length = self._varints(rows)
        start = np.minimum(self.position[rows], self.end[rows])
        self._require(rows, (length >= 0) & (length <= self.end[rows] - start))
        stop = start + np.where(self.intact[rows], length, 0)
        self.position[rows] = stop

        # Split the buffer at every start and stop offset; even-indexed segments are the values.
        offsets = np.append(np.column_stack([start, stop]).ravel(), len(self.data))
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            2 * len(rows),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.data)],
        )
        raw = segments.take(np.arange(0, len(segments), 2)).cast(pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            is_valid_utf8 = pc.match_substring_regex(raw, _UTF8)
            self._require(rows, is_valid_utf8.to_numpy(zero_copy_only=False))
            return pc.if_else(is_valid_utf8, raw, b"").cast(pa.string())


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _write_varints(values: pa.Array) -> pa.Array:
    signed = values.to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = max(int(zigzag.max(initial=0)).bit_length(), 1)
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    varint_bytes = shifted.astype(np.uint8)
    varint_bytes[shifted >= 0x80] |= 0x80
    used_mask = shifted > 0
    used_mask[:, 0] = True
    return _to_binary_array(varint_bytes[used_mask], used_mask.sum(axis=1))


def _write_doubles(values: pa.Array) -> pa.Array:
    doubles = values.to_numpy()
    canonical = np.where(np.isnan(doubles), np.nan, doubles).astype("<f8")
    return _to_binary_array(canonical, np.full(len(values), 8))


def _write_strings(values: pa.Array) -> pa.Array:
    return _concat(_write_varints(pc.binary_length(values)), values.cast(pa.binary()))


_READERS = {
    "string": _PayloadReader.read_string,
    "int": _PayloadReader.read_int,
    "long": _PayloadReader.read_long,
    "double": _PayloadReader.read_double,
}
_WRITERS = {
    "string": _write_strings,
    "int": _write_varints,
    "long": _write_varints,
    "double": _write_doubles,
}
