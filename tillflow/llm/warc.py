"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Both directions use Spark's built-in file formats, so archives can be stored on any file system that
Spark supports, and task retries do not produce duplicate output.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.tables import SMALL_BATCH_CONF
from tillflow.operators.lookup import LookupTable
from tillflow.session import with_defaults

_LINE_END = "\r\n"
_RECORDS_PER_BATCH = 512

# The standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "refers_to_record": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
}
_RECORD_FIELDS = {
    "file": pa.string(),
    "offset": pa.int64(),
    **dict.fromkeys(_HEADER_BY_COLUMN, pa.string()),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    records_per_file: int = 1000,
    compression: str = "none",
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to archives in the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response, and the others as revisits that refer to it and omit the payload.
    `captured_at` supplies the capture timestamps, and missing ones default to the Unix epoch.
    `compression` may be `gzip`, which is applied per file.

    Null `html` is treated as empty, and a null `url` is written as `about:blank`. Line breaks in
    URLs are percent-encoded. A page with a null id is always a response, as is a row with the same
    id and payload as a response. Other columns are ignored. Pages are never truncated, and empty
    input produces an empty archive.
    """
    captures = _build_captures(
        pages, F.lit(None) if captured_at is None else captured_at
    )
    dedup_candidates = captures.where(
        F.octet_length("html") >= min_revisit_bytes
    ).dropna(subset="page_id")
    first_capture = F.min(F.struct("page_id", "record_id", "url", "date")).alias(
        "first"
    )
    by_digest = dedup_candidates.groupBy("digest").agg(
        first_capture, F.max("page_id").alias("last_id")
    )
    with with_defaults(pages.sparkSession, SMALL_BATCH_CONF):
        responses = LookupTable(
            by_digest.where("last_id > first.page_id").drop("last_id"), "digest"
        )
        records = responses.join(captures, "left").select(_format_record())
        writer = records.write.option("maxRecordsPerFile", records_per_file)
        writer.text(path, compression=compression, lineSep=2 * _LINE_END)


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from plain or gzipped archives at `path`.

    Each row has `file`, `offset` (in the uncompressed file), `record_id`, `record_type`,
    `refers_to_record`, `page_id`, `url` and `captured_at`, with nulls for missing headers.
    Responses also have `payload_bytes`, `payload_digest` (SHA-256 of the bytes read) and, if
    `payloads` is set, `payload`. A corrupt archive fails the job, reporting the file and offset.
    """
    schema = pa.schema(
        {**_RECORD_FIELDS, "payload": pa.binary()} if payloads else _RECORD_FIELDS
    )
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(partial(_read_files, schema), from_arrow_schema(schema))
    types = {"page_id": "long", "captured_at": "timestamp"}
    return records.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size and digest from the response it refers to.

    The response's `page_id` is added as `refers_to`. All three stay null if the response is missing
    from `records`, which is scanned three times.
    """
    referenced_ids = records.select("refers_to_record").distinct()
    response_metadata = F.struct("page_id", "payload_bytes", "payload_digest").alias(
        "response"
    )
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), response_metadata
    )
    referenced_responses = responses.join(
        referenced_ids, "refers_to_record", "left_semi"
    )
    response_lookup = LookupTable(
        referenced_responses.dropDuplicates(["refers_to_record"]), "refers_to_record"
    )
    payload_cols = {
        name: F.coalesce(name, f"response.{name}")
        for name in ("payload_bytes", "payload_digest")
    }
    resolved = response_lookup.join(records, "left").withColumns(payload_cols)
    return resolved.select(
        *records.columns, F.col("response.page_id").alias("refers_to")
    )


def _build_captures(pages: DataFrame, captured_at: Column) -> DataFrame:
    url = F.coalesce("url", F.lit("about:blank"))
    for line_break in _LINE_END:
        url = F.replace(url, F.lit(line_break), F.lit(f"%{ord(line_break):02X}"))
    epoch_seconds = F.coalesce(F.unix_seconds(captured_at.cast("timestamp")), F.lit(0))
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    record_hash = F.md5(F.concat_ws(" ", "page_id", "url", "date", "digest"))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", uuid)


def _format_record() -> Column:
    """Format a capture as a WARC record, without the two terminating CRLFs."""
    is_revisit = F.col("page_id") > F.col("first.page_id")
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("html"),
    }
    http_header_block = _format_header_block("HTTP/1.1 200 OK", http_headers)
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("first.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("first.date")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header_block) + F.octet_length(payload),
    }
    return F.concat(
        _format_header_block("WARC/1.1", warc_headers), http_header_block, payload
    )


def _format_header_block(first_line: str, headers: dict[str, Column]) -> Column:
    """Format `first_line`, one line per non-null header and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _read_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream)
            for records in batched(_read_records(path, stream), _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(records, schema)


def _read_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    while first_line := stream.readline():
        if first_line.isspace():
            continue
        offset, headers = stream.tell() - len(first_line), {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        length = headers.get("content-length", "")
        is_well_formed = first_line.startswith(b"WARC/") and length.isdecimal()
        if not is_well_formed or len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{path} has no whole WARC record at offset {offset}")

        record = {
            column: headers.get(name) for column, name in _HEADER_BY_COLUMN.items()
        }
        if record["record_type"] == "response":
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            digest = hashlib.sha256(payload).hexdigest()
            record |= {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": digest,
            }
        if record["record_type"] in ("response", "revisit"):
            yield {"file": path, "offset": offset, **record}
