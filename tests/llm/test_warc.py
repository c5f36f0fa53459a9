import gzip
import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import to_sorted_tuples, generate_text, with_conflicting_columns
from tillflow.llm.capture_index import build_capture_index, merge_runs
from tillflow.llm.warc import read_archives, resolve_revisits, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n\x00\r\n\r\n"
)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip_preserves_payload_bytes(spark, tmp_path, compression):
    long_html, short_html = "é" * 50, "é" * 49 + "e"
    expected = [
        *[
            (3, long_html, None),
            (3, long_html, None),
            (None, long_html, None),
            (4, long_html, 3),
            (5, long_html, 3),
        ],
        *[
            (6, short_html, None),
            (7, short_html, None),
            (8, None, None),
            (9, "", None),
            (10, EMBEDDED_WARC_RECORD, None),
        ],
        (11, generate_text(1, 300_000), None),
    ]
    urls = [None, "http://a.example/\r\nWARC-Type: revisit", "http://é.example/ b"]
    rows = [
        (page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(expected)
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    path = str(tmp_path / "warc")
    write_archives(pages_df, path, records_per_file=2, compression=compression)

    def make_expected_record(page_id, html, refers_to):
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
            *type_and_payload,
        )

    records_df = resolve_revisits(read_archives(spark, path))
    columns = (
        "page_id payload_bytes payload_digest refers_to record_type payload".split()
    )
    assert to_sorted_tuples(records_df, *columns) == to_sorted_tuples(
        make_expected_record(*page) for page in expected
    )
    expected_urls = {
        "about:blank",
        "http://a.example/%0D%0AWARC-Type: revisit",
        urls[2],
    }
    assert {row.url for row in records_df.select("url").collect()} == expected_urls


def test_offset_points_to_valid_warc_record(spark, tmp_path):
    rows = [(1, "http://a.example/", "a"), (2, "http://b.example/", "é")]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    captured_at = F.timestamp_seconds(F.lit(1_720_000_000))
    write_archives(
        pages_df.coalesce(1), str(tmp_path / "warc"), captured_at=captured_at
    )
    second_record = (
        read_archives(spark, str(tmp_path / "warc")).filter("page_id = 2").first()
    )
    http_response = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\né"
    assert next(tmp_path.glob("warc/part-*")).read_bytes()[
        second_record.offset :
    ].decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {second_record.record_id}\r\n"
        "WARC-Date: 2024-07-03T09:46:40Z\r\nWARC-Target-URI: http://b.example/\r\n"
        "WARC-Page-ID: 2\r\n"
        f"WARC-Payload-Digest: sha256:{second_record.payload_digest}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(http_response.encode())}\r\n\r\n{http_response}\r\n\r\n"
    )


def test_reads_third_party_archives_and_rejects_truncated_archives(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    response = (
        b"WARC/1.0\r\nwarc-type: response\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(warcinfo) + gzip.compress(response)
    )
    (tmp_path / "cut.warc").write_bytes(warcinfo + response[:-5])
    valid_df = read_archives(spark, f"{tmp_path}/*.gz")
    assert to_sorted_tuples(valid_df, "page_id", "payload") == [(None, b"abc")]
    with pytest.raises(
        PythonException, match=f"cut.warc has no whole .* offset {len(warcinfo)}"
    ):
        read_archives(spark, f"{tmp_path}/cut.warc").collect()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_capture_index_is_sorted_across_runs_and_ranges(spark):
    key_by_url = {
        "https://www.Example.org/a?b#c": "org,example)/a?b",
        "http://example.org/a?b": "org,example)/a?b",
        "http://m.example.org": "org,example,m)/",
        "http://example.com/é": "com,example)/é",
        "http://example.com/z": "com,example)/z",
        None: ")/",
    }
    rng = random.Random(1)
    rows = [
        (n or None, rng.choice([*key_by_url]), rng.choice([None, 1, 2, 3]))
        for n in range(300)
    ]
    rows += rows[:5]
    records_df = spark.createDataFrame(
        rows, "page_id long, url string, second long"
    ).repartition(7)
    captures_df = with_conflicting_columns(
        records_df.withColumn("captured_at", F.timestamp_seconds("second"))
    )
    index = (
        build_capture_index(captures_df, captures_per_range=25)
        .orderBy("position")
        .collect()
    )

    expected = sorted(
        (key_by_url[url], second or 0, page_id or 0) for page_id, url, second in rows
    )
    assert [
        (row.url_key, row.second or 0, row.page_id or 0) for row in index
    ] == expected
    assert [row.position for row in index] == list(range(len(rows)))
    sorted_keys = [row.url_key for row in index]
    assert all(
        row.capture_no == row.position - sorted_keys.index(row.url_key) for row in index
    )
