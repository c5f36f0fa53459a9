"""Tests for reading CSV exports from paths and from a table of file contents."""

import csv
import io
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, data_dir, rows
from tests.plans import largest_task_share
from tests.samples import CSV_HEADER_LINE, create_df
from tillflow.schema import CSV_HEADERS, EXPORT_FILE_SCHEMA, FIELDS
from tillflow.sources.exports import (
    export_rows,
    read_export_rows,
    report_rejected_files,
)
from tillflow.sources.tables import table_path


def create_export_files_df(spark, *contents: bytes):
    files = (
        {"file_id": n, "file_bytes": content} for n, content in enumerate(contents, 1)
    )
    return create_df(spark, files, EXPORT_FILE_SCHEMA)


def write_export_files(output_dir, *contents: bytes) -> str:
    for index, content in enumerate(contents):
        (output_dir / f"export {index:03}.csv").write_bytes(content)
    return str(output_dir)


def generate_fuzzed_csv(seed: int) -> bytes:
    """Generate CSV content with random combinations of quotes, commas and line breaks."""
    rng = Random(seed)
    tokens = [
        '""',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\n\n\n\n",
        "é",
        "\x85",
        "\\",
        "#",
        " ",
        "x",
    ]
    unquoted_values = ["", "NA", " 007", '7" FRAME', 'a""', "£"]

    def generate_field() -> str:
        quoted_value = '"{}"'.format("".join(rng.choices(tokens, k=rng.randrange(5))))
        return quoted_value if rng.random() < 0.2 else rng.choice(unquoted_values)

    lines = [
        ",".join(generate_field() for _ in range(rng.choice([8, 8, 8, 3, 9])))
        for _ in range(300)
    ]
    text = "".join(
        row + rng.choice(["\n", "\r\n", "\n\n"])
        for row in ["", CSV_HEADER_LINE, *lines]
    )
    return text.rstrip("\r\n").encode("latin-1")


def reference_parse_csv(content: bytes) -> list[tuple]:
    buffer = io.StringIO(content.decode("latin-1"), newline="")
    header, *records = filter(None, csv.reader(buffer))
    parsed_rows = []
    for row_no, fields in enumerate(records, 1):
        has_extra_fields = len(fields) > len(header)
        record = {} if has_extra_fields else dict(zip(header, fields, strict=False))
        parsed_rows.append(
            (
                row_no,
                has_extra_fields,
                *(record.get(name) or None for name in CSV_HEADERS.values()),
            )
        )
    return parsed_rows


def test_parsing_file_table_matches_reference_parser(spark):
    content = generate_fuzzed_csv(seed=0)
    parsed_df = export_rows(create_export_files_df(spark, content)).select(
        "row_no", "overlong", *FIELDS
    )
    assert rows(parsed_df) == reference_parse_csv(content)


@pytest.mark.parametrize("lines_per_block", [1, 3, 4096])
def test_parsing_is_independent_of_input_split_boundaries(
    spark, configure, tmp_path, lines_per_block
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    content = generate_fuzzed_csv(seed=lines_per_block)
    parsed_df = read_export_rows(
        spark, write_export_files(tmp_path, content), lines_per_block=lines_per_block
    )
    assert rows(parsed_df.select("row_no", "overlong", *FIELDS)) == reference_parse_csv(
        content
    )


def test_path_and_table_readers_return_same_rows(spark, tmp_path):
    stored_contents = pq.read_table(table_path(data_dir("sf0.01"), "csv_files"))[
        "file_bytes"
    ].to_pylist()
    contents = [
        *stored_contents,
        b"",
        b"\n\n",
        f'"a\nb",{CSV_HEADER_LINE}\n1,2\n"never closed\n,3\n'.encode(),
    ]
    from_paths_df = read_export_rows(
        spark, write_export_files(tmp_path, *contents), lines_per_block=100
    )
    from_table_df = export_rows(create_export_files_df(spark, *contents))
    assert_tables_equal(
        from_paths_df.drop("file_name"), from_table_df.drop("file_name")
    )


def test_large_file_is_split_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    content = (CSV_HEADER_LINE + "\n1,A,,1,,1,,Norway" * 80_000).encode()
    assert largest_task_share(export_rows(create_export_files_df(spark, content))) < 0.6


def test_rejected_files_report_lists_missing_columns(spark):
    headers = [
        CSV_HEADER_LINE,
        CSV_HEADER_LINE.replace("CustomerID", "Till"),
        CSV_HEADER_LINE.replace("Country", "country"),
    ]
    report_df = report_rejected_files(
        create_export_files_df(spark, *(header.encode() for header in headers))
    )
    assert rows(report_df.select("file_id", "lacking")) == [(3, ["Country"])]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_export_rows(spark, f"{tmp_path}/nowhere")
