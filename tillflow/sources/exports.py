"""Readers for CSV exports: Latin-1 files whose columns are resolved by header name.

Exports come from a path, or from a table or stream of `schema.EXPORT_FILE_SCHEMA`. All are parsed
into *export rows*: `file_id`, `file_name`, `row_no` (data rows start at 1), `raw_row`, the flags
`refused` and `overlong`, and one string column per record field. Cells are null if they are empty
or missing, or if a flag is set. A rejected file keeps its header as row 0, so even an empty file
appears in the output.
"""

import logging

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.clock import to_utc_timestamp_ntz
from tillflow.functions.csv_text import first_row, split_cells, split_rows, unquote
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import (
    observe_count,
    expand_once,
    materialize,
    scratch_path,
    write_parquet_table,
)
from tillflow.schema import CSV_HEADERS, FIELDS, RECORD_SCHEMA
from tillflow.session import BALANCED_SCAN_SETTINGS, with_defaults
from tillflow.sources import files
from tillflow.sources.csv_lines import LINES_PER_BLOCK, headers_and_rows

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"
REQUIRED_HEADERS = [
    CSV_HEADERS[field.name] for field in RECORD_SCHEMA if not field.nullable
]

_DECODED_TEXT_EXPR = f"decode(file_bytes, '{ENCODING}')"
_ROWS_PER_BLOCK = 4096
_DIGEST_WORDS = 4
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_export_rows(
    spark: SparkSession, path: str, *, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Read export rows from a file, folder or glob. File ids start at 1, in file name order.

    No file is loaded into memory in full, so files can be of any size.
    """
    try:
        # By default Spark starts one listing task per subfolder, up to 10,000.
        with with_defaults(
            spark,
            {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
        ):
            lines = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no exports at {path}") from None
    with with_defaults(spark, BALANCED_SCAN_SETTINGS):
        header_rows, rows = headers_and_rows(lines, ENCODING, lines_per_block)
    # Use Spark's file listing because it includes empty files, which produce no rows in a scan.
    file_names = pa.array(sorted(lines.inputFiles()), pa.string())
    file_ids = pa.array(range(1, len(file_names) + 1), pa.int64())
    files_df = spark.createDataFrame(
        pa.table({"file_id": file_ids, "file_name": file_names})
    )
    return _parse_files(files_df, header_rows, rows)


class ExportFileBatch:
    """A micro-batch of `stream_exports`, split into rows in parallel without loading whole files.

    `deliveries` holds each file's `file_id` (a hash of its path), `file_name`, `arrived_at` and
    `digest`. Files share a digest if they have the same size and the same rows in the same order.
    """

    def __init__(self, batch: DataFrame):
        spark = batch.sparkSession
        # Deduplicate: if one name looks like a glob, Spark lists the batch's other files twice.
        paths = [files.escape_pattern(row.path) for row in batch.distinct().collect()]
        lines = spark.read.text(paths, lineSep="\n")
        self._first_rows, self._rows = headers_and_rows(lines, ENCODING)
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(n), "row_no", "raw_row"))
            for n in range(_DIGEST_WORDS)
        )
        digests_df = self._rows.groupBy("file_name").agg(
            F.concat_ws("-", *map(F.hex, hashes))
        )
        files_df = (
            spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(paths)
        )
        metadata_df = files_df.withColumn("file_name", F.input_file_name()).drop(
            "content"
        )
        joined_df = materialize(metadata_df, "arrivals").join(
            digests_df.toDF("file_name", "rows"), "file_name", "left"
        )
        deliveries = joined_df.select(
            F.xxhash64("path").alias("file_id"),
            "file_name",
            to_utc_timestamp_ntz("modificationTime").alias("arrived_at"),
            F.concat_ws("-", "length", "rows").alias("digest"),
        )
        self.deliveries = materialize(deliveries, "deliveries")

    def export_rows(self, deliveries: DataFrame) -> DataFrame:
        """Return the export rows for a subset of this batch's `deliveries`."""
        files_df = deliveries.select("file_id", "file_name")
        return _parse_files(files_df, self._first_rows, self._rows)


def export_rows(exports: DataFrame) -> DataFrame:
    """Parse a table of files into export rows.

    Only row splitting operates on a whole file. Rows are then repartitioned in blocks, so one huge
    file does not skew the far more expensive cell parsing.
    """
    explode_expr = (
        f"posexplode_outer({split_rows(_DECODED_TEXT_EXPR)}) AS (row_no, raw_row)"
    )
    rows = _resolve_column_layouts(with_header(exports)).selectExpr(
        "* EXCEPT (file_bytes)", explode_expr
    )
    return _parse_rows(
        rows.repartition("file_id", F.expr(f"row_no DIV {_ROWS_PER_BLOCK}"))
    )


def unpack_exports(exports: DataFrame, folder: str) -> None:
    """Write a table of files as newline-terminated text files whose paths sort by file id."""
    hex_id = F.lpad(F.hex(F.col("file_id").bitwiseXOR(-(1 << 63))), 16, "0")
    length = F.length("file_bytes") - F.expr("int(endswith(file_bytes, X'0A'))")
    content = F.substring("file_bytes", 1, length).cast("string")
    files_df = exports.select(F.concat(F.lit("x"), hex_id).alias("file"), content)
    # Creating a file costs far more than reading its bytes, so even a small table needs all cores.
    num_partitions = max(
        exports.sparkSession.sparkContext.defaultParallelism,
        files_df.rdd.getNumPartitions(),
    )
    files_df.repartition(num_partitions, "file").write.partitionBy("file").text(folder)


def stream_exports(
    spark: SparkSession, folder: str, *, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the `path` of each file that arrives in a folder, in bounded micro-batches."""
    files.make_folder(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        .load(folder)
        .select("path")
    )


def with_header(exports: DataFrame) -> DataFrame:
    """Add `header` (the cells of each file's first row) and `lacking` (missing required columns).

    A file missing a required column is rejected, since it cannot produce a valid record.
    """
    return _parse_header(
        exports.selectExpr("*", f"{first_row(_DECODED_TEXT_EXPR)} AS header_row")
    )


def report_rejected_files(exports: DataFrame) -> DataFrame:
    """Write and return a report of rejected files and their missing required columns."""
    checked_df = with_header(exports).select(
        "file_id", "file_name", expand_once(F.struct("lacking"))
    )
    rejected_df, get_count = observe_count(checked_df.filter("size(lacking) > 0"))
    path = scratch_path(exports.sparkSession, "refused-files")
    report_df = write_parquet_table(rejected_df, path)
    if get_count():
        log.warning("%d files are refused; they are listed in %s", get_count(), path)
    return report_df


def _parse_files(
    files_df: DataFrame, header_rows: DataFrame, rows: DataFrame
) -> DataFrame:
    """Build export rows from `headers_and_rows` output for `files_df` (`file_id`, `file_name`)."""
    headers = files_df.join(header_rows, "file_name", "left").selectExpr(
        *files_df.columns, "coalesce(raw_row, '') AS header_row"
    )
    layouts = LookupTable(_resolve_column_layouts(_parse_header(headers)), "file_name")

    headerless_df = layouts.rows.filter("width = 0").withColumn("row_no", F.lit(0))
    return _parse_rows(
        layouts.join(rows).unionByName(headerless_df, allowMissingColumns=True)
    )


def _parse_header(exports: DataFrame) -> DataFrame:
    cells_expr = f"transform({split_cells('header_row')}, cell -> {unquote('cell')})"
    header_expr = f"if(header_row = '', array(), {cells_expr}) AS header"
    missing = F.array_except(F.lit(REQUIRED_HEADERS), "header")
    return exports.selectExpr("* EXCEPT (header_row)", header_expr).withColumn(
        "lacking", missing
    )


def _resolve_column_layouts(headers: DataFrame) -> DataFrame:
    """Replace each header with its field positions, column count and `refused` flag."""
    positions = (
        f"int(array_position(header, '{name}')) - 1" for name in CSV_HEADERS.values()
    )
    return headers.selectExpr(
        "* EXCEPT (header, lacking)",
        "size(lacking) > 0 AS refused",
        "size(header) AS width",
        f"array({', '.join(positions)}) AS positions",
    )


def _parse_rows(rows: DataFrame) -> DataFrame:
    """Parse each `raw_row` into an export row using its file's column layout."""
    split_df = rows.filter("refused OR row_no > 0").selectExpr(
        "*", f"if(refused, array(), {split_cells('raw_row')}) AS cells"
    )
    projected_df = split_df.selectExpr(
        "file_id",
        "file_name",
        "bigint(coalesce(row_no, 0)) AS row_no",
        "raw_row",
        "refused",
        "size(cells) > width AS overlong",
        *(
            f"get(cells, positions[{index}]) AS {name}"
            for index, name in enumerate(FIELDS)
        ),
    )
    cells = (
        f"""if(overlong OR {n} IN ('', '""'), NULL, {unquote(n)}) AS {n}"""
        for n in FIELDS
    )
    metadata_columns = [name for name in projected_df.columns if name not in FIELDS]
    return projected_df.select(
        *metadata_columns, expand_once(F.struct(*map(F.expr, cells)))
    )
