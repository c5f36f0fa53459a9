"""Readers for the shop's Parquet tables, each stored at `<folder>/<name>.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.schema import (
    EXPORT_FILE_SCHEMA,
    EXPORT_ROW_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
    RECORD_SCHEMA,
)
from tillflow.sources import files

TABLE_SCHEMAS = {
    "csv_files": EXPORT_FILE_SCHEMA,
    "csv_rows": EXPORT_ROW_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
    "invoice_lines": RECORD_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or the existing and future files in a folder."""
    if files.is_file(spark, path):
        # A file stream requires a folder or a glob, so express the single file as a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    else:
        files.make_folder(spark, path)
    return spark.readStream.schema(schema).options(**options).parquet(path)
