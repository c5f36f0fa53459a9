"""Input readers and output path helpers shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.staging import scratch_path
from tillflow.sources import files
from tillflow.sources.exports import export_rows
from tillflow.sources.tables import read_table, table_path
from tillflow.sources.topics import FolderTopic


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_stored_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all stored CSV exports."""
    return export_rows(read_table(spark, data_dir, "csv_files"))


def open_stored_topic(data_dir: str) -> FolderTopic:
    """Open the stored message log as a topic without copying it."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def new_topic(spark: SparkSession, output: str | None = None) -> FolderTopic:
    """Return an empty topic at `output`, which must not exist yet (default: scratch space)."""
    return FolderTopic(new_path(spark, output, "topic"))


def new_path(spark: SparkSession, output: str | None, label: str) -> str:
    """Return `output` after checking that it does not exist, or a scratch path if it is unset."""
    if not output:
        return scratch_path(spark, label)
    files.require_absent(spark, output)
    return output.rstrip("/")
