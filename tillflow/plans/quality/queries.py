"""Data quality checks for each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.ingest.records import normalize
from tillflow.operators.staging import scratch_path
from tillflow.plans.inputs import read_landed_lines, open_stored_topic
from tillflow.quality import exports, landed, topic
from tillflow.sources.tables import read_table


def quarantine_csv_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split an export into clean and quarantine tables, and return every invalid cell."""
    rows = read_table(spark, data_dir, "csv_rows")
    _, quarantined = exports.split_export(
        rows, output or scratch_path(spark, "checked-export")
    )
    return exports.find_invalid_cells(quarantined)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export's header with the expected header."""
    return exports.detect_header_drift(read_table(spark, data_dir, "csv_files"))


def profile_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: missing, distinct and numeric counts, max length and mode."""
    return exports.profile_columns(read_table(spark, data_dir, "csv_rows"))


def landed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the landed lines by country."""
    return landed.build_quality_report(read_landed_lines(spark, data_dir))


def reconcile_export_with_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each invoice in an export has landed with the same lines."""
    export = normalize(read_table(spark, data_dir, "csv_rows"))
    return landed.reconcile(export, read_landed_lines(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence, which suggest data loss."""
    return landed.find_invoice_number_gaps(read_landed_lines(spark, data_dir))


def double_booked_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders duplicated under a different invoice number within ten minutes."""
    return landed.find_duplicate_orders(read_landed_lines(spark, data_dir))


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the product's median, e.g. due to a misplaced decimal point."""
    return landed.find_price_outliers(read_landed_lines(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, offset gaps, incorrect keys and timestamp jumps of each topic partition."""
    return topic.audit_partitions(open_stored_topic(data_dir).read(spark))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topic.compute_consumer_lag(open_stored_topic(data_dir).read(spark), commits)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewind a consumer's offset, causing it to reprocess messages."""
    return topic.find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


def send_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between invoice time and send time by day."""
    return topic.summarize_send_delays(open_stored_topic(data_dir).read(spark))


def commit_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from message send to offset commit by consumer group and day."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topic.compute_commit_latency(
        open_stored_topic(data_dir).read(spark), commits
    )
