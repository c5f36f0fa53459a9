"""Table maintenance jobs. Those that modify a table operate on a copy of the landed lines.

Each table is written to `output`, which must not exist yet, or to scratch space by default.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.ingest.records import normalize
from tillflow.maintenance import compaction, corrections, dates, duplicates, retention
from tillflow.maintenance.csv_export import export_by_month
from tillflow.maintenance.daily_totals import DailyTotals, filter_new_invoices
from tillflow.maintenance.star_schema import SalesStarSchema
from tillflow.operators.staging import scratch_path, scratch_scope
from tillflow.plans.inputs import read_landed_lines, open_stored_topic
from tillflow.session import BALANCED_SCAN_SETTINGS, short_scans, with_defaults
from tillflow.sources.country_folder import (
    count_committed_rows,
    read_country_folder,
    restore_empty_country,
    write_country_folder,
)
from tillflow.sources.tables import read_table
from tillflow.sources.versioned_table import BatchId, VersionedTable

RETENTION_CUTOFF = datetime(2023, 4, 1)


def verify_output_row_count(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the lines by country, then report and return the row count from the output alone."""
    path = output or scratch_path(spark, "lines")
    write_country_folder(read_landed_lines(spark, data_dir), path)
    row_count = F.lit(count_committed_rows(spark, path)).cast("bigint")
    return spark.range(1, numPartitions=1).select(row_count.alias("row_count"))


def read_country_partitions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the lines partitioned by country and read back all but the largest partition."""
    lines = read_landed_lines(spark, data_dir)
    path = output or scratch_path(spark, "lines")
    write_country_folder(lines, path)
    countries_by_size = sorted(
        (-row_count, country)
        for country, row_count in lines.groupBy("country").count().collect()
    )
    return read_country_folder(
        spark, path, countries=[country for _, country in countries_by_size[1:]]
    )


def dedupe_landed_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the deduplicated records and return them with their occurrence counts."""
    path = output or scratch_path(spark, "distinct-lines")
    duplicates.write_deduplicated(read_landed_lines(spark, data_dir), path)
    return restore_empty_country(
        read_country_folder(spark, path, duplicates.COUNTED_RECORD_SCHEMA)
    )


def compact_country_partitions(
    spark: SparkSession, data_dir: str, *, appends: int = 8, output: str | None = None
) -> DataFrame:
    """Write the lines in several appends, compact the files, and return per-country statistics."""
    lines = read_landed_lines(spark, data_dir)
    fragmented_path = scratch_path(spark, "fragmented")
    compacted_path = output or scratch_path(spark, "compacted")
    bucket = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(appends)
    )
    with scratch_scope(spark), with_defaults(
        spark, BALANCED_SCAN_SETTINGS
    ), short_scans(spark):
        staging_path = scratch_path(spark, "turns")
        bucketed_lines = lines.withColumn("turn", bucket)
        bucketed_lines.write.partitionBy("turn").parquet(staging_path)
        bucketed_lines = spark.read.schema(bucketed_lines.schema).parquet(staging_path)
        for bucket_id in range(appends):
            batch = bucketed_lines.filter(F.col("turn") == bucket_id).drop("turn")
            write_country_folder(batch, fragmented_path, append=True, rebalance=False)
    compaction.compact_folder(spark, fragmented_path, compacted_path)
    return compaction.compare_folders(spark, fragmented_path, compacted_path)


def upsert_corrected_invoices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert a later export into the stored lines and return the table with each row's origin."""
    table = _create_lines_table(spark, data_dir, output)
    export = read_table(spark, data_dir, "csv_rows")
    origins = corrections.upsert_invoices(
        table, export, scratch_path(spark, "not-applied")
    )
    return corrections.with_origin(table.read(), origins)


def append_unlanded_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append the topic records missing from the stored lines and return the appended records."""
    table = _create_lines_table(spark, data_dir, output)
    messages = open_stored_topic(data_dir).read(spark)
    return corrections.append_missing_records(
        table, messages, scratch_path(spark, "malformed")
    )


def anonymize_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = RETENTION_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Anonymize the stored lines of customers inactive since `cutoff` and return the table."""
    table = _create_lines_table(spark, data_dir, output)
    retention.erase_lapsed_customers(table, cutoff)
    return retention.with_erased_flag(table.read())


def refresh_daily_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the lines by day, merge in an export's new invoices, and return the totals."""
    lines = read_landed_lines(spark, data_dir)
    export = read_table(spark, data_dir, "csv_rows")
    summary = DailyTotals(spark, output or scratch_path(spark, "daily-totals"))
    summary.add(lines, name="landed lines")
    return summary.read_with_action(
        summary.add(filter_new_invoices(normalize(export), lines))
    )


def recover_invoice_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an invoice time for each landed line with an invalid date."""
    return dates.infer_invoice_times(read_landed_lines(spark, data_dir))


def load_sales_star_schema(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the lines and then an export into the star schema, and return the fact table."""
    star_schema = SalesStarSchema(spark, output or scratch_path(spark, "sales-star"))
    star_schema.load(read_landed_lines(spark, data_dir), load_no=1)
    star_schema.load_export(read_table(spark, data_dir, "csv_rows"), load_no=2)
    return star_schema.read()


def export_landed_to_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the lines as monthly CSV exports, and return them as the producer would read them."""
    path = output or f"{scratch_path(spark, 'exports')}/csv"
    return export_by_month(read_landed_lines(spark, data_dir), path)


def _create_lines_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> VersionedTable:
    table = VersionedTable(spark, output or scratch_path(spark, "lines"))
    with with_defaults(spark, BALANCED_SCAN_SETTINGS), short_scans(spark):
        table.commit(
            read_landed_lines(spark, data_dir),
            batch=BatchId("landed lines"),
            rebalance=False,
        )
    return table
