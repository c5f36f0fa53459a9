"""Compact the small files written by a stream into fewer, larger files."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import scratch_scope
from tillflow.session import BALANCED_SCAN_SETTINGS, short_scans, with_defaults
from tillflow.sources import files
from tillflow.sources.country_folder import read_country_folder, stored_schema
from tillflow.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 1_000_000

# Each unshuffled partition adds a union branch to the query plan.
_MAX_UNSHUFFLED_PARTITIONS = 64


class CompactionError(RuntimeError):
    """The compacted files failed row count validation and were not published."""


def compact_folder(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write a compacted copy of a country folder and publish it to `target` after validation.

    The source is not modified, because a stream's file metadata log must match its output folder.
    """
    files.require_absent(spark, target)
    staging_path = files.staging_path(target)
    schema = stored_schema(spark, source)
    with scratch_scope(spark), with_defaults(
        spark, BALANCED_SCAN_SETTINGS
    ), short_scans(spark):
        plan = _CompactionPlan(
            read_country_folder(spark, source, schema), "country", max_rows_per_file
        )
        writer = plan.rows.write.option("maxRecordsPerFile", max_rows_per_file)
        writer.partitionBy("country").parquet(staging_path)
        plan.check(read_country_folder(spark, staging_path, schema))
    files.publish(spark, staging_path, target)
    log.info("compacted %s into %s", source, target)


def compact_table(
    table: VersionedTable,
    partitions: Iterable | None = None,
    *,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Compact a table or selected partitions, committing atomically after validating row counts."""
    old_folders = table.folders(partitions)
    if not old_folders:
        return
    spark = table.spark
    with scratch_scope(spark), with_defaults(
        spark, BALANCED_SCAN_SETTINGS
    ), short_scans(spark):
        plan = _CompactionPlan(
            table.read_folders(old_folders), table.partition_by, max_rows_per_file
        )
        table.commit(
            plan.rows,
            drop=old_folders,
            rebalance=False,
            max_rows_per_file=max_rows_per_file,
            check=plan.check,
        )


def compare_folders(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Return per-country row, quantity and invoice totals for `target`, and file counts for both."""
    file_name = F.col("_metadata.file_name").alias("file")
    source_files = (
        read_country_folder(spark, source).select("country", file_name).distinct()
    )
    lines = read_country_folder(spark, target)
    target_file_stats = lines.groupBy("country", file_name).agg(
        F.count("*").alias("rows"), F.sum("quantity").alias("quantity")
    )
    invoice_counts = lines.groupBy("country").agg(
        F.count_distinct("invoice_no").alias("invoices")
    )
    return (
        target_file_stats.unionByName(
            source_files.toDF("country", "old_file"), allowMissingColumns=True
        )
        .unionByName(invoice_counts, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("quantity").alias("quantity_total"),
            F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
            F.count("old_file").alias("files_before"),
            F.count("file").alias("files_after"),
        )
    )


class _CompactionPlan:
    """Split each partition into as few buckets as the file size limit allows, one per task.

    The largest partitions are coalesced to avoid a shuffle. In the others, rows are bucketed by a
    hash of their source file and row index, which distributes even duplicate rows and is
    deterministic across task retries. An oversized bucket produces an additional file.
    """

    def __init__(
        self, source_df: DataFrame, partition_by: str | None, max_rows_per_file: int
    ):
        self._partition = F.expr(
            f"coalesce(string({partition_by or 'NULL'}), '') AS _partition"
        )
        num_buckets = F.ceil(F.col("_rows") / max_rows_per_file)
        offset = (
            F.sum(num_buckets).over(Window.orderBy("_rows", F.desc("_partition")))
            - num_buckets
        )
        counts = self._counted(source_df).withColumn("_first_share", offset)
        self._counts = LookupTable(counts, "_partition", shares=F.sum(num_buckets))

        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
            "_place"
        )
        multi_file_df = self._counts.rows.filter(num_buckets > 1).orderBy(
            F.desc("_rows"), "_partition"
        )
        largest = dict(
            multi_file_df.select("_partition", num_buckets).take(
                _MAX_UNSHUFFLED_PARTITIONS
            )
        )
        hashed_df = source_df.select("*", self._partition, position_hash)
        shuffle_df = self._counts.join(
            hashed_df.filter(~F.col("_partition").isin(list(largest)))
        )
        bucket_id = (F.col("_first_share") + F.pmod("_place", num_buckets)).cast("int")
        num_tasks = max(
            1, (self._counts.measured["shares"] or 0) - sum(largest.values())
        )
        self.rows = shuffle_df.repartitionById(num_tasks, bucket_id).select(
            *source_df.columns
        )
        for partition, bucket_count in largest.items():
            partition_df = hashed_df.filter(F.col("_partition") == partition).select(
                *source_df.columns
            )
            self.rows = self.rows.union(partition_df.coalesce(bucket_count))

    def check(self, compacted_df: DataFrame) -> None:
        """Raise `CompactionError` if any partition's row count has changed."""
        negated_counts = self._counts.rows.select("_partition", -F.col("_rows"))
        diffs = (
            self._counted(compacted_df)
            .union(negated_counts)
            .groupBy("_partition")
            .sum("_rows")
        )
        mismatch = (
            diffs.toDF("partition", "difference").filter("difference != 0").first()
        )
        if mismatch:
            raise CompactionError(
                f"{mismatch.partition!r} is off by {mismatch.difference} rows"
            )

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._partition).agg(F.count("*").alias("_rows"))
