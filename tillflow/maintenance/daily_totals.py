"""Incrementally aggregate totals by day and country without rescanning earlier lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day, truncate_to_month
from tillflow.functions.lines import is_known, total_sales
from tillflow.operators.copies import content_fingerprint
from tillflow.operators.lines import filter_valid_dates
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tillflow.schema import FIELDS
from tillflow.sources.versioned_table import BatchId, VersionedTable

_GROUP_KEYS = ("invoice_day", "country")
_TOTAL_COLUMNS = ("line_count", "net_quantity", "sales_amount")


class DailyTotals:
    """The summary table at `path`. Each batch rewrites only the month partitions it affects."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, partition_by="invoice_month")

    def add(self, lines: DataFrame, name: str | None = None) -> str:
        """Merge a batch's lines with valid dates into the totals and return the batch name.

        A batch whose name was already applied is skipped. `name` defaults to a content fingerprint.
        """
        with scratch_scope(self._table.spark):
            if name is None:
                lines, metrics = materialize_with_metrics(
                    lines, "batch", content=content_fingerprint(*FIELDS)
                )
                name = f"content {metrics['content']}"
            totals = _summarize(lines, name)
            if self._table.exists():
                totals = materialize(totals, "batch-totals")
            self._table.merge(totals, _merge_totals, batch=BatchId(name))
        return name

    def read(self) -> DataFrame:
        """Return `line_count`, `net_quantity` and `sales_amount` per `invoice_day` and `country`."""
        return self._table.read().select(*_GROUP_KEYS, *_TOTAL_COLUMNS)

    def read_with_action(self, latest_batch: str) -> DataFrame:
        """Return the summary with the latest batch's `merge_action` for each row."""
        action = (
            F.when(F.col("created_by") == latest_batch, "inserted")
            .when(F.col("updated_by") == latest_batch, "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *_GROUP_KEYS, *_TOTAL_COLUMNS, action.alias("merge_action")
        )


def filter_new_invoices(records: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Return records with a known invoice number that is not in `existing_lines`.

    The batch's invoice numbers form the lookup side of the join, so the much larger
    `existing_lines` is only scanned.
    """
    batch_df = materialize(
        records.filter(is_known("invoice_no")).select(*FIELDS), "batch"
    )
    batch_invoices = LookupTable(batch_df.select("invoice_no").distinct(), "invoice_no")
    existing_invoices = batch_invoices.join(
        existing_lines.select("invoice_no"), "left_semi"
    ).distinct()
    return LookupTable(existing_invoices, "invoice_no").join(batch_df, "left_anti")


def _summarize(lines: DataFrame, batch_name: str) -> DataFrame:
    totals = (
        filter_valid_dates(lines)
        .groupBy(truncate_to_day("invoice_time").alias("invoice_day"), "country")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("net_quantity"),
            total_sales().alias("sales_amount"),
        )
    )
    batch_col = F.lit(batch_name)
    return totals.withColumns(
        {
            "invoice_month": truncate_to_month("invoice_day"),
            "created_by": batch_col,
            "updated_by": batch_col,
        }
    )


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    combined_df = stored.withColumn("age", F.lit(1)).unionByName(
        new.withColumn("age", F.lit(0))
    )
    return combined_df.groupBy("invoice_month", *_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        F.max_by("created_by", "age").alias("created_by"),
        F.min_by("updated_by", "age").alias("updated_by"),
    )
