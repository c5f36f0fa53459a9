"""Erase the IDs of customers who have been inactive beyond the retention period."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import timestamp_ntz_literal
from tillflow.functions.lines import has_customer
from tillflow.operators.lines import filter_valid_dates
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import scratch_scope
from tillflow.session import BALANCED_SCAN_SETTINGS, with_defaults
from tillflow.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)


class IncompleteErasureError(RuntimeError):
    """Customer IDs were erased from the table but may remain in superseded `folders` on disk."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["delete these superseded folders, then run again:", *folders])
        )
        self.folders = folders


def find_lapsed_customers(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return customers whose latest dated line, of any type, is before `cutoff`."""
    by_customer = filter_valid_dates(lines.filter(has_customer())).groupBy(
        "customer_id"
    )
    last_activity = by_customer.agg(F.max("invoice_time").alias("last_active"))
    return last_activity.filter(
        F.col("last_active") < timestamp_ntz_literal(cutoff)
    ).select("customer_id")


def erase_lapsed_customers(table: VersionedTable, cutoff: datetime) -> int:
    """Set `customer_id` to null and `erased` to true on all lines of lapsed customers.

    Only affected folders are rewritten. Returns the number of erased customers only if no
    superseded folders remain on disk. The job vacuums those written by this run but is not allowed
    to delete older ones, so it raises `IncompleteErasureError` listing them for the table's owner.
    """
    with scratch_scope(table.spark), with_defaults(table.spark, BALANCED_SCAN_SETTINGS):
        lapsed_df = find_lapsed_customers(table.read(), cutoff).withColumn(
            "lapsed", F.lit(True)
        )
        lapsed_lookup = LookupTable(lapsed_df, "customer_id")
        if lapsed_lookup.row_count:
            affected_folders = table.folders_of(table.locate(lapsed_lookup))
            updates = {
                "customer_id": F.when(F.col("lapsed").isNull(), F.col("customer_id")),
                "erased": F.coalesce("lapsed", "erased"),
            }
            lines = lapsed_lookup.join(
                with_erased_flag(table.read_folders(affected_folders)), "left"
            )
            table.commit(
                lines.withColumns(updates).drop("lapsed"),
                drop=affected_folders,
                rebalance=False,
            )
    table.vacuum()
    log.info("erased %d customers from %s", lapsed_lookup.row_count, table.path)
    if stale_folders := table.unused_folders():
        raise IncompleteErasureError(stale_folders)
    return lapsed_lookup.row_count


def with_erased_flag(lines: DataFrame) -> DataFrame:
    """Add or fill the `erased` flag, defaulting to false for files no erasure has rewritten."""
    if "erased" not in lines.columns:
        return lines.withColumn("erased", F.lit(False))
    return lines.fillna(False, ["erased"])
