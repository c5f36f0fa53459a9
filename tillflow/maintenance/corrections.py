"""Reconcile the landed table with a later export or with the topic."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.cells import is_missing
from tillflow.ingest.messages import MALFORMED, OK, decode
from tillflow.ingest.records import validate_cells, format_validation_errors
from tillflow.operators.copies import repeat_rows
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize, materialize_with_metrics
from tillflow.schema import FIELDS
from tillflow.session import BALANCED_SCAN_SETTINGS, short_scans, with_defaults
from tillflow.sources.country_folder import restore_empty_country
from tillflow.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"


def upsert_invoices(
    table: VersionedTable, export: DataFrame, quarantine_path: str
) -> LookupTable:
    """Upsert an export's invoices, replacing existing ones in full and inserting new ones.

    An invoice with any rejected row is skipped, so a partial invoice never replaces a complete one.
    Its rows, and rows without an invoice number, are appended to `quarantine_path`. Only folders
    containing a replaced invoice are rewritten, and a rerun leaves the table's records unchanged.
    Returns each upserted `invoice_no` with its `origin`, either `replaced` or `inserted`.
    """
    validated_df = validate_cells(export).withColumn(
        "faults", format_validation_errors()
    )
    validated_df = materialize(validated_df, "typed-export")
    is_key_missing = F.expr(is_missing("invoice_no"))
    flags = (
        validated_df.filter(~is_key_missing)
        .groupBy("invoice_no")
        .agg(F.max("rejected").alias("faulty"))
    )
    valid_invoices = LookupTable(
        flags.filter("NOT faulty").select("invoice_no"), "invoice_no"
    )

    reason = (
        F.when(F.col("rejected"), F.col("faults"))
        .when(is_key_missing, "invoice_no missing")
        .otherwise("invoice has a rejected row")
    )
    rejected_df = valid_invoices.join(validated_df, "left_anti").select(
        *export.columns, reason.alias("reason")
    )
    rejected_df.write.parquet(quarantine_path, mode="append")

    with with_defaults(table.spark, BALANCED_SCAN_SETTINGS), short_scans(table.spark):
        matched_df = materialize(table.locate(valid_invoices), "restated")
        records = valid_invoices.join(validated_df, "left_semi").select("record.*")
        table.replace(valid_invoices, records, found=matched_df)
    replaced_df = matched_df.select(
        "invoice_no", F.lit(REPLACED).alias("origin")
    ).distinct()
    origins = valid_invoices.rows.join(replaced_df, "invoice_no", "left").fillna(
        INSERTED, ["origin"]
    )
    return LookupTable(origins, "invoice_no")


def with_origin(lines: DataFrame, origins: LookupTable) -> DataFrame:
    """Add `origin`, the `upsert_invoices` action for each line's invoice, defaulting to `kept`."""
    joined_df = origins.join_sparse(lines, "left")
    return joined_df.select(
        *lines.columns, F.coalesce("origin", F.lit(KEPT)).alias("origin")
    )


def append_missing_records(
    table: VersionedTable, messages: DataFrame, quarantine_path: str
) -> DataFrame:
    """Backfill topic records that are missing from the table after a lost checkpoint.

    Lines have no unique key, so each record's occurrence counts in the topic and the table are
    compared and the missing copies are appended. Malformed messages are appended to
    `quarantine_path`. Returns the appended rows; a rerun returns none.
    """
    is_malformed = F.col("status") == MALFORMED
    decoded_df = decode(messages).withColumn(
        "msg_value", F.when(is_malformed, F.col("msg_value"))
    )
    decoded_df = materialize(decoded_df, "decoded")
    decoded_df.filter(is_malformed).select(*messages.columns).write.parquet(
        quarantine_path, mode="append"
    )

    topic_df = decoded_df.filter(F.col("status") == OK).select(*FIELDS)
    invoices = LookupTable(topic_df.select("invoice_no").distinct(), "invoice_no")
    existing_df = restore_empty_country(
        invoices.join(table.read().select(*FIELDS), "left_semi")
    )
    count_diffs = (
        topic_df.withColumn("lacking", F.lit(1))
        .unionByName(existing_df.withColumn("lacking", F.lit(-1)))
        .groupBy(*FIELDS)
        .agg(F.sum("lacking").alias("lacking"))
    )
    missing_df, metrics = materialize_with_metrics(
        repeat_rows(count_diffs, "lacking"), "unlanded", rows=F.count("*")
    )
    if metrics["rows"]:
        table.commit(missing_df)
    log.info("appended %d rows to %s", metrics["rows"], table.path)
    return missing_df
