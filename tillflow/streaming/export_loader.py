"""Incrementally load CSV exports, deduplicating files by content."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.ingest.producer import (
    QUARANTINE_COLUMNS,
    REFUSED_FILE,
    is_accepted,
    load_rows,
)
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize
from tillflow.schema import EXPORT_FILE_SCHEMA, FIELDS
from tillflow.sources.exports import ExportFileBatch, export_rows
from tillflow.sources.versioned_table import BatchId
from tillflow.streaming.live_table import LiveTable


class ExportLoader(LiveTable):
    """Loads a stream of export files into records, quarantine and ledger tables.

    Duplicate files are detected by the SHA-256 of their bytes, regardless of file name.
    """

    name = "export_loader"
    input_schema = EXPORT_FILE_SCHEMA

    def read(self) -> DataFrame:
        """Return the ledger: one row per content hash, with its delivery count and load results."""
        return _merge_ledger_entries(self._rows_of(self._ledger)).drop("digest")

    def read_records(self) -> DataFrame:
        """Return the loaded records."""
        return self._rows_of(self._records)

    def read_quarantine(self) -> DataFrame:
        """Return all rows from rejected files and the invalid rows from accepted files."""
        return self._rows_of(self._quarantine)

    def _declare_tables(self) -> None:
        self._records = self._table("records", "country")
        self._quarantine = self._table("quarantine", None)
        self._ledger = self._table("ledger", None, _merge_ledger_entries)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("digest", F.sha2("file_bytes", 256))

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._load(batch_df, export_rows, batch_id)

    def _load(
        self,
        deliveries: DataFrame,
        extract_rows: Callable[[DataFrame], DataFrame],
        batch_id: BatchId,
    ) -> None:
        distinct_files = deliveries.groupBy("digest").agg(
            F.min("file_id").alias("file_id"),
            F.count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        new_files = distinct_files
        if self._ledger.exists():
            digests = LookupTable(distinct_files.select("digest"), "digest")
            known_digests = digests.join(
                self._ledger.read().select("digest"), "left_semi"
            )
            new_files = distinct_files.join(known_digests, "digest", "left_anti")
        files_to_load = LookupTable(new_files.select("file_id"), "file_id").join(
            deliveries, "left_semi"
        )

        loaded_df = materialize(load_rows(extract_rows(files_to_load)), "export-rows")
        self._records.commit(
            loaded_df.filter(is_accepted()).select(*FIELDS), batch=batch_id
        )
        rejected_df = loaded_df.filter(~is_accepted()).select(*QUARANTINE_COLUMNS)
        self._quarantine.commit(rejected_df, batch=batch_id)

        is_file_refused = F.col("reason").eqNullSafe(REFUSED_FILE)
        load_stats = loaded_df.groupBy("file_id").agg(
            F.max(is_file_refused).alias("refused"),
            F.count_if(is_accepted()).alias("rows_loaded"),
            F.count_if(~is_accepted() & ~is_file_refused).alias("rows_rejected"),
        )
        entries = (
            distinct_files.join(load_stats, "file_id", "left").fillna(0).fillna(False)
        )
        self._ledger.commit(entries, batch=batch_id)


class FolderLoader(ExportLoader):
    """An `ExportLoader` that consumes paths from `stream_exports` and supports files of any size.

    Duplicate files are detected by file size and a hash of the numbered rows, which can be
    computed in parallel across tasks.
    """

    name = "folder_loader"
    input_schema = StructType().add("path", "string")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        file_batch = ExportFileBatch(batch_df)
        self._load(file_batch.deliveries, file_batch.export_rows, batch_id)


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("digest").agg(
        F.min("file_id").alias("file_id"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        *(
            F.max(name).alias(name)
            for name in ("refused", "rows_loaded", "rows_rejected")
        ),
    )
