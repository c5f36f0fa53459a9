"""Result tables maintained incrementally from a stream, with support for arbitrarily late data.

A watermark bounds Spark's state by dropping late rows, and a single till with clock skew can
advance it past all other data. These jobs instead persist their state in tables partitioned by
time period. Each batch reads only the periods it affects and is append-only where possible.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.clock import time_bucket_index
from tillflow.operators.staging import (
    create_local_dataframe,
    scratch_path,
    scratch_scope,
)
from tillflow.schema import MESSAGE_SCHEMA
from tillflow.sources.versioned_table import BatchId, VersionedTable
from tillflow.streaming.job import Output, StreamingJob, start_job

REFRESH_INTERVAL_SECONDS = 60
RETAINED_VERSIONS = 10

_SOURCE = "stream"

# Merges the appended rows into one row per key.
MergeFunction = Callable[[DataFrame], DataFrame]


class LiveTable(ABC):
    """A result table stored under `path`, along with the state needed to update it incrementally.

    `period` is the time span of one storage partition. Batches read whole periods, so use a short
    one for high-volume topics. A table must always be opened with the period it was created with.
    """

    name: str
    input_schema = MESSAGE_SCHEMA
    output_mode = "append"
    period = timedelta(days=1)

    def __init__(
        self, spark: SparkSession, path: str, *, period: timedelta | None = None
    ):
        self.spark = spark
        self.path = path
        self.period = period or self.period
        self._period_column = f"period_{self.period // timedelta(seconds=1)}s"
        self._tables: dict[VersionedTable, MergeFunction | None] = {}
        self._declare_tables()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch; empty before the first batch."""

    @abstractmethod
    def _declare_tables(self) -> None:
        """Register the backing tables with `_table` and `_table_by_period`."""

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Commit one batch to every table.

        A table that is read as state must be committed after the tables that depend on it, so that
        a batch retried after a crash sees the same state as its first attempt.
        """

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        *,
        interval: float | None = REFRESH_INTERVAL_SECONDS,
        name: str | None = None,
    ) -> StreamingJob:
        """Start consuming `stream`, and return without blocking."""
        writer = self._prepare(stream).writeStream.outputMode(self.output_mode)
        last_batch_id = max(table.last_applied(_SOURCE) for table in self._tables)
        output = Output(
            "table", writer.foreachBatch(self._on_batch), self.path, last_batch_id
        )
        return start_job(
            self.spark,
            [output],
            name=name or self.name,
            checkpoint=checkpoint,
            interval=interval,
        )

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        """Stage the batch before applying it, so the topic is read and decoded only once."""
        batch_id = BatchId(_SOURCE, batch_number)
        with scratch_scope(self.spark):
            staging_path = scratch_path(self.spark, "batch")
            batch_df.write.parquet(staging_path)
            if not all(table.has_applied(batch_id) for table in self._tables):
                self._apply(
                    self.spark.read.schema(batch_df.schema).parquet(staging_path),
                    batch_id,
                )
        for table, merge_fn in self._tables.items():
            table.tidy(merge_fn)
            table.vacuum(keep_versions=RETAINED_VERSIONS)

    def _table(
        self, name: str, partition_by: str | None, merge_fn: MergeFunction | None = None
    ) -> VersionedTable:
        table = VersionedTable(self.spark, f"{self.path}/{name}", partition_by)
        self._tables[table] = merge_fn
        return table

    def _table_by_period(
        self, name: str, merge_fn: MergeFunction | None = None
    ) -> VersionedTable:
        return self._table(name, self._period_column, merge_fn)

    def _rows_of(
        self, table: VersionedTable, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist yet, infer its schema by running an empty batch."""
        if table.exists():
            return table.read(partitions)
        with scratch_scope(self.spark):
            temp_table = type(self)(
                self.spark, scratch_path(self.spark, self.name), period=self.period
            )
            empty_df = create_local_dataframe(self.spark, [], self.input_schema)
            temp_table._apply(temp_table._prepare(empty_df), BatchId(_SOURCE))
            return dict(zip(self._tables, temp_table._tables, strict=True))[
                table
            ].read_folders([])

    def _with_period(self, df: DataFrame, time_column: str) -> DataFrame:
        return df.withColumn(
            self._period_column, time_bucket_index(time_column, self.period)
        )

    def _periods_near(
        self,
        periods: Iterable[int],
        *,
        before: timedelta = timedelta(0),
        after: timedelta = timedelta(0),
    ) -> set[int]:
        """Expand `periods` to cover a lookback of `before` and a lookahead of `after`."""
        steps = range(
            -math.ceil(before / self.period), math.ceil(after / self.period) + 1
        )
        return {period + step for period in periods for step in steps}
