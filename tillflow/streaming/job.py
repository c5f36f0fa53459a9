"""Start, stop and resume checkpointed streaming jobs."""

import logging
import math
import threading
import time
import zlib
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.operators.running import (
    integer_block,
    running_sum,
    with_running_aggregates,
)
from tillflow.sources import files

log = logging.getLogger(__name__)

# Pass as a job's `interval` to process all currently available data and then stop.
AVAILABLE_NOW = None

STOP_GRACE_SECONDS = 30

_POLL_SECONDS = 0.1
_WATCH_SECONDS = 0.5


class CheckpointMismatchError(RuntimeError):
    """Raised when a checkpoint does not match its output, which would lose or duplicate rows."""


@dataclass(frozen=True)
class Output:
    """A job output: its stream writer, its path and the ID of the last batch written to it."""

    label: str
    writer: DataStreamWriter
    path: str
    last_batch: int
    table: str | None = None


class _BatchProgressTracker(threading.Thread):
    """Records each completed batch of a query, since Spark retains only the last 100 updates."""

    def __init__(
        self, spark: SparkSession, progress: str | None, after_batch: Callable | None
    ):
        super().__init__(daemon=True)
        self._spark = spark
        self._progress = progress
        self._after_batch = after_batch
        self._noted, self._seen = -1, None
        self.query: StreamingQuery | None = None
        self.error: Exception | None = None
        self.rows_read = 0

    def run(self) -> None:
        try:
            is_active, last_reported_id = True, None
            while is_active:
                with suppress(StreamingQueryException):
                    self.query.awaitTermination(_WATCH_SECONDS)
                is_active = self.query.isActive
                self._note_batches()
                if self._after_batch and (
                    last_reported_id != self._noted or not is_active
                ):
                    last_reported_id = self._noted
                    self._after_batch()
        except Exception as error:
            log.exception("the batches of %s can no longer be noted", self.query.name)
            self.error = error

    def _note_batches(self) -> None:
        last_progress = self.query.lastProgress
        if not last_progress or last_progress.timestamp == self._seen:
            return
        self._seen = last_progress.timestamp
        is_next_batch = (
            last_progress.batchId == self._noted + 1
            and "addBatch" in last_progress.durationMs
        )
        for batch_progress in (
            [last_progress] if is_next_batch else self.query.recentProgress
        ):
            if (
                batch_progress.batchId > self._noted
                and "addBatch" in batch_progress.durationMs
            ):
                self._noted = batch_progress.batchId
                self.rows_read += batch_progress.numInputRows
                if self._progress:
                    progress_file = f"{self._progress}/{self._noted}.json"
                    files.write_text(self._spark, progress_file, batch_progress.json)


@dataclass(frozen=True)
class StreamingJob:
    """A running job with one query per output. Its ID and name come from the first query."""

    spark: SparkSession
    checkpoint: str
    queries: Sequence[StreamingQuery]
    _watcher: _BatchProgressTracker

    @property
    def id(self) -> str:
        """The job ID, which is stable across restarts from a checkpoint or savepoint."""
        return self.queries[0].id

    @property
    def name(self) -> str:
        return self.queries[0].name

    def wait(self, timeout: float = math.inf) -> bool:
        """Wait for the job to terminate, or return False after `timeout` seconds.

        If one query fails, the others are stopped and its error is raised.
        """
        deadline = time.monotonic() + timeout
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                if self._watcher.error:
                    break
                if time.monotonic() >= deadline:
                    return False
            self._watcher.join()
            if self._watcher.error:
                raise self._watcher.error
        except BaseException:
            self.stop()
            raise
        return True

    def catch_up(self) -> None:
        """Block until all available input is committed. The job keeps running."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self, grace_seconds: float = STOP_GRACE_SECONDS) -> None:
        """Stop the job, waiting up to `grace_seconds` for in-flight batches to finish.

        The checkpoint is preserved, and an interrupted batch is reprocessed on restart.
        """
        deadline = time.monotonic() + grace_seconds
        for query in self.queries:
            batch_token = _batch_in_progress(query)
            while (
                batch_token
                and batch_token == _batch_in_progress(query)
                and time.monotonic() < deadline
            ):
                time.sleep(_POLL_SECONDS)
            query.stop()
        if self._watcher.is_alive():
            self._watcher.join()

    def stop_with_savepoint(self, savepoint: str) -> None:
        """Stop the job and copy its checkpoint to `savepoint`, which must not already exist."""
        files.require_absent(self.spark, savepoint)
        self.stop()
        files.copy_folder(self.spark, self.checkpoint, savepoint)
        log.info("job %s stopped with savepoint %s", self.id, savepoint)

    def rows_read(self) -> int:
        """Return the total input row count of the batches completed in this run."""
        return self._watcher.rows_read


def parquet_output(
    label: str,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table: str | None = None,
) -> Output:
    """Build an output that appends to Parquet exactly once; `table` is its catalog name."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    last_batch_id = _get_last_batch_id(df.sparkSession, f"{path}/_spark_metadata")
    return Output(label, writer.partitionBy(*partition_by), path, last_batch_id, table)


def start_job(
    spark: SparkSession,
    outputs: Sequence[Output],
    *,
    name: str,
    checkpoint: str,
    interval: float | None,
    progress: str | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingJob:
    """Start a job that triggers every `interval` seconds, and return without blocking.

    If an active query already uses `name`, a hash of the checkpoint path is appended. Progress for
    each batch of the first output is written to the `progress` directory. `after_batch` is called
    at startup, shortly after each batch and at termination; if it raises, the job fails.
    """
    if any(query.name == name for query in spark.streams.active):
        name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
    for output in outputs:
        _validate_checkpoint_matches_output(
            spark, f"{checkpoint}/{output.label}", output
        )
    if interval is AVAILABLE_NOW:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{int(interval * 1000)} milliseconds"}

    queries: list[StreamingQuery] = []
    tracker = _BatchProgressTracker(spark, progress, after_batch)
    job = StreamingJob(spark, checkpoint, queries, tracker)
    try:
        for output in outputs:
            writer = (
                output.writer.queryName(f"{name}_{output.label}" if queries else name)
                .option("checkpointLocation", f"{checkpoint}/{output.label}")
                .trigger(**trigger)
            )
            queries.append(
                writer.toTable(output.table) if output.table else writer.start()
            )
    except BaseException:
        job.stop()
        raise
    tracker.query = queries[0]
    tracker.start()
    log.info("started %s with id %s", name, job.id)
    return job


def restore_savepoint(spark: SparkSession, savepoint: str, checkpoint: str) -> None:
    """Initialize a new `checkpoint` from a savepoint, leaving the savepoint unmodified."""
    if not files.exists(spark, savepoint):
        raise FileNotFoundError(f"no savepoint at {savepoint}")
    files.copy_folder(spark, savepoint, checkpoint)


def read_batch_progress(
    spark: SparkSession, progress: str, initial_backlog: int
) -> DataFrame:
    """Return the row count, duration and remaining backlog of each batch recorded in `progress`."""
    files.make_folder(spark, progress)
    reader = spark.read.schema(
        "batchId bigint, numInputRows bigint, batchDuration bigint"
    )
    batches = reader.json(progress, pathGlobFilter="*.json").selectExpr(
        "batchId AS batch_id",
        "numInputRows AS input_rows",
        "greatest(batchDuration, 1) / 1000 AS duration_seconds",
        "input_rows / duration_seconds AS rows_per_second",
    )
    cumulative_df = with_running_aggregates(
        batches,
        by=[],
        order=["batch_id"],
        block=integer_block("batch_id"),
        read=running_sum("input_rows"),
    )
    backlog = initial_backlog - F.col("read") - F.col("input_rows")
    return cumulative_df.select(
        *batches.columns, backlog.alias("backlog_rows")
    ).orderBy("batch_id")


def _batch_in_progress(query: StreamingQuery) -> str | None:
    """Return a token that identifies the in-flight batch, or None between batches."""
    status = query.status
    if not (query.isActive and status["isTriggerActive"] and status["isDataAvailable"]):
        return None
    last_progress = query.lastProgress
    return last_progress.timestamp if last_progress else "first"


def _validate_checkpoint_matches_output(
    spark: SparkSession, checkpoint: str, output: Output
) -> None:
    """Reject a mismatched checkpoint, which would lose rows since sinks skip known batch IDs."""
    last_planned_id = _get_last_batch_id(spark, f"{checkpoint}/offsets")
    last_committed_id = _get_last_batch_id(spark, f"{checkpoint}/commits")
    if output.last_batch > last_planned_id:
        raise CheckpointMismatchError(
            f"{output.path} holds batches that {checkpoint} does not know;"
            " restore its checkpoint or write to a new output"
        )
    if output.last_batch < last_committed_id:
        raise CheckpointMismatchError(
            f"{checkpoint} has committed batches that {output.path} lacks;"
            " restore its output or use a new checkpoint"
        )


def _get_last_batch_id(spark: SparkSession, log_path: str) -> int:
    return files.max_entry_number(spark, log_path, suffix=".compact")
