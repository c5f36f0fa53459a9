"""Helpers for inspecting Spark query plans and execution metrics."""

import contextlib
import io
import uuid
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextlib.contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the Spark jobs run inside the block.

    The yielded counter is populated only after the block exits. It holds shuffle
    write totals, output totals and the maximum task count of any stage.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first, so they may be missing.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["written_rows"] += stage.outputRecords()
        metrics["written_bytes"] += stage.outputBytes()
        metrics["tasks"] = max(metrics["tasks"], stage.numCompleteTasks())
