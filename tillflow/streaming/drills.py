"""Simulate crashes and backlogs on a copy of a topic, using the real storage backend."""

import math
import time
from collections.abc import Callable
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.sources import files
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.job import StreamingJob

_MESSAGES_PER_FILE = 100_000


def split_into_batches(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages into batches of similar size, preserving each partition's offset order."""
    # The fractional tiebreaker lets a boundary fall between equal offsets of different partitions.
    sort_key = F.expr("msg_offset + 1D / (abs(partition_id) + 2)")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = messages.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, 0.001
    )
    bounds = [-math.inf, *(quantiles or probabilities), math.inf]
    return [
        messages.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]


def queue_as_backlog(messages: DataFrame, topic: FolderTopic, num_batches: int) -> int:
    """Populate an empty topic so a consumer reads it in offset order over `num_batches` batches.

    Returns the number of messages.
    """
    spark = messages.sparkSession
    message_count = messages.count()
    topic.max_files_per_batch = max(
        1, math.ceil(message_count / num_batches / _MESSAGES_PER_FILE)
    )
    num_files = num_batches * topic.max_files_per_batch
    topic.append(messages.repartitionByRange(num_files, "msg_offset", "partition_id"))
    # File names follow the offset ranges, but the file source orders files by modification time.
    base_mtime_ms = int(1000 * time.time()) - num_files
    for i, path in enumerate(sorted(files.glob_paths(spark, topic.path, "part-*"))):
        files.set_modification_time(spark, path, base_mtime_ms + i)
    return message_count


def crash_before_commit(
    job: StreamingJob, label: str, publish_input: Callable[[], None]
) -> int:
    """Fail a running job after it writes a batch to output `label` but before it commits.

    Blocks the path of the next commit log entry, calls `publish_input` to trigger that batch, and
    unblocks the path once the job has failed. Returns the batch ID.
    """
    spark = job.spark
    commits_path = f"{job.checkpoint}/{label}/commits"
    blocked_paths = files.OwnedPaths(spark)
    try:
        job.catch_up()
        batch_id = files.max_entry_number(spark, commits_path) + 1
        files.make_folder(spark, blocked_paths.claim(f"{commits_path}/{batch_id}"))
        publish_input()
        try:
            job.catch_up()
        except StreamingQueryException:
            return batch_id
        raise RuntimeError("the delivery started no batch, so the job did not crash")
    finally:
        job.stop()
        blocked_paths.remove_all()
