"""Store a consumer's committed offsets in a table so its lag can be monitored externally."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.staging import create_local_dataframe
from tillflow.schema import OFFSET_COMMIT_SCHEMA
from tillflow.sources import files
from tillflow.sources.topics import Topic
from tillflow.sources.versioned_table import BatchId, VersionedTable

_RETAINED_VERSIONS = 100


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer group's `name` and the `path` of its own `schema.OFFSET_COMMIT_SCHEMA` table."""

    name: str
    path: str

    def commits(self, spark: SparkSession) -> DataFrame:
        """Return all offset commits, in the format `quality.topic.compute_consumer_lag` expects."""
        table = VersionedTable(spark, self.path, None)
        return (
            table.read()
            if table.exists()
            else create_local_dataframe(spark, [], OFFSET_COMMIT_SCHEMA)
        )


class OffsetRecorder:
    """Callback that records the offsets of the batches a query has committed since the last call.

    Offsets are read from the query's `checkpoint`. Spark commits a batch there only after writing
    its output, so offsets are never ahead of the output. Any missed in a crash are recorded later.
    """

    def __init__(
        self, spark: SparkSession, group: ConsumerGroup, topic: Topic, checkpoint: str
    ):
        self._name = group.name
        self._topic = topic
        self._checkpoint = checkpoint
        self._table = VersionedTable(spark, group.path, None)
        commits_df = group.commits(spark)
        self._next_id = commits_df.count()
        self._reached = dict(
            commits_df.groupBy("partition_id").max("next_offset").collect()
        )

    def __call__(self) -> None:
        spark = self._table.spark
        commits_path = f"{self._checkpoint}/commits"
        last_committed_id = files.max_entry_number(spark, commits_path)
        for batch_id in range(
            self._table.last_applied(self._name) + 1, last_committed_id + 1
        ):
            if files.is_file(spark, f"{commits_path}/{batch_id}"):
                self._store(
                    self._topic.positions_after(spark, self._checkpoint, batch_id),
                    batch_id,
                )

    def _store(self, offsets: dict[int, int], batch_id: int) -> None:
        # Keep offsets monotonic: a folder topic's files may arrive out of order, which is not a rewind.
        offsets = {
            partition: max(offset, self._reached.get(partition, offset))
            for partition, offset in offsets.items()
        }
        now = datetime.now(UTC).replace(tzinfo=None)
        indexed_positions = enumerate(sorted(offsets.items()), self._next_id)
        commits = [
            (commit_id, self._name, *position, now, False)
            for commit_id, position in indexed_positions
        ]
        commits_df = create_local_dataframe(
            self._table.spark, commits, OFFSET_COMMIT_SCHEMA
        ).coalesce(1)
        self._table.commit(
            commits_df, batch=BatchId(self._name, batch_id), rebalance=False
        )
        self._next_id += len(commits)
        self._reached |= offsets
        self._table.tidy()
        self._table.vacuum(_RETAINED_VERSIONS)
