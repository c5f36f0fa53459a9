"""A partitioned Parquet table with atomic commits.

Spark cannot atomically replace rows in a plain Parquet folder. Here each commit writes new folders,
one per partition, and then publishes a small manifest listing the folders in the new version. A job
that fails before publishing leaves the table unchanged. Only Spark manages the data files inside
the folders.

    <path>/_versions/<number>.json
    <path>/write=<id>/<partition column>=<value>/part-*.parquet

A table supports one writer at a time. An empty string in the partition column reads back as null.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.lookup import LookupTable
from tillflow.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_PREFIX = "write=w"

FOLDERS_PER_MERGE = 8
_SMALL_FOLDER_BYTES = 1 << 17
_LARGE_FOLDER_BYTES = 1 << 30


class BatchId(NamedTuple):
    """Idempotency key for a commit. Batch numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A table at `path`, created by its first commit. Small tables can use `partition_by=None`."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = "country"
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._partition_columns = [partition_by] if partition_by else []
        self._version = _Version()
        self._own = files.OwnedPaths(spark)
        self._superseded_in: dict[str, int] = {}
        if self.exists() and self._version.partition_by != partition_by:
            raise ValueError(f"{path} is partitioned by {self._version.partition_by}")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def last_applied(self, source: str) -> int:
        """Return the number of the last batch committed from `source`, or -1 if none."""
        return self._latest().applied.get(source, -1)

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether `batch` has already been committed. Always false for `None`."""
        return batch is not None and self.last_applied(batch.source) >= batch.number

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values in `rows`. One per folder fits on the driver."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """List the current data folders relative to `path`, optionally limited to `partitions`."""
        current_folders = self._latest().folders
        if partitions is None:
            return current_folders
        requested = {"" if value is None else str(value) for value in partitions}
        return [
            name
            for name in current_folders
            if _parse_partition_value(name) in requested
        ]

    def locate(
        self, keys: LookupTable, partitions: Iterable | None = None
    ) -> DataFrame:
        """Return the `keys` present in the table with their `file_path`. Reads only key columns."""
        if not keys.row_count or not self.folders(partitions):
            return keys.rows.select(*keys.keys, F.lit("").alias("file_path")).filter(
                "false"
            )
        existing_df = self.read(partitions).select(*keys.keys, "_metadata.file_path")
        return keys.join_sparse(existing_df, "left_semi").distinct()

    def folders_of(self, found: DataFrame) -> list[str]:
        """Return the data folders that contain the matches from `locate`."""
        parents_df = found.select(
            F.regexp_replace("file_path", "/[^/]*$", "")
        ).distinct()
        return [_relative(unquote(parent)) for (parent,) in parents_df.collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to `partitions`."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given data folders."""
        if self._version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(folders, StructType.fromJson(self._version.schema))

    def commit(
        self,
        rows: DataFrame,
        *,
        drop: Collection[str] = (),
        batch: BatchId | None = None,
        rebalance: bool = True,
        max_rows_per_file: int = 0,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically add `rows` and remove the folders in `drop` from the table.

        Rows already grouped by partition, such as those read from this table, need no `rebalance`.
        `check` validates the written rows before they become visible and may raise to abort.
        """
        if self.has_applied(batch):
            return
        base_version, dropped = self._latest(), set(drop)
        if not dropped.issubset(base_version.folders):
            raise RuntimeError(
                f"another writer has changed {self.path}; run the job again"
            )
        schema = _merge_schemas(base_version.schema, rows.schema.toNullable())
        new_folders = self._write(
            self._rebalanced(rows) if rebalance else rows, max_rows_per_file
        )
        if check:
            check(self._scan(new_folders, schema))

        new_version = _Version(
            number=base_version.number + 1,
            schema=schema.jsonValue(),
            partition_by=self.partition_by,
            folders=[name for name in base_version.folders if name not in dropped]
            + new_folders,
            applied=base_version.applied | dict([batch] if batch else []),
        )
        manifest_path = self._own.claim(
            f"{self.path}/{_version_file(new_version.number)}"
        )
        files.write_text(self.spark, manifest_path, json.dumps(asdict(new_version)))
        self._version = new_version
        for name in (*dropped, _version_file(base_version.number)):
            if self._own.owns(f"{self.path}/{name}"):
                self._superseded_in[f"{self.path}/{name}"] = new_version.number

    def overwrite(self, rows: DataFrame, *, batch: BatchId | None = None) -> None:
        """Replace the table's entire contents with `rows`."""
        self.commit(rows, drop=self.folders(), batch=batch)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        batch: BatchId | None = None,
    ) -> None:
        """Rewrite only the partitions present in `rows`, as `merge_fn(existing rows, rows)`."""
        if not self.exists():
            self.commit(rows, batch=batch)
        elif not self.has_applied(batch):
            affected = self.folders(self.partitions_of(rows))
            self.commit(
                merge_fn(self.read_folders(affected), rows), drop=affected, batch=batch
            )

    def replace(
        self,
        stale_keys: LookupTable,
        rows: DataFrame,
        *,
        partitions: Collection | None = None,
        found: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Delete rows matching `stale_keys` and insert `rows`, rewriting only affected folders.

        Pass `partitions` to narrow the key lookup, or a `locate` result as `found` to skip it.
        """
        affected = self.folders_of(
            self.locate(stale_keys, partitions) if found is None else found
        )
        retained_df = stale_keys.join_sparse(self.read_folders(affected), "left_anti")
        merged_df = self._rebalanced(rows).unionByName(
            retained_df, allowMissingColumns=True
        )
        self.commit(merged_df, drop=affected, batch=batch, rebalance=False)

    def tidy(self, reduce_fn: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact similarly sized folders once a partition has many, applying `reduce_fn` if given.

        Size-tiered compaction rewrites each row only a few times, however many appends follow it.
        """
        candidates = _find_merge_candidates(self.folders(), _parse_partition_value)
        sizes = {
            name: files.size(self.spark, f"{self.path}/{name}") for name in candidates
        }

        def get_size_tier(name: str) -> tuple[str, int]:
            units = sizes[name] // _SMALL_FOLDER_BYTES + 1
            return _parse_partition_value(name), int(math.log(units, FOLDERS_PER_MERGE))

        eligible = [
            name
            for name in candidates
            if reduce_fn or sizes[name] < _LARGE_FOLDER_BYTES
        ]
        if to_compact := _find_merge_candidates(eligible, get_size_tier):
            rows = self.read_folders(to_compact)
            self.commit(reduce_fn(rows) if reduce_fn else rows, drop=to_compact)

    def vacuum(self, keep_versions: int = 1) -> None:
        """Delete paths written by this instance that the last `keep_versions` no longer use."""
        oldest_retained = self._version.number - keep_versions + 1
        for path, version in list(self._superseded_in.items()):
            if version <= oldest_retained:
                self._own.remove(path)
                del self._superseded_in[path]
                parent = path.rpartition("/")[0]
                if self._own.owns(parent) and not files.glob_paths(
                    self.spark, parent, "*=*"
                ):
                    self._own.remove(parent)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders on disk for the table's owner to clean up."""
        unused = set(self._folders_below(f"{_WRITE_PREFIX}*")).difference(
            self.folders()
        )
        temp_folders = files.glob_paths(
            self.spark, self.path, f"{_WRITE_PREFIX}*/_temporary"
        )
        unused.update(map(_relative, temp_folders))
        return [f"{self.path}/{name}" for name in sorted(unused)]

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so a small partition gets one file and a skewed one is split across tasks."""
        return rows.hint("rebalance", *self._partition_columns)

    def _write(self, rows: DataFrame, max_rows_per_file: int) -> list[str]:
        folder = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        path = self._own.claim(f"{self.path}/{folder}")
        writer = rows.write.option("maxRecordsPerFile", max_rows_per_file)
        writer.partitionBy(*self._partition_columns).parquet(path)
        return self._folders_below(folder)

    def _folders_below(self, folder: str) -> list[str]:
        pattern = f"{folder}/*=*" if self.partition_by else folder
        return [
            _relative(path) for path in files.glob_paths(self.spark, self.path, pattern)
        ]

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(1).select(*nulls).filter("false")
        paths = (files.escape_pattern(f"{self.path}/{name}") for name in folders)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _latest(self) -> _Version:
        version = files.max_entry_number(
            self.spark, f"{self.path}/_versions", suffix=".json"
        )
        if version > self._version.number:
            manifest_json = files.read_text(
                self.spark, f"{self.path}/{_version_file(version)}"
            )
            self._version = _Version(**json.loads(manifest_json))
        return self._version


def _version_file(version: int) -> str:
    return f"_versions/{version}.json"


def _relative(path: str) -> str:
    return path[path.rindex(f"/{_WRITE_PREFIX}") + 1 :]


def _parse_partition_value(folder: str) -> str:
    value = folder.partition("/")[2].partition("=")[2]
    return "" if value == _NULL_PARTITION else unquote(value)


def _find_merge_candidates(
    folders: Iterable[str], key: Callable[[str], object]
) -> list[str]:
    """Group folders by `key` and return those in groups of at least `FOLDERS_PER_MERGE`."""
    groups = defaultdict(list)
    for name in folders:
        groups[key(name)].append(name)
    return [
        name
        for group in groups.values()
        if len(group) >= FOLDERS_PER_MERGE
        for name in group
    ]


def _merge_schemas(existing: dict | None, incoming: StructType) -> StructType:
    """Extend the existing schema with any new columns, which read as null in older files."""
    if existing is None:
        return incoming
    schema = StructType.fromJson(existing)
    for column in incoming:
        if column.name not in schema.names:
            schema.add(column)
        elif (
            schema[column.name].dataType.simpleString()
            != column.dataType.simpleString()
        ):
            raise TypeError(
                f"{column.name} is stored as {schema[column.name].dataType}"
            )
    return schema
