"""Materialize and cache intermediate results to avoid recomputation.

Intermediate tables are written to the shared directory set by `spark.checkpoint.dir`, so they
survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.sources.files import OwnedPaths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[OwnedPaths | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so MLlib's iterative algorithms can truncate lineage."""
    shared_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{shared_folder(spark)}/tillflow-{app_id}/{label}-{uuid.uuid4().hex}"
    scope = _scope.get()
    return scope.claim(path) if scope else path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths created in this scope. Consume results before exiting."""
    owned_paths = OwnedPaths(spark)
    token = _scope.set(owned_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        owned_paths.remove_all()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` as a new Parquet table with the given writer `options`, and read it back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage, enables column pruning in downstream reads, and gives the optimizer
    accurate size statistics.
    """
    return write_parquet_table(rows, scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the aggregate `metrics` observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs), label), observation.get


def observe_count(
    rows: DataFrame, count: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Attach a row count observation (or a custom `count` aggregate) to `rows`.

    Returns the observed DataFrame and a function that gets the count once it has been written.
    """
    observation = Observation()
    metric = F.count("*") if count is None else count
    return (
        rows.observe(observation, metric.alias("count")),
        lambda: observation.get["count"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def expand_once(struct: Column) -> Column:
    """Expand an expensive struct into its fields, evaluating it only once per row.

    Predicate pushdown copies a projected expression into every downstream filter that references
    it. Spark cannot push such a filter through a generator, so the struct is wrapped in a
    single-element `inline`.
    """
    return F.inline(F.array(struct))
