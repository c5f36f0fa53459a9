"""SparkSession configuration. Library functions work with any session the caller provides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default Spark adds a 4 MB open cost per file when bin-packing files into tasks. This skews scans:
# the many files of small countries fill most tasks, and one task gets all of the largest country's.
BALANCED_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

_SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 << 20

RECOMMENDED_SETTINGS = {
    **BALANCED_SCAN_SETTINGS,
    # Split a skewed join partition even if that costs another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches and short lists are small enough to stay in the hash table.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Listing a few dozen country partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A streaming job runs the same stages in every micro-batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site makes building each column expression ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `RECOMMENDED_SETTINGS`. `master` defaults to `spark-submit`'s."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each scan task can sort its rows in memory.

    Narrow rows take over ten times more space in memory than in Parquet.
    """
    explicit_value = spark.conf.get(_SCAN_SETTING, None)
    effective_value = spark.conf.get(_SCAN_SETTING)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    spark.conf.set(
        _SCAN_SETTING,
        min(java_utils.byteStringAsBytes(effective_value), _SMALL_SPLIT_BYTES),
    )
    try:
        yield
    finally:
        if explicit_value is None:
            spark.conf.unset(_SCAN_SETTING)
        else:
            spark.conf.set(_SCAN_SETTING, explicit_value)
