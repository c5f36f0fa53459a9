"""High-cardinality aggregations, with nearly as many groups as rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.lookup import LookupTable

ROWS_PER_TASK_SETTING = "spark.tillflow.groupedRowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def aggregate_in_bounded_tasks(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, which groups by `key` and other columns, in tasks of bounded size.

    By default, Spark partially aggregates a whole input split before shuffling, which here uses a
    lot of memory without reducing the data. Repartitioning by key first avoids that and keeps each
    key's rows adjacent, so they compress well. Only hot keys with too many rows for one task use
    the default plan, which spreads their groups across tasks. `df` is scanned more than once.
    """
    spark = df.sparkSession
    max_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    num_partitions = max(spark.sparkContext.defaultParallelism, df.count() // max_rows)
    hashed = df.withColumn("_key_hash", F.xxhash64(key))
    hot_keys = LookupTable(
        hashed.groupBy("_key_hash").count().filter(f"count > {max_rows}"), "_key_hash"
    )
    if not hot_keys.row_count:
        return aggregate(df.repartition(num_partitions, key))
    non_skewed, skewed = (
        hot_keys.join(hashed, how).drop("_key_hash") for how in ("anti", "semi")
    )
    return aggregate(non_skewed.repartition(num_partitions, key)).union(
        aggregate(skewed)
    )
