"""Parquet datasets partitioned by country, with one `country=<value>` subfolder each.

An empty string has no partition folder of its own, so it is written and read back as null.
"""

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.staging import observe_count
from tillflow.schema import RECORD_SCHEMA
from tillflow.sources import files

log = logging.getLogger(__name__)


def write_country_folder(
    df: DataFrame,
    path: str,
    *,
    append: bool = False,
    report: Column | None = None,
    rebalance: bool = True,
) -> int:
    """Write `df` to a new folder or append to one. Return the row count, or the `report` metric.

    Rebalancing writes one file per small country and splits a skewed country across many tasks.
    Without it there is no shuffle, and each task writes one file per country it holds.
    """
    observed_df, get_metric = observe_count(
        df.hint("rebalance", "country") if rebalance else df, report
    )
    observed_df.write.partitionBy("country").parquet(
        path, mode="append" if append else "error"
    )
    return get_metric()


def read_country_folder(
    spark: SparkSession,
    path: str,
    schema: StructType = RECORD_SCHEMA,
    countries: Iterable[str | None] | None = None,
) -> DataFrame:
    """Read a folder's committed rows, pruning partitions to `countries` if given.

    The explicit schema keeps a country such as `042` a string and lets a folder without data
    files read as empty.
    """
    _require_folder(spark, path)
    df = spark.read.schema(schema.toNullable()).parquet(path).select(*schema.names)
    if countries is None:
        return df
    requested = set(countries)
    predicate = F.col("country").isin(
        sorted(country for country in requested if country)
    )
    if not all(requested):
        predicate |= F.col("country").isNull()
    return df.filter(predicate)


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a folder's schema, with `country` as a string. Return `RECORD_SCHEMA` if it's empty."""
    _require_folder(spark, path)
    try:
        inferred_schema = spark.read.parquet(path).drop("country").schema
    except AnalysisException as error:
        if "unable to infer schema" not in str(error).lower():
            raise
        return RECORD_SCHEMA
    return StructType([*inferred_schema, RECORD_SCHEMA["country"]])


def restore_empty_country(df: DataFrame) -> DataFrame:
    """Replace null countries with empty strings so rows can be compared with their source."""
    return df.withColumn("country", F.coalesce("country", F.lit("")))


def count_committed_rows(spark: SparkSession, path: str) -> int:
    """Count an output's rows, excluding hidden files and uncommitted streaming files.

    A missing path raises `FileNotFoundError`, so a typo is not mistaken for an empty output.
    """
    row_count = read_country_folder(spark, path).count()
    log.info("%s holds %d committed rows", path, row_count)
    return row_count


def _require_folder(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no output folder at {path}")
