"""Remove exact duplicates caused by producer reruns."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.operators.grouping import aggregate_in_bounded_tasks
from tillflow.schema import FIELDS, RECORD_SCHEMA
from tillflow.sources.country_folder import write_country_folder

log = logging.getLogger(__name__)

COUNTED_RECORD_SCHEMA = StructType([*RECORD_SCHEMA, StructField("copies", LongType())])


def deduplicate_records(lines: DataFrame) -> DataFrame:
    """Return distinct records with their counts in `copies`. Null equals null and NaN equals NaN."""
    copies = F.count("*").alias("copies")
    return aggregate_in_bounded_tasks(
        lines, "invoice_no", lambda df: df.groupBy(*FIELDS).agg(copies)
    )


def write_deduplicated(lines: DataFrame, path: str) -> int:
    """Write deduplicated records to a new country folder and return the number of rows removed."""
    duplicate_count = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
    count = write_country_folder(
        deduplicate_records(lines), path, report=duplicate_count, rebalance=False
    )
    log.info("removed %d repeated rows", count)
    return count
