"""Infer invoice times for lines that date-based reports would otherwise exclude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import parse_invoice_date
from tillflow.functions.lines import is_known
from tillflow.operators.lines import filter_valid_dates, with_invoice_time
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize

# Regex replacements that normalize the tills' alternative timestamp formats to the standard one.
_DATE_REPLACEMENTS = {
    r"\A +| +\z": "",
    r"\A(\d{4})-(\d\d)-(\d\d)[ T]": "$2/$3/$1 ",
    r"\A(\d\d?/\d\d?)/(\d\d) ": "$1/20$2 ",
    r"( \d\d?:\d\d):[0-5]\d\z": "$1",
}


def infer_invoice_times(lines: DataFrame) -> DataFrame:
    """Return lines without a valid date, with an inferred `invoice_time` and the `method` used.

    The method is `respelled` if the date parses after normalizing surrounding spaces, seconds, ISO
    ordering or a two-digit year. The fallback is `same_invoice`, the earliest valid time on the
    invoice's other lines. Otherwise the method is `none` and the time is null.
    """
    normalized_date = F.col("invoice_date")
    for pattern, replacement in _DATE_REPLACEMENTS.items():
        normalized_date = F.regexp_replace(normalized_date, pattern, replacement)
    undated_df = (
        with_invoice_time(lines).filter("invoice_time IS NULL").select(*lines.columns)
    )
    undated_df = materialize(
        undated_df.withColumn("respelled", normalized_date), "undated-lines"
    )

    invoice_keys = (
        undated_df.filter(is_known("invoice_no")).select("invoice_no").distinct()
    )
    dated_df = filter_valid_dates(
        LookupTable(invoice_keys, "invoice_no").join(lines, "left_semi")
    )
    earliest_times = dated_df.groupBy("invoice_no").agg(
        F.min("invoice_time").alias("earliest")
    )

    parsed_time = parse_invoice_date("respelled")
    method = (
        F.when(parsed_time.isNotNull(), "respelled")
        .when(F.col("earliest").isNotNull(), "same_invoice")
        .otherwise("none")
    )
    inferred_time = F.coalesce(parsed_time, "earliest").alias("invoice_time")
    joined_df = LookupTable(earliest_times, "invoice_no").join(undated_df, "left")
    return joined_df.select(*lines.columns, inferred_time, method.alias("method"))
