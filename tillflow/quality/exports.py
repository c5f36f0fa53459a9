"""Data quality checks for CSV exports before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.cells import is_missing, is_number, present
from tillflow.ingest.records import NUMERIC_FIELDS, validate_cells
from tillflow.operators.lines import with_invoice_time
from tillflow.operators.ranking import most_frequent
from tillflow.schema import CSV_HEADERS, FIELDS
from tillflow.sources.exports import with_header

CLEAN, QUARANTINE = "clean", "quarantine"
CHECKED_FIELDS = (*NUMERIC_FIELDS, "invoice_date")


def with_rejection_reasons(df: DataFrame) -> DataFrame:
    """Add `reasons`: why the producer or consumer would reject each checked field, or null."""
    date_error = F.when(F.expr(is_missing("invoice_date")), "missing").when(
        F.col("invoice_time").isNull(), "bad_date"
    )
    reasons = F.col("faults").withField("invoice_date", date_error)
    return with_invoice_time(validate_cells(df)).select(
        *df.columns, reasons.alias("reasons")
    )


def split_export(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write each row in full to either the clean or the quarantine table, and return both.

    A single partitioned write populates `<path>/verdict=clean` and `<path>/verdict=quarantine`.
    """
    is_invalid = F.coalesce(*(f"reasons.{name}" for name in CHECKED_FIELDS)).isNotNull()
    validated_df = with_rejection_reasons(df).withColumn(
        "verdict", F.when(is_invalid, QUARANTINE).otherwise(CLEAN)
    )
    validated_df.write.partitionBy("verdict").parquet(path)
    stored_df = df.sparkSession.read.schema(validated_df.schema).parquet(path)
    clean_df = stored_df.filter(F.col("verdict") == CLEAN).select(*df.columns)
    return clean_df, stored_df.filter(F.col("verdict") == QUARANTINE).drop("verdict")


def find_invalid_cells(validated_df: DataFrame) -> DataFrame:
    """Return one row per invalid cell: `row_id`, `column_name`, `raw_value` and `reason`."""
    cell_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            F.col("reasons")[name].alias("reason"),
        )
        for name in CHECKED_FIELDS
    )
    cells_df = validated_df.select("row_id", F.inline(F.array(*cell_structs)))
    return cells_df.filter(F.col("reason").isNotNull())


def detect_header_drift(exports: DataFrame) -> DataFrame:
    """Report each file's missing, extra and reordered columns relative to the expected header."""
    header = F.col("header")
    expected = F.lit(list(CSV_HEADERS.values()))
    extra_columns = F.filter(
        header,
        lambda name, index: ~F.array_contains(expected, name)
        | (F.array_position(header, name) <= index),
    )
    is_reordered = F.array_intersect(header, expected) != F.array_intersect(
        expected, header
    )
    return with_header(exports).select(
        "file_id",
        F.size(header).alias("header_cells"),
        F.array_except(expected, header).alias("absent_columns"),
        extra_columns.alias("extra_columns"),
        is_reordered.alias("reordered"),
        (F.size("lacking") > 0).alias("refused"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact missing, distinct and numeric counts, max length and mode."""
    value, cell_count = F.col("value"), F.col("cells")
    value_counts = (
        df.unpivot([], list(FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("cells"))
        .withColumn("value", F.expr(present("value")))
    )
    # Add zero counts so that an empty export still yields a row for each of the eight columns.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FIELDS))).alias("column_name"), F.lit(0).alias("cells")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(cell_count).alias("row_count"),
            F.sum(F.when(value.isNull(), cell_count).otherwise(0)).alias(
                "missing_count"
            ),
            F.count(value).alias("distinct_count"),
            F.expr(f"sum(if({is_number('value')}, cells, 0))").alias("number_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent("value", "cells").alias("top_value"),
            F.max(F.when(value.isNotNull(), cell_count).otherwise(0)).alias(
                "top_count"
            ),
        )
    )
