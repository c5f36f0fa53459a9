"""Tests for type casting and record enrichment. Invalid values are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_tables_equal, rows
from tests.samples import columns, create_df, make_line
from tillflow.ingest.records import count_rejected, enrich, normalize
from tillflow.schema import EXPORT_ROW_SCHEMA


def create_export_rows_df(spark, *overrides: dict):
    defaults = {name: str(value) for name, value in make_line().items()}
    return create_df(
        spark, (defaults | override for override in overrides), EXPORT_ROW_SCHEMA
    ).drop("row_id")


def test_normalize_preserves_non_null_strings(spark):
    values = {
        "invoice_no": "007",
        "stock_code": " NA",
        "description": "none",
        "invoice_date": "?",
    }
    assert_tables_equal(
        normalize(create_export_rows_df(spark, values)),
        create_df(spark, [make_line(**values)]),
    )


def test_rejected_rows_are_counted_or_raise_in_strict_mode(spark):
    invalid_values = [
        {"quantity": "NA"},
        {"unit_price": "free"},
        {"customer_id": "1e19"},
    ]
    assert count_rejected(create_export_rows_df(spark, {}, *invalid_values)) == 3
    assert normalize(create_export_rows_df(spark, {}, *invalid_values)).count() == 1
    assert normalize(create_export_rows_df(spark, {}), strict=True).count() == 1
    with pytest.raises(PySparkException, match="customer_id out_of_range"):
        normalize(
            create_export_rows_df(spark, {}, invalid_values[-1]), strict=True
        ).count()


def test_enrich_parses_only_valid_timestamps_in_exact_format(spark):
    expected = {
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        "03/07/2024 09:05": datetime(2024, 3, 7, 9, 5),
        "2/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/31/2024 1:30": datetime(2024, 3, 31, 1, 30),
        "10/10/1582 0:00": datetime(1582, 10, 10),
        "1/1/0001 0:00": datetime.min,
    } | dict.fromkeys(
        [
            "",
            "nan",
            "3/7/2024",
            "3/7/24 9:05",
            "3/7/2024 9:5",
            "3/7/2024 9:05:00",
            "1/1/0000 0:00",
        ]
        + [
            "2/29/2023 1:00",
            "13/1/2024 1:00",
            "3/7/2024 24:00",
            "3/7/2024 9:60",
            "٣/7/2024 9:05",
        ]
        + [" 3/7/2024 9:05", "3/7/2024 9:05\n", "3/7/2024  9:05"]
    )
    enriched = enrich(
        create_df(spark, (make_line(invoice_date=text) for text in expected))
    )
    assert (
        dict(rows(enriched.select("invoice_date", "invoice_date_parsed"))) == expected
    )


def test_line_totals_are_not_rounded(spark):
    lines = [
        make_line(quantity=3, unit_price=0.1),
        make_line(quantity=-2),
        make_line(unit_price=math.nan),
    ]
    totals = [
        str(total)
        for (total,) in rows(enrich(create_df(spark, lines)).select("total_amount"))
    ]
    assert totals == ["-3.0", "0.30000000000000004", "nan"]


def test_enrich_reports_invalid_date_in_strict_mode(spark):
    with pytest.raises(PySparkException, match="invoice date 'soon'"):
        enrich(
            create_df(spark, [make_line(invoice_date="soon")]), strict=True
        ).collect()
