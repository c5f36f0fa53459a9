"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re

import pytest

from tests.plans import get_explain_output
from tillflow.ingest.messages import decode_messages, encode
from tillflow.ingest.records import enrich, normalize
from tillflow.plans.inputs import read_landed_lines, open_stored_topic
from tillflow.reports.products import find_best_sellers
from tillflow.reports.revenue import compute_daily_trend
from tillflow.sources.tables import read_table

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
HUGE_METHOD_LIMIT = 8000


def test_consumer_decodes_once_without_shuffle(spark, awkward_dir):
    plan = get_explain_output(
        enrich(decode_messages(open_stored_topic(awkward_dir).read(spark)))
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_normalize_and_encode_do_not_shuffle(spark, awkward_dir):
    normalized = normalize(read_table(spark, awkward_dir, "csv_rows"))
    assert "Python" not in get_explain_output(normalized)
    assert "Exchange" not in get_explain_output(encode(normalized))


def test_offset_filter_is_pushed_down_through_decoder(spark, awkward_dir):
    filtered = decode_messages(open_stored_topic(awkward_dir).read(spark)).filter(
        "msg_offset > 9"
    )
    assert "GreaterThan(msg_offset,9)" in get_explain_output(filtered, "formatted")


def test_report_prunes_columns_pushes_down_filters_and_parses_dates_once(
    spark, awkward_dir
):
    plan = get_explain_output(
        compute_daily_trend(read_landed_lines(spark, awkward_dir)), "formatted"
    )
    assert (
        "struct<quantity:int,invoice_date:string,unit_price:double,country:string>"
        in plan
    )
    assert "GreaterThan(quantity,0)" in plan
    assert plan.count("RLIKE") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_explain_output(find_best_sellers(read_landed_lines(spark, awkward_dir)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
