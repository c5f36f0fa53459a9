"""Tests that compare approximate aggregates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.comparing import data_dir, rows, run_sql
from tests.samples import create_df, make_line
from tillflow.ingest.messages import decode_messages
from tillflow.plans.inputs import open_stored_topic
from tillflow.plans.live.queries import stream_approx_heavy_products
from tillflow.plans.reports.queries import (
    approx_distinct_customers,
    approx_invoice_value_quantiles,
)
from tillflow.reports.sampling import sample_invoices, write_sample


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_dir) -> str:
    return data_dir("sf0.01") if request.param == "shared" else awkward_dir


def test_approx_distinct_customers_are_within_tolerance_at_every_grain(spark, folder):
    query = """
        SELECT country, date_trunc('month', invoice_time)::DATE AS invoice_month,
            count(*), count(DISTINCT customer_id)
        FROM ${lines} WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL
        GROUP BY CUBE (country, invoice_month)
    """
    estimates = rows(approx_distinct_customers(spark, folder).drop("grain"))
    for estimate, exact in zip(estimates, rows(run_sql(folder, query)), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.03)


def test_approx_quantiles_are_invoice_values_within_rank_tolerance(spark, folder):
    query = """
        SELECT country, list(value ORDER BY value) FROM (
            SELECT country, sum(amount) AS value FROM ${lines}
            WHERE is_sale AND invoice_no <> 'nan' GROUP BY country, invoice_no
        ) GROUP BY country
    """
    invoice_values = dict(rows(run_sql(folder, query)))
    estimates = rows(approx_invoice_value_quantiles(spark, folder))
    assert len(estimates) == 5 * len(invoice_values)
    for country, percentile, count, value in estimates:
        lower_rank = bisect_left(invoice_values[country], value * (1 - 1e-9))
        upper_rank = bisect_right(invoice_values[country], value * (1 + 1e-9))
        assert count == len(invoice_values[country]) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 1) * count
            and 100 * upper_rank >= (percentile - 1) * count
        )


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, folder):
    lines_df = decode_messages(open_stored_topic(folder).read(spark))
    exact_counts = Counter(dict(rows(lines_df.groupBy("stock_code").count())))
    total = exact_counts.total()
    estimates = {
        code: count
        for code, count, _ in rows(stream_approx_heavy_products(spark, folder))
    }
    assert all(
        code in estimates
        for code, count in exact_counts.items()
        if count >= 0.005 * total
    )
    for code, count in estimates.items():
        assert (
            exact_counts[code] >= 0.004 * total
            and abs(count - exact_counts[code]) <= 0.001 * total
        )


def test_stratified_sample_has_exact_size_and_is_unbiased_and_reproducible(
    spark, tmp_path
):
    invoice_counts = {"Norway": 2001, "": 30, "nan": 1}
    lines = [
        make_line(country=c, invoice_no=f"{n:04}")
        for c in invoice_counts
        for n in range(invoice_counts[c])
    ]
    lines = create_df(spark, 2 * lines + [make_line(invoice_no="nan", country="Chad")])
    sample = rows(write_sample(lines, f"{tmp_path}/sample", share=0.1, seed=1))

    expected_sizes = {
        country: math.ceil(count / 10) for country, count in invoice_counts.items()
    }
    assert Counter(country for country, *_ in sample) == expected_sizes
    assert all(
        row[2:] == (2, invoice_counts[row[0]] / expected_sizes[row[0]])
        for row in sample
    )
    assert (
        80
        < sum(
            invoice_no < "1000"
            for country, invoice_no, *_ in sample
            if country == "Norway"
        )
        < 120
    )
    stored_counts_df = (
        spark.read.parquet(f"{tmp_path}/sample")
        .groupBy("country", "invoice_no")
        .count()
    )
    assert rows(stored_counts_df) == [row[:3] for row in sample]
    assert rows(sample_invoices(lines.repartition(5), 0.1, seed=1)) == sample
    assert rows(sample_invoices(lines, 0.1, seed=2)) != sample
    with pytest.raises(ValueError, match="share must be"):
        sample_invoices(lines, 0, seed=1)
