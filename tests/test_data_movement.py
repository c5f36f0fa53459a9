"""Tests for job shuffle and write volumes, measured on synthetic data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_tables_equal, rows
from tests.plans import get_explain_output, work_done
from tests.samples import make_line
from tillflow.baskets.affinity import get_top_cooccurring_products
from tillflow.baskets.contents import Baskets
from tillflow.baskets.cooccurrence import build_product_edges
from tillflow.baskets.similarity import find_similar_baskets
from tillflow.maintenance.compaction import compact_folder, compare_folders
from tillflow.maintenance.corrections import upsert_invoices, with_origin
from tillflow.maintenance.csv_export import export_by_month
from tillflow.maintenance.duplicates import deduplicate_records, write_deduplicated
from tillflow.operators.graph import pagerank
from tillflow.operators.grouping import ROWS_PER_TASK_SETTING
from tillflow.operators.lookup import BROADCAST_LIMIT_SETTING
from tillflow.quality.landed import build_quality_report
from tillflow.reports.revenue import build_invoice_headers
from tillflow.reports.sampling import write_sample
from tillflow.schema import CSV_HEADERS, RECORD_SCHEMA
from tillflow.sources.exports import read_export_rows
from tillflow.sources.versioned_table import VersionedTable


def generate_lines_df(spark, num_rows: int, **sql_exprs: str) -> DataFrame:
    """Generate default sales lines, overriding fields with SQL expressions over the row `id`."""
    columns = {name: F.lit(value) for name, value in make_line().items()}
    columns |= {name: F.expr(sql_expr) for name, sql_expr in sql_exprs.items()}
    typed_columns = [
        columns[field.name].cast(field.dataType).alias(field.name)
        for field in RECORD_SCHEMA
    ]
    return spark.range(num_rows).select(typed_columns)


def test_similarity_does_not_materialize_pairs_sharing_only_popular_products(spark):
    stock_code_expr = "if(id % 10 < 7, id % 10, if(id IN (17, 18), id - 10, id))"
    baskets = Baskets.of(
        generate_lines_df(
            spark, 6000, invoice_no="id DIV 10", stock_code=stock_code_expr
        )
    )
    with work_done(spark) as metrics:
        assert rows(find_similar_baskets(baskets)) == [("0", "1", 9, 9 / 11)]
    assert metrics["written_rows"] < 5 * baskets.count


def make_overlapping_baskets(spark) -> Baskets:
    """Build ten baskets sharing products 0 to 6, plus 30 baskets of other products.

    The 30 baskets are the axis-aligned planes of a 10x10x10 product grid. Each grid product
    appears in three baskets, but no pair of them co-occurs in more than two.
    """
    stock_code_expr = "if(id % 300 < 7, id % 300, id DIV 300 * 150 + id % 300)"
    overlapping_df = generate_lines_df(
        spark, 3000, invoice_no="id DIV 300", stock_code=stock_code_expr
    )
    plane_expr = "concat('P', id DIV 1000, substr(string(1000 + id % 1000), int(id DIV 1000) + 2, 1))"
    grid_df = generate_lines_df(
        spark, 3000, invoice_no=plane_expr, stock_code="concat('C', id % 1000)"
    )
    return Baskets.of(overlapping_df.union(grid_df))


def test_pairs_below_cooccurrence_threshold_are_not_shuffled(spark):
    baskets = make_overlapping_baskets(spark)
    with work_done(spark) as metrics:
        edges = rows(build_product_edges(baskets, 3))
    assert edges == [(a, b, 10) for a in "0123456" for b in "0123456" if a != b]
    assert metrics["shuffled_rows"] < 20_000


def test_pagerank_shuffles_scores_in_blocks(spark):
    ring_df = spark.range(2000).selectExpr("id AS a", "(id + 1) % 2000 AS b")
    edges_df = ring_df.selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "1 AS weight"
    )
    with work_done(spark) as metrics:
        ranks = rows(pagerank(edges_df, iterations=8, links_per_slice=1000))
    assert ranks == [(node, 2, pytest.approx(1 / 2000)) for node in range(2000)]
    assert metrics["shuffled_rows"] < 8000


def test_compaction_does_not_shuffle_large_partition(spark, tmp_path):
    lines_df = generate_lines_df(
        spark, 10_000, invoice_no="id DIV 10", country="if(id < 50, 'Chad', 'Peru')"
    )
    source = f"{tmp_path}/source"
    target = f"{tmp_path}/target"
    lines_df.repartition(20).write.partitionBy("country").parquet(source)
    with work_done(spark) as metrics:
        compact_folder(spark, source, target, max_rows_per_file=4000)
    chad, peru = compare_folders(spark, source, target).orderBy("country").collect()
    assert (chad.row_count, chad.invoices, chad.files_after) == (50, 5, 1)
    assert (peru.row_count, peru.invoices, peru.files_before) == (9950, 995, 20)
    assert 3 <= peru.files_after <= 6
    assert metrics["shuffled_rows"] < 500


def test_deduplication_shuffles_lines_once(spark, tmp_path):
    lines_df = generate_lines_df(
        spark, 10_000, invoice_no="id DIV 20", stock_code="id % 19"
    )
    with work_done(spark) as metrics:
        assert write_deduplicated(lines_df, f"{tmp_path}/distinct") == 500
    assert metrics["shuffled_rows"] < 11_000


def test_deduplication_preaggregates_skewed_invoice_before_shuffle(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 1000)
    lines_df = generate_lines_df(
        spark, 9000, invoice_no="if(id < 100, id, NULL)", stock_code="id % 3"
    )
    with work_done(spark) as metrics:
        actual = deduplicate_records(lines_df).toArrow()
    assert_tables_equal(
        actual, lines_df.groupBy(lines_df.columns).agg(F.count("*").alias("copies"))
    )
    assert metrics["shuffled_rows"] < 500


def test_sample_above_broadcast_limit_does_not_shuffle_lines(
    spark, configure, tmp_path
):
    configure(BROADCAST_LIMIT_SETTING, 1000)
    lines_df = generate_lines_df(
        spark, 20_000, invoice_no="id DIV 100", country="id DIV 100 % 2"
    )
    with work_done(spark) as metrics:
        sample_df = write_sample(lines_df, f"{tmp_path}/sample", seed=3)
    expected_df = lines_df.join(sample_df, ["country", "invoice_no"]).select(
        *lines_df.columns, "weight"
    )
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/sample"), expected_df)
    assert sample_df.count() == 20
    assert metrics["shuffled_rows"] < 2000


def test_large_upsert_does_not_shuffle_unchanged_lines(
    spark, nothing_is_small, tmp_path
):
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.commit(
        generate_lines_df(spark, 20_000, invoice_no="if(id < 10, NULL, id DIV 10)")
    )
    updates_df = generate_lines_df(spark, 40, invoice_no="1980 + id")
    export_df = updates_df.select(
        [F.col(name).cast("string") for name in updates_df.columns]
    )
    with work_done(spark) as metrics:
        origins = upsert_invoices(table, export_df, f"{tmp_path}/quarantine")
        counts = rows(with_origin(table.read(), origins).groupBy("origin").count())
    assert counts == [("inserted", 20), ("kept", 19_800), ("replaced", 20)]
    assert metrics["shuffled_rows"] < 5000


def test_many_small_exports_are_listed_and_read_by_few_tasks(spark, tmp_path):
    for day in range(400):
        partition_dir = tmp_path / f"day={day:03}"
        partition_dir.mkdir()
        (partition_dir / "export.csv").write_text(
            f"{','.join(CSV_HEADERS.values())}\n{day}\n"
        )
    with work_done(spark) as metrics:
        actual = rows(
            read_export_rows(spark, str(tmp_path)).select("file_id", "invoice_no")
        )
    assert actual == [(day + 1, str(day)) for day in range(400)]
    assert metrics["tasks"] <= 12


def scan_stage_groups_by_product(df: DataFrame) -> bool:
    """Return whether any scan stage in the query plan uses `stock_code` as a grouping key."""
    scan_stages = (
        part.rpartition("Exchange")[2]
        for part in get_explain_output(df).split("Range (")[:-1]
    )
    return any(re.search(r"keys?=\[[^\]]*stock_code", stage) for stage in scan_stages)


def test_products_per_invoice_are_counted_in_tasks_of_bounded_size(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 500)
    lines_df = generate_lines_df(
        spark, 10_000, invoice_no="id DIV 20", stock_code="id % 19"
    )
    headers_df = build_invoice_headers(lines_df)
    assert not scan_stage_groups_by_product(headers_df)
    with work_done(spark) as metrics:
        assert rows(headers_df.select("line_count", "products")) == [(20, 19)] * 500
    assert metrics["tasks"] >= 20


def test_export_does_not_shuffle_lines_and_has_low_write_amplification(spark, tmp_path):
    lines_df = generate_lines_df(
        spark, 40_000, invoice_date="(id % 2 + 1) || '/7/2024 9:05'"
    )
    with work_done(spark) as metrics:
        exported_df = export_by_month(lines_df, f"{tmp_path}/csv")
    monthly_counts = rows(exported_df.groupBy("export_month").count())
    assert monthly_counts == [("2024-01", 20_000), ("2024-02", 20_000)]
    assert metrics["shuffled_rows"] < 500
    exported_bytes = sum(file.stat().st_size for file in tmp_path.glob("csv/*/part-*"))
    assert metrics["written_bytes"] < 1.1 * exported_bytes


def test_only_top_cooccurring_products_are_joined_to_stock_codes(
    spark, nothing_is_small
):
    baskets = Baskets.of(
        generate_lines_df(spark, 900, invoice_no="id DIV 300", stock_code="id % 300")
    )
    with work_done(spark) as metrics:
        top_products = rows(get_top_cooccurring_products(baskets))
    expected_ranks = enumerate(["1", "10", "100", "101", "102"], 1)
    assert top_products[:5] == [
        ("0", rank, code, 3, 1.0, 1.0) for rank, code in expected_ranks
    ]
    assert len(top_products) == 1500
    assert metrics["shuffled_rows"] < 300 * 299 / 2


def test_quality_report_counts_duplicates_in_tasks_of_bounded_size(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 500)
    report_df = build_quality_report(
        generate_lines_df(spark, 10_000, invoice_no="id DIV 20", stock_code="id % 19")
    )
    assert not scan_stage_groups_by_product(report_df)
    with work_done(spark) as metrics:
        assert rows(report_df.select("row_count", "surplus_copies")) == [(10_000, 500)]
    assert metrics["tasks"] >= 20
