"""Tests for table maintenance jobs: idempotency, failure recovery and on-disk state."""

import math
import shutil
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, data_dir, rows, run_sql
from tests.samples import create_df, make_line, make_message
from tillflow.ingest.records import enrich
from tillflow.maintenance import compaction
from tillflow.maintenance.corrections import append_missing_records, upsert_invoices
from tillflow.maintenance.csv_export import export_by_month
from tillflow.maintenance.daily_totals import DailyTotals
from tillflow.maintenance.duplicates import write_deduplicated
from tillflow.maintenance.retention import (
    IncompleteErasureError,
    erase_lapsed_customers,
)
from tillflow.maintenance.star_schema import SalesStarSchema
from tillflow.plans.maintenance.queries import compact_country_partitions
from tillflow.quality.topic import audit_landed_offsets
from tillflow.schema import ENRICHED_SCHEMA, EXPORT_ROW_SCHEMA, MESSAGE_SCHEMA
from tillflow.sources import files
from tillflow.sources.country_folder import read_country_folder, write_country_folder
from tillflow.sources.versioned_table import VersionedTable


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    versioned_table = VersionedTable(spark, f"{tmp_path}/table")
    lapsed_customer_line = make_line(
        invoice_no="1", customer_id=7, invoice_date="1/1/2020 9:00", country="Chad"
    )
    versioned_table.commit(
        create_df(spark, [lapsed_customer_line, make_line(invoice_no="2", country="")])
    )
    return versioned_table


def count_rows_per_file(root_dir) -> list[tuple[str, int]]:
    return [
        (f.parent.name, pq.read_metadata(f).num_rows)
        for f in root_dir.glob("**/part-*")
    ]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, table, monkeypatch):
    raw_rows = [("1", "5"), ("2", "6"), ("2", "many"), ("3", "7"), (None, "8")]
    export_df = create_df(
        spark,
        ({"invoice_no": no, "quantity": qty} for no, qty in raw_rows),
        EXPORT_ROW_SCHEMA,
    )
    rows_before = rows(table.read())

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(files, "write_text", raise_storage_error)
        upsert_invoices(table, export_df, f"{tmp_path}/first")
    assert rows(table.read()) == rows_before

    for attempt in ("second", "third"):
        upsert_invoices(table, export_df, f"{tmp_path}/{attempt}")
        assert rows(table.read().select("invoice_no", "quantity")) == [
            ("1", 5),
            ("2", 2),
            ("3", 7),
        ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/third").select("quantity", "reason")
    ) == [
        ("6", "invoice has a rejected row"),
        ("8", "invoice_no missing"),
        ("many", "quantity not_number"),
    ]


def test_append_missing_records_is_idempotent(spark, tmp_path, table):
    payloads = [make_line(invoice_no="2", country="")] * 3 + [
        make_line(unit_price=math.nan),
        None,
        b"?",
    ]
    messages_df = create_df(
        spark,
        (make_message(n, payload) for n, payload in enumerate(payloads)),
        MESSAGE_SCHEMA,
    )
    assert append_missing_records(table, messages_df, f"{tmp_path}/bad").count() == 3
    assert rows(spark.read.parquet(f"{tmp_path}/bad").select("msg_value")) == [(b"?",)]
    assert append_missing_records(table, messages_df, f"{tmp_path}/bad").count() == 0
    assert table.read().count() == 5


def count_ids_on_disk(root_dir) -> Counter:
    id_columns = (
        pq.ParquetFile(f).read()["customer_id"]
        for f in root_dir.glob("table/**/part-*")
    )
    return Counter(
        customer_id for column in id_columns for customer_id in column.to_pylist()
    )


def test_erasure_removes_customer_ids_from_disk(tmp_path, table):
    assert erase_lapsed_customers(table, datetime(2023, 1, 1)) == 1
    assert count_ids_on_disk(tmp_path) == {None: 1, 41: 1}
    assert erase_lapsed_customers(table, datetime(2023, 1, 1)) == 0


def test_erasure_fails_until_owner_deletes_old_folders(spark, tmp_path, table):
    (old_folder,) = table.folders(["Chad"])
    for _ in range(2):
        with pytest.raises(IncompleteErasureError) as exc_info:
            erase_lapsed_customers(
                VersionedTable(spark, table.path), datetime(2023, 1, 1)
            )
        assert exc_info.value.folders == [f"{table.path}/{old_folder}"]
    shutil.rmtree(tmp_path / "table" / old_folder)
    assert (
        erase_lapsed_customers(VersionedTable(spark, table.path), datetime(2023, 1, 1))
        == 0
    )
    assert count_ids_on_disk(tmp_path) == {None: 1, 41: 1}


def test_daily_totals_ignore_duplicate_batch(spark, tmp_path):
    totals = DailyTotals(spark, str(tmp_path))
    batch = [make_line(), make_line(quantity=-1)]
    for lines in (batch, batch[::-1], [make_line()]):
        totals.add(create_df(spark, lines))
    assert rows(totals.read()) == [(date(2024, 3, 7), "Norway", 3, 3, 6.0)]


def test_retried_star_schema_load_preserves_surrogate_keys_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    star_schema = SalesStarSchema(spark, str(tmp_path))
    star_schema.load(
        create_df(spark, [make_line(stock_code="M"), make_line(stock_code="")]), 1
    )
    second_batch_df = create_df(spark, [make_line(stock_code=code) for code in "ZMA"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star_schema.facts, "commit", lambda *_, **__: 1 / 0)
        star_schema.load(second_batch_df, 2)
    for _ in range(2):
        star_schema.load(second_batch_df, 2)
    product_keys = rows(star_schema.read().select("product_key", "stock_code"))
    assert product_keys == [(0, None), (1, "M"), (1, "M"), (2, "A"), (3, "Z")]


def test_csv_export_quarantines_lines_that_cannot_round_trip(spark, tmp_path):
    valid_lines = [
        make_line(description=text)
        for text in ['"', " \\", "a\n\n,b", "\x00ÿ", '\x00"', "#"]
    ]
    invalid_lines = [
        make_line(unit_price=-math.inf),
        make_line(country="a\r"),
        make_line(stock_code="Ā"),
    ]
    exported_df = export_by_month(
        create_df(spark, valid_lines + invalid_lines), f"{tmp_path}/csv"
    )
    assert_tables_equal(exported_df.drop("export_month"), create_df(spark, valid_lines))
    quarantined_df = spark.read.parquet(f"{tmp_path}/csv_quarantine")
    assert_tables_equal(quarantined_df.drop("reason"), create_df(spark, invalid_lines))
    assert [partition_dir.name for partition_dir in tmp_path.glob("csv/*=*")] == [
        "export_month=2024-03"
    ]


def test_write_deduplicated_returns_removed_duplicate_count(spark, tmp_path):
    lines = [
        make_line(unit_price=price)
        for price in (0.0, -0.0, math.nan, math.nan, math.nan, 1.0)
    ]
    assert write_deduplicated(create_df(spark, lines), f"{tmp_path}/out") == 3


def test_compaction_preserves_columns_and_limits_file_size_and_count(spark, tmp_path):
    lines_df = enrich(
        create_df(
            spark,
            [make_line()] * 85 + [make_line(country="042"), make_line(country="")],
        )
    )
    source = f"{tmp_path}/source"
    target = f"{tmp_path}/target"
    for _ in range(3):
        lines_df.repartition(4).write.partitionBy("country").parquet(
            source, mode="append"
        )
    compaction.compact_folder(spark, source, target, max_rows_per_file=100)

    assert_tables_equal(
        *(
            read_country_folder(spark, path, ENRICHED_SCHEMA)
            for path in (target, source)
        )
    )
    rows_per_file = count_rows_per_file(tmp_path / "target")
    assert max(row_count for _, row_count in rows_per_file) <= 100
    file_counts = Counter(partition for partition, _ in rows_per_file)
    assert 3 <= file_counts.pop("country=Norway") <= 6
    assert list(file_counts.values()) == [1, 1]


def test_compacting_empty_folder_produces_empty_output(spark, tmp_path):
    write_country_folder(create_df(spark, []), f"{tmp_path}/source")
    compaction.compact_folder(spark, f"{tmp_path}/source", f"{tmp_path}/target")
    assert read_country_folder(spark, f"{tmp_path}/target").isEmpty()


def test_compaction_rewrites_only_selected_partition(spark, table):
    table.commit(create_df(spark, [make_line(country="Chad"), make_line(country="")]))
    rows_before = rows(table.read())
    compaction.compact_table(table, ["Chad"])
    assert rows(table.read()) == rows_before
    assert [len(table.folders([country])) for country in ("Chad", "")] == [1, 2]


def test_compaction_aborts_on_row_count_mismatch(table, monkeypatch):
    folders_before = table.folders()
    original_commit = table.commit
    monkeypatch.setattr(
        table, "commit", lambda df, **kwargs: original_commit(df.limit(1), **kwargs)
    )
    with pytest.raises(compaction.CompactionError, match="off by -1 rows"):
        compaction.compact_table(table)
    assert table.folders() == folders_before


def test_compaction_report_shows_same_totals_in_fewer_files(spark):
    report_df = compact_country_partitions(spark, data_dir("sf0.001"))
    expected_query = """
        SELECT nullif(country, '') AS country, count(*) AS row_count,
            sum(quantity)::BIGINT AS quantity_total, count(DISTINCT invoice_no) AS invoices,
            1::BIGINT AS files_after
        FROM invoice_lines GROUP BY ALL
    """
    assert_tables_equal(
        report_df.drop("files_before"), run_sql(data_dir("sf0.001"), expected_query)
    )
    assert max(rows(report_df.select("files_before"))) == (8,)


def test_landing_audit_detects_missing_offset_masked_by_duplicate(spark):
    def make_messages_df(*offsets: int):
        return create_df(
            spark, (make_message(offset, None) for offset in offsets), MESSAGE_SCHEMA
        )

    audit = audit_landed_offsets(
        messages=make_messages_df(1, 2, 3, 4),
        landed=make_messages_df(1, 3, 3),
        quarantined=make_messages_df(4),
    ).first()
    assert audit.messages == audit.landed + audit.quarantined
    assert (audit.missing, audit.surplus, audit.first_faulty_offset) == (1, 1, 2)
