"""Tests that live table results are unaffected by batch boundaries, restarts and crashes."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_tables_equal, rows, run_sql
from tests.samples import (
    CSV_HEADER_LINE,
    NOON,
    format_invoice_date,
    publish_messages,
    create_df,
    make_line,
    make_message,
)
from tillflow.plans.definitions import load_sql_definition
from tillflow.plans.inputs import read_landed_lines
from tillflow.plans.live import queries
from tillflow.sources.exports import stream_exports
from tillflow.sources.tables import table_path
from tillflow.sources.topics import FolderTopic
from tillflow.sources.versioned_table import VersionedTable
from tillflow.streaming.aggregates import HeavyProducts, HourlyRevenue, ProductDemand
from tillflow.streaming.export_loader import ExportLoader, FolderLoader
from tillflow.streaming.job import AVAILABLE_NOW, CheckpointMismatchError
from tillflow.streaming.lateness import LateLines
from tillflow.streaming.live_table import RETAINED_VERSIONS
from tillflow.streaming.prices import LatestPrices
from tillflow.streaming.resends import FirstSends
from tillflow.streaming.returns import CheckedReturns
from tillflow.streaming.sessions import CustomerSessions, InvoiceDeliveries

QUERY_BY_LIVE_TABLE = {
    HourlyRevenue: queries.stream_hourly_country_revenue,
    ProductDemand: queries.stream_sliding_product_demand,
    CustomerSessions: queries.stream_customer_sessions,
    InvoiceDeliveries: queries.stream_assemble_invoices,
    FirstSends: queries.stream_drop_resent_messages,
    CheckedReturns: queries.stream_match_returns,
    LateLines: queries.stream_late_messages,
    LatestPrices: queries.stream_latest_price_upsert,
}


@pytest.fixture
def follow(spark, tmp_path):
    """Return a helper that publishes messages and runs a live table until it has caught up.

    Each call creates a new table instance and resumes from its checkpoint.
    """
    topic = FolderTopic(f"{tmp_path}/topic")

    def run_stream(table_cls, messages=None, checkpoint="checkpoint"):
        if messages is not None:
            publish_messages(topic, messages)
        table = table_cls(spark, f"{tmp_path}/table", period=timedelta(days=3))
        job = table.start(
            topic.stream(spark), f"{tmp_path}/{checkpoint}", interval=AVAILABLE_NOW
        )
        assert job.wait(timeout=120)
        return table

    return run_stream


def crash_after_first_commit(run_stream) -> None:
    """Make `run_stream` fail after committing a batch to one table but before the others."""
    original_commit = VersionedTable.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            run_stream()


def make_sale_message(offset: int, minutes: float, **overrides) -> dict:
    invoice_date = format_invoice_date(NOON + timedelta(minutes=minutes))
    return make_message(offset, make_line(invoice_date=invoice_date, **overrides))


@pytest.mark.parametrize("kind", QUERY_BY_LIVE_TABLE)
def test_results_are_unaffected_by_batching_restarts_and_crashes(
    spark, awkward_dir, tmp_path, follow, kind
):
    messages = pq.read_table(table_path(awkward_dir, "topic_messages")).to_pylist()
    if kind is LatestPrices:
        kind(spark, f"{tmp_path}/table").fill_from_landed(
            read_landed_lines(spark, awkward_dir)
        )

    follow(kind, [make_message(-1, None)])
    follow(kind, messages[:150])
    crash_after_first_commit(lambda: follow(kind, messages[150:300]))
    table = follow(kind, messages[300:])

    expected = run_sql(awkward_dir, load_sql_definition(QUERY_BY_LIVE_TABLE[kind]))
    assert_tables_equal(table.read().select(*expected.column_names), expected)


def test_late_line_merges_sessions_spanning_multiple_periods(follow):
    minutes_per_week = 7 * 24 * 60
    minutes = [*range(-minutes_per_week, 0, 20), *range(20, 2 * minutes_per_week, 20)]
    table = follow(
        CustomerSessions,
        [make_sale_message(n, minute) for n, minute in enumerate(minutes)],
    )
    assert table.read().count() == 2
    table = follow(
        CustomerSessions, [make_sale_message(len(minutes), 0, invoice_no="700002")]
    )
    assert rows(table.read().select("line_count", "invoices")) == [
        (len(minutes) + 1, 2)
    ]


def test_duplicate_is_retracted_when_original_arrives_late(follow):
    def make_timed_message(offset: int, minutes: int) -> dict:
        return make_message(
            offset, make_line(), sent_at=NOON + timedelta(minutes=minutes)
        )

    assert (
        follow(FirstSends, [make_timed_message(0, 10), make_timed_message(1, 21)])
        .read()
        .count()
        == 2
    )
    assert rows(
        follow(FirstSends, [make_timed_message(2, 0)]).read().select("msg_offset")
    ) == [(1,), (2,)]


def test_every_dated_line_is_either_late_or_on_time(follow):
    follow(LateLines, [make_sale_message(0, 0)])
    table = follow(
        LateLines,
        [
            make_sale_message(1, -120),
            make_sale_message(2, -121),
            make_sale_message(3, 5),
        ],
    )
    assert rows(table.read().select("msg_offset", "minutes_behind")) == [(2, 121)]
    assert rows(table.read_on_time().select("msg_offset")) == [(0,), (1,), (3,)]
    table = follow(LateLines, [make_sale_message(-1, 1)])
    assert rows(table.read().select("msg_offset", "minutes_behind")) == [
        (1, 121),
        (2, 122),
    ]
    assert rows(table.read_on_time().select("msg_offset")) == [(-1,), (0,), (3,)]


def test_late_lines_are_independent_of_arrival_order(awkward_dir, follow):
    messages = pq.read_table(table_path(awkward_dir, "topic_messages")).to_pylist()
    Random(0).shuffle(messages)
    follow(LateLines, messages[0::3])
    crash_after_first_commit(lambda: follow(LateLines, messages[1::3]))
    table = follow(LateLines, messages[2::3])

    expected = run_sql(awkward_dir, load_sql_definition(queries.stream_late_messages))
    assert_tables_equal(table.read().select(*expected.column_names), expected)
    ((dated_line_count,),) = rows(
        run_sql(awkward_dir, "SELECT count(invoice_time) FROM ${topic_lines}")
    )
    assert table.read_on_time().count() == dated_line_count - expected.num_rows


@pytest.mark.parametrize(
    "kind", [*QUERY_BY_LIVE_TABLE, HeavyProducts, ExportLoader, FolderLoader]
)
def test_table_is_empty_before_first_batch(spark, tmp_path, kind):
    assert kind(spark, str(tmp_path)).read().collect() == []
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "kind", [LatestPrices, ProductDemand, InvoiceDeliveries, CheckedReturns]
)
def test_small_batch_does_not_rewrite_large_table(tmp_path, follow, kind):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("table/**/part-*")
        )

    follow(kind, [make_sale_message(n, 0, stock_code=str(n)) for n in range(3000)])
    count_before = count_rows_on_disk()
    follow(
        kind,
        [
            make_sale_message(3000 + n, 1, stock_code=str(n), quantity=n - 2)
            for n in range(40)
        ],
    )
    assert 0 < count_rows_on_disk() - count_before < 0.02 * count_before


def test_long_running_job_vacuums_superseded_files(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", max_files_per_batch=1)
    for offset in range(RETAINED_VERSIONS + 2):
        publish_messages(topic, [make_message(offset, make_line())])
    table = HourlyRevenue(spark, f"{tmp_path}/table")
    table.start(
        topic.stream(spark), f"{tmp_path}/checkpoint", interval=AVAILABLE_NOW
    ).wait()
    assert table.read().first().line_count == RETAINED_VERSIONS + 2
    assert len(list(tmp_path.glob("table/**/part-*"))) == RETAINED_VERSIONS


def test_table_rejects_mismatched_checkpoint(follow):
    follow(HeavyProducts, [make_message(0, make_line())])
    with pytest.raises(CheckpointMismatchError):
        follow(HeavyProducts, checkpoint="other")


def test_second_price_backfill_is_noop(spark, tmp_path):
    prices = LatestPrices(spark, str(tmp_path))
    for price in (1.0, 9.0):
        prices.fill_from_landed(create_df(spark, [make_line(unit_price=price)]))
    assert rows(prices.read().select("unit_price")) == [(1.0,)]


def test_heavy_hitters_meet_error_bounds_with_fixed_size_sketch(
    spark, tmp_path, follow
):
    rng, counts = Random(0), Counter()
    for batch_id in range(3):
        codes = [f"rare {batch_id} {n % 1500}" for n in range(6000)]
        codes += (
            ["steady"] * 34
            + ["just short"] * 25
            + [f"burst {batch_id}"] * 110
            + ["top"] * 400
        )
        rng.shuffle(codes)
        messages = [
            make_message(n, make_line(stock_code=c))
            for n, c in enumerate(codes, counts.total())
        ]
        table = follow(HeavyProducts, messages)
        counts.update(codes)

    total = counts.total()
    estimates = rows(table.read())
    assert {code for code, *_ in estimates} == {
        c for c, n in counts.items() if n >= 0.005 * total
    }
    assert all(
        abs(n - counts[code]) <= 0.001 * total == 0.001 * total_lines
        for code, n, total_lines in estimates
    )
    sketch_table = VersionedTable(spark, f"{tmp_path}/table/summary", None)
    assert sketch_table.read().count() <= HeavyProducts.COUNTERS + 1


def test_redelivered_file_is_loaded_only_once(spark, tmp_path):
    input_dir = Path(tmp_path, "inbox")
    input_dir.mkdir()

    def load_files(**contents_by_name: str) -> FolderLoader:
        for name, text in contents_by_name.items():
            (input_dir / name).write_text(text)
        loader = FolderLoader(spark, f"{tmp_path}/out")
        stream = stream_exports(spark, str(input_dir))
        loader.start(stream, f"{tmp_path}/checkpoint", interval=AVAILABLE_NOW).wait()
        return loader

    first_csv, second_csv = (
        f"{CSV_HEADER_LINE}\n1,A,,{n},,1,,Chad\n1,A,,some,,1,,Chad" for n in (1, 2)
    )
    load_files(a=first_csv, b=first_csv)
    crash_after_first_commit(
        lambda: load_files(c=first_csv, d=second_csv, e="not;an;export")
    )
    loader = load_files()

    ledger_df = loader.read().select(
        "deliveries", "refused", "rows_loaded", "rows_rejected"
    )
    assert rows(ledger_df) == [(1, False, 1, 1), (1, True, 0, 0), (3, False, 1, 1)]
    assert rows(loader.read_records().select("quantity")) == [(1,), (2,)]
    assert loader.read_quarantine().count() == 3


def test_loader_does_not_read_whole_files_into_memory(spark, tmp_path, configure):
    configure("spark.sql.sources.binaryFile.maxLength", 1000)
    configure("spark.sql.files.maxPartitionBytes", 8000)
    input_dir = Path(tmp_path, "inbox")
    input_dir.mkdir()
    sales = [f'1,A,"two\nlines",{n},,1,,Chad' for n in range(1000)]
    for name, csv_rows in {
        "a [1] 50%.csv": sales,
        "again+.csv": sales,
        "other.csv": sales[::-1],
    }.items():
        (input_dir / name).write_text("\n".join([CSV_HEADER_LINE, *csv_rows]))
    (input_dir / "blank.csv").write_text("\n")

    loader = FolderLoader(spark, f"{tmp_path}/out")
    stream = stream_exports(spark, str(input_dir))
    loader.start(stream, f"{tmp_path}/checkpoint", interval=AVAILABLE_NOW).wait()
    ledger_df = loader.read().select("deliveries", "refused", "rows_loaded")
    assert rows(ledger_df) == [(1, False, 1000), (1, True, 0), (2, False, 1000)]
    assert rows(loader.read_records().groupBy("description").count()) == [
        ("two\nlines", 2000)
    ]
