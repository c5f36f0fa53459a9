"""Tests for the command-line interface."""

import signal
import threading
import time

import pytest

from tests.comparing import rows
from tests.samples import CSV_HEADER_LINE
from tillflow.cli import main
from tillflow.plans.catalog import QUERIES
from tillflow.plans.live.queries import BACKFILL_PERIOD
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.aggregates import HourlyRevenue
from tillflow.streaming.export_loader import ExportLoader


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Return a CLI runner that expands `~` to a temp directory containing a two-row CSV export."""
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    monkeypatch.setenv("KAFKA_TOPIC", f"{tmp_path}/topic")
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/a.csv").write_text(
        CSV_HEADER_LINE + "\n1,A,,3,3/7/2024 9:05,2,,Norway" * 2
    )

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
            == status
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_publish_enrich_compact_and_verify_end_to_end(spark, tmp_path, run):
    assert run("publish ~/exports --delay 0") == "2"
    run("enrich --output ~/out --checkpoint ~/checkpoint --once")
    run("compact ~/out ~/compacted")
    assert run("verify ~/compacted --expect 2") == "2"
    assert (
        rows(spark.read.parquet(f"{tmp_path}/compacted").select("total_amount"))
        == [(6.0,)] * 2
    )
    run("verify ~/out --expect 3", status=1)
    run("verify ~/nowhere", status=1)


def test_sigterm_stops_sql_consumer_with_savepoint(tmp_path, run):
    original_handler = signal.getsignal(signal.SIGTERM)

    def stop_after_first_batch() -> None:
        for _ in range(600):
            time.sleep(0.1)
            handler_installed = signal.getsignal(signal.SIGTERM) is not original_handler
            if handler_installed and (tmp_path / "first/lines/commits/0").exists():
                return signal.raise_signal(signal.SIGTERM)

    run("publish ~/exports --delay 0")
    threading.Thread(target=stop_after_first_batch, daemon=True).start()
    run("land --output ~/out --checkpoint ~/first --savepoint ~/savepoint")
    run("publish ~/exports --delay 0")
    run("land --output ~/out --checkpoint ~/second --from-savepoint ~/savepoint --once")
    assert run("verify ~/out") == "4"


def test_routing_and_reprocessing(run):
    run("publish ~/exports --delay 0")
    run("route --output ~/good --dead-letters ~/dead --checkpoint ~/first --once")
    run(
        "reprocess --since 2020-01-01T12:00 --output ~/again --checkpoint ~/second --once"
    )
    assert [run(f"verify ~/{output}") for output in ("good", "dead", "again")] == [
        "2",
        "0",
        "2",
    ]


def test_live_tables(spark, tmp_path, run):
    run("publish ~/exports --delay 0")
    run("live hourly_revenue --output ~/revenue --checkpoint ~/first --once")
    run("load ~/exports --output ~/loaded --checkpoint ~/second --once")
    assert HourlyRevenue(spark, f"{tmp_path}/revenue").read().first().sales_amount == 12
    assert ExportLoader(spark, f"{tmp_path}/loaded").read().first().rows_loaded == 2


def test_lists_queries_and_prints_or_writes_results(spark, tmp_path, awkward_dir, run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    assert "absent_columns" in run(f"query csv_header_drift {awkward_dir}")
    run(f"query profile_csv_columns {awkward_dir} --output ~/profile")
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 8
    run(f"query product_catalog_from_lines {awkward_dir} --keep ~/products")
    assert not spark.read.parquet(f"{tmp_path}/products").isEmpty()


def test_keep_option_retains_streaming_query_output(spark, tmp_path, awkward_dir, run):
    run(f"query stream_sql_passthrough {awkward_dir} --keep ~/lines --output ~/result")
    assert (
        int(run("verify ~/lines"))
        == spark.read.parquet(f"{tmp_path}/result").count()
        > 0
    )
    run(f"query stream_sql_passthrough {awkward_dir} --keep ~/lines", status=1)
    run(f"query stream_hourly_country_revenue {awkward_dir} --keep ~/revenue")
    revenue = HourlyRevenue(spark, f"{tmp_path}/revenue", period=BACKFILL_PERIOD)
    assert not revenue.read().isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        "encode_transactions",
        "repartition_topic_by_key",
    ],
)
def test_keep_option_retains_published_topic(spark, tmp_path, awkward_dir, run, query):
    run(f"query {query} {awkward_dir} --keep ~/kept --output ~/result")
    run(f"query {query} {awkward_dir} --keep ~/kept", status=1)
    messages_df = FolderTopic(f"{tmp_path}/kept").read(spark)
    assert messages_df.count() == spark.read.parquet(f"{tmp_path}/result").count() > 0
