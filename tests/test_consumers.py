"""Tests for restarts, crash recovery and error handling in the enriching and SQL consumers.

Corrupt payloads are synthetic.
"""

import time
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.comparing import rows
from tests.samples import (
    CSV_HEADER_LINE,
    NOON,
    columns,
    publish_messages,
    create_df,
    make_line,
    make_message,
)
from tillflow.functions.delay import register_delay_function
from tillflow.plans.landing.queries import stream_slowdown_progress
from tillflow.quality.topic import compute_consumer_lag
from tillflow.schema import EXPORT_FILE_SCHEMA, MESSAGE_SCHEMA
from tillflow.sources.country_folder import count_committed_rows
from tillflow.sources.exports import export_rows
from tillflow.sources.tables import read_table
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import drills, enriching, flows
from tillflow.streaming.enriching import start_enriching
from tillflow.streaming.job import AVAILABLE_NOW, CheckpointMismatchError, StreamingJob
from tillflow.streaming.positions import ConsumerGroup
from tillflow.streaming.prices import read_alerts, start_price_check
from tillflow.streaming.sql_consumer import SOURCE_VIEW, Statement, start_sql_consumer

parametrize_consumers = pytest.mark.parametrize(
    "start", [start_enriching, start_sql_consumer]
)


@dataclass
class ConsumerHarness:
    """Test harness holding a consumer's source topic, output path and checkpoint location."""

    spark: SparkSession
    topic: FolderTopic
    output: str
    checkpoint: str

    def send(self, *offsets: int) -> None:
        """Publish one invoice line per offset, with its quantity set to that offset."""
        publish_messages(
            self.topic,
            [make_message(offset, make_line(quantity=offset)) for offset in offsets],
        )

    def run(self, start, **options) -> StreamingJob:
        paths = {"output": self.output, "checkpoint": self.checkpoint}
        job = start(self.spark, self.topic, **paths | options, interval=AVAILABLE_NOW)
        assert job.wait(timeout=120)
        return job

    def landed(self) -> list[int]:
        return [
            n for (n,) in rows(self.spark.read.parquet(self.output).select("quantity"))
        ]


@pytest.fixture
def site(spark, tmp_path) -> ConsumerHarness:
    topic, output, checkpoint = (
        f"{tmp_path}/{name}" for name in ("topic", "out", "checkpoint")
    )
    return ConsumerHarness(spark, FolderTopic(topic), output, checkpoint)


@parametrize_consumers
def test_restart_reads_only_new_messages(site, start):
    site.send(1, 2)
    first_job = site.run(start)
    site.send(3)
    second_job = site.run(start)
    third_job = site.run(start)
    assert [job.rows_read() for job in (first_job, second_job, third_job)] == [2, 1, 0]
    assert first_job.id == second_job.id == third_job.id
    assert site.landed() == [1, 2, 3]
    assert Path(site.output, "country=Norway").is_dir()


@parametrize_consumers
def test_job_runs_in_background_until_stopped(spark, site, start):
    job = start(
        spark,
        site.topic,
        site.output,
        site.checkpoint,
        interval=0.1,
        name="night_shift",
    )
    assert job.name == "night_shift"
    assert not job.wait(timeout=0)
    site.send(1)
    job.catch_up()
    job.stop()
    assert job.wait(timeout=0)
    assert site.landed() == [1]
    assert site.run(start).rows_read() == 0


def test_jobs_of_same_type_run_concurrently(spark, site, tmp_path):
    site.send(1)
    other_job = start_enriching(
        spark, site.topic, f"{tmp_path}/other", f"{tmp_path}/other_checkpoint"
    )
    assert site.run(start_enriching).name != other_job.name
    assert site.landed() == [1]


@parametrize_consumers
def test_malformed_messages_are_quarantined_unchanged(spark, site, start):
    publish_messages(
        site.topic,
        [make_message(0, make_line()), make_message(1, b"\x0cab", msg_key=b"\xff")],
    )
    site.run(start)
    assert site.landed() == [2]
    quarantined_df = spark.read.parquet(enriching.default_quarantine_path(site.output))
    assert rows(quarantined_df) == [(0, 1, NOON, b"\xff", b"\x0cab")]


@pytest.mark.parametrize(
    ("start", "value", "complaint"),
    [
        (start_enriching, b"\x0cab", "malformed payload"),
        (start_enriching, make_line(invoice_date="soon"), "invoice date 'soon'"),
        (start_sql_consumer, b"", "malformed payload"),
    ],
)
def test_strict_mode_fails_without_committing(spark, site, start, value, complaint):
    publish_messages(site.topic, [make_message(0, make_line()), make_message(1, value)])
    with pytest.raises(StreamingQueryException, match=complaint):
        site.run(start, strict=True)
    assert count_committed_rows(spark, site.output) == 0


def test_crash_before_commit_does_not_duplicate_rows(spark, site):
    site.send(1)
    job = start_enriching(spark, site.topic, site.output, site.checkpoint, interval=0)
    batch_id = drills.crash_before_commit(job, "lines", lambda: site.send(2))
    assert site.landed() == [1, 2]
    assert Path(site.checkpoint, f"lines/offsets/{batch_id}").exists()
    assert not Path(site.checkpoint, f"lines/commits/{batch_id}").exists()

    site.send(3)
    site.run(start_enriching)
    assert site.landed() == [1, 2, 3]


def test_stop_waits_for_in_flight_batch(spark, site):
    site.send(1, 2)
    job = start_sql_consumer(spark, site.topic, site.output, site.checkpoint, delay=1)
    while not Path(site.checkpoint, "lines/offsets/0").exists():
        assert not job.wait(timeout=0)
    job.stop()
    assert site.landed() == [1, 2]


def test_committed_row_count_ignores_orphan_files(spark, site):
    site.send(1, 2)
    site.run(start_enriching)
    (committed_file,) = Path(site.output).glob("country=*/*.parquet")
    pq.write_table(
        pq.ParquetFile(committed_file).read(),
        committed_file.with_name("part-orphan.parquet"),
    )
    assert count_committed_rows(spark, site.output) == 2


def test_rejects_mismatched_output_and_checkpoint(site, tmp_path):
    site.send(1)
    site.run(start_enriching)
    for path_option in ("checkpoint", "output"):
        with pytest.raises(CheckpointMismatchError):
            site.run(start_enriching, **{path_option: f"{tmp_path}/other"})


def test_resumes_from_savepoint(site, tmp_path):
    savepoint = f"{tmp_path}/savepoint"
    site.send(1, 2)
    first_job = site.run(start_sql_consumer)
    first_job.stop_with_savepoint(savepoint)
    site.send(3)
    resumed_job = site.run(
        start_sql_consumer, savepoint=savepoint, checkpoint=f"{tmp_path}/second"
    )
    assert (resumed_job.id, resumed_job.rows_read(), site.landed()) == (
        first_job.id,
        1,
        [1, 2, 3],
    )

    with pytest.raises(FileExistsError):
        resumed_job.stop_with_savepoint(savepoint)
    with pytest.raises(CheckpointMismatchError):
        site.run(
            start_sql_consumer, savepoint=savepoint, checkpoint=f"{tmp_path}/outdated"
        )
    with pytest.raises(FileNotFoundError):
        site.run(
            start_sql_consumer,
            savepoint=f"{tmp_path}/none",
            checkpoint=f"{tmp_path}/third",
        )


def test_custom_statement_writes_to_catalog_table(spark, site):
    sql = f"SELECT * FROM {SOURCE_VIEW} WHERE quantity >= :least"
    options = {
        "statement": Statement(sql, parameters={"least": 2}),
        "table": "large_lines",
    }
    for offsets in [(1, 2), (3,)]:
        site.send(*offsets)
        site.run(start_sql_consumer, **options)
    assert rows(spark.sql("SELECT quantity FROM large_lines")) == [(2,), (3,)]
    table_columns = spark.catalog.listColumns("large_lines")
    assert [column.name for column in table_columns if column.isPartition] == [
        "country"
    ]


def test_delay_function_sleeps_per_row_and_preserves_values(spark):
    register_delay_function(spark)
    text_df = columns(spark, text=["a", "", None]).coalesce(1)
    no_delay_df = text_df.selectExpr(
        "delay_string(text, -1D)", "delay_string(text, double(NULL))"
    )
    assert rows(no_delay_df) == [("", ""), ("a", "a"), (None, None)]
    start_time = time.monotonic()
    assert rows(text_df.selectExpr("delay_string(text, 0.5D)")) == rows(text_df)
    assert time.monotonic() - start_time >= 1.5


def test_throttled_consumer_reports_batches_beyond_progress_retention(
    spark, configure, awkward_dir
):
    configure("spark.sql.streaming.numRecentProgressUpdates", 8)
    backlog = read_table(spark, awkward_dir, "topic_messages").count()
    report = stream_slowdown_progress(
        spark, awkward_dir, delay=0.005, batches=12
    ).collect()
    assert [batch.batch_id for batch in report] == list(range(12))
    for batch in report:
        backlog -= batch.input_rows
        assert batch.backlog_rows == backlog
        assert batch.duration_seconds > 0.004 * batch.input_rows
    assert backlog == 0


@pytest.mark.parametrize(
    ("start", "seconds"), [(start_enriching, 10), (start_sql_consumer, 5)]
)
def test_default_trigger_intervals(spark, site, start, seconds):
    job = start(spark, site.topic, site.output, site.checkpoint)
    intervals_ms = {
        query._jsq.streamingQuery().trigger().intervalMs() for query in job.queries
    }
    assert intervals_ms == {1000 * seconds}


@parametrize_consumers
def test_consumer_group_offsets_track_committed_batches(spark, site, tmp_path, start):
    group = ConsumerGroup("night shift", f"{tmp_path}/positions")

    def get_lag() -> list[tuple]:
        lag_df = compute_consumer_lag(site.topic.read(spark), group.commits(spark))
        return rows(lag_df.select("group_name", "next_offset", "unread_messages"))

    site.send(1, 5)
    job = start(
        spark, site.topic, site.output, site.checkpoint, group=group, interval=0
    )
    drills.crash_before_commit(
        job, "lines", lambda: publish_messages(site.topic, [make_message(9, b"?")])
    )
    assert get_lag() == [("night shift", 6, 1)]
    site.run(start, group=group)
    assert get_lag() == [("night shift", 10, 0)]
    assert rows(group.commits(spark).select("commit_id")) == [(0,), (1,)]


def test_routes_each_message_once_to_output_or_dead_letters_across_restarts(
    spark, site, tmp_path
):
    values = [make_line(), None, b"?", make_line(invoice_date="")]
    for first_offset in (0, 4):
        publish_messages(
            site.topic,
            [make_message(n, value) for n, value in enumerate(values, first_offset)],
        )
        site.run(
            enriching.start_enriching_with_dead_letters, dead_letters=f"{tmp_path}/dead"
        )
    reason_by_offset = dict(
        rows(spark.read.parquet(f"{tmp_path}/dead").select("msg_offset", "reason"))
    )
    assert list(reason_by_offset.values()) == ["tombstone", "malformed", "bad_date"] * 2
    assert spark.read.parquet(f"{tmp_path}/dead").count() == 6
    assert site.landed() == [2, 2]


def test_checkpoint_overrides_start_time(site):
    hour = timedelta(hours=1)
    timestamps = {1: NOON - hour, 2: NOON + hour, 3: NOON - hour}
    publish_messages(
        site.topic,
        [
            make_message(n, make_line(quantity=n), sent_at=ts)
            for n, ts in timestamps.items()
        ],
    )
    site.run(enriching.start_reprocessing, start_time=NOON)
    site.send(4)
    site.run(enriching.start_reprocessing, start_time=NOON + 9 * hour)
    assert site.landed() == [2, 3, 4]


def test_price_check_restart_reuses_initial_prices_without_duplicate_alerts(
    spark, site, tmp_path
):
    alerts_path = f"{tmp_path}/alerts"
    for offset, usual_price in [(1, 0.5), (2, 1.5)]:
        site.send(offset)
        prices_df = columns(
            spark, stock_code=["40112"], usual_price=[usual_price], sales=[1]
        )
        start_price_check(
            spark,
            site.topic,
            prices_df,
            alerts_path,
            site.checkpoint,
            interval=AVAILABLE_NOW,
        ).wait()
    alerts_df = read_alerts(spark, alerts_path).select("msg_offset", "alert")
    assert rows(alerts_df) == [(1, "high"), (2, "high")]


def test_consumer_can_start_before_producer(spark, site, tmp_path):
    content = f"{CSV_HEADER_LINE}\n1,A,,3,3/7/2024 9:05,2,,Norway".encode()
    input_df = export_rows(
        create_df(spark, [{"file_id": 1, "file_bytes": content}], EXPORT_FILE_SCHEMA)
    )
    paths = flows.FlowPaths.below(str(tmp_path))
    output_df = flows.run_enriching_flow(
        input_df, site.topic, paths, consumer_first=True
    )
    assert rows(output_df.select("total_amount")) == [(6.0,)]


def test_verification_detects_country_mismatch(spark):
    with pytest.raises(flows.VerificationError, match="2 countries differ"):
        flows.verify_landing(
            create_df(spark, [make_line()]),
            create_df(spark, [make_line(country="Chad")]),
        )


@pytest.mark.parametrize(
    "positions", [[(0, 0), (1, 0), (2, 0)], [(0, 1), (0, 2), (0, 2**40)]]
)
def test_splits_three_messages_into_three_equal_batches(spark, positions):
    messages_df = create_df(
        spark,
        (make_message(n, None, partition_id=p) for p, n in positions),
        MESSAGE_SCHEMA,
    )
    assert [
        batch_df.count() for batch_df in drills.split_into_batches(messages_df, 3)
    ] == [1, 1, 1]
