"""Tests that retries after mid-task failures do not drop, duplicate or miscount rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import rows
from tests.samples import publish_messages, create_df, make_line, make_message
from tillflow.ingest.messages import decode_messages, encode
from tillflow.operators.lookup import LookupTable
from tillflow.sources.country_folder import read_country_folder
from tillflow.sources.topics import FolderTopic
from tillflow.sources.versioned_table import VersionedTable
from tillflow.streaming.job import AVAILABLE_NOW
from tillflow.streaming.sql_consumer import SOURCE_VIEW, Statement, start_sql_consumer

LINES = [make_line(quantity=quantity) for quantity in range(400)]


@pytest.fixture(autouse=True)
def failing_first_attempts(spark, configure, tmp_path):
    """Register `survives(quantity)`, which kills a task's first attempt after some of its rows."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    failure_marker = tmp_path / "a-task-died"

    def fail_first_attempt(quantities):
        if TaskContext.get().attemptNumber() == 0 and (quantities % 100 == 90).any():
            failure_marker.touch()
            raise RuntimeError("staged loss of a task")
        return quantities.notna()

    spark.udf.register("survives", F.pandas_udf(fail_first_attempt, "boolean"))
    yield
    assert failure_marker.exists()


@pytest.fixture
def shaky_lines(spark):
    return create_df(spark, LINES).where("survives(quantity)")


def assert_stored_exactly_once(stored_df) -> None:
    assert rows(stored_df.select("quantity")) == [
        (record["quantity"],) for record in LINES
    ]


def test_publish_writes_exactly_once_on_task_retry(spark, tmp_path, shaky_lines):
    topic = FolderTopic(f"{tmp_path}/topic")
    assert topic.publish(encode(shaky_lines)) == len(LINES)
    assert_stored_exactly_once(decode_messages(topic.read(spark)))


def test_sql_consumer_writes_exactly_once_on_task_retry(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    output_path = f"{tmp_path}/out"
    publish_messages(
        topic, [make_message(offset, record) for offset, record in enumerate(LINES)]
    )
    flaky_statement = Statement(f"SELECT * FROM {SOURCE_VIEW} WHERE survives(quantity)")
    start_sql_consumer(
        spark,
        topic,
        output_path,
        f"{tmp_path}/checkpoint",
        statement=flaky_statement,
        interval=AVAILABLE_NOW,
    ).wait()
    assert_stored_exactly_once(read_country_folder(spark, output_path))


def test_table_commit_writes_exactly_once_on_task_retry(spark, tmp_path, shaky_lines):
    table = VersionedTable(spark, f"{tmp_path}/table", partition_by=None)
    table.commit(shaky_lines, rebalance=False, max_rows_per_file=30)
    assert_stored_exactly_once(table.read())


def test_lookup_table_row_count_is_correct_on_task_retry(shaky_lines):
    assert LookupTable(shaky_lines, "quantity").row_count == len(LINES)
