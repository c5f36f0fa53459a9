"""Enriching and SQL consumer jobs on a stored topic: full runs, restarts, resumes and crashes.

Lines are written to `output`, which must not exist yet, and rejected messages to a sibling
directory. If `output` is omitted, both go to scratch space.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillflow.functions.clock import timestamp_ntz_literal
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize, scratch_path
from tillflow.plans.inputs import (
    new_path,
    new_topic,
    read_stored_export_rows,
    open_stored_topic,
)
from tillflow.quality.topic import (
    compute_consumer_lag,
    audit_landed_offsets,
    get_savepoint_offsets,
)
from tillflow.schema import (
    ENRICHED_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    with_position,
)
from tillflow.sources.country_folder import read_country_folder
from tillflow.sources.tables import read_table
from tillflow.streaming import drills, enriching, flows
from tillflow.streaming.dead_letters import DeadLetterReplay
from tillflow.streaming.job import AVAILABLE_NOW, StreamingJob, read_batch_progress
from tillflow.streaming.positions import ConsumerGroup
from tillflow.streaming.sql_consumer import PASS_THROUGH, Statement, start_sql_consumer

START_OF_APRIL = datetime(2024, 4, 1)


def stream_enriched_to_parquet(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the topic to Parquet with the enriching consumer and return the output rows."""
    paths = _new_paths(spark, output)
    enriching.start_enriching(
        spark,
        open_stored_topic(data_dir),
        paths.output,
        paths.checkpoint,
        interval=AVAILABLE_NOW,
    ).wait()
    return read_country_folder(spark, paths.output, ENRICHED_SCHEMA)


def stream_sql_passthrough(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the topic to Parquet unchanged with the SQL consumer and return the output rows."""
    paths = _new_paths(spark, output)
    start_sql_consumer(
        spark,
        open_stored_topic(data_dir),
        paths.output,
        paths.checkpoint,
        interval=AVAILABLE_NOW,
    ).wait()
    return read_country_folder(spark, paths.output)


def verify_landed_offsets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Consume the topic and audit the output for missing or duplicate offsets."""
    topic = open_stored_topic(data_dir)
    paths = _new_paths(spark, output)
    enriching.start_enriching(
        spark,
        topic,
        paths.output,
        paths.checkpoint,
        keep_position=True,
        interval=AVAILABLE_NOW,
    ).wait()
    landed = read_country_folder(spark, paths.output, with_position(ENRICHED_SCHEMA))
    quarantined = spark.read.schema(MESSAGE_SCHEMA).parquet(
        enriching.default_quarantine_path(paths.output)
    )
    return audit_landed_offsets(topic.read(spark), landed, quarantined)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the topic's valid lines and return the dead letters with their rejection reasons."""
    paths = _new_paths(spark, output)
    dead_letter_path = f"{paths.output}_dead_letters"
    enriching.start_enriching_with_dead_letters(
        spark,
        open_stored_topic(data_dir),
        paths.output,
        dead_letter_path,
        paths.checkpoint,
        interval=AVAILABLE_NOW,
    ).wait()
    return spark.read.schema(enriching.DEAD_LETTER_SCHEMA).parquet(dead_letter_path)


def replay_dead_letters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Consume a copy of the topic, replay its dead letters twice, and return their outcomes."""
    topic = new_topic(spark)
    paths = _new_paths(spark, output)
    dead_letter_path = f"{paths.output}_dead_letters"
    replay = DeadLetterReplay(spark, topic, scratch_path(spark, "replayed"))

    def run_consumer() -> DataFrame:
        consumer_paths = (paths.output, dead_letter_path, paths.checkpoint)
        enriching.start_enriching_with_dead_letters(
            spark, topic, *consumer_paths, keep_position=True, interval=AVAILABLE_NOW
        ).wait()
        return spark.read.schema(enriching.DEAD_LETTER_SCHEMA).parquet(dead_letter_path)

    topic.append(open_stored_topic(data_dir).read(spark))
    for _ in range(2):
        replay.run(run_consumer())
    dead_letters = run_consumer()
    return replay.verify(
        dead_letters,
        read_country_folder(spark, paths.output, with_position(ENRICHED_SCHEMA)),
    )


def reprocess_topic_from_time(
    spark: SparkSession,
    data_dir: str,
    *,
    start_time: datetime = START_OF_APRIL,
    output: str | None = None,
) -> DataFrame:
    """Reprocess the topic from `start_time` with a new consumer and return the output rows."""
    paths = _new_paths(spark, output)
    enriching.start_reprocessing(
        spark,
        open_stored_topic(data_dir),
        start_time,
        paths.output,
        paths.checkpoint,
        interval=AVAILABLE_NOW,
    ).wait()
    return spark.read.schema(with_position(ENRICHED_SCHEMA).toNullable()).parquet(
        paths.output
    )


def enriched_stream_restart(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the enriching consumer three times on one checkpoint; return output metrics per run.

    The first run reads messages sent before April, the second the rest, and the third nothing new.
    """
    messages = open_stored_topic(data_dir).read(spark)
    before_april = F.col("sent_at") < timestamp_ntz_literal(START_OF_APRIL)
    topic = new_topic(spark)
    paths = _new_paths(spark, output)
    run_metrics = []
    for run_no, new_messages in enumerate(
        [messages.filter(before_april), messages.filter(~before_april), None], 1
    ):
        if new_messages is not None:
            topic.append(new_messages)
        enriching.start_enriching(
            spark, topic, paths.output, paths.checkpoint, interval=AVAILABLE_NOW
        ).wait()
        landed = read_country_folder(spark, paths.output, ENRICHED_SCHEMA)
        country_metrics = landed.groupBy(F.lit(run_no).alias("run_no"), "country").agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity_total"),
            F.max("invoice_date_parsed").alias("latest_invoice_time"),
        )
        run_metrics.append(materialize(country_metrics, "measurement"))
    return reduce(DataFrame.union, run_metrics)


def sql_stream_savepoint_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    group_name: str = "sql-writer",
    output: str | None = None,
) -> DataFrame:
    """Stop the SQL consumer with a savepoint at `group_name`'s last savepoint offsets, then resume.

    Returns the landed rows with their partition, offset and the number of the run that wrote them.
    """
    stop_offsets = get_savepoint_offsets(
        read_table(spark, data_dir, "offset_commits"), group_name
    )
    messages = LookupTable(stop_offsets, "partition_id").join(
        open_stored_topic(data_dir).read(spark), "left"
    )
    before_stop = F.coalesce(F.col("msg_offset") < F.col("next_offset"), F.lit(False))
    topic, output = new_topic(spark), _new_paths(spark, output).output
    sink_schema = with_position(
        StructType([StructField("run_no", IntegerType()), *RECORD_SCHEMA])
    )

    def run_consumer(
        run_no: int, new_messages: DataFrame, savepoint: str | None = None
    ) -> StreamingJob:
        topic.append(new_messages)
        sql = f"SELECT :run_no AS run_no, * FROM ({PASS_THROUGH.text})"
        job = start_sql_consumer(
            spark,
            topic,
            output,
            scratch_path(spark, "checkpoint"),
            statement=Statement(
                sql, with_position(RECORD_SCHEMA), sink_schema, {"run_no": run_no}
            ),
            savepoint=savepoint,
            interval=AVAILABLE_NOW,
        )
        job.wait()
        return job

    savepoint = scratch_path(spark, "savepoint")
    run_consumer(1, messages.filter(before_stop)).stop_with_savepoint(savepoint)
    run_consumer(2, messages.filter(~before_stop), savepoint)
    return read_country_folder(spark, output, sink_schema)


def stream_commit_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    group_name: str = "sql-writer",
    output: str | None = None,
) -> DataFrame:
    """Run the SQL consumer twice, committing group offsets, and return its lag after each run.

    The first run reads each partition up to its first message of April, and the second the rest.
    """
    all_messages = open_stored_topic(data_dir).read(spark)
    first_april_offset = F.min(
        F.when(
            F.col("sent_at") >= timestamp_ntz_literal(START_OF_APRIL),
            F.col("msg_offset"),
        )
    )
    partition_stats = all_messages.groupBy("partition_id").agg(
        first_april_offset.alias("stop"), F.count("*").alias("size")
    )
    partition_stats = LookupTable(partition_stats, "partition_id")
    before_stop = F.expr("stop IS NULL OR msg_offset < stop")
    topic = new_topic(spark)
    paths = _new_paths(spark, output)
    sink_schema = with_position(RECORD_SCHEMA)
    group = ConsumerGroup(group_name, scratch_path(spark, "positions"))

    def run_consumer(run_no: int, new_messages: DataFrame) -> DataFrame:
        topic.append(new_messages)
        start_sql_consumer(
            spark,
            topic,
            paths.output,
            paths.checkpoint,
            statement=Statement(PASS_THROUGH.text, sink_schema, sink_schema),
            group=group,
            interval=AVAILABLE_NOW,
        ).wait()
        landed_counts = (
            read_country_folder(spark, paths.output, sink_schema)
            .groupBy("partition_id")
            .count()
        )
        consumer_lag = compute_consumer_lag(all_messages, group.commits(spark))
        partition_lag = partition_stats.rows.join(consumer_lag, "partition_id", "left")
        report = partition_lag.join(landed_counts, "partition_id", "left").select(
            F.lit(run_no).alias("run_no"),
            F.lit(group_name).alias("group_name"),
            "partition_id",
            "next_offset",
            F.coalesce("count", F.lit(0)).alias("landed_rows"),
            F.coalesce("unread_messages", "size").alias("unread_messages"),
        )
        return materialize(report, "lag")

    messages = partition_stats.join(all_messages)
    return run_consumer(1, messages.filter(before_stop)).union(
        run_consumer(2, messages.filter(~before_stop))
    )


def stream_crash_exactly_once(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Consume the topic in three batches, crashing in the second; return the committed rows."""
    first_batch, second_batch, third_batch = drills.split_into_batches(
        open_stored_topic(data_dir).read(spark), 3
    )
    topic = new_topic(spark)
    paths = _new_paths(spark, output)

    def start_consumer(interval: float | None) -> StreamingJob:
        return enriching.start_enriching(
            spark,
            topic,
            paths.output,
            paths.checkpoint,
            keep_position=True,
            interval=interval,
        )

    topic.append(first_batch)
    drills.crash_before_commit(
        start_consumer(interval=0), "lines", lambda: topic.append(second_batch)
    )
    topic.append(third_batch)
    start_consumer(AVAILABLE_NOW).wait()
    return read_country_folder(spark, paths.output, with_position(ENRICHED_SCHEMA))


def stream_slowdown_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    delay: float = 0.00002,
    batches: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Drain the topic with a SQL consumer throttled by `delay` per row; return batch progress."""
    topic = new_topic(spark)
    paths = _new_paths(spark, output)
    backlog = drills.queue_as_backlog(
        open_stored_topic(data_dir).read(spark), topic, batches
    )
    progress_path = scratch_path(spark, "progress")
    start_sql_consumer(
        spark,
        topic,
        paths.output,
        paths.checkpoint,
        delay=delay,
        progress=progress_path,
        interval=AVAILABLE_NOW,
    ).wait()
    return read_batch_progress(spark, progress_path, backlog)


def _new_paths(spark: SparkSession, output: str | None) -> flows.FlowPaths:
    base_path = new_path(spark, output, "consumer")
    if not output:
        return flows.FlowPaths.below(base_path)
    return flows.FlowPaths(
        base_path, scratch_path(spark, "checkpoint"), f"{base_path}_bad_rows"
    )
