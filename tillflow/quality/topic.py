"""Checks on topic integrity and consumer progress."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day, minutes_between
from tillflow.ingest.messages import decode, decode_messages
from tillflow.operators.lines import filter_valid_dates
from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import (
    integer_block,
    magnitude_block,
    running_max,
    running_min,
    running_sum,
    group_total,
    with_running_aggregates,
)
from tillflow.operators.staging import materialize
from tillflow.schema import POSITION_COLUMNS

# Maps each output column to its delay threshold in minutes.
DELAY_THRESHOLDS_MINUTES = {
    "over_10_minutes": 10,
    "over_1_hour": 60,
    "over_1_day": 1440,
    "over_1_week": 10080,
}


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's size, offset gaps, null or wrong keys, and out-of-order timestamps.

    Consecutive messages are compared within each offset block, then across block boundaries.
    """
    message_metadata = decode(messages, ["invoice_no"]).select(
        "partition_id",
        "msg_offset",
        "sent_at",
        integer_block("msg_offset").alias("block"),
        F.coalesce(F.length("msg_value"), F.lit(0)).alias("value_bytes"),
        F.col("msg_key").isNull().alias("null_key"),
        (F.col("msg_key") != F.col("invoice_no").cast("binary")).alias("wrong_key"),
    )
    block_window = Window.partitionBy("partition_id", "block").orderBy("msg_offset")
    block_stats = (
        message_metadata.withColumn(
            "steps_back", F.col("sent_at") < F.lag("sent_at").over(block_window)
        )
        .groupBy("partition_id", "block")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min_by("sent_at", "msg_offset").alias("opens_at"),
            F.max_by("sent_at", "msg_offset").alias("closes_at"),
            F.sum("value_bytes").alias("value_bytes"),
            F.count_if("null_key").alias("null_keys"),
            F.count_if("wrong_key").alias("wrong_keys"),
            F.count_if("steps_back").alias("steps_back"),
        )
    )
    previous_block_end = F.lag("closes_at").over(
        Window.partitionBy("partition_id").orderBy("block")
    )
    partition_stats = (
        block_stats.withColumn("opens_earlier", F.col("opens_at") < previous_block_end)
        .groupBy("partition_id")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *(
                F.sum(c).alias(c)
                for c in ("messages", "value_bytes", "null_keys", "wrong_keys")
            ),
            (F.sum("steps_back") + F.count_if("opens_earlier")).alias(
                "clock_steps_back"
            ),
        )
    )
    key_counts = messages.groupBy("partition_id").agg(
        F.count_distinct("msg_key").alias("distinct_keys")
    )
    skipped_offsets = (
        F.col("last_offset") - F.col("first_offset") - (F.col("messages") - 1)
    )
    return partition_stats.join(key_counts, "partition_id").select(
        "partition_id",
        "messages",
        "first_offset",
        "last_offset",
        skipped_offsets.alias("skipped_offsets"),
        "value_bytes",
        "null_keys",
        "distinct_keys",
        "wrong_keys",
        "clock_steps_back",
    )


def summarize_send_delays(messages: DataFrame) -> DataFrame:
    """Count the lines delayed beyond each of `DELAY_THRESHOLDS_MINUTES`, per send date.

    This shows how long late-arriving data can still change metrics by invoice time. Delays are in
    whole minutes, and lines without a valid date are excluded. Lines counted in `sent_early`
    indicate a till whose clock runs ahead.
    """
    delays = filter_valid_dates(decode_messages(messages, ["invoice_date"])).select(
        truncate_to_day("sent_at").alias("sent_day"),
        minutes_between("invoice_time", "sent_at").alias("minutes"),
    )
    minutes = F.col("minutes")
    return delays.groupBy("sent_day").agg(
        F.count("*").alias("line_count"),
        F.count_if(minutes < 0).alias("sent_early"),
        *(
            F.count_if(minutes > threshold).alias(name)
            for name, threshold in DELAY_THRESHOLDS_MINUTES.items()
        ),
        F.max(minutes).alias("longest_minutes"),
    )


def audit_landed_offsets(
    messages: DataFrame, landed: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Check by offset that each message landed or was quarantined exactly once, per partition.

    Totals alone can match when a duplicate masks a lost message. `missing` counts messages found in
    neither output; `surplus` counts duplicates and rows whose message is not on the topic.
    """
    datasets = {"messages": messages, "landed": landed, "quarantined": quarantined}
    tagged = (
        df.select(*POSITION_COLUMNS, F.lit(name).alias("side"))
        for name, df in datasets.items()
    )
    offset_counts = (
        reduce(DataFrame.union, tagged)
        .groupBy(*POSITION_COLUMNS)
        .agg(*(F.count_if(F.col("side") == name).alias(name) for name in datasets))
    )
    count_diff = F.expr("landed + quarantined - messages")
    return offset_counts.groupBy("partition_id").agg(
        *(F.sum(name).alias(name) for name in datasets),
        F.count_if(count_diff < 0).alias("missing"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus"),
        F.min(F.when(count_diff != 0, F.col("msg_offset"))).alias(
            "first_faulty_offset"
        ),
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits whose offset is below the consumer group's previous one for that partition."""
    with_previous = with_running_aggregates(
        commits,
        by=["group_name", "partition_id"],
        order=["committed_at", "commit_id"],
        block=truncate_to_day("committed_at"),
        previous=running_max(F.struct("committed_at", "commit_id", "next_offset")),
    )
    return with_previous.selectExpr(
        "commit_id",
        "group_name",
        "partition_id",
        "committed_at",
        "previous.next_offset AS previous_offset",
        "next_offset",
        "previous.next_offset - next_offset AS offsets_rewound",
    ).filter("offsets_rewound > 0")


def get_latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest `next_offset` per consumer group and partition, even if it was a rewind."""
    latest_offset = F.max_by("next_offset", F.struct("committed_at", "commit_id"))
    return commits.groupBy("group_name", "partition_id").agg(
        latest_offset.alias("next_offset")
    )


def get_savepoint_offsets(commits: DataFrame, group_name: str) -> DataFrame:
    """Return the `next_offset` of a consumer group's latest savepoint for each `partition_id`."""
    savepoints = commits.filter(
        (F.col("group_name") == group_name) & F.col("is_savepoint")
    )
    return get_latest_committed_offsets(savepoints).drop("group_name")


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread count and oldest unread timestamp per consumer group and partition.

    The committed offsets split each partition into offset ranges. Messages are counted once per
    range, map-side, and a group's lag is the sum of the ranges from its committed offset onward.
    """
    committed_offsets = materialize(get_latest_committed_offsets(commits), "positions")
    boundaries = committed_offsets.groupBy("partition_id").agg(
        F.collect_set("next_offset").alias("cuts")
    )
    range_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    offset_ranges = (
        LookupTable(boundaries, "partition_id")
        .join(messages.select("partition_id", "msg_offset", "sent_at"), "left")
        .groupBy("partition_id", range_start.alias("next_offset"))
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("oldest"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    offset_ranges = materialize(offset_ranges, "stretches")

    # A group with no commit in a partition gets a null offset, which sorts below all other offsets.
    partition_ids = offset_ranges.agg(F.collect_set("partition_id")).scalar()
    group_offsets = (
        committed_offsets.select("group_name")
        .distinct()
        .withColumn("partition_ids", partition_ids)
        .select("group_name", F.explode("partition_ids").alias("partition_id"))
        .join(committed_offsets, ["group_name", "partition_id"], "left")
    )
    partition_window = Window.partitionBy("partition_id")
    unread_window = partition_window.orderBy(F.desc_nulls_last("next_offset"))
    lag = group_offsets.unionByName(offset_ranges, allowMissingColumns=True).select(
        "group_name",
        "partition_id",
        "next_offset",
        (F.max("last_offset").over(partition_window) + 1).alias("end_offset"),
        F.coalesce(F.sum("messages").over(unread_window), F.lit(0)).alias(
            "unread_messages"
        ),
        F.min("oldest").over(unread_window).alias("oldest_unread_at"),
    )
    return lag.filter(F.col("group_name").isNotNull())


def compute_commit_latency(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute exact commit latency percentiles in milliseconds, per consumer group and send date.

    A message's latency is the time until the earliest commit past its offset. That commit is found
    with a running minimum over a partition's commits and messages in descending offset order, which
    avoids joining them.
    """
    group_names = commits.agg(F.collect_set("group_name")).scalar()
    send_events = messages.select(
        *POSITION_COLUMNS, "sent_at", group_names.alias("groups")
    )
    events = (
        send_events.withColumn("group_name", F.explode("groups"))
        .drop("groups")
        .unionByName(
            commits.selectExpr(
                "group_name", "partition_id", "next_offset msg_offset", "committed_at"
            ),
            allowMissingColumns=True,
        )
    )
    with_commit_time = with_running_aggregates(
        events,
        by=["group_name", "partition_id"],
        order=[F.desc("msg_offset"), F.asc_nulls_first("committed_at")],
        block=-integer_block("msg_offset"),
        covered_at=running_min("committed_at"),
    )
    latency_ms = F.expr(
        "if(covered_at < sent_at, 0, (covered_at - sent_at) DIV INTERVAL 1 MILLISECOND)"
    )
    by_latency = with_commit_time.filter("sent_at IS NOT NULL").groupBy(
        "group_name",
        truncate_to_day("sent_at").alias("sent_day"),
        F.coalesce(latency_ms, F.lit(-1)).alias("wait"),
    )
    committed_count = F.when(F.col("wait") >= 0, F.col("count"))
    cumulative_counts = with_running_aggregates(
        materialize(by_latency.count(), "waits"),
        by=["group_name", "sent_day"],
        order=["wait"],
        block=magnitude_block(F.col("wait") + 1),
        shorter=running_sum(committed_count),
        committed=group_total(committed_count),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * (
            F.col("shorter") + committed_count
        ) >= percent * F.col("committed")
        return F.min(F.when(reaches_percentile, F.col("wait")))

    return cumulative_counts.groupBy("group_name", "sent_day").agg(
        F.sum("count").alias("messages"),
        F.sum(F.expr("if(wait < 0, count, 0)")).alias("uncommitted"),
        percentile(50).alias("median_wait_ms"),
        percentile(99).alias("p99_wait_ms"),
        percentile(100).alias("max_wait_ms"),
    )
