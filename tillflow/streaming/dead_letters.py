"""Repair dead letters and republish each one exactly once.

Each repaired message is first recorded in a ledger with its new partition and offset. Only entries
missing from the topic are then appended, so a replay is idempotent and safe to interrupt. The
ledger also provides lineage from a landed row back to the original message.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.clock import parse_invoice_date, to_utc_timestamp_ntz
from tillflow.ingest.messages import MALFORMED, decode_messages, encode
from tillflow.operators.lines import filter_valid_dates
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import expand_once, materialize, scratch_scope
from tillflow.schema import FIELDS, POSITION_COLUMNS
from tillflow.sources.topics import FolderTopic, partition_for_key
from tillflow.sources.versioned_table import VersionedTable
from tillflow.streaming.flows import VerificationError

_SOURCE_POSITION_COLUMNS = {
    "partition_id": "source_partition",
    "msg_offset": "source_offset",
}

# Schema registry producers prefix the payload with a zero magic byte and a four-byte schema ID.
_REGISTRY_HEADER_BYTES = 5

# Regex replacements that convert other till timestamp formats to the standard, unpadded format.
_DATE_REPLACEMENTS = {
    r"\A +| +\z": "",
    r"\A(\d\d?/\d\d?/\d{4} \d\d?:\d\d):[0-5]\d\z": "$1",
    r"\A(\d\d?/\d\d?)/(\d\d \d\d?:\d\d)\z": "$1/20$2",
    r"\A(\d{4})-(\d\d)-(\d\d) (\d\d:\d\d)\z": "$2/$3/$1 $4",
    r"(?<![^/ ])0(?=\d[/:])": "",
}


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Strip registry headers, normalize dates and return the rows that decode with a valid date."""
    has_header = (F.col("reason") == MALFORMED) & F.expr("startswith(msg_value, X'00')")
    payload = F.when(
        has_header, F.substr("msg_value", F.lit(_REGISTRY_HEADER_BYTES + 1))
    )
    lines = decode_messages(
        dead_letters.withColumn("msg_value", payload.otherwise(F.col("msg_value")))
    )
    other_fields = (name for name in FIELDS if name != "invoice_date")
    normalized_date = expand_once(
        F.struct(_normalize_date("invoice_date").alias("invoice_date"))
    )
    return filter_valid_dates(
        lines.select(*POSITION_COLUMNS, *other_fields, normalized_date)
    )


class DeadLetterReplay:
    """Republishes dead letters to `topic`. Must be the topic's only producer while running."""

    def __init__(self, spark: SparkSession, topic: FolderTopic, ledger_path: str):
        self._spark, self._topic = spark, topic
        self._ledger = VersionedTable(spark, ledger_path, None)

    def run(self, dead_letters: DataFrame) -> int:
        """Republish repairable dead letters that have not been sent yet and return the count."""
        with scratch_scope(self._spark):
            recovered_count = self._send_missing() if self._ledger.exists() else 0
            self._ledger.commit(self._new_entries(dead_letters))
            return recovered_count + self._send_missing()

    def verify(self, dead_letters: DataFrame, landed_df: DataFrame) -> DataFrame:
        """Return each dead letter with `times_landed` and its landed fields.

        `landed_df` must include the partition and offset columns. Raises `VerificationError` if a
        republished message has not landed exactly once.
        """
        entries = LookupTable(
            self._ledger.read().select(
                *POSITION_COLUMNS, *_SOURCE_POSITION_COLUMNS.values()
            ),
            *POSITION_COLUMNS,
        )
        by_source_position = entries.join(landed_df).groupBy(
            *(F.col(v).alias(k) for k, v in _SOURCE_POSITION_COLUMNS.items())
        )
        field_aggs = (F.first(name).alias(name) for name in FIELDS)
        landed_lookup = LookupTable(
            by_source_position.agg(F.count("*").alias("times_landed"), *field_aggs),
            *POSITION_COLUMNS,
            once=F.count_if(F.col("times_landed") == 1),
        )
        if mismatch_count := entries.row_count - landed_lookup.measured["once"]:
            raise VerificationError(
                f"{mismatch_count} republished letters did not land exactly once"
            )
        return landed_lookup.join(
            dead_letters.select(*POSITION_COLUMNS, "reason"), "left"
        ).fillna(0, ["times_landed"])

    def _new_entries(self, dead_letters: DataFrame) -> DataFrame:
        source_columns = list(_SOURCE_POSITION_COLUMNS.values())
        lines = repair_dead_letters(dead_letters).withColumnsRenamed(
            _SOURCE_POSITION_COLUMNS
        )
        if self._ledger.exists():
            lines = lines.join(self._ledger.read(), source_columns, "left_anti")
        offset = F.monotonically_increasing_id() + self._topic.end_offset(self._spark)
        messages = materialize(
            encode(lines, source_columns).withColumn("msg_offset", offset), "letters"
        )
        return messages.withColumn(
            "partition_id", partition_for_key(self._topic.partitions)
        )

    def _send_missing(self) -> int:
        entries = LookupTable(
            self._ledger.read(), *POSITION_COLUMNS, first=F.min("msg_offset")
        )
        is_recent = F.col("msg_offset") >= entries.measured["first"]
        recent_df = self._topic.read(self._spark).filter(is_recent)
        published_df = materialize(
            entries.join(recent_df.selectExpr(*POSITION_COLUMNS, "msg_value found")),
            "sent",
        )
        if not published_df.filter("NOT found <=> msg_value").isEmpty():
            raise VerificationError("another producer has taken the replay's offsets")
        missing = LookupTable(
            entries.rows.join(published_df, list(POSITION_COLUMNS), "left_anti"),
            *POSITION_COLUMNS,
        )
        if missing.row_count:
            self._topic.append(
                missing.rows.withColumn("sent_at", to_utc_timestamp_ntz("now()"))
            )
        return missing.row_count


def _normalize_date(date_column: str) -> Column:
    normalized = F.col(date_column)
    for pattern, replacement in _DATE_REPLACEMENTS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.when(parse_invoice_date(date_column).isNull(), normalized).otherwise(
        F.col(date_column)
    )
