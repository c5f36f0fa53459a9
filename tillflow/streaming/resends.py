"""Deduplicate messages that producer retries write to the topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import interval_literal, time_bucket_index
from tillflow.ingest.messages import decode_messages
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize
from tillflow.schema import FIELDS, POSITION_COLUMNS
from tillflow.sources.versioned_table import BatchId
from tillflow.streaming.live_table import LiveTable

_ORDER_COLUMNS = ("sent_at", *POSITION_COLUMNS)


class FirstSends(LiveTable):
    """Decoded messages with duplicates from producer retries removed.

    A message is a duplicate if an identical payload was sent at most `RETRY_SPAN` earlier, even if
    that earlier message was itself a duplicate. Payloads are compared by SHA-256 digest. Clocks can
    move backwards, so the original may arrive after its duplicate, which is then retracted.

    Only a payload's first message in each time bucket of length `RETRY_SPAN` can be retained.
    Duplicates are therefore pre-aggregated to one row per bucket before being shuffled to one task.
    """

    name = "first_sends"
    period = timedelta(hours=1)
    RETRY_SPAN = timedelta(minutes=10)

    def read(self) -> DataFrame:
        return self._rows_of(self._kept).drop(self._period_column)

    def _declare_tables(self) -> None:
        self._kept = self._table_by_period("kept")
        self._sightings = self._table_by_period("sightings")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
        return decode_messages(stream_df).select(*_ORDER_COLUMNS, *FIELDS, digest)

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        buckets_df = batch_df.groupBy(
            "digest", time_bucket_index("sent_at", self.RETRY_SPAN)
        ).agg(
            F.min(F.struct(*_ORDER_COLUMNS, *FIELDS)).alias("first"),
            F.max("sent_at").alias("last_sent_at"),
        )
        candidates_df = buckets_df.select(
            "digest", "first.*", "last_sent_at", F.lit(True).alias("is_new")
        )
        candidates_df = materialize(
            self._with_period(candidates_df, "sent_at"), "first-sends"
        )

        if self._sightings.exists():
            self._keep_beside_stored(candidates_df, batch_id)
        else:
            self._kept.commit(self._survivors(candidates_df), batch=batch_id)
        seen_df = candidates_df.select(
            "digest", *_ORDER_COLUMNS, "last_sent_at", self._period_column
        )
        self._sightings.commit(seen_df, batch=batch_id)

    def _keep_beside_stored(self, candidates_df: DataFrame, batch_id: BatchId) -> None:
        """Append non-duplicates, rewriting a partition only if one of its messages is retracted."""
        periods = self._periods_near(
            self._sightings.partitions_of(candidates_df),
            before=self.RETRY_SPAN,
            after=self.RETRY_SPAN,
        )
        digest_lookup = LookupTable(candidates_df.select("digest").distinct(), "digest")
        seen_df = digest_lookup.join(self._sightings.read(periods), "left_semi")
        combined_df = candidates_df.unionByName(
            materialize(seen_df, "sightings"), allowMissingColumns=True
        )

        is_duplicate_of_new = self._follows(
            F.when(F.col("is_new"), F.col("last_sent_at"))
        )
        retracted_df = combined_df.withColumn("resent", is_duplicate_of_new).filter(
            "resent AND is_new IS NULL"
        )
        retracted_lookup = LookupTable(
            retracted_df.select(*POSITION_COLUMNS), *POSITION_COLUMNS
        )
        self._kept.replace(
            retracted_lookup,
            self._survivors(combined_df),
            partitions=periods,
            batch=batch_id,
        )

    def _survivors(self, candidates_df: DataFrame) -> DataFrame:
        return (
            candidates_df.withColumn("resent", self._follows(F.col("last_sent_at")))
            .filter("is_new AND NOT resent")
            .select(*POSITION_COLUMNS, "sent_at", *FIELDS, self._period_column)
        )

    def _follows(self, last_sent_at: Column) -> Column:
        """Flag rows sent at most `RETRY_SPAN` after an earlier identical payload's `last_sent_at`."""
        window = Window.partitionBy("digest").orderBy(*_ORDER_COLUMNS)
        previous_sent_at = F.max(last_sent_at).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(
            F.col("sent_at") <= previous_sent_at + interval_literal(self.RETRY_SPAN),
            F.lit(False),
        )
