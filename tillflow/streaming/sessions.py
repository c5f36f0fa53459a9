"""Gap-based sessionization of lines into customer sessions and invoice deliveries.

Lines are pre-aggregated by key and time bucket (`slot`), with buckets as long as the inactivity
gap. A key's lines in one bucket all belong to the same session, so even a key with billions of
lines has only one row per bucket during sessionization. A late-arriving line can extend a stored
session or merge two sessions.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import interval_literal, time_bucket_index
from tillflow.functions.lines import has_customer, is_known, total_sales
from tillflow.ingest.messages import decode_messages
from tillflow.operators.lines import filter_valid_dates
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize
from tillflow.schema import POSITION_COLUMNS
from tillflow.sources.versioned_table import BatchId
from tillflow.streaming.live_table import LiveTable

# Sessions longer than a period share this partition to avoid scanning all later periods for late data.
_LONG_SESSIONS_PARTITION = -1


class _SessionTable(LiveTable):
    """Sessions per `KEY` with `first_at`, `last_at` and `line_count`, partitioned by end period."""

    KEY: str
    TIME: str
    TOTAL: str
    SILENCE: timedelta

    @abstractmethod
    def _slot_total(self) -> Column:
        """Return the aggregate expression for a time bucket's share of the session's `TOTAL`."""

    @abstractmethod
    def _slot_details(self, lines_df: DataFrame) -> DataFrame:
        """Return the detail rows to store by `KEY` and `slot`, so stored sessions need no arrays."""

    def _complete(self, sessions_df: DataFrame) -> DataFrame:
        """Add non-additive aggregates to new and updated sessions."""
        return sessions_df

    def _declare_tables(self) -> None:
        self._runs = self._table_by_period("runs")
        self._details = self._table_by_period("details")

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        bucketed_lines_df = self._with_period(batch_df, self.TIME).select(
            "*", self._slot(self.TIME)
        )
        self._details.commit(self._slot_details(bucketed_lines_df), batch=batch_id)
        bucket_totals_df = batch_df.groupBy(self.KEY, self._slot(self.TIME)).agg(
            F.min(self.TIME).alias("first_at"),
            F.max(self.TIME).alias("last_at"),
            F.count("*").alias("line_count"),
            self._slot_total().alias(self.TOTAL),
        )
        if not self._runs.exists():
            self._runs.commit(
                self._joined(self._numbered(bucket_totals_df)), batch=batch_id
            )
            return

        periods = self._periods_in_reach(batch_df)
        key_lookup = LookupTable(batch_df.select(self.KEY).distinct(), self.KEY)
        stored_df = key_lookup.join(self._runs.read(periods), "left_semi")
        segments_df = self._numbered(
            bucket_totals_df.unionByName(stored_df, allowMissingColumns=True)
        )
        has_new_lines = F.count("slot").over(Window.partitionBy(self.KEY, "run")) > 0
        segments_df = materialize(
            segments_df.withColumn("changed", has_new_lines).filter("changed"), "runs"
        )
        primary_key = (self.KEY, "first_at")
        stale_lookup = LookupTable(
            segments_df.filter("slot IS NULL").select(*primary_key), *primary_key
        )
        self._runs.replace(
            stale_lookup, self._joined(segments_df), partitions=periods, batch=batch_id
        )

    def _slot(self, time_column: str) -> Column:
        return time_bucket_index(time_column, self.SILENCE).alias("slot")

    def _periods_in_reach(self, lines_df: DataFrame) -> set[int]:
        """Return the partitions that may contain sessions affected by the given lines."""
        periods = self._runs.partitions_of(self._with_period(lines_df, self.TIME))
        affected_periods = self._periods_near(
            periods, before=self.SILENCE, after=self.SILENCE + self.period
        )
        return affected_periods | {_LONG_SESSIONS_PARTITION}

    def _numbered(self, segments_df: DataFrame) -> DataFrame:
        """Assign a session number (`run`) that increments after each gap of at least `SILENCE`."""
        window = Window.partitionBy(self.KEY).orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = F.col("first_at") >= previous_end + interval_literal(
            self.SILENCE
        )
        session_number = F.count_if("opens").over(window)
        return segments_df.withColumn("opens", is_session_start).withColumn(
            "run", session_number
        )

    def _joined(self, segments_df: DataFrame) -> DataFrame:
        sessions_df = segments_df.groupBy(self.KEY, "run").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("line_count").alias("line_count"),
            F.sum(self.TOTAL).alias(self.TOTAL),
        )
        is_long = F.col("last_at") > F.col("first_at") + interval_literal(self.period)
        partition = F.when(is_long, _LONG_SESSIONS_PARTITION).otherwise(
            time_bucket_index("last_at", self.period)
        )
        return self._complete(
            sessions_df.drop("run").withColumn(self._period_column, partition)
        )

    def _with_details(self, sessions_df: DataFrame, agg_expr: Column) -> DataFrame:
        """Add an aggregate over each session's detail rows, reading only the periods it spans."""
        period_bounds = (
            time_bucket_index(name, self.period) for name in ("first_at", "last_at")
        )
        periods_df = sessions_df.select(
            F.explode(F.sequence(*period_bounds)).alias(self._period_column)
        )
        details_df = self._rows_of(
            self._details, self._details.partitions_of(periods_df)
        )
        buckets = F.explode(F.sequence(self._slot("first_at"), self._slot("last_at")))
        return (
            sessions_df.withColumn("slot", buckets)
            .join(details_df.drop(self._period_column), [self.KEY, "slot"])
            .groupBy(*sessions_df.columns)
            .agg(agg_expr)
        )


class CustomerSessions(_SessionTable):
    """Shopping sessions per customer by invoice time, with a 30-minute inactivity gap.

    For sessions longer than a period, invoices are counted on read rather than in every batch.
    """

    name = "customer_sessions"
    KEY, TIME, TOTAL, SILENCE = (
        "customer_id",
        "invoice_time",
        "net_quantity",
        timedelta(minutes=30),
    )

    def read(self) -> DataFrame:
        short_sessions_df = self._rows_of(self._runs).filter(
            F.col(self._period_column) != _LONG_SESSIONS_PARTITION
        )
        long_sessions_df = self._with_invoices(
            self._rows_of(self._runs, [_LONG_SESSIONS_PARTITION]).drop("invoices")
        )
        return short_sessions_df.unionByName(long_sessions_df).select(
            "customer_id",
            F.col("first_at").alias("session_start"),
            F.col("last_at").alias("session_end"),
            "line_count",
            "invoices",
            "net_quantity",
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        fields = ["customer_id", "invoice_no", "quantity"]
        lines_df = decode_messages(stream_df, [*fields, "invoice_date"]).filter(
            has_customer()
        )
        return filter_valid_dates(lines_df).select(*fields, self.TIME)

    def _slot_total(self) -> Column:
        return F.sum("quantity")

    def _slot_details(self, lines_df: DataFrame) -> DataFrame:
        known_invoice_no = F.when(is_known("invoice_no"), F.col("invoice_no")).alias(
            "invoice_no"
        )
        return lines_df.select(
            "customer_id", "slot", known_invoice_no, self._period_column
        ).distinct()

    def _complete(self, sessions_df: DataFrame) -> DataFrame:
        sessions_df = materialize(sessions_df, "sessions")
        is_long = F.col(self._period_column) == _LONG_SESSIONS_PARTITION
        short_sessions_df = self._with_invoices(sessions_df.filter(~is_long))
        return short_sessions_df.unionByName(
            sessions_df.filter(is_long), allowMissingColumns=True
        )

    def _with_invoices(self, sessions_df: DataFrame) -> DataFrame:
        return self._with_details(
            sessions_df, F.count_distinct("invoice_no").alias("invoices")
        )


class InvoiceDeliveries(_SessionTable):
    """Invoice messages grouped into deliveries by send time, with a 5-minute inactivity gap.

    Deliveries and their lines are stored as rows. Only `read` collects the lines into an array.
    """

    name = "invoice_deliveries"
    period = timedelta(hours=1)
    KEY, TIME, TOTAL, SILENCE = (
        "invoice_no",
        "sent_at",
        "sales_amount",
        timedelta(minutes=5),
    )

    def read(self) -> DataFrame:
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("sent_at", *POSITION_COLUMNS, "stock_code"))
        )
        return self._with_details(
            self._rows_of(self._runs), sorted_lines.alias("lines")
        ).select(
            "invoice_no",
            F.col("first_at").alias("first_sent_at"),
            F.col("last_at").alias("last_sent_at"),
            "line_count",
            F.col("lines.stock_code").alias("stock_codes"),
            "sales_amount",
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        fields = ["invoice_no", "stock_code", "quantity", "unit_price"]
        lines_df = decode_messages(stream_df, fields).filter(is_known("invoice_no"))
        return lines_df.select(*POSITION_COLUMNS, *fields, self.TIME)

    def _slot_total(self) -> Column:
        return total_sales()

    def _slot_details(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.drop("quantity", "unit_price")
