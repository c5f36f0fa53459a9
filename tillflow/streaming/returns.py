"""Validate streamed returns against the same customer's recent purchases."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import interval_literal, time_bucket_index
from tillflow.functions.lines import has_customer, is_known
from tillflow.ingest.messages import decode_messages
from tillflow.operators.lines import filter_valid_dates, filter_sales_and_returns
from tillflow.operators.lookup import LookupTable
from tillflow.schema import POSITION_COLUMNS
from tillflow.sources.versioned_table import BatchId
from tillflow.streaming.live_table import LiveTable

_JOIN_KEYS = ["customer_id", "stock_code"]
_RETURN_COLUMNS = [*POSITION_COLUMNS, *_JOIN_KEYS, "returned_at", "units_returned"]


class CheckedReturns(LiveTable):
    """Returns enriched with the customer's purchases of that product in the preceding `LOOK_BACK`.

    A purchase that arrives after its return updates the stored result. Sales are partitioned by
    time bucket and by a hash of customer and product (the `shelf` column), so validating a return
    reads only the partitions that can contain matching sales.
    """

    name = "checked_returns"
    LOOK_BACK = timedelta(days=14)
    SHELVES_PER_SPAN = 32

    def read(self) -> DataFrame:
        return self._rows_of(self._returns).drop(self._period_column)

    def _declare_tables(self) -> None:
        self._returns = self._table_by_period("returns")
        self._sales = self._table("sales", "shelf")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        lines_df = decode_messages(
            stream_df, [*_JOIN_KEYS, "quantity", "invoice_date", "unit_price"]
        )
        joinable_df = filter_sales_and_returns(
            lines_df.filter(has_customer() & is_known("stock_code"))
        )
        return filter_valid_dates(joinable_df).select(
            *POSITION_COLUMNS, *_JOIN_KEYS, "invoice_time", "quantity"
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        new_sales_df = (
            batch_df.filter(F.col("quantity") > 0)
            .groupBy(*_JOIN_KEYS, "invoice_time")
            .agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"))
            .withColumn("shelf", self._shelf("invoice_time"))
        )
        returns_df = batch_df.filter(F.col("quantity") < 0).select(
            *POSITION_COLUMNS,
            *_JOIN_KEYS,
            F.col("invoice_time").alias("returned_at"),
            (-F.col("quantity").cast("bigint")).alias("units_returned"),
        )
        if self._sales.exists():
            self._check_beside_stored(returns_df, new_sales_df, batch_id)
        else:
            self._returns.commit(
                self._checked(returns_df, new_sales_df), batch=batch_id
            )
        self._sales.commit(new_sales_df, batch=batch_id)

    def _check_beside_stored(
        self, returns_df: DataFrame, sales_df: DataFrame, batch_id: BatchId
    ) -> None:
        """Validate new returns and revalidate stored returns that a new sale may cover."""
        periods = self._returns.partitions_of(
            self._with_period(sales_df, "invoice_time")
        )
        affected_periods = self._periods_near(periods, after=self.LOOK_BACK)
        first_sales_df = sales_df.groupBy(*_JOIN_KEYS).agg(
            F.min("invoice_time").alias("first_sold_at")
        )
        stored_df = LookupTable(first_sales_df, *_JOIN_KEYS).join(
            self._returns.read(affected_periods)
        )
        stale_lookup = LookupTable(
            stored_df.filter("first_sold_at <= returned_at").select(_RETURN_COLUMNS),
            *POSITION_COLUMNS,
        )

        returns_df = returns_df.unionByName(stale_lookup.rows)
        partition = self._shelf("returned_at")
        partitions_df = returns_df.select(
            F.explode(F.array(partition, partition - self.SHELVES_PER_SPAN))
        ).toDF("shelf")
        recent_sales_df = self._sales.read(self._sales.partitions_of(partitions_df))
        checked_df = self._checked(returns_df, sales_df.unionByName(recent_sales_df))
        self._returns.replace(
            stale_lookup, checked_df, partitions=affected_periods, batch=batch_id
        )

    def _shelf(self, time_column: str) -> Column:
        hash_bucket = F.pmod(F.xxhash64(*_JOIN_KEYS), F.lit(self.SHELVES_PER_SPAN))
        return (
            time_bucket_index(time_column, self.LOOK_BACK) * self.SHELVES_PER_SPAN
            + hash_bucket
        )

    def _checked(self, returns_df: DataFrame, sales_df: DataFrame) -> DataFrame:
        """Sum sales over each return's lookback window without a range join.

        Each minute's sales are added to a running total at their invoice time and subtracted when
        they expire. The total uses one row per customer, product and minute, regardless of the
        number of lines.
        """
        return_times_df = returns_df.select(
            *_JOIN_KEYS, "returned_at", F.lit(True).alias("asked")
        )
        expiry = F.col("invoice_time") + interval_literal(
            self.LOOK_BACK + timedelta(minutes=1)
        )
        sale_delta = (F.col("invoice_time"), F.col("sales"), F.col("units"))
        expiry_delta = (expiry, -F.col("sales"), -F.col("units"))
        deltas_df = sales_df.join(
            returns_df.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
        ).select(
            *_JOIN_KEYS,
            F.stack(F.lit(2), *sale_delta, *expiry_delta).alias(
                "returned_at", "sales", "units"
            ),
        )
        per_minute_df = (
            deltas_df.unionByName(return_times_df, allowMissingColumns=True)
            .fillna(0, ["sales", "units"])
            .groupBy(*_JOIN_KEYS, "returned_at")
            .agg(
                *(F.sum(name).alias(name) for name in ("sales", "units")),
                F.max("asked").alias("asked"),
            )
        )
        cumulative_window = Window.partitionBy(*_JOIN_KEYS).orderBy("returned_at")
        totals_df = per_minute_df.withColumns(
            {
                "matching_sales": F.sum("sales").over(cumulative_window),
                "units_bought": F.sum("units").over(cumulative_window),
            }
        )
        is_covered = (F.col("units_bought") >= F.col("units_returned")).alias("covered")
        joined_df = LookupTable(
            totals_df.filter("asked"), *_JOIN_KEYS, "returned_at"
        ).join(returns_df)
        result_df = joined_df.select(
            *_RETURN_COLUMNS, "matching_sales", "units_bought", is_covered
        )
        return self._with_period(result_df, "returned_at")
