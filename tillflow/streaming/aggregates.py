"""Streaming aggregates over the topic: hourly revenue, product demand and heavy hitters."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import time_bucket_start
from tillflow.functions.lines import total_returns, total_sales
from tillflow.ingest.messages import decode_messages
from tillflow.operators.lines import filter_valid_dates, filter_product_sales
from tillflow.operators.lookup import LookupTable
from tillflow.operators.ranking import top_per_group
from tillflow.operators.staging import materialize
from tillflow.sources.versioned_table import BatchId
from tillflow.streaming.live_table import LiveTable


class HourlyRevenue(LiveTable):
    """Line counts, sales and returns per country and hour of invoice time.

    The streaming aggregation has no watermark: one state row per country and hour is small enough
    to retain, and late data of any age updates its window.
    """

    name = "hourly_revenue"
    output_mode = "update"

    def read(self) -> DataFrame:
        return self._rows_of(self._hours).drop(self._period_column)

    def _declare_tables(self) -> None:
        self._hours = self._table_by_period("hours")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_dates(
                decode_messages(
                    stream, ["quantity", "invoice_date", "unit_price", "country"]
                )
            )
            .groupBy(F.window("invoice_time", "1 hour"), "country")
            .agg(
                F.count("*").alias("line_count"),
                total_sales().alias("sales_amount"),
                total_returns().alias("return_amount"),
            )
            .select(F.col("window.start").alias("window_start"), "*")
            .drop("window")
        )

    def _apply(self, rows: DataFrame, batch: BatchId) -> None:
        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                updates_df, ["window_start", "country"], "left_anti"
            )
            return updates_df.unionByName(unchanged_df)

        self._hours.merge(self._with_period(rows, "window_start"), upsert, batch=batch)


class ProductDemand(LiveTable):
    """Top products by units sold in each sliding window of invoice time.

    Totals only increase, so only the previous top products and those in the batch need ranking.
    """

    name = "product_demand"
    WINDOW = timedelta(hours=24)
    SLIDE = timedelta(hours=6)
    TOP = 10

    def read(self) -> DataFrame:
        columns = ["window_start", "demand_rank", "stock_code", "units", "line_count"]
        return self._rows_of(self._leaders).select(*columns)

    def _declare_tables(self) -> None:
        self._totals = self._table_by_period("totals", self._summed)
        self._leaders = self._table_by_period("leaders")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        lines = decode_messages(
            stream, ["stock_code", "quantity", "invoice_date", "unit_price"]
        )
        return filter_valid_dates(filter_product_sales(lines)).select(
            time_bucket_start("invoice_time", self.SLIDE).alias("window_start"),
            "stock_code",
            F.col("quantity").alias("units"),
            F.lit(1).alias("line_count"),
        )

    def _apply(self, rows: DataFrame, batch: BatchId) -> None:
        # Pre-aggregate per slide interval so only partial sums are replicated to each window.
        durations = (
            f"{delta.total_seconds():.0f} seconds"
            for delta in (self.WINDOW, self.SLIDE)
        )
        window = F.window("window_start", *durations)
        batch_totals = self._summed(
            self._summed(rows).withColumn("window_start", window["start"])
        )
        candidates = batch_totals = materialize(batch_totals, "demand")
        affected = self._totals.partitions_of(batch_totals)
        if self._totals.exists():
            join_keys = ["window_start", "stock_code"]
            batch_keys = LookupTable(batch_totals.select(join_keys), *join_keys)
            prior_totals = batch_keys.join(self._totals.read(affected), "left_semi")
            unchanged_top = batch_keys.join(
                self._leaders.read(affected).drop("demand_rank"), "left_anti"
            )
            candidates = self._summed(
                batch_totals.unionByName(prior_totals)
            ).unionByName(unchanged_top)

        top_products = top_per_group(
            candidates,
            by=["window_start"],
            order=[F.desc("units"), "stock_code"],
            count=self.TOP,
            rank="demand_rank",
        )
        self._leaders.commit(
            top_products, drop=self._leaders.folders(affected), batch=batch
        )
        self._totals.commit(batch_totals, batch=batch)

    def _summed(self, demand: DataFrame) -> DataFrame:
        totals = demand.groupBy("window_start", "stock_code").agg(
            F.sum("units").alias("units"), F.sum("line_count").alias("line_count")
        )
        return self._with_period(totals, "window_start")


class HeavyProducts(LiveTable):
    """Heavy hitters: products on at least 0.5% of all lines, estimated from a fixed-size summary.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012). Counts are never overestimated,
    and are underestimated by less than the total line count divided by `COUNTERS`.
    """

    name = "heavy_products"
    COUNTERS = 1000
    REPORTED_PER_MILLE = 4

    def read(self) -> DataFrame:
        is_frequent = (
            F.col("approx_lines") * 1000
            >= F.col("total_lines") * self.REPORTED_PER_MILLE
        )
        return self._rows_of(self._summary).filter(is_frequent)

    def _declare_tables(self) -> None:
        self._summary = self._table("summary", None)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream, ["stock_code"]).selectExpr(
            "stock_code", "1 AS approx_lines"
        )

    def _apply(self, rows: DataFrame, batch: BatchId) -> None:
        total_lines = rows.count()
        if self._summary.exists():
            summary = self._summary.read()
            total_lines += summary.agg(F.max("total_lines")).first()[0] or 0
            rows = rows.unionByName(summary.drop("total_lines"))

        counts = rows.groupBy("stock_code").agg(F.sum("approx_lines").alias("lines"))
        top_counts = counts.orderBy(F.desc("lines"), "stock_code").limit(
            self.COUNTERS + 1
        )
        global_window = Window.partitionBy()
        exceeds_capacity = F.count("*").over(global_window) > self.COUNTERS
        decrement = F.when(
            exceeds_capacity, F.min("lines").over(global_window)
        ).otherwise(0)
        summary = top_counts.select(
            "stock_code",
            (F.col("lines") - decrement).alias("approx_lines"),
            F.lit(total_lines).cast("bigint").alias("total_lines"),
        )
        self._summary.overwrite(summary, batch=batch)
