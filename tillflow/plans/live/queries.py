"""Queries that backfill each live table from an entire stored stream.

Each table is written to `output`, which must not exist yet, or to scratch space by default.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.staging import scratch_path
from tillflow.plans.inputs import read_landed_lines, new_path, open_stored_topic
from tillflow.reports.products import get_most_frequent_prices
from tillflow.schema import EXPORT_FILE_SCHEMA, POSITION_COLUMNS
from tillflow.sources.tables import stream_parquet, table_path
from tillflow.streaming.aggregates import HeavyProducts, HourlyRevenue, ProductDemand
from tillflow.streaming.export_loader import ExportLoader
from tillflow.streaming.job import AVAILABLE_NOW
from tillflow.streaming.lateness import LateLines
from tillflow.streaming.live_table import LiveTable
from tillflow.streaming.prices import LatestPrices, read_alerts, start_price_check
from tillflow.streaming.resends import FirstSends
from tillflow.streaming.returns import CheckedReturns
from tillflow.streaming.sessions import CustomerSessions, InvoiceDeliveries

# A backfill loads months of history at once, so partitions can span longer than for a live topic.
BACKFILL_PERIOD = timedelta(weeks=1)


def stream_hourly_country_revenue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate line counts, sales and returns by country and hour of invoice time."""
    return _backfill_from_topic(_create_table(HourlyRevenue, spark, output), data_dir)


def stream_sliding_product_demand(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the top ten products by demand in each 24-hour window, sliding by six hours."""
    return _backfill_from_topic(_create_table(ProductDemand, spark, output), data_dir)


def stream_approx_heavy_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the topic's most frequent products (heavy hitters) in bounded memory."""
    return _backfill_from_topic(_create_table(HeavyProducts, spark, output), data_dir)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Group each customer's activity into shopping sessions."""
    return _backfill_from_topic(
        _create_table(CustomerSessions, spark, output), data_dir
    )


def stream_assemble_invoices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reassemble invoices from their line-level messages."""
    return _backfill_from_topic(
        _create_table(InvoiceDeliveries, spark, output), data_dir
    )


def stream_drop_resent_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the topic's records without the duplicates caused by producer retries."""
    return _backfill_from_topic(_create_table(FirstSends, spark, output), data_dir)


def stream_match_returns(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check whether the customer's purchases in the prior 14 days cover each streamed return."""
    return _backfill_from_topic(_create_table(CheckedReturns, spark, output), data_dir)


def stream_late_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return lines more than two hours behind their partition's invoice-time high-water mark."""
    late_lines = _backfill_from_topic(_create_table(LateLines, spark, output), data_dir)
    return late_lines.select(
        *POSITION_COLUMNS, "invoice_no", "invoice_time", "high_mark", "minutes_behind"
    )


def stream_latest_price_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Seed each product's latest price from the landed lines, then upsert from the topic."""
    prices = _create_table(LatestPrices, spark, output)
    prices.fill_from_landed(read_landed_lines(spark, data_dir))
    return _backfill_from_topic(prices, data_dir)


def stream_price_check(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return alerts for streamed sales priced far from the product's most frequent landed price."""
    alerts_path = new_path(spark, output, "alerts")
    checkpoint = scratch_path(spark, "checkpoint")
    reference_prices = get_most_frequent_prices(read_landed_lines(spark, data_dir))
    start_price_check(
        spark,
        open_stored_topic(data_dir),
        reference_prices,
        alerts_path,
        checkpoint,
        interval=AVAILABLE_NOW,
    ).wait()
    return read_alerts(spark, alerts_path)


def stream_csv_folder_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the exports as a file stream, deduplicated by content, and return the load ledger."""
    file_stream = stream_parquet(
        spark, table_path(data_dir, "csv_files"), EXPORT_FILE_SCHEMA
    )
    return _backfill_from_stream(
        _create_table(ExportLoader, spark, output), file_stream
    )


def _create_table[Table: LiveTable](
    kind: type[Table], spark: SparkSession, output: str | None
) -> Table:
    return kind(spark, new_path(spark, output, kind.name), period=BACKFILL_PERIOD)


def _backfill_from_topic(table: LiveTable, data_dir: str) -> DataFrame:
    return _backfill_from_stream(table, open_stored_topic(data_dir).stream(table.spark))


def _backfill_from_stream(table: LiveTable, stream: DataFrame) -> DataFrame:
    table.start(
        stream, scratch_path(table.spark, "checkpoint"), interval=AVAILABLE_NOW
    ).wait()
    return table.read()
