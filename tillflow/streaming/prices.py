"""Streaming price tracking: the latest price per product and alerts for price anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.ingest.messages import decode_messages
from tillflow.operators.lines import filter_valid_dates, filter_product_sales
from tillflow.operators.lookup import fits_broadcast, estimate_size_bytes
from tillflow.schema import POSITION_COLUMNS
from tillflow.sources import files
from tillflow.sources.topics import Topic
from tillflow.sources.versioned_table import BatchId
from tillflow.streaming.enriching import COMMIT_INTERVAL_SECONDS
from tillflow.streaming.job import StreamingJob, parquet_output, start_job
from tillflow.streaming.live_table import LiveTable

LANDED, TOPIC = "landed", "topic"

_SALE_FIELDS = ("invoice_no", "stock_code", "quantity", "unit_price")
_PRICE_CANDIDATE_COLUMNS = ("unit_price", "sold_at", "invoice_no", "origin")

# A product gets one extra salt bucket for each 1/_NUM_SALT_BUCKETS share of all sales.
_NUM_SALT_BUCKETS = 1000


class LatestPrices(LiveTable):
    """The price of each product's latest sale by invoice time, regardless of arrival order.

    Ties are broken by highest invoice number, then highest price, then in favor of landed lines.
    Each batch appends its own latest prices, which are merged with the existing rows on read and
    during periodic compaction.
    """

    name = "latest_prices"

    def read(self) -> DataFrame:
        return _latest(self._rows_of(self._prices))

    def fill_from_landed(self, lines_df: DataFrame) -> None:
        """Backfill the table from lines that have already landed. This is idempotent."""
        self._apply(_select_price_candidates(lines_df, LANDED), BatchId(LANDED))

    def _declare_tables(self) -> None:
        self._prices = self._table("prices", None, _latest)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_price_candidates(
            decode_messages(stream_df, [*_SALE_FIELDS, "invoice_date"]), TOPIC
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._prices.commit(_latest(batch_df), batch=batch_id)


def _latest(offers: DataFrame) -> DataFrame:
    is_landed = (F.col("origin") == LANDED).alias("is_landed")
    latest_sale = F.max(
        F.struct("sold_at", "invoice_no", "unit_price", is_landed, "origin")
    )
    latest_df = offers.groupBy("stock_code").agg(latest_sale.alias("sale"))
    return latest_df.select(
        "stock_code", *(f"sale.{name}" for name in _PRICE_CANDIDATE_COLUMNS)
    )


def _select_price_candidates(lines_df: DataFrame, origin: str) -> DataFrame:
    sales_df = filter_valid_dates(filter_product_sales(lines_df))
    candidates_df = sales_df.withColumns(
        {"sold_at": F.col("invoice_time"), "origin": F.lit(origin)}
    )
    return candidates_df.select("stock_code", *_PRICE_CANDIDATE_COLUMNS)


def start_price_check(
    spark: SparkSession,
    topic: Topic,
    usual_prices_df: DataFrame,
    alerts_path: str,
    checkpoint: str,
    *,
    factor: float = 2.0,
    interval: float | None = COMMIT_INTERVAL_SECONDS,
    name: str = "price_check",
) -> StreamingJob:
    """Start a job that appends an alert for each sale with an unknown product or anomalous price.

    A price is anomalous if it is above `usual_price * factor` or below `usual_price / factor`.

    `usual_prices_df` must contain `stock_code`, `usual_price` and `sales`, the number of past
    sales. It is snapshotted in the checkpoint directory on the first start, so batches do not
    recompute it and a replayed batch sees the same prices.
    """
    snapshot_path = f"{checkpoint}/usual_prices"
    if not files.exists(spark, snapshot_path):
        staging_path = files.staging_path(snapshot_path)
        usual_prices_df.select("stock_code", "usual_price", "sales").write.parquet(
            staging_path
        )
        files.publish(spark, staging_path, snapshot_path)
    prices_df = spark.read.parquet(snapshot_path)

    unit_price = F.col("unit_price")
    usual_price = F.col("usual_price")
    alert_type = (
        F.when(usual_price.isNull(), "unknown_product")
        .when(unit_price > usual_price * factor, "high")
        .when(unit_price < usual_price / factor, "low")
    )
    sales_df = filter_product_sales(decode_messages(topic.stream(spark), _SALE_FIELDS))
    alerts_df = (
        _join_usual_prices(sales_df, prices_df)
        .select(
            *POSITION_COLUMNS,
            "invoice_no",
            "stock_code",
            unit_price,
            usual_price,
            alert_type.alias("alert"),
        )
        .filter(F.col("alert").isNotNull())
    )
    outputs = [parquet_output("alerts", alerts_df, alerts_path)]
    return start_job(
        spark, outputs, name=name, checkpoint=checkpoint, interval=interval
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read the alerts committed by `start_price_check`."""
    schema = (
        "partition_id bigint, msg_offset bigint, invoice_no string, stock_code string,"
        " unit_price double, usual_price double, alert string"
    )
    return spark.read.schema(schema).parquet(alerts_path)


def _join_usual_prices(sales_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Left join sales to prices, broadcasting the prices if they fit and salting hot keys if not."""
    size_bytes, sales_count = prices_df.agg(
        estimate_size_bytes(prices_df), F.sum("sales")
    ).first()
    if fits_broadcast(prices_df, size_bytes):
        return sales_df.join(F.broadcast(prices_df), "stock_code", "left")
    prices_df = prices_df.withColumn(
        "salts", F.floor(F.col("sales") * _NUM_SALT_BUCKETS / (sales_count or 1)) + 1
    )
    hot_keys_df = F.broadcast(
        prices_df.filter("salts > 1").select("stock_code", "salts")
    )
    salt = F.pmod(F.hash(*POSITION_COLUMNS), F.coalesce("salts", F.lit(1)))
    salted_sales_df = (
        sales_df.join(hot_keys_df, "stock_code", "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    salted_prices_df = prices_df.withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    return salted_sales_df.join(
        salted_prices_df.hint("merge"), ["stock_code", "salt"], "left"
    )
