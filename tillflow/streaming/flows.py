"""End-to-end flows from export rows (see `sources.exports`) through the topic to Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.ingest.producer import DEFAULT_PACE, Pace, is_accepted, publish_exports
from tillflow.operators.staging import materialize_with_metrics, scratch_scope
from tillflow.schema import ENRICHED_SCHEMA
from tillflow.sources.country_folder import read_country_folder
from tillflow.sources.topics import Topic
from tillflow.streaming.enriching import start_enriching
from tillflow.streaming.job import AVAILABLE_NOW
from tillflow.streaming.sql_consumer import start_sql_consumer


class VerificationError(RuntimeError):
    """Raised when the landed data does not match what was published."""


@dataclass(frozen=True)
class FlowPaths:
    """Paths for a flow's output, checkpoint and rejected export rows."""

    output: str
    checkpoint: str
    bad_rows: str

    @classmethod
    def below(cls, base_path: str) -> "FlowPaths":
        """Return the default directory layout under `base_path`."""
        return cls(
            f"{base_path}/lines", f"{base_path}/checkpoint", f"{base_path}/bad_rows"
        )


def run_enriching_flow(
    export_rows: DataFrame,
    topic: Topic,
    paths: FlowPaths,
    *,
    pace: Pace = DEFAULT_PACE,
    consumer_first: bool = False,
) -> DataFrame:
    """Publish the exports, run the enrichment consumer, and return the landed rows.

    With `consumer_first`, the consumer runs concurrently with the producer instead of after it.
    """
    spark = export_rows.sparkSession

    def produce() -> None:
        with scratch_scope(spark):
            publish_exports(export_rows, topic, pace=pace, quarantine=paths.bad_rows)

    if consumer_first:
        job = start_enriching(spark, topic, paths.output, paths.checkpoint, interval=0)
        try:
            produce()
            job.catch_up()
        finally:
            job.stop()
    else:
        produce()
        start_enriching(
            spark, topic, paths.output, paths.checkpoint, interval=AVAILABLE_NOW
        ).wait()
    return read_country_folder(spark, paths.output, ENRICHED_SCHEMA)


def run_verified_sql_flow(
    export_rows: DataFrame, topic: Topic, paths: FlowPaths, *, pace: Pace = DEFAULT_PACE
) -> DataFrame:
    """Publish the exports to a new topic, run the SQL consumer, and call `verify_landing`."""
    spark = export_rows.sparkSession
    publish_result = publish_exports(
        export_rows, topic, pace=pace, quarantine=paths.bad_rows
    )
    start_sql_consumer(
        spark, topic, paths.output, paths.checkpoint, interval=AVAILABLE_NOW
    ).wait()
    sent_df = publish_result.rows.filter(is_accepted())
    return verify_landing(sent_df, read_country_folder(spark, paths.output))


def verify_landing(sent_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Reconcile sent and landed row counts per country; raise `VerificationError` on a mismatch."""
    sent_counts = sent_df.groupBy("country").agg(F.count("*").alias("sent_rows"))
    landed_counts = landed_df.groupBy("country").agg(
        F.count("*").alias("landed_rows"),
        F.sum("quantity").alias("landed_quantity"),
        F.count_distinct("invoice_no").alias("landed_invoices"),
        F.count_if(F.col("customer_id").isNull()).alias("guest_rows"),
    )
    report, totals = materialize_with_metrics(
        sent_counts.join(landed_counts, "country", "full").fillna(0),
        "verification",
        sent=F.sum("sent_rows"),
        landed=F.sum("landed_rows"),
        differing=F.count_if(F.col("sent_rows") != F.col("landed_rows")),
    )
    if totals["differing"]:
        raise VerificationError(
            "{sent} rows sent and {landed} landed; {differing} countries differ".format(
                **totals
            )
        )
    return report
