"""Export landed lines as CSV files that the producer can read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.ingest.producer import is_accepted, load_rows
from tillflow.operators.lines import with_invoice_time
from tillflow.operators.staging import observe_count, materialize_with_metrics
from tillflow.schema import CSV_HEADERS, FIELDS, RECORD_SCHEMA
from tillflow.session import BALANCED_SCAN_SETTINGS, short_scans, with_defaults
from tillflow.sources.exports import ENCODING, read_export_rows
from tillflow.streaming.flows import VerificationError

UNDATED = "undated"


def export_by_month(
    lines: DataFrame, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Write Latin-1 CSV files to `<path>/export_month=<yyyy-MM>` and return the rows read back.

    Lines the format cannot represent are written unmodified, with a `reason`, as Parquet to
    `quarantine_path` (default `<path>_quarantine`). Raises `VerificationError` if the exported and
    quarantined row counts do not add up to the input row count.
    """
    validated_df = lines.select(*FIELDS, _rejection_reason().alias("reason"))
    rejected_df, get_rejected_count = observe_count(
        validated_df.filter("reason IS NOT NULL")
    )
    rejected_df.write.parquet(quarantine_path or f"{path.rstrip('/')}_quarantine")

    month = F.expr(
        f"coalesce(left(string(invoice_time), 7), '{UNDATED}') AS export_month"
    )
    export_df = with_invoice_time(validated_df.filter("reason IS NULL")).select(
        *FIELDS, month
    )
    with with_defaults(lines.sparkSession, BALANCED_SCAN_SETTINGS), short_scans(
        lines.sparkSession
    ):
        export_df.withColumnsRenamed(CSV_HEADERS).write.partitionBy("export_month").csv(
            path,
            header=True,
            encoding=ENCODING,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    partition_col = F.regexp_extract(
        "file_name", "/export_month=([^/]+)/[^/]+$", 1
    ).alias("export_month")
    accepted_df = load_rows(read_export_rows(lines.sparkSession, path)).filter(
        is_accepted()
    )
    reloaded_df, metrics = materialize_with_metrics(
        accepted_df.select(partition_col, *FIELDS), "read-back", n=F.count("*")
    )
    if missing_count := lines.count() - get_rejected_count() - metrics["n"]:
        raise VerificationError(
            f"the export at {path} is short of {missing_count} rows"
        )
    return reloaded_df


def _rejection_reason() -> Column:
    """Return the reason a line cannot be exported, or null if it can."""
    text = F.concat_ws(
        "", *(field.name for field in RECORD_SCHEMA if field.dataType == StringType())
    )
    return (
        F.when(F.abs("unit_price") == float("inf"), "infinite_price")
        .when(text.contains("\r"), "carriage_return")
        .when(text.rlike(r"[^\x00-\xFF]"), "not_latin_1")
    )
