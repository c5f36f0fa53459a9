"""Deterministic audit sampling of whole invoices, stratified by country."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.lines import is_known
from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import row_count, group_total, with_running_aggregates
from tillflow.operators.staging import materialize

_SAMPLING_KEYS = ("country", "invoice_no")
_HASH_BLOCK_BITS = 14


def sample_invoices(lines: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample exactly `share` of each country's invoices, rounded up to a whole invoice.

    The invoices with the lowest seeded hashes are selected, so the result does not depend on row
    order or partitioning. `weight` scales the sample up to the country's total.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    invoiced_lines = lines.filter(is_known("invoice_no"))
    invoices = materialize(
        invoiced_lines.groupBy(*_SAMPLING_KEYS).agg(F.count("*").alias("line_count")),
        "invoices",
    )
    ranked = with_running_aggregates(
        invoices.withColumn("ticket", _sampling_hash(seed)),
        by=["country"],
        order=["ticket", "invoice_no"],
        block=F.shiftright("ticket", 64 - _HASH_BLOCK_BITS),
        position=row_count(),
        units=group_total(F.lit(1)),
    )
    # Use Decimal: a float product can land just above a whole number and add an extra invoice.
    sample_size = F.ceil(F.col("units") * F.lit(Decimal(str(share)))).cast("bigint")
    weight = (F.col("units") / sample_size).alias("weight")
    return ranked.filter(F.col("position") < sample_size).select(
        *_SAMPLING_KEYS, "line_count", weight
    )


def write_sample(
    lines: DataFrame, path: str, *, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all lines of the sampled invoices, with weights, to a new table; return those invoices.

    Lines are filtered against the highest sampled hash in their country, to avoid shuffling them.
    """
    sampled_invoices = materialize(sample_invoices(lines, share, seed), "drawn")
    sort_key = F.struct(_sampling_hash(seed).alias("ticket"), "invoice_no")
    cutoffs = sampled_invoices.groupBy("country", "weight").agg(
        F.max(sort_key).alias("_last_drawn")
    )
    with_cutoff = LookupTable(cutoffs, "country").join(
        lines.filter(is_known("invoice_no"))
    )
    sampled_lines = with_cutoff.filter(sort_key <= F.col("_last_drawn"))
    sampled_lines.select(*lines.columns, "weight").write.parquet(path)
    return sampled_invoices


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *_SAMPLING_KEYS)
