"""Running sums, minimums, maximums and row counts over ordered groups of any size.

A standard window processes a whole group in one task. Here each group is split into consecutive
blocks. The window runs within each block, and earlier blocks contribute through one partial
aggregate row each. Group keys must not be null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.staging import materialize

BLOCK_BITS = 16


class Measure(NamedTuple):
    """A value and the aggregate function to apply to it.

    `combine` merges the aggregate over preceding blocks with the aggregate over preceding rows in
    the current block. Either may be null. Without `combine`, the measure covers the whole group.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column] | None = None


def running_sum(value: Column | str) -> Measure:
    """Return a measure for the sum of `value` over the preceding rows, 0 if there are none."""
    return Measure(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(value: Column | str) -> Measure:
    """Return a measure for the maximum `value` in the preceding rows, null if there are none."""
    return Measure(value, F.max, F.greatest)


def running_min(value: Column | str) -> Measure:
    """Return a measure for the minimum `value` in the preceding rows, null if there are none."""
    return Measure(value, F.min, F.least)


def group_total(value: Column | str) -> Measure:
    """Return a measure for the whole group's sum of `value`, to compare with a running sum."""
    return Measure(value, F.sum)


def row_count() -> Measure:
    """Return a measure for the number of preceding rows, which is the 0-based row index."""
    return running_sum(F.lit(1))


def integer_block(column: Column | str) -> Column:
    """Return a block ID for rows ordered by distinct integers, such as a partition's offsets."""
    return F.shiftright(column, BLOCK_BITS)


def magnitude_block(column: Column | str) -> Column:
    """Return a log-scale block ID (1% wide) for rows ordered by distinct non-negative numbers."""
    return F.floor(F.log1p(column) * 100)


def with_running_aggregates(
    rows: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **measures: Measure,
) -> DataFrame:
    """Add a column for each measure, aggregated over the preceding rows in the same group.

    `block` must be non-decreasing with respect to `order`. `rows` is scanned twice.
    """
    bucketed = rows.withColumn("_block", block)
    block_keys = [*by, "_block"]
    partial_aggs = bucketed.groupBy(*block_keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_exprs, output_exprs = [], []
    for name, (value, aggregate, combine) in measures.items():
        carry_col = f"_carried_{name}"
        if combine:
            carry_exprs.append(
                aggregate(name).over(_preceding_window(by, ["_block"])).alias(carry_col)
            )
            local_agg = aggregate(value).over(_preceding_window(block_keys, order))
            output_exprs.append(combine(F.col(carry_col), local_agg).alias(name))
        else:
            carry_exprs.append(
                aggregate(name).over(Window.partitionBy(*by)).alias(carry_col)
            )
            output_exprs.append(F.col(carry_col).alias(name))
    block_carry = partial_aggs.select(*block_keys, *carry_exprs)
    return bucketed.join(block_carry.hint("merge"), block_keys).select(
        *rows.columns, *output_exprs
    )


def with_global_running_aggregates(
    rows: DataFrame, *, order: Sequence[Column | str], **measures: Measure
) -> DataFrame:
    """Apply `with_running_aggregates` to a whole table when `order` has no natural block ID.

    Spark's range partitions serve as the blocks. Their boundaries are sampled, so the partitioned
    rows are materialized first to ensure both passes see the same blocks.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = materialize(partitioned, "ranges")
    return with_running_aggregates(
        staged, by=[], order=order, block=F.col("_range"), **measures
    ).drop("_range")


def _preceding_window(by: Sequence[str], order: Sequence[Column | str]):
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
