"""Fingerprint groups without collecting them, and replicate rows without creating skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_BLOCK = 100_000


def content_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent 128-bit hash.

    The fingerprint is a sum, so it is aggregated map-side and never buffers a group. Two different
    groups collide with a probability of about 2^-128.
    """
    cols = [F.col(column) if isinstance(column, str) else column for column in columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*cols, *(col.isNull() for col in cols)]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20, 0)"))
        for seed in (1, 2)
    )
    return F.concat_ws(":", *hash_sums)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Large counts are split into blocks so that the copies are generated across many tasks.
    """
    output_cols = [name for name in df.columns if name != count_col]
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_BLOCK))
    )
    block_size = F.least(F.col(count_col) - F.col("_start"), F.lit(_COPIES_PER_BLOCK))
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("_start", block_starts)
        .repartition(*output_cols, "_start")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), block_size)))
        .select(*output_cols)
    )
