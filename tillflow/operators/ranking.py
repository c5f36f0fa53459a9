"""Top-N rows and most frequent values per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str
) -> DataFrame:
    """Return the top `count` rows per group, with a 1-based row number in the column `rank`.

    Spark applies the limit in each task before the shuffle (`WindowGroupLimit`), so each task
    shuffles at most `count` rows per group regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= count)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on ties."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]
