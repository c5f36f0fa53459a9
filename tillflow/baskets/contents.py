"""Build baskets from the distinct products sold on each invoice."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.lines import is_known
from tillflow.operators.lines import filter_product_sales
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize_with_metrics

LINES_PER_SLICE = 2000


def get_slice_index(stock_code: Column | str, slice_count_col: str) -> Column:
    """Hash a product to its slice index in a basket with `slice_count_col` slices."""
    return F.pmod(F.xxhash64(stock_code), slice_count_col)


@dataclass(frozen=True)
class Baskets:
    """A collection of `count` baskets, stored with one row per slice.

    `slices` has the columns `invoice_no`, `slice`, `slice_count` and `products`. Most baskets fit
    in one slice. Oversized baskets are hash-partitioned by product so that no single row or task
    has to hold the entire basket.
    """

    slices: DataFrame
    count: int

    @classmethod
    def of(cls, lines: DataFrame, lines_per_slice: int = LINES_PER_SLICE) -> "Baskets":
        """Build baskets from the product sales in `lines` that have a known invoice number."""
        sales = (
            filter_product_sales(lines)
            .filter(is_known("invoice_no"))
            .select("invoice_no", "stock_code")
        )
        slice_count = F.ceil(F.count("*") / lines_per_slice).alias("slice_count")
        slice_counts = sales.groupBy("invoice_no").agg(slice_count)
        oversized = LookupTable(slice_counts.filter("slice_count > 1"), "invoice_no")
        slices = (
            oversized.join(sales, "left")
            .fillna(1, ["slice_count"])
            .withColumn("slice", get_slice_index("stock_code", "slice_count"))
            .groupBy("invoice_no", "slice", "slice_count")
            .agg(F.collect_set("stock_code").alias("products"))
        )
        single_slice_count = F.count_if(F.col("slice_count") == 1)
        slices, metrics = materialize_with_metrics(
            slices, "baskets", whole=single_slice_count
        )
        return cls(slices, metrics["whole"] + oversized.row_count)

    def items(self) -> DataFrame:
        """Explode baskets into one (`invoice_no`, `stock_code`) row per product."""
        return self.slices.select(
            "invoice_no", F.explode("products").alias("stock_code")
        )

    def largest_sliced(self, limit: int) -> list[str]:
        """Return the invoice numbers of the `limit` largest multi-slice baskets."""
        oversized = (
            self.slices.filter("slice_count > 1")
            .select("invoice_no", "slice_count")
            .distinct()
        )
        largest = oversized.orderBy(F.desc("slice_count"), "invoice_no").take(limit)
        return [basket.invoice_no for basket in largest]

    def product_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `stock_code`."""
        return self.items().groupBy("stock_code").agg(F.count("*").alias("baskets"))
