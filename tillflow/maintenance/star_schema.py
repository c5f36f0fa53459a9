"""A line-level fact table with product, customer and country dimensions on stable surrogate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.lines import amount
from tillflow.ingest.records import validate_cells, format_validation_errors
from tillflow.maintenance.daily_totals import filter_new_invoices
from tillflow.operators.lines import with_invoice_time
from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import row_count, with_global_running_aggregates
from tillflow.operators.staging import materialize, scratch_scope
from tillflow.schema import RECORD_SCHEMA
from tillflow.sources.versioned_table import BatchId, VersionedTable

# Maps each dimension's surrogate key to its natural key.
DIMENSIONS = {
    "product_key": "stock_code",
    "customer_key": "customer_id",
    "country_key": "country",
}

# Null, empty and unknown values map to the unknown member, whose natural key is null.
UNKNOWN_KEY = 0


class DanglingKeyError(RuntimeError):
    """A foreign key does not match exactly one dimension row. The facts were not committed."""


class SalesStarSchema:
    """The star schema tables under `path`. Loads are idempotent per load number."""

    def __init__(self, spark: SparkSession, path: str):
        self.facts = VersionedTable(spark, f"{path}/facts", "load_no")
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", None)
        self.dimensions = {
            key: VersionedTable(spark, f"{path}/{key.removesuffix('_key')}", None)
            for key in DIMENSIONS
        }

    def load(self, lines: DataFrame, load_no: int) -> None:
        """Assign surrogate keys to new dimension values in ascending order, then append the facts."""
        batch_id = BatchId(f"load {load_no}")
        if self.facts.has_applied(batch_id):
            return
        with scratch_scope(lines.sparkSession):
            date_key = F.replace(
                F.to_date("invoice_time").cast("string"), F.lit("-")
            ).cast("int")
            facts = with_invoice_time(lines).select(
                F.lit(load_no).alias("load_no"),
                "invoice_no",
                date_key.alias("date_key"),
                *map(_null_if_unknown, DIMENSIONS.values()),
                "quantity",
                "unit_price",
                amount().alias("total_amount"),
            )
            for key, field in DIMENSIONS.items():
                self._extend(key, lines.select(_null_if_unknown(field)), batch_id)
                members = LookupTable(self.dimensions[key].read(), field)
                facts = members.join(facts, "left").drop(field)
            facts = facts.fillna(UNKNOWN_KEY, ["date_key", *DIMENSIONS])
            self.facts.commit(
                facts, batch=batch_id, rebalance=False, check=self._check_keys
            )

    def load_export(self, export: DataFrame, load_no: int) -> None:
        """Load export rows with a known, not yet loaded invoice number; quarantine rejected rows."""
        with scratch_scope(export.sparkSession):
            validated_df = validate_cells(export).withColumn(
                "reason", format_validation_errors()
            )
            validated_df = materialize(validated_df, "typed-export")
            rejected_df = validated_df.filter("rejected").select(
                *export.columns, "reason"
            )
            self.quarantine.commit(rejected_df, batch=BatchId(f"load {load_no}"))
            accepted_df = validated_df.filter("NOT rejected").select("record.*")
            existing_facts = (
                self.facts.read() if self.facts.exists() else accepted_df.limit(0)
            )
            self.load(filter_new_invoices(accepted_df, existing_facts), load_no)

    def read(self) -> DataFrame:
        """Return the facts with each dimension's surrogate and natural keys."""
        facts = self.facts.read()
        for key, dimension in self.dimensions.items():
            facts = LookupTable(dimension.read(), key).join(facts)
        dimension_cols = (name for pair in DIMENSIONS.items() for name in pair)
        return facts.select(
            "load_no",
            "invoice_no",
            "date_key",
            *dimension_cols,
            "quantity",
            "unit_price",
            "total_amount",
        )

    def _extend(self, key: str, values: DataFrame, batch_id: BatchId) -> None:
        dimension = self.dimensions[key]
        field = DIMENSIONS[key]
        new_df = values.dropna().distinct()
        if dimension.exists():
            members = dimension.read()
            new_df = new_df.join(members, field, "left_anti")
            first_key = members.count()
        else:
            unknown = F.lit(None).cast(RECORD_SCHEMA[field].dataType)
            new_df = new_df.union(values.sparkSession.range(1).select(unknown))
            first_key = UNKNOWN_KEY
        ranked_df = with_global_running_aggregates(
            new_df, order=[field], rank=row_count()
        )
        new_members = ranked_df.select((F.col("rank") + first_key).alias(key), field)
        dimension.commit(new_members, batch=batch_id)

    def _check_keys(self, facts: DataFrame) -> None:
        for key, dimension in self.dimensions.items():
            unique_keys = dimension.read().groupBy(key).count().filter("count = 1")
            if (
                invalid_row := facts.select(key)
                .distinct()
                .join(unique_keys, key, "left_anti")
                .first()
            ):
                raise DanglingKeyError(
                    f"{key} {invalid_row[key]} does not have exactly one row"
                )


def _null_if_unknown(field: str) -> Column:
    return F.expr(f"if(string({field}) IN ('', 'nan'), NULL, {field}) AS {field}")
