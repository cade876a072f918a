"""Customer and department lookup tables, aggregated from history to enrich new order lines."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from returnscope.functions.columns import is_labelled, is_returned
from returnscope.operators.skew import join_lookup
from returnscope.schema import CSV_NAMES, LABEL, require_columns
from returnscope.sources import outputs
from returnscope.sources.scratch import checkpoint

CUSTOMER_SCHEMA = "customer_id string, repeat_return_flag int"
DEPARTMENT_SCHEMA = "product_department string, product_return_rate double"

# Externally generated lookups may use the header naming of the CSV exports.
_EXPORT_HEADERS = {
    CSV_NAMES["customer_id"]: "customer_id",
    CSV_NAMES["product_department"]: "product_department",
    "RepeatReturnFlag": "repeat_return_flag",
    "ProductReturnRate": "product_return_rate",
}


def repeat_flag(total_returns: Column) -> Column:
    """Return 1 for a customer with more than one returned line, otherwise 0."""
    return F.when(total_returns > 1, 1).otherwise(0)


def customer_returns(lines: DataFrame) -> DataFrame:
    """Compute ``total_returns`` and ``repeat_return_flag`` per customer. Supports streaming."""
    require_columns(lines, ["customer_id", LABEL])
    return (
        lines.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.count_if(is_returned()).alias("total_returns"))
        .withColumn("repeat_return_flag", repeat_flag(F.col("total_returns")))
    )


def department_returns(lines: DataFrame) -> DataFrame:
    """Compute labelled and returned counts and return rate per department. Supports streaming."""
    require_columns(lines, ["product_department", LABEL])
    return (
        lines.where("product_department IS NOT NULL")
        .groupBy("product_department")
        .agg(
            F.count_if(is_labelled()).alias("labelled_count"),
            F.count_if(is_returned()).alias("returned_count"),
        )
        .withColumn(
            "product_return_rate", F.try_divide("returned_count", "labelled_count")
        )
    )


def customer_lookup(lines: DataFrame) -> DataFrame:
    """Build the lookup of repeat-return flags by customer."""
    return customer_returns(lines).select("customer_id", "repeat_return_flag")


def department_lookup(lines: DataFrame) -> DataFrame:
    """Build the lookup of return rates by department; the rate is null without labelled lines."""
    return department_returns(lines).select("product_department", "product_return_rate")


def read_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV lookup by column name, ignoring extra columns such as an unnamed index."""
    raw_df = outputs.read_csv(spark, path, infer_types=False).withColumnsRenamed(
        _EXPORT_HEADERS
    )
    target_schema = StructType.fromDDL(schema)
    require_columns(raw_df, target_schema.names)
    return raw_df.select(
        [F.col(field.name).cast(field.dataType) for field in target_schema]
    )


@dataclass(frozen=True)
class Lookups:
    """Customer and department lookup tables built from the same history."""

    customers: DataFrame
    departments: DataFrame

    @classmethod
    def of(cls, history: DataFrame) -> Self:
        """Build both lookups from labelled order lines."""
        return cls(customer_lookup(history), department_lookup(history))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the lookups written by ``save``."""
        return cls(
            read_lookup(spark, f"{folder}/customers", CUSTOMER_SCHEMA),
            read_lookup(spark, f"{folder}/departments", DEPARTMENT_SCHEMA),
        )

    @property
    def repeaters(self) -> DataFrame:
        """Repeat returners only. Other customers can be omitted because the flag defaults to 0."""
        return self.customers.where("repeat_return_flag = 1")

    def stored(self) -> Self:
        """Checkpoint both lookups so that size checks and joins do not recompute them."""
        return type(self)(checkpoint(self.customers), checkpoint(self.departments))

    def save(self, folder: str) -> None:
        """Write both lookups as CSV, replacing any previous output."""
        outputs.write_csv(self.customers, f"{folder}/customers")
        outputs.write_csv(self.departments, f"{folder}/departments")

    def attach(self, lines: DataFrame) -> DataFrame:
        """Add ``repeat_return_flag`` and ``product_return_rate``, filling missing values with 0."""
        flagged_df = join_lookup(lines, self.repeaters, "customer_id")
        enriched_df = join_lookup(flagged_df, self.departments, "product_department")
        return enriched_df.fillna(0, ["repeat_return_flag", "product_return_rate"])
