"""One-hot encoding with one 0/1 indicator per category seen in the history."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import quoted
from returnscope.operators.codes import ascending_codes, count_codes, with_codes
from returnscope.sources import outputs


class Indicator(NamedTuple):
    """The source column and category of a one-hot indicator."""

    column: str
    category: str

    @property
    def name(self) -> str:
        """The indicator name, for example ``onehot__product_size_XL``."""
        return f"onehot__{self.column}_{self.category}"


def slot_column(column: str) -> str:
    """Return the name of the column holding the active indicator index for ``column``."""
    return f"{column}_slot"


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder with sorted categories in ``codes`` and column cardinalities in ``sizes``.

    A row has at most one active indicator per column, so each value is encoded as that indicator's
    index (its slot). Null and unseen values have no active indicator and a null slot. No category
    is dropped. Categories are collected to the driver only when expanded into named columns.
    """

    codes: DataFrame = field(compare=False)
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, history: DataFrame, columns: Sequence[str]) -> Self:
        """Learn the distinct non-null values of ``columns``."""
        codes = ascending_codes(history, columns)
        return cls(codes, count_codes(codes, columns))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""
        folder = outputs.resolve_latest_path(spark, path)
        reader = spark.read.schema("column_name string, value string, code long")
        return cls(
            reader.parquet(f"{folder}/codes"),
            outputs.read_json(spark, f"{folder}/sizes"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the category codes as Parquet and the cardinalities as JSON."""
        with outputs.new_version(spark, path) as folder:
            self.codes.write.parquet(f"{folder}/codes")
            outputs.write_json(spark, self.sizes, f"{folder}/sizes")

    @property
    def first_slots(self) -> dict[str, int]:
        """The slot of each column's first indicator."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    @property
    def indicators(self) -> list[Indicator]:
        """All indicators, in slot order."""
        offsets = self.first_slots
        rows = sorted(
            self.codes.collect(), key=lambda row: offsets[row.column_name] + row.code
        )
        return [Indicator(row.column_name, row.value) for row in rows]

    @property
    def output_columns(self) -> list[str]:
        """The output column name of each indicator."""
        return list(self.indicator_expressions())

    def with_slots(self, lines: DataFrame) -> DataFrame:
        """Add the ``slot_column`` of each encoded column."""
        offsets = self.first_slots
        slot_names = {column: slot_column(column) for column in self.sizes}
        return with_codes(
            lines,
            self.codes,
            slot_names,
            lambda column, code: (code + offsets[column]).cast("int"),
        )

    def indicator_expressions(self) -> dict[str, str]:
        """Map each indicator's column name to the SQL expression that derives it from the slots.

        Spark column names are case-insensitive, so a name that collides with an earlier one
        is suffixed with its slot.
        """
        expressions, used_names = {}, set()
        for slot, indicator in enumerate(self.indicators):
            name = indicator.name
            while name.casefold() in used_names:
                name = f"{name}__{slot}"
            used_names.add(name.casefold())
            expressions[name] = (
                f"double({quoted(slot_column(indicator.column))} <=> {slot})"
            )
        return expressions

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add a 0.0/1.0 column for each indicator."""
        indicator_exprs = [
            f"{sql} AS {quoted(name)}"
            for name, sql in self.indicator_expressions().items()
        ]
        return self.with_slots(lines).selectExpr(
            *map(quoted, lines.columns), *indicator_exprs
        )

    def set_indicators(
        self, lines: DataFrame, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_columns``, ``indicator_name``, ``slot`` and ``width`` per active indicator."""
        indicator_structs = [
            F.struct(
                F.concat(F.lit(Indicator(column, "").name), quoted(column)).alias(
                    "indicator_name"
                ),
                F.col(quoted(slot_column(column))).alias("slot"),
            )
            for column in self.sizes
        ]
        return (
            self.with_slots(lines)
            .select(*keep_columns, F.inline(F.array(indicator_structs)))
            .where("slot IS NOT NULL")
            .withColumn("width", F.lit(sum(self.sizes.values())))
        )
