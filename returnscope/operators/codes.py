"""Lookup tables of ``column_name``, ``value`` and ``code``, fitted by categorical encoders."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import quoted
from returnscope.operators.frames import (
    COLUMN_NAME,
    numeric_columns,
    unpivot_as_strings,
)
from returnscope.operators.ordered import OrderedGroups, row_count
from returnscope.operators.skew import join_lookup
from returnscope.schema import require_columns
from returnscope.sources.scratch import checkpoint


def assign_ordinal_codes(
    values: DataFrame, sort_keys: Sequence[str], start: int
) -> DataFrame:
    """Assign codes from ``start`` to each column's distinct values, ordered by ``sort_keys``."""
    ranked = OrderedGroups.of(checkpoint(values), [COLUMN_NAME], sort_keys).accumulate(
        running={"place": row_count()}
    )
    code = (F.col("place") + (start - 1)).alias("code")
    return checkpoint(ranked.rows.select(COLUMN_NAME, "value", code))


def ascending_codes(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign codes from 0 to each column's sorted non-null values. Numbers sort numerically."""
    numeric_names = [column for column in numeric_columns(history) if column in columns]
    numeric_value = F.when(
        F.col(COLUMN_NAME).isin(numeric_names), F.col("value").cast("double")
    )
    values = (
        unpivot_as_strings(history, columns)
        .distinct()
        .withColumn("number", numeric_value)
    )
    return assign_ordinal_codes(values, ["number", "value"], start=0)


def count_codes(codes: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the number of encoded values in each column."""
    counts = dict(codes.groupBy(COLUMN_NAME).count().collect())
    return {column: counts.get(column, 0) for column in columns}


def with_codes(
    lines: DataFrame,
    codes: DataFrame,
    output_names: Mapping[str, str],
    transform: Callable[[str, Column], Column],
) -> DataFrame:
    """For each column in ``output_names``, add ``transform(column, code)`` under its mapped name.

    The code is null for a null or unseen value. Each column's lookup table is sized separately, so
    the lines are shuffled only for a column that has too many values to broadcast.
    """
    require_columns(lines, output_names)
    for column, name in output_names.items():
        lookup = codes.where(F.col(COLUMN_NAME) == column).selectExpr(
            "value _value", "code _code"
        )
        keyed = lines.withColumn("_value", F.col(quoted(column)).cast("string"))
        joined = join_lookup(keyed, lookup, "_value")
        lines = joined.withColumn(name, transform(column, F.col("_code"))).drop(
            "_value", "_code"
        )
    return lines
