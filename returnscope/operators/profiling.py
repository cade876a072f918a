"""Data profiling: column statistics, key uniqueness, row previews and text summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import quoted, string_array_literal
from returnscope.operators.conversion import nan_to_null
from returnscope.operators.frames import (
    COLUMN_NAME,
    aggregate_to_rows,
    add_missing_column_rows,
    unpivot_as_strings,
    with_place,
)
from returnscope.schema import require_columns

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many values keeps the frequency error below 0.05% of the total value count.
_MAX_TRACKED_VALUES = 6_000
_TEXT_COUNT_COLUMNS = ("value_count", "distinct_count", "top_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's position, type, and null and non-null counts. NaN counts as null."""
    column_stats = [
        F.struct(
            F.lit(name).alias(COLUMN_NAME),
            F.lit(position).alias("column_position"),
            F.lit(dtype).alias("data_type"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count({quoted(name)}) AS non_null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    counts_df = aggregate_to_rows(nan_to_null(df), column_stats)
    return counts_df.withColumn("null_count", F.expr("row_count - non_null_count"))


def check_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check whether each column's distinct non-null count equals the row count."""
    values = F.array([F.col(quoted(name)).cast("string") for name in columns])
    counts_df = (
        df.select(F.posexplode(values))
        .groupBy("pos", "col")
        .count()
        .groupBy(string_array_literal(columns)[F.col("pos")].alias(COLUMN_NAME))
        .agg(F.sum("count").alias("row_count"), F.count("col").alias("distinct_count"))
    )
    report_df = add_missing_column_rows(counts_df, columns).fillna(0)
    return report_df.withColumn("is_unique", F.expr("row_count = distinct_count"))


def preview(df: DataFrame, key: str = "id", num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``, with the row number in ``place``."""
    head_df = nan_to_null(df).orderBy(key).limit(num_rows)
    return with_place(head_df, key).select("place", *map(quoted, df.columns))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's value count, distinct count and mode (the smallest value on ties)."""
    mode = F.min(F.struct((-F.col("count")).alias("negated"), "value"))
    report_df = (
        unpivot_as_strings(df, columns)
        .groupBy(COLUMN_NAME, "value")
        .count()
        .groupBy(COLUMN_NAME)
        .agg(
            F.sum("count").alias("value_count"),
            F.count("*").alias("distinct_count"),
            mode["value"].alias("top_value"),
            (-mode["negated"]).alias("top_count"),
        )
    )
    return add_missing_column_rows(report_df, columns).fillna(0, _TEXT_COUNT_COLUMNS)


def estimate_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``describe_text`` with fixed-size sketches to avoid shuffling the values."""
    require_columns(df, columns)

    def build_summary(name: str) -> Column:
        column = quoted(name)
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_REGISTER_BITS})"
        # approx_top_k returns nothing if no count exceeds its error bound; fall back to any value.
        mode = f"get(approx_top_k(string({column}), 1, {_MAX_TRACKED_VALUES})"
        mode += f" FILTER (WHERE {column} IS NOT NULL), 0)"
        fields = [
            f"count({column}) AS value_count",
            f"least(hll_sketch_estimate({sketch}), count({column})) AS distinct_count",
            f"coalesce({mode}.item, min(string({column}))) AS top_value",
            f"coalesce({mode}.count, least(count({column}), 1)) AS top_count",
        ]
        return F.struct(F.lit(name).alias(COLUMN_NAME), *map(F.expr, fields))

    return aggregate_to_rows(df, map(build_summary, columns))
