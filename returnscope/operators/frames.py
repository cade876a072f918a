"""Helpers for reshaping DataFrames and embedding small ones in the query plan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from returnscope.functions.columns import quoted
from returnscope.schema import require_columns

COLUMN_NAME = "column_name"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_locally(report: DataFrame) -> DataFrame:
    """Collect a report into a local relation for reuse. Its size must not grow with the data."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def union_with_tag(
    dfs_by_name: Mapping[str, DataFrame], tag: str = "dataset"
) -> DataFrame:
    """Union DataFrames, tagging each row with its source name. Missing columns become null."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag), "*") for name, df in dfs_by_name.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``keep``, ``column_name`` and string ``value``, dropping null values."""
    require_columns(df, [*keep, *columns])
    structs = [
        F.struct(
            F.lit(name).alias(COLUMN_NAME),
            F.col(quoted(name)).cast("string").alias("value"),
        )
        for name in columns
    ]
    return df.select(*keep, F.inline(F.array(structs))).where("value IS NOT NULL")


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass over ``df``."""
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def add_missing_column_rows(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each name in ``columns`` that has no row in ``report``."""
    names_df = create_local_df(
        report.sparkSession, zip(columns), f"{COLUMN_NAME} string"
    )
    return names_df.join(report, COLUMN_NAME, "left")


def with_place(
    report: DataFrame, *order: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ``place``, to an aggregated report.

    For groups that grow with the data, use ``ordered.OrderedGroups`` instead.
    """
    return report.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark also applies this limit before the shuffle, so no task receives all of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
