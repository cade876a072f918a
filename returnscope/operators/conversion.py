"""Type conversion and deduplication of order lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import finite_or_null, quoted
from returnscope.functions.parsing import (
    DATE_FORMATS,
    as_label,
    date_format_index,
    parse_date,
    parse_number,
)
from returnscope.operators.frames import COLUMN_NAME, unpivot_as_strings
from returnscope.operators.skew import SALT, distinct_with_salt
from returnscope.schema import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    LABEL,
    LINE_COLUMNS,
    require_columns,
)
from returnscope.sources.scratch import stage_as_parquet


@dataclass(frozen=True)
class DateRules:
    """Accepted date formats in priority order, and whether an unparseable date fails the job."""

    forms: Sequence[str] = DATE_FORMATS
    strict: bool = False


def convert_types(lines: DataFrame, date_rules: DateRules = DateRules()) -> DataFrame:
    """Cast the dates, the amounts and the label, if present, without dropping any rows.

    Unparseable and non-finite values become null. In strict mode, a non-null date that cannot
    be parsed fails the job instead. Lines that are already typed pass through unchanged.
    """
    require_columns(lines, LINE_COLUMNS)
    cast_exprs = typed_columns(lines, date_rules.forms)
    if date_rules.strict:
        # Apply the check as a filter so it runs even in queries that do not select the date.
        for name in DATE_COLUMNS:
            is_valid = F.col(name).isNull() | cast_exprs[name].isNotNull()
            error_message = F.concat(
                F.lit(f"Unreadable {name}: "), F.col(name).cast("string")
            )
            lines = lines.where(F.assert_true(is_valid, error_message).isNull())
    return lines.withColumns(cast_exprs)


def typed_columns(
    lines: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> dict[str, Column]:
    """Build a cast expression for each date, amount and label column in ``lines``."""
    exprs = {}
    for name, dtype in lines.dtypes:
        if name in DATE_COLUMNS:
            exprs[name] = (
                parse_date(F.col(name), formats)
                if dtype == "string"
                else F.to_date(name)
            )
        elif name in AMOUNT_COLUMNS or name == LABEL:
            number = (
                parse_number(F.col(name))
                if dtype == "string"
                else finite_or_null(F.col(name))
            )
            exprs[name] = as_label(number) if name == LABEL else number
    return exprs


def report_date_forms(
    lines: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Report the matching format, parsed date and line count per distinct string in ``columns``.

    A null ``form`` marks a string that would fail the job in strict mode.
    """
    date_text = F.col("date_text")
    grouped = unpivot_as_strings(lines, columns).groupBy(
        COLUMN_NAME, F.col("value").alias("date_text")
    )
    return grouped.count().select(
        COLUMN_NAME,
        date_text,
        date_format_index(date_text, formats).alias("form"),
        parse_date(date_text, formats).alias("parsed_date"),
        F.col("count").alias("line_count"),
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: F.nanvl(F.col(quoted(name)), F.lit(None).cast(dtype))
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate order lines. If ``columns`` are given, select only ``id`` and those columns.

    Rows with the same ``id`` are exact duplicates, so the projection only reduces shuffle size.
    """
    return (lines.select("id", *columns) if columns else lines).distinct()


def deduplicate_and_cluster_by_customer(lines: DataFrame) -> DataFrame:
    """Deduplicate order lines and cluster them by customer.

    Values shared by a customer's lines then compress well in files and later shuffles by customer.
    """
    return (
        distinct_with_salt(lines, "customer_id")
        .drop(SALT)
        .sortWithinPartitions("customer_id")
    )


def deduplicate_history(history: DataFrame, *columns: str) -> DataFrame:
    """Cast and deduplicate the history, then stage it as Parquet for reuse by downstream steps."""
    require_columns(history, [*LINE_COLUMNS, LABEL])
    typed = convert_types(history).select(*LINE_COLUMNS, LABEL)
    lines = typed.select("id", *columns) if columns else typed
    has_customer_id = "customer_id" in lines.columns
    return stage_as_parquet(
        deduplicate_and_cluster_by_customer(lines)
        if has_customer_id
        else deduplicate_lines(lines)
    )
