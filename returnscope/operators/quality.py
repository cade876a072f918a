"""Data quality checks for order lines. Checks on absent columns are skipped."""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import zero_if_null
from returnscope.operators.conversion import typed_columns
from returnscope.operators.frames import (
    COLUMN_NAME,
    materialize_locally,
    union_with_tag,
)
from returnscope.schema import AMOUNT_COLUMNS, DATE_COLUMNS, IDENTIFIER_COLUMNS

logger = logging.getLogger(__name__)

NOT_NULL_COLUMNS = (*IDENTIFIER_COLUMNS, "product_department")

# (column name, check name)
Check = tuple[str, str]


@dataclass(frozen=True)
class QualityRules:
    """Row-level rules. Dates after ``as_of`` (default: today) and discounts over the limit fail."""

    as_of: date | None = None
    discount_limit: float = 100.0

    def failures(self, typed_values: Mapping[str, Column]) -> dict[Check, Column]:
        """Map each row-level check to its failure condition on ``typed_values``."""
        as_of = F.lit(self.as_of) if self.as_of else F.current_date()
        rules = (
            ("bad_date", DATE_COLUMNS, F.isnull),
            ("future_date", DATE_COLUMNS, lambda date_col: date_col > as_of),
            ("missing", NOT_NULL_COLUMNS, F.isnull),
            ("negative", AMOUNT_COLUMNS, lambda amount: amount < 0),
            (
                "over_limit",
                ("discount_pct",),
                lambda discount: discount > self.discount_limit,
            ),
        )
        return {
            (column, check): is_invalid(typed_values[column])
            for check, columns, is_invalid in rules
            for column in columns
            if column in typed_values
        }


def count_row_violations(
    lines: DataFrame, rules: QualityRules, by: Sequence[str] = ()
) -> DataFrame:
    """Count violations and total rows for each row-level check. Supports streaming."""
    conditions = rules.failures({name: F.col(name) for name in lines.columns})
    counts = {check: F.count_if(is_invalid) for check, is_invalid in conditions.items()}
    return (
        lines.withColumns(typed_columns(lines))
        .groupBy(*by)
        .agg(
            _to_violation_array(counts).alias("checks"), F.count("*").alias("row_count")
        )
        .select(*by, F.inline("checks"), "row_count")
    )


def count_duplicates(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count duplicates per identifier column as rows minus distinct values (including null)."""
    columns = [name for name in IDENTIFIER_COLUMNS if name in lines.columns]
    values = F.array([F.col(name).cast("string") for name in columns])
    duplicate_counts = {
        (name, "duplicate"): zero_if_null(
            F.sum(F.when(F.col("pos") == position, F.col("count") - 1))
        )
        for position, name in enumerate(columns)
    }
    return (
        lines.select(*by, F.posexplode(values))
        .groupBy(*by, "pos", "col")
        .count()
        .groupBy(*by)
        .agg(_to_violation_array(duplicate_counts).alias("checks"))
        .select(*by, F.inline("checks"))
    )


def count_violations(
    lines: DataFrame, rules: QualityRules, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, ``column_name``, ``check_name`` and ``violations`` per group and check."""
    row_violations_df = count_row_violations(lines, rules, by).drop("row_count")
    return row_violations_df.unionByName(count_duplicates(lines, by))


def check_datasets(datasets: Mapping[str, DataFrame], rules: QualityRules) -> DataFrame:
    """Count the violations in each named dataset, and log a warning for each failed check."""
    report_df = materialize_locally(
        union_with_tag(
            {name: count_violations(lines, rules) for name, lines in datasets.items()}
        )
    )
    for dataset, column, check, violations in report_df.where(
        "violations > 0"
    ).collect():
        logger.warning(
            "%s: %d rows fail the %s check on %s", dataset, violations, check, column
        )
    return report_df


def split_by_quality(
    lines: DataFrame, rules: QualityRules
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into valid and invalid rows by the row-level checks, keeping values as is.

    Invalid rows also get ``failed_checks``, an array of ``column_name``/``check_name`` structs.
    """
    conditions = rules.failures(
        {name: F.col(name) for name in lines.columns} | typed_columns(lines)
    )
    has_violation = reduce(operator.or_, conditions.values(), F.lit(False)).eqNullSafe(
        True
    )
    reasons = [
        F.when(is_invalid, F.struct(*_check_name_columns(check)))
        for check, is_invalid in conditions.items()
    ]
    invalid_df = lines.where(has_violation).withColumn(
        "failed_checks", F.array_compact(F.array(reasons))
    )
    return lines.where(~has_violation), invalid_df


def _check_name_columns(check: Check) -> list[Column]:
    column, check_name = check
    return [F.lit(column).alias(COLUMN_NAME), F.lit(check_name).alias("check_name")]


def _to_violation_array(counts: Mapping[Check, Column]) -> Column:
    entries = [
        F.struct(*_check_name_columns(check), count) for check, count in counts.items()
    ]
    return F.array(entries).cast(
        f"array<struct<{COLUMN_NAME}: string, check_name: string, violations: bigint>>"
    )
