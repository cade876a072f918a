"""Ingestion and data quality queries for order lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators.conversion import (
    DateRules,
    convert_types,
    deduplicate_lines,
    nan_to_null,
    report_date_forms,
)
from returnscope.operators.exports import CsvExports
from returnscope.operators.frames import union_with_tag
from returnscope.operators.quality import QualityRules, check_datasets
from returnscope.plans import ingestion
from returnscope.queries import tables
from returnscope.schema import DATE_COLUMNS
from returnscope.sources.scratch import new_folder

# The day after the tables' date range ends. Later dates are flagged as future dates.
AS_OF = date(2025, 1, 1)
# Date formats used by the shop's sales channels. The first matching format takes precedence.
CHANNEL_DATE_FORMATS = (
    "yyyy-MM-dd",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/MM/dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
)


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into typed tables and quarantine malformed records."""
    exports_df = tables.read(spark, data_dir, tables.EXPORTS)
    return ingestion.ingest_text_lines(exports_df, new_folder(spark, "ingestion"))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed CSV records with their file names and line numbers."""
    return CsvExports(tables.read(spark, data_dir, tables.EXPORTS)).malformed_records()


def check_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV export is valid, empty, malformed or missing columns."""
    return CsvExports(tables.read(spark, data_dir, tables.EXPORTS)).file_statuses()


def file_quality_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count data quality violations per CSV export, checking only the columns it contains."""
    return CsvExports(tables.read(spark, data_dir, tables.EXPORTS)).violations(
        QualityRules(as_of)
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count and warn about data quality violations in the history and new order lines."""
    return check_datasets(tables.read_datasets(spark, data_dir), QualityRules(as_of))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Quarantine invalid order lines and return one row per line and failed check."""
    quarantined_df = ingestion.quarantine(
        tables.read_datasets(spark, data_dir),
        new_folder(spark, "quarantine"),
        QualityRules(as_of),
    )
    return quarantined_df.select("dataset", "id", F.inline("failed_checks"))


def convert_column_types(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast and union the history and new order lines. If ``strict``, fail on invalid dates."""
    datasets = tables.read_datasets(spark, data_dir)
    date_rules = DateRules(strict=strict)
    return union_with_tag(
        {name: convert_types(df, date_rules) for name, df in datasets.items()}
    )


def date_form_report(
    spark: SparkSession, data_dir: str, forms: Sequence[str] = CHANNEL_DATE_FORMATS
) -> DataFrame:
    """Report how each date string is parsed and which would fail in strict mode."""
    date_columns_by_table = {
        tables.HISTORY: DATE_COLUMNS,
        tables.NEW_LINES: DATE_COLUMNS,
        tables.PREDICTIONS_WITH_TEXT: ("order_date",),
    }
    reports = {
        table: report_date_forms(tables.read(spark, data_dir, table), columns, forms)
        for table, columns in date_columns_by_table.items()
    }
    return union_with_tag(reports, "table_name")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated history, with NaN replaced by null."""
    return deduplicate_lines(nan_to_null(tables.read(spark, data_dir, tables.HISTORY)))
