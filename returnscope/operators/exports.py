"""Parse CSV exports in which each file has its own header.

The input has one row for each line of text: ``file_name``, ``line_no`` and ``line_text``.
Only header detection groups by file. Records are parsed without repartitioning by file, so a
large file is not processed by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.parsing import split_csv_record, null_if_missing
from returnscope.operators.conversion import convert_types
from returnscope.operators.frames import COLUMN_NAME
from returnscope.operators.quality import QualityRules, count_violations
from returnscope.operators.skew import join_lookup
from returnscope.schema import CSV_NAMES, LINE_COLUMNS, require_columns
from returnscope.sources.scratch import checkpoint


class CsvExports:
    """A set of CSV files, given as one row per line. Multiline records are not supported.

    Blank lines are skipped and the first non-blank line of a file is its header. A record is
    malformed if it has more fields than its header or if either has invalid quoting.
    """

    def __init__(self, text_lines: DataFrame):
        require_columns(text_lines, ["file_name", "line_no", "line_text"])
        self._origin = [name for name in text_lines.columns if name != "line_text"]
        has_content = F.trim("line_text") != ""
        self._headers = checkpoint(_find_headers(text_lines, has_content))
        self._records = (
            join_lookup(
                text_lines.where(has_content), self._headers, "file_name", how="inner"
            )
            .where("line_no > header_line_no")
            .withColumn("fields", split_csv_record(F.col("line_text")))
            .withColumn(
                "is_sound",
                F.expr("coalesce(array_size(fields) <= header_width, false)"),
            )
        )

    def order_lines(self) -> DataFrame:
        """Return the well-formed records as typed order lines with their source metadata."""
        raw_df = self._records.where("is_sound").select(
            *self._origin,
            *[
                F.try_element_at("fields", F.col("positions")[n]).alias(n)
                for n in CSV_NAMES
            ],
        )
        return convert_types(
            raw_df.withColumns({name: null_if_missing(name) for name in CSV_NAMES})
        )

    def malformed_records(self) -> DataFrame:
        """Return the input rows of records that cannot be parsed."""
        return self._records.where("NOT is_sound").select(*self._origin, "line_text")

    def file_statuses(self) -> DataFrame:
        """Return each file's status: ``empty``, ``malformed``, ``missing_column`` or ``ok``."""
        counts_df = self._records.groupBy("file_name").agg(
            F.count("*").alias("record_count"),
            F.count_if(~F.col("is_sound")).alias("malformed_count"),
        )
        missing_cols = [
            F.when(F.col("positions")[n].isNull(), CSV_NAMES[n]) for n in LINE_COLUMNS
        ]
        status = (
            F.when(F.col("header_line_no").isNull(), "empty")
            .when(F.col("malformed_count") > 0, "malformed")
            .when(F.col("missing_columns") != "", "missing_column")
            .otherwise("ok")
        )
        return (
            self._headers.join(counts_df, "file_name", "left")
            .fillna(0, ["record_count", "malformed_count"])
            .withColumn("missing_columns", F.concat_ws(",", *missing_cols))
            .withColumn("status", status)
            .select(
                "file_name",
                "status",
                "record_count",
                "malformed_count",
                "missing_columns",
            )
        )

    def violations(self, rules: QualityRules) -> DataFrame:
        """Count data quality violations per file, for the columns present in its header."""
        names = [
            F.when(F.col("positions")[name].isNotNull(), name) for name in LINE_COLUMNS
        ]
        file_columns_df = self._headers.select(
            "file_name", F.explode(F.array(names)).alias(COLUMN_NAME)
        )
        report = count_violations(self.order_lines(), rules, by=["file_name"])
        return report.join(file_columns_df, ["file_name", COLUMN_NAME], "left_semi")


def _find_headers(text_lines: DataFrame, has_content: Column) -> DataFrame:
    """Return the line number, field count and column positions of each file's header."""
    first_line = F.min(F.when(has_content, F.struct("line_no", "line_text")))
    positions = [
        F.nullifzero(F.array_position("names", header)).cast("int").alias(name)
        for name, header in CSV_NAMES.items()
    ]
    return (
        text_lines.groupBy("file_name")
        .agg(first_line.alias("header"))
        .withColumn("names", split_csv_record(F.col("header.line_text")))
        .select(
            "file_name",
            F.col("header.line_no").alias("header_line_no"),
            F.array_size("names").alias("header_width"),
            F.struct(positions).alias("positions"),
        )
    )
