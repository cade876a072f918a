"""Jobs that ingest batches of order lines and quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from returnscope.operators.conversion import deduplicate_lines
from returnscope.operators.exports import CsvExports
from returnscope.operators.frames import union_with_tag
from returnscope.operators.quality import QualityRules, split_by_quality
from returnscope.schema import require_columns
from returnscope.sources import outputs
from returnscope.sources.order_files import read_text_lines


def ingest_files(
    spark: SparkSession, input_paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Run ``ingest_text_lines`` on the CSV files under each named dataset's path."""
    text_lines = {
        name: read_text_lines(spark, path) for name, path in input_paths.items()
    }
    return ingest_text_lines(union_with_tag(text_lines), output_dir)


def ingest_text_lines(text_lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse CSV exports and return their typed order lines.

    Writes ``lines``, partitioned by ``dataset``, and ``malformed``, which holds the file, line
    number and text of every record that could not be parsed.
    """
    require_columns(text_lines, ["dataset"])
    exports = CsvExports(text_lines)
    outputs.write_parquet(exports.malformed_records(), f"{output_dir}/malformed")
    lines = outputs.write_parquet(
        exports.order_lines(), f"{output_dir}/lines", ("dataset",)
    )
    # Spark reads an empty-string partition value back as null.
    return lines.fillna({"dataset": ""})


def quarantine(
    datasets: Mapping[str, DataFrame], output_dir: str, rules: QualityRules
) -> DataFrame:
    """Write each distinct line, unchanged, to ``clean`` or with failure reasons to ``quarantine``.

    Returns the quarantined lines.
    """
    valid_lines, invalid_lines = split_by_quality(union_with_tag(datasets), rules)
    outputs.write_parquet(deduplicate_lines(valid_lines), f"{output_dir}/clean")
    return outputs.write_parquet(
        deduplicate_lines(invalid_lines), f"{output_dir}/quarantine"
    )
