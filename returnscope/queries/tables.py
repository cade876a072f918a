"""Names and readers for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from returnscope.operators.conversion import convert_types, deduplicate_history
from returnscope.operators.frames import union_with_tag
from returnscope.sources import outputs

# Labelled historical order lines and new order lines to score.
HISTORY = "train_lines"
NEW_LINES = "test_lines"
# Raw CSV exports awaiting ingestion, one row per line of text.
EXPORTS = "csv_lines"
# Predictions from a previous model and fold scores from a previous cross-validation run.
PREDICTIONS = "scored_lines"
FOLD_SCORES = "fold_scores"
# Additional predictions that retain the order lines' string columns.
PREDICTIONS_WITH_TEXT = "predicted_lines"


def path(data_dir: str, table: str) -> str:
    """Return the Parquet path for a table."""
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table without type conversion."""
    return outputs.read_parquet(spark, path(data_dir, table))


def read_typed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an order line table and cast its date and amount columns."""
    return convert_types(read(spark, data_dir, table))


def distinct(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the typed, deduplicated history, selecting only ``id`` and ``columns`` if given."""
    return deduplicate_history(read(spark, data_dir, HISTORY), *columns)


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw history and new order lines, keyed as ``train`` and ``test`` respectively."""
    return {
        "train": read(spark, data_dir, HISTORY),
        "test": read(spark, data_dir, NEW_LINES),
    }


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both tables from ``read_datasets``, tagging each row's source in ``dataset``."""
    return union_with_tag(read_datasets(spark, data_dir))
