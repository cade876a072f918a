"""Streaming ingestion, type conversion and data quality checks for order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from returnscope.operators.conversion import convert_types
from returnscope.operators.quality import QualityRules, count_row_violations
from returnscope.sources import outputs
from returnscope.streaming.base import (
    ROCKSDB_STATE_STORE_CONF,
    StreamingJob,
    deduplicate_by_id,
)

# Retain each version for a few batches so that in-flight readers have time to finish.
_VERSIONS_TO_KEEP = 3


class LineIngestion(StreamingJob):
    """Converts column types and appends each line to the ``lines`` table exactly once."""

    defaults = ROCKSDB_STATE_STORE_CONF

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/lines")

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        typed_df = convert_types(deduplicate_by_id(lines_df))
        return typed_df.writeStream.format("parquet").option(
            "path", f"{self.output}/lines"
        )


class QualityMonitor(StreamingJob):
    """Publishes cumulative ``violations`` for each row-level check after every batch."""

    def __init__(self, spark: SparkSession, output: str, rules: QualityRules):
        super().__init__(spark, output)
        self.rules = rules

    def result(self) -> DataFrame:
        return outputs.read_parquet(self.spark, f"{self.output}/violations")

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        def publish_counts(batch_df: DataFrame, _batch_id: int) -> None:
            outputs.write_parquet(
                batch_df, f"{self.output}/violations", keep=_VERSIONS_TO_KEEP
            )

        counts_df = count_row_violations(lines_df, self.rules)
        return counts_df.writeStream.outputMode("complete").foreachBatch(publish_counts)
