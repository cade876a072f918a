"""Shared source, checkpoint and startup logic for streaming jobs."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from returnscope.sources import outputs

# Use RocksDB for per-line or per-customer state so that it does not have to fit in memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_lines(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams only from directories and globs, so pass the name as a glob.
    parent, separator, name = outputs.resolve_latest_path(
        spark, path.rstrip("/")
    ).rpartition("/")
    escaped_name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name)
    return reader.parquet(f"{parent}{separator}{{{escaped_name}}}")


def deduplicate_by_id(lines_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``id``, keeping the first row to arrive.

    No watermark is used because duplicates can arrive arbitrarily late and lines may be undated.
    """
    return lines_df.dropDuplicates(["id"])


class StreamingJob(ABC):
    """Base class for jobs that incrementally update a result under ``output`` from order lines.

    Checkpoints are also stored under ``output``. Restarting with the same directory resumes
    from the last checkpoint without losing or duplicating lines.
    """

    # Default Spark configuration for the stream, applied only to keys the session has not set.
    defaults: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(lines_df).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        with _temporary_conf_defaults(self.spark, self.defaults):
            return writer.trigger(**trigger).start()

    def catch_up(self, lines_df: DataFrame) -> DataFrame:
        """Process all available lines and return the result."""
        self.start(lines_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    @abstractmethod
    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set missing config keys, since a query copies the session config at startup."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
