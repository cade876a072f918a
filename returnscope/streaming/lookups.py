"""Streaming jobs that update customer and department lookup tables from labelled lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from returnscope.functions.dates import date_sort_key
from returnscope.operators.conversion import convert_types
from returnscope.operators.customers import RECENT_LINES
from returnscope.operators.frames import top_n_per_group
from returnscope.operators.lookups import customer_returns, department_returns
from returnscope.schema import LABEL
from returnscope.sources.keyed_table import KeyedTable
from returnscope.streaming.base import ROCKSDB_STATE_STORE_CONF, StreamingJob


class _UpsertingJob(StreamingJob):
    """Upserts each batch's changed rows into ``table``. Replaying a batch is idempotent."""

    key: str

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._table = KeyedTable(spark, f"{output}/table", self.key)

    def result(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, updates_df: DataFrame, _batch_id: int) -> None:
        self._table.upsert(updates_df)


class CustomerLookup(_UpsertingJob):
    """Maintains each customer's ``total_returns`` and ``repeat_return_flag``."""

    key = "customer_id"
    defaults = ROCKSDB_STATE_STORE_CONF

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return (
            customer_returns(lines_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )


class DepartmentRates(_UpsertingJob):
    """Maintains labelled and returned line counts and ``product_return_rate`` per department."""

    key = "product_department"

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return (
            department_returns(lines_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )


class RecentReturnRates(_UpsertingJob):
    """Maintains each customer's ten ``latest_lines`` by order date, and their return rate.

    The stored lines are the only state. A line evicted from the latest ten can never re-enter,
    so late data, duplicates and batch replays are all safe.
    """

    key = "customer_id"

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        valid_df = convert_types(lines_df).where("customer_id IS NOT NULL")
        day = date_sort_key(F.col("order_date")).alias("day")
        return valid_df.select(
            "customer_id", day, "id", LABEL
        ).writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df
        if self._table.exists():
            keys_df = batch_df.select("customer_id").distinct()
            existing_df = self._table.read_around(keys_df).join(
                keys_df, "customer_id", "left_semi"
            )
            existing_lines_df = existing_df.select(
                "customer_id", F.inline("latest_lines")
            )
            candidates_df = batch_df.unionByName(existing_lines_df)
        newest_first = [F.desc("day"), F.desc("id")]
        latest_df = top_n_per_group(
            candidates_df.distinct(), ["customer_id"], newest_first, RECENT_LINES
        )
        updates_df = latest_df.groupBy("customer_id").agg(
            F.count("*").cast("int").alias("window_count"),
            F.max(F.struct("day", "id"))["id"].alias("last_id"),
            F.avg(LABEL).alias("recent_return_rate"),
            F.collect_list(F.struct("day", "id", LABEL)).alias("latest_lines"),
        )
        self._upsert(updates_df, batch_id)
