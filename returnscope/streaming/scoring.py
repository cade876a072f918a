"""Streaming inference on order lines with a saved model trained on the compact feature set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from returnscope.models.classifier import ReturnModel
from returnscope.operators.conversion import convert_types
from returnscope.operators.features import (
    COMPACT_INPUTS,
    LOOKUP_FEATURES,
    with_price_features,
)
from returnscope.operators.leak_free import (
    filter_end_of_day_rates,
    compute_next_line_rates,
    with_rate_from_history,
)
from returnscope.operators.lookups import CUSTOMER_SCHEMA, Lookups
from returnscope.schema import LABEL, PREDICTION, PROBABILITY
from returnscope.sources import files, outputs
from returnscope.sources.keyed_table import (
    BUCKET_COLUMN,
    compute_bucket_id,
    collect_bucket_ids,
)
from returnscope.streaming.base import (
    ROCKSDB_STATE_STORE_CONF,
    StreamingJob,
    deduplicate_by_id,
)

_RATES_SCHEMA = (
    "customer_id string, order_date date, id string, next_rate double, "
    f"is_closing boolean, {BUCKET_COLUMN} int"
)
_REPEAT_RETURNERS_SCHEMA = f"{CUSTOMER_SCHEMA}, {BUCKET_COLUMN} int"


def publish_scoring_state(
    model: ReturnModel, history_df: DataFrame, state_dir: str
) -> None:
    """Publish the ``model``, ``lookups`` and ``history_rates`` that ``LineScoring`` loads.

    ``history_df`` must contain deduplicated, typed lines. Rates and repeat returners are bucketed
    by customer, and rates are sorted by date, so a batch reads only the data for its own
    customers and dates. End-of-day rates are stored in a separate partition.
    """
    spark = history_df.sparkSession
    model.save(spark, f"{state_dir}/model")
    lookups = Lookups.of(history_df).stored()
    lookups.save(f"{state_dir}/lookups")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_id = compute_bucket_id("customer_id", num_buckets)
    # The rate window already partitions by customer, so each bucket's rows are co-located.
    rates_df = compute_next_line_rates(history_df).withColumn(BUCKET_COLUMN, bucket_id)
    repeat_returners_df = lookups.repeaters.withColumn(BUCKET_COLUMN, bucket_id).hint(
        "rebalance", BUCKET_COLUMN
    )

    def write_partitioned(
        df: DataFrame, path: str, partition_by: list[str], sort_by: str
    ) -> None:
        df.sortWithinPartitions(*partition_by, sort_by).write.partitionBy(
            *partition_by
        ).parquet(path)

    with outputs.new_version(spark, f"{state_dir}/history_rates") as version_dir:
        write_partitioned(
            rates_df,
            f"{version_dir}/lines",
            ["is_closing", BUCKET_COLUMN],
            "order_date",
        )
        write_partitioned(
            repeat_returners_df,
            f"{version_dir}/repeaters",
            [BUCKET_COLUMN],
            "customer_id",
        )
        outputs.write_json(spark, num_buckets, f"{version_dir}/buckets")


def has_scoring_state(spark: SparkSession, state_dir: str) -> bool:
    """Return whether ``publish_scoring_state`` has completed for ``state_dir``."""
    return any(outputs.iter_published_versions(spark, f"{state_dir}/history_rates"))


class LineScoring(StreamingJob):
    """Appends one prediction for each distinct line to ``predictions``.

    Features use only the stored history, never other incoming lines, so predictions are
    independent of arrival order and batch boundaries.
    """

    defaults = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, output: str, state_dir: str):
        super().__init__(spark, output)
        self._model = ReturnModel.load(spark, f"{state_dir}/model")
        self._lookups = Lookups.load(spark, f"{state_dir}/lookups")
        rates_dir = outputs.resolve_latest_path(spark, f"{state_dir}/history_rates")
        self._buckets = outputs.read_json(spark, f"{rates_dir}/buckets")
        self._line_rates = spark.read.schema(_RATES_SCHEMA).parquet(
            f"{rates_dir}/lines"
        )
        self._repeaters = spark.read.schema(_REPEAT_RETURNERS_SCHEMA).parquet(
            f"{rates_dir}/repeaters"
        )
        self._predictions = f"{output}/predictions"

    def result(self) -> DataFrame:
        batch_names = files.list_matching_names(
            self.spark, self._predictions, "batch-*"
        )
        published_paths = [
            next(
                outputs.iter_published_versions(
                    self.spark, f"{self._predictions}/{name}"
                ),
                None,
            )
            for name in batch_names
        ]
        return self.spark.read.parquet(*filter(None, published_paths))

    def score(self, typed_df: DataFrame) -> DataFrame:
        """Compute features and predictions for a batch of typed lines."""
        in_batch_buckets = F.col(BUCKET_COLUMN).isin(
            collect_bucket_ids(typed_df, "customer_id", self._buckets)
        )
        day = F.col("order_date")
        in_date_range = (
            day.between(*typed_df.agg(F.min(day), F.max(day)).first()) | day.isNull()
        )
        rates_df = self._line_rates.where(in_batch_buckets).drop(BUCKET_COLUMN)
        intraday_rates_df = rates_df.where(in_date_range & ~F.col("is_closing")).drop(
            "is_closing"
        )
        enriched_df = with_rate_from_history(
            typed_df, intraday_rates_df, filter_end_of_day_rates(rates_df)
        )
        lookups = replace(
            self._lookups,
            customers=self._repeaters.where(in_batch_buckets).drop(BUCKET_COLUMN),
        )
        scored_df = self._model.score(with_price_features(lookups.attach(enriched_df)))
        return scored_df.select("id", *LOOKUP_FEATURES, PROBABILITY, PREDICTION)

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        input_columns = ["id", *(name for name in COMPACT_INPUTS if name != LABEL)]
        typed_df = convert_types(deduplicate_by_id(lines_df)).select(*input_columns)
        return typed_df.writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each batch has its own output path, so a replay replaces it instead of adding duplicates.
        batch_df.persist()
        try:
            outputs.write_parquet(
                self.score(batch_df), f"{self._predictions}/batch-{batch_id:09d}"
            )
        finally:
            batch_df.unpersist()
