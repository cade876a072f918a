"""A feature store of order lines, updated incrementally by merging new batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators.conversion import convert_types
from returnscope.operators.customers import union_history_and_new
from returnscope.operators.features import (
    FEATURES,
    deduplicate_and_flag_history,
    deduplicate_and_flag_lines,
    with_department_rate,
    with_purchase_features,
)
from returnscope.operators.skew import fits_broadcast, join_lookup, prefilter
from returnscope.schema import LABEL, LINE_COLUMNS
from returnscope.sources.keyed_table import KeyedTable
from returnscope.sources.scratch import checkpoint, stage_as_parquet

_IS_EXISTING_ORDER = "_is_continued"


class FeatureStore:
    """A table with one row per order line and features computed over all stored lines."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, "id", bucket_by="customer_id", comes_partitioned=True
        )

    def read(self) -> DataFrame:
        """Return the stored lines and their features."""
        return self._table.read()

    def load_history(self, history: DataFrame) -> None:
        """Overwrite the table with the deduplicated lines of a labelled history."""
        lines = deduplicate_and_flag_history(history)
        self._table.replace(
            _with_remaining_features(with_department_rate(lines, lines))
        )

    def merge(self, batch: DataFrame) -> None:
        """Insert unlabelled lines with new ids and update the existing lines they affect.

        Full rows are read only from the buckets of the customers and orders in the batch. If the
        affected customers fit in a broadcast, only their lines are recomputed and upserted.
        Otherwise their buckets are rewritten, which takes fewer shuffles than filtering them.
        The merge is atomic and idempotent, so it is safe to rerun after an interruption.
        """
        existing = self.read()
        new_lines = _find_new_lines(
            convert_types(batch).select(*LINE_COLUMNS), existing
        )
        if new_lines.isEmpty():
            return
        order_ids = checkpoint(new_lines.select("order_id").distinct())
        order_customers = existing.select("order_id", "customer_id")
        matched_lines = checkpoint(
            join_lookup(order_customers, order_ids, "order_id", how="left_semi")
        )
        existing_orders = checkpoint(
            matched_lines.selectExpr(
                "order_id", f"true {_IS_EXISTING_ORDER}"
            ).distinct()
        )
        affected_customers = checkpoint(
            new_lines.select("customer_id")
            .union(matched_lines.select("customer_id"))
            .distinct()
        )
        bucket_lines = self._table.read_around(affected_customers).select(
            *LINE_COLUMNS, LABEL, "multi_item_order", "product_return_rate"
        )
        old = _flag_existing_orders(bucket_lines, existing_orders)
        new = _flag_existing_orders(
            with_department_rate(new_lines, existing), existing_orders
        )
        if fits_broadcast(affected_customers):
            customer_flags = F.broadcast(
                affected_customers.withColumn("_is_buyer", F.lit(True))
            )
            old = old.join(customer_flags, "customer_id", "left").where(
                f"_is_buyer OR {_IS_EXISTING_ORDER}"
            )
            self._table.upsert(_recompute_features(old.drop("_is_buyer"), new))
        else:
            self._table.replace_around(
                affected_customers, _recompute_features(old, new)
            )


def _find_new_lines(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated lines with new ids, with flags computed from those lines alone."""
    staged = stage_as_parquet(batch)
    candidate_ids = prefilter(existing.select("id"), staged, "id")
    existing_ids = checkpoint(
        candidate_ids.join(staged.select("id").distinct(), "id", "left_semi")
    )
    return deduplicate_and_flag_lines(
        join_lookup(staged, existing_ids, "id", how="left_anti")
    )


def _flag_existing_orders(lines: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Mark orders with both existing and new lines as multi-item, overriding either side's flag."""
    flag = F.when(F.col(_IS_EXISTING_ORDER), 1).otherwise(F.col("multi_item_order"))
    return join_lookup(lines, existing_orders, "order_id").withColumn(
        "multi_item_order", flag
    )


def _recompute_features(old: DataFrame, new: DataFrame) -> DataFrame:
    return _with_remaining_features(
        stage_as_parquet(union_history_and_new(old, new).drop(_IS_EXISTING_ORDER))
    )


def _with_remaining_features(lines: DataFrame) -> DataFrame:
    """Add purchase features to lines that already have the multi-item flag and department rate."""
    return with_purchase_features(lines).select(*LINE_COLUMNS, LABEL, *FEATURES)
