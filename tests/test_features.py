"""Example-based and invariant tests for feature engineering."""

import pytest
from pyspark.sql import functions as F

from returnscope.operators import customers, features, leak_free
from returnscope.operators.conversion import deduplicate_history
from returnscope.plans.feature_store import FeatureStore
from returnscope.schema import HISTORY_SCHEMA, MissingColumnsError
from returnscope.sources import files
from tests.comparing import assert_same_rows, to_tuples, values_by_id
from tests.samples import make_skewed_lines, make_raw_lines, to_arrow, make_typed_lines


def test_recent_return_rate_uses_ten_line_window(spark):
    rates_df = customers.with_recent_return_rate(
        make_typed_lines(spark, returned=[1, 1] + [0] * 10)
    )
    assert values_by_id(rates_df, "recent_return_rate")[-3:] == [0.2, 0.1, 0.0]


def test_new_lines_count_toward_window_but_not_average(spark):
    history = make_typed_lines(spark, returned=[0, 1])
    new_lines = make_typed_lines(
        spark, order_date=["2024-01-01"] * 10, returned=[1] * 10
    )
    rates = values_by_id(
        features.derive_scoring_features(history, new_lines), "recent_return_rate"
    )
    assert rates == [0.5] * 8 + [1.0, 0.0]


def test_days_between_orders_and_gap_summary(spark):
    lines = make_typed_lines(
        spark, order_date=["1/31/2020", "1/1/2020", "1/11/2020", "1/1/2020"]
    )
    assert values_by_id(customers.with_timeline(lines), "days_between_orders") == [
        20,
        0,
        10,
        0,
    ]
    assert to_tuples(customers.summarize_gaps(lines)) == [("customer", 4, 4, 7.5, 10.0)]


def test_repeat_return_flag_requires_multiple_returned_lines(spark):
    customer_ids = [*"abbcc", None, None]
    lines = make_typed_lines(
        spark, customer_id=customer_ids, returned=[None, 1, 0, 1, 1, 1, 1]
    )
    flags = values_by_id(features.derive_features(lines), "repeat_return_flag")
    assert flags == [0, 0, 0, 1, 1, None, None]


def test_error_lists_missing_columns(spark):
    lines = make_typed_lines(spark, returned=[0]).drop("order_id", "returned")
    with pytest.raises(MissingColumnsError, match="order_id, returned"):
        features.derive_features(lines)


def test_leak_free_features_ignore_same_day_and_future_labels(spark):
    lines = deduplicate_history(
        spark.createDataFrame(to_arrow(make_skewed_lines(300, 5), HISTORY_SCHEMA))
    )
    order_date = F.col("order_date")
    flipped_label = F.when(order_date >= "2021-07-05", 1 - F.col("returned")).otherwise(
        F.col("returned")
    )
    before_df, after_df = (
        leak_free.with_leak_free_features(df)
        .where(order_date <= "2021-07-05")
        .select("id", *leak_free.LEAK_FREE_FEATURES)
        for df in (lines, lines.withColumn("returned", flipped_label))
    )
    assert_same_rows(after_df, to_tuples(before_df))


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store = FeatureStore(spark, str(tmp_path))
    store.load_history(
        make_raw_lines(spark, customer_id=["a", "b", "c"], order_id=["x", "y", "z"])
    )
    batch_df = make_raw_lines(
        spark, id=["new", "new", "line-002"], customer_id=[*"aaa"]
    )
    batch_df = batch_df.withColumn("order_id", F.lit("y"))

    def read_stored_rows():
        return sorted(
            to_tuples(store.read().select("id", "order_frequency", "multi_item_order"))
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        store.merge(batch_df)
    assert read_stored_rows() == [
        ("line-000", 1, 0),
        ("line-001", 1, 0),
        ("line-002", 1, 0),
    ]
    expected = [
        ("line-000", 2, 0),
        ("line-001", 1, 1),
        ("line-002", 1, 0),
        ("new", 2, 1),
    ]
    for _ in range(2):
        store.merge(batch_df)
        assert read_stored_rows() == expected


def test_load_history_shuffles_only_by_order_and_customer(
    spark, tmp_path, shuffle_keys
):
    FeatureStore(spark, str(tmp_path)).load_history(
        make_raw_lines(spark, customer_id=[*"abc"])
    )
    assert shuffle_keys == ["order_id", "customer_id"]


def test_read_needs_no_join_after_large_batch_merge(spark, tmp_path, as_if_large):
    store = FeatureStore(spark, str(tmp_path))
    store.load_history(
        make_raw_lines(spark, customer_id=["a", None, "c"], order_id=[*"xyz"])
    )
    store.merge(make_raw_lines(spark, id=["new"], customer_id=["a"], order_id=["y"]))
    merged_df = store.read().select("id", "order_frequency", "multi_item_order")
    assert_same_rows(
        merged_df,
        [("line-000", 2, 0), ("line-001", None, 1), ("line-002", 1, 0), ("new", 2, 1)],
    )
    assert "Join" not in merged_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("copies", [2, 500])
def test_duplicate_lines_do_not_set_multi_item_flag(spark, as_if_large, copies):
    other_ids = [f"line-{i}" for i in range(200)]
    order_ids = ["single"] * copies + ["large"] * 100 + [None] * 100
    lines = make_typed_lines(
        spark, id=["copied"] * copies + other_ids, order_id=order_ids
    )
    flagged_df = features.deduplicate_and_flag_lines(lines).select(
        "id", "multi_item_order"
    )
    assert_same_rows(
        flagged_df,
        [("copied", 0), *zip(other_ids, [1] * 100 + [None] * 100, strict=True)],
    )
