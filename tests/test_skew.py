"""Test skew handling: sliced windows and salted joins preserve results and balance tasks."""

from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from returnscope.operators import skew
from returnscope.operators.features import derive_features, with_multi_item_flag
from returnscope.operators.ordered import (
    OrderedGroups,
    max_of,
    min_of,
    row_count,
    sum_of,
)
from returnscope.operators.skew import SALT, join_lookup, with_salt
from returnscope.plans.exploration import Exploration
from returnscope.queries import features, tables
from tests.comparing import assert_same_rows, to_tuples

ROW_COUNT = 6_000


@pytest.fixture
def every_task_apart(as_if_large, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_skewed_frame(spark, heavy_key="'heavy'", position="id"):
    """Build a DataFrame in which 90% of the rows share the same key."""
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr(
        f"IF(id % 10 > 0, {heavy_key}, string(id % 170)) AS key",
        f"hash({position}) AS position",
        f"nullif(({position}) % 7, 3) AS value",
    )


def largest_task_share(df, column):
    partition_sizes = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count(column)).collect()
    )
    return max(size for _, size, _ in partition_sizes) / ROW_COUNT


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("heavy_key", "position"),
    [("'heavy'", "id"), ("NULL", "id"), ("'heavy'", "IF(id % 5 > 0, 1, id)")],
    ids=["heavy key", "heavy null key", "heavy copies"],
)
def test_sliced_windows_match_native_windows(
    spark, every_task_apart, heavy_key, position
):
    def build_trailing_columns(window):
        return {
            "before": F.lag("value").over(window),
            "recent": F.sum("value").over(window.rowsBetween(-20, 0)),
        }

    df = make_skewed_frame(spark, heavy_key, position)
    value_col = F.col("value")
    sliced_groups = (
        OrderedGroups.of(df, ["key"], ["position"], reach=20)
        .look_back(build_trailing_columns, ["value"])
        .accumulate(running={"place": row_count(), "sum": sum_of(value_col)})
        .accumulate(
            running={"peak": max_of(F.col("recent"))},
            totals={"least": min_of(value_col)},
        )
    )

    window = Window.partitionBy("key").orderBy("position")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    expected_df = df.withColumns(build_trailing_columns(window)).select(
        "*",
        F.row_number().over(window),
        F.sum(value_col).over(cumulative_window),
        F.max("recent").over(cumulative_window),
        F.min(value_col).over(Window.partitionBy("key")),
    )
    assert_same_rows(sliced_groups.rows, to_tuples(expected_df))
    assert largest_task_share(sliced_groups.rows, "peak") < 0.4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(spark, as_if_large, how):
    df = make_skewed_frame(spark, heavy_key="IF(id % 2 = 0, '0', NULL)")
    lookup_df = spark.range(100).selectExpr("string(id) AS key", "id AS found")
    expected = to_tuples(df.join(lookup_df, "key", how))
    assert_same_rows(join_lookup(df, lookup_df, "key", how=how), expected)


def test_join_handles_null_struct_as_skewed_key(spark, as_if_large):
    df = spark.range(600).selectExpr(
        "id", "IF(id < 300, NULL, struct(id AS part)) AS key"
    )
    lookup_df = spark.range(590, 610).selectExpr(
        "struct(id AS part) AS key", "id AS found"
    )
    expected = [(row_id, row_id if row_id >= 590 else None) for row_id in range(600)]
    assert_same_rows(join_lookup(df, lookup_df, "key").drop("key"), expected)


def test_join_distributes_skewed_key_across_tasks(spark, every_task_apart):
    lookup_df = spark.range(100).selectExpr("string(id) AS key", "id AS found")
    assert (
        largest_task_share(
            join_lookup(make_skewed_frame(spark, "'0'"), lookup_df, "key"), "found"
        )
        < 0.4
    )


def test_skewed_key_in_single_partition_gets_multiple_salts(spark, as_if_large):
    salted_df = with_salt(make_skewed_frame(spark).coalesce(1), ["key"]).where(
        "key = 'heavy'"
    )
    assert salted_df.select(SALT).distinct().count() > 10


def test_multi_item_flag_distributes_skewed_order_across_tasks(spark, every_task_apart):
    flagged_df = with_multi_item_flag(
        make_skewed_frame(spark).withColumnRenamed("key", "order_id")
    )
    assert largest_task_share(flagged_df, "multi_item_order") < 0.4


def test_lookup_is_broadcast_only_within_size_limit(
    spark, as_if_large, set_conf, capsys
):
    set_conf({"spark.returnscope.maxBroadcastBytes": 10_000})
    narrow_df = spark.range(50).selectExpr("string(id) AS key")
    wide_df = narrow_df.withColumn("padding", F.repeat("key", 500))
    assert "SortMergeJoin" not in get_query_plan(
        join_lookup(make_skewed_frame(spark), narrow_df, "key"), capsys
    )
    assert "SortMergeJoin" in get_query_plan(
        join_lookup(make_skewed_frame(spark), wide_df, "key"), capsys
    )


def test_feature_plan_has_two_shuffles_and_no_python_udfs(spark, shop_dir, capsys):
    features_df = derive_features(tables.read_typed(spark, shop_dir, tables.HISTORY))
    plan = get_query_plan(features_df, capsys)
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(
        keyword in plan for keyword in ("Python", "SinglePartition", "NestedLoop")
    )
    pruned_plan = get_query_plan(
        features_df.select("recent_return_rate", "order_frequency"), capsys
    )
    assert pruned_plan.count("Exchange hashpartitioning") == 1


def test_scan_prunes_unused_columns(spark, shop_dir, capsys):
    plan = get_query_plan(features.price_features(spark, shop_dir), capsys)
    assert (
        "ReadSchema: struct<id:string,discount_pct:double,purchase_price:double>"
        in plan
    )


def test_cost_filter_is_pushed_down(spark, shop_dir, capsys):
    high_cost_df = Exploration(
        tables.read(spark, shop_dir, tables.HISTORY)
    ).costly_lines()
    assert "GreaterThan(product_cost,55)" in get_query_plan(high_cost_df, capsys)


@pytest.mark.parametrize(
    "query", [features.scoring_features, features.lookup_scoring_features]
)
def test_sliced_scoring_plan_scans_only_materialized_data(
    spark, shop_dir, as_if_large, capsys, query
):
    features_df = query(spark, shop_dir)
    assert not any(
        "train_lines" in path or "test_lines" in path
        for path in features_df.inputFiles()
    )
    plan = get_query_plan(features_df, capsys)
    assert plan.count("FileScan") <= 3 and "RLIKE" not in plan


def test_materialized_history_is_clustered_by_customer(spark, awkward_dir):
    history_df = tables.distinct(spark, awkward_dir, "customer_id")
    customer_ids = to_tuples(history_df.select("customer_id"))
    assert len(list(groupby(customer_ids))) == len(set(customer_ids))
    source_df = tables.read(spark, awkward_dir, tables.HISTORY)
    assert_same_rows(history_df, set(to_tuples(source_df.select("id", "customer_id"))))


def test_subtotals_do_not_recompute_windows_for_unsliced_groups(spark, as_if_large):
    unsliced_call_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def track_calls(key, value):
        unsliced_call_count.add(int(key != "heavy"))
        return value

    def build_lag_columns(window):
        return {"before": F.lag(track_calls("key", "value")).over(window)}

    groups = OrderedGroups.of(make_skewed_frame(spark), ["key"], ["position"], reach=1)
    groups_with_max = groups.look_back(build_lag_columns, ["value"]).accumulate(
        running={"peak": max_of(F.col("before"))}
    )
    assert len(groups_with_max.rows.collect()) == ROW_COUNT
    assert unsliced_call_count.value == ROW_COUNT // 10


def test_prefilter_prunes_without_false_negatives_above_broadcast_limit(
    spark, set_conf
):
    set_conf({skew.MAX_BROADCAST_SETTING: 20_000})
    df = spark.range(20_000).selectExpr(
        "string(id % 100) AS customer", "id DIV 100 AS day"
    )
    keys_df = df.where("day % 20 = 0")
    assert not skew.fits_broadcast(keys_df)
    filtered_rows = set(skew.prefilter(df, keys_df, "customer", "day").collect())
    assert filtered_rows >= set(keys_df.collect()) and len(filtered_rows) < 2_000
    int_keys_df = keys_df.withColumn("day", F.col("day").cast("int"))
    assert set(skew.prefilter(df, int_keys_df, "day").collect()) >= set(
        keys_df.collect()
    )
