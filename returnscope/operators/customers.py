"""Customer timelines, window features and per-customer aggregates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from returnscope.functions.columns import is_returned, zero_if_null
from returnscope.functions.dates import date_sort_key
from returnscope.operators.lookups import repeat_flag
from returnscope.operators.ordered import (
    OrderedGroups,
    max_of,
    min_of,
    row_count,
    sum_of,
)
from returnscope.schema import LABEL

# Rolling window size, in order lines, for a customer's recent return rate.
RECENT_LINES = 10

DAY = "_day"
IS_NEW = "_is_new"


def build_timelines(lines: DataFrame) -> OrderedGroups:
    """Group typed lines by customer, sorted by order date (nulls last) and then by ``id``.

    For the output of ``union_history_and_new``, ties are broken by putting history rows first.
    Adds the sort column ``DAY``.
    """
    sort_keys = [DAY, "id", IS_NEW] if IS_NEW in lines.columns else [DAY, "id"]
    keyed = lines.withColumn(DAY, date_sort_key(F.col("order_date")))
    return OrderedGroups.of(keyed, ["customer_id"], sort_keys, reach=RECENT_LINES)


def union_history_and_new(history: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Union history and new lines with an ``IS_NEW`` flag. Labels of new lines are discarded."""
    return history.withColumn(IS_NEW, F.lit(False)).unionByName(
        new_lines.drop(LABEL).withColumn(IS_NEW, F.lit(True)), allowMissingColumns=True
    )


def for_known_customers(features: dict[str, Column]) -> dict[str, Column]:
    """Set each feature to null where ``customer_id`` is null."""
    has_customer_id = F.col("customer_id").isNotNull()
    return {name: F.when(has_customer_id, value) for name, value in features.items()}


def with_recent_return_rate(lines: DataFrame) -> DataFrame:
    """Add the rolling mean of the label over each line and the customer's previous nine lines.

    Unlabelled lines count toward the ten-row window but are excluded from the mean.
    """
    return build_timelines(lines).look_back(_recent_return_rate, [LABEL]).rows.drop(DAY)


def with_timeline(lines: DataFrame) -> DataFrame:
    """Drop null customers and add the row number (``place``), previous date and gap in days."""
    numbered = (
        build_timelines(lines.where("customer_id IS NOT NULL"))
        .look_back(_previous_order_date, ["order_date"])
        .accumulate(running={"place": row_count()})
    )
    return numbered.rows.withColumn(
        "days_between_orders", zero_if_null(_days_since_previous_order())
    ).drop(DAY)


def with_customer_features(
    lines: DataFrame, skip_unknown_gaps: bool = False
) -> DataFrame:
    """Add all features that depend on the customer's other lines, in a single shuffle.

    A first or undated line has no known gap to the previous line. That gap defaults to
    0 days; with ``skip_unknown_gaps`` it is null and excluded from the customer's mean.
    """
    order_date = F.col("order_date")
    price = F.col("purchase_price")
    totals = {
        "_lines": row_count(),
        "_dated": sum_of(order_date.isNotNull().cast("int")),
        "_priced": sum_of(price.isNotNull().cast("int")),
        "_returns": sum_of(F.col(LABEL)),
        "_spend": sum_of(price),
        "_first": min_of(order_date),
        "_last": max_of(order_date),
    }
    timelines = build_timelines(lines).look_back(
        _lookback_features, [LABEL, "order_date"]
    )
    with_totals = timelines.accumulate(totals=totals).rows
    span_days = F.datediff("_last", "_first")
    if skip_unknown_gaps:
        gap = _days_since_previous_order()
        mean_gap = _mean_dated_order_gap(span_days, F.col("_dated"))
    else:
        gap = zero_if_null(_days_since_previous_order())
        mean_gap = _mean_order_gap(span_days, F.col("_lines"))
    features = {
        "repeat_return_flag": repeat_flag(F.col("_returns")),
        "customer_lifetime_value": zero_if_null(F.col("_spend")),
        "avg_purchase_cost": F.try_divide("_spend", "_priced"),
        "order_frequency": F.col("_lines"),
        "days_since_first_order": F.datediff(order_date, "_first"),
        "days_between_orders": gap,
        "avg_days_between_orders": mean_gap,
    }
    return with_totals.withColumns(for_known_customers(features)).drop(DAY, *totals)


def summarize_value(lines: DataFrame) -> DataFrame:
    """Aggregate each customer's first order date, line count, spend and returns."""
    return _group_by_customer(lines).agg(
        F.min("order_date").alias("first_order_date"),
        F.count("*").alias("order_frequency"),
        zero_if_null(F.sum("purchase_price")).alias("customer_lifetime_value"),
        F.avg("purchase_price").alias("avg_purchase_cost"),
        F.count_if(is_returned()).alias("total_returns"),
        repeat_flag(F.count_if(is_returned())).alias("repeat_return_flag"),
    )


def summarize_gaps(lines: DataFrame) -> DataFrame:
    """Compute mean days between lines per customer, with unknown gaps both as 0 and excluded."""
    span_days = F.datediff(F.max("order_date"), F.min("order_date"))
    return _group_by_customer(lines).agg(
        F.count("*").alias("line_count"),
        F.count("order_date").alias("dated_count"),
        _mean_order_gap(span_days, F.count("*")).alias("avg_days_between_orders"),
        _mean_dated_order_gap(span_days, F.count("order_date")).alias(
            "avg_gap_skip_first"
        ),
    )


def lines_by_tenure(lines: DataFrame) -> DataFrame:
    """Count order lines by days since the customer's first order."""
    # The window runs after aggregation, so each customer has at most one row per calendar day.
    by_day = lines.dropna(subset=["customer_id", "order_date"]).groupBy(
        "customer_id", "order_date"
    )
    first_order_date = F.min("order_date").over(Window.partitionBy("customer_id"))
    return (
        by_day.count()
        .withColumn(
            "days_since_first_order", F.datediff("order_date", first_order_date)
        )
        .groupBy("days_since_first_order")
        .agg(F.sum("count").alias("line_count"))
    )


def _group_by_customer(lines: DataFrame):
    return lines.where("customer_id IS NOT NULL").groupBy("customer_id")


def _recent_return_rate(timeline: WindowSpec) -> dict[str, Column]:
    rolling_window = timeline.rowsBetween(1 - RECENT_LINES, Window.currentRow)
    return for_known_customers(
        {"recent_return_rate": F.avg(LABEL).over(rolling_window)}
    )


def _previous_order_date(timeline: WindowSpec) -> dict[str, Column]:
    return for_known_customers(
        {"previous_order_date": F.lag("order_date").over(timeline)}
    )


def _lookback_features(timeline: WindowSpec) -> dict[str, Column]:
    return _recent_return_rate(timeline) | _previous_order_date(timeline)


def _days_since_previous_order() -> Column:
    return F.datediff("order_date", "previous_order_date").cast("double")


def _mean_order_gap(span_days: Column, lines: Column) -> Column:
    """Compute the mean gap without sorting, since consecutive gaps sum to the date span."""
    return zero_if_null(span_days) / lines


def _mean_dated_order_gap(span_days: Column, dated_count: Column) -> Column:
    return F.try_divide(span_days, dated_count - 1)
