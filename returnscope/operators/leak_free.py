"""Point-in-time versions of the label-based features, computed without target leakage."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from returnscope.functions.columns import zero_if_null
from returnscope.functions.dates import date_sort_key
from returnscope.operators.customers import (
    DAY,
    IS_NEW,
    RECENT_LINES,
    for_known_customers,
    union_history_and_new,
    build_timelines,
)
from returnscope.operators.lookups import repeat_flag
from returnscope.operators.ordered import max_of, sum_of
from returnscope.operators.skew import join_lookup, prefilter
from returnscope.schema import LABEL, RETURN_HISTORY_COLUMNS, require_columns
from returnscope.sources.scratch import checkpoint

LEAK_FREE_FEATURES = ("repeat_return_flag", "product_return_rate", "recent_return_rate")


def with_leak_free_features(lines: DataFrame) -> DataFrame:
    """Add ``LEAK_FREE_FEATURES`` to typed lines, using only labels from earlier days.

    Lines with a null order date get null features and do not contribute to those of other lines.
    """
    require_columns(lines, ["id", *RETURN_HISTORY_COLUMNS])
    department_rates_df = checkpoint(_compute_prior_department_rates(lines))
    features_df = _with_prior_customer_features(lines)
    return join_lookup(
        features_df, department_rates_df, "product_department", "order_date"
    )


def compute_next_line_rates(history: DataFrame) -> DataFrame:
    """Compute the recent return rate an unlabelled line would have right after each history line.

    ``is_closing`` marks a customer's last line of each day. For skewed customers whose history
    is split into slices, it also marks the last line of each slice.
    """

    def build_next_rate_columns(customer_window: WindowSpec) -> dict[str, Column]:
        rolling_window = customer_window.rowsBetween(
            2 - RECENT_LINES, Window.currentRow
        )
        return {
            "next_rate": F.avg(LABEL).over(rolling_window),
            "is_closing": ~F.lead(DAY).over(customer_window).eqNullSafe(F.col(DAY)),
        }

    timelines = build_timelines(history.where("customer_id IS NOT NULL")).look_back(
        build_next_rate_columns, [LABEL]
    )
    return timelines.rows.select(
        "customer_id", "order_date", "id", "next_rate", "is_closing"
    )


def filter_end_of_day_rates(next_rates_df: DataFrame) -> DataFrame:
    """Filter ``compute_next_line_rates`` output to the end-of-day rows used for later days."""
    return next_rates_df.where("is_closing").select(
        "customer_id", "order_date", "id", "next_rate"
    )


def with_rate_from_history(
    new_lines: DataFrame, next_rates_df: DataFrame, end_of_day_df: DataFrame
) -> DataFrame:
    """Add ``recent_return_rate`` to each new line, independently of other new lines.

    This is an as-of join to the output of ``compute_next_line_rates``. Those rows are only needed
    for days on which the customer has a new line; other days use ``filter_end_of_day_rates``.
    """
    keyed_dfs = (
        df.withColumn(DAY, date_sort_key(F.col("order_date")))
        for df in (next_rates_df, new_lines)
    )
    same_day_df = prefilter(*keyed_dfs, "customer_id", DAY)
    candidates_df = prefilter(end_of_day_df, new_lines, "customer_id").unionByName(
        same_day_df.drop(DAY)
    )
    history_rate = F.when(~F.col(IS_NEW), F.struct(DAY, "id", "next_rate"))
    timelines = build_timelines(union_history_and_new(candidates_df, new_lines))
    return (
        timelines.accumulate(running={"_latest": max_of(history_rate)})
        .rows.where(IS_NEW)
        .select(
            *new_lines.columns, F.col("_latest.next_rate").alias("recent_return_rate")
        )
    )


def _with_prior_customer_features(lines: DataFrame) -> DataFrame:
    """Compute customer features as of the start of each day and forward-fill them over that day."""

    def build_lookback_columns(customer_window: WindowSpec) -> dict[str, Column]:
        return {
            "_rate": F.avg(LABEL).over(customer_window.rowsBetween(-RECENT_LINES, -1)),
            "_opens_day": ~F.lag(DAY).over(customer_window).eqNullSafe(F.col(DAY)),
        }

    current_label = zero_if_null(F.col(LABEL))
    prior_stats = F.struct(
        DAY, (F.col("_returns") - current_label).alias("returns"), "_rate"
    )
    timelines = (
        build_timelines(lines)
        .look_back(build_lookback_columns, [LABEL])
        .accumulate(running={"_returns": sum_of(current_label)})
        .accumulate(
            running={"_morning": max_of(F.when(F.col("_opens_day"), prior_stats))}
        )
    )
    has_order_date = F.col("order_date").isNotNull()
    features = {
        "repeat_return_flag": F.when(
            has_order_date, repeat_flag(F.col("_morning.returns"))
        ),
        "recent_return_rate": F.when(has_order_date, F.col("_morning._rate")),
    }
    return timelines.rows.withColumns(for_known_customers(features)).select(
        *lines.columns, *features
    )


def _compute_prior_department_rates(lines: DataFrame) -> DataFrame:
    # The window runs after aggregation, so each department partition has at most one row per day.
    prior_days_window = (
        Window.partitionBy("product_department")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = F.try_divide(
        F.sum("returns").over(prior_days_window),
        F.sum("labels").over(prior_days_window),
    )
    return (
        lines.dropna(subset=["product_department", "order_date"])
        .groupBy("product_department", "order_date")
        .agg(F.sum(LABEL).alias("returns"), F.count(LABEL).alias("labels"))
        .select("product_department", "order_date", rate.alias("product_return_rate"))
    )
