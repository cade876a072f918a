"""Feature engineering for return prediction. All inputs are typed order lines.

Three features, ``repeat_return_flag``, ``product_return_rate`` and ``recent_return_rate``,
include the line's own label. This target leakage makes evaluation metrics optimistic. The
``leak_free`` module derives them from earlier days only.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions import dates, pricing
from returnscope.operators import customers
from returnscope.operators.conversion import convert_types
from returnscope.operators.frames import create_local_df
from returnscope.operators.lookups import Lookups, customer_lookup, department_lookup
from returnscope.operators.skew import (
    SALT,
    distinct_with_salt,
    join_lookup,
    may_need_skew_handling,
    prefilter,
    with_salt,
)
from returnscope.schema import (
    LABEL,
    LINE_COLUMNS,
    RETURN_HISTORY_COLUMNS,
    require_columns,
)
from returnscope.sources.scratch import checkpoint, stage_as_parquet

PRICE_FEATURES = ("msrp", "price_sensitivity")
CALENDAR_FEATURES = ("season", "day_of_week", "holiday", "customer_age")
CUSTOMER_FEATURES = (
    "repeat_return_flag",
    "customer_lifetime_value",
    "order_frequency",
    "days_since_first_order",
    "recent_return_rate",
    "days_between_orders",
    "avg_days_between_orders",
)
FEATURES = (
    *PRICE_FEATURES,
    *CALENDAR_FEATURES,
    "multi_item_order",
    "product_return_rate",
    *CUSTOMER_FEATURES,
)
EXPLORATION_FEATURES = (*FEATURES, "avg_purchase_cost", "previous_order_date")
LOOKUP_FEATURES = (
    "repeat_return_flag",
    "product_return_rate",
    "recent_return_rate",
    *PRICE_FEATURES,
)
# Input columns required by ``LOOKUP_FEATURES`` and the compact matrix, in addition to ``id``.
COMPACT_INPUTS = (
    *RETURN_HISTORY_COLUMNS,
    "product_size",
    "discount_pct",
    "purchase_price",
)


def with_price_features(lines: DataFrame) -> DataFrame:
    """Add ``PRICE_FEATURES``."""
    price = F.col("purchase_price")
    discount = F.col("discount_pct")
    return lines.withColumns(
        {
            "msrp": pricing.msrp(price, discount),
            "price_sensitivity": pricing.price_sensitivity(price, discount),
        }
    )


def with_calendar_features(
    lines: DataFrame, start: date = dates.CALENDAR_START, end: date = dates.CALENDAR_END
) -> DataFrame:
    """Add ``CALENDAR_FEATURES``. Holidays are recognised from ``start`` to ``end``."""
    order_date = F.col("order_date")
    return lines.withColumns(
        {
            "season": dates.season(order_date),
            "day_of_week": dates.weekday_name(order_date),
            "holiday": dates.holiday_flag("order_date", start, end),
            "customer_age": dates.completed_years(
                F.col("customer_birth_date"), order_date
            ),
        }
    )


def with_multi_item_flag(lines: DataFrame) -> DataFrame:
    """Add ``multi_item_order``: 1 if the order has multiple lines, null if ``order_id`` is null."""
    return _flag_multi_item_orders(with_salt(lines, ["order_id"]))


def deduplicate_and_flag_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``multi_item_order`` in one shuffle, then stage as Parquet."""
    return stage_as_parquet(
        _flag_multi_item_orders(distinct_with_salt(lines, "order_id"))
    )


def deduplicate_and_flag_history(history: DataFrame) -> DataFrame:
    """Cast a raw or typed labelled history, then apply ``deduplicate_and_flag_lines``."""
    require_columns(history, [*LINE_COLUMNS, LABEL])
    return deduplicate_and_flag_lines(
        convert_types(history).select(*LINE_COLUMNS, LABEL)
    )


def with_department_rate(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``product_return_rate``, the mean label of the line's department in ``history``."""
    return join_lookup(
        lines, checkpoint(department_lookup(history)), "product_department"
    )


def with_basket_features(
    lines: DataFrame, skip_unknown_gaps: bool = False
) -> DataFrame:
    """Add line-level, order-level and customer-level features.

    The lines are shuffled twice, by order and by customer. Features not selected downstream are
    pruned, and line-level features are added last to reduce shuffle size.
    """
    require_columns(lines, [*LINE_COLUMNS, LABEL])
    return with_purchase_features(with_multi_item_flag(lines), skip_unknown_gaps)


def with_purchase_features(
    lines: DataFrame, skip_unknown_gaps: bool = False
) -> DataFrame:
    """Add line-level and customer-level features. The result is partitioned by customer."""
    features_df = customers.with_customer_features(lines, skip_unknown_gaps)
    return with_calendar_features(with_price_features(features_df))


def derive_features(lines: DataFrame) -> DataFrame:
    """Add the fifteen ``FEATURES`` to every line, without deduplicating."""
    features_df = with_department_rate(with_basket_features(lines), lines)
    return features_df.select(*lines.columns, *FEATURES)


def derive_exploration_features(lines: DataFrame) -> DataFrame:
    """Add ``EXPLORATION_FEATURES`` to deduplicated lines. Unknown order gaps are null, not 0."""
    features_df = with_department_rate(
        with_basket_features(lines, skip_unknown_gaps=True), lines
    )
    return features_df.select(*lines.columns, *EXPLORATION_FEATURES)


def derive_categorical_features(lines: DataFrame) -> DataFrame:
    """Add only the two flags and ``CALENDAR_FEATURES``, which need no sorting by time."""
    repeat_flags_df = checkpoint(customer_lookup(lines))
    flagged_df = join_lookup(
        with_multi_item_flag(lines), repeat_flags_df, "customer_id"
    )
    return with_calendar_features(flagged_df)


def derive_compact_features(lines: DataFrame) -> DataFrame:
    """Add only ``LOOKUP_FEATURES`` to history lines that have the ``COMPACT_INPUTS`` columns."""
    require_columns(lines, ["id", *COMPACT_INPUTS])
    features_df = with_price_features(customers.with_customer_features(lines))
    return with_department_rate(features_df, lines).select(
        *lines.columns, *LOOKUP_FEATURES
    )


def derive_scoring_features(history: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to new lines, treated as unlabelled history. Null numeric features are 0."""
    require_columns(history, [*LINE_COLUMNS, LABEL])
    require_columns(new_lines, LINE_COLUMNS)
    purchases_df = history.select(
        "customer_id", "order_date", "id", "purchase_price", LABEL
    )
    build_features = _IncrementalFeatureBuilder(
        new_lines, may_need_skew_handling(history, new_lines)
    )
    flagged_df = build_features(
        with_multi_item_flag, "order_id", history.select("order_id"), new_lines
    )
    enriched_df = build_features(
        customers.with_customer_features, "customer_id", purchases_df, flagged_df
    )
    features_df = with_department_rate(
        with_calendar_features(with_price_features(enriched_df)), history
    )
    return features_df.select(*LINE_COLUMNS, *FEATURES).fillna(0, FEATURES)


def derive_lookup_features(
    history: DataFrame, new_lines: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add ``LOOKUP_FEATURES`` to new lines; only the recent return rate needs the history."""
    labels_df = history.select("customer_id", "order_date", "id", LABEL)
    build_features = _IncrementalFeatureBuilder(
        new_lines, may_need_skew_handling(history, new_lines)
    )
    enriched_df = lookups.attach(new_lines)
    features_df = build_features(
        customers.with_recent_return_rate, "customer_id", labels_df, enriched_df
    )
    return with_price_features(features_df).select(*LINE_COLUMNS, *LOOKUP_FEATURES)


def count_lines_on_holidays(
    lines: DataFrame, start: date = dates.CALENDAR_START, end: date = dates.CALENDAR_END
) -> DataFrame:
    """Count order lines for every observed holiday from ``start`` to ``end``, including zeros."""
    holidays = zip(dates.observed_holidays(start, end))
    holidays_df = create_local_df(lines.sparkSession, holidays, "holiday_date date")
    counts_df = lines.groupBy(F.col("order_date").alias("holiday_date")).agg(
        F.count("*").alias("line_count")
    )
    return holidays_df.join(counts_df, "holiday_date", "left").fillna(0, ["line_count"])


def _flag_multi_item_orders(salted_df: DataFrame) -> DataFrame:
    line_count = F.count("*").over(Window.partitionBy("order_id", SALT))
    is_multi_item = (F.col(SALT).isNotNull() | (line_count > 1)).cast("int")
    flag = F.when(F.col("order_id").isNotNull(), is_multi_item)
    return salted_df.withColumn("multi_item_order", flag).drop(SALT)


@dataclass(frozen=True)
class _IncrementalFeatureBuilder:
    """Derives features for new lines using the history lines with matching keys.

    ``keys`` is a cheap source of the new lines' keys. Large inputs are scanned for skewed keys
    and then read by several plan branches, so their typed rows are staged once and reused.
    """

    keys: DataFrame
    is_large: bool

    def __call__(
        self,
        transform: Callable[[DataFrame], DataFrame],
        key: str,
        history: DataFrame,
        new: DataFrame,
    ) -> DataFrame:
        combined_df = customers.union_history_and_new(
            prefilter(history, self.keys, key), new
        )
        features_df = transform(
            stage_as_parquet(combined_df) if self.is_large else combined_df
        )
        return features_df.where(customers.IS_NEW).drop(customers.IS_NEW)
