"""Feature engineering queries for order lines, customers and departments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from returnscope.functions.dates import CALENDAR_END, CALENDAR_START
from returnscope.operators import customers, features, leak_free, lookups
from returnscope.operators.conversion import deduplicate_lines
from returnscope.plans.feature_store import FeatureStore
from returnscope.plans.scoring import features_from_lookups
from returnscope.queries import tables
from returnscope.schema import LABEL, RETURN_HISTORY_COLUMNS
from returnscope.sources import outputs
from returnscope.sources.scratch import new_folder


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 price, calendar, order, department and customer features for the history."""
    return features.derive_features(_history(spark, data_dir)).select(
        "id", *features.FEATURES
    )


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 exploratory analysis features for the deduplicated history."""
    features_df = features.derive_exploration_features(tables.distinct(spark, data_dir))
    return features_df.select("id", *features.EXPLORATION_FEATURES)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 features for new order lines using the labelled history."""
    new_lines_df = tables.read_typed(spark, data_dir, tables.NEW_LINES)
    features_df = features.derive_scoring_features(
        _history(spark, data_dir), new_lines_df
    )
    return features_df.select("id", *features.FEATURES)


def lookup_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compact feature set for new order lines from persisted lookup tables."""
    new_lines_df = tables.read(spark, data_dir, tables.NEW_LINES)
    history_df = tables.distinct(spark, data_dir, *RETURN_HISTORY_COLUMNS)
    features_df = features_from_lookups(
        history_df, new_lines_df, new_folder(spark, "lookups")
    )
    return features_df.select(
        "id", "product_department", "product_size", *features.LOOKUP_FEATURES
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three label-based features per deduplicated line, using only earlier dates."""
    lines_df = tables.distinct(spark, data_dir, *RETURN_HISTORY_COLUMNS)
    return leak_free.with_leak_free_features(lines_df).select(
        "id", *leak_free.LEAK_FREE_FEATURES
    )


def merge_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a feature store, merge in new order lines and return the table."""
    store = FeatureStore(spark, new_folder(spark, "feature-store"))
    store.load_history(tables.read(spark, data_dir, tables.HISTORY))
    store.merge(tables.read(spark, data_dir, tables.NEW_LINES))
    return store.read().select("id", *features.FEATURES)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the estimated list price and price sensitivity for each order line."""
    features_df = features.with_price_features(_history(spark, data_dir))
    return features_df.select("id", *features.PRICE_FEATURES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season, day of week, holiday flag and customer age for each order line."""
    features_df = features.with_calendar_features(_history(spark, data_dir))
    return features_df.select("id", *features.CALENDAR_FEATURES)


def holiday_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Count the order lines placed on each observed US federal holiday."""
    return features.count_lines_on_holidays(_history(spark, data_dir), start, end)


def recent_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's rolling return rate over the customer's last 10 lines."""
    rates_df = customers.with_recent_return_rate(_history(spark, data_dir))
    return rates_df.select("id", "customer_id", "order_date", "recent_return_rate")


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's lines by date and add the previous order date and days since it."""
    return customers.with_timeline(_history(spark, data_dir)).select(
        "customer_id",
        "place",
        "id",
        "order_date",
        "previous_order_date",
        "days_between_orders",
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate first order date, distinct line count, spend and returns per customer."""
    input_columns = ("customer_id", "order_date", "purchase_price", LABEL)
    return customers.summarize_value(
        deduplicate_lines(_history(spark, data_dir), *input_columns)
    )


def average_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean days between order lines, with and without the first line."""
    return customers.summarize_gaps(_history(spark, data_dir))


def repeat_return_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the CSV lookup that flags customers with more than one return."""
    path = new_folder(spark, "customer-lookup")
    outputs.write_csv(
        lookups.customer_lookup(tables.read(spark, data_dir, tables.HISTORY)), path
    )
    return lookups.read_lookup(spark, path, lookups.CUSTOMER_SCHEMA)


def department_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the CSV lookup of return rates by department."""
    path = new_folder(spark, "department-lookup")
    outputs.write_csv(
        lookups.department_lookup(tables.read(spark, data_dir, tables.HISTORY)), path
    )
    return lookups.read_lookup(spark, path, lookups.DEPARTMENT_SCHEMA)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_typed(spark, data_dir, tables.HISTORY)
