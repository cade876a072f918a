"""Order line and return counts by category, year, season, customer and order.

Rankings run on the aggregated counts and are split into slices for high-cardinality columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.columns import finite_or_null, is_labelled, is_returned
from returnscope.functions.dates import season
from returnscope.operators.frames import COLUMN_NAME, unpivot_as_strings, with_place
from returnscope.operators.lookups import customer_returns, repeat_flag
from returnscope.operators.ordered import with_rank
from returnscope.schema import LABEL, PROBABILITY
from returnscope.sources.scratch import checkpoint


def rank_categories(
    lines: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank each column's non-null values, cast to strings, by descending line count."""
    counts = (
        unpivot_as_strings(lines, columns, keep=group_by)
        .groupBy(*group_by, COLUMN_NAME, F.col("value").alias("category"))
        .agg(_line_count())
    )
    sort_keys = -F.col("line_count"), F.col("category")
    return with_rank(checkpoint(counts), [*group_by, COLUMN_NAME], *sort_keys)


def rank_departments(lines: DataFrame) -> DataFrame:
    """Rank departments by line count. ``total_count`` includes lines with a null department."""
    counts = checkpoint(lines.groupBy("product_department").agg(_line_count()))
    total = F.lit(counts.agg(F.sum("line_count")).first()[0]).cast("bigint")
    non_null = counts.where("product_department IS NOT NULL").withColumn(
        "total_count", total
    )
    return with_rank(non_null, [], -F.col("line_count"), F.col("product_department"))


def count_by_year(
    lines: DataFrame, columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Count lines per year and in ``n_bins`` equal-width year bins, for each date column."""
    years = lines.select([F.year(name).alias(name) for name in columns])
    counts = (
        years.unpivot([], list(columns), COLUMN_NAME, "calendar_year")
        .where("calendar_year IS NOT NULL")
        .groupBy(COLUMN_NAME, "calendar_year")
        .agg(_line_count())
    )
    year = F.col("calendar_year")
    column_window = Window.partitionBy(COLUMN_NAME)
    min_year = F.min(year).over(column_window)
    max_year = F.max(year).over(column_window)
    bin_index = F.when(min_year == max_year, n_bins // 2).otherwise(
        F.least(
            F.floor(n_bins * (year - min_year) / (max_year - min_year)),
            F.lit(n_bins - 1),
        )
    )
    return counts.withColumn("bin", bin_index.cast("int")).withColumn(
        "bin_count", F.sum("line_count").over(Window.partitionBy(COLUMN_NAME, "bin"))
    )


def cross_with_label(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``kept_count`` and ``returned_count`` for each feature and non-null category."""
    return (
        unpivot_as_strings(lines.where(is_labelled()), features, keep=[LABEL])
        .groupBy(F.col(COLUMN_NAME).alias("feature"), F.col("value").alias("category"))
        .agg(
            F.count_if(~is_returned()).alias("kept_count"),
            F.count_if(is_returned()).alias("returned_count"),
        )
    )


def count_by_label(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count lines for each observed combination of feature, category and label."""
    stack_expr = f"stack(2, 0, kept_count, 1, returned_count) AS ({LABEL}, line_count)"
    counts = cross_with_label(lines, features).selectExpr(
        "feature", "category", stack_expr
    )
    return counts.where("line_count > 0")


def rank_by_return_percent(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank each feature's categories by the percentage of labelled lines returned."""
    percent = F.expr("100 * returned_count / (kept_count + returned_count)")
    rates = cross_with_label(lines, features).withColumn("percent_returned", percent)
    return with_rank(
        checkpoint(rates), ["feature"], -F.col("percent_returned"), F.col("category")
    )


def shares_by_season(lines: DataFrame) -> DataFrame:
    """Compute the kept and returned shares of each season's labelled lines."""
    return (
        lines.where(is_labelled())
        .groupBy(season(F.col("order_date")).alias("season"))
        .agg(
            _line_count(),
            F.avg(1 - F.col(LABEL)).alias("kept_share"),
            F.avg(LABEL).alias("returned_share"),
        )
    )


def count_customers_by_returns(lines: DataFrame) -> DataFrame:
    """Count customers by their total number of returned lines."""
    customers = customer_returns(lines).groupBy("total_returns")
    return customers.agg(F.count("*").alias("customer_count"))


def repeat_returns_by_department(lines: DataFrame) -> DataFrame:
    """Rank departments by return percentage, with the share of returns from repeat returners."""
    # The window runs after aggregation, so each customer has at most one row per department.
    total_returns = F.sum("returns").over(Window.partitionBy("customer_id"))
    is_repeater = F.when(F.col("customer_id").isNull(), 0).otherwise(
        repeat_flag(total_returns)
    )
    departments = (
        lines.where(is_labelled())
        .groupBy("customer_id", "product_department")
        .agg(F.count("*").alias("lines"), F.count_if(is_returned()).alias("returns"))
        .withColumn("repeat_returns", is_repeater * F.col("returns"))
        .where("product_department IS NOT NULL")
        .groupBy("product_department")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("returns").alias("returned_count"),
            F.sum("repeat_returns").alias("repeat_returned_count"),
        )
        .selectExpr(
            "*",
            "100 * returned_count / line_count AS percent_returned",
            "try_divide(100 * repeat_returned_count, returned_count) AS percent_from_repeaters",
        )
    )
    return with_place(departments, F.desc("percent_returned"), "product_department")


def rank_riskiest_orders(predictions: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the ``top_n`` orders by maximum return probability, with their distinct line counts."""
    scored = predictions.select(
        "id", "order_id", finite_or_null(F.col(PROBABILITY)).alias(PROBABILITY)
    )
    scored = scored.dropna(subset=["order_id", PROBABILITY])
    sort_keys = [F.desc("top_probability"), "order_id"]
    orders = scored.groupBy("order_id").agg(F.max(PROBABILITY).alias("top_probability"))
    # Count lines only for the top orders to avoid shuffling every line's id.
    top_orders = (
        scored.join(orders.orderBy(*sort_keys).limit(top_n), "order_id")
        .groupBy("order_id", "top_probability")
        .agg(F.count_distinct("id").alias("line_count"))
    )
    return with_place(top_orders, *sort_keys).select(
        "order_id", "place", "top_probability", "line_count"
    )


def _line_count() -> Column:
    return F.count("*").alias("line_count")
