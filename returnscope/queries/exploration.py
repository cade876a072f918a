"""Profiles, distributions, return rates and significance tests for the order history."""

from pyspark.sql import DataFrame, SparkSession

from returnscope.operators.distributions import estimate_summary
from returnscope.operators.profiling import estimate_text
from returnscope.plans.exploration import (
    HIGH_COST_THRESHOLD,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    Exploration,
    explore,
)
from returnscope.queries import tables
from returnscope.sources.scratch import new_folder


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration tables to a new directory and return a listing of them."""
    return explore(
        spark, tables.path(data_dir, tables.HISTORY), new_folder(spark, "exploration")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and counts of non-missing and missing values."""
    return _load_exploration(spark, data_dir).column_profile()


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the three identifier columns are unique after deduplication."""
    return _load_exploration(spark, data_dir).key_uniqueness()


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines ordered by ID."""
    return _load_exploration(spark, data_dir).preview()


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the numeric columns."""
    return _load_exploration(spark, data_dir).numeric_summary()


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``describe_numeric`` in a single pass, with quartile rank error within 0.1%."""
    return estimate_summary(
        tables.read(spark, data_dir, tables.HISTORY), NUMERIC_COLUMNS
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each string column."""
    return _load_exploration(spark, data_dir).text_summary()


def approx_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``describe_categorical`` in a single pass using sketches."""
    return estimate_text(tables.read(spark, data_dir, tables.HISTORY), STRING_COLUMNS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states, departments, sizes and labels by line count."""
    return _load_exploration(spark, data_dir).category_counts()


def unsized_lines_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with no product size in each department."""
    return _load_exploration(spark, data_dir).unsized_by_department()


def high_cost_by_department(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_COST_THRESHOLD
) -> DataFrame:
    """Count lines with a product cost above ``threshold``, in total and by department."""
    return _load_exploration(spark, data_dir).high_cost_by_department(threshold)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-bin histograms of cost, discount and price."""
    return _load_exploration(spark, data_dir).histograms()


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by birth year and by order year, both per year and in ten bins."""
    return _load_exploration(spark, data_dir).years()


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for cost, discount, price and age, overall and by label."""
    return _load_exploration(spark, data_dir).boxes()


def outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose cost, discount or price is an outlier under the 1.5 * IQR rule."""
    return _load_exploration(spark, data_dir).outliers()


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves for cost, discount and price."""
    return _load_exploration(spark, data_dir).density_curves()


def feature_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for eight behavioural features by return status."""
    return _load_exploration(spark, data_dir).density_curves_by_label()


def describe_customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer tenure at purchase, in days since the customer's first order."""
    return _load_exploration(spark, data_dir).tenure_summary()


def counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returned and kept lines for each state, department, size and behavioural flag."""
    return _load_exploration(spark, data_dir).counts_by_label()


def return_percent_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states, departments and sizes by the percentage of lines returned."""
    return _load_exploration(spark, data_dir).return_percent()


def season_return_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of returned and kept lines per season."""
    return _load_exploration(spark, data_dir).season_shares()


def return_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their number of returned lines, including zero."""
    return _load_exploration(spark, data_dir).return_frequency()


def department_repeat_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by return rate, with the percentage of returns from repeat returners."""
    return _load_exploration(spark, data_dir).repeat_returns()


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each categorical feature is independent of return status."""
    return _load_exploration(spark, data_dir).chi_square_tests()


def welch_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each numeric feature's mean differs between returned and kept lines."""
    return _load_exploration(spark, data_dir).welch_tests()


def feature_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 21 candidate features by the significance of their association with returns."""
    return _load_exploration(spark, data_dir).significance()


def _load_exploration(spark: SparkSession, data_dir: str) -> Exploration:
    return Exploration(tables.read(spark, data_dir, tables.HISTORY))
