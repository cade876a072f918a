"""Significance tests for the association between features and returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import finite_or_null, is_labelled, quoted
from returnscope.functions.tails import chi_square_p_value, student_p_value
from returnscope.operators.breakdowns import cross_with_label
from returnscope.operators.frames import (
    COLUMN_NAME,
    add_missing_column_rows,
    union_with_tag,
    with_place,
)
from returnscope.schema import LABEL, require_columns
from returnscope.sources.scratch import checkpoint

# Exclusive p-value thresholds for the high and moderate significance tiers.
HIGH_SIGNIFICANCE = 0.001
MODERATE_SIGNIFICANCE = 0.05


def chi_square_test(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run Pearson's test of independence between each categorical feature and the label.

    Tables with one degree of freedom use Yates' correction, which MLlib's test lacks.
    """
    contingency = checkpoint(cross_with_label(lines, features))
    categories = contingency.withColumnRenamed("feature", COLUMN_NAME)
    marginals = categories.groupBy(COLUMN_NAME).agg(
        F.expr("sum(kept_count + returned_count) AS line_count"),
        F.expr("sum(returned_count) / sum(kept_count + returned_count) AS rate"),
        F.expr(
            "int(IF(sum(kept_count) > 0 AND sum(returned_count) > 0, count(*) - 1, 0)) AS dof"
        ),
    )
    # Both cells of a category have the same absolute residual, so their chi-square terms
    # simplify to a single fraction.
    total = F.expr("kept_count + returned_count")
    rate = F.col("rate")
    residual = F.abs(F.col("returned_count") - total * rate)
    corrected = F.greatest(residual - F.expr("IF(dof = 1, 0.5D, 0D)"), F.lit(0.0))
    term = F.when(F.col("dof") > 0, corrected * corrected / (total * rate * (1 - rate)))
    results = (
        categories.join(F.broadcast(marginals), COLUMN_NAME)
        .groupBy(COLUMN_NAME, "line_count", "dof")
        .agg(F.sum(term).alias("statistic"))
    )
    all_results = _add_missing_feature_rows(results, features).fillna(0)
    return all_results.withColumn(
        "p_value", chi_square_p_value(F.col("statistic"), F.col("dof"))
    )


def welch_t_test(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run Welch's two-sided t-test on each numeric feature, comparing kept and returned lines.

    The result is null if either group has fewer than two finite values or both are constant.
    """
    require_columns(lines, [LABEL, *features])
    values = lines.where(is_labelled()).select(
        LABEL, *(finite_or_null(F.col(quoted(name))).alias(name) for name in features)
    )
    moments = values.groupBy(LABEL).agg(
        F.array(*map(_moments, features)).alias("moments")
    )
    by_feature = moments.select(LABEL, F.inline("moments")).groupBy(COLUMN_NAME)
    group_stats = by_feature.agg(
        *_moments_for_label("kept", 0), *_moments_for_label("returned", 1)
    )
    results = group_stats.selectExpr(
        COLUMN_NAME,
        "kept_count",
        "kept_mean",
        "returned_count",
        "returned_mean",
        "try_divide(kept_mean - returned_mean, sqrt(kept_error + returned_error)) AS statistic",
        """try_divide(
            pow(kept_error + returned_error, 2),
            try_divide(pow(kept_error, 2), kept_count - 1)
                + try_divide(pow(returned_error, 2), returned_count - 1)
        ) AS dof""",
    )
    all_results = _add_missing_feature_rows(results, features).fillna(
        0, ["kept_count", "returned_count"]
    )
    return all_results.withColumn(
        "p_value", student_p_value(F.col("statistic"), F.col("dof"))
    )


def rank_by_significance(
    chi_square_tests: DataFrame, welch_tests: DataFrame
) -> DataFrame:
    """Rank the features from both tests by ascending p-value and assign significance tiers."""
    results = union_with_tag(
        {"Chi-square": chi_square_tests, "T-test": welch_tests}, tag="test_type"
    )
    p_value = F.col("p_value")
    tier = (
        F.when(p_value < HIGH_SIGNIFICANCE, "high")
        .when(p_value < MODERATE_SIGNIFICANCE, "moderate")
        .when(p_value.isNotNull(), "none")
    )
    tiers = results.select("feature", "test_type", "p_value", tier.alias("tier"))
    return with_place(tiers, p_value.asc_nulls_last(), "feature")


def _moments(feature: str) -> Column:
    """Build a struct of a feature's count, mean and squared standard error of the mean."""
    value = F.col(quoted(feature))
    squared_stderr = F.try_divide(F.var_samp(value), F.count(value))
    return F.struct(
        F.lit(feature).alias(COLUMN_NAME),
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        # Force zero for constant columns, where merging partial variances can leave rounding error.
        (squared_stderr * (F.min(value) < F.max(value)).cast("int")).alias("error"),
    )


def _moments_for_label(prefix: str, label: int) -> list[Column]:
    """Build aggregates that pivot the moments of one label into prefixed columns."""
    return [
        F.max(F.when(F.col(LABEL) == label, F.col(moment))).alias(f"{prefix}_{moment}")
        for moment in ("count", "mean", "error")
    ]


def _add_missing_feature_rows(results: DataFrame, features: Sequence[str]) -> DataFrame:
    return add_missing_column_rows(results, features).withColumnRenamed(
        COLUMN_NAME, "feature"
    )
