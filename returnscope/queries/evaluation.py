"""Validation splits, metrics for logged scores and prediction reports."""

from pyspark.sql import DataFrame, SparkSession

from returnscope.functions.columns import is_labelled
from returnscope.operators import metrics, splits
from returnscope.operators.breakdowns import rank_riskiest_orders
from returnscope.operators.conversion import deduplicate_lines
from returnscope.operators.frames import materialize_locally
from returnscope.plans import cohort_report, scoring
from returnscope.queries import tables
from returnscope.schema import LABEL
from returnscope.sources import outputs
from returnscope.sources.scratch import new_folder


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split the deduplicated labelled lines into 60% training and 40% holdout."""
    labelled = tables.read(spark, data_dir, tables.HISTORY).where(is_labelled())
    return splits.with_holdout(deduplicate_lines(labelled, LABEL), seed=seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, num_folds: int = 8, seed: int = 50
) -> DataFrame:
    """Assign the deduplicated labelled lines to folds stratified by return status."""
    return splits.assign_stratified_folds(
        tables.read(spark, data_dir, tables.HISTORY), num_folds, seed
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC over all of its logged scores."""
    metrics_df = metrics.evaluate(_read_fold_scores(spark, data_dir), ["model_name"])
    return metrics_df.select("model_name", "returned_count", "kept_count", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and fold to within 0.002 using sketches."""
    return metrics.estimate_roc_auc(
        _read_fold_scores(spark, data_dir), ["model_name", "fold"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and Brier score per model and fold."""
    return metrics.threshold_metrics(
        _read_fold_scores(spark, data_dir), ["model_name", "fold"]
    )


def best_model_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a leaderboard from the logged cross-validation scores, flagging the best model."""
    leaderboard_df = materialize_locally(
        metrics.rank_models(_read_fold_scores(spark, data_dir))
    )
    outputs.write_report(leaderboard_df, new_folder(spark, "leaderboard"))
    return leaderboard_df


def cohort_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort report for the stored predictions and return per-class summaries."""
    predictions_path = tables.path(data_dir, tables.PREDICTIONS)
    return cohort_report.report_cohorts(
        spark, predictions_path, new_folder(spark, "cohort-report")
    )


def cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each numeric column per predicted class."""
    predictions = tables.read(spark, data_dir, tables.PREDICTIONS)
    return cohort_report.cohort_histograms(cohort_report.cohort_values(predictions))


def cohort_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a density curve for each numeric column per predicted class."""
    predictions = tables.read(spark, data_dir, tables.PREDICTIONS)
    return cohort_report.cohort_densities(cohort_report.cohort_values(predictions))


def cohort_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of each string column per predicted class."""
    predictions = tables.read(spark, data_dir, tables.PREDICTIONS_WITH_TEXT)
    return cohort_report.cohort_categories(predictions)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each of the ten model features between the history and the new lines."""
    datasets = (
        tables.read_typed(spark, data_dir, table)
        for table in (tables.HISTORY, tables.NEW_LINES)
    )
    return scoring.report_drift(*datasets)


def riskiest_orders(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the ``count`` orders with the highest return probability."""
    return rank_riskiest_orders(tables.read(spark, data_dir, tables.PREDICTIONS), count)


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_lines(tables.read(spark, data_dir, tables.FOLD_SCORES))
