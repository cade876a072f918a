"""Queries that train, compare and tune classifiers and score new order lines."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from returnscope.concurrency import run_concurrently
from returnscope.models import learners
from returnscope.models.classifier import ReturnModel
from returnscope.models.selection import Search, best_of
from returnscope.operators import neighbours
from returnscope.operators.conversion import deduplicate_and_cluster_by_customer
from returnscope.operators.features import (
    COMPACT_INPUTS,
    LOOKUP_FEATURES,
    derive_lookup_features,
)
from returnscope.operators.frames import create_local_df
from returnscope.operators.lookups import Lookups
from returnscope.operators.matrix import Matrix
from returnscope.plans import application, modelling, scoring, training
from returnscope.queries import tables
from returnscope.queries.encoding import narrow_columns
from returnscope.schema import PREDICTION, PROBABILITY
from returnscope.sources.scratch import checkpoint, new_folder

BACKTEST_CUTOFF = date(2022, 7, 1)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularised logistic regression baseline on 60% of rows and score all rows."""
    return modelling.fit_and_predict(
        _load_compact_matrix(spark, data_dir), learners.LOGISTIC_REGRESSION
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 100-tree random forest on 60% of rows and score all rows."""
    return modelling.fit_and_predict(
        _load_compact_matrix(spark, data_dir), learners.RANDOM_FOREST
    )


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 randomised trees without bootstrapping on 60% of rows and score all rows."""
    return modelling.fit_and_predict(
        _load_compact_matrix(spark, data_dir), learners.EXTRA_TREES
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shallow gradient-boosted trees on 60% of rows and score all rows."""
    return modelling.fit_and_predict(
        _load_compact_matrix(spark, data_dir), learners.GRADIENT_BOOSTING
    )


def boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deep boosted trees with a high learning rate on 60% of rows and score all rows."""
    return modelling.fit_and_predict(
        _load_compact_matrix(spark, data_dir), learners.BOOSTED_DEEP
    )


def boosted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with finely binned features on 60% of rows and score all rows."""
    return modelling.fit_and_predict(
        _load_compact_matrix(spark, data_dir), learners.BOOSTED_HISTOGRAM
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct new line by majority vote of its 5 nearest historical neighbours."""
    return neighbours.predict_knn(*_encode_history_and_new_lines(spark, data_dir))


def approx_nearest_lines(
    spark: SparkSession, data_dir: str, recall: float = 0.9
) -> DataFrame:
    """Find 5 approximate nearest historical neighbours per new line at the target ``recall``."""
    neighbours_df = neighbours.find_nearest_neighbours(
        *_encode_history_and_new_lines(spark, data_dir), recall=recall
    )
    return neighbours_df.withColumn("distance", neighbours.rounded_distance())


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training features by their importance in a gradient boosting model."""
    return _fit_boosted_model(spark, data_dir).importances(spark)


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven untuned classifiers on a single 60/40 holdout split."""
    output = new_folder(spark, "holdout-leaderboard")
    return modelling.compare_on_holdout(
        _load_compact_matrix(spark, data_dir), output
    ).drop("brier")


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven untuned classifiers by stratified five-fold cross-validation."""
    return modelling.compare_on_folds(_load_compact_matrix(spark, data_dir)).drop(
        "brier"
    )


def encoder_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seven categorical encodings by training a boosted model on each."""
    history_df = tables.read(spark, data_dir, tables.HISTORY)
    return modelling.compare_encodings(
        history_df, new_folder(spark, "encoder-leaderboard")
    )


def leak_free_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Fit on order lines before ``cutoff`` and score later ones, using leak-free features."""
    history_df = tables.read(spark, data_dir, tables.HISTORY)
    return modelling.Backtest.run(history_df, cutoff).predictions()


def backtest_metrics(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return ``leak_free_backtest`` metrics, which avoid the leaderboards' target leakage."""
    return modelling.Backtest.run(
        tables.read(spark, data_dir, tables.HISTORY), cutoff
    ).metrics()


def random_search(
    spark: SparkSession, data_dir: str, draws: int = Search.draws
) -> DataFrame:
    """Tune gradient boosting, refit and save the best model, and return all trials."""
    matrix = training.build_training_matrix(
        tables.read(spark, data_dir, tables.HISTORY)
    )
    trials = training.tune(
        matrix,
        [learners.GRADIENT_BOOSTING],
        Search(draws),
        new_folder(spark, "random-search"),
    )
    best_trial = best_of(trials)
    return create_local_df(
        spark,
        [
            (
                i,
                *trial.drawn.values(),
                trial.roc_auc,
                trial.metrics["brier"],
                trial is best_trial,
            )
            for i, trial in enumerate(trials, start=1)
        ],
        "draw int, rounds int, learning_rate double, max_depth int, min_leaf int, "
        "subsample double, roc_auc double, brier double, is_best boolean",
    )


def multi_model_search(
    spark: SparkSession, data_dir: str, draws: int = modelling.FAMILY_SEARCH.draws
) -> DataFrame:
    """Tune five model families, refit and save the best model, and return the best per family."""
    search = replace(modelling.FAMILY_SEARCH, draws=draws)
    output = new_folder(spark, "search")
    return modelling.search_families(
        _load_compact_matrix(spark, data_dir), output, search
    )


def search_and_score_new_lines(
    spark: SparkSession, data_dir: str, draws: int = modelling.FAMILY_SEARCH.draws
) -> DataFrame:
    """Tune five model families, save the best model and use it to score new order lines."""
    search = replace(modelling.FAMILY_SEARCH, draws=draws)
    output = new_folder(spark, "search")
    scored_df = modelling.search_and_score(
        spark, *_get_input_paths(data_dir), output, search
    )
    return scored_df.select(
        "id", *LOOKUP_FEATURES, "model_name", PROBABILITY, PREDICTION
    )


def train_return_model(
    spark: SparkSession, data_dir: str, draws: int = Search.draws
) -> DataFrame:
    """Run the training job and return its leaderboard with the tuning results."""
    config = training.TrainingConfig(search=Search(draws))
    history_path = tables.path(data_dir, tables.HISTORY)
    return training.train(spark, history_path, new_folder(spark, "training"), config)


def score_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an untuned boosted model, then run the scoring job with it."""
    output = new_folder(spark, "scoring")
    model = _fit_boosted_model(spark, data_dir)
    model.save(spark, f"{output}/model")
    scored_df = scoring.score(
        spark, *_get_input_paths(data_dir), f"{output}/model", output
    )
    return scored_df.select(
        "id", *narrow_columns(model.encoder), PROBABILITY, PREDICTION
    )


def train_score_report(
    spark: SparkSession,
    data_dir: str,
    draws: int = Search.draws,
    output: str | None = None,
) -> DataFrame:
    """Train, score and report; return summary statistics for scaled features and probabilities.

    Pass the ``output`` directory of a previous run to resume from its first incomplete stage.
    """
    config = training.TrainingConfig(search=Search(draws))
    output = output or new_folder(spark, "application")
    summary_df = application.run_application(
        spark, *_get_input_paths(data_dir), output, config
    )
    return summary_df.where(
        f"startswith(column_name, 'scaled_') OR column_name = '{PROBABILITY}'"
    )


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return tables.path(data_dir, tables.HISTORY), tables.path(
        data_dir, tables.NEW_LINES
    )


def _load_compact_matrix(spark: SparkSession, data_dir: str) -> Matrix:
    return modelling.build_compact_matrix(
        tables.distinct(spark, data_dir, *COMPACT_INPUTS)
    )


def _fit_boosted_model(spark: SparkSession, data_dir: str) -> ReturnModel:
    matrix = training.build_training_matrix(
        tables.read(spark, data_dir, tables.HISTORY)
    )
    return learners.GRADIENT_BOOSTING.fit(learners.repartition_for_fitting(matrix))


def _encode_history_and_new_lines(
    spark: SparkSession, data_dir: str
) -> tuple[Matrix, DataFrame]:
    history_df = tables.distinct(spark, data_dir, *COMPACT_INPUTS)

    def build_new_line_features() -> DataFrame:
        typed_df = tables.read_typed(spark, data_dir, tables.NEW_LINES)
        new_lines_df = checkpoint(deduplicate_and_cluster_by_customer(typed_df))
        return checkpoint(
            derive_lookup_features(
                history_df, new_lines_df, Lookups.of(history_df).stored()
            )
        )

    tasks = [
        partial(modelling.build_compact_matrix, history_df),
        build_new_line_features,
    ]
    matrix, features_df = run_concurrently(spark, tasks)
    return matrix, matrix.encoder.transform(features_df)
