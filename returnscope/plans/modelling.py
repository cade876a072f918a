"""Model experiments on the compact features: training, comparison, tuning and backtesting."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.concurrency import run_concurrently
from returnscope.functions.columns import is_labelled, zero_if_null
from returnscope.models.classifier import ReturnModel
from returnscope.models.learners import (
    ALL_LEARNERS,
    GRADIENT_BOOSTING,
    TREE_LEARNERS,
    Learner,
    repartition_for_fitting,
)
from returnscope.models.selection import (
    Candidate,
    Search,
    Trial,
    best_of,
    cross_validate,
    leaderboard,
    measure,
)
from returnscope.operators.conversion import convert_types, deduplicate_history
from returnscope.operators.encoding import ENCODINGS
from returnscope.operators.features import (
    COMPACT_INPUTS,
    derive_compact_features,
    derive_features,
    with_price_features,
)
from returnscope.operators.frames import create_local_df, union_with_tag
from returnscope.operators.leak_free import with_leak_free_features
from returnscope.operators.matrix import (
    COMPACT_FEATURES,
    FULL_FEATURES,
    ONEHOT,
    Matrix,
    materialize_labelled_lines,
)
from returnscope.operators.metrics import CONFUSION_COUNTS, METRICS, evaluate
from returnscope.operators.splits import with_holdout
from returnscope.plans.scoring import features_from_lookups, publish_predictions
from returnscope.plans.training import tune
from returnscope.schema import LABEL, PREDICTION, PROBABILITY
from returnscope.sources import outputs
from returnscope.sources.order_files import read_order_lines
from returnscope.sources.scratch import stage_as_parquet

FAMILY_SEARCH = Search(draws=100, folds=3)


def build_compact_matrix(history: DataFrame) -> Matrix:
    """Build the seven-feature matrix from the labelled lines of a deduplicated, typed history."""
    return Matrix.build(derive_compact_features(history), COMPACT_FEATURES)


def with_holdout_flag(matrix: Matrix) -> Matrix:
    """Add a ``held_out`` column that assigns 40% of the rows to the holdout set."""
    return Matrix(with_holdout(matrix.rows), matrix.encoder)


def fit_and_predict(matrix: Matrix, learner: Candidate) -> DataFrame:
    """Fit on the training split and return predictions for all rows."""
    split = repartition_for_fitting(with_holdout_flag(matrix))
    scored = learner.fit(split.where("NOT held_out")).predict(split.rows)
    return scored.select("id", LABEL, "held_out", PROBABILITY, PREDICTION)


def compare_on_holdout(
    matrix: Matrix, output_dir: str, learners: Sequence[Candidate] = ALL_LEARNERS
) -> DataFrame:
    """The leaderboard of one split. Publishes it and the trees' ``feature_importances``."""
    spark = matrix.rows.sparkSession
    split = repartition_for_fitting(with_holdout_flag(matrix))
    fit_tasks = [
        partial(learner.fit, split.where("NOT held_out")) for learner in learners
    ]
    models = run_concurrently(spark, fit_tasks)
    metrics = measure(split, [(model, F.col("held_out")) for model in models])
    leaderboard_df = leaderboard(spark, list(map(Trial, learners, metrics)))
    outputs.write_report(leaderboard_df, f"{output_dir}/leaderboard")
    importances = {
        model.name: df
        for model in models
        if isinstance(model, ReturnModel)
        and (df := model.importances(spark)) is not None
    }
    if importances:
        importances_df = union_with_tag(importances, "model_name")
        outputs.write_report(importances_df, f"{output_dir}/feature_importances")
    return leaderboard_df.select(
        "model_name", *_split_sizes(split.rows), *leaderboard_df.columns[1:]
    )


def compare_encodings(
    history: DataFrame,
    output_dir: str,
    encodings: Sequence[str] = ENCODINGS,
    learner: Learner = GRADIENT_BOOSTING,
) -> DataFrame:
    """Fit one model per categorical encoding and compare them on the holdout set.

    Each model is saved under ``models`` and reloaded before evaluation. The results are
    written to ``leaderboard``.
    """
    spark = history.sparkSession
    features_df = derive_features(convert_types(history))
    split_df = with_holdout(
        materialize_labelled_lines(features_df, FULL_FEATURES, encodings)
    )

    def evaluate_encoding(encoding: str) -> tuple[Trial, int]:
        matrix = Matrix.encode(split_df, FULL_FEATURES, encoding)
        path = f"{output_dir}/models/{encoding}"
        learner.fit(repartition_for_fitting(matrix.where("NOT held_out"))).save(
            spark, path
        )
        model = ReturnModel.load(spark, path)
        reencoded_matrix = Matrix(model.encoder.transform(split_df), model.encoder)
        (metrics,) = measure(reencoded_matrix, [(model, F.col("held_out"))])
        return Trial(learner, metrics), model.encoder.width

    results = run_concurrently(
        spark, [partial(evaluate_encoding, encoding) for encoding in encodings]
    )
    best_trial = best_of([trial for trial, _ in results])
    leaderboard_df = create_local_df(
        spark,
        [
            (
                encoding,
                width,
                *(trial.metrics[name] for name in METRICS),
                trial is best_trial,
            )
            for encoding, (trial, width) in zip(encodings, results, strict=True)
        ],
        f"encoding string, width int, {' double, '.join(METRICS)} double, is_best boolean",
    ).select("encoding", "width", *_split_sizes(split_df), *METRICS, "is_best")
    outputs.write_report(leaderboard_df, f"{output_dir}/leaderboard")
    return leaderboard_df


def compare_on_folds(
    matrix: Matrix,
    learners: Sequence[Candidate] = ALL_LEARNERS,
    num_folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Run stratified cross-validation and return the leaderboard."""
    leaderboard_df = leaderboard(
        matrix.rows.sparkSession, cross_validate(matrix, learners, num_folds, seed)
    )
    return leaderboard_df.select(
        "model_name",
        F.lit(matrix.rows.count()).cast("bigint").alias("line_count"),
        F.lit(num_folds).alias("fold_count"),
        *leaderboard_df.columns[1:],
    )


def search_families(
    matrix: Matrix,
    output_dir: str,
    search: Search = FAMILY_SEARCH,
    learners: Sequence[Learner] = TREE_LEARNERS,
) -> DataFrame:
    """Tune each model family on the training split and return the best trial per family.

    The best model overall is refitted on the training split and saved as ``model``.
    """
    trials = tune(
        with_holdout_flag(matrix).where("NOT held_out"), learners, search, output_dir
    )
    best_trial = best_of(trials)
    best_per_family = [
        best_of([trial for trial in trials if trial.learner.name == learner.name])
        for learner in learners
    ]
    return create_local_df(
        matrix.rows.sparkSession,
        [
            (t.learner.name, search.draws, t.roc_auc, t.drawn_json, t is best_trial)
            for t in best_per_family
        ],
        "model_name string, draws int, roc_auc double, best_parameters string, is_best boolean",
    )


def search_and_score(
    spark: SparkSession,
    history_path: str,
    new_lines_path: str,
    output_dir: str,
    search: Search = FAMILY_SEARCH,
    learners: Sequence[Learner] = TREE_LEARNERS,
) -> DataFrame:
    """Run ``search_families``, then score new lines with the saved best model and lookup tables."""
    history = deduplicate_history(
        read_order_lines(spark, history_path), *COMPACT_INPUTS
    )
    features_df = features_from_lookups(
        history, read_order_lines(spark, new_lines_path), output_dir
    )
    leaderboard_df = search_families(
        build_compact_matrix(history), output_dir, search, learners
    )
    outputs.write_report(leaderboard_df, f"{output_dir}/leaderboard")
    model = ReturnModel.load(spark, f"{output_dir}/model")
    return publish_predictions(model, features_df, output_dir).withColumn(
        "model_name", F.lit(model.name)
    )


@dataclass(frozen=True)
class Backtest:
    """A time-based backtest with training lines (``past``) and later predictions (``scored``).

    Features use only labels from earlier days, which prevents target leakage.
    """

    past: DataFrame
    scored: DataFrame

    @classmethod
    def run(
        cls, history: DataFrame, cutoff: date, learner: Learner = GRADIENT_BOOSTING
    ) -> Self:
        """Fit on the labelled lines before ``cutoff`` and score those on or after it."""
        lines = deduplicate_history(history, *COMPACT_INPUTS).dropna(
            subset=["order_date"]
        )
        labelled = with_price_features(with_leak_free_features(lines)).where(
            is_labelled()
        )
        features_df = stage_as_parquet(
            labelled.select("id", "order_date", LABEL, *COMPACT_FEATURES.columns)
        )
        is_before_cutoff = F.col("order_date") < cutoff
        train_matrix = Matrix.encode(
            features_df.where(is_before_cutoff), COMPACT_FEATURES, ONEHOT
        )
        model = learner.fit(repartition_for_fitting(train_matrix))
        return cls(
            features_df.where(is_before_cutoff),
            model.score(features_df.where(~is_before_cutoff)),
        )

    def predictions(self) -> DataFrame:
        """Return the order date, label and prediction for each scored line."""
        return self.scored.select("id", "order_date", LABEL, PROBABILITY, PREDICTION)

    def metrics(self) -> DataFrame:
        """Return one row of counts and metrics, with a baseline AUC from department return rates."""
        scores = {
            "model": F.col(PROBABILITY),
            "baseline": zero_if_null(F.col("product_return_rate")),
        }
        exploded_scores = F.explode(
            F.map_from_arrays(F.lit(list(scores)), F.array(*scores.values()))
        )
        metrics_df = evaluate(
            self.scored.select(LABEL, exploded_scores.alias("scorer", "score")),
            ["scorer"],
        )

        def get_metric(scorer: str, name: str) -> Column:
            return F.max(F.when(F.col("scorer") == scorer, F.col(name)))

        count_columns = ("line_count", "returned_count", *CONFUSION_COUNTS)
        return metrics_df.withColumn(
            "line_count", F.expr("returned_count + kept_count")
        ).agg(
            F.lit(self.past.count()).cast("bigint").alias("fitted_count"),
            *(
                zero_if_null(get_metric("model", name)).alias(name)
                for name in count_columns
            ),
            *(get_metric("model", name).alias(name) for name in METRICS),
            get_metric("baseline", "roc_auc").alias("baseline_roc_auc"),
        )


def _split_sizes(split_df: DataFrame) -> list[Column]:
    sizes = split_df.selectExpr(
        "count(*) AS line_count", "count_if(held_out) AS held_out_count"
    )
    return [
        F.lit(n).cast("bigint").alias(name)
        for name, n in sizes.first().asDict().items()
    ]
