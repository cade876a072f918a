"""Tests for model training, comparison and tuning on order lines with a known return signal."""

import json
from dataclasses import replace
from datetime import date
from inspect import signature

import numpy as np
import pytest

from returnscope.models import learners
from returnscope.models.classifier import ReturnModel
from returnscope.operators.encoding import ENCODINGS
from returnscope.operators.features import LOOKUP_FEATURES
from returnscope.operators.matrix import Matrix
from returnscope.operators.splits import with_holdout
from returnscope.plans import modelling
from returnscope.queries import encoding, models, tables
from returnscope.queries.features_sql import LOOKUP_SCORING_FEATURES
from returnscope.schema import HISTORY_SCHEMA
from returnscope.sources import outputs
from tests.comparing import area_under_roc, run_sql, values_by_id
from tests.samples import make_predictable_lines, write_table

SMALL_FOREST = learners.RANDOM_FOREST.with_settings(trees=8, max_depth=4)
SMALL_BOOSTING = learners.GRADIENT_BOOSTING.with_settings(rounds=6, learning_rate=0.3)


@pytest.fixture(scope="module")
def matrix(spark, predictable_dir):
    compact_matrix = modelling.build_compact_matrix(
        tables.distinct(spark, predictable_dir)
    )
    return learners.repartition_for_fitting(compact_matrix)


@pytest.fixture(scope="module")
def shop_baselines(spark, shop_dir):
    """Return the AUC of the recent return rate alone on the full, training and holdout sets."""
    rows = with_holdout(encoding.compact_matrix(spark, shop_dir)).toPandas()
    splits = {
        "all": rows,
        "fitted": rows[~rows.held_out],
        "held_out": rows[rows.held_out],
    }
    return {
        name: area_under_roc(df.returned, df.scaled_recent_return_rate)
        for name, df in splits.items()
    }


@pytest.mark.parametrize(
    ("query", "margin"),
    [
        (models.logistic_regression, 0.03),
        (models.random_forest, 0.06),
        (models.extra_trees, 0.1),
        (models.gradient_boosting, 0.03),
        (models.boosted_deep, 0.08),
        (models.boosted_histogram, 0.05),
    ],
)
def test_model_auc_meets_baseline_within_margin(
    spark, shop_dir, shop_baselines, query, margin
):
    holdout_df = query(spark, shop_dir).where("held_out").toPandas()
    auc = area_under_roc(holdout_df.returned, holdout_df.return_probability)
    assert auc >= shop_baselines["held_out"] - margin


@pytest.mark.parametrize(
    ("query", "rows"),
    [(models.holdout_leaderboard, "held_out"), (models.cv_leaderboard, "all")],
)
def test_leaderboards_rank_all_seven_learners(
    spark, shop_dir, shop_baselines, query, rows
):
    leaderboard = query(spark, shop_dir).toPandas()
    assert list(leaderboard.model_name) == [
        learner.name for learner in learners.ALL_LEARNERS
    ]
    assert list(leaderboard)[3:] == [
        "roc_auc",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "is_best",
    ]
    assert list(leaderboard.index[leaderboard.is_best]) == [
        leaderboard.roc_auc.idxmax()
    ]
    assert leaderboard.roc_auc.min() >= shop_baselines[rows] - 0.1
    assert leaderboard.roc_auc.max() >= shop_baselines[rows] - 0.03


def test_every_encoding_trains_loadable_model(spark, shop_dir):
    leaderboard = (
        models.encoder_leaderboard(spark, shop_dir).toPandas().set_index("encoding")
    )
    rows = with_holdout(encoding.training_matrix(spark, shop_dir)).toPandas()
    bit_count = sum(
        rows[name].nunique().bit_length() for name in rows if name.endswith("_slot")
    )
    width_overrides = {"onehot": rows.width[0], "binary": 5 + bit_count, "hash": 13}
    assert leaderboard.width.to_dict() == dict.fromkeys(ENCODINGS, 10) | width_overrides
    assert set(zip(leaderboard.line_count, leaderboard.held_out_count)) == {
        (len(rows), rows.held_out.sum())
    }
    assert list(leaderboard.index[leaderboard.is_best]) == [
        leaderboard.roc_auc.idxmax()
    ]
    holdout_df = rows[rows.held_out]
    baseline_auc = area_under_roc(
        holdout_df.returned, holdout_df.scaled_recent_return_rate
    )
    assert (
        leaderboard.roc_auc.min() >= baseline_auc - 0.1
        and leaderboard.roc_auc.max() >= baseline_auc - 0.03
    )


def test_importances_cover_every_matrix_column(spark, shop_dir):
    importances = models.feature_importances(spark, shop_dir).toPandas()
    width = encoding.training_matrix(spark, shop_dir).first().width
    assert sorted(importances.slot) == list(range(width))
    assert list(importances.place) == list(range(1, len(importances) + 1))
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.min() >= 0
    )
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.feature[0] == "recent_return_rate"


def test_hyperparameter_search_default_trial_counts():
    expected_trials = {
        models.random_search: 50,
        models.train_return_model: 50,
        models.train_score_report: 50,
        models.multi_model_search: 100,
        models.search_and_score_new_lines: 100,
    }
    assert {
        query: signature(query).parameters["draws"].default for query in expected_trials
    } == expected_trials


def test_multi_model_search_scores_every_new_line(spark, awkward_dir):
    scored_df = models.search_and_score_new_lines(
        spark, awkward_dir, draws=1
    ).toPandas()
    expected_df = run_sql(LOOKUP_SCORING_FEATURES, awkward_dir).to_pandas().fillna(0)
    feature_dfs = [
        df.sort_values("id")[list(LOOKUP_FEATURES)] for df in (scored_df, expected_df)
    ]
    np.testing.assert_allclose(*(np.sort(df, axis=0) for df in feature_dfs))
    assert (
        scored_df.model_name.nunique() == 1
        and scored_df.return_probability.between(0, 1).all()
    )
    assert (scored_df.prediction == (scored_df.return_probability > 0.5)).all()


@pytest.mark.parametrize(
    "query",
    [
        models.random_forest,
        models.extra_trees,
        models.gradient_boosting,
        models.boosted_deep,
        models.boosted_histogram,
    ],
)
def test_tree_models_learn_known_signal(spark, predictable_dir, query):
    scored_df = query(spark, predictable_dir).toPandas()
    train_df = scored_df[~scored_df.held_out]
    holdout_df = scored_df[scored_df.held_out]
    assert area_under_roc(holdout_df.returned, holdout_df.return_probability) > 0.8
    assert train_df.return_probability.mean() == pytest.approx(
        train_df.returned.mean(), abs=0.03
    )
    assert (scored_df.prediction == (scored_df.return_probability > 0.5)).all()


def test_logistic_regression_matches_newton_method_solution(
    spark, predictable_dir, matrix
):
    scored_df = (
        models.logistic_regression(spark, predictable_dir).toPandas().sort_values("id")
    )
    design_matrix = (
        matrix.rows.orderBy("id")
        .selectExpr(*matrix.encoder.wide_columns(), "1D")
        .toPandas()
    )
    x = design_matrix.to_numpy()
    is_train = ~scored_df.held_out.to_numpy()
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (is_train * (probs - scored_df.returned.to_numpy()))
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            x.T * (is_train * probs * (1 - probs)) @ x + penalty, gradient
        )
    np.testing.assert_allclose(scored_df.return_probability, probs, atol=0.002)


@pytest.mark.parametrize(
    "learner",
    [learners.LOGISTIC_REGRESSION, SMALL_FOREST, SMALL_BOOSTING],
    ids=lambda x: x.name,
)
def test_save_and_load_preserves_predictions(spark, matrix, tmp_path, learner):
    fitted_model = learner.fit(matrix)
    fitted_model.save(spark, str(tmp_path))
    loaded_model = ReturnModel.load(spark, str(tmp_path))
    assert (loaded_model.name, loaded_model.encoder) == (learner.name, matrix.encoder)
    before_df, after_df = (
        model.predict(matrix.rows) for model in (fitted_model, loaded_model)
    )
    assert values_by_id(after_df, "return_probability") == values_by_id(
        before_df, "return_probability"
    )


def test_leaderboards_compare_all_learner_types(spark, matrix, tmp_path):
    candidates = [
        learners.LOGISTIC_REGRESSION,
        SMALL_FOREST,
        SMALL_BOOSTING,
        learners.KNN,
    ]
    holdout_results = modelling.compare_on_holdout(matrix, str(tmp_path), candidates)
    for leaderboard in (
        holdout_results.toPandas(),
        modelling.compare_on_folds(matrix, candidates, 2).toPandas(),
    ):
        assert list(leaderboard.model_name) == [learner.name for learner in candidates]
        assert set(leaderboard.line_count) == {matrix.rows.count()}
        assert leaderboard.roc_auc.min() > 0.75
        assert list(leaderboard.index[leaderboard.is_best]) == [
            leaderboard.roc_auc.idxmax()
        ]
    importances = outputs.read_csv(spark, f"{tmp_path}/feature_importances").toPandas()
    importance_totals = importances.groupby("model_name").importance.sum().to_dict()
    assert importance_totals == pytest.approx(
        {"random_forest": 1, "gradient_boosting": 1}
    )


def test_backtest_distinguishes_signal_from_noise(spark, predictable_dir, tmp_path):
    write_table(
        make_predictable_lines(3_000, 9, 0.0),
        HISTORY_SCHEMA,
        tmp_path / "train_lines.parquet",
    )
    for data_dir, (min_auc, max_auc) in {
        predictable_dir: (0.75, 1),
        str(tmp_path): (0.44, 0.56),
    }.items():
        scored_df = models.leak_free_backtest(spark, data_dir).toPandas()
        assert scored_df.order_date.min() >= models.BACKTEST_CUTOFF
        assert (
            min_auc
            < area_under_roc(scored_df.returned, scored_df.return_probability)
            < max_auc
        )


def test_backtest_metrics_match_predictions(spark, predictable_dir):
    scored_df = models.leak_free_backtest(spark, predictable_dir).toPandas()
    (metrics,) = models.backtest_metrics(spark, predictable_dir).collect()
    assert (metrics.line_count, metrics.returned_count) == (
        len(scored_df),
        scored_df.returned.sum(),
    )
    assert metrics.tp == (scored_df.returned * scored_df.prediction).sum()
    assert metrics.tp + metrics.fp + metrics.fn + metrics.tn == len(scored_df)
    auc = area_under_roc(scored_df.returned, scored_df.return_probability)
    assert metrics.roc_auc == pytest.approx(auc)
    assert metrics.roc_auc > metrics.baseline_roc_auc > 0.5

    (empty_metrics,) = models.backtest_metrics(
        spark, predictable_dir, date(2200, 1, 1)
    ).collect()
    assert empty_metrics == (
        metrics.fitted_count + len(scored_df),
        *[0] * 6,
        *[None] * 7,
    )


def test_logistic_regression_coalesces_small_partitions(matrix, monkeypatch):
    partition_counts = []
    original_fit = learners.LogisticRegression.fit

    def fit_spy(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(learners.LogisticRegression, "fit", fit_spy)
    repartitioned = replace(matrix, rows=matrix.rows.repartition(12))
    learners.LOGISTIC_REGRESSION.with_settings(rounds=2).fit(repartitioned)
    assert partition_counts == [1]


def test_repartition_for_fitting_counts_rows_once(spark, monkeypatch):
    rows = spark.range(100).selectExpr("string(id) AS id")
    count_calls = []
    original_count = type(rows).count
    monkeypatch.setattr(
        type(rows), "count", lambda df: count_calls.append(df) or original_count(df)
    )
    repartitioned = learners.repartition_for_fitting(Matrix(rows, encoder=None))
    assert len(count_calls) == 1
    assert repartitioned.rows.collect() == sorted(rows.collect())


def test_backtest_materializes_only_inputs_and_prunes_columns(
    spark, predictable_dir, capsys
):
    history = tables.read(spark, predictable_dir, tables.HISTORY)
    train_df = modelling.Backtest.run(
        history, models.BACKTEST_CUTOFF, SMALL_BOOSTING
    ).past
    assert train_df.columns == [
        "id",
        "order_date",
        "returned",
        *modelling.COMPACT_FEATURES.columns,
    ]
    train_df.select("msrp").explain("formatted")
    assert "ReadSchema: struct<order_date:date,msrp:double>" in capsys.readouterr().out
