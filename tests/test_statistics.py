"""Test densities, sketches, significance tests, metrics and splits against brute-force results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnscope.functions.tails import chi_square_tail, student_tail
from returnscope.operators import profiling, significance, splits
from returnscope.operators.distributions import (
    QUARTILES,
    Distribution,
    estimate_summary,
)
from returnscope.operators.frames import create_local_df
from returnscope.plans.exploration import (
    BEHAVIOUR_FEATURES,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
)
from returnscope.queries import evaluation, exploration, tables
from returnscope.queries.features_sql import FEATURED_DISTINCT_HISTORY
from returnscope.schema import AMOUNT_COLUMNS
from tests.comparing import area_under_roc, assert_same_rows, to_tuples, run_sql


@pytest.fixture(scope="module")
def featured(awkward_dir):
    return run_sql(f"FROM {FEATURED_DISTINCT_HISTORY}", awkward_dir).to_pandas()


def finite_values(series):
    values = series.to_numpy(float)
    return values[np.isfinite(values)]


def assert_density(curve, values, margin):
    if len(set(values)) < 2:
        assert curve.empty
        return
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, 200
    )
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))
    curve = curve.sort_values("point")
    np.testing.assert_allclose(curve.x, grid, rtol=1e-9, atol=1e-9)
    assert np.abs(curve.density - expected).max() <= 0.001 * expected.max()


def assert_numeric_estimates(estimates_df, source_pdf):
    for row in estimates_df.collect():
        values = finite_values(source_pdf[row.column_name])
        expected = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        actual = row.value_count, row.mean, row.std, row.minimum, row.maximum
        assert actual == pytest.approx(expected)
        for name, probability in QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def assert_text_estimates(estimates_df, source_pdf):
    for row in estimates_df.collect():
        counts = Counter(source_pdf[row.column_name].dropna())
        tolerance = 0.001 * counts.total() + 1
        assert row.value_count == counts.total()
        assert abs(row.distinct_count - len(counts)) <= max(2, 0.05 * len(counts))
        assert row.top_value in (counts or [None])
        assert counts[row.top_value] >= max(counts.values(), default=0) - tolerance
        assert abs(row.top_count - counts[row.top_value]) <= tolerance


def test_summary_matches_known_values(spark):
    rows = [(float(n), 1e9 + n, 0.1, math.nan) for n in (1, 2, 3, 4)]
    df = create_local_df(
        spark, rows, "small double, huge double, same double, none double"
    )
    stddev = math.sqrt(5 / 3)
    assert_same_rows(
        Distribution.tally(df, df.columns).summary(),
        [
            ("small", 4, 2.5, stddev, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("huge", 4, 1e9 + 2.5, stddev, *(1e9 + q for q in (1, 1.75, 2.5, 3.25, 4))),
            ("same", 4, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
            ("none", 0, *[None] * 7),
        ],
    )
    empty_summary_df = Distribution.tally(df.limit(0), ["small"]).summary()
    assert to_tuples(empty_summary_df) == [("small", 0, *[None] * 7)]


def test_density_curves(spark, awkward_dir, featured):
    curves = exploration.density_curves(spark, awkward_dir).toPandas()
    for name in AMOUNT_COLUMNS:
        assert_density(
            curves[curves.column_name == name], finite_values(featured[name]), 3
        )


def test_density_curves_by_label(spark, awkward_dir, featured):
    curves = exploration.feature_density_by_label(spark, awkward_dir).toPandas()
    for label, group_pdf in featured.groupby("returned"):
        for name in BEHAVIOUR_FEATURES:
            curve = curves[(curves.feature == name) & (curves.returned == label)]
            assert_density(curve, finite_values(group_pdf[name]), 3)


def test_density_curves_by_cohort(spark, awkward_dir):
    curves = evaluation.cohort_density_curves(spark, awkward_dir).toPandas()
    scored_pdf = run_sql(
        "SELECT * EXCLUDE (id, order_id) FROM scored_lines", awkward_dir
    ).to_pandas()
    for prediction, cohort_pdf in scored_pdf.groupby("prediction"):
        for name in scored_pdf.columns:
            curve = curves[
                (curves.column_name == name) & (curves.prediction == prediction)
            ]
            assert_density(curve, finite_values(cohort_pdf[name]), 0)


def test_density_with_peak_between_grid_points(spark):
    values = np.append(np.random.default_rng(0).normal(size=40_000), [-1000, 1500])
    df = spark.createDataFrame(pd.DataFrame({"amount": values}))
    assert_density(Distribution.of(df, ["amount"]).densities().toPandas(), values, 3)


def test_approximate_summary_statistics(spark, awkward_dir):
    history_pdf = run_sql("FROM train_lines", awkward_dir).to_pandas()
    numeric_df = exploration.approx_describe_numeric(spark, awkward_dir)
    categorical_df = exploration.approx_describe_categorical(spark, awkward_dir)
    assert (numeric_df.count(), categorical_df.count()) == (
        len(NUMERIC_COLUMNS),
        len(STRING_COLUMNS),
    )
    assert_numeric_estimates(numeric_df, history_pdf)
    assert_text_estimates(categorical_df, history_pdf)


def test_sketches_meet_error_bounds_when_capacity_is_exceeded(spark):
    df = spark.range(120_000, numPartitions=5).selectExpr(
        "exp(hash(id) / 1e9) AS number",
        "string(id) AS unique",
        "IF(id % 400 = 0, '', string(id % 50000)) AS long_tailed",
        "string(NULL) AS absent",
    )
    source_pdf = df.toArrow().to_pandas()
    assert_numeric_estimates(estimate_summary(df, ["number"]), source_pdf)
    assert_text_estimates(profiling.estimate_text(df, df.columns[1:]), source_pdf)


def test_chi_square_matches_known_values(spark):
    cell_counts = {("a", 0): 10, ("a", 1): 20, ("b", 0): 20, ("b", 1): 10}
    rows = [
        (value, "same", None, label) for value, label in Counter(cell_counts).elements()
    ]
    df = create_local_df(
        spark, rows, "pair string, constant string, absent string, returned int"
    )
    assert_same_rows(
        significance.chi_square_test(df, ["pair", "constant", "absent"]),
        [
            ("pair", 60, 1, 5.4, 0.020137),
            ("constant", 60, 0, 0.0, 1.0),
            ("absent", 0, 0, 0.0, 1.0),
        ],
        tolerance=1e-6,
    )


def test_welch_t_test_matches_known_values(spark):
    rows = [(n, 0.1, n, 0) for n in (1, 2, 3, 4)] + [
        (n, 0.7, None, 1) for n in (2, 4, 6, 8)
    ]
    df = create_local_df(
        spark, rows, "varied int, constant double, one_sided int, returned int"
    )
    assert_same_rows(
        significance.welch_t_test(df, ["varied", "constant", "one_sided"]),
        [
            ("varied", 4, 2.5, 4, 5.0, -1.732051, 4.411765, 0.151581),
            ("constant", 4, 0.1, 4, 0.7, None, None, None),
            ("one_sided", 4, 2.5, 0, None, None, None, None),
        ],
        tolerance=1e-6,
    )


def test_significance_of_all_features(spark, awkward_dir, featured):
    p_values = {}
    for name, *actual in to_tuples(exploration.chi_square_tests(spark, awkward_dir)):
        observed = pd.crosstab(featured[name], featured.returned).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        dof = len(observed) - 1
        deviations = np.maximum(
            np.abs(observed - expected) - (0.5 if dof == 1 else 0), 0
        )
        statistic = (deviations**2 / expected).sum()
        p_values[name] = chi_square_tail(statistic, dof)
        assert actual == pytest.approx([observed.sum(), dof, statistic, p_values[name]])
    for name, *actual in to_tuples(exploration.welch_t_tests(spark, awkward_dir)):
        negatives, positives = (
            finite_values(featured[name][featured.returned == n]) for n in (0, 1)
        )
        a = negatives.var(ddof=1) / len(negatives)
        b = positives.var(ddof=1) / len(positives)
        statistic = (negatives.mean() - positives.mean()) / math.sqrt(a + b)
        dof = (a + b) ** 2 / (
            a * a / (len(negatives) - 1) + b * b / (len(positives) - 1)
        )
        p_values[name] = student_tail(statistic, dof)
        group_stats = len(negatives), negatives.mean(), len(positives), positives.mean()
        assert actual == pytest.approx([*group_stats, statistic, dof, p_values[name]])

    ranked_pdf = (
        exploration.feature_significance(spark, awkward_dir)
        .toPandas()
        .sort_values("place")
    )
    assert len(ranked_pdf) == 21
    assert list(ranked_pdf.feature) == sorted(
        p_values, key=lambda name: (p_values[name], name)
    )
    expected_tiers = pd.cut(
        ranked_pdf.p_value, [0, 0.001, 0.05, 2], False, ["high", "moderate", "none"]
    )
    assert list(ranked_pdf.tier) == list(expected_tiers)


def test_approx_roc_auc_matches_exact_auc(spark, awkward_dir):
    valid_scores_sql = "SELECT DISTINCT * FROM fold_scores WHERE returned IN (0, 1) AND isfinite(score)"
    folds = (
        run_sql(valid_scores_sql, awkward_dir)
        .to_pandas()
        .groupby(["model_name", "fold"])
    )
    estimates = to_tuples(evaluation.approx_roc_auc(spark, awkward_dir))
    assert len(estimates) == len(folds)
    for model_name, fold, positive_count, negative_count, auc in estimates:
        scores = folds.get_group((model_name, fold))
        assert (positive_count, positive_count + negative_count) == (
            scores.returned.sum(),
            len(scores),
        )
        if not (positive_count and negative_count):
            assert auc is None
        elif model_name == "flat":
            assert auc == 0.5
        else:
            assert auc == pytest.approx(
                area_under_roc(scores.returned, scores.score), abs=0.002
            )


def test_holdout_has_expected_size_and_depends_on_seed(spark, awkward_dir):
    split_pdf = evaluation.holdout_split(spark, awkward_dir).toPandas().set_index("id")
    assert split_pdf.index.is_unique
    for held_out in (
        split_pdf.held_out,
        *(group for _, group in split_pdf.groupby("returned").held_out),
    ):
        assert (
            abs(held_out.sum() - 0.4 * len(held_out))
            <= 2 * math.sqrt(len(held_out)) + 1
        )
    reseeded_pdf = (
        evaluation.holdout_split(spark, awkward_dir, seed=1).toPandas().set_index("id")
    )
    assert (reseeded_pdf.held_out[split_pdf.index] != split_pdf.held_out).mean() > 0.3


@pytest.mark.parametrize("count", [3, 8])
def test_folds_are_balanced_per_label_and_overall(spark, awkward_dir, featured, count):
    folds_pdf = evaluation.stratified_folds(spark, awkward_dir, count).toPandas()
    assert sorted(folds_pdf.id) == sorted(featured.id[featured.returned.notna()])
    fold_sizes = pd.crosstab(folds_pdf.fold, folds_pdf.returned)
    assert list(fold_sizes.index) == list(range(count))
    assert (
        max(
            np.ptp(fold_sizes[0]), np.ptp(fold_sizes[1]), np.ptp(fold_sizes.sum(axis=1))
        )
        <= 1
    )


def test_folds_depend_on_seed_but_not_on_data_layout(spark, awkward_dir, request):
    df = tables.read(spark, awkward_dir, tables.HISTORY)
    assignments = sorted(to_tuples(splits.assign_stratified_folds(df)))
    assert sorted(to_tuples(splits.assign_stratified_folds(df, seed=1))) != assignments
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        splits.assign_stratified_folds(df.union(df).orderBy(F.desc("order_date"))),
        assignments,
    )
