"""Tests for tree ensembles: parity with reference results and across execution strategies."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnscope.models import ensembles, trees
from returnscope.models.ensembles import Fit, fit_ensembles, score_held_out
from returnscope.models.families import BoostingSettings, ForestSettings
from returnscope.models.learners import EXTRA_TREES, GRADIENT_BOOSTING, RANDOM_FOREST
from returnscope.operators.matrix import FeatureSet, Matrix
from returnscope.operators.skew import MAX_BROADCAST_SETTING
from tests.comparing import assert_same_rows, to_tuples, values_by_id

FEATURES = FeatureSet(("size", "constant"), ("price", "noise"))
RANDOMISED_BOOSTING = BoostingSettings(
    rounds=7, max_depth=4, min_leaf=3, subsample=0.8, feature_share=0.8
)
FOREST = ForestSettings(trees=11, max_depth=4, min_leaf=2)
NO_BROADCAST_CONF = {MAX_BROADCAST_SETTING: 0}


def make_matrix(spark, num_rows):
    """Build a feature matrix with few distinct numeric values, so each gets its own bin."""
    lines_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "format_string('line-%06d', id) AS id",
        "array('S', 'M', 'L', NULL)[pmod(hash(id, 1), 4)] AS size",
        "'same' AS constant",
        "double(pmod(hash(id, 2), 12)) AS price",
        "double(pmod(hash(id, 3), 5)) AS noise",
    )
    label = F.expr(
        "int(pmod(hash(id, 4), 100) < 5 + 5 * price + IF(size <=> 'L', 30, 0))"
    )
    matrix = Matrix.build(lines_df.withColumn("returned", label), FEATURES)
    return replace(
        matrix, rows=matrix.rows.withColumn("fold", F.expr("pmod(hash(id, 5), 3)"))
    )


@pytest.fixture(scope="module")
def matrix(spark):
    return make_matrix(spark, 3_000)


def described(model):
    return model.first_margin, [
        [array.tolist() for array in level] for level in model.levels
    ]


def fit_and_describe(matrix, specs):
    return list(map(described, fit_ensembles(matrix, specs)))


def labels_and_columns(matrix):
    wide_df = matrix.rows.orderBy("id").selectExpr(
        "returned", *matrix.encoder.wide_columns()
    )
    wide_pdf = wide_df.toArrow().to_pandas()
    return wide_pdf.pop("returned").to_numpy(), wide_pdf.to_numpy().T


def find_exact_tree_leaves(columns, targets, mask, depth):
    """Return a row mask for each leaf of a tree built by exhaustive split search."""
    if depth == 0:
        return [mask]
    splits = [
        (mask & (column <= threshold), mask & (column > threshold))
        for column in columns
        for threshold in np.unique(column[mask])[:-1]
    ]
    best_split = min(
        splits,
        key=lambda split: sum(targets[child].var() * child.sum() for child in split),
    )
    return [
        leaf
        for child in best_split
        for leaf in find_exact_tree_leaves(columns, targets, child, depth - 1)
    ]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["in a task", "in passes"]
)
def test_boosting_matches_exhaustive_split_search(spark, set_conf, settings):
    matrix = make_matrix(spark, trees.BLOCK_ROWS + 5_000)
    labels, columns = labels_and_columns(matrix)
    margins = np.full(
        len(labels), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    for _ in range(6):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        for mask in find_exact_tree_leaves(
            columns, residuals, np.ones(len(labels), bool), depth=3
        ):
            margins[mask] += 0.5 * residuals[mask].sum() / (hessians[mask].sum() + 1)

    set_conf(settings)
    model = GRADIENT_BOOSTING.with_settings(rounds=6, learning_rate=0.5).fit(matrix)
    actual = values_by_id(model.predict(matrix.rows), "return_probability")
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-margins)), atol=1e-5)


def test_forest_without_randomness_matches_exact_single_tree(matrix):
    labels, columns = labels_and_columns(matrix)
    leaves = find_exact_tree_leaves(
        columns, labels, np.ones(len(labels), bool), depth=3
    )
    model = EXTRA_TREES.with_settings(
        trees=9, max_depth=3, features_per_split="all"
    ).fit(matrix)
    actual = values_by_id(model.predict(matrix.rows), "return_probability")
    np.testing.assert_allclose(
        actual, sum(mask * labels[mask].mean() for mask in leaves), atol=1e-6
    )


def test_shared_passes_and_repartitioning_do_not_change_models(
    matrix, set_conf, monkeypatch
):
    specs = [
        Fit(RANDOMISED_BOOSTING, 0),
        Fit(RANDOMISED_BOOSTING, 1),
        Fit(replace(FOREST, bins=RANDOMISED_BOOSTING.bins)),
    ]
    expected = [fit_and_describe(matrix, [spec])[0] for spec in specs]
    set_conf(NO_BROADCAST_CONF)
    repartitioned_matrix = replace(matrix, rows=matrix.rows.repartition(3, "id"))
    assert fit_and_describe(repartitioned_matrix, specs) == expected
    monkeypatch.setattr(ensembles, "_MAX_COLLECTED_SUMS", 0)
    monkeypatch.setattr(ensembles, "_MAX_FAN_IN", 2)
    assert fit_and_describe(repartitioned_matrix, specs) == expected
    assert expected[0] != expected[1]


def test_deferring_node_splits_does_not_change_predictions(matrix, monkeypatch):
    def fit_and_predict():
        model = GRADIENT_BOOSTING.with_settings(rounds=3, max_depth=5).fit(matrix)
        probabilities = values_by_id(model.predict(matrix.rows), "return_probability")
        return len(model.classifier.levels), probabilities

    baseline_steps, expected = fit_and_predict()
    monkeypatch.setattr(trees, "_MAX_CELLS", 80)
    steps_with_deferral, actual = fit_and_predict()
    assert steps_with_deferral > baseline_steps and actual == expected


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["in a task", "in passes"]
)
def test_held_out_scores_match_fitted_model_predictions(
    matrix, set_conf, monkeypatch, settings
):
    specs = [
        Fit(replace(RANDOMISED_BOOSTING, bins=FOREST.bins, rounds=3), 0),
        Fit(FOREST, 1),
        Fit(FOREST, 2),
    ]
    expected = []
    for fold, model in enumerate(fit_ensembles(matrix, specs)):
        scored_df = model.with_probability(
            matrix.rows.where(f"fold = {fold}"), matrix.encoder
        )
        expected += to_tuples(
            scored_df.select("fold", "returned", "return_probability")
        )
    set_conf(settings)
    monkeypatch.setattr(ensembles, "_MAX_SHARED_FITS", 2)
    assert_same_rows(score_held_out(matrix, specs), expected)


def test_handles_empty_and_fully_held_out_partitions(matrix, set_conf):
    specs = [Fit(RANDOMISED_BOOSTING, fold) for fold in range(3)]
    expected = fit_and_describe(matrix, specs)
    set_conf(NO_BROADCAST_CONF)
    assert (
        fit_and_describe(
            replace(matrix, rows=matrix.rows.repartition(7, "fold")), specs
        )
        == expected
    )


def test_held_out_labels_do_not_leak_into_training(matrix):
    flipped_df = matrix.rows.withColumn(
        "returned", F.expr("IF(fold = 1, 1 - returned, returned)")
    )
    specs = [
        Fit(RANDOMISED_BOOSTING, 1),
        Fit(replace(FOREST, bins=RANDOMISED_BOOSTING.bins), 1),
    ]
    assert fit_and_describe(matrix, specs) == fit_and_describe(
        replace(matrix, rows=flipped_df), specs
    )


def test_cache_eviction_does_not_change_model(matrix, set_conf, monkeypatch):
    expected = fit_and_describe(matrix, [Fit(RANDOMISED_BOOSTING)])
    run_pass = ensembles._run_pass

    def run_without_cache(state, *args):
        state.unpersist(blocking=True)
        return run_pass(state, *args)

    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(ensembles, "_PASSES_PER_CHECKPOINT", 10)
    monkeypatch.setattr(ensembles, "_run_pass", run_without_cache)
    assert fit_and_describe(matrix, [Fit(RANDOMISED_BOOSTING)]) == expected


def test_settings_limit_leaf_count_and_reject_invalid_values(matrix):
    limits = {(6, 700): 3_000 // 700, (2, 1): 4}
    specs = [
        Fit(BoostingSettings(rounds=1, max_depth=d, min_leaf=min_rows))
        for d, min_rows in limits
    ]
    for model, max_leaves in zip(
        fit_ensembles(matrix, specs), limits.values(), strict=True
    ):
        assert (
            2
            <= sum((level.splits == trees.LEAF).sum() for level in model.levels)
            <= max_leaves
        )
    with pytest.raises(ValueError, match="subsample=1.8"):
        BoostingSettings(subsample=1.8)
    with pytest.raises(ValueError, match="features_per_split"):
        ForestSettings(features_per_split="half")


def test_nodes_below_min_split_are_not_split(matrix):
    specs = [
        Fit(BoostingSettings(rounds=1, min_split=min_rows))
        for min_rows in (2, 3_000, 3_001)
    ]
    models = fit_ensembles(matrix, specs)
    assert [sum((level.splits >= 0).sum() for level in m.levels) for m in models] == [
        7,
        1,
        0,
    ]


def test_importances_rank_predictive_features_first(spark, matrix):
    importances_pdf = (
        GRADIENT_BOOSTING.with_settings(rounds=5)
        .fit(matrix)
        .importances(spark)
        .toPandas()
    )
    assert list(importances_pdf.feature[:2]) == ["price", "onehot__size_L"]
    assert importances_pdf.importance.sum() == pytest.approx(1)
    assert importances_pdf.set_index("feature").importance["onehot__constant_same"] == 0


def test_fit_accepts_single_class_and_rejects_empty_input(spark, matrix):
    learner = GRADIENT_BOOSTING.with_settings(rounds=2)
    model = learner.fit(matrix.where("returned = 0"))
    assert set(values_by_id(model.predict(matrix.rows), "prediction")) == {0}
    assert not any(model.classifier.importances())
    with pytest.raises(ValueError, match="no labelled rows"):
        learner.fit(matrix.where("false"))


@pytest.mark.parametrize(
    "max_cells", [trees._MAX_CELLS, 500], ids=["by level", "with waiting"]
)
def test_pruned_forest_scores_match_independently_trained_forests(
    matrix, monkeypatch, max_cells
):
    monkeypatch.setattr(trees, "_MAX_CELLS", max_cells)
    size_variants = [
        replace(FOREST, trees=n, max_depth=depth)
        for n, depth in [(3, 6), (19, 2), (8, 1)]
    ]
    specs = [
        Fit(settings, 1) for settings in [*size_variants, replace(FOREST, min_leaf=50)]
    ]
    held_out_df = matrix.rows.where("fold = 1")
    expected = [
        (index, *row)
        for index, model in enumerate(fit_ensembles(matrix, specs))
        for row in to_tuples(
            model.with_probability(held_out_df, matrix.encoder)[
                "returned", "return_probability"
            ]
        )
    ]
    assert_same_rows(score_held_out(matrix, specs), expected)


def test_feature_subset_sampling_is_approximately_uniform():
    sampled_columns = FOREST.columns(
        np.arange(256, 256 + 84_000, dtype=np.uint64), width=9, number=0
    )
    subsets, counts = np.unique(sampled_columns, axis=0, return_counts=True)
    assert len(subsets) == 84 and counts.min() > 850 and counts.max() < 1_150


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["in a task", "in passes"]
)
def test_merging_duplicate_rows_preserves_models_and_scores(
    matrix, set_conf, monkeypatch, settings
):
    boosting = replace(RANDOMISED_BOOSTING, bins=FOREST.bins, rounds=2)
    forest = replace(FOREST, trees=3)
    variants = [
        boosting,
        replace(boosting, subsample=1),
        replace(forest, bootstrap=False),
    ]
    specs = [
        Fit(variant, 1) for variant in [*variants, forest, replace(forest, max_depth=2)]
    ]
    models = fit_and_describe(matrix, specs)
    scores = to_tuples(score_held_out(matrix, specs))
    set_conf(settings)
    monkeypatch.setattr(ensembles, "_MIN_SORTED_ROWS", 0)
    monkeypatch.setattr(ensembles, "BLOCK_LINES", 1_000)
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 300)
    line_counts = np.concatenate(
        [b["lines"] for b in ensembles._Job.of(matrix, specs).blocks.collect()]
    )
    assert line_counts.sum() == 3_000 and len(line_counts) < 1_500
    assert fit_and_describe(matrix, specs) == models
    assert_same_rows(score_held_out(matrix, specs), scores)


def test_small_input_partitions_are_merged_for_training(matrix, set_conf, monkeypatch):
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(ensembles, "_MIN_SORTED_ROWS", 0)
    repartitioned_matrix = replace(matrix, rows=matrix.rows.repartition(20))
    assert (
        ensembles._Job.of(
            repartitioned_matrix, [Fit(RANDOMISED_BOOSTING)]
        ).blocks.getNumPartitions()
        == 1
    )


def test_histogram_sums_are_exact_at_max_block_weight():
    bins = trees.Bins([], [[0.5]])
    forest = ForestSettings(trees=1)
    sampling_keys = np.arange(100_000, dtype=np.uint32)
    block = {
        "codes": bins.encode(np.zeros((1, 1))),
        "labels": np.int8([0]),
        "folds": np.int16([0]),
        "lines": np.int32([trees.BLOCK_LINES]),
        "lots": np.full(
            trees.BLOCK_LINES, sampling_keys[forest.draws(sampling_keys, 0).argmax()]
        ),
    }
    roots = trees.Frontier.at_round(forest)
    total_weight = 6 * trees.BLOCK_LINES
    residuals, counts = trees.Step(roots, bins).sums(
        trees.Grower(roots, bins, block, None, 0.0)
    )
    assert (residuals[0], counts[0]) == (-total_weight * 2**19, total_weight)


def test_deep_level_histograms_are_aggregated_on_executors(
    matrix, set_conf, monkeypatch
):
    specs = [Fit(BoostingSettings(rounds=1, max_depth=6))]
    expected = fit_and_describe(matrix, specs)
    collected_bytes = []
    original_reduce = ensembles.RDD.reduceByKeyLocally

    def spy_reduce(sums_rdd, func):
        totals = original_reduce(sums_rdd, func)
        collected_bytes.append(sums_rdd.getNumPartitions() * totals[0].nbytes)
        return totals

    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(ensembles.RDD, "reduceByKeyLocally", spy_reduce)
    assert (
        fit_and_describe(replace(matrix, rows=matrix.rows.repartition(12)), specs)
        == expected
    )
    assert max(collected_bytes) <= 2**16


@pytest.mark.parametrize(
    "settings", [BoostingSettings(rounds=2), ForestSettings(trees=9, max_depth=3)]
)
def test_leaves_require_no_extra_pass(matrix, set_conf, monkeypatch, settings):
    expected = fit_and_describe(matrix, [Fit(settings)])
    run_pass = Mock(wraps=ensembles._run_pass)
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(ensembles, "_run_pass", run_pass)
    assert fit_and_describe(matrix, [Fit(settings)]) == expected
    assert run_pass.call_count == 2 * 3


def test_small_folds_share_training_steps_without_changing_scores(matrix, monkeypatch):
    settings = replace(RANDOMISED_BOOSTING, rounds=2)
    specs = [Fit(settings, fold) for fold in range(3)]
    expected = []
    for fold, model in enumerate(fit_ensembles(matrix, specs)):
        scored_df = model.with_probability(
            matrix.rows.where(f"fold = {fold}"), matrix.encoder
        )
        expected += to_tuples(
            scored_df.select("fold", "returned", "return_probability")
        )
    assert_same_rows(score_held_out(matrix, specs), expected)

    def run_on_driver(job, func, task_args):
        blocks = job.blocks.collect()
        return [list(func(blocks, *args)) for args in task_args]

    step = Mock(wraps=trees.Step)
    monkeypatch.setattr(ensembles._Job, "_in_tasks", run_on_driver)
    monkeypatch.setattr(ensembles, "Step", step)
    ensembles._Job.of(matrix, specs).margins_in_tasks()
    assert step.call_count == settings.rounds * (settings.max_depth + 1)


@pytest.mark.parametrize("rows", [0, 50, 5_000, 60_000])
def test_bundled_feature_counts_match_per_feature_histograms(rows):
    bins = trees.Bins([2, 0, 300], [[0.5], [0.2, 0.4, 0.6]])
    rng = np.random.default_rng(1)
    slots = [
        rng.choice([-1, *feature_slots], rows)
        for feature_slots in (range(2), [], range(2, 302))
    ]
    numeric_features = rng.random((2, rows))
    block = {
        "codes": bins.encode(np.array([*slots, *numeric_features]).T),
        "labels": np.ones(rows, np.int8),
        "lines": np.ones(rows, np.int32),
    }
    roots = trees.Frontier.at_round(BoostingSettings())
    _, counts = trees.Step(roots, bins).sums(
        trees.Grower(roots, bins, block, None, 0.0)
    )
    expected = [np.equal(slots, slot).sum() for slot in range(302)]
    for values, edges in zip(numeric_features, bins.edges, strict=True):
        expected += np.histogram(values, [0, *edges, 1])[0].tolist()
    assert counts.tolist() == [*expected, rows, 0]


def test_short_and_long_fits_are_batched_separately(matrix, set_conf, monkeypatch):
    specs = [
        Fit(BoostingSettings(rounds=rounds, max_depth=1), 0) for rounds in (3, 1, 3, 1)
    ]
    expected = to_tuples(score_held_out(matrix, specs))
    run_pass = Mock(wraps=ensembles._run_pass)
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(ensembles, "_MAX_SHARED_FITS", 2)
    monkeypatch.setattr(ensembles, "_run_pass", run_pass)
    assert_same_rows(score_held_out(matrix, specs), expected)
    assert run_pass.call_count == 3 + 1


def test_sorting_does_not_recompute_binning(spark, matrix, monkeypatch):
    binned_count = spark.sparkContext.accumulator(0)
    coordinates = ensembles.coordinates

    def spy_coordinates(points):
        binned_count.add(len(points))
        return coordinates(points)

    monkeypatch.setattr(ensembles, "coordinates", spy_coordinates)
    monkeypatch.setattr(ensembles, "_MIN_SORTED_ROWS", 0)
    monkeypatch.setattr(ensembles, "_MAX_SORTED_TASK_ROWS", 1_000)
    blocks = ensembles._Job.of(matrix, [Fit(RANDOMISED_BOOSTING)]).blocks.collect()
    assert binned_count.value == sum(block["lines"].sum() for block in blocks) == 3_000


def test_training_blocks_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "_MAX_TASK_BLOCKS", 4)
    blocks_df = spark.range(32, numPartitions=16).selectExpr(
        "binary(string(id)) AS block"
    )
    repartitioned_df = ensembles._repartition_for_training(
        blocks_df, [Fit(RANDOMISED_BOOSTING)]
    )
    assert repartitioned_df.rdd.glom().map(len).collect() == [4] * 8


def test_forest_size_variants_are_trained_once_in_distributed_mode(
    matrix, set_conf, monkeypatch
):
    sizes = [(3, 4), (19, 2), (9, 1)]
    specs = [
        Fit(replace(FOREST, trees=n, max_depth=d), fold)
        for n, d in sizes
        for fold in (0, 1)
    ]
    expected = to_tuples(score_held_out(matrix, specs))
    run_pass = Mock(wraps=ensembles._run_pass)
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(ensembles, "_run_pass", run_pass)
    assert_same_rows(score_held_out(matrix, specs), expected)
    assert {len(call.args[1]) for call in run_pass.call_args_list} == {2}

    monkeypatch.setattr(ensembles, "_MAX_SHARED_FITS", 2)
    groups = ensembles._Job.of(matrix, specs).sharing_passes()
    assert list(groups) == [[[0, 2]], [[4]], [[1, 3]], [[5]]]


@pytest.mark.parametrize("groups", [1, 3])
def test_prediction_deduplicates_rows_with_identical_bins(
    spark, matrix, set_conf, monkeypatch, groups
):
    (model,) = fit_ensembles(matrix, [Fit(FOREST)])
    points = np.array(
        values_by_id(matrix.rows.withColumn("at", matrix.encoder.point()), "at")
    )
    codes = model.bins.encode(points)
    margins = trees.add_leaves(np.zeros(len(points)), model.levels, model.bins, codes)
    evaluated_count = spark.sparkContext.accumulator(0)
    add_leaves = trees.add_leaves

    def spy_add_leaves(margins, *args):
        evaluated_count.add(len(margins))
        return add_leaves(margins, *args)

    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(ensembles, "add_leaves", spy_add_leaves)
    monkeypatch.setattr(ensembles, "_PREDICTED_LINES", 3_300 // groups)
    monkeypatch.setattr(ensembles, "_PREDICTED_RUN", 70)
    scored_df = model.with_probability(matrix.rows, matrix.encoder).select(
        "id", "return_probability"
    )
    actual = [probability for _, probability in sorted(scored_df.collect())]
    assert actual == FOREST.probabilities(margins).tolist()
    assert (
        evaluated_count.value
        <= groups * len(np.unique(points, axis=0))
        < len(points) / 4
    )


def test_matrix_scan_prunes_unused_columns(matrix, capsys):
    matrix.rows.select("scaled_price").explain("formatted")
    (read_schema,) = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert (
        "price:" in read_schema
        and "id:" not in read_schema
        and "noise:" not in read_schema
    )
