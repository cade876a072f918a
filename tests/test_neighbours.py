"""Tests for the nearest-neighbour join, validated against a brute-force search."""

from unittest.mock import Mock

import numpy as np
import pytest

from returnscope.operators import neighbours
from returnscope.operators.matrix import COMPACT_FEATURES, FeatureSet, Matrix
from returnscope.operators.regions import find_nearest_rows
from returnscope.queries import models
from returnscope.queries.features_sql import (
    FEATURED_DISTINCT_HISTORY,
    LOOKUP_SCORING_FEATURES,
)
from tests.comparing import assert_same_rows, to_tuples, run_sql
from tests.samples import make_typed_lines
from tests.settings import LARGE_DATA_CONF

SIZE_AND_COST = FeatureSet(("product_size",), ("product_cost",))


@pytest.fixture(scope="module")
def all_distances(awkward_dir):
    """Return the labelled history sorted by id and each new line's distances to its rows."""
    history_sql = (
        f"FROM {FEATURED_DISTINCT_HISTORY} WHERE returned IS NOT NULL ORDER BY id"
    )
    history = (
        run_sql(history_sql, awkward_dir).to_pandas().fillna({"repeat_return_flag": 0})
    )
    new_lines_sql = LOOKUP_SCORING_FEATURES.replace(
        "test_lines", "(SELECT DISTINCT * FROM test_lines)"
    )
    new_lines = run_sql(new_lines_sql, awkward_dir).to_pandas()

    def encode_features(lines):
        indicators = [
            lines[name] == value
            for name in COMPACT_FEATURES.categorical
            for value in history[name].dropna().unique()
        ]
        train_df = history[list(COMPACT_FEATURES.numeric)].fillna(0)
        scaled_df = (
            lines[train_df.columns].fillna(0) - train_df.mean()
        ) / train_df.std(ddof=0)
        return np.column_stack([*indicators, scaled_df])

    distances = np.linalg.norm(
        encode_features(new_lines)[:, None] - encode_features(history), axis=2
    )
    return history, dict(zip(new_lines.id, distances, strict=True))


@pytest.mark.parametrize("cell_rows", [40, 20_000])
def test_knn_classify_matches_brute_force(
    spark, awkward_dir, all_distances, set_conf, cell_rows
):
    set_conf({neighbours.CELL_ROWS_SETTING: cell_rows})
    history, distances_by_id = all_distances
    expected = []
    for line_id, distances in distances_by_id.items():
        nearest = np.argsort(distances.round(9), kind="stable")[:5]
        return_rate = history.returned[nearest].mean()
        expected.append(
            (
                line_id,
                float(return_rate),
                int(return_rate > 0.5),
                float(distances[nearest[-1]]),
            )
        )
    assert_same_rows(models.knn_classify(spark, awkward_dir), expected)


@pytest.mark.parametrize("recall", [0.0, 0.9])
def test_approximate_neighbours_meet_target_recall(
    spark, awkward_dir, all_distances, set_conf, recall
):
    set_conf({neighbours.CELL_ROWS_SETTING: 40})
    history, distances_by_id = all_distances
    index_by_id = {line_id: index for index, line_id in enumerate(history.id)}
    neighbours_df = models.approx_nearest_lines(spark, awkward_dir, recall).toPandas()
    assert len(neighbours_df) == 5 * len(distances_by_id)
    hits = 0
    for line_id, rows in neighbours_df.sort_values("place").groupby("id"):
        indices = [index_by_id[neighbour_id] for neighbour_id in rows.neighbour_id]
        true_distances = distances_by_id[line_id][indices]
        assert len(set(indices)) == 5
        assert list(rows.neighbour_returned) == list(history.returned[indices])
        np.testing.assert_allclose(rows.distance, np.sort(true_distances), atol=1e-8)
        hits += (true_distances <= np.sort(distances_by_id[line_id])[4] + 1e-6).sum()
    assert hits >= recall * len(neighbours_df)


@pytest.mark.parametrize("seed", range(6))
def test_search_within_cell_matches_brute_force(seed):
    rng = np.random.default_rng(seed)

    def make_points(count):
        category_codes = rng.choice(
            [-1, 0, 1, 2], size=(count, 1), p=[0.003, 0.6, 0.003, 0.394]
        )
        return np.hstack(
            [category_codes, rng.standard_cauchy((count, 2)).round(seed % 3)]
        )

    def one_hot_encode(rows):
        return np.hstack([rows[:, :1] == np.arange(3), rows[:, 1:]])

    history = make_points(2_000)
    new_rows = make_points(400)
    indices, _ = find_nearest_rows(
        history, new_rows, np.full(400, np.inf), slots=1, neighbours=5
    )
    distances = np.linalg.norm(
        one_hot_encode(new_rows)[:, None] - one_hot_encode(history), axis=2
    )
    np.testing.assert_array_equal(
        indices, np.argsort(distances.round(9), kind="stable")[:, :5]
    )


def test_approximate_neighbours_are_independent_of_query_batch(spark, as_if_large):
    history = Matrix.build(
        make_typed_lines(spark, product_cost=[*range(0, 1200, 3)]), SIZE_AND_COST
    )
    new_rows = history.encoder.transform(
        make_typed_lines(spark, product_cost=[*range(1, 1200, 5)])
    )
    full_batch_df = neighbours.find_nearest_neighbours(
        history, new_rows, recall=0.3
    ).where("id < 'line-060'")
    subset_df = neighbours.find_nearest_neighbours(
        history, new_rows.where("id < 'line-060'"), recall=0.3
    )
    assert_same_rows(subset_df, to_tuples(full_batch_df))


def test_cell_size_is_bounded_when_region_count_is_capped(
    spark, as_if_large, monkeypatch
):
    history = Matrix.build(
        make_typed_lines(spark, product_cost=[*range(900)]), SIZE_AND_COST
    )
    new_rows = history.encoder.transform(
        make_typed_lines(spark, product_cost=[*range(0, 900, 31)])
    )
    expected = to_tuples(neighbours.find_nearest_neighbours(history, new_rows))
    monkeypatch.setattr(neighbours, "_MAX_REGIONS", 2)
    cell_sizes = neighbours._CellIndex.of(history, 5).rows.groupBy("cell").count()
    assert (
        max(size for _, size in to_tuples(cell_sizes))
        < 3 * LARGE_DATA_CONF[neighbours.CELL_ROWS_SETTING]
    )
    assert_same_rows(neighbours.find_nearest_neighbours(history, new_rows), expected)


def test_distance_ties_are_broken_by_lowest_id(spark, as_if_large):
    history = Matrix.build(
        make_typed_lines(spark, product_cost=[10, 30] * 150), SIZE_AND_COST
    )
    new_rows = history.encoder.transform(
        make_typed_lines(spark, product_cost=[20] * 100)
    )
    counts_df = (
        neighbours.find_nearest_neighbours(history, new_rows)
        .groupBy("place", "neighbour_id")
        .count()
    )
    assert_same_rows(counts_df, [(i + 1, f"line-00{i}", 100) for i in range(5)])


def test_knn_handles_short_or_empty_history(spark):
    lines = make_typed_lines(spark, product_size=["S", "M"], returned=[1, 0])
    history = Matrix.build(lines, SIZE_AND_COST)
    new_rows = history.encoder.transform(
        make_typed_lines(spark, product_size=["unseen"])
    )
    assert to_tuples(neighbours.predict_knn(history, new_rows)) == [
        ("line-000", 0.5, 0, 1.0)
    ]
    empty_history = history.where("false")
    assert to_tuples(neighbours.predict_knn(empty_history, new_rows)) == [
        ("line-000", None, None, None)
    ]
    assert neighbours.find_nearest_neighbours(empty_history, new_rows).isEmpty()


def test_single_cell_searches_skip_reranking(spark, monkeypatch):
    history = Matrix.build(
        make_typed_lines(spark, product_cost=list(range(9)), returned=[1] * 9),
        SIZE_AND_COST,
    )
    rank_spy = Mock(wraps=neighbours.with_place)
    monkeypatch.setattr(neighbours, "with_place", rank_spy)
    assert neighbours.find_nearest_neighbours(history, history.rows).count() == 9 * 5
    assert rank_spy.call_args.args[0].isEmpty()
