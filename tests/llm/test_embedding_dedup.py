"""Tests for lattice hashing against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnscope.llm import e8, embedding_dedup, queries
from returnscope.operators.frames import create_local_df
from returnscope.queries import tables
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.brute_force import find_component_ids
from tests.settings import session_settings


def make_embeddings(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(["vector", "digest", "node", "kept"], F.lit("extra"))
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def expected_rows(rows):
    ids = [vec_id for vec_id, _ in rows]
    similarities = np.zeros((len(rows), len(rows)))
    vectors = [np.array(vector or [], np.float32).astype(float) for _, vector in rows]
    valid_indices = [
        n
        for n, vector in enumerate(vectors)
        if np.isfinite(vector).all() and vector.any()
    ]
    for dimension in {len(vectors[n]) for n in valid_indices}:
        indices = [n for n in valid_indices if len(vectors[n]) == dimension]
        unit_vectors = unit(np.array([vectors[n] for n in indices]))
        similarities[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T
    adjacency = (similarities >= 0.95) & ~np.eye(len(rows), dtype=bool)
    component_ids = find_component_ids(ids, lambda i, j: adjacency[i, j])
    return [
        (i, int(n), c, i == c)
        for i, n, c in zip(ids, adjacency.sum(axis=1), component_ids, strict=True)
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2_000, 8))
    nearest = e8.nearest_point(points)
    assert len(e8.ROOTS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert not ((nearest - nearest[:, :1]) % 1).any()
    neighbour_distances = np.linalg.norm(
        points[:, None] - nearest[:, None] - e8.ROOTS, axis=2
    )
    assert (
        np.linalg.norm(points - nearest, axis=1) <= neighbour_distances.min(axis=1)
    ).all()


@pytest.mark.parametrize("vectors", [1_000, 10**9])
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(vectors):
    base, noise = unit(np.random.default_rng(1).normal(size=(2, 500, 64)))
    orthogonal = unit(noise - base * (noise * base).sum(axis=1, keepdims=True))
    hasher = e8.LatticeHasher.plan(vectors, min_cosine=0.95, recall=0.999)
    base_cells, near_cells, far_cells = map(
        hasher.cells,
        (base, 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal, orthogonal),
    )

    def collision_rate(cells):
        return (
            ((base_cells == cells[..., :1]) | (cells == base_cells[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(near_cells) >= 0.99 and collision_rate(far_cells) <= 0.02


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(150, 24))
    noise_scales = enumerate((0, 0.02, 0.15))
    clusters = [
        centres[n] + scale * rng.normal(size=(60, 24)) for n, scale in noise_scales
    ]
    chain = centres[3] + np.cumsum(0.2 * rng.normal(size=(20, 24)), axis=0)
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, None],
        [1.0, None],
        [math.nan],
        [math.inf],
    ]
    edge_cases += [
        [math.inf],
        [1.0, 2.0],
        [2.0, 4.0],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
        [1e-30, 2e-30],
    ]
    rows = list(enumerate(np.vstack([centres, *clusters, chain]).tolist() + edge_cases))
    rows += [rows[9], (None, rows[10][1]), (11, centres[12].tolist())]
    result_df = embedding_dedup.group_near_duplicates(
        make_embeddings(spark, rows), recall=0.999999
    )
    assert_same_rows(result_df, expected_rows(rows))


def test_edges_within_a_clique_are_not_materialised(spark, monkeypatch):
    vectors = 1 + 0.03 * np.random.default_rng(3).normal(size=(3_000, 32))
    edge_counts = []
    find_edges = embedding_dedup._links_between_cliques

    def record_edge_count(*args):
        edges_df = find_edges(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(embedding_dedup, "_links_between_cliques", record_edge_count)
    result_df = embedding_dedup.group_near_duplicates(
        make_embeddings(spark, [*enumerate(vectors.tolist())])
    )
    assert_same_rows(result_df, [(n, 2_999, 0, n == 0) for n in range(3_000)])
    assert edge_counts == [0]


def test_adjacent_cluster_comparisons_are_spread_across_partitions(
    spark, monkeypatch, as_if_large
):
    # Two tight clusters right at the similarity threshold, plus many duplicate and null vectors.
    noise = 0.002 * np.random.default_rng(4).normal(size=(2, 120, 16))
    centres = np.pad([[1, 0], [0.95, math.sqrt(1 - 0.95**2)]], [(0, 0), (0, 14)])
    clustered_vectors = [
        *(centres[0] + noise[0]).tolist(),
        *(centres[1] + noise[1, :60]).tolist(),
    ]
    rows = list(enumerate(clustered_vectors + [[-1.0] * 16] * 150 + [None] * 100))
    partition_sizes = []
    find_edges = embedding_dedup._links_between_cliques

    def record_partition_sizes(*args):
        edges_df = find_edges(*args)
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            partition_sizes.extend(
                n
                for _, n in to_tuples(edges_df.groupBy(F.spark_partition_id()).count())
            )
        return edges_df

    monkeypatch.setattr(embedding_dedup, "_TILE_NODES", 4)
    monkeypatch.setattr(
        embedding_dedup, "_links_between_cliques", record_partition_sizes
    )
    result_df = embedding_dedup.group_near_duplicates(
        make_embeddings(spark, rows), recall=0.999999
    )
    assert_same_rows(result_df, expected_rows(rows))
    assert sum(partition_sizes) > 1_000 and max(partition_sizes) < 0.5 * sum(
        partition_sizes
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.group_near_duplicates(make_embeddings(spark, [])).isEmpty()


def test_query_returns_one_row_per_vector(spark, shop_dir):
    rows = to_tuples(
        tables.read(spark, shop_dir, queries.EMBEDDINGS).select("vec_id", "embedding")
    )
    assert_same_rows(
        queries.embedding_near_duplicates(spark, shop_dir), expected_rows(rows)
    )
