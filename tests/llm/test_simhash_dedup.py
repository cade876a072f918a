"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import pytest
import xxhash

from returnscope.llm import queries, simhash_dedup
from returnscope.llm.components import label_components
from returnscope.operators.frames import create_local_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.brute_force import (
    hamming_distance,
    compute_simhash,
    find_component_ids,
    to_signed_long,
    split_words,
)
from tests.llm.samples import documents, make_edge_case_rows, prose


def expected_groups(rows):
    fingerprints = []
    for _, text in rows:
        words = split_words(text)
        shingles = [
            words[start : start + 3]
            for start in range(max(len(words) - 2, bool(words)))
        ]
        hashes = (
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        )
        fingerprints.append(
            compute_simhash([(shingle_hash, 1) for shingle_hash in hashes])
        )
    ids = [doc_id for doc_id, _ in rows]
    groups = find_component_ids(
        ids, lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    )
    return list(zip(ids, fingerprints, groups, strict=True))


def make_near_duplicates():
    words = prose(9, 500).split()
    return [
        (500 + n, " ".join([*words[: 9 * n], "EDIT", *words[9 * n :]]))
        for n in range(30)
    ]


def test_groups_match_brute_force(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    expected = expected_groups(rows)
    assert len({group for *_, group in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    assert_same_rows(
        simhash_dedup.group_near_duplicates(documents(spark, rows)), expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark, as_if_large):
    rows = [
        (3, prose(1)),
        (2, prose(1).upper()),
        (2, prose(1).upper()),
        (None, prose(1)),
    ]
    rows += [
        (2, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
        (9, None),
        (8, " "),
        (10, ""),
    ]
    df = documents(spark, rows)
    deduplicated_df = simhash_dedup.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(deduplicated_df, [to_tuples(df)[index] for index in (1, 4, 5, 8)])


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_links_connect_fingerprints_within_hamming_radius(spark, monkeypatch, radius):
    rng, random_walk = random.Random(radius), [0]
    for _ in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        random_walk.append(to_signed_long(rng.choice(random_walk[-3:]) ^ flip_mask))
    values = sorted(set(random_walk))
    monkeypatch.setattr(simhash_dedup, "_CELL_VARIANTS", 4_000)
    fingerprints_df = create_local_df(spark, zip(values), "fingerprint long")
    links = set(
        map(
            frozenset,
            to_tuples(simhash_dedup.find_near_duplicate_links(fingerprints_df, radius)),
        )
    )
    assert all(hamming_distance(*link) <= radius for link in links)
    assert find_component_ids(
        values, lambda a, b: {values[a], values[b]} in links
    ) == find_component_ids(
        values, lambda a, b: hamming_distance(values[a], values[b]) <= radius
    )


def test_labels_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100), 100)
    links = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(200, 300)), (5, 5)]
    nodes_df = spark.range(302).selectExpr("id AS node", "-id AS first_id")
    components_df = label_components(
        nodes_df, create_local_df(spark, links, "a long, b long")
    )
    min_ids = dict.fromkeys(range(100), -99) | dict.fromkeys(range(200, 301), -300)
    assert_same_rows(
        components_df, [(node, -node, min_ids.get(node, -node)) for node in range(302)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_dedup.group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_formats_fingerprints_as_hex(spark, shop_dir, sample_corpus):
    groups = expected_groups(list(sample_corpus.text.items()))
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in groups
    ]
    assert_same_rows(queries.simhash_near_duplicates(spark, shop_dir), expected)
