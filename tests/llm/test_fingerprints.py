"""Tests for SimHash fingerprints and the block-table search against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from returnscope.llm import fingerprints
from returnscope.llm.buckets import join_bucket_members
from returnscope.operators.frames import create_local_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.brute_force import hamming_distance, compute_simhash, to_signed_long
from tests.llm.samples import documents, make_edge_case_rows, prose


def expected_fingerprint(text):
    weighted_hashes = []
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ).items():
        weight = min(len(term), 15) * min(count.bit_length(), 4)
        weighted_hashes.append((xxhash.xxh64_intdigest(term.encode(), 42), weight))
    return compute_simhash(weighted_hashes)


def make_clustered_values():
    """Generate scattered fingerprints and a dense cluster that spans several tiles of its buckets."""
    rng = random.Random(1)
    centres = [0, -1, *(rng.getrandbits(64) for _ in range(20))]
    samples = [(rng.choice(centres), range(64)) for _ in range(200)] + [
        (7, range(0, 64, 6))
    ] * 500
    flip_masks = (
        sum(1 << n for n in rng.sample(bits, rng.randint(0, 4))) for _, bits in samples
    )
    return [
        to_signed_long(centre ^ mask)
        for (centre, _), mask in zip(samples, flip_masks, strict=True)
    ]


def test_fingerprints_match_weighted_simhash_without_python_udfs(spark, capsys):
    rows = [*make_edge_case_rows(), (0, "incomprehensibilities " * 40_000 + prose(5))]
    result_df = fingerprints.fingerprint_texts(
        documents(spark, rows), keep=["doc_id", "a.b"]
    )
    assert_same_rows(
        result_df,
        [(doc_id, "extra", expected_fingerprint(text)) for doc_id, text in rows],
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_similarity_decreases_as_texts_diverge(spark):
    words = prose(1, 400).split()
    replacements = prose(2, 400, "south").split()
    texts = [
        " ".join(replacements[:num_changed] + words[num_changed:])
        for num_changed in (0, 8, 200, 400)
    ]
    fingerprints_df = fingerprints.fingerprint_texts(
        documents(spark, [*enumerate(texts)])
    ).orderBy("doc_id")
    similarity = fingerprints.hamming_similarity(
        F.lit(fingerprints_df.first().fingerprint), F.col("fingerprint")
    )
    (same,), (near,), (half,), (far,) = to_tuples(fingerprints_df.select(similarity))
    assert 1 == same >= near > 0.85 > half > far


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (2, 3), (0, 1)])
def test_block_tables_find_exactly_the_pairs_within_the_radius(spark, radius, blocks):
    values = make_clustered_values()
    fingerprints_df = create_local_df(spark, zip([*values, None]), "fingerprint long")
    pairs = (
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
    )
    expected = [pair for pair in pairs if pair[2] <= radius]
    assert_same_rows(
        fingerprints.find_near_pairs(fingerprints_df, radius, blocks), expected
    )


def test_near_counts_include_duplicate_rows(spark, as_if_large):
    values = make_clustered_values()
    fingerprints_df = create_local_df(spark, zip([*values, None]), "fingerprint long")
    name_conflict_df = fingerprints_df.withColumns(
        {"copies": F.lit("x"), "n_near": F.lit("x")}
    )
    expected = [
        (v, "x", sum(hamming_distance(v, other) <= 3 for other in values) - 1)
        for v in values
    ]
    assert_same_rows(
        fingerprints.with_near_counts(name_conflict_df), [*expected, (None, "x", 0)]
    )


def test_large_bucket_is_split_into_small_tiles(spark):
    members_df = spark.range(1_000).selectExpr("0 AS bucket", "id AS member")
    tiles = to_tuples(
        join_bucket_members(spark.range(1).toDF("bucket"), members_df, tile_size=50)
    )
    assert sorted(member for _, members in tiles for member in members) == list(
        range(1_000)
    )
    assert max(len(members) for _, members in tiles) < 100


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    empty_df = fingerprints.fingerprint_texts(documents(spark, []))
    assert fingerprints.with_near_counts(empty_df).isEmpty()
    with pytest.raises(ValueError, match="more blocks"):
        fingerprints.find_near_pairs(empty_df, radius=4, blocks=4)
