"""Tests for packing against the tokenizer, exhaustive subset search and the minimum sequence count."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, compress, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from returnscope.llm import packing, queries
from returnscope.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.samples import documents, make_edge_case_rows


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, *chunk in sorted(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append(chunk)
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks, strict=True)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(spark, name):
    rows = [*make_edge_case_rows(), *((n, "it's " * 30 + "a " * n) for n in range(6))]
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(name), capacity=64
    )
    assert_same_rows(chunks_df, expected_pieces(rows, name, 64))


@pytest.mark.parametrize(
    "added", [[], ["ab"]], ids=["as published", "with an added word"]
)
def test_encoder_matches_tokenizer_on_mixed_characters(added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.add_tokens(added)
    # Synthetic, deliberately garbled texts for fuzzing the encoder.
    rng = random.Random(0)
    latin_chars = list(map(chr, range(400)))
    alphabets = [latin_chars, "abÀÉßíàÿ.,!? ", [*"aBİΣ'sé1.́\xa0 ", "<|endoftext|>"]]
    texts = ["".join(rng.choices(alphabets[n % 3], k=12)) for n in range(3_000)]
    encode = packing._build_encoder(tokenizer.to_str())
    for batch in (
        [""],
        ["12"],
        ["Word."],
        [f"{c} a{c} {c}a, a.{c}" for c in latin_chars],
        texts,
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encode(pa.array(batch)).to_pylist() == expected


def test_plain_words_bypass_fallback_encoder():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    fallback_words = []

    def encode_fallback(words):
        fallback_words.extend(words.to_pylist())
        return pa.array([[]] * len(words), pa.list_(pa.uint32()))

    packing._build_plain_word_encoder(tokenizer, encode_fallback)(
        pa.array(["Été,", "it's", "so", "4x"])
    )
    assert fallback_words == ["it's", "4x"]


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_packs_longest_remaining_chunk_with_minimum_slack(seed):
    remaining = Counter(random.Random(seed).choices(range(1, 31), k=11))
    for pattern, repeats in packing.minimum_slack_bins(dict(remaining), 30):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_masks = product((0, 1), repeat=len(others))
            subset_sums = (
                longest + sum(compress(others, mask)) for mask in subset_masks
            )
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            assert longest in pattern and pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_bin_packing_scales_to_large_chunk_counts():
    counts = {length: 10**12 // length for length in range(1, 513)}
    num_bins = sum(repeats for _, repeats in packing.minimum_slack_bins(counts, 512))
    assert (
        num_bins < 1.001 * sum(length * count for length, count in counts.items()) / 512
    )


def test_skewed_chunk_length_is_spread_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunks_df = spark.range(6_000).selectExpr(
        "IF(id % 3 > 0, 7, 1 + id % 100) length", "1 AS first"
    )
    packed_df = packing.pack_sequences(
        chunks_df.withColumn("offset", F.lit("stale")), capacity=100
    )
    total_tokens = sum(length for length, _ in to_tuples(chunks_df))
    assert count_gapless_sequences(packed_df, 100) <= 1.02 * total_tokens / 100
    assert_same_rows(packed_df.select("length", "first"), to_tuples(chunks_df))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in to_tuples(
            packed_df.select(F.spark_partition_id(), "offset")
        )
    )
    assert max(partition_sizes.values()) < 2_000


def test_sequences_contain_each_chunk_at_its_offset(spark):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_sequences(
        packing.tokenize_and_chunk(documents(spark, make_edge_case_rows()), path, 300),
        300,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.token_ids[4 * chunk.offset :].startswith(chunk.token_ids)
        assert chunk.offset in sequence.offsets


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(Exception, match="outside 1 to 8"):
        packing.pack_sequences(spark.range(8, 10).toDF("length"), capacity=8)


def test_query_uses_minimum_number_of_sequences(spark, shop_dir, sample_corpus):
    packed_df = queries.packed_pieces(spark, shop_dir)
    chunks = list(
        expected_pieces(sample_corpus.text.items(), queries.PACKING_TOKENIZER, 4096)
    )
    expected = [(*chunk, zlib.crc32(ids)) for *chunk, ids in chunks]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_gapless_sequences(packed_df, 4096) == math.ceil(
        sum(c[3] for c in chunks) / 4096
    )
