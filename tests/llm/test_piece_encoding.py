"""Tests for the join-based lattice encoder against SentencePiece and exhaustive path search."""

import random
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from returnscope.llm import piece_encoding, queries
from returnscope.llm.vocabulary import Piece, PieceVocabulary, resolve_tokenizer_path
from returnscope.operators.frames import create_local_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.samples import documents, make_edge_case_rows


def stored(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.mark.parametrize("common_words", [0, 300, 10**6])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, vocabulary, processor, common_words
):
    rng = random.Random(common_words)
    alphabets = [[piece.text for piece in vocabulary.pieces], "aeln ", "=-* \n"]
    rows = [(n, "".join(rng.choices(alphabets[n % 3], k=60))) for n in range(300)]
    rows += [
        (n, f"x{char * n}y") for n in range(1, 50) for char in " .a"
    ] + make_edge_case_rows()
    encoded_df = piece_encoding.encode(documents(spark, rows), vocabulary, common_words)
    decoded_col = piece_encoding.decode(F.col("token_ids"), vocabulary)
    expected = [
        (n, stored(processor.encode(text or "")), text or "", "extra")
        for n, text in rows
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "token_ids", decoded_col.alias("back"), "word"),
        expected,
    )


def test_very_long_words_round_trip(spark, vocabulary):
    rows = [(1, "ab" * 20_000), (2, "яд" * 3_000)]
    encoded_df = piece_encoding.encode(documents(spark, rows), vocabulary)
    decoded_col = piece_encoding.decode(F.col("token_ids"), vocabulary).alias("back")
    assert_same_rows(encoded_df.select("doc_id", decoded_col), rows)


def test_token_ids_match_sentencepiece_for_long_character_runs(
    spark, vocabulary, processor
):
    letters = "".join(random.Random(0).choices("aeilnrst", k=9_000))
    texts = [
        letters,
        "=" * 5_001,
        "the" * 700,
        "яд" * 3_000,
        f"x{' ' * 2_100}y",
        "short words",
    ]
    encoded_df = piece_encoding.encode(
        documents(spark, list(enumerate(texts))), vocabulary
    )
    expected = [(n, stored(processor.encode(text))) for n, text in enumerate(texts)]
    assert_same_rows(encoded_df.select("doc_id", "token_ids"), expected)


@pytest.mark.parametrize("joined_bytes", [0, piece_encoding.MAX_WORD_BYTES])
def test_viterbi_finds_most_likely_unigram_segmentation(
    spark, monkeypatch, joined_bytes
):
    monkeypatch.setattr(piece_encoding, "MAX_WORD_BYTES", joined_bytes)
    rng = random.Random(0)
    texts = ["a", "b", "ab", "ba", "bb", "aab", "abab"]
    scores = {text: -rng.uniform(1, 6) for text in texts}
    pieces = tuple(Piece(text, 256 + n, scores[text]) for n, text in enumerate(texts))
    model = PieceVocabulary(pieces, (), first_byte_id=0)

    def best_score(word):
        splits = ((text, word[len(text) :]) for text in texts if word.startswith(text))
        return max(
            (scores[text] + best_score(suffix) for text, suffix in splits), default=0
        )

    words = ["".join(letters) for letters in product("ab", repeat=7)]
    counts_df = create_local_df(
        spark, [(word, 1) for word in [*words, "aéb"]], "word string, count long"
    )
    ids_by_word = {
        word: ids
        for word, _, ids in to_tuples(piece_encoding.segment_words(counts_df, model))
    }
    assert ids_by_word["aéb"] == [256, 0xC3, 0xA9, 257]
    for word in words:
        path = [texts[token_id - 256] for token_id in ids_by_word[word]]
        assert "".join(path) == word
        assert sum(map(scores.get, path)) == pytest.approx(best_score(word))


def test_decodes_control_ids_and_invalid_utf8(spark, vocabulary, processor):
    id_lists = [[], [1, 272, 2], [0, 1, 200, 2, 300], [243, 162, 155, 131, 28705]]
    df = create_local_df(spark, zip([*map(stored, id_lists), None]), "ids binary")
    decoded_df = df.select(
        piece_encoding.decode(F.col("ids"), vocabulary).alias("text")
    )
    assert_same_rows(decoded_df, zip([*map(processor.decode, id_lists), ""]))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert piece_encoding.encode(documents(spark, []), vocabulary).isEmpty()


def test_query_encodes_every_document(spark, shop_dir, sample_corpus, processor):
    ids_by_doc = sample_corpus.text.map(processor.encode)
    expected = [
        (doc_id, len(ids), stored(ids), True) for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(queries.sentencepiece_ids(spark, shop_dir), expected)


def test_word_count_limits_arrow_batch_size(spark, vocabulary, set_conf, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    set_conf({conf_key: 64 * 2**20})

    def interrupt_first_job(_df):
        raise InterruptedError(int(spark.conf.get(conf_key)))

    monkeypatch.setattr(piece_encoding, "store", interrupt_first_job)
    with pytest.raises(InterruptedError) as exc_info:
        piece_encoding.encode(documents(spark, [(1, "some words")]), vocabulary)
    assert exc_info.value.args[0] <= 4 * 2**20
