"""Tests for deleted interpolation against n-gram counts computed in plain Python."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnscope.llm import queries
from returnscope.llm.language_model import CountedCorpus, compute_perplexities
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.brute_force import split_words
from tests.llm.samples import documents, make_edge_case_rows, prose

ROWS = [
    (100 + n, f"{prose(n % 40, 12)} {prose(n, 25)}") for n in range(150)
] + make_edge_case_rows()
IS_TRAINING = "pmod(doc_id, 4) > 0"


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 > 0


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [" start"] * order + split_words(text) + [" end"]
    ends = range(order + 1, len(tokens) + 1)
    return [[tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends]


def count(texts, order):
    all_ngrams = [
        ngram
        for text in texts
        for token_ngrams in ngrams(text, order)
        for ngram in token_ngrams
    ]
    return Counter(all_ngrams), Counter(ngram[:-1] for ngram in all_ngrams)


def compute_token_estimates(text, order, counts, without_own):
    """Yield the interpolation bucket and per-order probability estimates for each token."""
    (ngram_counts, context_counts), (doc_ngram_counts, doc_context_counts) = (
        counts,
        count([text] * without_own, order),
    )
    uniform = 1 / (1 + sum(len(ngram) == 1 for ngram in ngram_counts))
    for token_ngrams in ngrams(text, order):
        bucket, estimates = 0, [uniform]
        for ngram in token_ngrams:
            context_count = context_counts[ngram[:-1]] - doc_context_counts[ngram[:-1]]
            estimates.append(
                (ngram_counts[ngram] - doc_ngram_counts[ngram]) / context_count
                if context_count
                else 0
            )
            bucket = (
                64 * len(ngram) + context_count.bit_length()
                if context_count
                else bucket
            )
        yield bucket, estimates


@pytest.fixture(scope="module", params=[1, 3])
def fitted(request, spark):
    corpus = CountedCorpus.of(
        documents(spark, ROWS), F.expr(IS_TRAINING), request.param
    )
    counts = count(
        [text for doc_id, text in ROWS if is_training_doc(doc_id)], request.param
    )
    return corpus, corpus.learn_weights(), counts


def test_scores_match_reference_interpolation(fitted):
    corpus, weights, (ngram_counts, context_counts) = fitted
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    assert (corpus.training_tokens, corpus.vocabulary_size) == (
        total_tokens,
        vocab_size,
    )
    expected = []
    for doc_id, text in ROWS:
        unigram_counts = [
            ngram_counts[token_ngrams[0]] for token_ngrams in ngrams(text, 1)
        ]
        base_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for c in unigram_counts
        )
        token_estimates = compute_token_estimates(
            text, corpus.order, (ngram_counts, context_counts), without_own=False
        )
        score = sum(
            math.log10(weights[bucket] @ estimates)
            for bucket, estimates in token_estimates
        )
        expected.append(
            (
                doc_id,
                is_training_doc(doc_id),
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                base_score,
                score,
            )
        )
    assert_same_rows(corpus.score(weights), expected)


def test_weights_maximise_leave_one_document_out_likelihood(fitted):
    corpus, weights, counts = fitted
    estimates_by_bucket = defaultdict(list)
    for text in (text for doc_id, text in ROWS if is_training_doc(doc_id)):
        for bucket, estimates in compute_token_estimates(
            text, corpus.order, counts, without_own=True
        ):
            estimates_by_bucket[bucket].append(estimates)
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    for bucket, estimates in estimates_by_bucket.items():
        order_mask = np.arange(corpus.order + 1) <= bucket // 64
        expected_weights = order_mask / order_mask.sum()
        for _ in range(100):
            weighted_probs = expected_weights * estimates
            soft_counts = order_mask + (
                weighted_probs / weighted_probs.sum(axis=1, keepdims=True)
            ).sum(axis=0)
            expected_weights = soft_counts / soft_counts.sum()
        np.testing.assert_allclose(weights[bucket], expected_weights, atol=0.02)


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained = CountedCorpus.of(documents(spark, [(1, "two words")]), F.lit(False))
    assert to_tuples(untrained.score(untrained.learn_weights())) == [
        (1, False, 3, 0, 0.0, 0.0)
    ]
    empty_corpus = CountedCorpus.of(documents(spark, []), F.lit(True))
    assert empty_corpus.score(empty_corpus.learn_weights()).isEmpty()


def test_query_beats_unigram_baseline_on_held_out_documents(spark, shop_dir):
    result = queries.language_model_scores(spark, shop_dir).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 1 for n in result.doc_id
    ]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_out_of_distribution_text_has_higher_perplexity(spark):
    reference_df = documents(spark, [(n, prose(n)) for n in range(200)]).select("text")
    rows = [
        (0, prose(500)),
        (0, prose(500)),
        (1, prose(500, language="south")),
        (2, None),
    ]
    result_df = compute_perplexities(documents(spark, rows), reference_df, order=2)
    in_domain, duplicate, out_of_domain, empty = sorted(result_df.collect())
    assert (
        in_domain == duplicate and in_domain.perplexity < out_of_domain.perplexity / 3
    )
    assert empty.n_tokens == 1 and empty.perplexity == pytest.approx(10**-empty.score)
