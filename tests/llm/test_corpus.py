"""Tests for sampling training data from a corpus with one heavily duplicated text."""

import numpy as np

from returnscope.llm.corpus import sample_labelled_examples
from returnscope.llm.language import LanguageIdentifier
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, prose

TEXTS = [prose(n, 6) for n in range(40)]


def make_corpus_with_duplicates(spark, num_duplicates):
    rows = [
        (n, text, "north", 1)
        for n, text in enumerate(TEXTS + TEXTS[:1] * num_duplicates)
    ]
    return documents(spark, rows, ", lang string, toxic int")


def test_duplicates_do_not_displace_distinct_texts_from_labelled_sample(spark):
    corpus_df = make_corpus_with_duplicates(spark, 2_000)
    examples_df = sample_labelled_examples(corpus_df, corpus_df, "toxic", per_class=40)
    assert_same_rows(examples_df, [(text, 1, 1.0) for text in TEXTS])


def test_duplicates_do_not_affect_language_identifier_training(spark, vocabulary):
    baseline_model, model_with_duplicates = (
        LanguageIdentifier.fit(
            make_corpus_with_duplicates(spark, n),
            vocabulary,
            per_language=40,
            iterations=1,
        )
        for n in (0, 2_000)
    )
    np.testing.assert_allclose(
        model_with_duplicates.log_probabilities, baseline_model.log_probabilities
    )
