"""Tests for language identification against enumerated segmentations and on held-out texts."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnscope.llm import language, queries
from returnscope.llm.language import LanguageIdentifier
from tests.comparing import to_tuples
from tests.llm.samples import SYLLABLES, documents, make_edge_case_rows, prose

LANG_COLUMN_DDL = ", lang string"


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [(n, prose(n, 40, lang), lang) for lang in SYLLABLES for n in range(30)]
    rows += [(1, None, "ghost"), (2, "unlabelled", None), rows[0], (None, "", "east")]
    return LanguageIdentifier.fit(
        documents(spark, rows, LANG_COLUMN_DDL), vocabulary, per_language=20
    )


def predictions(spark, model, texts):
    predictions_df = documents(spark, list(enumerate(texts))).withColumn(
        "_", model.predict(F.col("text"))
    )
    return [
        row[1:] for row in sorted(to_tuples(predictions_df.select("doc_id", "_.*")))
    ]


def iter_segmentations(data, piece_ids):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in piece_ids:
            yield from (
                [piece_ids[data[:end]], *rest]
                for rest in iter_segmentations(data[end:], piece_ids)
            )


def test_score_matches_posterior_over_all_segmentations(spark, model):
    piece_ids = {surface: piece_id for piece_id, surface in enumerate(model.surfaces)}
    uniform = np.full(len(model.surfaces), 1 / len(model.surfaces))
    distributions = [*np.exp(model.log_probabilities), uniform]
    texts = ["a", "st", "Ez, ou", "ñaer", "漢 ein"]
    for text, (lang, score) in zip(
        texts, predictions(spark, model, texts), strict=True
    ):
        words = [f" {word}".encode() for word in text.lower().replace(",", "").split()]
        likelihoods = [
            math.prod(
                sum(probs[path].prod() for path in iter_segmentations(w, piece_ids))
                for w in words
            )
            for probs in distributions
        ]
        assert lang == model.languages[np.argmax(likelihoods[:-1])]
        assert score == pytest.approx(max(likelihoods[:-1]) / sum(likelihoods))


def test_single_em_iteration_matches_expected_piece_counts(spark, vocabulary):
    docs_df = documents(spark, [(1, "hello añ hello", "x")], LANG_COLUMN_DDL)
    fitted_model = LanguageIdentifier.fit(docs_df, vocabulary, iterations=1)
    piece_ids = {
        surface: piece_id for piece_id, surface in enumerate(vocabulary.surfaces)
    }
    piece_counts = np.full(len(vocabulary.surfaces), language._PRIOR_COUNT)
    for word, count in {" hello": 2, " añ": 1}.items():
        paths = list(iter_segmentations(word.encode(), piece_ids))
        likelihoods = np.array(
            [float(len(piece_counts)) ** -len(path) for path in paths]
        )
        for path, posterior in zip(paths, likelihoods / likelihoods.sum(), strict=True):
            np.add.at(piece_counts, path, count * posterior)
    np.testing.assert_allclose(
        np.exp(fitted_model.log_probabilities), [piece_counts / piece_counts.sum()]
    )


def test_reloaded_model_classifies_unseen_texts(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = LanguageIdentifier.load(spark, str(tmp_path))
    texts = [prose(100 + n, 8, lang) for lang in SYLLABLES for n in range(10)] + [
        "sch" * 300_000
    ]
    predicted_langs = [lang for lang, _ in predictions(spark, loaded_model, texts)]
    assert predicted_langs == [lang for lang in SYLLABLES for _ in range(10)] + ["east"]


def test_handles_edge_case_texts(spark, model):
    texts = [text for _, text in make_edge_case_rows()]
    for text, (lang, score) in zip(
        texts, predictions(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    texts = [prose(200), prose(201, 9, "east"), "Это совсем другой язык", "404", None]
    df = documents(spark, list(enumerate(texts)))
    assert to_tuples(model.keep_recognised(df)) == to_tuples(df)[:2]
    assert to_tuples(model.keep_recognised(df, wanted=["east"])) == to_tuples(df)[1:2]


def test_empty_training_set_predicts_undetermined_language(spark, vocabulary):
    empty_model = LanguageIdentifier.fit(
        documents(spark, [], LANG_COLUMN_DDL), vocabulary
    )
    assert predictions(spark, empty_model, ["some text", None]) == [("und", 0.0)] * 2
    assert predictions(spark, empty_model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, shop_dir, sample_corpus):
    result = (
        queries.language_predictions(spark, shop_dir)
        .toPandas()
        .join(sample_corpus, "doc_id")
    )
    assert list(result.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.95
