"""Tests for the toxicity and quality classifiers on unseen texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from returnscope.llm import quality, queries
from returnscope.llm.corpus import sample_labelled_examples
from returnscope.llm.quality import Ftrl, NgramHasher, QualityModel
from returnscope.llm.toxicity import ToxicityModel
from returnscope.operators.frames import create_local_df
from tests.comparing import area_under_roc, to_tuples
from tests.llm.samples import documents, make_edge_case_rows, prose

# Synthetic insults.
INSULTS = ["snollygork", "Dunderblat", "frump!"]


def insulting(seed, length=80):
    words = prose(seed, length).split()
    words.insert(seed * 37 % length, INSULTS[seed % 3])
    return " ".join(words)


def junk(seed):
    """Generate low-quality text with all caps, excess separators or repeated words."""
    words = prose(seed, language="south" if seed > 999 else "north").split()
    repeated_text = " ".join(word for word in words[:6] for _ in range(10))
    return ["!! ".join(words).upper(), " | ".join(words), repeated_text][seed % 3]


def make_labelled_data(spark, label_col, negatives, positives):
    texts = negatives + positives
    labels = [(1_000 + n, int(n >= len(negatives))) for n in range(len(texts))]
    labels += [labels[0], (-20, 0), (-13, None), (None, 1), (999_999, 1), (1, 7)]
    rows = [(1_000 + n, text) for n, text in enumerate(texts)] + make_edge_case_rows()
    return documents(spark, rows), create_local_df(
        spark, labels, f"doc_id long, {label_col} int"
    )


def score_texts(spark, model, texts):
    scores_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score(F.col("text"))
    )
    return np.array([score for _, score in sorted(to_tuples(scores_df))])


@pytest.fixture(scope="module")
def toxicity(spark):
    non_toxic = [*map(prose, range(200))]
    toxic = [*map(insulting, range(200, 260))]
    return ToxicityModel.fit(*make_labelled_data(spark, "toxic", non_toxic, toxic))


@pytest.fixture(scope="module")
def goodness(spark):
    low_quality = [*map(junk, range(60))]
    high_quality = [*map(prose, range(60, 260))]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_SHARD_EXAMPLES", 100)
        return QualityModel.fit(
            *make_labelled_data(spark, "quality", low_quality, high_quality)
        )


def test_single_insult_at_any_position_scores_as_toxic(spark, toxicity):
    toxic = [
        *map(insulting, range(300, 330)),
        f"{prose(1, 50_000)} FRUMP",
        "snollygork",
    ]
    non_toxic = [
        *map(prose, range(330, 360)),
        prose(1, 50_000),
        "frumpet unsnollygork",
        None,
        "",
    ]
    assert score_texts(spark, toxicity, toxic).min() > 0.7
    assert score_texts(spark, toxicity, non_toxic).max() < 0.3
    df = documents(spark, [(1, toxic[0]), *make_edge_case_rows()])
    assert to_tuples(toxicity.keep_harmless(df)) == to_tuples(df)[1:]


def test_detects_common_and_rare_insults_across_languages(spark):
    # Synthetic insults. Each rare "south" insult occurs in five examples, next to a more common one.
    rare_insults = [
        f"zopenc{suffix}" for suffix in ("a", "e", "i", "o", "u", "as", "es", "os")
    ]
    non_toxic = [*map(prose, range(400)), *(prose(n, 8, "south") for n in range(60))]
    toxic = [*map(insulting, range(400, 460))]
    toxic += [
        f"{prose(n, 8, 'south')} mamerrok {rare_insults[n % 8]}" for n in range(40)
    ]
    model = ToxicityModel.fit(*make_labelled_data(spark, "toxic", non_toxic, toxic))
    for language, insults in {"north": INSULTS, "south": rare_insults}.items():
        negatives = [prose(n, 20, language) for n in range(500, 524)]
        positives = [
            f"{text} {insults[n % len(insults)]}" for n, text in enumerate(negatives)
        ]
        assert score_texts(spark, model, positives).min() >= 0.3, language
        assert score_texts(spark, model, negatives).max() < 0.3, language


def test_quality_model_generalises_to_unseen_words(spark, goodness):
    assert score_texts(spark, goodness, [*map(junk, range(1_000, 1_030))]).max() < 0.3
    assert (
        score_texts(spark, goodness, [prose(n, 60, "south") for n in range(30)]).min()
        > 0.7
    )


@pytest.mark.parametrize("name", ["toxicity", "goodness"])
def test_edge_case_scores_are_stable_across_reloads_and_batches(
    spark, request, tmp_path, name
):
    model = request.getfixturevalue(name)
    texts = [text for _, text in make_edge_case_rows()] + [insulting(1)]
    model.save(spark, str(tmp_path))
    scores = score_texts(spark, model, texts)
    loaded_model = type(model).load(spark, str(tmp_path))
    np.testing.assert_allclose(
        score_texts(spark, loaded_model, texts[::-1])[::-1], scores
    )
    assert ((scores >= 0) & (scores <= 1)).all()
    assert scores[0] == scores[1] == score_texts(spark, model, [None])[0]


@pytest.mark.parametrize(("kind", "score"), [(ToxicityModel, 0.0), (QualityModel, 0.5)])
def test_empty_training_set_gives_default_score(spark, kind, score):
    labels_df = create_local_df(spark, [], "doc_id long, toxic int, quality int")
    model = kind.fit(documents(spark, []), labels_df)
    assert list(score_texts(spark, model, ["any text", None])) == [score, score]
    assert not len(score_texts(spark, model, []))


def test_sample_size_is_bounded_per_class(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id doc_id", "string(id) text", "int(id < 20) rare"
    )
    examples_df = sample_labelled_examples(docs_df, docs_df, "rare", per_class=100)
    class_counts = Counter(to_tuples(examples_df.select("label", "weight")))
    assert class_counts[1, 1.0] == 20 and 60 < class_counts[0, 49.8] < 140


def test_each_ngram_type_has_unit_norm():
    rows, slots, values = NgramHasher().vectors(
        pa.array(["to be or not TO be", "", "one"])
    )
    assert np.bincount(rows, values**2) == pytest.approx([2 + 4, 2, 2 + 2])
    is_word = (
        (rows == 0)
        & (slots >= quality._DENSE_SLOTS)
        & (slots < quality._DENSE_SLOTS + 2**18)
    )
    assert sorted(6 * values[is_word] ** 2) == pytest.approx([1, 1, 2, 2])


def test_unregularised_ftrl_matches_adagrad():
    optimiser = Ftrl(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_grad_sum = np.zeros(4)
    for features in rng.normal(size=(50, 4)):
        label = int(features[0] > 0)
        optimiser.step(state, np.arange(4), features, label)
        gradient = (1 / (1 + math.exp(-weights @ features)) - label) * features
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    np.testing.assert_allclose(optimiser.weights(state), weights)
    assert list(Ftrl(l1=5.0).weights(state) != 0) == [True, False, False, False]


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)],
)
def test_queries_do_not_train_on_held_out_labels(
    spark, shop_dir, sample_corpus, tmp_path, query, label, threshold
):
    corpus = sample_corpus.reset_index()
    held_out = corpus.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    corpus[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet")
    flipped = corpus.assign(**{label: corpus[label].mask(held_out, 1 - corpus[label])})
    flipped[["doc_id", label]].to_parquet(tmp_path / "labels.parquet")

    result, flipped_result = (
        query(spark, d).orderBy("doc_id").toPandas() for d in (shop_dir, str(tmp_path))
    )
    np.testing.assert_allclose(result.score, flipped_result.score)
    assert list(result.held_out) == list(held_out)
    assert list(result.predicted) == list(result.score >= threshold)
    assert area_under_roc(corpus[label], result.score) > 0.75
