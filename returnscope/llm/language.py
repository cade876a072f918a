"""Language identification using unigram models marginalised over all segmentations.

Each language has its own distribution over a fixed vocabulary of subword pieces. The likelihood
of a word is the sum over all its segmentations, computed with the forward algorithm.
Training uses expectation-maximisation (EM) over word counts, with one Spark job per iteration.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm.batches import (
    BatchFunction,
    WordCache,
    TokenizedTexts,
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
    utf8_bytes,
)
from returnscope.llm.corpus import TEXT, stratified_sample, store
from returnscope.llm.vocabulary import PieceVocabulary
from returnscope.sources import outputs

UNDETERMINED = "und"

# Labels with higher cardinality are unlikely to be languages, and the models would not fit in a task.
_MAX_LANGUAGES = 500
# Additive smoothing pseudocount for every piece in every language.
_PRIOR_COUNT = 0.05
# Number of forward-algorithm cells that a task holds in memory at once.
_LATTICE_CELLS = 2**18
_MAX_WORD_LETTERS = 4096


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a log-probability for each language (rows) and piece (columns)."""

    languages: tuple[str, ...]
    surfaces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary: PieceVocabulary,
        label_col: str = "lang",
        per_language: int = 5_000,
        iterations: int = 3,
    ) -> Self:
        """Train on about ``per_language`` full texts per language, or all if there are fewer.

        Rows with a null label or text are dropped, and texts are deduplicated within each label.
        """
        labelled = documents.select(F.col(label_col).alias("label"), TEXT).dropna()
        sample = (
            stratified_sample(labelled, TEXT, per_language)
            .select("label", TEXT)
            .distinct()
        )
        partial_counts = sample.mapInArrow(
            _count_words, "label string, word string, count long"
        )
        counts = store(
            partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))
        )
        label_rows = (
            counts.select("label").distinct().limit(_MAX_LANGUAGES + 1).collect()
        )
        if len(label_rows) > _MAX_LANGUAGES:
            raise ValueError(
                f"{label_col} has more than {_MAX_LANGUAGES} different values"
            )
        languages = tuple(sorted(row.label for row in label_rows))
        initial_counts = np.zeros((len(languages), len(vocabulary.surfaces)))
        model = cls(languages, vocabulary.surfaces, _log_shares(initial_counts))
        for _ in range(iterations):
            model = cls(
                languages, model.surfaces, _log_shares(model._expected_pieces(counts))
            )
        return model

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its posterior, ``score``.

        The posterior includes a uniform background model, so text in an unknown script scores
        near 0. Returns ``und`` and 0 if the text is null or has no letters, or if the model has
        no languages. Sequences of more than 4,096 letters are split into multiple words.
        """
        return map_texts(text, self._predictor, "lang_pred string, score double")

    def keep_recognised(
        self,
        documents: DataFrame,
        min_score: float = 0.5,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to documents classified as a ``wanted`` language with at least ``min_score``.

        ``wanted`` defaults to all languages in the model.
        """

        def is_accepted(prediction: Column) -> Column:
            accepted = list(self.languages if wanted is None else wanted)
            return prediction["lang_pred"].isin(accepted) & (
                prediction["score"] >= min_score
            )

        return documents.where(
            F.exists(F.array(self.predict(F.col(TEXT))), is_accepted)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path`` as JSON."""
        payload = {
            "languages": self.languages,
            "surfaces": [surface.hex() for surface in self.surfaces],
            "log_probabilities": self.log_probabilities.tolist(),
        }
        outputs.write_json(spark, payload, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        payload = outputs.read_json(spark, path)
        surfaces = tuple(map(bytes.fromhex, payload["surfaces"]))
        log_probabilities = np.reshape(
            payload["log_probabilities"], (-1, len(surfaces))
        )
        return cls(tuple(payload["languages"]), surfaces, log_probabilities)

    def _expected_pieces(self, word_counts: DataFrame) -> np.ndarray:
        """Compute expected piece counts per language over all word segmentations (the E-step)."""

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = _Trie.of(self.surfaces)
            expected = np.zeros_like(self.log_probabilities)
            for batch in batches:
                for i, language in enumerate(self.languages):
                    group = batch.filter(pc.equal(batch["label"], language))
                    words = group["word"].cast(pa.string())
                    counts = group["count"].to_numpy()
                    for chunk in slice_by_bytes(words, _LATTICE_CELLS):
                        lattice = _Lattice(words[chunk], trie)
                        expected[i] += lattice.piece_uses(
                            self.log_probabilities[i], counts[chunk]
                        )
            indices = np.flatnonzero(expected)
            yield pa.record_batch({"slot": indices, "uses": expected.ravel()[indices]})

        partial_counts = word_counts.mapInArrow(run_e_step, "slot long, uses double")
        totals = (
            partial_counts.groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
        )
        expected = np.zeros(self.log_probabilities.size)
        expected[totals["slot"].to_numpy()] = totals["uses"].to_numpy()
        return expected.reshape(self.log_probabilities.shape)

    def _predictor(self) -> BatchFunction:
        trie = _Trie.of(self.surfaces)
        models = np.vstack(
            [self.log_probabilities, _log_shares(np.zeros(len(self.surfaces)))]
        )
        labels = pa.array([*self.languages, UNDETERMINED])

        def compute_log_likelihoods(words: pa.Array) -> pa.Array:
            scores = np.empty((len(words), len(models)))
            for chunk in slice_by_bytes(words, _LATTICE_CELLS):
                lattice = _Lattice(words[chunk], trie)
                scores[chunk] = np.transpose(
                    [lattice.log_likelihoods(model) for model in models]
                )
            return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(models))

        word_cache = WordCache(compute_log_likelihoods)

        def predict(texts: pa.Array) -> pa.Array:
            words = _words(texts)
            by_word = (
                word_cache(words.distinct).flatten().to_numpy().reshape(-1, len(models))
            )
            text_ids = words.owners
            totals = np.array(
                [np.bincount(text_ids, m[words.codes], len(texts)) for m in by_word.T]
            )
            posteriors = np.exp(totals - totals.max(axis=0))
            posteriors /= posteriors.sum(axis=0)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            # Reuse the last row for ``und``, predicted only if there are no letters or no languages.
            best = np.vstack(
                [totals[:-1], np.where(has_letter, -np.inf, np.inf)]
            ).argmax(axis=0)
            posteriors[-1] = 0
            score = posteriors[best, np.arange(len(texts))]
            return pa.StructArray.from_arrays(
                [labels.take(best), score], ["lang_pred", "score"]
            )

        return predict


def _log_shares(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PRIOR_COUNT
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into letter sequences, splitting long ones as the lattice takes a step per byte."""
    words = TokenizedTexts.of_letters(texts)
    if not pc.any(
        pc.greater(pc.utf8_length(words.distinct), _MAX_WORD_LETTERS)
    ).as_py():
        return words
    pattern = re.compile(rf"[^\W\d_]{{{_MAX_WORD_LETTERS}}}")
    return TokenizedTexts.of_letters(
        pa.array([pattern.sub(r"\g<0> ", text) for text in texts.to_pylist()])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in pc.unique(batch["label"]):
            texts = (
                batch[TEXT].filter(pc.equal(batch["label"], label)).cast(pa.string())
            )
            for chunk in slice_by_bytes(texts):
                words = _words(texts[chunk])
                labels = pa.repeat(label, len(words.distinct))
                counts = np.bincount(words.codes)
                yield pa.record_batch(
                    {"label": labels, "word": words.distinct, "count": counts}
                )


class _Trie(NamedTuple):
    """Byte-level trie of vocabulary pieces. State 0 is the root and has no incoming transitions."""

    first_child: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, surfaces: Sequence[bytes]) -> Self:
        states = {b"": 0}
        for surface in surfaces:
            for end in range(1, len(surface) + 1):
                states.setdefault(surface[:end], len(states))
        prefixes = list(states)[1:]
        parents, rows = np.unique(
            [states[p[:-1]] for p in prefixes], return_inverse=True
        )
        # Leaf states share the empty last row of the transition table.
        children = np.zeros((len(parents) + 1, 256), np.min_scalar_type(len(states)))
        children[rows, [prefix[-1] for prefix in prefixes]] = np.arange(1, len(states))
        first_child = np.full(len(states), 256 * len(parents))
        first_child[parents] = 256 * np.arange(len(parents))
        piece_at = np.full(len(states), -1)
        piece_at[[states[surface] for surface in surfaces]] = np.arange(len(surfaces))
        return cls(first_child, children.ravel(), piece_at)


class _Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space.

    Processing is vectorised across words, one byte per step. Words are sorted by descending
    length, so the active words at any step form a prefix. A cell is a (word, byte offset) pair.
    """

    def __init__(self, words: pa.Array, trie: _Trie):
        data, offsets = utf8_bytes(pc.binary_join_element_wise("", words, " "))
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._first_cell = lengths_to_offsets(active_counts)
        self._last_cells = self._first_cell[lengths] + np.argsort(order)
        # The word indices, start cells and ids of the pieces that end at each step.
        self._steps = []
        starts = offsets[order]
        word = origin = state = np.empty(0, np.int64)
        for step, count in enumerate(active_counts[1:]):
            is_active = word < count
            active_words = np.arange(count)
            word = np.concatenate([word[is_active], active_words])
            origin = np.concatenate(
                [origin[is_active], self._first_cell[step] + active_words]
            )
            state = np.concatenate([state[is_active], np.zeros(count, np.int64)])
            state = trie.children[
                trie.first_child[state] + data[starts[:count] + step][word]
            ]
            matched = np.flatnonzero(state)
            word = word[matched]
            origin = origin[matched]
            state = state[matched]
            piece = trie.piece_at[state]
            terminals = np.flatnonzero(piece >= 0)
            self._steps.append((word[terminals], origin[terminals], piece[terminals]))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all segmentations."""
        return self._forward(log_probabilities)[self._last_cells]

    def piece_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        forward = self._forward(log_probabilities)
        flow = np.zeros_like(forward)
        flow[self._last_cells] = word_counts
        expected_counts = np.zeros_like(log_probabilities)
        for step, (word, origin, piece) in reversed(list(enumerate(self._steps))):
            end = self._first_cell[step + 1] + word
            edge_flow = flow[end] * np.exp(
                forward[origin] + log_probabilities[piece] - forward[end]
            )
            flow[origin] += edge_flow
            np.add.at(expected_counts, piece, edge_flow)
        return expected_counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._first_cell[-1])
        for step, (word, origin, piece) in enumerate(self._steps):
            previous_start, start, end = self._first_cell[step : step + 3]
            # Rescale by the previous cell to avoid underflow on long words.
            scale = forward[previous_start : previous_start + end - start]
            path_probabilities = np.exp(
                forward[origin] + log_probabilities[piece] - scale[word]
            )
            forward[start:end] = scale + np.log(np.bincount(word, path_probabilities))
        return forward
