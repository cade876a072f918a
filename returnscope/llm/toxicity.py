"""Toxicity scoring based on compression distance.

Two zstandard dictionaries are trained, one on toxic and one on non-toxic text. Every window of
a document is compressed with both, and the document is scored on the window where the toxic
dictionary saves the most bytes, so one insult in a long text is enough to flag it. Byte savings
are mapped to probabilities using thresholds calibrated on held-out examples. The same examples
are used to tune the minimum log-likelihood ratio per word, since words from underrepresented
languages have low ratios.

A raw word match saves only a few bytes, as do accidental syllable matches. Each word is therefore
replaced by its hash in both the windows and the dictionaries, so that only whole words match.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnscope.llm.batches import (
    BatchFunction,
    WordCache,
    TokenizedTexts,
    map_texts,
    lengths_to_offsets,
    utf8_bytes,
)
from returnscope.llm.corpus import TEXT, sample_labelled_examples, store
from returnscope.operators.skew import join_lookup
from returnscope.sources import outputs

# The most common words are appended to both dictionaries, so they favour neither class.
_COMMON_WORDS = 1_000
# A word is discriminative if it is at least this many times as common in one class as in the other.
_DISCRIMINATIVE_RATIO = 20
# Calibration selects the minimum log-likelihood ratio per word and the number of words each example
# may contribute. Even in a large vocabulary, no word reaches 15 by chance.
_EVIDENCE_CUT_OFFS = (0, 4, 6, 8, 10, 12, 15)
_TOP_WORDS_PER_EXAMPLE = (3, math.inf)
_CALIBRATION_FOLDS = 4
# Spacing between thresholds in bytes, about half of what one word saves. Finer thresholds would
# overfit to the word lengths in a few examples.
_THRESHOLD_BYTES = 12
# zstandard does not search for matches in the last bytes of its input.
_PADDING = bytes(24)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and the toxicity probability at each byte-savings threshold."""

    ordinary_dictionary: bytes
    toxic_dictionary: bytes
    window_words: int
    thresholds: tuple[float, ...] = (0.0,)
    probabilities: tuple[float, ...] = (0.0,)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        per_class: int = 10_000,
        window_words: int = 32,
        dictionary_words: int = 4_000,
    ) -> Self:
        """Fit on about ``per_class`` full texts from each class, or all if there are fewer.

        ``labels`` contains ``doc_id`` and the ``label`` column; null labels are ignored. Without
        toxic examples, every text scores 0.
        """
        examples = sample_labelled_examples(documents, labels, label, per_class)
        is_holdout = F.pmod(F.xxhash64(TEXT), F.lit(_CALIBRATION_FOLDS)) == 0
        candidates = _build_dictionaries(examples.where(~is_holdout), dictionary_words)
        models = [cls(*dictionaries, window_words) for dictionaries in candidates]
        calibrations = _calibrate(models, examples.where(is_holdout))
        best_index = _select_best_candidate(
            [_brier_score(steps) for steps in calibrations]
        )
        dictionaries = _build_dictionaries(examples, dictionary_words)[best_index]
        return cls(
            *dictionaries, window_words, *_interpolation_knots(calibrations[best_index])
        )

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. Nulls and texts without words count as 0 bytes saved."""

        def build_batch_fn() -> BatchFunction:
            scorer = _build_compression_scorer([self])
            return lambda texts: pa.array(
                np.interp(scorer(texts)[0], self.thresholds, self.probabilities)
            )

        return map_texts(text, build_batch_fn, "double")

    def keep_harmless(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the documents with a toxicity score below ``threshold``."""
        return documents.where(self.score(F.col(TEXT)) < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON."""
        payload = {
            "dictionaries": [
                self.ordinary_dictionary.hex(),
                self.toxic_dictionary.hex(),
            ],
            "window_words": self.window_words,
            "calibration": [self.thresholds, self.probabilities],
        }
        outputs.write_json(spark, payload, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        payload = outputs.read_json(spark, path)
        dictionaries = map(bytes.fromhex, payload["dictionaries"])
        return cls(
            *dictionaries, payload["window_words"], *map(tuple, payload["calibration"])
        )


def _build_compression_scorer(
    models: Sequence[ToxicityModel],
) -> Callable[[pa.Array], np.ndarray]:
    """Build a scorer that returns the most bytes the toxic dictionary saves on any window.

    The result has one value per model and text. Windows are shared across models, and each
    distinct dictionary is applied only once.
    """
    (window_words,) = {model.window_words for model in models}
    dictionary_pairs = [
        (model.ordinary_dictionary, model.toxic_dictionary) for model in models
    ]
    distinct_contents = {content for pair in dictionary_pairs for content in pair}
    digest_cache = WordCache(
        lambda words: pa.array(
            map(_word_digest, words.to_numpy(zero_copy_only=False)), pa.binary()
        )
    )

    def compute_max_savings(texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts.of_letters(texts)
        data, word_starts = utf8_bytes(digest_cache(words.distinct).take(words.codes))
        window_counts = -(-words.lengths // window_words)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        window_idx = (
            np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx]
        )
        bounds = [
            *word_starts[words.offsets[text_idx] + window_idx * window_words].tolist(),
            len(data),
        ]
        windows = [
            data[start:end].tobytes() + _PADDING for start, end in pairwise(bounds)
        ]
        sizes = {
            content: np.fromiter(
                map(len, map(_build_compressor(content).compress, windows)), np.int64
            )
            for content in distinct_contents
        }
        max_savings = np.zeros((len(models), len(texts)), np.int64)
        for model_savings, (ordinary, toxic) in zip(
            max_savings, dictionary_pairs, strict=True
        ):
            np.maximum.at(model_savings, text_idx, sizes[ordinary] - sizes[toxic])
        return max_savings

    return compute_max_savings


def _word_digest(word: str) -> bytes:
    encoded = word.encode()
    return xxhash.xxh128_digest(encoded) + xxhash.xxh64_digest(encoded)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    window_log = max(len(content).bit_length() + 1, 16)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        hash_log=window_log,
        chain_log=window_log,
        window_log=window_log,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _word_lists(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of_letters(texts)
    return pa.ListArray.from_arrays(words.offsets, words.distinct.take(words.codes))


def _build_dictionaries(examples: DataFrame, max_words: int) -> list[list[bytes]]:
    """Build the non-toxic and toxic dictionaries for each hyperparameter combination.

    zstandard's built-in trainer selects frequent content, and most of a toxic text is non-toxic.
    The dictionaries are instead built from the words that best predict each example's class.
    """
    class_sizes = dict(examples.groupBy("label").count().collect())
    words = F.array_distinct(
        map_texts(F.col(TEXT), lambda: _word_lists, "array<string>")
    )
    occurrences = examples.select(
        F.xxhash64(TEXT).alias("example"), "label", words.alias("words")
    ).select("example", "label", F.explode_outer("words").alias("word"))
    count_exprs = [F.count_if(F.col("label") == label) for label in (0, 1)]
    counts = store(
        occurrences.dropna()
        .groupBy("word")
        .agg(F.array(*count_exprs).alias("examples"))
    )
    common = counts.orderBy(F.array_min("examples").desc(), "word").limit(_COMMON_WORDS)
    discriminative = _find_discriminative_words(
        counts, [class_sizes.get(label, 0) for label in (0, 1)]
    )
    word_ranks = store(_rank_discriminative_words(occurrences, discriminative))

    shared = sorted(
        row.word for row in common.join(discriminative, "word", "left_anti").collect()
    )
    conditions = [
        F.col("explains"),
        *(F.col("place") <= top_n for top_n in _TOP_WORDS_PER_EXAMPLE),
    ]
    top_word_dfs = (
        word_ranks.where(condition & (F.col("label") == label))
        .orderBy(F.desc("evidence"), "word")
        .limit(max_words)
        for condition, label in product(conditions, (0, 1))
    )
    distinct_rows = set(reduce(DataFrame.union, top_word_dfs).collect())
    ranked_rows = sorted(distinct_rows, key=lambda row: (-row.evidence, row.word))

    def build_dictionary(label: int, top_n: float, cut_off: int) -> bytes:
        class_rows = (
            row for row in ranked_rows if row.label == label and row.place <= top_n
        )
        selected = [
            row.word for row in class_rows if row.evidence >= cut_off or row.explains
        ]
        return b"".join(map(_word_digest, selected[:max_words] + shared)) + _PADDING

    param_grid = product(_TOP_WORDS_PER_EXAMPLE, _EVIDENCE_CUT_OFFS)
    return [
        [build_dictionary(label, *params) for label in (0, 1)] for params in param_grid
    ]


def _find_discriminative_words(
    word_counts: DataFrame, class_sizes: list[int]
) -> DataFrame:
    """Return words that are far more common in one class, with their log-likelihood ratios."""
    counts = [F.col("examples")[label] for label in (0, 1)]
    priors = [(size + 1) / (sum(class_sizes) + 2) for size in class_sizes]
    rates = [count / prior for count, prior in zip(counts, priors, strict=True)]
    llr = sum(
        F.when(count > 0, count * F.log(rate / sum(counts))).otherwise(0.0)
        for count, rate in zip(counts, rates, strict=True)
    )
    is_discriminative = (
        F.greatest(*rates) >= _DISCRIMINATIVE_RATIO * F.least(*rates)
    ) & (sum(counts) > 1)
    label = (rates[1] > rates[0]).cast("int").alias("label")
    return word_counts.where(is_discriminative).select(
        "word", label, llr.alias("evidence")
    )


def _rank_discriminative_words(
    occurrences: DataFrame, discriminative: DataFrame
) -> DataFrame:
    """Return each word's best rank (``place``) within any example, by descending ``evidence``.

    A word ranked first in multiple toxic examples is flagged as ``explains``, however low its
    ``evidence``, since only the toxic label needs a word to account for it.
    """
    is_top_toxic_word = (F.col("place") == 1) & (F.col("label") == 1)
    rank_window = Window.partitionBy("example", "label").orderBy(
        F.desc("evidence"), "word"
    )
    return (
        join_lookup(occurrences, discriminative, "word", "label", how="inner")
        .withColumn("place", F.row_number().over(rank_window))
        .groupBy("word", "label", "evidence")
        .agg(
            F.min("place").alias("place"),
            (F.count_if(is_top_toxic_word) > 1).alias("explains"),
        )
    )


def _calibrate(
    models: Sequence[ToxicityModel], examples: DataFrame
) -> list[list[tuple]]:
    """Fit an isotonic regression of the example labels on byte savings for each model."""
    distinct_models = list(dict.fromkeys(models))

    def build_batch_fn() -> BatchFunction:
        scorer = _build_compression_scorer(distinct_models)
        return lambda texts: pa.array(scorer(texts).T.tolist())

    savings = map_texts(F.col(TEXT), build_batch_fn, "array<long>").alias("savings")
    scored = examples.select(savings, "label", "weight").select(
        F.posexplode_outer("savings").alias("model", "saving"), "label", "weight"
    )
    toxic_weight = F.sum(F.col("weight") * F.col("label"))
    threshold = F.col("saving") - F.col("saving") % _THRESHOLD_BYTES
    bin_weights = (
        scored.groupBy("model", threshold).agg(toxic_weight, F.sum("weight")).collect()
    )
    return [
        _fit_isotonic_steps(row[1:] for row in bin_weights if row.model == model_index)
        for model_index in map(distinct_models.index, models)
    ]


def _fit_isotonic_steps(bin_weights: Iterable[tuple]) -> list[tuple]:
    """Merge bins into steps of increasing toxicity rate using pool adjacent violators (PAVA).

    Each step is ``(min_saving, max_saving, toxic_weight, total_weight)``.
    """
    steps = []
    for min_saving, toxic, total in sorted(bin_weights):
        max_saving = min_saving + _THRESHOLD_BYTES - 1
        while steps and steps[-1][2] / steps[-1][3] >= toxic / total:
            min_saving, _, prev_toxic, prev_total = steps.pop()
            toxic = toxic + prev_toxic
            total = total + prev_total
        steps.append((min_saving, max_saving, toxic, total))
    return steps


def _brier_score(steps: Sequence[tuple]) -> float:
    """Compute the Brier score of the steps, rounded so that summation order cannot break ties."""
    weight = sum(total for *_, total in steps)
    return round(
        sum(toxic * (1 - toxic / total) / weight for *_, toxic, total in steps), 10
    )


def _select_best_candidate(errors: Sequence[float]) -> int:
    """Return the index of the ``_build_dictionaries`` candidate with the lowest error.

    Ties go to the fewest words per example, then to the second lowest of the tied cut-offs. A low
    cut-off keeps rare insults, but the lowest leaves no margin against spuriously correlated
    words, whose log-likelihood ratios grow when refitting on all examples.
    """
    tied = [index for index, error in enumerate(errors) if error == min(errors)]
    num_cut_offs = len(_EVIDENCE_CUT_OFFS)
    return max(
        index for index in tied[:2] if index // num_cut_offs == tied[0] // num_cut_offs
    )


def _interpolation_knots(
    steps: Sequence[tuple],
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Return the byte savings and probabilities to interpolate between."""
    knots = {
        edge: toxic / total for *edges, toxic, total in steps for edge in edges
    } or {0: 0.0}
    return tuple(knots), tuple(knots.values())
