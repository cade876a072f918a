"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features come from two token views: lowercased words and word shapes (``Hello,`` becomes ``Aa,``).
Shapes let the model detect all-caps text, symbol runs and repetition even for unseen words.
Training runs follow-the-regularised-leader (FTRL) updates on shards in parallel and averages
their states after each epoch. Scoring applies a sigmoid to the sparse dot product of a text's
features and the weights.
"""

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
    chain_hashes,
    hash_words,
    map_texts,
    slice_by_bytes,
)
from returnscope.llm.corpus import TEXT, sample_labelled_examples, releasing_shuffles
from returnscope.sources import outputs

_SHARD_EXAMPLES = 2_000
_SHARD_BYTES = 8 * 2**20
# A run of any of these character classes collapses to one symbol in the word shape.
_SHAPE_CLASSES = {
    r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
_TOKEN_VIEW_COUNT = 2
# The intercept, plus a one-hot encoding of the log2-bucketed word count.
_DENSE_SLOTS = 34


class SparseRows(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher for word and shape n-grams of length 1 to ``order``.

    Each combination of token view and n-gram length has its own block of ``2**bits`` slots.
    """

    order: int = 2
    bits: int = 18

    @property
    def width(self) -> int:
        """The total number of feature slots."""
        return _DENSE_SLOTS + (_TOKEN_VIEW_COUNT * self.order << self.bits)

    def vectors(
        self, texts: pa.Array, hash_fn: BatchFunction | None = None
    ) -> SparseRows:
        """Return the sparse feature vectors for ``texts``.

        N-gram values are square roots of relative frequencies, so each block has unit L2 norm.
        """
        words = TokenizedTexts.between_spaces(texts)
        hashes = (hash_fn or _hash_words_and_shapes)(words.distinct)
        word_hashes, shape_hashes = (
            field.to_numpy()[words.codes] for field in hashes.flatten()
        )
        row_ids = words.owners
        # Give a word a distinct shape hash when it repeats the previous word.
        shape_hashes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (
            row_ids[1:] == row_ids[:-1]
        )

        all_rows = np.arange(len(texts))
        ones = np.ones(len(texts))
        length_buckets = np.log2(words.lengths + 1).astype(np.int64)
        blocks = [
            (all_rows, np.zeros_like(all_rows), ones),
            (all_rows, 1 + length_buckets, ones),
        ]
        block_start = _DENSE_SLOTS
        for tokens in (word_hashes, shape_hashes):
            ngrams = np.zeros(len(tokens) + 1, np.uint64)
            for offset in range(self.order):
                ngrams = chain_hashes(ngrams[:-1], tokens[offset:])
                within_text = row_ids[offset:] == row_ids[: len(ngrams)]
                slots = (ngrams >> np.uint64(64 - self.bits)).astype(np.int64)
                keys = (row_ids[offset:] << self.bits | slots)[within_text]
                keys, counts = np.unique(keys, return_counts=True)
                rows = keys >> self.bits
                values = np.sqrt(counts / (words.lengths[rows] - offset))
                blocks.append((rows, block_start + (keys & (2**self.bits - 1)), values))
                block_start += 2**self.bits
        return SparseRows(*map(np.concatenate, zip(*blocks, strict=True)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates and L1/L2 regularisation.

    The state has two rows: the adjusted gradient sum (``z``) and the sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, sq_grad_sum = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )

    def step(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, sq_grad_sum = active_state = state[:, slots]
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_sq_grad_sum = sq_grad_sum + gradient**2
        sigma = (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / self.alpha
        state[:, slots] = z + gradient - sigma * weights, new_sq_grad_sum


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature slot."""

    hasher: NgramHasher
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        per_class: int = 10_000,
        epochs: int = 4,
        hasher: NgramHasher = NgramHasher(),
        optimiser: Ftrl = Ftrl(),
    ) -> Self:
        """Train on about ``per_class`` full texts per class, or all of them if there are fewer.

        ``labels`` must contain ``doc_id`` and the ``label`` column; null labels are ignored. The
        intercept is corrected for the class sampling rates. With no examples, every text
        scores 0.5.
        """
        examples = sample_labelled_examples(documents, labels, label, per_class)
        shard_fraction = F.greatest(
            F.lit(1 / _SHARD_EXAMPLES), F.octet_length(TEXT) / _SHARD_BYTES
        )
        class_stats = (
            examples.groupBy("label", "weight")
            .agg(F.sum(shard_fraction).alias("shards"))
            .collect()
        )
        num_shards = 1 + int(sum(row.shards for row in class_stats))
        state = np.zeros((2, hasher.width))
        for epoch in range(epochs):
            state += (
                _compute_epoch_delta(
                    examples, num_shards, epoch, state, hasher, optimiser
                )
                / num_shards
            )
        weights = optimiser.weights(state)
        weights[0] += sum(
            (2 * row.label - 1) * np.log(row.weight) for row in class_stats
        )
        return cls(hasher, weights)

    def score(self, text: Column) -> Column:
        """Return the probability that a text has label 1. Null is scored as an empty string."""

        def make_scorer() -> BatchFunction:
            hash_cache = WordCache(_hash_words_and_shapes)

            def score_batch(texts: pa.Array) -> pa.Array:
                rows, slots, values = self.hasher.vectors(texts, hash_cache)
                return pa.array(
                    _sigmoid(np.bincount(rows, self.weights[slots] * values))
                )

            return score_batch

        return map_texts(text, make_scorer, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the hasher settings and non-zero weights to ``path`` as JSON."""
        slots = np.flatnonzero(self.weights)
        payload = {
            "hasher": [self.hasher.order, self.hasher.bits],
            "slots": slots.tolist(),
            "weights": self.weights[slots].tolist(),
        }
        outputs.write_json(spark, payload, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        payload = outputs.read_json(spark, path)
        hasher = NgramHasher(*payload["hasher"])
        weights = np.zeros(hasher.width)
        weights[payload["slots"]] = payload["weights"]
        return cls(hasher, weights)


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _hash_words_and_shapes(words: pa.Array) -> pa.Array:
    """Return the hashes of each word's lowercase form and its shape."""
    shapes = words
    for pattern, symbol in _SHAPE_CLASSES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_words(shapes.dictionary)[shapes.indices.to_numpy()]
    return pa.StructArray.from_arrays(
        [hash_words(pc.utf8_lower(words)), shape_hashes], ["word", "shape"]
    )


def _compute_epoch_delta(
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    start: np.ndarray,
    hasher: NgramHasher,
    optimiser: Ftrl,
) -> np.ndarray:
    """Train each shard for one epoch from state ``start`` and return the summed state deltas.

    Shard assignment and example order are hash-based, so both are deterministic.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        texts = shard[TEXT].combine_chunks().cast(pa.string())
        labels = shard["label"].to_numpy()
        state = start.copy()
        for batch_slice in slice_by_bytes(texts):
            rows, slots, values = hasher.vectors(texts[batch_slice])
            indices_by_row = np.split(
                np.argsort(rows, kind="stable"), np.cumsum(np.bincount(rows))[:-1]
            )
            for indices, label in zip(indices_by_row, labels[batch_slice], strict=True):
                optimiser.step(state, slots[indices], values[indices], label)
        changed_slots = np.flatnonzero((state != start).any(axis=0))
        z_delta, sq_grad_delta = (state - start)[:, changed_slots]
        return pa.table(
            {"slot": changed_slots, "pull": z_delta, "squares": sq_grad_delta}
        )

    sort_key = F.xxhash64(TEXT, "label", F.lit(epoch))
    sharded = examples.withColumns(
        {"turn": sort_key, "shard": F.pmod(sort_key, F.lit(num_shards))}
    )
    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "slot long, pull double, squares double"
    )
    with releasing_shuffles(examples.sparkSession):
        slots, *sums = deltas.groupBy("slot").sum("pull", "squares").toArrow().columns
    total_delta = np.zeros_like(start)
    total_delta[:, slots.to_numpy()] = [column.to_numpy() for column in sums]
    return total_delta
