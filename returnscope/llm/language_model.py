"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates of every order. Mixture weights are bucketed by the longest context seen in training
and its frequency. They are fitted by expectation-maximisation (EM) on leave-one-out counts, which
exclude each training document in turn.

The counts of a large corpus do not fit on one machine, and one row per token would make shuffles
many times the size of the text. The corpus is therefore split into blocks. Each block sends its
distinct n-gram hashes and local counts to the shards that own them. Each shard sums the counts and
returns the totals in request order. Even a frequent n-gram is requested only once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.batches import (
    TokenizedTexts,
    chain_hashes,
    hash_words,
    lengths_to_offsets,
    run_starts,
    slice_by_bytes,
)
from returnscope.llm.corpus import ID, TEXT, releasing_shuffles, store, text_or_empty

# End-of-text token. It cannot collide with a word because words contain no whitespace.
_END_TOKEN = " "
_SHARD_TOKENS = 2**20
_MAX_ORDER = 6
# Context counts are bucketed by bit length.
_MAGNITUDES = 64
# When fitting weights, events are grouped if their estimates agree within a factor of two.
# For grouping, estimates are clipped at this many halvings below the event's highest estimate.
_HALVINGS = 12


def compute_perplexities(
    documents: DataFrame, reference_df: DataFrame, order: int = 3
) -> DataFrame:
    """Return each document's ``n_tokens``, ``score`` and ``perplexity``.

    The model is trained on ``reference_df``, which only needs a ``text`` column. High perplexity
    indicates text unlike the reference corpus. Null text is treated as empty, and duplicate rows
    are preserved. If the reference corpus is empty, every perplexity is 1.
    """
    training_df = reference_df.select(TEXT, F.lit(True).alias("is_trusted"))
    combined_df = documents.select(ID, TEXT).unionByName(
        training_df, allowMissingColumns=True
    )
    corpus = CountedCorpus.of(combined_df, F.col("is_trusted"), order)
    scored_df = corpus.score(corpus.learn_weights()).where(~F.col("training"))
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scored_df.select(ID, "n_tokens", "score", perplexity.alias("perplexity"))


@dataclass(frozen=True)
class CountedCorpus:
    """Documents together with the training counts of all their n-grams.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text
    is treated as empty, and duplicate rows each count. N-grams are identified by 64-bit hashes.
    """

    order: int
    training_documents: int
    training_tokens: int
    vocabulary_size: int
    _blocks: DataFrame
    _answers: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, is_training: Column, order: int = 3) -> Self:
        """Count n-grams up to ``order`` in the documents where ``is_training`` is true."""
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {_MAX_ORDER}")
        training = F.coalesce(is_training, F.lit(False)).alias("training")
        texts_df = documents.select(ID, training, text_or_empty().alias(TEXT))
        id_type = texts_df.schema[ID].dataType.simpleString()
        blocks_df = texts_df.mapInArrow(
            _encode_blocks,
            f"ids array<{id_type}>, training array<boolean>, lengths array<long>, "
            "words binary, codes binary",
        )
        blocks_df = store(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        lengths_df = blocks_df.select(F.inline(F.arrays_zip("training", "lengths")))
        training_documents, training_tokens, total_tokens = lengths_df.selectExpr(
            "count_if(training)", "sum(lengths) FILTER (WHERE training)", "sum(lengths)"
        ).first()
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_shards = max(parallelism, (total_tokens or 0) // _SHARD_TOKENS)
        counts_by_order = [
            store(_lookup_ngram_counts(blocks_df, n, num_shards))
            for n in range(1, order + 1)
        ]
        vocabulary_size = counts_by_order[0].agg(F.sum("first_seen")).first()[0] or 0
        counts_df = reduce(DataFrame.union, counts_by_order)
        return cls(
            order,
            training_documents,
            training_tokens or 0,
            vocabulary_size,
            blocks_df,
            counts_df,
        )

    def learn_weights(self, iterations: int = 100) -> np.ndarray:
        """Fit per-bucket mixture weights for the uniform distribution and each n-gram order."""
        order, totals = self.order, self._totals
        estimate_cols = [f"estimate_{n}" for n in range(order + 1)]

        def aggregate_events(
            block: "_Block", counts: list[np.ndarray], doc_counts: list[np.ndarray]
        ) -> pa.Table:
            buckets, estimates = totals.estimates(block, counts, doc_counts)
            is_held_out = block.training[block.owners]
            buckets, estimates = buckets[is_held_out], estimates.compress(
                is_held_out, axis=1
            )
            estimates /= estimates.max(axis=0)
            cells = buckets
            for ratio in estimates:
                exponent = np.frexp(np.maximum(ratio, 0.5**_HALVINGS))[1]
                cells = cells * (_HALVINGS + 1) + (1 - exponent)
            encoded_cells = pa.array(cells).dictionary_encode()
            cell_indices = encoded_cells.indices.to_numpy()
            sums = {
                name: np.bincount(cell_indices, e).astype(float)
                for name, e in zip(estimate_cols, estimates)
            }
            return pa.table(
                {
                    "cell": encoded_cells.dictionary,
                    "events": np.bincount(cell_indices),
                    **sums,
                }
            )

        schema = ", ".join(
            ["cell long, events long", *(f"{name} double" for name in estimate_cols)]
        )
        partial_sums_df = self._map_blocks(aggregate_events, schema, with_own=True)
        with releasing_shuffles(partial_sums_df.sparkSession):
            table = (
                partial_sums_df.groupBy("cell")
                .sum("events", *estimate_cols)
                .toArrow()
                .sort_by("cell")
            )
        cells, event_counts, *sums = (column.to_numpy() for column in table.columns)
        buckets = cells // (_HALVINGS + 1) ** (order + 1)
        return _maximise_likelihood(
            buckets, event_counts, np.array(sums) / event_counts, iterations
        )

    def score(self, weights: np.ndarray) -> DataFrame:
        """Return one row per document, with the log10 probability of its text as ``score``.

        ``n_known`` is how many of its ``n_tokens`` occur in training. ``base_score`` is the log10
        probability under an add-half smoothed unigram baseline. All out-of-vocabulary words share
        one slot of the uniform distribution, so both scores are 0 without training data.
        """
        totals = self._totals

        def score_block(
            block: "_Block", counts: list[np.ndarray], _: list[np.ndarray]
        ) -> pa.Table:
            buckets, estimates = totals.estimates(block, counts)
            mixture_probs = sum(
                weight[buckets] * e for weight, e in zip(weights.T, estimates)
            )
            baseline_probs = (counts[0] + 0.5) / (
                totals.tokens + 0.5 * (totals.vocabulary + 1)
            )
            return pa.table(
                {
                    ID: block.ids,
                    "training": block.training,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(
                        counts[0] > 0, block.starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        np.log10(baseline_probs), block.starts
                    ),
                    "score": np.add.reduceat(np.log10(mixture_probs), block.starts),
                }
            )

        id_type = self._blocks.schema["ids"].dataType.elementType.simpleString()
        return self._map_blocks(
            score_block,
            f"{ID} {id_type}, training boolean, n_tokens long, n_known long, "
            "base_score double, score double",
        )

    @property
    def _totals(self) -> "_Totals":
        return _Totals(
            self.training_documents, self.training_tokens, self.vocabulary_size
        )

    def _map_blocks(
        self, func: Callable, schema: str, with_own: bool = False
    ) -> DataFrame:
        """Call ``func`` with each block and its per-token n-gram counts for every order.

        If ``with_own`` is true, also pass each n-gram's count within its own document.
        """
        order = self.order

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = _Block.read(block_table, 0)
            responses = responses.sort_by("shard")
            counts, doc_counts = [], []
            for n, hashes in enumerate(islice(block.ngram_hashes(), order), 1):
                packed = (
                    responses["counts"].filter(pc.equal(responses["n"], n)).to_pylist()
                )
                totals = np.concatenate([_unpack(chunk) for chunk in packed]).astype(
                    np.int64
                )
                groups = _HashGroups(hashes)
                counts.append(groups.spread(totals))
                if with_own:
                    doc_counts.append(groups.sizes_within(block.owners))
            return func(block, counts, doc_counts)

        cogrouped = self._blocks.groupBy("block").cogroup(
            self._answers.groupBy("block")
        )
        return cogrouped.applyInArrow(process_block, schema)


@dataclass(frozen=True)
class _Totals:
    documents: int
    tokens: int
    vocabulary: int

    def estimates(
        self,
        block: "_Block",
        counts: list[np.ndarray],
        doc_counts: list[np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and per-order estimates, excluding ``doc_counts`` if given."""
        context_counts = np.full(len(block.hashes), self.tokens)
        num_documents = self.documents
        if doc_counts:
            counts = [
                total - doc_count
                for total, doc_count in zip(counts, doc_counts, strict=True)
            ]
            context_counts = context_counts - block.lengths[block.owners]
            num_documents = num_documents - 1
        buckets = np.zeros(len(context_counts), np.int64)
        estimates = np.zeros((len(counts) + 1, len(context_counts)))
        estimates[0] = 1 / (self.vocabulary + 1)
        for n, count in enumerate(counts, 1):
            is_seen = context_counts > 0
            np.divide(count, context_counts, out=estimates[n], where=is_seen)
            np.copyto(
                buckets, n * _MAGNITUDES + np.frexp(context_counts)[1], where=is_seen
            )
            # Each n-gram is the next token's context. The first token's context is start-of-text.
            context_counts = np.roll(count, 1)
            context_counts[block.starts] = num_documents
        return buckets, estimates


def _maximise_likelihood(
    buckets: np.ndarray,
    event_counts: np.ndarray,
    estimates: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Fit mixture weights with EM, adding a pseudocount of 1 to each order a bucket can use."""
    num_components = len(estimates)
    bucket_orders = np.arange(num_components * _MAGNITUDES) // _MAGNITUDES
    is_usable = np.arange(num_components)[:, None] <= bucket_orders
    weights = is_usable / is_usable.sum(axis=0)
    for _ in range(iterations):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= event_counts / responsibilities.sum(axis=0)
        expected_counts = is_usable + np.array(
            [np.bincount(buckets, r, len(bucket_orders)) for r in responsibilities]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights.T


@dataclass(frozen=True)
class _Block:
    """A batch of documents and their token hashes, in token order."""

    ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int) -> Self:
        training = table["training"][row].values.to_numpy(zero_copy_only=False)
        lengths = table["lengths"][row].values.to_numpy()
        hashes = _unpack(table["words"][row].as_py())[
            _unpack(table["codes"][row].as_py())
        ]
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        return cls(
            table["ids"][row].values, training, lengths, starts, doc_indices, hashes
        )

    def ngram_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2, ..."""
        hashes = self.hashes
        while True:
            yield hashes
            context_hashes = np.roll(hashes, 1)
            context_hashes[self.starts] = 0
            hashes = chain_hashes(context_hashes, self.hashes)


class _HashGroups:
    """Sort-based grouping of equal hashes."""

    def __init__(self, hashes: np.ndarray):
        # np.sort is several times faster than np.argsort, so presort with the index packed into
        # the low bits. The exact, stable argsort then runs cheaply on nearly sorted input.
        index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        sort_keys = np.sort(
            hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        )
        approx_order = (sort_keys & index_mask).astype(np.intp)
        nearly_sorted = hashes[approx_order]
        exact_order = np.argsort(nearly_sorted, kind="stable")
        self._order = approx_order[exact_order]
        sorted_hashes = nearly_sorted[exact_order]
        self._opens = run_starts(sorted_hashes)
        self.distinct = sorted_hashes[self._opens]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` for each distinct hash."""
        return np.add.reduceat(
            values[self._order], np.flatnonzero(self._opens), dtype=np.uint64
        )

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Map each group's value back to the original positions of its hashes."""
        return self._spread(group_values, self._opens)

    def sizes_within(self, doc_indices: np.ndarray) -> np.ndarray:
        """Count each hash's occurrences in its document. ``doc_indices`` must be ascending."""
        is_group_start = self._opens | run_starts(doc_indices[self._order])
        return self._spread(
            np.diff(np.flatnonzero(is_group_start), append=len(is_group_start)),
            is_group_start,
        )

    def _spread(
        self, group_values: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        result = np.empty(len(is_group_start), group_values.dtype)
        result[self._order] = group_values[np.cumsum(is_group_start) - 1]
        return result


def _pack(numbers: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    byte_width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<u8").ravel()


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_list_array(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in batches:
        texts = batch[TEXT].cast(pa.string())
        for chunk in slice_by_bytes(texts):
            words = TokenizedTexts.between_spaces(pc.ascii_lower(texts[chunk]))
            hashes = hash_words(
                pa.concat_arrays([pa.array([_END_TOKEN]), words.distinct])
            )
            yield pa.record_batch(
                {
                    "ids": to_list_array(batch[ID][chunk]),
                    "training": to_list_array(batch["training"][chunk]),
                    "lengths": to_list_array(pa.array(words.lengths + 1)),
                    "words": [_pack(hashes)],
                    "codes": [_pack(np.insert(words.codes + 1, words.offsets[1:], 0))],
                }
            )


def _lookup_ngram_counts(blocks_df: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Return the training counts of each block's distinct n-grams, one row per block and shard.

    ``first_seen`` sums to the number of distinct n-grams in training.
    """
    # The high bits of a hash are its shard key, so only the remaining bits are sent.
    shard_bits = np.uint64(max(num_shards - 1, 1).bit_length())

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block.read(batch, row)
                groups = _HashGroups(next(islice(block.ngram_hashes(), n - 1, None)))
                shard_ids = groups.distinct >> (np.uint64(64) - shard_bits)
                low_bits = groups.distinct << shard_bits >> shard_bits
                shard_starts = np.flatnonzero(run_starts(shard_ids))
                counts = groups.sums(block.training[block.owners])
                deltas = (
                    np.diff(chunk, prepend=np.uint64(0))
                    for chunk in np.split(low_bits, shard_starts[1:])
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(batch["block"][row], len(shard_starts)),
                        "shard": shard_ids[shard_starts].astype(np.int64),
                        "gaps": list(map(_pack, deltas)),
                        "counts": list(map(_pack, np.split(counts, shard_starts[1:]))),
                    }
                )

    def aggregate_shard_counts(requests: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpack(deltas)) for deltas in requests["gaps"].to_pylist()]
        groups = _HashGroups(np.concatenate(hashes) << shard_bits)
        totals = groups.sums(
            np.concatenate([_unpack(c) for c in requests["counts"].to_pylist()])
        )
        responses = np.split(
            groups.spread(totals), lengths_to_offsets(list(map(len, hashes)))[1:-1]
        )
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "counts": list(map(_pack, responses)),
                "first_seen": [np.count_nonzero(totals)] + [0] * (len(responses) - 1),
            }
        )

    requests_df = blocks_df.mapInArrow(
        build_requests, "block long, shard long, gaps binary, counts binary"
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        aggregate_shard_counts, "block long, shard long, counts binary, first_seen long"
    )
    return responses_df.withColumn("n", F.lit(n))
