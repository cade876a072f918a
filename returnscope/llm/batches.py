"""Arrow and NumPy helpers for processing text batches on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Token ids are serialised as little-endian uint32, the format that trainers expect.
TOKEN_TYPE = np.dtype("<u4")

# Bytes of text that a task processes at a time, which bounds its memory usage.
_SLICE_BYTES = 4 * 2**20
# Spark ends a batch with the row that reaches this size, so most batches fit in one slice.
_BATCH_BYTES = _SLICE_BYTES * 7 // 8
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_CACHE_SIZE = 2**19
# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BatchFunction = Callable[[pa.Array], pa.Array]


def slice_by_bytes(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_bytes``. Texts are never split, so slices may be larger."""
    end_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0))[1:]
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in pairwise(bounds) if start < end]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice for the rest of the session. Results are unaffected.

    By default a batch holds up to 64 MB, and each task keeps several off-heap copies of it.
    Spark reads the setting at query execution time, so it cannot be restored before then.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def release_memory() -> None:
    """Release unused Arrow pool memory that an idle worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column, fn_factory: Callable[[], BatchFunction], return_type: str
) -> Column:
    """Apply a batch function to slices of a text column, treating nulls as empty strings.

    ``fn_factory`` is called once per task to build the function.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = fn_factory()
        for batch in batches:
            texts = batch.cast(pa.string()).fill_null("")
            for batch_slice in slice_by_bytes(texts):
                yield batch_fn(texts[batch_slice])
        del batch_fn
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(text)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at ``offsets``."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(words))


def chain_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Hash sequences by combining each prefix hash with the hash of the last item."""
    mixed = (
        prefix_hashes ^ (prefix_hashes >> np.uint64(32))
    ) * _HASH_MULTIPLIER + item_hashes
    return (mixed ^ (mixed >> np.uint64(29))) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Expensive operations run once per distinct word and are mapped to occurrences via ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        """Build from a flat, ordered array of words and per-text offsets, dropping empty words."""
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Tokenise on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        return cls.of(tokens.values, tokens.offsets.to_numpy())

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Self:
        """Tokenise into lowercased runs of letters."""
        tokens = cls.between_spaces(texts)
        parts = pc.split_pattern_regex(
            pc.utf8_lower(tokens.distinct), r"[^\p{L}\p{M}]+"
        )
        letter_runs = cls.of(parts.values, parts.offsets.to_numpy())
        codes = tokens.expand(
            pa.ListArray.from_arrays(letter_runs.offsets, letter_runs.codes)
        )
        return cls(
            letter_runs.distinct, codes.values.to_numpy(), codes.offsets.to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word occurrence belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text's words."""
        gathered = per_word.take(self.codes)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )


class WordCache:
    """Memoise a batch function of distinct words for the first ``_WORD_CACHE_SIZE`` words seen."""

    def __init__(self, compute: BatchFunction):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(merged.dictionary[num_cached:])]
        )
        self._words = merged.dictionary[:_WORD_CACHE_SIZE]
        self._results = results[:_WORD_CACHE_SIZE]
        return results.take(merged.indices[num_cached:])
