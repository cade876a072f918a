"""Text and array column expressions that run entirely in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a sequence of Unicode letters, combining marks and digits.
TERM = r"[\p{L}\p{M}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase terms."""
    return extract_matches(F.lower(text), TERM)


def explode_with_lookahead(words_col: str, offsets: Sequence[int]) -> Column:
    """Explode an array into its index, ``place``, and a ``word_<offset>`` lookahead per offset.

    Lookaheads past the end of the array are null. An empty array still produces one row.
    """
    positions = F.sequence(F.lit(0), F.greatest(F.size(words_col) - 1, F.lit(0)))
    shifted = (F.slice(words_col, 1 + offset, F.size(words_col)) for offset in offsets)
    aliases = (f"word_{offset}" for offset in offsets)
    return F.inline_outer(F.arrays_zip(positions, *shifted)).alias("place", *aliases)


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array, lambda _, index: index)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative integers.

    The stride doubles on each pass, so this is O(n log n), versus O(n^2) for repeated appends.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), stride), acc), 1, F.size(acc)
        )
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(values: Column) -> Column:
        max_exponent = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)

    return let(numbers, scan)
