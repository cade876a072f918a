"""SimHash document fingerprinting and near-duplicate search by Hamming distance.

This module uses only built-in DataFrame functions and runs entirely in the JVM.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import quoted
from returnscope.llm.buckets import join_bucket_members
from returnscope.llm.corpus import ID, store, text_or_empty
from returnscope.llm.expressions import explode_with_lookahead, extract_terms
from returnscope.operators.skew import join_lookup

BITS = 64

# Term weight = min(length, _MAX_TERM_LENGTH) * (1 + number of frequency thresholds reached).
_MAX_TERM_LENGTH = 15
_FREQUENCY_STEPS = (2, 4, 8)


def fingerprint_texts(documents: DataFrame, keep: Sequence[str] = (ID,)) -> DataFrame:
    """Return the ``keep`` columns and the 64-bit SimHash of each row's text as ``fingerprint``.

    Long terms are weighted above short ones, which are mostly stop words, and term frequency is
    log-scaled. No corpus statistics are used, so fingerprints are comparable across runs. Null
    texts and texts without letters or digits hash to 0. Duplicate rows are preserved.
    """
    texts = split_texts(documents, keep, F.sort_array(extract_terms(text_or_empty())))
    # Prepend a null to the sorted terms so each row has the previous, current and lookahead terms.
    padded = F.array_prepend("words", F.lit(None).cast("string"))
    offsets = [0, 1, *_FREQUENCY_STEPS]
    rows = texts.withColumn("words", padded).select(
        "*", explode_with_lookahead("words", offsets)
    )
    previous_term, term, *lookahead = (F.col(f"word_{offset}") for offset in offsets)
    frequency_factor = 1 + sum(
        other.eqNullSafe(term).cast("int") for other in lookahead
    )
    weight = F.least(F.length(term), F.lit(_MAX_TERM_LENGTH)) * frequency_factor
    is_first_occurrence = term.isNotNull() & ~term.eqNullSafe(previous_term)
    return aggregate_simhash_bits(
        rows, keep, is_first_occurrence, F.xxhash64(term), weight
    )


def split_texts(documents: DataFrame, keep: Sequence[str], words: Column) -> DataFrame:
    """Select each document's ``words`` and the grouping keys for ``aggregate_simhash_bits``."""
    keys = [
        F.col(quoted(name)).alias(f"kept_{index}") for index, name in enumerate(keep)
    ]
    return documents.select(
        *keys, F.xxhash64(text_or_empty()).alias("content"), words.alias("words")
    )


def aggregate_simhash_bits(
    rows: DataFrame,
    keep: Sequence[str],
    is_feature: Column,
    feature_hash: Column,
    weight: Column,
) -> DataFrame:
    """Build each document's ``fingerprint`` by setting the bits with a positive weighted sum.

    ``rows`` is the output of ``split_texts``, exploded and indexed by ``place``. Each row matching
    ``is_feature`` adds its ``weight`` for the set bits of ``feature_hash`` and subtracts it for
    the unset bits. Map-side aggregation means only one row per document is shuffled.
    """
    keys = [f"kept_{index}" for index in range(len(keep))]
    is_first_row = F.col("place") == 0
    features = rows.where(is_feature | is_first_row).select(
        *keys,
        "content",
        is_first_row.alias("opens"),
        feature_hash.alias("hashed"),
        F.when(is_feature, weight).otherwise(0).alias("weight"),
    )
    majority_sql = (
        "2 * sum(shiftright(shiftleft(hashed, {0}), 63) & weight) > sum(weight)"
    )
    bits = ", ".join(f"int({majority_sql.format(bit)})" for bit in range(BITS))
    aggregated = features.groupBy(*keys, "content").agg(
        F.expr(f"bigint(conv(concat({bits}), 2, -10))").alias("fingerprint"),
        F.count_if("opens").alias("copies"),
    )
    # Restore duplicate rows. Aggregating them together does not change their fingerprint.
    expanded = aggregated.select(
        *keys, "fingerprint", F.expr("explode(sequence(1, copies))")
    )
    return expanded.select(*keys, "fingerprint").toDF(*keep, "fingerprint")


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within Hamming distance ``radius`` once.

    The columns are ``fingerprint``, ``neighbour`` (the larger value) and ``distance``. The bits
    are split into ``blocks`` blocks, of which a matching pair shares at least ``blocks - radius``.
    Each combination of that many blocks is the key of one hash table. More blocks mean more
    tables and smaller buckets: use 6 for up to about 10**10 fingerprints, and 8 for about 10**12.
    Nulls never match.
    """
    neighbours = _neighbourhoods(fingerprints, radius, blocks)
    pairs = neighbours.select(
        "fingerprint", F.explode("near.fingerprint").alias("neighbour")
    )
    hamming_distance = distance(F.col("fingerprint"), F.col("neighbour"))
    return pairs.where("fingerprint < neighbour").withColumn(
        "distance", hamming_distance
    )


def with_near_counts(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is within ``radius`` bits.

    Uses the same search as ``find_near_pairs``. Duplicate rows count as neighbours, and nulls get
    a count of 0. ``fingerprints`` is read more than once, so it should be materialised first.
    """
    row_count = F.aggregate(
        "near.copies", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    counts = _neighbourhoods(fingerprints, radius, blocks).groupBy("fingerprint")
    counts = store(
        counts.agg((F.sum(row_count) - 1).alias("n_near")).where("n_near > 0")
    )
    joined = join_lookup(fingerprints.drop("n_near"), counts, "fingerprint")
    return joined.withColumn("n_near", F.coalesce("n_near", F.lit(0)))


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask that selects each hash table's key bits, as a signed long."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {BITS}"
        )
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _neighbourhoods(df: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Return each ``fingerprint`` with its neighbours, including itself, in ``near``.

    A fingerprint's neighbours may be spread over several rows, but each appears only once.
    """
    masks = F.lit(_table_masks(radius, blocks)).cast("array<long>")
    simhash = F.col("fingerprint")
    counts = store(
        df.where(simhash.isNotNull()).groupBy(simhash).agg(F.count("*").alias("copies"))
    )
    entries = counts.select("*", F.posexplode(masks).alias("table", "mask"))
    entries = entries.withColumn(
        "bucket", F.xxhash64("table", simhash.bitwiseAND(F.col("mask")))
    )
    bucket_members = entries.select(
        "bucket", F.struct(simhash, "copies").alias("member")
    )

    def is_first_match(member: Column) -> Column:
        # Deduplicate pairs by emitting each only from the first table in which it collides.
        diff_bits = simhash.bitwiseXOR(member["fingerprint"])
        earlier_masks = F.slice(masks, 1, F.col("table"))
        already_matched = F.exists(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return (F.bit_count(diff_bits) <= radius) & ~already_matched

    candidates = join_bucket_members(
        entries.select("bucket", "table", simhash), bucket_members
    )
    return candidates.select(simhash, F.filter("members", is_first_match).alias("near"))
