"""Skew handling for joins and aggregations.

A guest checkout account, a null key or a department can each make up a third of a table.
These hot keys are detected by sampling and salted to spread their rows over several tasks.
Sampling affects only the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from returnscope.functions.columns import quoted
from returnscope.sources.scratch import checkpoint, stage_as_parquet

MIN_SLICE_ROWS_SETTING = "spark.returnscope.minSliceRows"
MAX_BROADCAST_SETTING = "spark.returnscope.maxBroadcastBytes"

SALT = "_salt"
SAMPLES_PER_SLICE = 16

_DEFAULT_MIN_SLICE_ROWS = 50_000
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
# Per-row overhead of a broadcast table, excluding its values.
_BYTES_PER_ENTRY = 64
_SLICES_PER_TASK = 4
# Caps the size of samples and hot-key tables regardless of input size.
_MAX_SLICES = 65_536
_SALT_BUCKETS = "_parts"


def sample_for_slices(
    frame: DataFrame,
    samples_per_slice: int = SAMPLES_PER_SLICE,
    rows: int | None = None,
) -> DataFrame | None:
    """Sample about ``samples_per_slice`` rows for each slice of ``frame``.

    A slice is the most rows one task should process for a single key: a quarter of an average
    shuffle partition. Returns ``None`` if ``frame`` is small enough for one task. Pass the row
    count as ``rows`` to avoid computing it.
    """
    min_rows = _min_slice_rows(frame.sparkSession)
    total_rows = frame.count() if rows is None else rows
    if total_rows <= _SLICES_PER_TASK * min_rows:
        return None
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = max(
        min_rows, total_rows / min(_SLICES_PER_TASK * num_partitions, _MAX_SLICES)
    )
    return frame.sample(min(1.0, samples_per_slice / slice_rows), seed=0)


def may_need_skew_handling(*frames: DataFrame) -> bool:
    """Return whether the combined row count is large enough to trigger hot-key detection."""
    total_rows = reduce(DataFrame.union, (frame.select() for frame in frames)).count()
    return total_rows > _SLICES_PER_TASK * _min_slice_rows(frames[0].sparkSession)


def with_salt(
    frame: DataFrame, keys: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Add a ``SALT`` column that splits hot keys into buckets and is null for all other keys.

    A salted key always has multiple rows. Pass the row count as ``rows`` to avoid a scan.
    """
    hot_keys = _find_hot_keys(frame, keys, rows)
    if hot_keys is None:
        return frame.withColumn(SALT, F.lit(None).cast("int"))
    return _salt_hot_keys(frame, hot_keys, keys)


def distinct_with_salt(lines: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``lines`` and add a ``SALT`` column for ``key``, as in ``with_salt``.

    Deduplication shuffles by key and salt, so a window over both can reuse the partitioning.
    """
    sample = sample_for_slices(lines.select(key, "id"))
    hot_keys = None
    if sample is not None:
        sample = lines.sparkSession.createDataFrame(sample.toArrow(), sample.schema)
        if _find_hot_keys_in_sample(sample, ["id"]) is not None:
            # Deduplicate first so that a heavily duplicated line does not overload one task.
            return with_salt(stage_as_parquet(lines.distinct()), [key])
        hot_keys = _find_hot_keys_in_sample(sample.distinct(), [key])
    if hot_keys is None:
        return (
            lines.repartition(key).distinct().withColumn(SALT, F.lit(None).cast("int"))
        )
    salted = join_slice_metadata(lines, hot_keys, [key]).withColumn(
        SALT, F.pmod(F.hash("id"), _SALT_BUCKETS)
    )
    return salted.drop(_SALT_BUCKETS).repartition(key, SALT).distinct()


def join_lookup(
    frame: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key; ``how`` must be a left or inner join type.

    The lookup is scanned first to estimate its size, so it should be cheap to read. A small
    lookup is broadcast. Otherwise both sides are shuffled, with the hot keys of ``frame`` salted.
    """
    return choose_join_strategy(lookup)(frame, lookup, keys, how)


def choose_join_strategy(
    lookup: DataFrame,
) -> Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]:
    """Estimate a lookup's size once and return a join function for it or any subset of it."""
    return _join_broadcast if fits_broadcast(lookup) else _join_salted


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's maximum broadcast size in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan a lookup and return whether its estimated size is within ``broadcast_limit``."""
    size = lookup.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_BYTES_PER_ENTRY})"
    )
    return (size.collect()[0][0] or 0) <= broadcast_limit(lookup.sparkSession)


def prefilter(frame: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Use a broadcast to drop rows whose ``keys`` are not in ``lookup`` before a shuffle.

    If the keys are too large to broadcast, some unmatched rows remain, so downstream steps must
    not rely on the filter being exact.
    """
    lookup_keys = lookup.select(*keys)
    if fits_broadcast(lookup_keys):
        return _join_broadcast(frame, lookup_keys, keys, "left_semi")
    return _apply_bloom_filter(frame, lookup_keys)


def join_slice_metadata(
    frame: DataFrame, metadata: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left join a table with at most one row per slice, using null-safe equality."""
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = frame.join(
        F.broadcast(metadata.withColumnsRenamed(aliases)), conditions, "left"
    )
    return joined.drop(*aliases.values())


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def _join_broadcast(frame: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str):
    return frame.join(F.broadcast(lookup), list(keys), how)


def _apply_bloom_filter(frame: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``lookup_keys``, in which each key sets three bits of one word."""
    num_words = broadcast_limit(frame.sparkSession) // (2 * _BYTES_PER_ENTRY)
    # Equal keys of different types have different hashes.
    if num_words < 1 or frame.select(*lookup_keys.columns).dtypes != lookup_keys.dtypes:
        return frame
    key_hash = F.xxhash64(*lookup_keys.columns)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR, [F.call_function("shiftleft", one, pos) for pos in positions]
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bloom_filter = checkpoint(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return frame.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _join_salted(frame: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str):
    hot_keys = _find_hot_keys(frame, keys)
    if hot_keys is None:
        return frame.join(lookup, list(keys), how)
    salt_values = F.explode(
        F.sequence(F.lit(0), F.coalesce(_SALT_BUCKETS, F.lit(1)) - 1)
    )
    replicated = (
        join_slice_metadata(lookup, hot_keys, keys)
        .withColumn(SALT, salt_values)
        .drop(_SALT_BUCKETS)
    )
    salted = _salt_hot_keys(frame, hot_keys, keys).fillna({SALT: 0})
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def _find_hot_keys(
    frame: DataFrame, keys: Sequence[str], rows: int | None = None
) -> DataFrame | None:
    """Return the keys larger than one slice with their salt bucket counts, or ``None`` if none."""
    sample = sample_for_slices(frame.select(*keys), rows=rows)
    return None if sample is None else _find_hot_keys_in_sample(sample, keys)


def _find_hot_keys_in_sample(
    sample: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    num_buckets = F.ceil(F.count("*") / SAMPLES_PER_SLICE).cast("int")
    hot_keys = (
        sample.groupBy(*keys)
        .agg(num_buckets.alias(_SALT_BUCKETS))
        .where(F.col(_SALT_BUCKETS) > 1)
    )
    # Arrow can hold a null struct only if its fields are nullable too.
    nullable_schema = hot_keys.schema.toNullable()
    hot_keys = hot_keys.select(
        [F.col(quoted(field.name)).cast(field.dataType) for field in nullable_schema]
    )
    arrow_table = hot_keys.toArrow()
    return (
        sample.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def _salt_hot_keys(
    frame: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Hashing a non-key column (the id if present) spreads the rows of one partition, and the
    # partition id spreads identical rows. Unlike a random salt, both are deterministic across
    # task retries.
    candidates = [
        f.name for f in frame.drop(*keys).schema if isinstance(f.dataType, AtomicType)
    ]
    hash_columns = [
        quoted(name) for name in (["id"] if "id" in candidates else candidates[:1])
    ]
    salt = F.pmod(
        F.hash(F.lit(0), *hash_columns) % F.col(_SALT_BUCKETS) + F.spark_partition_id(),
        _SALT_BUCKETS,
    )
    return (
        join_slice_metadata(frame, hot_keys, keys)
        .withColumn(SALT, salt)
        .drop(_SALT_BUCKETS)
    )
