"""Corpus helpers for fold assignment, sampling and materialising intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators.skew import join_lookup
from returnscope.sources.scratch import stage_as_parquet

ID = "doc_id"
TEXT = "text"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLING_RANGE = 2**40


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col(TEXT), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col(ID).cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, truncating its lineage.

    Losing an executor then only requires recomputing the current step, so the upstream
    shuffle files are no longer needed and are cleaned up.
    """
    with releasing_shuffles(df.sparkSession):
        return stage_as_parquet(df, options={})


def stratified_sample(df: DataFrame, key: str, per_class: int) -> DataFrame:
    """Sample the rows of about ``per_class`` distinct ``key`` values per ``label``.

    Smaller classes are kept in full. ``weight`` is the inverse sampling rate of the row's class.
    """
    weight = F.greatest(F.count_distinct(F.xxhash64(key)) / per_class, F.lit(1.0))
    weights = store(df.groupBy("label").agg(weight.alias("weight")))
    hash_fraction = F.pmod(F.xxhash64(key), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    return join_lookup(df, weights, "label", how="inner").where(
        hash_fraction * F.col("weight") < 1
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Materialise a sample of distinct ``text``, ``label`` and ``weight`` for a binary classifier.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting
    labels for a document resolve to 1, and texts are deduplicated within each class. Sampling
    uses text hashes to avoid shuffling the corpus.
    """
    valid_df = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy(ID)
        .agg(F.max(label_col).alias("label"))
    )
    texts_df = docs.select(ID, text_or_empty().alias(TEXT)).withColumn(
        "content", F.xxhash64(TEXT)
    )
    hashes_df = join_lookup(texts_df.drop(TEXT), store(valid_df), ID, how="inner")
    deduped_df = store(hashes_df.groupBy("label", "content").agg(F.min(ID).alias(ID)))
    sampled_df = store(stratified_sample(deduped_df, "content", per_class))
    examples_df = join_lookup(texts_df, sampled_df, ID, "content", how="inner")
    return store(
        examples_df.select(TEXT, F.col("label").cast("int"), "weight").distinct()
    )
