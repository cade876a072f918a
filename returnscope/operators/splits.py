"""Reproducible holdout and cross-validation splits of labelled lines.

Each line is assigned by a hash of its ``id``, so the result does not depend on row order or
partitioning, and duplicates always land in the same split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import is_labelled, is_returned
from returnscope.operators.conversion import deduplicate_lines
from returnscope.operators.ordered import OrderedGroups, row_count
from returnscope.operators.skew import join_lookup
from returnscope.schema import LABEL
from returnscope.sources.scratch import checkpoint

_HASH_BUCKETS = 2**30


def with_holdout(lines: DataFrame, fraction: float = 0.4, seed: int = 42) -> DataFrame:
    """Add a ``held_out`` flag that is true for each line with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, not at {fraction}"
        )
    return lines.withColumn(
        "held_out",
        F.pmod(_seeded_hash("holdout", seed), _HASH_BUCKETS) < fraction * _HASH_BUCKETS,
    )


def assign_stratified_folds(
    lines: DataFrame, num_folds: int = 8, seed: int = 50
) -> DataFrame:
    """Return the ``id``, label and ``fold`` of each distinct labelled line.

    Fold sizes differ by at most one, both within each label and in total.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}")
    deduplicated = checkpoint(deduplicate_lines(lines.where(is_labelled()), LABEL))
    hashed = deduplicated.withColumn("lot", _seeded_hash("folds", seed))
    ranked = OrderedGroups.of(hashed, [LABEL], ["lot", "id"]).accumulate(
        running={"turn": row_count()}
    )
    # Assign the labels round-robin in opposite directions so their remainders balance out.
    fold_index = ((F.col("turn") - 1) % num_folds).cast("int")
    fold = F.when(is_returned(), num_folds - 1 - fold_index).otherwise(fold_index)
    return ranked.rows.select("id", LABEL, fold.alias("fold"))


def with_folds(lines: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Return the labelled lines with their stratified ``fold``."""
    assignments = checkpoint(
        assign_stratified_folds(lines, num_folds, seed).drop(LABEL)
    )
    return join_lookup(lines, assignments, "id", how="inner")


def _seeded_hash(namespace: str, seed: int) -> Column:
    """Hash each line's ``id``; ``namespace`` keeps different uses of one seed independent."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), "id")
