"""Skew-tolerant window calculations over groups of any size.

A standard window sends a whole group to one task. Here, oversized groups are split into
slices, which are contiguous ranges of the sort order. Windows run within each slice and
need little data from the others: a partial aggregate from each, or the last few rows of
the previous slice. The results match those of standard windows, and groups of normal
size are not split.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from returnscope.operators.frames import top_n_per_group, materialize_locally
from returnscope.operators.skew import (
    SAMPLES_PER_SLICE,
    join_slice_metadata,
    sample_for_slices,
)
from returnscope.sources.scratch import checkpoint

_SLICE = "_slice"
_IS_BOUNDARY = "_is_cut"
_IS_OVERLAP = "_is_borrowed"
_COPY = "_copy"
_MAX_SAMPLED_TIES = SAMPLES_PER_SLICE // 4


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values; the sum is null if there are none."""
    return MergeableAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def row_count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return sum_of(F.lit(1))


def min_of(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(value, F.min, F.least)


def max_of(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order`` for window calculations.

    ``look_back`` followed by any number of ``accumulate`` calls shuffles the rows once.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    reach: int
    is_sliced: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int = 0
    ) -> Self:
        """Group ``df``. ``reach`` is the number of preceding rows available to ``look_back``.

        A few columns of ``df`` are scanned more than once, so it should be cheap to read.
        """
        unsliced = cls(df, tuple(keys), tuple(order), reach)
        samples_per_slice = max(SAMPLES_PER_SLICE, reach)
        sample_df = sample_for_slices(
            df.select(*keys, F.struct(*order).alias("cut")), samples_per_slice
        )
        if sample_df is None:
            return unsliced
        boundaries_df = _compute_slice_boundaries(sample_df, keys, samples_per_slice)
        group_stats = boundaries_df.select(
            F.size("_cuts").alias("cuts"), "_ties"
        ).collect()
        if not group_stats:
            return unsliced
        if max(stats._ties for stats in group_stats) > _MAX_SAMPLED_TIES:
            # Rows with equal sort keys fill much of a slice. Add a tie-breaker, checkpointed
            # to keep it stable, so that slice boundaries can fall between them.
            numbered_df = checkpoint(
                df.withColumn(_COPY, F.monotonically_increasing_id())
            )
            return cls.of(numbered_df, keys, [*order, _COPY], reach)
        sliced_df = join_slice_metadata(df, boundaries_df.drop("_ties"), keys)
        sliced_df = _with_slice_id(
            sliced_df, order, max(stats.cuts for stats in group_stats)
        )
        return replace(unsliced, _rows=sliced_df, is_sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all computed columns, excluding internal ones."""
        return self._rows.drop(_SLICE, _IS_BOUNDARY, _COPY)

    def look_back(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        input_columns: Sequence[str],
    ) -> Self:
        """Add window expressions over the current row and up to ``reach`` preceding rows.

        ``input_columns`` lists the columns read from preceding rows, besides group and sort keys.
        """
        window_exprs = dict(build_columns(self._window().orderBy(*self.order)))
        if not self.is_sliced:
            return replace(self, _rows=self._rows.withColumns(window_exprs))
        # Pad each slice with the tail of the previous one, which has at least ``reach`` rows.
        sliced_df = self._rows.where(_IS_BOUNDARY).select(
            *self._slice_keys, *self.order, *input_columns
        )
        tails_df = top_n_per_group(
            sliced_df, self._slice_keys, list(map(F.desc, self.order)), self.reach
        )
        overlap_df = tails_df.withColumns(
            {_SLICE: F.col(_SLICE) + 1, _IS_OVERLAP: F.lit(True)}
        )
        padded_df = self._rows.unionByName(overlap_df, allowMissingColumns=True)
        result_df = (
            padded_df.withColumns(window_exprs)
            .where(F.isnull(_IS_OVERLAP))
            .drop(_IS_OVERLAP)
        )
        return replace(self, _rows=result_df)

    def accumulate(
        self,
        *,
        running: Mapping[str, MergeableAggregate] | None = None,
        totals: Mapping[str, MergeableAggregate] | None = None,
    ) -> Self:
        """Add running aggregates (including the current row) and whole-group aggregates."""
        running, totals = running or {}, totals or {}
        window = self._window().orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windowed_df = self._rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in running.items()
            }
            | {
                name: agg.aggregate(agg.value).over(full_window)
                for name, agg in totals.items()
            }
        )
        if not self.is_sliced:
            return replace(self, _rows=windowed_df)
        carry_df = self._carried(running, totals)
        merged_df = join_slice_metadata(
            windowed_df, carry_df, self._slice_keys
        ).withColumns(
            {
                name: agg.merge(F.col("_carried")[name], F.col(name))
                for name, agg in running.items()
            }
            | {
                name: F.coalesce(F.col("_carried")[name], F.col(name))
                for name in totals
            }
        )
        return replace(self, _rows=merged_df.drop("_carried"))

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        # Spark only pushes filters on partition keys below a window. Including the flag avoids
        # recomputing earlier windows over unsliced groups when subtotalling the sliced ones.
        return (*self.keys, _IS_BOUNDARY, _SLICE) if self.is_sliced else self.keys

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys)

    def _carried(
        self,
        running: Mapping[str, MergeableAggregate],
        totals: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """For each slice, aggregate ``running`` over preceding slices and ``totals`` over all."""
        subtotals_df = (
            self._rows.where(_IS_BOUNDARY)
            .groupBy(*self._slice_keys)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in {**running, **totals}.items()
                ]
            )
        )
        group_window = Window.partitionBy(*self.keys)
        preceding_window = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = F.struct(
            *[
                agg.aggregate(name).over(preceding_window).alias(name)
                for name, agg in running.items()
            ],
            *[
                agg.aggregate(name).over(group_window).alias(name)
                for name, agg in totals.items()
            ],
        )
        return subtotals_df.select(*self._slice_keys, carry.alias("_carried"))


def with_rank(
    materialized_df: DataFrame, keys: Sequence[str], *order: Column
) -> DataFrame:
    """Add ``place``, the 1-based row number by ascending ``order`` within groups of any size."""
    sort_keys = {f"_order_{index}": key for index, key in enumerate(order)}
    groups = OrderedGroups.of(
        materialized_df.withColumns(sort_keys), keys, list(sort_keys)
    )
    ranked_df = groups.accumulate(running={"place": row_count()}).rows
    return ranked_df.drop(*sort_keys).withColumn("place", F.col("place").cast("int"))


def _compute_slice_boundaries(
    sample_df: DataFrame, keys: Sequence[str], samples_per_slice: int
) -> DataFrame:
    """Compute each large group's slice boundaries and its maximum tie count in the sample."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("cut"))
    candidates_df = (
        sample_df.groupBy(*keys, "cut")
        .count()
        .withColumn("ends", rank % samples_per_slice == 0)
    )
    return materialize_locally(
        candidates_df.where(F.col("ends") | (F.col("count") > _MAX_SAMPLED_TIES))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("ends"), F.col("cut")))).alias(
                "_cuts"
            ),
            F.max("count").alias("_ties"),
        )
    )


def _with_slice_id(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add each row's slice id, the number of boundaries before it, by bitwise binary search."""
    # Nulls do not affect the hash, so unsliced groups are partitioned by their keys alone.
    is_sliced = F.col("_cuts").isNotNull()
    df = df.withColumns(
        {_SLICE: F.when(is_sliced, 0), _IS_BOUNDARY: F.when(is_sliced, True)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = F.col(_SLICE) + 2**bit
        is_past_boundary = F.get("_cuts", candidate_id - 1) < F.struct(*order)
        df = df.withColumn(
            _SLICE, F.when(is_past_boundary, candidate_id).otherwise(F.col(_SLICE))
        )
    return df.drop("_cuts")
