"""Distribution statistics for numeric columns: summaries, histograms, box plots and KDEs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import (
    finite_or_null,
    zero_if_null,
    quoted,
    string_array_literal,
)
from returnscope.operators.frames import (
    COLUMN_NAME,
    aggregate_to_rows,
    create_local_df,
    materialize_locally,
)
from returnscope.operators.ordered import OrderedGroups, sum_of
from returnscope.schema import require_columns
from returnscope.sources.scratch import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Box-plot fences lie this many interquartile ranges beyond the quartiles.
_IQR_MULTIPLIER = 1.5
# Tolerance for fence comparisons, so that floating-point error does not produce false outliers.
_FENCE_TOLERANCE = 1e-9

# The KDE uses bins of 1/32 bandwidth and truncates the kernel at ten bandwidths. The combined
# error stays within 0.1% of the peak density for up to 10**13 values.
_BINS_PER_BANDWIDTH = 32
_KERNEL_CUTOFF = 10


@dataclass(frozen=True)
class Distribution:
    """Grouped, weighted values. Each row has the ``keys``, a finite ``value`` and a ``weight``.

    A row with a null value has weight 0 and is only a placeholder for its group. Groups may be
    arbitrarily large, but key cardinality is low: one group per column and class.
    """

    values: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> Self:
        """Unpivot ``columns`` into one row per value, keyed by ``by`` and ``column_name``.

        Histograms and densities of the result scan ``df`` twice and shuffle only bin aggregates.
        """
        unpivoted_df = _cells(df, columns, by).withColumn(
            "weight", F.expr("int(value IS NOT NULL)")
        )
        return cls(
            _with_placeholder_rows(unpivoted_df, columns, by), (*by, COLUMN_NAME)
        )

    @classmethod
    def tally(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Self:
        """Like ``of``, but pre-aggregate to value counts so that ``df`` is scanned only once.

        Use it for quartiles, for computing several statistics, or when many values repeat.
        """
        grouped = _cells(df, columns, by).groupBy(*by, "pos", "value")
        counts_df = checkpoint(grouped.agg(F.count("value").alias("weight")))
        return cls(_with_placeholder_rows(counts_df, columns, by), (*by, COLUMN_NAME))

    def summary(self) -> DataFrame:
        """Compute count, mean, sample stddev, min, max and exact, linearly interpolated quartiles."""
        weight_sum = sum_of(F.col("weight"))
        cumulative = OrderedGroups.of(self.values, self.keys, ["value"]).accumulate(
            running={"through": weight_sum}, totals={"size": weight_sum}
        )
        quartiles = [
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ]
        summary_df = cumulative.rows.groupBy(*self.keys).agg(*_moments(), *quartiles)
        return summary_df.select(
            *self.keys, "value_count", "mean", "std", "minimum", *QUARTILES, "maximum"
        )

    def histograms(self, num_bins: int) -> DataFrame:
        """Count values in ``num_bins`` equal-width bins between each group's min and max.

        The last bin is right-inclusive and empty bins are kept. Constant groups span value +/- 0.5.
        """
        margin = "IF(min(value) = max(value), 0.5D, 0D)"
        bounds = F.expr(f"min(value) - {margin} AS low"), F.expr(
            f"max(value) + {margin} AS high"
        )
        bounds_df = self._present().groupBy(*self.keys).agg(*bounds)
        bin_position = f"try_divide({num_bins} * (value - low), high - low)"
        bin_index = F.expr(f"int(least({num_bins - 1}, floor({bin_position})))")
        counts_df = (
            self._present_with(bounds_df)
            .groupBy(*self.keys, "low", "high", bin_index.alias("bin"))
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*self.keys, "low", "high")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("bin", "weight"))).alias(
                    "counts"
                )
            )
        )
        return counts_df.withColumn(
            "bin", F.expr(f"explode(sequence(0, {num_bins - 1}))")
        ).select(
            *self.keys,
            "bin",
            F.expr(f"low + bin * (high - low) / {num_bins} AS bin_low"),
            F.expr(f"low + (bin + 1) * (high - low) / {num_bins} AS bin_high"),
            zero_if_null(F.try_element_at("counts", F.col("bin"))).alias("value_count"),
        )

    def densities(self, num_points: int = 200, margin: float = 3.0) -> DataFrame:
        """Compute a Gaussian KDE with Scott's bandwidth for each non-constant group.

        The ``num_points`` evenly spaced points extend ``margin`` bandwidths past the min and max.
        """
        grids_df = materialize_locally(
            self.values.groupBy(*self.keys)
            .agg(*_moments())
            .where("minimum < maximum AND std > 0")
            .withColumn("bandwidth", F.expr("std * pow(value_count, -0.2D)"))
            .selectExpr(
                *self.keys,
                "value_count",
                "bandwidth",
                f"minimum - {margin}D * bandwidth AS start",
                f"(maximum - minimum + {2 * margin}D * bandwidth) / {num_points - 1} AS step",
            )
        )
        # From here on, positions are measured in bandwidths from the start of the grid. Each bin
        # is approximated by one kernel at the mean of its values, widened by their variance.
        kernels_df = (
            self._present_with(grids_df)
            .withColumn("value", F.expr("(value - start) / bandwidth"))
            .groupBy(*grids_df.columns, F.expr(f"floor(value * {_BINS_PER_BANDWIDTH})"))
            .agg(
                F.sum("weight").alias("mass"),
                _weighted_mean().alias("centre"),
                (1 + _sum_squared_deviations() / F.sum("weight")).alias("variance"),
            )
            .withColumn("stride", F.expr("step / bandwidth"))
        )
        first_point = f"int(greatest(0, ceil((centre - {_KERNEL_CUTOFF}) / stride)))"
        last_point = (
            f"int(least({num_points - 1}, floor((centre + {_KERNEL_CUTOFF}) / stride)))"
        )
        height = "mass * exp(-pow(point * stride - centre, 2) / (2 * variance)) / sqrt(variance)"
        kernel_sums_df = (
            kernels_df.where(f"{first_point} <= {last_point}")
            .withColumn(
                "point", F.expr(f"explode(sequence({first_point}, {last_point}))")
            )
            .groupBy(*self.keys, "point")
            .agg(F.expr(f"sum({height} / (value_count * bandwidth)) AS height"))
        )
        points_df = grids_df.withColumn(
            "point", F.expr(f"explode(sequence(0, {num_points - 1}))")
        )
        return points_df.join(kernel_sums_df, [*self.keys, "point"], "left").select(
            *self.keys,
            "point",
            F.expr("start + point * step AS x"),
            (zero_if_null(F.col("height")) / math.sqrt(math.tau)).alias("density"),
        )

    def fences(self) -> DataFrame:
        """Compute the count, quartiles and IQR outlier fences of each group."""
        fence_offset = f"{_IQR_MULTIPLIER}D * (q75 - q25)"
        return self.summary().selectExpr(
            *self.keys,
            "value_count",
            *QUARTILES,
            f"q25 - {fence_offset} AS low_fence",
            f"q75 + {fence_offset} AS high_fence",
        )

    def boxes(self) -> DataFrame:
        """Compute box-plot quartiles, whiskers and outlier counts for each non-empty group."""
        side = _outlier_side()
        inlier_value = F.when(side.isNull(), F.col("value"))
        return (
            self._present_with(self.fences())
            .groupBy(*self.keys, "value_count", *QUARTILES)
            .agg(
                F.least(F.min(inlier_value), "q25").alias("whisker_low"),
                F.greatest(F.max(inlier_value), "q75").alias("whisker_high"),
                zero_if_null(F.sum(F.when(side == "low", F.col("weight")))).alias(
                    "low_outliers"
                ),
                zero_if_null(F.sum(F.when(side == "high", F.col("weight")))).alias(
                    "high_outliers"
                ),
            )
        )

    def _present(self) -> DataFrame:
        return self.values.where("value IS NOT NULL")

    def _present_with(self, group_stats_df: DataFrame) -> DataFrame:
        return self._present().join(F.broadcast(group_stats_df), list(self.keys))


def find_outliers(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Return values outside their column's IQR fences, with the row ``key`` and side (low/high)."""
    fences_df = Distribution.tally(df, columns).fences()
    values_df = Distribution.of(df, columns, by=[key]).values
    return (
        values_df.join(F.broadcast(fences_df), COLUMN_NAME)
        .select(
            key,
            COLUMN_NAME,
            F.col("value").alias("amount"),
            _outlier_side().alias("side"),
        )
        .where("side IS NOT NULL")
    )


def estimate_summary(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_500
) -> DataFrame:
    """Estimate ``Distribution.summary`` in one pass, with quartile rank error ``1 / accuracy``."""
    require_columns(df, columns)
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())

    def build_summary_struct(name: str) -> Column:
        column = quoted(name)
        quartiles = f"percentile_approx({column}, array({probabilities}), {accuracy})"
        fields = [
            f"count({column}) AS value_count",
            f"avg({column}) AS mean",
            f"stddev_samp({column}) AS std",
            f"min({column}) AS minimum",
            *[
                f"{quartiles}[{index}] AS {quartile}"
                for index, quartile in enumerate(QUARTILES)
            ],
            f"max({column}) AS maximum",
        ]
        return F.struct(F.lit(name).alias(COLUMN_NAME), *map(F.expr, fields))

    values_df = df.select(
        [finite_or_null(F.col(quoted(name))).alias(name) for name in columns]
    )
    return aggregate_to_rows(values_df, map(build_summary_struct, columns))


def _cells(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Unpivot ``columns``, identifying each by position, which is faster to group by than name."""
    require_columns(df, [*by, *columns])
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = df.select(*by, F.expr(f"posexplode(array({cast_exprs}))"))
    return unpivoted_df.select(*by, "pos", finite_or_null(F.col("col")).alias("value"))


def _with_placeholder_rows(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    named_df = df.withColumn(
        COLUMN_NAME, string_array_literal(columns)[F.col("pos")]
    ).drop("pos")
    if by:
        return named_df
    # Add placeholder rows so that every column is reported even when the input is empty.
    rows = [(name, None, 0) for name in columns]
    schema = f"{COLUMN_NAME} string, value double, weight bigint"
    return named_df.unionByName(
        create_local_df(df.sparkSession, rows, schema).coalesce(1)
    )


def _weighted_mean() -> Column:
    return F.expr("try_divide(sum(weight * value), sum(weight))")


def _sum_squared_deviations() -> Column:
    """Return the weighted sum of squared deviations from the mean.

    Spark has no weighted variance. Covariances give it in one pass and, unlike a naive sum
    of squares, are numerically stable when the mean is much larger than the spread.
    """
    moment = F.expr(
        "covar_pop(weight * value, value)"
    ) - _weighted_mean() * F.covar_pop("weight", "value")
    is_constant = F.min("value") == F.max("value")
    return F.when(is_constant, 0.0).otherwise(F.abs(moment) * F.count("value"))


def _moments() -> list[Column]:
    total_weight = F.sum("weight")
    return [
        total_weight.alias("value_count"),
        _weighted_mean().alias("mean"),
        F.when(
            total_weight > 1, F.sqrt(_sum_squared_deviations() / (total_weight - 1))
        ).alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ]


def _quantile(probability: float) -> Column:
    """Interpolate between the two values around 0-based position ``probability * (size - 1)``."""
    position = f"({probability}D * (size - 1))"
    lower = f"min(value) FILTER (WHERE through > floor({position}))"
    upper = f"min(value) FILTER (WHERE through > ceil({position}))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def _outlier_side() -> Column:
    return F.when(F.expr("low_fence - value") > _FENCE_TOLERANCE, "low").when(
        F.expr("value - high_fence") > _FENCE_TOLERANCE, "high"
    )
