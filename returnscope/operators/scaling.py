"""Standardisation of numeric columns using means and standard deviations fitted on history."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import finite_or_null, quoted
from returnscope.schema import require_columns
from returnscope.sources import outputs


def scaled_column(column: str) -> str:
    """Return the name of the column that holds the standardised values of ``column``."""
    return f"scaled_{column}"


@dataclass(frozen=True)
class StandardScaler:
    """A scaler using the population standard deviation; MLlib's uses the sample one.

    A constant column has deviation 1. Both statistics are ``None`` if no value is finite.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, history: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler on the finite values of ``columns``."""
        require_columns(history, columns)
        moments = []
        for column in columns:
            value = finite_or_null(F.col(quoted(column)))
            # Comparing min and max detects a constant column despite rounding error in sums.
            is_constant = F.min(value) == F.max(value)
            mean = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
            moments.append(
                F.array(mean, F.when(is_constant, 1.0).otherwise(F.stddev_pop(value)))
            )
        stats = dict(
            zip(columns, history.agg(F.array(moments)).first()[0], strict=True)
        )
        return cls(
            means={column: mean for column, (mean, _) in stats.items()},
            deviations={column: stddev for column, (_, stddev) in stats.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by ``save``."""
        return cls(**outputs.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the means and standard deviations as JSON."""
        outputs.write_json(spark, asdict(self), path)

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add a ``scaled_column`` for each fitted column. Non-finite values become null."""
        require_columns(lines, self.means)
        return lines.withColumns(
            {
                scaled_column(name): (finite_or_null(F.col(quoted(name))) - mean)
                / self.deviations[name]
                for name, mean in self.means.items()
            }
        )
