"""The model feature matrix: encoded categorical features, then standardised numeric features.

Between steps, a one-hot matrix is stored compactly as one slot (indicator index) per categorical
feature plus the scaled numeric features. It is expanded only when an estimator or output file
needs every column. Other encodings map the categories to a few unscaled numeric columns.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from pyspark.ml import feature as mllib
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.concurrency import run_concurrently
from returnscope.functions.columns import is_labelled, quoted
from returnscope.operators.encoding import (
    Encoder,
    fit_encoder,
    load_encoder,
    require_encoding,
)
from returnscope.operators.onehot import slot_column
from returnscope.operators.scaling import StandardScaler, scaled_column
from returnscope.schema import LABEL, require_columns
from returnscope.sources import outputs
from returnscope.sources.scratch import stage_as_parquet

ONEHOT = "onehot"

# Sentinel for a category with no slot or code. Valid slots and codes are never negative.
_MISSING_CODE = -1


@dataclass(frozen=True)
class FeatureSet:
    """The input features of a matrix, in column order."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """All feature names, categorical first."""
        return [*self.categorical, *self.numeric]


FULL_FEATURES = FeatureSet(
    categorical=(
        "product_department",
        "product_size",
        "repeat_return_flag",
        "multi_item_order",
        "customer_state",
    ),
    numeric=(
        "recent_return_rate",
        "product_return_rate",
        "msrp",
        "price_sensitivity",
        "customer_age",
    ),
)
COMPACT_FEATURES = FeatureSet(
    categorical=("product_department", "product_size", "repeat_return_flag"),
    numeric=("recent_return_rate", "product_return_rate", "msrp", "price_sensitivity"),
)


@dataclass(frozen=True)
class MatrixEncoder:
    """A fitted category encoder and scaler that define the matrix columns and their order."""

    features: FeatureSet
    encoding: str
    categories: Encoder
    scaler: StandardScaler

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet, encoding: str = ONEHOT) -> Self:
        """Fit on ``df``, treating missing flags and numeric values as 0."""
        require_columns(df, features.columns)
        filled_df = df.fillna(0, features.columns)
        fit_tasks = [
            partial(fit_encoder, filled_df, features.categorical, encoding, LABEL),
            partial(StandardScaler.fit, filled_df, features.numeric),
        ]
        return cls(features, encoding, *run_concurrently(df.sparkSession, fit_tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""
        folder = outputs.resolve_latest_path(spark, path)
        settings = outputs.read_json(spark, f"{folder}/settings")
        features = FeatureSet(
            **{kind: tuple(names) for kind, names in settings["features"].items()}
        )
        categories = load_encoder(spark, f"{folder}/categories", settings["encoding"])
        return cls(
            features,
            settings["encoding"],
            categories,
            StandardScaler(**settings["scaler"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ordered feature names and all fitted state."""
        settings = {
            "features": asdict(self.features),
            "encoding": self.encoding,
            "scaler": asdict(self.scaler),
        }
        with outputs.new_version(spark, path) as folder:
            outputs.write_json(spark, settings, f"{folder}/settings")
            self.categories.save(spark, f"{folder}/categories")

    @property
    def width(self) -> int:
        """The number of matrix columns."""
        return (
            sum(self.indicator_counts)
            + len(self._coded_columns)
            + len(self.scaled_columns)
        )

    @property
    def column_names(self) -> list[str]:
        """The name of every matrix column, in order."""
        indicators = self.categories.indicators if self._is_onehot else []
        return [
            *(ind.name for ind in indicators),
            *self._coded_columns,
            *self.features.numeric,
        ]

    @property
    def indicator_counts(self) -> list[int]:
        """The number of indicators for each of the ``slot_columns``."""
        return list(self.categories.sizes.values()) if self._is_onehot else []

    @property
    def slot_columns(self) -> list[str]:
        """The names of the indicator index columns added by ``transform``."""
        return [
            slot_column(name) for name in self.features.categorical if self._is_onehot
        ]

    @property
    def scaled_columns(self) -> list[str]:
        """The names of the standardised numeric columns added by ``transform``."""
        return [scaled_column(name) for name in self.features.numeric]

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill missing flags and numeric values with 0, then add the encoded and scaled columns."""
        require_columns(df, self.features.columns)
        encode = (
            self.categories.with_slots if self._is_onehot else self.categories.transform
        )
        return self.scaler.transform(encode(df.fillna(0, self.features.columns)))

    def numbers(self) -> list[Column]:
        """Return the non-indicator matrix columns of a transformed DataFrame."""
        names = [*self._coded_columns, *self.scaled_columns]
        return [
            _fill_missing_code(name).alias(f"_number_{index}")
            for index, name in enumerate(names)
        ]

    def point(self) -> Column:
        """Pack a transformed row into a compact array: slots (-1 if null), then numeric values."""
        return F.array(
            *map(_fill_missing_code, self.slot_columns), *self.numbers()
        ).cast("array<double>")

    def with_vector(self, df: DataFrame, name: str) -> DataFrame:
        """Add an MLlib vector of all matrix columns to transformed rows, sparse if more compact."""
        input_columns = df.columns
        encoded_df = df.select("*", *self.numbers())
        assembler_inputs, first_slot = [], 0
        for column, size in zip(self.slot_columns, self.indicator_counts, strict=True):
            if size:
                # The extra last index represents a missing category and is dropped by MLlib.
                index_col = f"_index_{first_slot}"
                vector_col = f"_vector_{first_slot}"
                metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                index = F.coalesce(F.col(quoted(column)) - first_slot, F.lit(size))
                encoded_df = encoded_df.select(
                    "*", index.alias(index_col, metadata=metadata)
                )
                onehot_encoder = mllib.OneHotEncoder(
                    inputCol=index_col, outputCol=vector_col
                )
                encoded_df = onehot_encoder.fit(encoded_df).transform(encoded_df)
                assembler_inputs.append(vector_col)
                first_slot += size
        assembler_inputs += df.select(self.numbers()).columns
        assembled_df = mllib.VectorAssembler(
            inputCols=assembler_inputs, outputCol=name
        ).transform(encoded_df)
        return assembled_df.select(*map(quoted, input_columns), name)

    def wide_columns(self) -> list[str]:
        """Return a uniquely named SQL expression for each matrix column of a transformed row."""
        indicators = self.categories.indicator_expressions() if self._is_onehot else {}
        indicator_exprs = [
            f"{sql} AS {quoted(name)}" for name, sql in indicators.items()
        ]
        return [
            *indicator_exprs,
            *map(quoted, [*self._coded_columns, *self.scaled_columns]),
        ]

    @property
    def _is_onehot(self) -> bool:
        return self.encoding == ONEHOT

    @property
    def _coded_columns(self) -> list[str]:
        return [] if self._is_onehot else self.categories.output_columns


@dataclass(frozen=True)
class Matrix:
    """Labelled rows with their ``id``, as transformed by ``encoder``."""

    rows: DataFrame
    encoder: MatrixEncoder

    @classmethod
    def build(
        cls, features_df: DataFrame, features: FeatureSet, encoding: str = ONEHOT
    ) -> Self:
        """Fit an encoder on the labelled lines and encode them. Features are computed once."""
        return cls.encode(
            materialize_labelled_lines(features_df, features, [encoding]),
            features,
            encoding,
        )

    @classmethod
    def encode(cls, df: DataFrame, features: FeatureSet, encoding: str) -> Self:
        """Build a matrix from the output of ``materialize_labelled_lines``."""
        encoder = MatrixEncoder.fit(df, features, encoding)
        return cls(encoder.transform(df).drop("order_date", *features.columns), encoder)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows by ``condition``, keeping the same columns."""
        return type(self)(self.rows.where(condition), self.encoder)


def materialize_labelled_lines(
    lines: DataFrame, features: FeatureSet, encodings: Sequence[str]
) -> DataFrame:
    """Stage labelled feature rows as Parquet, keeping only the columns the ``encodings`` need."""
    for encoding in encodings:
        require_encoding(encoding)
    # Binary codes follow the order in which categories first appear.
    required_columns = [
        "id",
        LABEL,
        *features.columns,
        *(["order_date"] if "binary" in encodings else []),
    ]
    require_columns(lines, required_columns)
    return stage_as_parquet(
        lines.where(is_labelled()).select(*dict.fromkeys(required_columns))
    )


def _fill_missing_code(name: str) -> Column:
    return F.coalesce(F.col(quoted(name)), F.lit(_MISSING_CODE)).cast("double")
