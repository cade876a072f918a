"""Seven categorical encoding methods, fitted on historical data.

Fitted mappings remain distributed DataFrames, so high-cardinality columns such as customer IDs
are supported. Encoders add columns and keep the existing ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import is_labelled, quoted
from returnscope.functions.dates import date_sort_key
from returnscope.operators.codes import (
    ascending_codes,
    count_codes,
    assign_ordinal_codes,
    with_codes,
)
from returnscope.operators.frames import COLUMN_NAME, unpivot_as_strings
from returnscope.operators.onehot import OneHotEncoder
from returnscope.schema import require_columns
from returnscope.sources import outputs
from returnscope.sources.scratch import checkpoint

ENCODINGS = ("label", "onehot", "binary", "frequency", "target", "hash", "ordinal")

# Target encoding weights the category mean by a logistic function of its row count. These set
# the count at which the weight is 0.5 and the scale of the curve.
_TARGET_MIN_SAMPLES = 20
_TARGET_SMOOTHING = 10
# Number of most frequent values whose first-seen dates are broadcast.
_FREQUENT_VALUES = 2_000


class Encoder(Protocol):
    """Interface for fitted encoders that add encoded columns to a DataFrame."""

    def transform(self, lines: DataFrame) -> DataFrame:
        """Return ``lines`` with the encoded columns added."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted encoder to ``path``."""

    @property
    def output_columns(self) -> list[str]:
        """The numeric columns that ``transform`` adds."""


@dataclass(frozen=True)
class LookupEncoder:
    """Adds ``<column>_<suffix>`` from a lookup table of ``column_name``, ``value`` and ``code``."""

    codes: DataFrame
    columns: Sequence[str]
    suffix: str
    if_unseen: float | None = None
    if_null: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""
        version_dir = outputs.resolve_latest_path(spark, path)
        settings = outputs.read_json(spark, f"{version_dir}/settings")
        return cls(spark.read.parquet(f"{version_dir}/codes"), **settings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codes as Parquet and the settings as JSON."""
        settings = {
            name: value for name, value in vars(self).items() if name != "codes"
        }
        with outputs.new_version(spark, path) as version_dir:
            self.codes.write.parquet(f"{version_dir}/codes")
            outputs.write_json(spark, settings, f"{version_dir}/settings")

    @property
    def output_columns(self) -> list[str]:
        """The names of the encoded columns."""
        return [f"{column}_{self.suffix}" for column in self.columns]

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add an encoded column for each fitted column."""

        def apply_fallback(column: str, code: Column) -> Column:
            fallback = F.when(F.isnull(quoted(column)), self.if_null).otherwise(
                self.if_unseen
            )
            return F.coalesce(code, fallback)

        output_names = {column: f"{column}_{self.suffix}" for column in self.columns}
        return with_codes(lines, self.codes, output_names, apply_fallback)


@dataclass(frozen=True, kw_only=True)
class BinaryEncoder(LookupEncoder):
    """Adds each category's code as bit string ``<column>_bits`` and bits ``<column>_0`` onwards.

    The most significant bit comes first. Null and unseen values are encoded as all zeros.
    """

    widths: Mapping[str, int]

    @property
    def output_columns(self) -> list[str]:
        """The names of the individual bit columns."""
        return [
            f"{name}_{index}"
            for name, width in self.widths.items()
            for index in range(width)
        ]

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add the binary encoding of each fitted column."""
        bit_exprs = []
        for column, width in self.widths.items():
            code_col = quoted(f"{column}_{self.suffix}")
            bit_exprs.append(
                f"lpad(bin({code_col}), {width}, '0') AS {quoted(f'{column}_bits')}"
            )
            bit_exprs += [
                f"int(getbit({code_col}, {width - 1 - index})) AS {quoted(f'{column}_{index}')}"
                for index in range(width)
            ]
        return (
            super().transform(lines).selectExpr(*map(quoted, lines.columns), *bit_exprs)
        )


@dataclass(frozen=True)
class HashEncoder:
    """Hashes a row's values into shared count columns ``col_0`` onwards. Needs no fitting.

    A value's bucket is its MD5 digest modulo ``buckets``, which must be a power of two.
    """

    columns: Sequence[str]
    buckets: int = 8

    def __post_init__(self):
        if not 0 < self.buckets <= 2**16 or self.buckets.bit_count() != 1:
            raise ValueError(
                f"Buckets must be a power of two up to 65536, not {self.buckets}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""
        return cls(**outputs.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the column names and the number of buckets as JSON."""
        outputs.write_json(spark, asdict(self), path)

    @property
    def output_columns(self) -> list[str]:
        """The names of the bucket columns."""
        return [f"col_{bucket}" for bucket in range(self.buckets)]

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add a count column for each hash bucket."""
        require_columns(lines, self.columns)
        # Modulo a power of two, only the last hexadecimal digits of the digest matter.
        bucket_ids = {
            f"_bucket_{index}": F.expr(
                f"int(conv(right(md5(string({quoted(column)})), 4), 16, 10)) % {self.buckets}"
            )
            for index, column in enumerate(self.columns)
        }
        bucket_counts = {
            output_col: F.expr(
                " + ".join(f"int({name} <=> {bucket})" for name in bucket_ids)
            )
            for bucket, output_col in enumerate(self.output_columns)
        }
        return (
            lines.withColumns(bucket_ids).withColumns(bucket_counts).drop(*bucket_ids)
        )


def fit_label_encoder(history: DataFrame, columns: Sequence[str]) -> LookupEncoder:
    """Fit ``<column>_code``: a 0-based index in ascending category order, or null if unmatched."""
    return LookupEncoder(ascending_codes(history, columns), columns, "code")


def fit_ordinal_encoder(history: DataFrame, columns: Sequence[str]) -> LookupEncoder:
    """Fit ``<column>_ordinal``: the label encoder's codes cast to double."""
    codes_df = fit_label_encoder(history, columns).codes
    return LookupEncoder(
        codes_df.withColumn("code", F.expr("double(code)")), columns, "ordinal"
    )


def fit_binary_encoder(history: DataFrame, columns: Sequence[str]) -> BinaryEncoder:
    """Fit on typed lines, indexing categories from 1 in first-seen order by date and ``id``."""
    require_columns(history, ["order_date", "id"])
    keyed_df = history.withColumn(
        "seen", F.struct(date_sort_key(F.col("order_date")).alias("day"), "id")
    )
    first_seen_df = (
        _possibly_first(unpivot_as_strings(keyed_df, columns, keep=["seen"]))
        .groupBy(COLUMN_NAME, "value")
        .agg(F.min("seen").alias("seen"))
    )
    codes_df = assign_ordinal_codes(
        first_seen_df.select(COLUMN_NAME, "value", "seen.*"), ["day", "id"], start=1
    )
    widths = {
        name: max(size, 1).bit_length()
        for name, size in count_codes(codes_df, columns).items()
    }
    return BinaryEncoder(
        codes_df, columns, "number", if_unseen=0, if_null=0, widths=widths
    )


def fit_frequency_encoder(history: DataFrame, columns: Sequence[str]) -> LookupEncoder:
    """Fit ``<column>_share``: the category's fraction of all rows; 0 if unseen, null if null."""
    frequency = F.try_divide(F.count("*"), F.lit(history.count()))
    codes_df = (
        unpivot_as_strings(history, columns)
        .groupBy(COLUMN_NAME, "value")
        .agg(frequency.alias("code"))
    )
    return LookupEncoder(checkpoint(codes_df), columns, "share", if_unseen=0.0)


def fit_target_encoder(
    history: DataFrame, columns: Sequence[str], label: str | None
) -> LookupEncoder:
    """Fit ``<column>_rate``: the category's mean label, smoothed towards the global mean if rare.

    Null and unseen values fall back to the global mean.
    """
    if not label:
        raise ValueError("Target encoding needs the name of a label column")
    require_columns(history, [label])
    labelled_df = history.where(is_labelled(label))
    global_mean = labelled_df.agg(F.avg(label)).first()[0]
    weight = 1 / (1 + F.exp((_TARGET_MIN_SAMPLES - F.count("*")) / _TARGET_SMOOTHING))
    codes_df = (
        unpivot_as_strings(labelled_df, columns, keep=[label])
        .groupBy(COLUMN_NAME, "value")
        .agg((weight * F.avg(label) + (1 - weight) * global_mean).alias("code"))
    )
    return LookupEncoder(
        checkpoint(codes_df),
        columns,
        "rate",
        if_unseen=global_mean,
        if_null=global_mean,
    )


def fit_encoder(
    history: DataFrame,
    columns: Sequence[str],
    method: str = "onehot",
    label: str | None = None,
) -> Encoder:
    """Fit the encoder selected by ``method``. Only target encoding requires ``label``."""
    factories = {
        "binary": lambda: fit_binary_encoder(history, columns),
        "frequency": lambda: fit_frequency_encoder(history, columns),
        "hash": lambda: HashEncoder(columns),
        "label": lambda: fit_label_encoder(history, columns),
        "onehot": lambda: OneHotEncoder.fit(history, columns),
        "ordinal": lambda: fit_ordinal_encoder(history, columns),
        "target": lambda: fit_target_encoder(history, columns, label),
    }
    require_encoding(method)
    return factories[method]()


def load_encoder(spark: SparkSession, path: str, method: str) -> Encoder:
    """Load a saved encoder for the given encoding ``method``."""
    require_encoding(method)
    encoder_classes = {
        "binary": BinaryEncoder,
        "hash": HashEncoder,
        "onehot": OneHotEncoder,
    }
    return encoder_classes.get(method, LookupEncoder).load(spark, path)


def require_encoding(method: str) -> None:
    """Raise ``ValueError`` unless ``method`` is one of the ``ENCODINGS``."""
    if method not in ENCODINGS:
        raise ValueError(
            f"Unknown encoding {method!r}; choose from {', '.join(ENCODINGS)}"
        )


def _possibly_first(cells: DataFrame) -> DataFrame:
    """Filter out occurrences of frequent values after their first-seen date.

    Spark finds the minimum day with a hash aggregate, but must sort all candidate rows to find
    the minimum (day, id) struct.
    """
    value_stats_df = cells.groupBy(COLUMN_NAME, "value").agg(
        F.min("seen.day").alias("first_day"), F.count("*").alias("cells")
    )
    frequent_df = checkpoint(
        value_stats_df.orderBy(F.desc("cells")).limit(_FREQUENT_VALUES)
    )
    joined_df = cells.join(F.broadcast(frequent_df), [COLUMN_NAME, "value"], "left")
    return joined_df.where("first_day IS NULL OR seen.day = first_day").select(
        cells.columns
    )
