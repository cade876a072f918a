"""Encoding, scaling and feature matrix queries. Transformers are fitted on the history only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators.conversion import convert_types
from returnscope.operators.encoding import fit_encoder
from returnscope.operators.features import COMPACT_INPUTS, derive_scoring_features
from returnscope.operators.frames import union_with_tag
from returnscope.operators.matrix import MatrixEncoder
from returnscope.operators.onehot import OneHotEncoder
from returnscope.operators.scaling import StandardScaler, scaled_column
from returnscope.plans.modelling import build_compact_matrix
from returnscope.plans.training import build_training_matrix, publish_matrix
from returnscope.queries import tables
from returnscope.schema import AMOUNT_COLUMNS, CATEGORY_COLUMNS, LABEL
from returnscope.sources import outputs
from returnscope.sources.scratch import new_folder

# Maps each source column to the prefix of its encoded output column.
_SHORT_NAMES = {
    "customer_id": "customer",
    "customer_state": "state",
    "product_department": "department",
    "product_size": "size",
    "repeat_return_flag": "repeat",
    "multi_item_order": "multi_item",
}
_CATEGORIES_WITH_CUSTOMER = ("customer_id", *CATEGORY_COLUMNS)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode customer, state, department and size as consecutive integers."""
    return _encode(spark, data_dir, "label", _CATEGORIES_WITH_CUSTOMER, "code")


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode state, department and size as floating-point ordinals."""
    return _encode(spark, data_dir, "ordinal", CATEGORY_COLUMNS, "ordinal")


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary-encode customer, state, department and size in order of first appearance.

    The Parquet output also includes one numeric column per bit.
    """
    encoded = _encode_lines(spark, data_dir, "binary", _CATEGORIES_WITH_CUSTOMER)
    published = outputs.write_parquet(encoded, new_folder(spark, "binary-encoding"))
    return published.select(
        "dataset", "id", *_alias_short_names(_CATEGORIES_WITH_CUSTOMER, "bits")
    )


def encode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode customer, state, department and size as their relative frequency in the history."""
    return _encode(spark, data_dir, "frequency", _CATEGORIES_WITH_CUSTOMER, "share")


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode customer, state, department and size as their smoothed return rate."""
    return _encode(spark, data_dir, "target", _CATEGORIES_WITH_CUSTOMER, "rate")


def encode_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash customer, state, department and size into eight shared count columns."""
    lines = tables.read_all_lines(spark, data_dir).select(
        "dataset", "id", *_CATEGORIES_WITH_CUSTOMER
    )
    return (
        fit_encoder(lines, _CATEGORIES_WITH_CUSTOMER, "hash")
        .transform(lines)
        .drop(*_CATEGORIES_WITH_CUSTOMER)
    )


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's active state, department and size indicators using the saved encoder."""
    datasets = tables.read_datasets(spark, data_dir)
    path = new_folder(spark, "onehot-encoder")
    OneHotEncoder.fit(datasets["train"], CATEGORY_COLUMNS).save(spark, path)
    return OneHotEncoder.load(spark, path).set_indicators(
        union_with_tag(datasets), ["dataset", "id"]
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a scaler, then standardise cost, discount and price."""
    datasets = tables.read_datasets(spark, data_dir)
    path = new_folder(spark, "scaler")
    StandardScaler.fit(datasets["train"], AMOUNT_COLUMNS).save(spark, path)
    scaler = StandardScaler.load(spark, path)
    scaled = union_with_tag(
        {name: scaler.transform(lines) for name, lines in datasets.items()}
    )
    return scaled.select("dataset", "id", *map(scaled_column, AMOUNT_COLUMNS))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training matrix and return it with one-hot features as slot indices."""
    matrix = build_training_matrix(tables.read(spark, data_dir, tables.HISTORY))
    publish_matrix(matrix, new_folder(spark, "training-matrix"))
    return matrix.rows.select(
        "id", LABEL, *narrow_columns(matrix.encoder), _width_column(matrix.encoder)
    )


def compact_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compact seven-feature matrix used to compare individual models."""
    matrix = build_compact_matrix(tables.distinct(spark, data_dir, *COMPACT_INPUTS))
    return matrix.rows.select(
        "id", LABEL, *narrow_columns(matrix.encoder), _width_column(matrix.encoder)
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new lines with the saved encoder so their features match the training matrix."""
    history = tables.read_typed(spark, data_dir, tables.HISTORY)
    path = new_folder(spark, "encoder")
    build_training_matrix(history).encoder.save(spark, path)
    encoder = MatrixEncoder.load(spark, path)
    features_df = derive_scoring_features(
        history, tables.read_typed(spark, data_dir, tables.NEW_LINES)
    )
    return encoder.transform(features_df).select(
        "id", *narrow_columns(encoder), _width_column(encoder)
    )


def narrow_columns(encoder: MatrixEncoder) -> list[Column | str]:
    """Return the slot index columns, aliased to short names, and the scaled numeric columns."""
    return [
        *_alias_short_names(encoder.features.categorical, "slot"),
        *encoder.scaled_columns,
    ]


def _encode(
    spark: SparkSession,
    data_dir: str,
    method: str,
    columns: tuple[str, ...],
    suffix: str,
) -> DataFrame:
    encoded = _encode_lines(spark, data_dir, method, columns)
    return encoded.select("dataset", "id", *_alias_short_names(columns, suffix))


def _encode_lines(
    spark: SparkSession, data_dir: str, method: str, columns: tuple[str, ...]
) -> DataFrame:
    datasets = tables.read_datasets(spark, data_dir)
    encoder = fit_encoder(convert_types(datasets["train"]), columns, method, LABEL)
    lines = union_with_tag(datasets).select("dataset", "id", *columns)
    return encoder.transform(lines).drop(*columns)


def _alias_short_names(columns: tuple[str, ...], suffix: str) -> list[Column]:
    return [
        F.col(f"{name}_{suffix}").alias(f"{_SHORT_NAMES[name]}_{suffix}")
        for name in columns
    ]


def _width_column(encoder: MatrixEncoder) -> Column:
    return F.lit(encoder.width).alias("width")
