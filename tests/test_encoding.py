"""Example-based tests for the categorical encoders, standard scaler and feature matrix."""

import math

import pytest

from returnscope.operators import encoding
from returnscope.operators.encoding import HashEncoder, fit_encoder
from returnscope.operators.frames import create_local_df
from returnscope.operators.matrix import FeatureSet, Matrix
from returnscope.operators.onehot import OneHotEncoder
from returnscope.operators.scaling import StandardScaler
from returnscope.operators.skew import MAX_BROADCAST_SETTING
from returnscope.schema import MissingColumnsError
from tests.comparing import assert_same_rows, to_tuples, values_by_id
from tests.samples import make_typed_lines
from tests.settings import LARGE_DATA_CONF


def smoothed_mean(mean, count, global_mean=0.25):
    weight = 1 / (1 + math.exp(-(count - 20) / 10))
    return weight * mean + (1 - weight) * global_mean


# Expected encodings of M, L, S, the unseen XL and null for each method fitted on M, L, M, S.
EXAMPLES = {
    "label": {"product_size_code": [1, 0, 2, None, None]},
    "ordinal": {"product_size_ordinal": [1.0, 0.0, 2.0, None, None]},
    "frequency": {"product_size_share": [0.5, 0.25, 0.25, 0.0, None]},
    "target": {
        "product_size_rate": [
            smoothed_mean(0.5, 2),
            smoothed_mean(0, 1),
            smoothed_mean(0, 1),
            0.25,
            0.25,
        ]
    },
    "binary": {
        "product_size_bits": ["01", "10", "11", "00", "00"],
        "product_size_0": [0, 1, 1, 0, 0],
        "product_size_1": [1, 0, 1, 0, 0],
    },
    "onehot": {
        "onehot__product_size_L": [0.0, 1.0, 0.0, 0.0, 0.0],
        "onehot__product_size_M": [1.0, 0.0, 0.0, 0.0, 0.0],
        "onehot__product_size_S": [0.0, 0.0, 1.0, 0.0, 0.0],
    },
}


@pytest.fixture(scope="module")
def history(spark):
    return make_typed_lines(spark, product_size=[*"MLMS"], returned=[1, 0, 0, 0])


@pytest.mark.parametrize("method", EXAMPLES)
def test_saved_encoder_handles_known_unseen_and_null_values(
    spark, history, tmp_path, method
):
    encoder = fit_encoder(history, ["product_size"], method, label="returned")
    encoder.save(spark, str(tmp_path))
    new_lines_df = make_typed_lines(spark, product_size=[*"MLS", "XL", None])
    encoded_df = type(encoder).load(spark, str(tmp_path)).transform(new_lines_df)
    assert encoded_df.columns == [*new_lines_df.columns, *EXAMPLES[method]]
    for column, expected in EXAMPLES[method].items():
        assert values_by_id(encoded_df, column) == pytest.approx(expected)


def test_numeric_categories_sort_as_numbers(spark):
    lines_df = make_typed_lines(spark, product_cost=[10, 9, -1])
    encoded_df = fit_encoder(lines_df, ["product_cost"], "label").transform(lines_df)
    assert values_by_id(encoded_df, "product_cost_code") == [2, 1, 0]
    indicators = OneHotEncoder.fit(lines_df, ["product_cost"]).indicators
    assert [indicator.category for indicator in indicators] == ["-1.0", "9.0", "10.0"]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_one_hot_encoding_handles_high_cardinality(spark, set_conf, settings):
    set_conf(settings)
    lines_df = spark.range(12_000).selectExpr("id", "id % 2 AS parity")
    encoder = OneHotEncoder.fit(lines_df, ["parity", "id"])
    indicators_df = encoder.set_indicators(lines_df, ["id"]).where("slot > 1")
    assert_same_rows(
        indicators_df, [(n, f"onehot__id_{n}", n + 2, 12_002) for n in range(12_000)]
    )


def test_rejects_invalid_arguments(spark, history):
    with pytest.raises(ValueError, match="Unknown encoding 'morse'"):
        fit_encoder(history, ["product_size"], "morse")
    with pytest.raises(ValueError, match="label column"):
        fit_encoder(history, ["product_size"], "target")
    with pytest.raises(ValueError, match="power of two"):
        HashEncoder(["product_size"], buckets=6)
    with pytest.raises(ValueError, match="Unknown encoding 'morse'"):
        Matrix.build(history, FeatureSet(("product_size",), ()), "morse")
    with pytest.raises(MissingColumnsError, match="weight, height"):
        StandardScaler.fit(history, ["weight", "product_cost", "height"])


def test_scaler_uses_population_standard_deviation(spark):
    rows = [
        (1.0, 0.1, None),
        (2.0, 0.1, None),
        (3.0, 0.1, None),
        (math.inf, None, math.nan),
    ]
    df = create_local_df(spark, rows, "varied double, constant double, absent double")
    scaled_df = StandardScaler.fit(df, df.columns).transform(df).drop(*df.columns)
    expected = [(deviation * math.sqrt(1.5), 0.0, None) for deviation in (-1, 0, 1)]
    assert_same_rows(scaled_df, [*expected, (None, None, None)])


@pytest.mark.parametrize("method", ["frequency", "target", "label", "binary"])
def test_only_high_cardinality_column_uses_shuffle_join(spark, set_conf, method):
    customers = [f"customer-{index}" for index in range(60)]
    lines_df = make_typed_lines(
        spark, customer_id=customers, product_size=[*"SML"] * 20
    )
    columns = ["customer_id", "customer_state", "product_size"]
    encoder = fit_encoder(lines_df, columns, method, "returned")
    expected = to_tuples(encoder.transform(lines_df))
    set_conf({MAX_BROADCAST_SETTING: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    encoded_df = encoder.transform(lines_df)
    assert (
        encoded_df._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin")
        == 1
    )
    assert_same_rows(encoded_df, expected)


def test_first_occurrence_search_filters_frequent_values_to_earliest_date(
    spark, monkeypatch
):
    order_dates = ["2021-01-03", "2021-01-02", None, "2021-01-01", "2021-01-01", None]
    lines_df = make_typed_lines(spark, product_size=[*"MSMMML"], order_date=order_dates)
    candidate_dfs = []
    original_filter = encoding._possibly_first

    def spy_filter(values_df):
        candidate_dfs.append(original_filter(values_df))
        return candidate_dfs[0]

    monkeypatch.setattr(encoding, "_FREQUENT_VALUES", 1)
    monkeypatch.setattr(encoding, "_possibly_first", spy_filter)
    encoded_df = fit_encoder(lines_df, ["product_size"], "binary").transform(lines_df)
    assert values_by_id(encoded_df, "product_size_bits") == [
        "01",
        "10",
        "01",
        "01",
        "01",
        "11",
    ]
    assert candidate_dfs[0].count() == 4
