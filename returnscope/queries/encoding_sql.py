"""Reference DuckDB SQL for the ``encoding`` queries."""

from collections.abc import Mapping, Sequence

from returnscope.queries.features_sql import (
    FEATURED_DISTINCT_HISTORY,
    FEATURED_HISTORY,
    FEATURED_NEW_LINES,
)
from returnscope.queries.tables_sql import ALL_LINES, HISTORY
from returnscope.schema import AMOUNT_COLUMNS

_CATEGORIES = {
    "state": "customer_state",
    "department": "product_department",
    "size": "product_size",
}
_CATEGORIES_WITH_CUSTOMER = {"customer": "customer_id", **_CATEGORIES}

_COMPACT_SLOTS = {
    "department": "product_department",
    "size": "product_size",
    "repeat": "coalesce(repeat_return_flag, 0)",
}
_FULL_SLOTS = {
    **_COMPACT_SLOTS,
    "multi_item": "coalesce(multi_item_order, 0)",
    "state": "customer_state",
}
_COMPACT_NUMERIC_FEATURES = (
    "recent_return_rate",
    "product_return_rate",
    "msrp",
    "price_sensitivity",
)
_FULL_NUMERIC_FEATURES = (*_COMPACT_NUMERIC_FEATURES, "customer_age")


def _build_encoding_sql(
    columns: Mapping[str, str], suffix: str, code_expr: str, select_template: str
) -> str:
    """Build an encoding query. In the template, ``{0}`` is the lookup table for column ``{1}``."""
    select_list = ", ".join(
        f"{select_template.format(f'{name}_codes', column)} AS {name}_{suffix}"
        for name, column in columns.items()
    )
    lookup_ctes = ", ".join(f"""{name}_codes AS (
            SELECT value, {code_expr} AS code FROM (SELECT *, {column} AS value FROM history)
            WHERE value IS NOT NULL GROUP BY value
        )""" for name, column in columns.items())
    joins = " ".join(
        f"LEFT JOIN {name}_codes ON {name}_codes.value = {column}"
        for name, column in columns.items()
    )
    return f"""
        WITH history AS (
            SELECT *, row_number() OVER (ORDER BY order_date NULLS LAST, id) AS turn FROM {HISTORY}
        ), {lookup_ctes}
        SELECT dataset, id, {select_list} FROM {ALL_LINES} {joins}
    """


def _build_indicators_sql(category_exprs: Sequence[str], train_table: str) -> str:
    categories = " UNION ".join(
        f"SELECT {feature_index} AS part, {expr}::VARCHAR AS category FROM {train_table}"
        for feature_index, expr in enumerate(category_exprs)
    )
    return f"""(
        SELECT *, (row_number() OVER (ORDER BY part, category) - 1)::INT AS slot
        FROM ({categories}) WHERE category IS NOT NULL
    )"""


def _build_scaling_sql(expr: str, train_table: str) -> str:
    stddev_expr = f"IF(min({expr}) = max({expr}), 1, stddev_pop({expr}))"
    return f"({expr} - (SELECT avg({expr}) FROM {train_table})) / (SELECT {stddev_expr} FROM {train_table})"


def _build_matrix_sql(
    history: str,
    category_exprs: Mapping[str, str],
    numeric_columns: Sequence[str],
    new: str = "",
) -> str:
    slot_columns = ", ".join(
        f"(SELECT slot FROM indicators WHERE part = {feature_index} AND category = {expr}::VARCHAR) "
        f"AS {name}_slot"
        for feature_index, (name, expr) in enumerate(category_exprs.items())
    )
    scaled_columns = ", ".join(
        f"{_build_scaling_sql(f'coalesce({n}, 0)', 'fitted')} AS scaled_{n}"
        for n in numeric_columns
    )
    return f"""
        WITH fitted AS (SELECT * FROM {history} WHERE returned IS NOT NULL),
        indicators AS {_build_indicators_sql(list(category_exprs.values()), "fitted")}
        SELECT id, {"" if new else "returned,"} {slot_columns}, {scaled_columns},
            (SELECT count(*) FROM indicators)::INT + {len(numeric_columns)} AS width
        FROM {new or "fitted"}
    """


def _build_bucket_count_sql(bucket: int) -> str:
    match_exprs = [
        f"coalesce(('0x' || right(md5({column}), 1))::INT % 8 = {bucket}, false)::INT"
        for column in _CATEGORIES_WITH_CUSTOMER.values()
    ]
    return f"{' + '.join(match_exprs)} AS col_{bucket}"


_SORTED_CODE = "row_number() OVER (ORDER BY value) - 1"
_OVERALL_RATE = "(SELECT avg(returned) FROM train_lines)"
_SMOOTHING_WEIGHT = "1 / (1 + exp(-(count(returned) - 20) / 10))"
_ACTIVE_INDICATORS = " UNION ALL ".join(f"""
    SELECT dataset, id, 'onehot__{column}_' || category AS indicator_name, slot,
        (SELECT count(*) FROM indicators)::INT AS width
    FROM lines JOIN indicators ON part = {feature_index} AND category = {column}
    """ for feature_index, column in enumerate(_CATEGORIES.values()))
_SCALED_AMOUNTS = ", ".join(
    f"{_build_scaling_sql(n, 'history')} AS scaled_{n}" for n in AMOUNT_COLUMNS
)

LABEL_CODES = _build_encoding_sql(
    _CATEGORIES_WITH_CUSTOMER, "code", _SORTED_CODE, "{0}.code"
)

ORDINALS = _build_encoding_sql(_CATEGORIES, "ordinal", _SORTED_CODE, "{0}.code::DOUBLE")

BINARY_CODES = _build_encoding_sql(
    _CATEGORIES_WITH_CUSTOMER,
    "bits",
    "row_number() OVER (ORDER BY min(turn))",
    "lpad(bin(coalesce({0}.code, 0)), "
    "(SELECT greatest(1, ceil(log2(count(*) + 1)))::INT FROM {0}), '0')",
)

FREQUENCY_SHARES = _build_encoding_sql(
    _CATEGORIES_WITH_CUSTOMER,
    "share",
    "count(*) / (SELECT count(*) FROM train_lines)",
    "IF({1} IS NULL, NULL, coalesce({0}.code, 0))",
)

TARGET_RATES = _build_encoding_sql(
    _CATEGORIES_WITH_CUSTOMER,
    "rate",
    f"{_SMOOTHING_WEIGHT} * avg(returned) + (1 - {_SMOOTHING_WEIGHT}) * {_OVERALL_RATE}",
    f"coalesce({{0}}.code, {_OVERALL_RATE})",
)

HASH_COUNTS = f"SELECT dataset, id, {', '.join(map(_build_bucket_count_sql, range(8)))} FROM {ALL_LINES}"

ONEHOT_INDICATORS = f"""
    WITH lines AS {ALL_LINES},
    indicators AS {_build_indicators_sql(list(_CATEGORIES.values()), "train_lines")}
    {_ACTIVE_INDICATORS}
"""

SCALED_AMOUNTS = (
    f"WITH history AS {HISTORY} SELECT dataset, id, {_SCALED_AMOUNTS} FROM {ALL_LINES}"
)

TRAINING_MATRIX = _build_matrix_sql(
    FEATURED_HISTORY, _FULL_SLOTS, _FULL_NUMERIC_FEATURES
)

SCORING_MATRIX = _build_matrix_sql(
    FEATURED_HISTORY, _FULL_SLOTS, _FULL_NUMERIC_FEATURES, new=FEATURED_NEW_LINES
)

COMPACT_MATRIX = _build_matrix_sql(
    FEATURED_DISTINCT_HISTORY, _COMPACT_SLOTS, _COMPACT_NUMERIC_FEATURES
)
