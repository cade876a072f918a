"""DuckDB SQL fragments shared by the other ``_sql`` modules.

The SQL uses plain window functions and favours readability over scalability.
"""

from collections.abc import Sequence

_DATE_PATTERNS = {
    "%Y-%m-%d": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "%m/%d/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
}


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a date, yielding null if it is invalid."""
    when_clauses = " ".join(
        f"WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '{fmt}')::DATE"
        for fmt, pattern in _DATE_PATTERNS.items()
    )
    return f"CASE WHEN contains({expr}, '0000') THEN NULL {when_clauses} END"


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that casts an expression to double, yielding null if it is not finite."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def build_typed_table_sql(table: str) -> str:
    """Build a subquery that casts the date and amount columns of an order line table."""
    return f"""(
        SELECT * REPLACE (
            {parse_date_sql("customer_birth_date")} AS customer_birth_date,
            {parse_date_sql("order_date")} AS order_date,
            {finite_or_null_sql("product_cost")} AS product_cost,
            {finite_or_null_sql("discount_pct")} AS discount_pct,
            {finite_or_null_sql("purchase_price")} AS purchase_price
        ) FROM {table}
    )"""


def cells(
    table: str, columns: Sequence[str], sql_type: str, id_columns: str = ""
) -> str:
    """Build SQL to unpivot ``columns`` to ``column_name`` and ``value``, keeping ``id_columns``."""
    selects = [
        f"SELECT {id_columns} '{name}' AS column_name, {name}::{sql_type} AS value FROM source"
        for name in columns
    ]
    return f"(WITH source AS (SELECT * FROM {table}) {' UNION ALL '.join(selects)})"


HISTORY = build_typed_table_sql("train_lines")
NEW_LINES = build_typed_table_sql("test_lines")
DISTINCT_HISTORY = f"(SELECT DISTINCT * FROM {HISTORY})"
ALL_LINES = f"""(
    SELECT 'train' AS dataset, * FROM {HISTORY}
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM {NEW_LINES}
)"""

SEASON = """
    CASE WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(order_date) IN (6, 7, 8) THEN 'Summer'
         WHEN month(order_date) IN (9, 10, 11) THEN 'Fall'
         ELSE 'Winter' END
"""
CUSTOMER_AGE = """(
    year(order_date) - year(customer_birth_date)
    - (strftime(order_date, '%m%d') < strftime(customer_birth_date, '%m%d'))::INT
)::INT"""
QUARTILES = """
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75
"""
SUMMARY = f"""
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, {QUARTILES}, max(value) AS maximum
"""


def histograms(source: str, keys: str, bins: int) -> str:
    """Build SQL that computes equal-width histograms of ``value``, grouped by ``keys``."""
    return f"""
        WITH present AS (SELECT * FROM {source} WHERE isfinite(value)),
        ranges AS (
            SELECT {keys},
                min(value) - IF(min(value) = max(value), 0.5, 0) AS lo,
                max(value) + IF(min(value) = max(value), 0.5, 0) AS hi
            FROM present GROUP BY ALL
        ),
        counts AS (
            SELECT {keys}, least({bins - 1}, floor({bins} * (value - lo) / (hi - lo))) AS bin,
                count(*) AS n
            FROM present JOIN ranges USING ({keys}) GROUP BY ALL
        )
        SELECT {keys}, bin::INT AS bin,
            lo + bin * (hi - lo) / {bins} AS bin_low,
            lo + (bin + 1) * (hi - lo) / {bins} AS bin_high,
            coalesce(n, 0) AS value_count
        FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges)
        LEFT JOIN counts USING ({keys}, bin)
    """
