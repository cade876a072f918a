"""DuckDB SQL equivalents of the ``loading`` queries."""

from returnscope.queries.tables_sql import ALL_LINES, finite_or_null_sql, parse_date_sql
from returnscope.schema import CSV_NAMES, IDENTIFIER_COLUMNS, LINE_COLUMNS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

_ROW_CHECKS = (
    ("customer_birth_date", "bad_date", "IS NULL"),
    ("order_date", "bad_date", "IS NULL"),
    ("customer_birth_date", "future_date", "> DATE '2025-01-01'"),
    ("order_date", "future_date", "> DATE '2025-01-01'"),
    ("id", "missing", "IS NULL"),
    ("order_id", "missing", "IS NULL"),
    ("customer_id", "missing", "IS NULL"),
    ("product_department", "missing", "IS NULL"),
    ("product_cost", "negative", "< 0"),
    ("discount_pct", "negative", "< 0"),
    ("purchase_price", "negative", "< 0"),
    ("discount_pct", "over_limit", "> 100"),
)


def _parse_string_sql(column: str) -> str:
    field = f"fields[list_position(header, '{CSV_NAMES[column]}')]"
    return (
        f"IF({field} IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, {field})"
    )


def _parse_number_sql(column: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = finite_or_null_sql(f"try_cast({_parse_string_sql(column)} AS DOUBLE)")
    return f"IF(regexp_full_match({_parse_string_sql(column)}, '{number_pattern}'), {value}, NULL)"


def _build_violations_sql(select_expr: str, source: str) -> str:
    count_exprs = [
        (name, check, f"count(*) FILTER ({name} {cond})")
        for name, check, cond in _ROW_CHECKS
    ]
    count_exprs += [
        (name, "duplicate", f"count(*) - count(DISTINCT [{name}])")
        for name in IDENTIFIER_COLUMNS
    ]
    return " UNION ALL ".join(
        f"SELECT {select_expr}, '{name}' AS column_name, '{check}' AS check_name, "
        f"{count_expr} AS violations FROM {source}"
        for name, check, count_expr in count_exprs
    )


_RECORDS = f"""
    WITH parsed AS (
        SELECT *, min(line_no) OVER (PARTITION BY file_name) AS header_line_no,
            CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
                IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
            ] END AS fields
        FROM csv_lines WHERE replace(line_text, ' ', '') <> ''
    ),
    headers AS (SELECT file_name, fields AS header FROM parsed WHERE line_no = header_line_no),
    records AS (
        SELECT *, coalesce(len(fields) > len(header), true) AS is_malformed
        FROM parsed JOIN headers USING (file_name) WHERE line_no > header_line_no
    ),
    lines AS (
        SELECT file_name, line_no, dataset,
            {_parse_string_sql("id")} AS id,
            {_parse_string_sql("order_id")} AS order_id,
            {_parse_string_sql("customer_id")} AS customer_id,
            {_parse_string_sql("customer_state")} AS customer_state,
            {parse_date_sql(_parse_string_sql("customer_birth_date"))} AS customer_birth_date,
            {parse_date_sql(_parse_string_sql("order_date"))} AS order_date,
            {_parse_string_sql("product_department")} AS product_department,
            {_parse_string_sql("product_size")} AS product_size,
            {_parse_number_sql("product_cost")} AS product_cost,
            {_parse_number_sql("discount_pct")} AS discount_pct,
            {_parse_number_sql("purchase_price")} AS purchase_price,
            CASE {_parse_number_sql("returned")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS returned
        FROM records WHERE NOT is_malformed
    )
"""
_MISSING_HEADERS = ", ".join(
    f"IF(list_contains(header, '{CSV_NAMES[name]}'), NULL, '{CSV_NAMES[name]}')"
    for name in LINE_COLUMNS
)
_FAILURES = " UNION ALL ".join(
    f"SELECT dataset, id, '{name}' AS column_name, '{check}' AS check_name "
    f"FROM lines WHERE {name} {cond}"
    for name, check, cond in _ROW_CHECKS
)

INGESTED_LINES = f"{_RECORDS} SELECT * FROM lines"

MALFORMED_RECORDS = f"{_RECORDS} SELECT file_name, line_no, dataset, line_text FROM records WHERE is_malformed"

FILE_STATUSES = f"""
    {_RECORDS},
    files AS (
        SELECT file_name, headers.file_name IS NULL AS is_empty,
            (SELECT count(*) FROM records r WHERE r.file_name = f.file_name) AS record_count,
            (SELECT count(*) FROM records r WHERE r.file_name = f.file_name AND is_malformed)
                AS malformed_count,
            concat_ws(',', {_MISSING_HEADERS}) AS missing_columns
        FROM (SELECT DISTINCT file_name FROM csv_lines) f LEFT JOIN headers USING (file_name)
    )
    SELECT file_name,
        CASE WHEN is_empty THEN 'empty' WHEN malformed_count > 0 THEN 'malformed'
             WHEN missing_columns <> '' THEN 'missing_column' ELSE 'ok' END AS status,
        record_count, malformed_count, missing_columns
    FROM files
"""

VIOLATIONS_BY_FILE = f"""
    {_RECORDS}
    SELECT report.* FROM ({_build_violations_sql("file_name", "lines GROUP BY file_name")}) report
    JOIN headers USING (file_name)
    WHERE list_contains(header, (MAP {CSV_NAMES})[column_name])
"""

VIOLATIONS_BY_DATASET = f"""
    WITH lines AS {ALL_LINES}
    {_build_violations_sql("'train' AS dataset", "lines WHERE lines.dataset = 'train'")}
    UNION ALL
    {_build_violations_sql("'test' AS dataset", "lines WHERE lines.dataset = 'test'")}
"""

FAILED_CHECKS = f"WITH lines AS (SELECT DISTINCT * FROM {ALL_LINES}) {_FAILURES}"

TYPED_LINES = f"SELECT * FROM {ALL_LINES}"

DISTINCT_LINES = """
    SELECT DISTINCT * REPLACE (
        IF(isnan(discount_pct), NULL, discount_pct) AS discount_pct,
        IF(isnan(purchase_price), NULL, purchase_price) AS purchase_price
    ) FROM train_lines
"""

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_FORMATS = (
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2} " + _TIME_PATTERN, "%Y-%m-%d"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}T" + _TIME_PATTERN, "%Y-%m-%d"),
)
_DATE_PARSE_ATTEMPTS = ", ".join(
    f"""CASE WHEN regexp_full_match(date_text, '{pattern}') AND NOT contains(date_text, '0000')
        THEN try_strptime(date_text[:10], '{fmt}')::DATE END"""
    for pattern, fmt in _DATE_FORMATS
)
_DATE_STRINGS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS date_text FROM {table}"
    for table in ("train_lines", "test_lines", "predicted_lines")
    for column in ("order_date", "customer_birth_date")
    if (table, column) != ("predicted_lines", "customer_birth_date")
)

DATE_STRINGS_BY_FORMAT = f"""
    SELECT table_name, column_name, date_text,
        list_position([day IS NOT NULL FOR day IN days], true) AS form,
        list_any_value(days) AS parsed_date, line_count
    FROM (
        SELECT *, [{_DATE_PARSE_ATTEMPTS}] AS days, count(*) AS line_count
        FROM ({_DATE_STRINGS}) WHERE date_text IS NOT NULL GROUP BY ALL
    )
"""
