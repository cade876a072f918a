"""Reference DuckDB SQL for the exact ``exploration`` queries."""

from returnscope.plans.exploration import FLAGS, NUMERIC_COLUMNS, STRING_COLUMNS
from returnscope.queries.features_sql import FEATURED_DISTINCT_HISTORY
from returnscope.queries.tables_sql import (
    CUSTOMER_AGE,
    DISTINCT_HISTORY,
    HISTORY,
    QUARTILES,
    SEASON,
    SUMMARY,
    cells,
    histograms,
)
from returnscope.schema import (
    AMOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    HISTORY_SCHEMA,
    IDENTIFIER_COLUMNS,
)

_HISTORY_WITH_AGE = (
    f"(SELECT *, {CUSTOMER_AGE} AS customer_age FROM {DISTINCT_HISTORY})"
)
_OUTLIER_SIDE = """
    CASE WHEN q25 - 1.5 * (q75 - q25) - value > 1e-9 THEN 'low'
         WHEN value - (q75 + 1.5 * (q75 - q25)) > 1e-9 THEN 'high' END
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{data_type}' AS data_type,
        count(*) AS row_count,
        count({name}) FILTER ({f"NOT isnan({name})" if data_type == "double" else "true"})
            AS non_null_count,
        row_count - non_null_count AS null_count
    FROM train_lines
    """
    for position, (name, data_type) in enumerate(
        map(str.split, HISTORY_SCHEMA.split(",")), start=1
    )
)

KEY_UNIQUENESS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(DISTINCT {name}) AS distinct_count,
        row_count = distinct_count AS is_unique
    FROM (SELECT DISTINCT * FROM train_lines)
    """ for name in IDENTIFIER_COLUMNS)

FIRST_LINES = """
    SELECT (row_number() OVER (ORDER BY id))::INT AS place, * REPLACE (
        IF(isnan(discount_pct), NULL, discount_pct) AS discount_pct,
        IF(isnan(purchase_price), NULL, purchase_price) AS purchase_price
    ) FROM train_lines QUALIFY place <= 5
"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {SUMMARY} FROM {cells(HISTORY, [name], 'DOUBLE')}"
    for name in NUMERIC_COLUMNS
)

TEXT_SUMMARY = f"""
    WITH counts AS (
        SELECT column_name, value, count(*) AS n
        FROM {cells("train_lines", STRING_COLUMNS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY ALL
    )
    SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(n) AS distinct_count,
        first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT unnest({list(STRING_COLUMNS)}) AS column_name) LEFT JOIN counts USING (column_name)
    GROUP BY column_name
"""

CATEGORY_COUNTS = f"""
    SELECT column_name, value AS category, count(*) AS line_count,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS place
    FROM {cells(DISTINCT_HISTORY, [*CATEGORY_COLUMNS, "returned"], "VARCHAR")}
    WHERE value IS NOT NULL GROUP BY column_name, value
"""

UNSIZED_BY_DEPARTMENT = """
    SELECT product_department, count(*) AS line_count,
        (row_number() OVER (ORDER BY count(*) DESC, product_department))::INT AS place
    FROM train_lines WHERE product_size = '~' AND product_department IS NOT NULL
    GROUP BY product_department
"""

HIGH_COST_BY_DEPARTMENT = """
    WITH costly AS (SELECT DISTINCT * FROM train_lines WHERE product_cost > 55)
    SELECT product_department, count(*) AS line_count, (SELECT count(*) FROM costly) AS total_count,
        (row_number() OVER (ORDER BY count(*) DESC, product_department))::INT AS place
    FROM costly WHERE product_department IS NOT NULL GROUP BY product_department
"""

AMOUNT_HISTOGRAMS = histograms(
    cells(DISTINCT_HISTORY, AMOUNT_COLUMNS, "DOUBLE"), "column_name", 15
)

LINES_BY_YEAR = f"""
    WITH years AS (
        SELECT column_name, year(value)::INT AS calendar_year, count(*) AS line_count
        FROM {cells(DISTINCT_HISTORY, DATE_COLUMNS, "DATE")} WHERE value IS NOT NULL GROUP BY ALL
    ),
    ranges AS (
        SELECT column_name, min(calendar_year) AS lo, max(calendar_year) AS hi
        FROM years GROUP BY ALL
    ),
    binned AS (
        SELECT years.*,
            IF(lo = hi, 5, least(9, floor(10 * (calendar_year - lo) / (hi - lo))))::INT AS bin
        FROM years JOIN ranges USING (column_name)
    )
    SELECT *, (sum(line_count) OVER (PARTITION BY column_name, bin))::BIGINT AS bin_count
    FROM binned
"""

BOX_STATISTICS = f"""
    WITH amounts AS {cells(_HISTORY_WITH_AGE, [*AMOUNT_COLUMNS, "customer_age"], "DOUBLE", "returned,")},
    members AS (
        SELECT column_name, 'all' AS cohort, value FROM amounts
        UNION ALL SELECT column_name, 'returned', value FROM amounts WHERE returned = 1
        UNION ALL SELECT column_name, 'kept', value FROM amounts WHERE returned = 0
    ),
    quartiles AS (SELECT column_name, cohort, {QUARTILES} FROM members GROUP BY ALL)
    SELECT column_name, cohort, count(*) AS value_count, q25, q50, q75,
        least(q25, min(value) FILTER ({_OUTLIER_SIDE} IS NULL)) AS whisker_low,
        greatest(q75, max(value) FILTER ({_OUTLIER_SIDE} IS NULL)) AS whisker_high,
        count(*) FILTER ({_OUTLIER_SIDE} = 'low') AS low_outliers,
        count(*) FILTER ({_OUTLIER_SIDE} = 'high') AS high_outliers
    FROM members JOIN quartiles USING (column_name, cohort) WHERE value IS NOT NULL
    GROUP BY column_name, cohort, q25, q50, q75
"""

OUTLIERS = f"""
    WITH amounts AS {cells(DISTINCT_HISTORY, AMOUNT_COLUMNS, "DOUBLE", "id,")},
    quartiles AS (SELECT column_name, {QUARTILES} FROM amounts GROUP BY ALL)
    SELECT id, column_name, value AS amount, {_OUTLIER_SIDE} AS side
    FROM amounts JOIN quartiles USING (column_name) WHERE side IS NOT NULL
"""

TENURE_SUMMARY = f"""
    SELECT 'days_since_first_order' AS column_name, {SUMMARY} FROM (
        SELECT (order_date - min(order_date) OVER (PARTITION BY customer_id))::DOUBLE AS value
        FROM {DISTINCT_HISTORY} WHERE customer_id IS NOT NULL
    )
"""

COUNTS_BY_LABEL = f"""
    SELECT column_name AS feature, value AS category, returned, count(*) AS line_count
    FROM {cells(FEATURED_DISTINCT_HISTORY, [*CATEGORY_COLUMNS, *FLAGS], "VARCHAR", "returned,")}
    WHERE value IS NOT NULL AND returned IS NOT NULL GROUP BY ALL
"""

RETURN_PERCENT_BY_CATEGORY = f"""
    SELECT *, (
        row_number() OVER (PARTITION BY feature ORDER BY percent_returned DESC, category)
    )::INT AS place
    FROM (
        SELECT column_name AS feature, value AS category,
            count(*) FILTER (returned = 0) AS kept_count,
            count(*) FILTER (returned = 1) AS returned_count,
            100 * returned_count / count(*) AS percent_returned
        FROM {cells(DISTINCT_HISTORY, CATEGORY_COLUMNS, "VARCHAR", "returned,")}
        WHERE value IS NOT NULL AND returned IS NOT NULL GROUP BY column_name, value
    )
"""

SEASON_SHARES = f"""
    SELECT {SEASON} AS season, count(*) AS line_count,
        count(*) FILTER (returned = 0) / count(*) AS kept_share,
        count(*) FILTER (returned = 1) / count(*) AS returned_share
    FROM {DISTINCT_HISTORY} WHERE returned IS NOT NULL GROUP BY ALL
"""

CUSTOMERS_BY_RETURNS = """
    SELECT total_returns, count(*) AS customer_count FROM (
        SELECT count(DISTINCT id) FILTER (returned = 1) AS total_returns
        FROM train_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
    ) GROUP BY total_returns
"""

REPEAT_RETURNS_BY_DEPARTMENT = """
    WITH lines AS (SELECT DISTINCT * FROM train_lines WHERE returned IS NOT NULL),
    repeaters AS (SELECT customer_id FROM lines GROUP BY customer_id HAVING sum(returned) > 1),
    departments AS (
        SELECT product_department, count(*) AS line_count,
            count(*) FILTER (returned = 1) AS returned_count,
            count(repeaters.customer_id) FILTER (returned = 1) AS repeat_returned_count,
            100 * returned_count / line_count AS percent_returned,
            100 * repeat_returned_count / nullif(returned_count, 0) AS percent_from_repeaters
        FROM lines LEFT JOIN repeaters USING (customer_id)
        WHERE product_department IS NOT NULL GROUP BY product_department
    )
    SELECT *, (row_number() OVER (ORDER BY percent_returned DESC, product_department))::INT AS place
    FROM departments
"""
