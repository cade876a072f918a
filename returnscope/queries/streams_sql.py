"""DuckDB SQL for the expected results of the ``streams`` queries once all input is processed."""

from returnscope.queries.features_sql import LOOKUP_SCORING_FEATURES
from returnscope.queries.loading_sql import VIOLATIONS_BY_DATASET
from returnscope.queries.tables_sql import DISTINCT_HISTORY, NEW_LINES

DISTINCT_NEW_LINES = f"SELECT DISTINCT * FROM {NEW_LINES}"

RUNNING_VIOLATIONS = f"""
    SELECT column_name, check_name, violations, (SELECT count(*) FROM test_lines) AS row_count
    FROM ({VIOLATIONS_BY_DATASET}) WHERE dataset = 'test' AND check_name <> 'duplicate'
"""

CUSTOMER_RETURNS = """
    SELECT customer_id, count(*) FILTER (returned = 1) AS total_returns,
        (total_returns > 1)::INT AS repeat_return_flag
    FROM train_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DEPARTMENT_RETURNS = """
    SELECT product_department, count(returned) AS labelled_count,
        count(*) FILTER (returned = 1) AS returned_count, avg(returned) AS product_return_rate
    FROM train_lines WHERE product_department IS NOT NULL GROUP BY product_department
"""

LATEST_RETURN_RATES = f"""
    SELECT customer_id, count(*)::INT AS window_count, arg_min(id, age) AS last_id,
        avg(returned) AS recent_return_rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id ORDER BY order_date DESC NULLS FIRST, id DESC
        ) AS age
        FROM {DISTINCT_HISTORY} WHERE customer_id IS NOT NULL
    ) WHERE age <= 10 GROUP BY customer_id
"""

# Features for each distinct new order line, computed independently of the other new lines.
SINGLE_LINE_FEATURES = f"""
    WITH earlier AS (
        SELECT line.id, past.returned
        FROM (SELECT DISTINCT * FROM {NEW_LINES}) line
        JOIN {DISTINCT_HISTORY} past USING (customer_id)
        WHERE (coalesce(past.order_date, 'infinity'), past.id)
            <= (coalesce(line.order_date, 'infinity'), line.id)
        QUALIFY row_number() OVER (
            PARTITION BY line.id ORDER BY past.order_date DESC NULLS FIRST, past.id DESC
        ) <= 9
    )
    SELECT DISTINCT * REPLACE (
        coalesce((SELECT avg(returned) FROM earlier WHERE id = line.id), 0) AS recent_return_rate,
        coalesce(msrp, 0) AS msrp,
        coalesce(price_sensitivity, 0) AS price_sensitivity
    ) FROM ({LOOKUP_SCORING_FEATURES}) line
"""
