"""DuckDB SQL equivalents of the ``features`` queries."""

from returnscope.operators.features import EXPLORATION_FEATURES, FEATURES
from returnscope.queries.tables_sql import (
    ALL_LINES,
    CUSTOMER_AGE,
    DISTINCT_HISTORY,
    HISTORY,
    NEW_LINES,
    SEASON,
)

_HOLIDAYS = """(
    WITH days AS (
        SELECT range::DATE AS d FROM range(DATE '2016-12-01', DATE '2025-02-01', INTERVAL 1 DAY)
    ),
    observed AS (
        SELECT d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday_date
        FROM days
        WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
            OR (strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021)
            OR (isodow(d) = 1 AND month(d) IN (1, 2) AND ceil(day(d) / 7) = 3)
            OR (isodow(d) = 1 AND month(d) = 5 AND month(d + 7) = 6)
            OR (isodow(d) = 1 AND month(d) = 9 AND ceil(day(d) / 7) = 1)
            OR (isodow(d) = 1 AND month(d) = 10 AND ceil(day(d) / 7) = 2)
            OR (isodow(d) = 4 AND month(d) = 11 AND ceil(day(d) / 7) = 4)
    )
    SELECT * FROM observed WHERE year(holiday_date) BETWEEN 2017 AND 2024
)"""

_PRICE = """
    purchase_price * (1 - discount_pct) AS msrp,
    discount_pct / nullif(purchase_price * (1 - discount_pct), 0) AS price_sensitivity
"""
_CALENDAR = f"""
    {SEASON} AS season,
    dayname(order_date) AS day_of_week,
    IF(order_date IN {_HOLIDAYS}, 1, 0) AS holiday,
    {CUSTOMER_AGE} AS customer_age
"""


def _build_row_number_sql(source: str, tie_break: str = "") -> str:
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY customer_id ORDER BY order_date NULLS LAST, id {tie_break}
        ) AS place
        FROM {source}
    )"""


def _build_timelines_sql(source: str, tie_break: str = "") -> str:
    return f"""(
        SELECT *,
            IF(customer_id IS NULL, NULL, avg(returned) OVER (timeline ROWS 9 PRECEDING))
                AS recent_return_rate,
            IF(customer_id IS NULL, NULL, lag(order_date) OVER timeline) AS previous_order_date
        FROM {_build_row_number_sql(source, tie_break)}
        WINDOW timeline AS (PARTITION BY customer_id ORDER BY place)
    )"""


def _featured(source: str, unknown_gap: str = "0", tie_break: str = "") -> str:
    gap_expr = f"coalesce(order_date - previous_order_date, {unknown_gap})::DOUBLE"
    customer_exprs = {
        "repeat_return_flag": "IF(sum(returned) OVER customer > 1, 1, 0)",
        "customer_lifetime_value": "coalesce(sum(purchase_price) OVER customer, 0)",
        "avg_purchase_cost": "avg(purchase_price) OVER customer",
        "order_frequency": "count(*) OVER customer",
        "days_since_first_order": "(order_date - min(order_date) OVER customer)::INT",
        "days_between_orders": gap_expr,
        "avg_days_between_orders": f"avg({gap_expr}) OVER customer",
    }
    customer_features = ", ".join(
        f"IF(customer_id IS NULL, NULL, {expr}) AS {name}"
        for name, expr in customer_exprs.items()
    )
    return f"""(
        SELECT *, {_PRICE}, {_CALENDAR}, {customer_features},
            IF(order_id IS NULL, NULL, (count(*) OVER (PARTITION BY order_id) > 1)::INT)
                AS multi_item_order,
            IF(product_department IS NULL, NULL,
                avg(returned) OVER (PARTITION BY product_department)) AS product_return_rate
        FROM {_build_timelines_sql(source, tie_break)}
        WINDOW customer AS (PARTITION BY customer_id)
    )"""


FEATURED_HISTORY = _featured(HISTORY)
FEATURED_DISTINCT_HISTORY = _featured(DISTINCT_HISTORY, unknown_gap="NULL")

_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, 0) AS {name}"
    for name in FEATURES
    if name not in ("season", "day_of_week")
)
FEATURED_NEW_LINES = f"""(
    SELECT * REPLACE ({_FILLED_FEATURES}) FROM {_featured(ALL_LINES, tie_break=", dataset DESC")}
    WHERE dataset = 'test'
)"""

_MERGED_LINES = f"""(
    SELECT * FROM {DISTINCT_HISTORY}
    UNION ALL BY NAME
    SELECT DISTINCT * FROM {NEW_LINES} WHERE id NOT IN (SELECT id FROM train_lines)
)"""
_DISTINCT_HISTORY_AND_NEW = f"""(
    SELECT false AS is_new, * FROM history
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM {NEW_LINES}
)"""

FEATURE_TABLE = f"SELECT id, {', '.join(FEATURES)} FROM {FEATURED_HISTORY}"

EXPLORATION_FEATURE_TABLE = (
    f"SELECT id, {', '.join(EXPLORATION_FEATURES)} FROM {FEATURED_DISTINCT_HISTORY}"
)

SCORING_FEATURES = f"SELECT id, {', '.join(FEATURES)} FROM {FEATURED_NEW_LINES}"

MERGED_FEATURE_TABLE = (
    f"SELECT id, {', '.join(FEATURES)} FROM {_featured(_MERGED_LINES)}"
)

LOOKUP_SCORING_FEATURES = f"""
    WITH history AS {DISTINCT_HISTORY}
    SELECT id, product_department, product_size,
        IF((SELECT sum(returned) FROM history h WHERE h.customer_id = line.customer_id) > 1, 1, 0)
            AS repeat_return_flag,
        coalesce((
            SELECT avg(returned) FROM history h WHERE h.product_department = line.product_department
        ), 0) AS product_return_rate,
        recent_return_rate, {_PRICE}
    FROM {_build_timelines_sql(_DISTINCT_HISTORY_AND_NEW, ", is_new")} line WHERE is_new
"""

LEAK_FREE_FEATURES = f"""
    WITH lines AS (
        SELECT *,
            count(*) OVER customer_before AS earlier_lines,
            sum(returned) OVER customer_before AS earlier_returns,
            avg(returned) OVER department_before AS department_rate
        FROM {_build_timelines_sql(DISTINCT_HISTORY)}
        WINDOW customer_before AS (
            PARTITION BY customer_id ORDER BY order_date NULLS LAST
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ),
        department_before AS (
            PARTITION BY product_department ORDER BY order_date NULLS LAST
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
    )
    SELECT line.id,
        IF(line.order_date IS NULL OR line.customer_id IS NULL, NULL,
            IF(line.earlier_returns > 1, 1, 0)) AS repeat_return_flag,
        IF(line.order_date IS NULL OR line.product_department IS NULL, NULL, line.department_rate)
            AS product_return_rate,
        IF(line.order_date IS NULL, NULL, earlier.recent_return_rate) AS recent_return_rate
    FROM lines line LEFT JOIN lines earlier
        ON earlier.customer_id = line.customer_id AND earlier.place = line.earlier_lines
"""

PRICE_FEATURES = f"SELECT id, {_PRICE} FROM {HISTORY}"

CALENDAR_FEATURES = f"SELECT id, {_CALENDAR} FROM {HISTORY}"

LINES_ON_HOLIDAYS = f"""
    SELECT holiday_date, count(id) AS line_count
    FROM {_HOLIDAYS} LEFT JOIN {HISTORY} ON order_date = holiday_date GROUP BY ALL
"""

RECENT_RETURN_RATES = f"SELECT id, customer_id, order_date, recent_return_rate FROM {_build_timelines_sql(HISTORY)}"

CUSTOMER_TIMELINES = f"""
    SELECT customer_id, place, id, order_date, previous_order_date,
        coalesce(order_date - previous_order_date, 0)::DOUBLE AS days_between_orders
    FROM {_build_timelines_sql(HISTORY)} WHERE customer_id IS NOT NULL
"""

CUSTOMER_VALUES = f"""
    SELECT customer_id, min(order_date) AS first_order_date, count(*) AS order_frequency,
        coalesce(sum(purchase_price), 0) AS customer_lifetime_value,
        avg(purchase_price) AS avg_purchase_cost,
        count(*) FILTER (returned = 1) AS total_returns,
        (total_returns > 1)::INT AS repeat_return_flag
    FROM {DISTINCT_HISTORY} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

AVERAGE_ORDER_GAPS = f"""
    SELECT customer_id, count(*) AS line_count, count(order_date) AS dated_count,
        avg(coalesce(order_date - previous_order_date, 0)) AS avg_days_between_orders,
        avg(order_date - previous_order_date) AS avg_gap_skip_first
    FROM {_build_timelines_sql(HISTORY)} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_LOOKUP = """
    SELECT customer_id, IF(sum(returned) > 1, 1, 0) AS repeat_return_flag
    FROM train_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DEPARTMENT_LOOKUP = """
    SELECT product_department, avg(returned) AS product_return_rate
    FROM train_lines WHERE product_department IS NOT NULL GROUP BY product_department
"""
