"""Reference DuckDB SQL for the exact ``evaluation`` queries."""

from returnscope.operators.matrix import FULL_FEATURES
from returnscope.queries.features_sql import FEATURED_HISTORY, FEATURED_NEW_LINES
from returnscope.queries.tables_sql import (
    SUMMARY,
    cells,
    finite_or_null_sql,
    histograms,
)
from returnscope.schema import CATEGORY_COLUMNS

_SCORES = (
    "(SELECT DISTINCT * FROM fold_scores WHERE returned IN (0, 1) AND isfinite(score))"
)

_COHORT_VALUES = f"""(
    SELECT cohort AS prediction, column_name, {finite_or_null_sql("cell")} AS value
    FROM (SELECT prediction AS cohort, COLUMNS(* EXCLUDE (id, order_id))::DOUBLE FROM scored_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (cohort))))
)"""


def _build_roc_auc_sql(group_keys: str) -> str:
    """Build SQL that computes ROC AUC from the positive-class rank sum, averaging tied ranks."""
    return f"""
        SELECT {group_keys},
            count(*) FILTER (returned = 1) AS returned_count,
            count(*) FILTER (returned = 0) AS kept_count,
            (sum(mean_rank * returned) - returned_count * (returned_count + 1) / 2)
                / nullif(returned_count * kept_count, 0) AS roc_auc
        FROM (
            SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
            FROM {_SCORES} WINDOW ascending AS (PARTITION BY {group_keys} ORDER BY score)
        ) GROUP BY {group_keys}
    """


ROC_AUC_BY_MODEL = _build_roc_auc_sql("model_name")

METRICS_BY_FOLD = f"""
    SELECT model_name, fold,
        count(*) FILTER (score > 0.5 AND returned = 1) AS tp,
        count(*) FILTER (score > 0.5 AND returned = 0) AS fp,
        count(*) FILTER (score <= 0.5 AND returned = 1) AS fn,
        count(*) FILTER (score <= 0.5 AND returned = 0) AS tn,
        (tp + tn) / count(*) AS accuracy,
        IF(tp = 0, 0, tp / (tp + fp)) AS "precision",
        IF(tp = 0, 0, tp / (tp + fn)) AS recall,
        IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
        avg(pow(score - returned, 2)) AS brier
    FROM {_SCORES} GROUP BY model_name, fold
"""

LEADERBOARD = f"""
    WITH means AS (
        SELECT model_name, count(*)::INT AS fold_count, avg(roc_auc) AS roc_auc,
            avg(accuracy) AS accuracy, avg("precision") AS "precision", avg(recall) AS recall,
            avg(f1) AS f1, avg(brier) AS brier
        FROM ({METRICS_BY_FOLD}) JOIN ({_build_roc_auc_sql("model_name, fold")}) USING (model_name, fold)
        GROUP BY model_name
    )
    SELECT *, (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name))::INT AS place,
        place = 1 AS is_best
    FROM means
"""

COHORT_SUMMARIES = (
    f"SELECT prediction, column_name, {SUMMARY} FROM {_COHORT_VALUES} GROUP BY ALL"
)

COHORT_HISTOGRAMS = histograms(_COHORT_VALUES, "prediction, column_name", 30)

RISKIEST_ORDERS = """
    SELECT order_id,
        (row_number() OVER (ORDER BY max(return_probability) DESC, order_id))::INT AS place,
        max(return_probability) AS top_probability, count(DISTINCT id) AS line_count
    FROM scored_lines WHERE order_id IS NOT NULL AND isfinite(return_probability)
    GROUP BY order_id QUALIFY place <= 100
"""

COHORT_CATEGORY_COUNTS = """
    SELECT prediction, column_name, category, count(*) AS line_count,
        row_number() OVER (
            PARTITION BY prediction, column_name ORDER BY count(*) DESC, category
        )::INT AS place
    FROM predicted_lines UNPIVOT (category FOR column_name IN (
        customer_state, order_date, product_department, product_size, promo_code
    ))
    GROUP BY prediction, column_name, category
"""

_FILLED_FEATURES = ", ".join(
    name if name in CATEGORY_COLUMNS else f"coalesce({name}, 0) AS {name}"
    for name in FULL_FEATURES.columns
)

FEATURE_DRIFT = f"""
    WITH sides AS (
        SELECT false AS is_new, {_FILLED_FEATURES} FROM {FEATURED_HISTORY} WHERE returned IN (0, 1)
        UNION ALL SELECT true, {_FILLED_FEATURES} FROM {FEATURED_NEW_LINES}
    ),
    sizes AS (
        SELECT count(*) FILTER (NOT is_new) AS train_count, count(*) FILTER (is_new) AS new_count
        FROM sides
    ),
    categories AS (
        SELECT column_name, value, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b
        FROM {cells("sides", FULL_FEATURES.categorical, "VARCHAR", "is_new,")} GROUP BY ALL
    ),
    numbers AS (
        SELECT *, count(*) FILTER (NOT is_new) OVER up AS a, count(*) FILTER (is_new) OVER up AS b
        FROM {cells("sides", FULL_FEATURES.numeric, "DOUBLE", "is_new,")}
        WINDOW up AS (PARTITION BY column_name ORDER BY value)
    ),
    measured AS (
        SELECT column_name AS feature, sum(abs(a / train_count - b / new_count)) / 2 AS distance,
            sum(b) FILTER (a = 0 AND value IS NOT NULL) AS unseen
        FROM categories, sizes GROUP BY ALL
        UNION ALL BY NAME
        SELECT column_name AS feature, max(abs(a / train_count - b / new_count)) AS distance,
            avg(value) FILTER (NOT is_new) AS train_mean, avg(value) FILTER (is_new) AS new_mean
        FROM numbers, sizes GROUP BY ALL
    )
    SELECT feature, train_count, new_count, train_mean, new_mean,
        IF(feature IN {FULL_FEATURES.numeric}, NULL, coalesce(unseen, 0))::BIGINT AS unseen_count,
        IF(least(train_count, new_count) > 0, distance, NULL) AS distance
    FROM (SELECT *, unnest({FULL_FEATURES.columns}) AS feature FROM sizes)
    LEFT JOIN measured USING (feature)
"""
