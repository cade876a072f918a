"""Check that every query with an exact result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from returnscope.queries import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql
from tests.settings import LARGE_DATA_CONF, session_settings

SQL_BY_QUERY = {
    loading.ingest_order_files: loading_sql.INGESTED_LINES,
    loading.malformed_records: loading_sql.MALFORMED_RECORDS,
    loading.check_order_files: loading_sql.FILE_STATUSES,
    loading.file_quality_report: loading_sql.VIOLATIONS_BY_FILE,
    loading.data_quality_report: loading_sql.VIOLATIONS_BY_DATASET,
    loading.quarantine_bad_lines: loading_sql.FAILED_CHECKS,
    loading.convert_column_types: loading_sql.TYPED_LINES,
    loading.date_form_report: loading_sql.DATE_STRINGS_BY_FORMAT,
    loading.distinct_lines: loading_sql.DISTINCT_LINES,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.exploration_features: features_sql.EXPLORATION_FEATURE_TABLE,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.lookup_scoring_features: features_sql.LOOKUP_SCORING_FEATURES,
    features.leak_free_features: features_sql.LEAK_FREE_FEATURES,
    features.merge_feature_table: features_sql.MERGED_FEATURE_TABLE,
    features.price_features: features_sql.PRICE_FEATURES,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.holiday_calendar: features_sql.LINES_ON_HOLIDAYS,
    features.recent_return_rate: features_sql.RECENT_RETURN_RATES,
    features.customer_timeline: features_sql.CUSTOMER_TIMELINES,
    features.customer_value: features_sql.CUSTOMER_VALUES,
    features.average_order_gaps: features_sql.AVERAGE_ORDER_GAPS,
    features.repeat_return_lookup: features_sql.CUSTOMER_LOOKUP,
    features.department_rate_lookup: features_sql.DEPARTMENT_LOOKUP,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.key_uniqueness: exploration_sql.KEY_UNIQUENESS,
    exploration.preview_lines: exploration_sql.FIRST_LINES,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.describe_categorical: exploration_sql.TEXT_SUMMARY,
    exploration.category_counts: exploration_sql.CATEGORY_COUNTS,
    exploration.unsized_lines_by_department: exploration_sql.UNSIZED_BY_DEPARTMENT,
    exploration.high_cost_by_department: exploration_sql.HIGH_COST_BY_DEPARTMENT,
    exploration.numeric_histograms: exploration_sql.AMOUNT_HISTOGRAMS,
    exploration.year_distribution: exploration_sql.LINES_BY_YEAR,
    exploration.box_statistics: exploration_sql.BOX_STATISTICS,
    exploration.outlier_lines: exploration_sql.OUTLIERS,
    exploration.describe_customer_tenure: exploration_sql.TENURE_SUMMARY,
    exploration.counts_by_label: exploration_sql.COUNTS_BY_LABEL,
    exploration.return_percent_by_category: exploration_sql.RETURN_PERCENT_BY_CATEGORY,
    exploration.season_return_shares: exploration_sql.SEASON_SHARES,
    exploration.return_frequency: exploration_sql.CUSTOMERS_BY_RETURNS,
    exploration.department_repeat_returns: exploration_sql.REPEAT_RETURNS_BY_DEPARTMENT,
    encoding.encode_label: encoding_sql.LABEL_CODES,
    encoding.encode_ordinal: encoding_sql.ORDINALS,
    encoding.encode_binary: encoding_sql.BINARY_CODES,
    encoding.encode_frequency: encoding_sql.FREQUENCY_SHARES,
    encoding.encode_target: encoding_sql.TARGET_RATES,
    encoding.encode_hash: encoding_sql.HASH_COUNTS,
    encoding.encode_onehot: encoding_sql.ONEHOT_INDICATORS,
    encoding.standard_scale: encoding_sql.SCALED_AMOUNTS,
    encoding.training_matrix: encoding_sql.TRAINING_MATRIX,
    encoding.compact_matrix: encoding_sql.COMPACT_MATRIX,
    encoding.scoring_matrix: encoding_sql.SCORING_MATRIX,
    evaluation.roc_auc: evaluation_sql.ROC_AUC_BY_MODEL,
    evaluation.classification_metrics: evaluation_sql.METRICS_BY_FOLD,
    evaluation.best_model_from_scores: evaluation_sql.LEADERBOARD,
    evaluation.cohort_summary_report: evaluation_sql.COHORT_SUMMARIES,
    evaluation.cohort_histograms: evaluation_sql.COHORT_HISTOGRAMS,
    evaluation.cohort_category_counts: evaluation_sql.COHORT_CATEGORY_COUNTS,
    evaluation.feature_drift_report: evaluation_sql.FEATURE_DRIFT,
    evaluation.riskiest_orders: evaluation_sql.RISKIEST_ORDERS,
    streams.stream_ingest_lines: streams_sql.DISTINCT_NEW_LINES,
    streams.stream_quality_counts: streams_sql.RUNNING_VIOLATIONS,
    streams.stream_customer_lookup: streams_sql.CUSTOMER_RETURNS,
    streams.stream_department_rates: streams_sql.DEPARTMENT_RETURNS,
    streams.stream_recent_return_rate: streams_sql.LATEST_RETURN_RATES,
}


@pytest.fixture(
    scope="module",
    params=[("shop_dir", {}), ("awkward_dir", LARGE_DATA_CONF), ("empty_dir", {})],
    ids=["shop", "awkward and spread out", "empty"],
)
def outcomes(request, spark):
    """Return the data directory and a future per query. Queries run concurrently for speed."""
    fixture_name, settings = request.param
    data_dir = request.getfixturevalue(fixture_name)

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in SQL_BY_QUERY
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query):
    data_dir, futures = outcomes
    assert_matches_sql(futures[query].result(), SQL_BY_QUERY[query], data_dir)
