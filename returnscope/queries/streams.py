"""Streaming jobs that each process all available data in a table and then stop.

Pass the ``output`` directory of a previous run to resume where that run stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from returnscope.models.learners import GRADIENT_BOOSTING, repartition_for_fitting
from returnscope.operators.features import COMPACT_INPUTS
from returnscope.operators.quality import QualityRules
from returnscope.plans.modelling import build_compact_matrix
from returnscope.queries import tables
from returnscope.queries.loading import AS_OF
from returnscope.schema import HISTORY_SCHEMA, NEW_LINES_SCHEMA
from returnscope.sources.scratch import new_folder
from returnscope.streaming.base import stream_lines
from returnscope.streaming.intake import LineIngestion, QualityMonitor
from returnscope.streaming.lookups import (
    CustomerLookup,
    DepartmentRates,
    RecentReturnRates,
)
from returnscope.streaming.scoring import (
    LineScoring,
    has_scoring_state,
    publish_scoring_state,
)


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the columns of incoming order lines and append each line to a table exactly once."""
    job = LineIngestion(spark, output or new_folder(spark, "line-ingestion"))
    return job.catch_up(_stream_new_lines(spark, data_dir))


def stream_quality_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Maintain running counts of data quality violations in incoming order lines."""
    job = QualityMonitor(
        spark, output or new_folder(spark, "quality-monitor"), QualityRules(as_of)
    )
    return job.catch_up(_stream_new_lines(spark, data_dir))


def stream_customer_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the customer repeat-return lookup as labelled order lines arrive."""
    job = CustomerLookup(spark, output or new_folder(spark, "customer-lookup"))
    return job.catch_up(_history(spark, data_dir))


def stream_department_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each department's return rate as labelled order lines arrive."""
    job = DepartmentRates(spark, output or new_folder(spark, "department-rates"))
    return job.catch_up(_history(spark, data_dir))


def stream_recent_return_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each customer's rolling return rate over their latest 10 order lines."""
    job = RecentReturnRates(spark, output or new_folder(spark, "recent-return-rates"))
    return job.catch_up(_history(spark, data_dir)).drop("latest_lines")


def stream_score_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming order lines with a boosted model trained on the compact feature set.

    The model is fitted and saved first if no scoring state exists.
    """
    output = output or new_folder(spark, "line-scoring")
    state_path = f"{output}/state"
    if not has_scoring_state(spark, state_path):
        history_df = tables.distinct(spark, data_dir, *COMPACT_INPUTS)
        model = GRADIENT_BOOSTING.fit(
            repartition_for_fitting(build_compact_matrix(history_df))
        )
        publish_scoring_state(model, history_df, state_path)
    return LineScoring(spark, output, state_path).catch_up(
        _stream_new_lines(spark, data_dir)
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines(spark, tables.path(data_dir, tables.HISTORY), HISTORY_SCHEMA)


def _stream_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines(
        spark, tables.path(data_dir, tables.NEW_LINES), NEW_LINES_SCHEMA
    )
