"""Test that streaming jobs match batch results regardless of micro-batching and restarts."""

import pyarrow.parquet as pq
import pytest

from returnscope.models.learners import GRADIENT_BOOSTING
from returnscope.operators.features import LOOKUP_FEATURES
from returnscope.operators.leak_free import (
    filter_end_of_day_rates,
    compute_next_line_rates,
)
from returnscope.operators.quality import QualityRules
from returnscope.operators.skew import MAX_BROADCAST_SETTING
from returnscope.plans.modelling import build_compact_matrix
from returnscope.queries import streams, streams_sql, tables
from returnscope.queries.loading import AS_OF
from returnscope.queries.streams_sql import SINGLE_LINE_FEATURES
from returnscope.schema import HISTORY_SCHEMA, NEW_LINES_SCHEMA
from returnscope.sources.keyed_table import BUCKET_COLUMN, collect_bucket_ids
from returnscope.sources.scratch import stage_as_parquet
from returnscope.streaming.base import stream_lines
from returnscope.streaming.intake import LineIngestion, QualityMonitor
from returnscope.streaming.lookups import (
    CustomerLookup,
    DepartmentRates,
    RecentReturnRates,
)
from returnscope.streaming.scoring import LineScoring, publish_scoring_state
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples, run_sql

SCHEMAS = {tables.HISTORY: HISTORY_SCHEMA, tables.NEW_LINES: NEW_LINES_SCHEMA}


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path):
    """Stream a table in three micro-batches, simulating a crash and restart in the second."""

    def run(make_job, table):
        rows = pq.read_table(tables.path(awkward_dir, table))
        input_dir = tmp_path / "inbox"
        batch_size = len(rows) // 3 + 1
        input_dir.mkdir()

        def run_batch(batch_id, output_dir):
            pq.write_table(
                rows.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
            stream_df = stream_lines(
                spark, str(input_dir), SCHEMAS[table], files_per_batch=1
            )
            return make_job(spark, str(output_dir)).catch_up(stream_df)

        run_batch(0, tmp_path / "output")
        run_batch(1, tmp_path / "output")
        # Delete the second batch's commit log entry so that it is replayed on restart.
        for name in ("1", ".1.crc"):
            (tmp_path / "output/progress/commits" / name).unlink()
        return run_batch(2, tmp_path / "output")

    return run


@pytest.mark.parametrize(
    ("make_job", "table", "sql"),
    [
        (LineIngestion, tables.NEW_LINES, streams_sql.DISTINCT_NEW_LINES),
        (
            lambda spark, output_dir: QualityMonitor(
                spark, output_dir, QualityRules(AS_OF)
            ),
            tables.NEW_LINES,
            streams_sql.RUNNING_VIOLATIONS,
        ),
        (CustomerLookup, tables.HISTORY, streams_sql.CUSTOMER_RETURNS),
        (DepartmentRates, tables.HISTORY, streams_sql.DEPARTMENT_RETURNS),
        (RecentReturnRates, tables.HISTORY, streams_sql.LATEST_RETURN_RATES),
    ],
    ids=["ingestion", "quality", "customers", "departments", "recent rates"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    run_with_a_crash, awkward_dir, make_job, table, sql
):
    assert_matches_sql(
        run_with_a_crash(make_job, table).drop("latest_lines"), sql, awkward_dir
    )


def test_streaming_predictions_match_batch_predictions(
    spark, run_with_a_crash, awkward_dir, tmp_path, request
):
    history_df = tables.distinct(spark, awkward_dir)
    model = GRADIENT_BOOSTING.with_settings(rounds=4).fit(
        build_compact_matrix(history_df)
    )
    request.getfixturevalue("as_if_large")
    publish_scoring_state(model, history_df, f"{tmp_path}/state")
    actual_df = run_with_a_crash(
        lambda spark, output_dir: LineScoring(spark, output_dir, f"{tmp_path}/state"),
        tables.NEW_LINES,
    )
    expected_df = model.score(
        spark.createDataFrame(run_sql(SINGLE_LINE_FEATURES, awkward_dir))
    )
    assert_same_rows(actual_df, to_tuples(expected_df.select(actual_df.columns)))


def test_scoring_single_customer_reads_only_matching_bucket(
    spark, awkward_dir, tmp_path
):
    history_df = tables.distinct(spark, awkward_dir)
    model = GRADIENT_BOOSTING.with_settings(rounds=1).fit(
        build_compact_matrix(history_df)
    )
    publish_scoring_state(model, history_df, str(tmp_path))
    job = LineScoring(spark, f"{tmp_path}/output", str(tmp_path))
    returns_by_customer = history_df.where(
        "returned = 1 AND customer_id IS NOT NULL"
    ).groupBy("customer_id")
    customer_id = returns_by_customer.count().where("count > 1").first().customer_id
    batch_df = history_df.where(history_df.customer_id == customer_id).drop("returned")
    (bucket_id,) = collect_bucket_ids(
        batch_df, "customer_id", int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    # Corrupt the other buckets and the customer lookup so that reading them fails the test.
    other_files = [
        f
        for f in tmp_path.rglob(f"{BUCKET_COLUMN}=*/part-*")
        if f.parent.name != f"{BUCKET_COLUMN}={bucket_id}"
    ]
    assert any("repeaters" in file.parts for file in other_files)
    for file in [*other_files, *tmp_path.glob("lookups/customers/*/part-*")]:
        file.write_bytes(bytes(file.stat().st_size))
    assert {row.repeat_return_flag for row in job.score(batch_df).collect()} == {1}


def test_scoring_query_computes_features_per_line(spark, awkward_dir):
    actual_df = streams.stream_score_lines(spark, awkward_dir).select(
        "id", *LOOKUP_FEATURES
    )
    expected_sql = (
        f"SELECT id, {', '.join(LOOKUP_FEATURES)} FROM ({SINGLE_LINE_FEATURES})"
    )
    assert_matches_sql(actual_df, expected_sql, awkward_dir)


def test_stream_preserves_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streams.stream_customer_lookup(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_query_resumes_from_checkpoint_in_output_dir(spark, awkward_dir, tmp_path):
    for _ in range(2):
        actual_df = streams.stream_customer_lookup(
            spark, awkward_dir, output=str(tmp_path)
        )
        assert_matches_sql(actual_df, streams_sql.CUSTOMER_RETURNS, awkward_dir)
    assert [path.name for path in (tmp_path / "progress/commits").glob("[0-9]*")] == [
        "0"
    ]


def test_end_of_day_rates_require_no_extra_shuffle(spark, capsys):
    history_df = spark.createDataFrame(
        [("1", "a", 0, 1), ("2", "a", 0, 0), ("3", "b", 0, 1), ("4", "b", None, 0)],
        "id string, customer_id string, day int, returned int",
    ).selectExpr("*", "date_from_unix_date(day) AS order_date")
    end_of_day_df = filter_end_of_day_rates(
        stage_as_parquet(compute_next_line_rates(history_df))
    )
    end_of_day_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(
        end_of_day_df.select("id", "next_rate"), [("2", 0.5), ("3", 1.0), ("4", 0.5)]
    )


def test_rates_are_shuffled_and_written_once_and_support_large_batches(
    spark, awkward_dir, tmp_path, set_conf, shuffle_keys
):
    history_df = tables.distinct(spark, awkward_dir)
    model = GRADIENT_BOOSTING.with_settings(rounds=1).fit(
        build_compact_matrix(history_df)
    )
    shuffle_keys.clear()
    publish_scoring_state(model, history_df, str(tmp_path))
    assert shuffle_keys == ["customer_id", BUCKET_COLUMN]
    file_metadata = map(pq.read_metadata, tmp_path.glob("history_rates/**/part-*"))
    rate_row_count = sum(
        meta.num_rows for meta in file_metadata if "next_rate" in meta.schema.names
    )
    assert rate_row_count == history_df.where("customer_id IS NOT NULL").count()

    set_conf({MAX_BROADCAST_SETTING: 2_000})
    batch_df = stage_as_parquet(
        tables.read_typed(spark, awkward_dir, tables.NEW_LINES).distinct()
    )
    scored_df = LineScoring(spark, f"{tmp_path}/output", str(tmp_path)).score(batch_df)
    expected_sql = (
        f"SELECT id, {', '.join(LOOKUP_FEATURES)} FROM ({SINGLE_LINE_FEATURES})"
    )
    assert_matches_sql(
        scored_df.select("id", *LOOKUP_FEATURES), expected_sql, awkward_dir
    )
