"""Test versioned outputs, keyed tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from returnscope.operators.frames import create_local_df
from returnscope.operators.lookups import (
    CUSTOMER_SCHEMA,
    DEPARTMENT_SCHEMA,
    read_lookup,
)
from returnscope.schema import MissingColumnsError
from returnscope.sources import outputs, scratch
from returnscope.sources.keyed_table import KeyedTable
from tests.comparing import assert_same_rows


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic edge cases: strings that CSV readers tend to alter.
    strings = [
        "",
        " a ",
        'b,"c"',
        "Women’s 😀",
        "d\ne",
        "f\r\ng",
        "h\ri",
        "j\\",
        "#k",
        "NULL",
        '"',
    ]
    rows = [(text, index / 7 or None) for index, text in enumerate([*strings, None])]
    outputs.write_csv(create_local_df(spark, rows, DEPARTMENT_SCHEMA), str(tmp_path))
    assert_same_rows(outputs.read_csv(spark, str(tmp_path)), rows, tolerance=0)
    assert_same_rows(
        read_lookup(spark, str(tmp_path), DEPARTMENT_SCHEMA), rows, tolerance=0
    )


def test_read_lookup_accepts_index_column_and_export_headers(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(",CustomerID,RepeatReturnFlag\n0,a,1\n7,b,0\n")
    assert_same_rows(
        read_lookup(spark, str(path), CUSTOMER_SCHEMA), [("a", 1), ("b", 0)]
    )
    with pytest.raises(MissingColumnsError, match="product_department"):
        read_lookup(spark, str(path), DEPARTMENT_SCHEMA)


def test_read_returns_latest_committed_version(spark, tmp_path):
    path = str(tmp_path)
    (tmp_path / "_notes.txt").write_text("not ours")

    def simulate_interrupted_write():
        with pytest.raises(InterruptedError), outputs.new_version(
            spark, path
        ) as version_dir:
            spark.range(9).write.parquet(version_dir)
            raise InterruptedError

    simulate_interrupted_write()
    with pytest.raises(FileNotFoundError):
        outputs.read_parquet(spark, path)
    outputs.write_parquet(spark.range(1), path)
    outputs.write_parquet(spark.range(2), path)
    simulate_interrupted_write()
    assert outputs.read_parquet(spark, path).count() == 2
    assert (tmp_path / "_notes.txt").exists()


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", max_pending=3)
    expected = {}
    for changes in ({"a": 1, "b": 1}, {"b": 2, "c": 2}, {"c": 3}, {}, {"a": None}):
        table.upsert(create_local_df(spark, changes.items(), "key string, value int"))
        expected |= changes
        assert_same_rows(table.read(), expected.items())


def test_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", max_pending=2)
    table.replace(spark.range(200).selectExpr("id", "0 AS value"))
    initial_files = set(table.read().inputFiles())
    for value in range(1, 8):
        batch_df = spark.range(1).selectExpr("id", f"{value} AS value")
        table.upsert(batch_df)
    bucket_files = set(table.read_around(batch_df).inputFiles())
    assert len({path.split("/")[-2] for path in bucket_files}) == 1
    assert (
        len(initial_files - set(table.read().inputFiles())) == 1
        and len(initial_files) > 1
    )
    assert len(list(outputs.iter_published_versions(spark, str(tmp_path)))) <= 4
    assert_same_rows(table.read(), [(0, 7), *((n, 0) for n in range(1, 200))])


def test_rerun_replaces_own_version_and_preserves_preexisting_files(spark, tmp_path):
    previous_run_dir = tmp_path / "v999999"
    spark.range(1).write.parquet(str(previous_run_dir))
    (previous_run_dir / "_COMPLETE").touch()
    (tmp_path / "v2_notes.txt").write_text("not ours")
    for row_count in (2, 3):
        outputs.write_parquet(spark.range(row_count), str(tmp_path))
        assert outputs.read_parquet(spark, str(tmp_path)).count() == row_count
    assert {path.name for path in tmp_path.iterdir()} == {
        "v999999",
        "v1000001",
        "v2_notes.txt",
    }


def test_staged_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in scratch.stage_as_parquet(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=yarn_context, conf={}))
