"""Shared Spark session and test data fixtures."""

import os
import re
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from returnscope.session import build_session
from tests.samples import write_edge_case_tables, write_predictable_tables
from tests.settings import LARGE_DATA_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "returnscope tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, so prefer fast JIT compilation over full optimization.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session configuration for the duration of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(session_settings(spark, conf))


@pytest.fixture
def as_if_large(set_conf):
    """Force small inputs through the code paths used for large datasets."""
    set_conf(LARGE_DATA_CONF)


@pytest.fixture
def shuffle_keys(monkeypatch):
    """Record the first partitioning key of each hash shuffle in the test's Parquet writes."""
    keys = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        keys.extend(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return keys


@pytest.fixture(scope="session")
def shop_dir():
    """Return the directory of the shop dataset at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create small edge-case tables with nulls, ties, duplicates and skewed keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_dir):
    """Create empty tables with the same schemas as the edge-case tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def predictable_dir(tmp_path_factory):
    """Create a history with rule-based returns, plus new lines; both include a few edge cases."""
    data_dir = tmp_path_factory.mktemp("predictable")
    write_predictable_tables(data_dir)
    return str(data_dir)
