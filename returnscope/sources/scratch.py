"""Checkpointing and staging of intermediate results in storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from returnscope.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Order lines consist mostly of random IDs, which Spark's default codec cannot compress.
COMPACT_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder; a cluster gets an error.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="returnscope-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/returnscope/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for downstream steps that read it in full several times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, options: Mapping[str, str] = COMPACT_PARQUET
) -> DataFrame:
    """Materialize ``df`` as Parquet for downstream steps that each read only a few columns.

    The data is written to a new staging directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    staging_dir = new_folder(spark, "stage")
    df.write.options(**options).parquet(staging_dir)
    fs, hadoop_path = files.get_filesystem_and_path(spark, staging_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(staging_dir)
