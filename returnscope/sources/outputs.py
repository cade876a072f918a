"""Versioned outputs that are replaced on a rerun and remain intact after a crash.

Each write goes to the next version directory under the output path (``v000001``,
``v000002``, ...) and is committed with a completion marker. Readers use the latest committed
version. Nothing is overwritten in place, so a job can read an output while replacing it. Each
output supports only one writer at a time.

A superseded version is deleted only if this process wrote it. The library deletes nothing
else, so versions from earlier runs remain until their owner expires them.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from returnscope.functions.columns import quoted
from returnscope.sources import files

_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")
_COMPLETE = "_COMPLETE"
_SCHEMA_FILE = "_schema.json"

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Versions this process has published and not yet deleted, by output path, oldest first.
_written_versions: defaultdict[str, list[str]] = defaultdict(list)


@contextmanager
def new_version(spark: SparkSession, path: str, keep: int | None = 1) -> Iterator[str]:
    """Yield a new version directory and publish it if the block exits without an error.

    Retains the latest ``keep`` versions written by this process, or all of them if ``None``.
    """
    versions = _list_all_versions(spark, path)
    version_dir = f"{path}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    yield version_dir
    files.write_text(spark, f"{version_dir}/{_COMPLETE}", "")
    _written_versions[path].append(version_dir)
    if keep is not None:
        delete_unused_versions(spark, path, needed=_written_versions[path][-keep:])


def delete_unused_versions(
    spark: SparkSession, path: str, needed: Collection[str]
) -> None:
    """Delete the output's versions written by this process, except those in ``needed``."""
    owned_versions = _written_versions[path]
    for version_dir in [
        version_dir for version_dir in owned_versions if version_dir not in needed
    ]:
        fs, hadoop_path = files.get_filesystem_and_path(spark, version_dir)
        fs.delete(hadoop_path, True)
        owned_versions.remove(version_dir)


def iter_published_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an output's published version directories, newest first."""
    for version in reversed(_list_all_versions(spark, path)):
        if files.exists(spark, f"{path}/{version}/{_COMPLETE}"):
            yield f"{path}/{version}"


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Return the latest published version directory, or ``path`` itself for unversioned data."""
    latest_path = next(iter_published_versions(spark, path), None)
    if latest_path:
        return latest_path
    if not files.exists(spark, path) or _list_all_versions(spark, path):
        raise FileNotFoundError(f"Nothing to read at {path}")
    return path


def write_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), keep: int = 1
) -> DataFrame:
    """Publish ``df`` as Parquet and return the published table."""
    spark = df.sparkSession
    with new_version(spark, path, keep) as version_dir:
        df.write.partitionBy(*partition_by).parquet(version_dir)
    published_df = spark.read.schema(df.schema).parquet(version_dir)
    return published_df.selectExpr(*map(quoted, df.columns))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table, or any Parquet file or directory."""
    return spark.read.parquet(resolve_latest_path(spark, path))


def write_csv(df: DataFrame, path: str) -> None:
    """Publish ``df`` as CSV files with a header and a sidecar schema file."""
    spark = df.sparkSession
    with new_version(spark, path) as version_dir:
        df.write.options(**_CSV_OPTIONS).csv(version_dir)
        files.write_text(spark, f"{version_dir}/{_SCHEMA_FILE}", df.schema.json())


def write_report(report_df: DataFrame, path: str) -> None:
    """Publish a report as a single CSV file. Its size should not grow with the input data."""
    write_csv(report_df.coalesce(1), path)


def read_csv(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Read CSV with a header, distinguishing empty strings from nulls.

    Output from ``write_csv`` is read with its saved schema. Other files must have single-line
    records so they can be read in parallel; their column types are inferred or left as strings.
    """
    data_path = resolve_latest_path(spark, path)
    # An unquoted empty field is always null. Setting nullValue to a sentinel that matches no
    # value stops Spark from also reading quoted empty strings as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    if not files.list_matching_names(spark, data_path, _SCHEMA_FILE):
        return reader.csv(data_path, inferSchema=infer_types)
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{data_path}/{_SCHEMA_FILE}"))
    )
    return reader.csv(data_path, schema, multiLine=True)


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Publish a small JSON document."""
    with new_version(spark, path) as version_dir:
        files.write_text(spark, f"{version_dir}/document.json", json.dumps(document))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document published by ``write_json``."""
    return json.loads(
        files.read_text(spark, f"{resolve_latest_path(spark, path)}/document.json")
    )


def _list_all_versions(spark: SparkSession, path: str) -> list[str]:
    """List an output's version names, including incomplete versions, oldest first."""
    names = filter(
        _VERSION_PATTERN.fullmatch, files.list_matching_names(spark, path, "v[0-9]*")
    )
    return sorted(names, key=lambda name: int(name[1:]))
