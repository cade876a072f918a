"""A bucketed Parquet table that holds one row per key and supports upserts."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from returnscope.sources import files, outputs
from returnscope.sources.scratch import COMPACT_PARQUET

BUCKET_COLUMN = "_bucket"

_VERSION_COLUMN = "_version"
_LAYOUT_FILE = "_layout.json"


def compute_bucket_id(column: str, num_buckets: int) -> Column:
    """Return the zero-based hash bucket ID for each value of ``column``."""
    return F.pmod(F.hash(column), F.lit(num_buckets))


def collect_bucket_ids(rows: DataFrame, column: str, num_buckets: int) -> list[int]:
    """Collect the distinct bucket IDs for the values of ``column``."""
    return [
        bucket
        for (bucket,) in rows.select(compute_bucket_id(column, num_buckets))
        .distinct()
        .collect()
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores each bucket as a base snapshot plus delta layers.

    An upsert writes only the changed rows and is idempotent, so an interrupted job can simply
    be rerun. A bucket is compacted into a new snapshot after ``max_pending`` upserts to it,
    and buckets that a batch does not affect are neither read nor written. Rows are bucketed
    by the key, or by ``bucket_by``, which must never change for a given key. The bucket count
    is the number of shuffle partitions at table creation.

    Set ``comes_partitioned`` to skip a shuffle when the input is already hash-partitioned by the
    bucketing column. Setting it incorrectly only produces more files.
    """

    spark: SparkSession
    path: str
    key: str
    bucket_by: str | None = None
    max_pending: int = 16
    comes_partitioned: bool = False

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return any(outputs.iter_published_versions(self.spark, self.path))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        num_buckets = self._shuffle_partitions()
        self._publish(
            rows, {"schema": rows.schema.jsonValue(), "layers": [[]] * num_buckets}
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows`` by key. The input must have one row per key."""
        if not self.exists():
            self.replace(rows)
            return
        layout = self._publish(rows, self._layout())
        to_compact = {
            n
            for n, layers in enumerate(layout["layers"])
            if len(layers) > self.max_pending
        }
        if to_compact:
            self._publish(
                self._read(layout, to_compact),
                layout,
                replacing=to_compact,
                is_scattered=True,
            )

    def replace_around(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Overwrite the buckets that ``keys_df`` maps to with ``rows``; none may end up empty."""
        layout = self._layout()
        bucket_ids = collect_bucket_ids(
            keys_df, self.bucket_by or self.key, len(layout["layers"])
        )
        self._publish(rows, layout, replacing=set(bucket_ids))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        layout = self._layout()
        return self._read(layout, range(len(layout["layers"])))

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return all current rows in the buckets that ``keys_df`` maps to."""
        layout = self._layout()
        column = self.bucket_by or self.key
        return self._read(
            layout, collect_bucket_ids(keys_df, column, len(layout["layers"]))
        )

    def _shuffle_partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _layout(self) -> dict:
        """Load the table's ``schema`` and ``layers`` (each bucket's versions, oldest first)."""
        latest_path = outputs.resolve_latest_path(self.spark, self.path)
        return json.loads(files.read_text(self.spark, f"{latest_path}/{_LAYOUT_FILE}"))

    def _publish(
        self,
        rows: DataFrame,
        old_layout: dict,
        replacing: Collection[int] = (),
        is_scattered: bool = False,
    ) -> dict:
        """Append ``rows`` to their buckets as a new layer, overwriting buckets in ``replacing``."""
        with outputs.new_version(self.spark, self.path, keep=None) as version_dir:
            version = version_dir.rpartition("/")[2]
            bucket_id = compute_bucket_id(
                self.bucket_by or self.key, len(old_layout["layers"])
            )
            bucketed_df = rows.withColumns(
                {
                    BUCKET_COLUMN: bucket_id,
                    _VERSION_COLUMN: F.lit(version[1:]).cast("long"),
                }
            )
            is_aligned = len(old_layout["layers"]) == self._shuffle_partitions()
            if is_scattered or not (self.comes_partitioned and is_aligned):
                bucketed_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
            bucketed_df.write.options(**COMPACT_PARQUET).partitionBy(
                BUCKET_COLUMN
            ).parquet(version_dir)
            written_names = set(files.list_matching_names(self.spark, version_dir))
            layers = [
                (
                    [version]
                    if n in replacing
                    else old_layers
                    + [version] * (f"{BUCKET_COLUMN}={n}" in written_names)
                )
                for n, old_layers in enumerate(old_layout["layers"])
            ]
            new_layout = old_layout | {"layers": layers}
            files.write_text(
                self.spark, f"{version_dir}/{_LAYOUT_FILE}", json.dumps(new_layout)
            )
        # Retain the previous layout's versions for one more write, as readers may still need them.
        retained_versions = {version}.union(*layers, *old_layout["layers"])
        outputs.delete_unused_versions(
            self.spark, self.path, {f"{self.path}/{v}" for v in retained_versions}
        )
        return new_layout

    def _read(self, layout: dict, bucket_ids: Collection[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(layout["schema"]).add(_VERSION_COLUMN, "long")
        )
        layer_paths = [
            [f"{self.path}/{v}/{BUCKET_COLUMN}={n}" for v in layout["layers"][n]]
            for n in bucket_ids
        ]
        snapshot_df = reader.parquet(
            *(path for layers in layer_paths for path in layers[:1])
        )
        if delta_paths := [path for layers in layer_paths for path in layers[1:]]:
            updates_df = reader.parquet(*delta_paths)
            unchanged_df = snapshot_df.join(
                updates_df.select(self.key), self.key, "left_anti"
            )
            if max(map(len, layer_paths)) > 2:
                latest_version = F.max(_VERSION_COLUMN).over(
                    Window.partitionBy(self.key)
                )
                updates_df = updates_df.withColumn("_newest", latest_version).where(
                    f"{_VERSION_COLUMN} = _newest"
                )
            snapshot_df = updates_df.select(snapshot_df.columns).unionByName(
                unchanged_df
            )
        return snapshot_df.drop(_VERSION_COLUMN)
