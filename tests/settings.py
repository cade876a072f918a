"""Temporary Spark session configuration overrides for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from returnscope.operators.neighbours import CELL_ROWS_SETTING
from returnscope.operators.skew import MAX_BROADCAST_SETTING, MIN_SLICE_ROWS_SETTING

# Force large-data code paths on small inputs: slicing, salting, cell partitioning, no broadcasts.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_SETTING: 16,
    MAX_BROADCAST_SETTING: 0,
    CELL_ROWS_SETTING: 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
