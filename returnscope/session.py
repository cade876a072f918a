"""SparkSession builder with the recommended settings for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Training tree models shuffles many small objects, which Kryo serializes much faster.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "512m",
    # Let Spark clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression makes wide query plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders force executors to recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "returnscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``settings`` on top of the recommended settings.

    The library works with any session; these settings do not affect results.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
