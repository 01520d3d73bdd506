"""Spark session setup for running jobs from the command line or a script."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep a window over daily history since 1970 in memory; the default spills at 4,096 rows.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # A daily run generates several hundred classes; the default cache of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Bars compress to a few bytes but feed many window functions, so small partitions need tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. The master and resources normally come from ``spark-submit``.

    Results do not depend on these settings; the library works with any Spark session.
    """
    builder = SparkSession.builder.appName("oilwake").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
