"""Spark session setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One source or employer can account for a large share of rows, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tagging is CPU-intensive per byte, so even a small shuffle should keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # For the same reason, the row groups of a small file should be read by separate tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A run or micro-batch generates more classes than the default codegen cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing a few months of daily partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("hirelake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
