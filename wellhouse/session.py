"""SparkSession setup and recommended configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Performance tuning only; results never depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE prefer a shuffled hash join to a sort-merge join when every partition on one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep one writer open per output directory to avoid a sort in partitioned writes.
    # The price fact table writes to 17 directories.
    MAX_CONCURRENT_WRITERS_KEY: "20",
    # Select the latest prices per series within each task, which saves a shuffle when staging prices.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    # A daily run compiles several hundred classes, most of which the next run date reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Tuned for batch throughput rather than short GC pauses. On a cluster, pass these options to the executors.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=256m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("wellhouse")
    if master:
        builder = builder.master(master).config(
            "spark.driver.extraJavaOptions", JVM_OPTIONS
        )
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Set ``MAX_CONCURRENT_WRITERS_KEY`` to the recommended value unless it is already configured.

    Without it, each task in a partitioned write buffers all its rows uncompressed to sort them. The value is
    never reset: Spark reads it during both planning and execution, so a reset could fail an in-flight write.
    """
    if spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(
            MAX_CONCURRENT_WRITERS_KEY, RECOMMENDED_SETTINGS[MAX_CONCURRENT_WRITERS_KEY]
        )
