"""Pipeline helpers shared by the corpus-wide operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wellhouse.scratch import ScratchDirectories, materialize

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STEP_SETTINGS = {
    # Shuffle files are not needed once a step's output is written, but Spark would otherwise retain them much longer.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Hashes and texts rarely repeat within a file, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary": "false",
    # Keep Arrow batches small: each is held in memory several times across the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def checkpoint(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to shared storage, clean up its shuffle files on the executors, and read it back."""
    with step_settings(rows.sparkSession):
        return materialize(rows, label, partition_by)


@contextmanager
def temporary(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a large DataFrame like ``checkpoint``, and delete its files when the context exits."""
    spark = rows.sparkSession
    scratch_dirs = ScratchDirectories(spark)
    path = scratch_dirs.new(label)
    try:
        with step_settings(spark):
            rows.write.parquet(path, partitionBy=partition_by)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        scratch_dirs.discard(path)


@contextmanager
def step_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply ``STEP_SETTINGS`` and any overrides in ``more``, restoring the previous config on exit."""
    settings = {**STEP_SETTINGS, **(more or {})}
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def crowded_buckets(rows: DataFrame, max_rows: int, *agg_exprs: Column) -> DataFrame:
    """Return each ``bucket`` with more than ``max_rows`` rows, along with the given aggregates."""
    bucket_stats = rows.groupBy("bucket").agg(count("*").alias("size"), *agg_exprs)
    return checkpoint(
        bucket_stats.filter(col("size") > max_rows).drop("size"), "crowded-buckets"
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)
