"""Parallelism helpers for running independent Spark jobs concurrently and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Target bounds on the narrow rows hashed per task. Below the minimum, a task is not worth its overhead.
MAX_TASK_ROWS = 500_000
MIN_TASK_ROWS = 20_000


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in order.

    Waits for all jobs before raising the first failure, so no writes continue in the background.
    The jobs inherit the caller's job group and tags, so cancellation propagates to them.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(min(len(jobs), MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently for every item and return the results in order."""
    return run_concurrently(spark, *(partial(job, item) for item in items))


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if a scan has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], size: int
) -> DataFrame:
    """Hash-partition ``size`` rows by ``key``, targeting at most about ``MAX_TASK_ROWS`` keys per partition.

    Spark sizes partitions by compressed bytes, which greatly underestimates memory use for highly compressible keys.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = num_cores * ceil(size / (num_cores * MAX_TASK_ROWS))
    return rows.repartition(
        max(min(target_partitions, ceil(size / MIN_TASK_ROWS)), 2), *key
    )
