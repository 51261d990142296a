"""Scratch directories on the shared storage configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wellhouse.session import enable_concurrent_writers
from wellhouse.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates the lineage, and the result survives executor loss. It also gives the planner accurate
    size statistics, so the result is broadcast only if it is actually small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    if partition_by:
        enable_concurrent_writers(spark)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


class ScratchDirectories:
    """Allocates scratch paths, on shared storage by default, and tracks them for safe cleanup."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._spark = spark
        self._root = (root or _get_scratch_root(spark)).rstrip("/")
        self._made = {}

    def new(self, prefix: str) -> str:
        """Allocate and return a unique scratch path."""
        path = f"{self._root}/{prefix}-{uuid4().hex}"
        self._made[path] = files.resolve_hadoop_path(self._spark, path)
        return path

    def discard(self, path: str) -> None:
        """Delete a directory allocated by this instance's ``new``. Any other path is ignored."""
        if path in self._made:
            fs, hadoop_path = self._made.pop(path)
            fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellhouse-"))
    return sc.getCheckpointDir()
