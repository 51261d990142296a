"""Parquet-backed tables with explicit schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from wellhouse import schemas
from wellhouse.operators.calendar import filter_run_dates
from wellhouse.session import enable_concurrent_writers
from wellhouse.storage import files


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, schema: StructType, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few control file records, embedded as a plan literal to avoid Python workers."""
    return spark.range(1).select(
        inline(from_json(lit(json.dumps(records, default=str)), ArrayType(schema)))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per task."""
    return df.hint("rebalance")


@dataclass(frozen=True)
class FullRefreshTable:
    """A table that is fully overwritten on each load."""

    spark: SparkSession
    path: str
    schema: StructType

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(self.path)

    def clear(self) -> None:
        """Truncate the table, preserving the declared schema."""
        self.replace(create_empty_df(self.spark, self.schema))

    def read(self) -> DataFrame:
        """Recursively read all Parquet files under the table path. Fails if the path does not exist."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(
            self.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table with one ``run_date=yyyy-MM-dd`` partition per run, so reruns and reads access only their dates."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def dated_schema(self) -> StructType:
        """The data file schema followed by the ``run_date`` partition column."""
        return schemas.schema(self.schema, run_date=schemas.DATE)

    def on(self, run_date: date) -> FullRefreshTable:
        """Return the partition for ``run_date`` as a standalone table."""
        return FullRefreshTable(
            self.spark, f"{self.path}/run_date={run_date}", self.schema
        )

    def dates(self) -> list[date]:
        """List the existing partition dates in ascending order."""
        partition_names = files.list_directory(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix("run_date="))
            for name in partition_names
        ]

    def replace(self, df: DataFrame, run_dates: Sequence[date] | None = None) -> None:
        """Overwrite the partitions for ``run_dates`` in one pass, leaving other partitions untouched.

        Each partition is committed only once fully written, so a failed write preserves the existing data.
        Dates with no rows get an empty partition. ``run_dates`` defaults to the dates present in ``df``.
        """
        observation = Observation()
        df = conform_to_schema(
            df if run_dates is None else filter_run_dates(df, run_dates),
            self.dated_schema,
        )
        df = df.observe(observation, collect_set("run_date").alias("dates"))
        if run_dates and len(run_dates) == 1:
            # A literal partition value lets Spark skip sorting by the partition column.
            df = df.withColumn("run_date", lit(run_dates[0]))
        enable_concurrent_writers(df.sparkSession)
        writer = df.write.partitionBy("run_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)
        for run_date in set(run_dates or ()) - set(observation.get["dates"]):
            self.on(run_date).clear()

    def read(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the given partitions (default: all) with their ``run_date``. Requested partitions must exist."""
        if run_dates and len(run_dates) == 1:
            return (
                self.on(run_dates[0]).read().withColumn("run_date", lit(run_dates[0]))
            )
        partition_paths = [
            self.on(run_date).path
            for run_date in (self.dates() if run_dates is None else run_dates)
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.dated_schema)
        df = (
            self.spark.read.schema(self.dated_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return df.select(*self.dated_schema.names)
