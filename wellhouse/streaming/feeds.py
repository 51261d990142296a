"""Streaming file sources, trigger configuration and query startup."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wellhouse.sources.tables import get_date_partitioned_tables, table_path
from wellhouse.storage import files
from wellhouse.storage.folders import DatePartitionedTable
from wellhouse.storage.lake import Lake

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger settings. A query processes all available data and stops, unless ``interval`` is set.

    A large backlog is split into multiple micro-batches, so a failure only requires reprocessing one.
    """

    interval: str | None = None
    max_files_per_batch: int = 10_000


DEFAULT_TRIGGER = Pace()


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source with an explicit schema. Each file must be added atomically."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def of_folders(cls, table: DatePartitionedTable) -> Feed:
        """Create a source from a date-partitioned lakehouse table."""
        return cls(table.spark, table.path, table.dated_schema)

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, name: str) -> Feed:
        """Create a source for ``well_extracts`` or ``price_pages`` from a data directory or a bronze layer."""
        table = get_date_partitioned_tables(Lake(spark, str(data_dir)))[name]
        return cls(
            spark,
            table.path if table.dates() else table_path(data_dir, name),
            table.dated_schema,
        )

    def stream(self, trigger_config: Pace = DEFAULT_TRIGGER) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        options = {
            "maxFilesPerTrigger": trigger_config.max_files_per_batch,
            "maxFileAge": MAX_FILE_AGE,
        }
        reader = self.spark.readStream.schema(self.schema).options(**options)
        # File streams require a directory or glob, so convert a single file path to a glob matching only that file.
        folder, _, name = self.path.rpartition("/")
        return reader.parquet(
            f"{folder}/{{{name}}}"
            if files.is_file(self.spark, self.path)
            else self.path
        )

    def read(self) -> DataFrame:
        """Read all currently available files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)


def start_query(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    trigger_config: Pace = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` if one exists."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", lake.path(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
