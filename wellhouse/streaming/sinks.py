"""Idempotent sinks whose output is unaffected by micro-batch boundaries or replays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wellhouse import schemas
from wellhouse.operators.ranking import deduplicate_by_key
from wellhouse.operators.totals import union_all
from wellhouse.storage.folders import DatePartitionedTable, conform_to_schema
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table, TableState, Warehouse

MICRO_BATCH = "micro_batch"


class KeyRange(NamedTuple):
    """The minimum and maximum of a micro-batch's leading key column for one run date."""

    run_date: date
    least: Any
    greatest: Any


@contextmanager
def read_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within a ``with`` block to avoid recomputing it for each write."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_key_ranges(rows: DataFrame, column: str) -> list[KeyRange]:
    """Return the minimum and maximum of a column for each run date."""
    return [
        KeyRange(*row)
        for row in rows.groupBy("run_date").agg(F.min(column), F.max(column)).collect()
    ]


def append_new_records(
    table: DatePartitionedTable,
    rows: DataFrame,
    key_cols: Sequence[str],
    key_ranges: Sequence[KeyRange],
    batch_id: int,
) -> None:
    """Append rows whose key does not already exist in the table for their run date.

    Deduplicating against the target table catches arbitrarily late duplicates without unbounded streaming
    state. Only keys within ``key_ranges`` are read, and file statistics let Spark skip most other data.
    Each micro-batch writes to its own partitions and overwrites them if it is replayed.
    """
    key_cols = [*key_cols, "run_date"]
    new_df = deduplicate_by_key(conform_to_schema(rows, table.dated_schema), key_cols)
    existing_dates = table.dates()
    if ranges_to_scan := [
        key_range for key_range in key_ranges if key_range.run_date in existing_dates
    ]:
        read_schema = schemas.schema(table.dated_schema, **{MICRO_BATCH: schemas.LONG})
        reader = rows.sparkSession.read.schema(read_schema).option(
            "basePath", table.path
        )
        existing_df = union_all(
            reader.parquet(table.on(run_date).path).filter(
                col(key_cols[0]).between(min_key, max_key)
            )
            for run_date, min_key, max_key in ranges_to_scan
        )
        new_df = new_df.join(
            existing_df.filter(col(MICRO_BATCH) < batch_id), key_cols, "left_anti"
        )
    writer = new_df.withColumn(MICRO_BATCH, lit(batch_id)).write.partitionBy(
        "run_date", MICRO_BATCH
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table.path
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table reduced to one row per key by ``fold``, an idempotent, order-independent merge function.

    To avoid a full table rewrite per micro-batch, each batch is published as a new part and the parts are
    merged at read time. A part is compacted with all newer parts only once their combined row count reaches
    its own, so both the part count and write amplification grow logarithmically with table size.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]

    def exists(self, lake: Lake) -> bool:
        """Return whether the table has a published release."""
        return self.store(lake).release > 0

    def upsert(self, lake: Lake, rows: DataFrame) -> None:
        """Upsert rows, compacting parts as needed, and publish a new release."""
        store = self.store(lake)
        parts = store.state(self.table).parts
        candidates = (
            i
            for i, part in enumerate(parts)
            if part.rows <= sum(newer.rows for newer in parts[i + 1 :])
        )
        compact_from = next(candidates, len(parts))
        rows = store.read_current(
            self.table, TableState(parts[compact_from:])
        ).unionByName(conform_to_schema(rows, self.table.schema))
        store.publish(
            {
                self.table: store.prepare(
                    self.table, self.fold(rows), keep=parts[:compact_from]
                )
            }
        )

    def read(self, lake: Lake) -> DataFrame:
        """Read the latest release, merged to one row per key."""
        store = self.store(lake)
        rows = store.read(self.table)
        return self.fold(rows) if len(store.state(self.table).parts) > 1 else rows

    def store(self, lake: Lake) -> Warehouse:
        """Open the table's dedicated warehouse, which prevents publish conflicts between concurrent queries."""
        return Warehouse.open(lake.spark, lake.path(f"live/{self.table.name}"))
