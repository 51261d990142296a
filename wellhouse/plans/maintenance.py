"""Repair and rebuild the SCD2 dimensions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType

from wellhouse import schemas
from wellhouse.batch import utc_now
from wellhouse.concurrency import run_concurrently
from wellhouse.functions.casts import time_literal
from wellhouse.functions.text import comparison_key
from wellhouse.operators.merge import CHANGE_TYPE_COLUMN, UPDATED, update_where
from wellhouse.operators.periods import OPEN_END, merge_periods
from wellhouse.operators.ranking import latest_per_key
from wellhouse.storage.folders import FullRefreshTable, repartition_for_write
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table, Warehouse

_PERIOD = schemas.schema(
    effective_from=schemas.DATE, effective_to=schemas.DATE, is_current=schemas.FLAG
)

OPERATOR_PERIODS = Table(
    "dim_operator_compacted",
    schemas.schema(schemas.OPERATOR_ATTRIBUTES, _PERIOD, versions_joined=schemas.LONG),
)
WELL_HISTORY = Table(
    "well_history",
    schemas.schema(
        schemas.schema(
            well_id=schemas.TEXT,
            version_no=IntegerType(),
            operator_code=schemas.TEXT,
            mode_desc=schemas.TEXT,
        ),
        _PERIOD,
        snapshots_seen=schemas.LONG,
    ),
)


def restore_versions(dimension_df: DataFrame, restore_date: date) -> DataFrame:
    """Return an SCD2 dimension as of ``restore_date``, dropping later versions and reopening those expired since."""
    expired_after_restore_date = (col("effective_to") > restore_date) & (
        col("effective_to") < OPEN_END
    )
    retained_df = dimension_df.filter(col("effective_from") <= restore_date)
    return update_where(
        retained_df.withColumn(
            CHANGE_TYPE_COLUMN, when(expired_after_restore_date, UPDATED)
        ),
        expired_after_restore_date,
        effective_to=lit(OPEN_END),
        is_current=lit(True),
        updated_at=time_literal(utc_now()),
    )


def roll_back(
    lake: Lake, table: Table, restore_date: date, dimension_df: DataFrame | None = None
) -> Warehouse:
    """Atomically roll back the loads after ``restore_date``. ``dimension_df`` defaults to the published table.

    Removed versions are saved to ``removed_versions_folder``, and their surrogate keys are never reused.
    """
    warehouse = lake.warehouse()
    dimension_df = warehouse.read(table) if dimension_df is None else dimension_df
    backup_table = removed_versions_folder(lake, table, warehouse.release + 1)
    state, max_key, _ = run_concurrently(
        lake.spark,
        lambda: warehouse.prepare(table, restore_versions(dimension_df, restore_date)),
        lambda: dimension_df.agg(zeroifnull(F.max(table.surrogate_key))).first()[0],
        lambda: backup_table.replace(
            dimension_df.filter(col("effective_from") > restore_date)
        ),
    )
    return warehouse.publish(
        {table: replace(state, last_key=max(state.last_key, max_key))}
    )


def removed_versions_folder(lake: Lake, table: Table, release: int) -> FullRefreshTable:
    """Return the backup table for versions removed from ``table`` by the rollback published as ``release``."""
    return FullRefreshTable(
        lake.spark,
        lake.path(f"rolled_back/{table.name}/release={release}"),
        table.schema,
    )


def compact_history_files(lake: Lake, table: Table) -> Warehouse:
    """Compact the small files of expired versions that each load adds into one folder of large files."""
    warehouse = lake.warehouse()
    state = warehouse.state(table)
    if len(state.history) < 2:
        return warehouse
    history_df = repartition_for_write(warehouse.read_history(table))
    return warehouse.publish(
        {table: warehouse.prepare(table, history_df, keep=state.current, merged=True)}
    )


def compact_operators(operators_df: DataFrame) -> DataFrame:
    """Collapse redundant versions of each operator-licensee pair into contiguous validity periods."""
    periods_df = merge_periods(operators_df, schemas.OPERATOR_ATTRIBUTES.names)
    return periods_df.withColumn("is_current", col("effective_to") == OPEN_END)


def rebuild_well_history(snapshots_df: DataFrame) -> DataFrame:
    """Rebuild each well's SCD2 operator and mode history from all snapshots at once, rather than incrementally.

    A well's absence from a snapshot does not expire its version. Nulls compare equal to empty strings.
    """
    tracked_columns = ["operator_code", "mode_desc"]
    deduplicated_df = latest_per_key(
        snapshots_df.select(
            "well_id", "snapshot_date", "snapshot_sk", *tracked_columns
        ),
        ["well_id", "snapshot_date"],
        ["snapshot_sk"],
    )
    well_window = Window.partitionBy("well_id").orderBy("snapshot_date")
    unbounded_window = well_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_key = comparison_key(tracked_columns)
    version_starts_df = deduplicated_df.withColumns(
        {
            "is_unchanged": change_key.eqNullSafe(lag(change_key).over(well_window)),
            "place": row_number().over(well_window),
            "sightings": count("*").over(unbounded_window),
        }
    ).filter(~col("is_unchanged"))
    next_start_date = lead("snapshot_date").over(well_window)
    next_start_position = coalesce(
        lead("place").over(well_window), col("sightings") + 1
    )
    return version_starts_df.select(
        "well_id",
        row_number().over(well_window).alias("version_no"),
        *tracked_columns,
        col("snapshot_date").alias("effective_from"),
        coalesce(next_start_date, lit(OPEN_END)).alias("effective_to"),
        next_start_date.isNull().alias("is_current"),
        (next_start_position - col("place")).alias("snapshots_seen"),
    )


def publish_derived(lake: Lake, table: Table, df: DataFrame) -> Warehouse:
    """Publish a full refresh of a derived table."""
    warehouse = lake.warehouse()
    return warehouse.publish({table: warehouse.prepare(table, df)})
