"""Restore a warehouse from the lake's date-partitioned gold tables and report unrecoverable rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    when,
)

from wellhouse import concurrency, star
from wellhouse.operators.merge import update_where
from wellhouse.operators.ranking import latest_per_key
from wellhouse.operators.totals import union_all
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.plans import gold
from wellhouse.plans.archive import ARCHIVE_NAMES
from wellhouse.storage.folders import DatePartitionedTable
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table, Warehouse


def restore_warehouse(
    source: Lake, target: Lake, options: LoadOptions = CLASSIC
) -> Warehouse:
    """Rebuild the six gold tables from the archives and gold prices in ``source`` and publish them to ``target``.

    Archives contain only current versions, so versions that were never current on an archive date cannot be
    restored. Neither can prices that no run has fetched. Daily loads resume after the latest archive date.
    """
    tables = {
        table: _rebuild_from_archives(table, source.archives[name])
        for table, name in ARCHIVE_NAMES.items()
    }
    prices_df = source.gold_prices.read().dropna(subset=["price_date"])
    latest_prices_df = _get_latest_archived(
        prices_df, star.FACT_OIL_PRICE.natural_key, ["run_date", "oil_price_usd"]
    )
    tables[star.FACT_OIL_PRICE] = latest_prices_df.withColumns(
        {
            "created_at": col("loaded_at"),
            "updated_at": col("loaded_at"),
            "last_run_date": col("run_date"),
        }
    )
    dates = source.archives[ARCHIVE_NAMES[star.FACT_WELL_SNAPSHOT]].dates()
    return gold.import_tables(target, tables, max(dates, default=None), options)


def compare_restored(restored: Warehouse, original: Warehouse) -> DataFrame:
    """For each gold table, count the restored rows, the expired rows among them, and the rows on only one side."""

    def compare_table(table: Table) -> DataFrame:
        key = (
            list(table.natural_key)
            if table is star.FACT_OIL_PRICE
            else [table.surrogate_key]
        )
        is_expired = ~col("is_current") if table.versioned else lit(False)
        restored_df = restored.read(table).select(*key, is_expired.alias("is_expired"))
        original_df = original.read(table).select(*key, lit(True).alias("is_original"))
        size = restored.state(table).rows + original.state(table).rows
        joined_df = _repartition_if_large(restored_df, key, size).join(
            _repartition_if_large(original_df, key, size), key, "full"
        )
        return joined_df.agg(
            lit(table.name).alias("table_name"),
            count("is_expired").alias("restored_rows"),
            when(lit(table.versioned), count_if("is_expired")).alias("expired_rows"),
            count_if(isnull("is_expired")).alias("lost_rows"),
            count_if(isnull("is_original")).alias("extra_rows"),
        )

    return union_all(map(compare_table, star.GOLD_TABLES))


def _rebuild_from_archives(table: Table, archives: DatePartitionedTable) -> DataFrame:
    """Rebuild a table from its archives, expiring each version on the archive date after its last appearance."""
    dates = archives.dates()
    if not table.versioned or not dates:
        return archives.read(dates[-1:])
    versions_df = _get_latest_archived(
        archives.read(), [table.surrogate_key], ["run_date"]
    )
    next_date = get(lit(dates), array_position(lit(dates), col("run_date")))
    should_expire = col("is_current") & next_date.isNotNull()
    return update_where(
        versions_df, should_expire, is_current=lit(False), effective_to=next_date
    )


def _get_latest_archived(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest archived row per key, repartitioning large inputs first.

    A key's rows are spread across date partitions, so sorting a whole file split would remove few duplicates.
    """
    return latest_per_key(_repartition_if_large(df, key, df.count()), key, order_by)


def _repartition_if_large(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    return (
        concurrency.repartition_by_row_count(df, key, size)
        if size > concurrency.MAX_TASK_ROWS
        else df
    )
