"""Date-partitioned Parquet archives of the gold tables and market view, retaining history the live tables do not."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wellhouse import star
from wellhouse.concurrency import map_concurrently
from wellhouse.marts.market import market_trend
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.plans.gold import ignores_case
from wellhouse.storage.lake import MARKET_VIEW, Lake
from wellhouse.storage.warehouse import Table, Warehouse

ARCHIVE_NAMES = {
    star.DIM_OPERATOR: "dim_operator",
    star.DIM_WELL: "dim_well",
    star.FACT_WELL_SNAPSHOT: "fact_wellsnapshot",
    star.DIM_LICENCE_STATUS: "dim_licencestatus",
    star.DIM_WELL_TYPE: "dim_welltype",
}


def archive_tables(
    lake: Lake,
    gold_dfs: Mapping[Table, DataFrame],
    run_date: date,
    options: LoadOptions = CLASSIC,
) -> None:
    """Write the six archives concurrently, overwriting any existing partitions for ``run_date``."""
    filtered_dfs = {
        table: (
            df.filter("is_current")
            if table.versioned and not options.archive_history
            else df
        )
        for table, df in gold_dfs.items()
    }
    filtered_dfs[star.FACT_WELL_SNAPSHOT] = gold_dfs[star.FACT_WELL_SNAPSHOT].filter(
        col("snapshot_date") == run_date
    )
    archive_dfs = {name: filtered_dfs[table] for table, name in ARCHIVE_NAMES.items()}
    view_inputs = (
        filtered_dfs[table]
        for table in (star.FACT_WELL_SNAPSHOT, star.FACT_OIL_PRICE, star.DIM_OPERATOR)
    )
    archive_dfs[MARKET_VIEW] = market_trend(
        *view_inputs, ignore_case=options.ignore_case
    )

    def write_archive(name: str) -> None:
        lake.archives[name].replace(
            archive_dfs[name].withColumn("run_date", lit(run_date)), [run_date]
        )

    map_concurrently(lake.spark, write_archive, archive_dfs)


def archive_release(
    lake: Lake, warehouse: Warehouse, run_date: date, options: LoadOptions = CLASSIC
) -> None:
    """Archive a published release, reading expired versions only if ``archive_history`` is enabled."""
    options = replace(options, ignore_case=ignores_case(warehouse))
    read_table = warehouse.read if options.archive_history else warehouse.read_current
    archive_tables(
        lake,
        {table: read_table(table) for table in star.GOLD_TABLES},
        run_date,
        options,
    )
