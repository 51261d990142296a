"""Run reports built from the lakehouse's run ledgers and warehouse releases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from wellhouse import schemas, star
from wellhouse.operators.totals import union_all
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.plans import gold, staging
from wellhouse.plans.archive import ARCHIVE_NAMES
from wellhouse.plans.daily import LAYER_COUNTS
from wellhouse.plans.ledger import RunLedger
from wellhouse.plans.refining import LayerCounts
from wellhouse.storage.folders import create_literal_df
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Warehouse

_COUNT_COLUMNS = (
    "bronze_rows",
    "silver_rows",
    "quarantine_rows",
    "unrouted_rows",
    "missing_rows",
)
_RUN_SCHEMA = schemas.schema(
    run_date=schemas.DATE,
    **dict.fromkeys(
        (*_COUNT_COLUMNS, "staged_prices", "prices_left_out"), schemas.LONG
    ),
    is_published=schemas.FLAG,
    well_versions=schemas.LONG,
)
_TABLE_SIZE_SCHEMA = schemas.schema(
    run_date=schemas.DATE, table_name=schemas.TEXT, total_rows=schemas.LONG
)


def reconciliation_report(lake: Lake, options: LoadOptions = CLASSIC) -> DataFrame:
    """Return the row counts and publish status of each run that has recorded layer counts.

    ``well_versions`` is the row count of the published well dimension after the run. For runs that never
    reached staging, price counts are computed on demand using ``options``.
    """
    ledgers = [
        run
        for run in RunLedger.newest_first(lake)
        if run.last_note(LAYER_COUNTS) and run.has("land_prices")
    ]
    releases = gold.find_releases_by_run(
        lake.warehouse(), [run.run_date for run in ledgers]
    )

    def summarize_run(ledger: RunLedger) -> dict[str, Any]:
        counts = LayerCounts(**ledger.last_note(LAYER_COUNTS))
        release = releases[ledger.run_date]
        return {
            "run_date": ledger.run_date,
            **asdict(counts),
            "missing_rows": counts.missing_rows,
            **(
                ledger.result("stage_prices")
                or staging.count_prices(lake, ledger.run_date, options)
            ),
            "is_published": gold.merged_through(release, star.FACT_WELL_SNAPSHOT)
            == ledger.run_date,
            "well_versions": release.state(star.DIM_WELL).rows,
        }

    return create_literal_df(lake.spark, _RUN_SCHEMA, list(map(summarize_run, ledgers)))


def reload_impact_report(
    lake: Lake, before: Warehouse, dates: Sequence[date]
) -> DataFrame:
    """Return row counts per run and gold table in the release ``before`` a reload, the current one and the archive."""
    key = ["run_date", "table_name"]
    archive_df = union_all(
        lake.archives[name]
        .read(dates)
        .select("run_date", lit(table.name).alias("table_name"))
        for table, name in ARCHIVE_NAMES.items()
    )
    is_archived = col("table_name").isin(*(table.name for table in ARCHIVE_NAMES))
    return (
        table_sizes(before, dates)
        .toDF(*key, "rows_before")
        .join(table_sizes(lake.warehouse(), dates).toDF(*key, "rows_after"), key)
        .join(archive_df.groupBy(*key).count(), key, "left")
        .select(
            *key,
            "rows_before",
            "rows_after",
            when(is_archived, zeroifnull("count")).alias("archived_rows"),
        )
    )


def table_sizes(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Return each gold table's ``total_rows`` after each run, based on the history up to this release."""
    row_counts = [
        {
            "run_date": day,
            "table_name": table.name,
            "total_rows": release.state(table).rows,
        }
        for day, release in gold.find_releases_by_run(warehouse, dates).items()
        for table in star.GOLD_TABLES
    ]
    return create_literal_df(warehouse.spark, _TABLE_SIZE_SCHEMA, row_counts)
