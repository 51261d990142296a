"""Rebuild the dashboard datasets after each load and record the headline KPIs of each run.

These small pre-aggregated tables keep dashboard queries fast regardless of the size of the gold tables. They
are published in their own releases, so all dashboard pages switch to a new load atomically.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DoubleType

from wellhouse import schemas, star
from wellhouse.concurrency import map_concurrently
from wellhouse.functions.stats import sum_if
from wellhouse.functions.text import BLANK_LABEL
from wellhouse.marts import operators, prices, wells
from wellhouse.marts.common import BENCHMARK_SERIES
from wellhouse.operators.totals import union_all
from wellhouse.plans import gold, views
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table, Warehouse

_KPI_SCHEMA = schemas.schema(
    wells=schemas.LONG,
    operators=schemas.LONG,
    avg_well_depth=DoubleType(),
    top_operator=schemas.TEXT,
    top_operator_wells=schemas.LONG,
    blank_fluid_share=DoubleType(),
    avg_price_30d=DoubleType(),
    multi_licensee_operators=schemas.LONG,
    multi_licensee_share=DoubleType(),
    quarantine_rows=schemas.LONG,
)
HEADLINE_KPIS = Table(
    "headlines", schemas.schema(schemas.schema(run_date=schemas.DATE), _KPI_SCHEMA)
)


def store(lake: Lake) -> Warehouse:
    """Open the latest release of the dashboard tables."""
    return Warehouse.open(lake.spark, lake.path("dashboard"))


def build_datasets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the dashboard datasets, keyed by name, from a single release of the gold tables."""
    snapshot_df = warehouse.read(star.FACT_WELL_SNAPSHOT)
    prices_df = warehouse.read(star.FACT_OIL_PRICE)
    links_df = warehouse.read_current(star.DIM_OPERATOR)
    ignore_case = gold.ignores_case(warehouse)
    statuses_df = warehouse.read(star.DIM_LICENCE_STATUS)
    return {
        "registry_totals": wells.registry_totals(snapshot_df),
        "top_operators": operators.top_operators(
            snapshot_df, links_df, ignore_case=ignore_case
        ),
        "fluid_share": wells.fluid_share(snapshot_df),
        "price_trend": prices.price_trend(prices_df),
        "price_trailing_30d": prices.trailing_average(prices_df),
        "active_wells_by_field_operator": wells.active_wells_by_field_operator(
            snapshot_df
        ),
        "status_code_distribution": wells.status_code_distribution(
            warehouse.read_current(star.DIM_WELL)
        ),
        "licence_status_distribution": wells.licence_status_distribution(
            snapshot_df, statuses_df
        ),
        "ownership_transfers": operators.ownership_transfers(
            warehouse.read(star.DIM_OPERATOR)
        ),
        "multi_licensee_share": operators.multi_licensee_share(links_df, ignore_case),
        "market_trend": views.market_view(warehouse),
    }


def refresh(lake: Lake, warehouse: Warehouse, rejects_df: DataFrame) -> Warehouse:
    """Rebuild all datasets from a gold release and publish them atomically with its latest run's KPIs.

    ``rejects_df`` holds that run's quarantined rows. KPIs recorded for other runs are left unchanged.
    """
    dashboard = store(lake)
    run_date = gold.merged_through(warehouse)
    datasets = {
        Table(name, df.schema): df for name, df in build_datasets(warehouse).items()
    }
    prepared = map_concurrently(
        lake.spark, lambda table: dashboard.prepare(table, datasets[table]), datasets
    )
    states = dict(zip(datasets, prepared))
    written_dfs = {
        table.name: dashboard.read_current(table, state)
        for table, state in states.items()
    }
    other_runs_df = dashboard.read(HEADLINE_KPIS).filter(col("run_date") != run_date)
    kpis_df = other_runs_df.unionByName(
        _compute_headline_kpis(written_dfs, rejects_df, run_date)
    ).coalesce(1)
    return dashboard.publish(
        {**states, HEADLINE_KPIS: dashboard.prepare(HEADLINE_KPIS, kpis_df)}
    )


def read_published(lake: Lake) -> dict[str, DataFrame]:
    """Read the non-empty tables of the latest dashboard release, including the KPIs, keyed by name."""
    dashboard = store(lake)
    folders = {
        name: [part.folder for part in state.parts]
        for name, state in dashboard.tables.items()
        if state.parts
    }
    read = lake.spark.read.parquet
    return {
        name: read(*(f"{dashboard.root}/{folder}" for folder in paths))
        for name, paths in folders.items()
    }


def _compute_headline_kpis(
    datasets: Mapping[str, DataFrame], rejects_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the run's KPIs as one row. With no source row, counts default to 0 and other KPIs to null."""
    is_latest_benchmark = (col("series_code") == BENCHMARK_SERIES) & col("is_latest")
    top_operator_df = datasets["top_operators"].filter(col("operator_rank") == 1)
    blank_fluid_df = datasets["fluid_share"].filter(col("fluid") == BLANK_LABEL)
    metrics_df = union_all(
        [
            datasets["registry_totals"].select("wells", "operators", "avg_well_depth"),
            top_operator_df.select("operator_code", "wells").toDF(
                "top_operator", "top_operator_wells"
            ),
            blank_fluid_df.select(col("row_share").alias("blank_fluid_share")),
            datasets["price_trailing_30d"]
            .filter(is_latest_benchmark)
            .select("avg_price_30d"),
            datasets["multi_licensee_share"].agg(
                sum_if("operators", col("licensee_count") > 1).alias(
                    "multi_licensee_operators"
                ),
                F.max("multi_licensee_share").alias("multi_licensee_share"),
            ),
            rejects_df.agg(count("*").alias("quarantine_rows")),
        ]
    )
    kpis_df = metrics_df.agg(
        lit(run_date).alias("run_date"),
        *(F.max(name).alias(name) for name in _KPI_SCHEMA.names),
    )
    return kpis_df.fillna(
        0, [field.name for field in _KPI_SCHEMA if field.dataType == schemas.LONG]
    )
