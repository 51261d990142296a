"""Offer the lakehouse to SQL users and to dashboards that read a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wellhouse import star
from wellhouse.marts.market import market_trend
from wellhouse.plans.gold import ignores_case
from wellhouse.sources.registry_database import qualified_name
from wellhouse.storage.lake import MARKET_VIEW, Lake
from wellhouse.storage.warehouse import Warehouse

INSERT_BATCH_ROWS = 10_000


def market_view(warehouse: Warehouse) -> DataFrame:
    """Wells and average depth per operator in the published snapshot, beside that day's benchmark price."""
    return market_trend(
        warehouse.read(star.FACT_WELL_SNAPSHOT),
        warehouse.read(star.FACT_OIL_PRICE),
        warehouse.read_current(star.DIM_OPERATOR),
        ignore_case=ignores_case(warehouse),
    )


def register_views(warehouse: Warehouse, prefix: str = "gold_") -> None:
    """Define the six gold tables of a release, and the market view over them, as views of the session."""
    for name, rows in _gold_relations(warehouse).items():
        rows.createOrReplaceTempView(prefix + name)


def register_lake_views(lake: Lake) -> None:
    """Define the dated folders as views of the session. A filter on ``run_date`` reads only its folders."""
    layers = {
        "bronze_wells": lake.bronze_wells,
        "bronze_prices": lake.bronze_prices,
        "silver_wells": lake.silver_wells,
        "quarantine_wells": lake.well_rejects,
        "quarantine_prices": lake.price_rejects,
        "lake_prices": lake.gold_prices,
        **{f"archive_{name}": folders for name, folders in lake.archives.items()},
    }
    for name, folders in layers.items():
        folders.read().createOrReplaceTempView(name)


def export_release(
    warehouse: Warehouse,
    url: str,
    schema: str = "gold",
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Copy the gold tables and the market view of a release into a database over JDBC.

    Each goes to a new table ``<name>_<release>``, so nothing that a dashboard reads is touched or ever
    half full; switch its views when the export has ended. A table that exists already is an error.
    """
    options = {
        "numPartitions": str(connections),
        "batchsize": str(INSERT_BATCH_ROWS),
        **(properties or {}),
    }
    for name, rows in _gold_relations(warehouse).items():
        rows.write.jdbc(
            url,
            qualified_name(schema, f"{name}_{warehouse.release}"),
            properties=options,
        )


def _gold_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        **{table.name: warehouse.read(table) for table in star.GOLD_TABLES},
        MARKET_VIEW: market_view(warehouse),
    }
