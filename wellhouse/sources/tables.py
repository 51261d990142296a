"""Read the input tables by name.

``data_dir`` is either a directory with one ``<name>.parquet`` per table or the root of a lakehouse
populated by the daily job, so every audit, report and model works with both layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellhouse import schemas, star
from wellhouse.storage.folders import DatePartitionedTable
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table, Warehouse

TABLE_SCHEMAS = {
    "well_extracts": schemas.WELL_EXTRACTS,
    "registry_lines": schemas.REGISTRY_LINES,
    "price_pages": schemas.PRICE_PAGES,
    "dim_operator": schemas.DIM_OPERATOR,
    "dim_well": schemas.DIM_WELL,
    "dim_licence_status": schemas.DIM_LICENCE_STATUS,
    "dim_well_type": schemas.DIM_WELL_TYPE,
    "fact_oil_price": schemas.FACT_OIL_PRICE,
    "well_snapshots": schemas.WELL_SNAPSHOTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in order. In a lakehouse, all gold tables are read from the same release."""
    lake = Lake(spark, str(data_dir))
    warehouse = lake.warehouse()
    if warehouse.release:
        return [
            _read_from_lakehouse(lake, warehouse, name).select(
                *TABLE_SCHEMAS[name].names
            )
            for name in names
        ]
    return [
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in names
    ]


def read_gold_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table] = star.ACCUMULATING_TABLES,
) -> dict[Table, DataFrame]:
    """Read the existing contents of the given gold tables, keyed by table."""
    return dict(
        zip(tables, read_tables(spark, data_dir, *(table.name for table in tables)))
    )


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path under ``data_dir``. The path may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def get_date_partitioned_tables(lake: Lake) -> dict[str, DatePartitionedTable]:
    """Map input table names to their lake tables partitioned by run date."""
    return {
        "well_extracts": lake.bronze_wells,
        "price_pages": lake.raw_pages,
        "well_snapshots": lake.archives["fact_wellsnapshot"],
    }


def _read_from_lakehouse(lake: Lake, warehouse: Warehouse, name: str) -> DataFrame:
    gold_tables = {table.name: table for table in star.ACCUMULATING_TABLES}
    partitioned_tables = get_date_partitioned_tables(lake)
    if name in gold_tables:
        return warehouse.read(gold_tables[name])
    if name in partitioned_tables and partitioned_tables[name].dates():
        return partitioned_tables[name].read()
    raise FileNotFoundError(f"The lakehouse under {lake.root} holds no {name}.")
