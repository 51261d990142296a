"""Directory layout of a lakehouse under a single root path."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wellhouse import schemas, scratch
from wellhouse.storage.folders import DatePartitionedTable, FullRefreshTable
from wellhouse.storage.warehouse import Warehouse

MARKET_VIEW = "vw_WellMarketTrend"
# Archive tables under ``gold``. Prices have no archive: each run's prices are stored in ``gold/fact_oilprice``.
ARCHIVE_SCHEMAS = {
    "dim_operator": schemas.DIM_OPERATOR,
    "dim_well": schemas.DIM_WELL,
    "fact_wellsnapshot": schemas.WELL_SNAPSHOTS,
    "dim_licencestatus": schemas.DIM_LICENCE_STATUS,
    "dim_welltype": schemas.DIM_WELL_TYPE,
    MARKET_VIEW: schemas.MARKET_TREND,
}


class Lake:
    """Defines the path and schema of every lake table that the jobs read and write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        self.registry = self._folder("source/registry", schemas.REGISTRY_TABLE)
        self.bronze_wells = self.dated("bronze/well", schemas.BRONZE_WELLS)
        self.raw_pages = self.dated("bronze/price_pages", schemas.RAW_PAGES)
        self.bronze_prices = self.dated("bronze/oilprice", schemas.BRONZE_PRICES)
        self.silver_wells = self.dated("silver/clean", schemas.SILVER_WELLS)
        self.staging_wells = self._folder("staging/silver_wells", schemas.STAGING_WELLS)
        self.staging_prices = self._folder("staging/oil_price", schemas.STAGING_PRICES)
        self.gold_prices = self.dated("gold/fact_oilprice", schemas.LAKE_PRICES)
        self.archives = {
            name: self.dated(f"gold/{name}", schema)
            for name, schema in ARCHIVE_SCHEMAS.items()
        }

        self.line_rejects = self._folder(
            "quarantine/line_rejects", schemas.LINE_REJECTS
        )
        self.well_rejects = self.dated("quarantine/well_rejects", schemas.WELL_REJECTS)
        self.page_rejects = self.dated("quarantine/page_rejects", schemas.RAW_PAGES)
        self.price_rejects = self.dated(
            "quarantine/price_rejects", schemas.PRICE_REJECTS
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lakehouse at ``root``, or a new one in shared scratch storage if no root is given."""
        return cls(spark, root or scratch.new_scratch_path(spark, "lake"))

    def warehouse(self, release: int | None = None) -> Warehouse:
        """Open the warehouse as of the given release (default: latest)."""
        return Warehouse.open(self.spark, self.path("warehouse"), release)

    def path(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against the lakehouse root."""
        return f"{self.root}/{relative_path}"

    def dated(self, relative_path: str, schema: StructType) -> DatePartitionedTable:
        """Return the date-partitioned table at ``relative_path``."""
        return DatePartitionedTable(self.spark, self.path(relative_path), schema)

    def _folder(self, relative_path: str, schema: StructType) -> FullRefreshTable:
        return FullRefreshTable(self.spark, self.path(relative_path), schema)
