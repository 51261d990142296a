"""The gold star schema: two SCD2 dimensions, two lookup dimensions and two fact tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, pmod, when, xxhash64

from wellhouse import schemas
from wellhouse.storage.warehouse import Table

# Part of the storage layout: changing this requires re-importing the lakehouse.
PRICE_BUCKETS = 256
# Number of directories per load for cold prices, which are not expected to be updated again.
COLD_PRICE_FOLDER_COUNT = 16
_PRICE_PARTITION = (
    f"concat_ws('_', pmod(xxhash64(series_code), {PRICE_BUCKETS}), year(price_date))"
)


def price_partition() -> Column:
    """Return the price partition key: the series hash bucket and the year.

    A load contains either recent years or the full history of a few series.
    """
    return expr(_PRICE_PARTITION)


def in_price_partitions(partitions: Collection[str]) -> Column:
    """Build an IN predicate on ``price_partition``. ``isin`` would make hundreds of JVM calls, one per value."""
    in_list = ", ".join(map(repr, sorted(partitions)))
    return expr(f"{_PRICE_PARTITION} IN ({in_list})") if partitions else lit(False)


def price_subfolder(is_hot: Column) -> Column:
    """Return the output subdirectory for a price row.

    Hot partitions, which the next load is likely to update, share one directory. Cold ones are bucketed by series.
    """
    bucket = pmod(xxhash64("series_code"), lit(COLD_PRICE_FOLDER_COUNT))
    return when(is_hot, "live").otherwise(concat(lit("settled-"), bucket))


DIM_OPERATOR = Table(
    "dim_operator",
    schemas.DIM_OPERATOR,
    surrogate_key="operator_sk",
    not_null=("operator_code", "effective_from", "is_current"),
    versioned=True,
)
DIM_WELL = Table(
    "dim_well",
    schemas.DIM_WELL,
    surrogate_key="well_sk",
    not_null=("well_id", "effective_from", "is_current"),
    versioned=True,
)
DIM_LICENCE_STATUS = Table(
    "dim_licence_status",
    schemas.schema(schemas.DIM_LICENCE_STATUS, added_on=schemas.DATE),
    surrogate_key="licence_status_sk",
    natural_key=("licence_status",),
    not_null=("licence_status",),
)
DIM_WELL_TYPE = Table(
    "dim_well_type",
    schemas.schema(schemas.DIM_WELL_TYPE, added_on=schemas.DATE),
    surrogate_key="well_type_sk",
)
FACT_OIL_PRICE = Table(
    "fact_oil_price",
    schemas.schema(schemas.FACT_OIL_PRICE, last_run_date=schemas.DATE),
    surrogate_key="oil_price_sk",
    natural_key=("series_code", "price_date"),
    not_null=("series_code", "price_date", "oil_price_usd"),
    partition=price_partition,
)
FACT_WELL_SNAPSHOT = Table(
    "fact_well_snapshot",
    schemas.WELL_SNAPSHOTS,
    surrogate_key="snapshot_sk",
    not_null=("snapshot_date", "well_id"),
    keys_restart=True,
)

GOLD_TABLES = (
    DIM_OPERATOR,
    DIM_WELL,
    DIM_LICENCE_STATUS,
    DIM_WELL_TYPE,
    FACT_OIL_PRICE,
    FACT_WELL_SNAPSHOT,
)
# Incrementally loaded tables. The snapshot is fully refreshed on every load.
ACCUMULATING_TABLES = tuple(
    table for table in GOLD_TABLES if table is not FACT_WELL_SNAPSHOT
)
