"""Entry points that run a streaming query over the available files in ``data_dir`` and return its output.

Output and checkpoints are written to the lakehouse under ``root``, or to a new one in the shared scratch
directory. Reusing a root resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wellhouse import schemas, star
from wellhouse.operators.totals import union_all
from wellhouse.plans import gold
from wellhouse.sources.tables import read_gold_tables, read_table
from wellhouse.storage.lake import Lake
from wellhouse.streaming import prices, wells
from wellhouse.streaming.feeds import Feed


def stream_silver_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate incoming registry rows and return each row's destination and late-arrival flag."""
    lake = Lake.at(spark, root)
    source = Feed.of_table(spark, data_dir, "well_extracts")
    wells.start_validation(lake, source).awaitTermination()
    id_cols = ["row_id", "run_date", "well_id"]
    typed_cols = ["licence_issue_date", "well_total_depth"]
    silver_df = lake.silver_wells.read().withColumn("destination", lit("silver"))
    rejected_df = (
        lake.well_rejects.read()
        .withColumn("destination", lit("quarantine"))
        .drop(*typed_cols)
    )
    is_late = col("landed_at").cast("date") > col("run_date")
    return union_all([silver_df, rejected_df]).select(
        *id_cols, "destination", "reject_reason", *typed_cols, is_late.alias("is_late")
    )


def stream_gold_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge each new run into the SCD Type 2 dimensions and return all well versions."""
    lake = Lake.at(spark, root)
    source = Feed.of_table(spark, data_dir, "well_extracts")
    if not lake.warehouse().tables:
        gold.import_tables(
            lake, read_gold_tables(spark, data_dir, [star.DIM_OPERATOR, star.DIM_WELL])
        )
    wells.start_dimension_merge(lake, source).awaitTermination()
    return lake.warehouse().read(star.DIM_WELL).drop(*schemas.AUDIT_TIMESTAMPS.names)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count incoming registry rows by hour and validation outcome, flagging hours above the alert threshold."""
    lake = Lake.at(spark, root)
    source = Feed.of_table(spark, data_dir, "well_extracts")
    wells.start_quality_monitor(lake, source).awaitTermination()
    return wells.HOURLY_QUALITY.read(lake)


def stream_well_latest_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain each well's latest state, handling late, duplicate and out-of-order rows."""
    lake = Lake.at(spark, root)
    source = Feed.of_table(spark, data_dir, "well_extracts")
    wells.start_latest_states(lake, source).awaitTermination()
    return wells.LATEST_STATES.read(lake)


def stream_transfer_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert whenever a well's operator in a run differs from the one stored in the warehouse."""
    lake = Lake.at(spark, root)
    source = Feed.of_table(spark, data_dir, "well_extracts")
    operators_df = wells.stored_operators(read_table(spark, data_dir, "dim_well"))
    wells.start_transfer_alerts(lake, source, operators=operators_df).awaitTermination()
    return (
        wells.transfer_alerts(lake)
        .read()
        .select("run_date", "well_id", "new_operator", "stored_operator")
    )


def stream_price_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert prices from incoming pages. A late page never overwrites a newer price."""
    lake = Lake.at(spark, root)
    source = Feed.of_table(spark, data_dir, "price_pages")
    if not prices.LIVE_PRICES.exists(lake):
        prices.seed_prices(lake, read_table(spark, data_dir, "fact_oil_price"))
    prices.start_price_upsert(lake, source).awaitTermination()
    return (
        prices.LIVE_PRICES.read(lake)
        .withColumnRenamed("page_id", "source_page_id")
        .drop("record_no")
    )
