"""Entry points for data quality checks on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellhouse import star
from wellhouse.cleansing.prices import lake_prices, get_latest_records
from wellhouse.cleansing.wells import clean_wells
from wellhouse.operators.calendar import (
    get_latest_date,
    filter_latest_date,
    collect_run_dates,
)
from wellhouse.quality import changes, dimensions, extracts, prices
from wellhouse.scratch import materialize
from wellhouse.sources.price_pages import flatten_pages, page_records
from wellhouse.sources.tables import read_gold_tables, read_table, read_tables
from wellhouse.storage.folders import repartition_for_write
from wellhouse.storage.lake import Lake

# Registry extracts


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts against silver plus quarantine per run, with reject counts by reason."""
    return extracts.reconcile_layers(read_table(spark, data_dir, "well_extracts"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay in days and duplicate row counts per run."""
    return extracts.arrival_delays(read_table(spark, data_dir, "well_extracts"))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per run: nulls, blanks, placeholders, distinct values and length."""
    return extracts.profile_columns(read_table(spark, data_dir, "well_extracts"))


def date_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates that pass validation but are missing, unparseable or implausible."""
    return extracts.audit_dates(read_table(spark, data_dir, "well_extracts"))


def staging_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned values that exceed the declared staging column lengths."""
    return extracts.width_violations(
        clean_wells(read_table(spark, data_dir, "well_extracts"))
    )


def dedupe_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned rows by run and well, reporting conflicts between duplicates."""
    return extracts.dedupe_wells(
        clean_wells(read_table(spark, data_dir, "well_extracts"))
    )


def licence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licences whose wellbores have conflicting licensees, statuses or issue dates."""
    return extracts.licence_conflicts(
        clean_wells(read_table(spark, data_dir, "well_extracts"))
    )


def status_code_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each status code to its usual description and report rare conflicting descriptions."""
    return extracts.status_code_meanings(
        clean_wells(read_table(spark, data_dir, "well_extracts"))
    )


def extract_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wells added, removed and changed between consecutive extracts."""
    return changes.change_feed(read_table(spark, data_dir, "well_extracts"))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined wells were corrected at the source and which still fail validation."""
    return changes.quarantine_recovery(read_table(spark, data_dir, "well_extracts"))


# Star schema


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for the latest run's staging tables and the stored gold tables."""
    extracts_df, pages_df, snapshots_df = read_tables(
        spark, data_dir, "well_extracts", "price_pages", "well_snapshots"
    )
    return dimensions.row_count_report(
        clean_wells(filter_latest_date(extracts_df, "run_date")),
        get_latest_records(
            page_records(
                pages_df.filter(
                    col("run_date") == get_latest_date(pages_df, "run_date")
                )
            )
        ),
        {
            **read_gold_tables(spark, data_dir),
            star.FACT_WELL_SNAPSHOT: filter_latest_date(snapshots_df, "snapshot_date"),
        },
    )


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SCD2 dimension keys with an invalid version history and the type of violation."""
    return dimensions.audit_versions(
        *read_tables(spark, data_dir, "dim_well", "dim_operator")
    )


def version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SCD2 versions created by each load and how many of them contain no changes."""
    return dimensions.version_churn(
        *read_tables(spark, data_dir, "dim_well", "dim_operator")
    )


def caseless_operator_licensees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and match operator-licensee pairs, ignoring case and trailing spaces."""
    extracts_df, dim_operator = read_tables(
        spark, data_dir, "well_extracts", "dim_operator"
    )
    return dimensions.case_insensitive_links(clean_wells(extracts_df), dim_operator)


def vanished_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wells that are current in the dimension but missing from the latest staged extract."""
    return changes.vanished_wells(
        *read_tables(spark, data_dir, "dim_well", "well_extracts")
    )


def untracked_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale well dimension values in columns that do not trigger a new SCD2 version."""
    return changes.untracked_drift(
        *read_tables(spark, data_dir, "dim_well", "well_extracts")
    )


# Prices


def price_page_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check record counts against the API's reported total per run and series, and quarantine malformed pages."""
    pages_df = read_table(spark, data_dir, "price_pages")
    audit_columns = [*pages_df.columns, "is_unreadable", "total", "record_no", "period"]
    flattened_df = materialize(
        flatten_pages(pages_df).select(*audit_columns), "flat-pages"
    )
    Lake.at(spark, root).page_rejects.replace(
        repartition_for_write(flattened_df.filter("is_unreadable")),
        collect_run_dates(pages_df),
    )
    return prices.audit_pages(flattened_df)


def price_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingested records that would violate the price fact table's constraints, per run and series."""
    return prices.constraint_report(
        flatten_pages(read_table(spark, data_dir, "price_pages"))
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price that an upsert overwrites with a different value."""
    pages_df, fact_oil_price = read_tables(
        spark, data_dir, "price_pages", "fact_oil_price"
    )
    return prices.price_revisions(page_records(pages_df), fact_oil_price)


def price_routes_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake's latest prices against the upserted fact table, per series."""
    pages_df, fact_oil_price = read_tables(
        spark, data_dir, "price_pages", "fact_oil_price"
    )
    records_df = materialize(
        page_records(pages_df).drop("product_name", "units"), "page-records"
    )
    latest_run_df = records_df.filter(
        col("run_date") == get_latest_date(pages_df, "run_date")
    )
    return prices.reconcile_lake_and_fact(
        lake_prices(latest_run_df), prices.upserted_prices(records_df, fact_oil_price)
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days with no price in each series, for backfilling."""
    return prices.price_gaps(read_table(spark, data_dir, "fact_oil_price"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-day price spikes that are likely data errors."""
    return prices.price_spikes(read_table(spark, data_dir, "fact_oil_price"))
