"""Entry points that run a batch job over the tables in ``data_dir`` and return its output.

Input data is never modified. Output goes to the lakehouse under ``root``, or to a new one in the shared
scratch folder if no root is given. Merge jobs start from the stored tables in ``data_dir`` and replace the
tables published under ``root``; only the daily job continues from the existing state of ``root``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from wellhouse import schemas, star
from wellhouse.batch import Batch, utc_now
from wellhouse.cleansing.prices import get_latest_records
from wellhouse.cleansing.wells import clean_wells, rejected_wells
from wellhouse.concurrency import run_concurrently
from wellhouse.functions.casts import parse_amount
from wellhouse.marts.operators import operator_footprints
from wellhouse.operators.calendar import get_latest_date, collect_run_dates
from wellhouse.operators.merge import CHANGE_TYPE_COLUMN, UPDATED
from wellhouse.operators.totals import count_rows, union_all
from wellhouse.operators.validation import UNDETERMINED_REASON
from wellhouse.options import CASE_INSENSITIVE, CLASSIC, STRICT, LoadOptions
from wellhouse.plans import (
    archive,
    daily,
    dashboard,
    gold,
    maintenance,
    refining,
    restore,
    staging,
    takeover,
    views,
)
from wellhouse.sources.price_pages import page_records
from wellhouse.sources.tables import read_gold_tables, read_table, read_tables
from wellhouse.storage.folders import repartition_for_write
from wellhouse.storage.lake import MARKET_VIEW, Lake
from wellhouse.storage.warehouse import Table, Warehouse

# Bronze, silver and quarantine


def registry_file_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the registry text files and return both valid and malformed lines."""
    lake = Lake.at(spark, root)
    valid_df = lake.registry.read().withColumn(
        "field_count", lit(len(schemas.REGISTRY_COLUMNS))
    )
    lines_df = union_all([valid_df, lake.line_rejects.read()]).withColumn(
        "is_malformed", isnotnull("line_text")
    )
    return lines_df.select(
        "line_id", "file_name", "field_count", "is_malformed", *schemas.REGISTRY_COLUMNS
    )


def well_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine registry rows that fail validation and return the raw rows with their first rejection reason."""
    lake = Lake.at(spark, root)
    extracts_df = read_table(spark, data_dir, "well_extracts")
    lake.well_rejects.replace(
        repartition_for_write(rejected_wells(extracts_df)),
        collect_run_dates(extracts_df),
    )
    return _select_row_output(lake.well_rejects.read())


# Staging


def well_staging_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload the well staging table from each run date's silver partition in order and return the last load."""
    lake = Lake.at(spark, root)
    extracts_df = read_table(spark, data_dir, "well_extracts")
    _stage_wells(lake, extracts_df, collect_run_dates(extracts_df))
    return lake.staging_wells.read().drop("row_id")


# Single-table gold loads


def dim_operator_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge every run into the operator dimension using the classic SCD2 rules and return all versions."""
    return _merge_each_run(
        spark, data_dir, root, star.DIM_OPERATOR, gold.operator_links, CLASSIC
    )


def dim_operator_merge_strict(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge every run into the operator dimension, versioning only actual changes, and return all versions."""
    return _merge_each_run(
        spark, data_dir, root, star.DIM_OPERATOR, gold.operator_links, STRICT
    )


def dim_operator_merge_caseless(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge every run into the operator dimension, ignoring case and trailing spaces, and return all versions.

    Existing rows keep their spelling. New rows use their run's lexicographically smallest spelling of the pair.
    """
    return _merge_each_run(
        spark, data_dir, root, star.DIM_OPERATOR, gold.operator_links, CASE_INSENSITIVE
    )


def dim_well_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge every run into the well dimension using the classic SCD2 rules and return all versions."""
    return _merge_each_run(
        spark, data_dir, root, star.DIM_WELL, gold.well_attributes, CLASSIC
    )


def dim_well_merge_strict(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge every run into the well history, one current row per staged well; returns all versions."""
    return _merge_each_run(
        spark, data_dir, root, star.DIM_WELL, gold.well_attributes, STRICT
    )


def dim_licence_status_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new licence statuses and return the full lookup table."""
    return _extend_lookup(spark, data_dir, root, star.DIM_LICENCE_STATUS)


def dim_well_type_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new combinations of fluid, mode, type and structure and return the full lookup table."""
    return _extend_lookup(spark, data_dir, root, star.DIM_WELL_TYPE)


def price_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert every run's staged prices, updating existing dates and inserting new ones, and return the fact table."""
    lake = Lake.at(spark, root)
    pages_df = read_table(spark, data_dir, "price_pages")
    run_dates = collect_run_dates(pages_df)
    warehouse, prices_df = run_concurrently(
        spark,
        lambda: _import_stored(lake, data_dir, [star.FACT_OIL_PRICE]),
        lambda: _stage_all_prices(lake, pages_df, run_dates),
    )
    return _read_without_load_times(
        gold.merge_runs(warehouse, {star.FACT_OIL_PRICE: prices_df}, run_dates),
        star.FACT_OIL_PRICE,
    )


def well_snapshot_reload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the well snapshot with each run's cleaned rows in order and return the last snapshot."""
    extracts_df = read_table(spark, data_dir, "well_extracts")
    table = star.FACT_WELL_SNAPSHOT
    warehouse = Lake.at(spark, root).warehouse()
    return _read_without_load_times(
        gold.merge_runs(
            warehouse, {table: clean_wells(extracts_df)}, collect_run_dates(extracts_df)
        ),
        table,
    )


# Full star schema jobs


def gold_merge_all(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge each run into all six gold tables atomically and return the change counts per run and table."""
    lake = Lake.at(spark, root)
    extracts_df, pages_df = read_tables(spark, data_dir, "well_extracts", "price_pages")
    run_dates = collect_run_dates(extracts_df, pages_df)
    baseline, staged_dfs = _import_and_stage(
        lake, data_dir, extracts_df, pages_df, run_dates
    )
    load_log_df = gold.merge_runs(baseline, staged_dfs, run_dates).load_log()
    return load_log_df.filter(col("release") > baseline.release).select(
        col("marks")[gold.MERGED_THROUGH].cast("date").alias("run_date"),
        *("table_name", "inserted_rows", "updated_rows", "total_rows"),
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge every run, rebuild the dashboard datasets after each, and return the headline KPIs of all runs."""
    lake = Lake.at(spark, root)
    extracts_df, pages_df = read_tables(spark, data_dir, "well_extracts", "price_pages")
    run_dates = collect_run_dates(extracts_df, pages_df)
    (warehouse, staged_dfs), _ = run_concurrently(
        spark,
        lambda: _import_and_stage(lake, data_dir, extracts_df, pages_df, run_dates),
        lambda: lake.well_rejects.replace(
            repartition_for_write(rejected_wells(extracts_df)), run_dates
        ),
    )
    for run_date in run_dates:
        warehouse = gold.merge_runs(warehouse, staged_dfs, [run_date])
        dashboard.refresh(lake, warehouse, lake.well_rejects.read([run_date]))
    return dashboard.store(lake).read(dashboard.HEADLINE_KPIS)


def gold_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive the stored gold tables under the latest snapshot date and return each archive's row count.

    The archives are written twice to simulate a rerun; the second write overwrites the first.
    """
    lake = Lake.at(spark, root)
    snapshots_df = read_table(spark, data_dir, "well_snapshots")
    tables = {
        **read_gold_tables(spark, data_dir),
        star.FACT_WELL_SNAPSHOT: snapshots_df,
    }
    archive_date = get_latest_date(snapshots_df, "snapshot_date")
    run_dates = [archive_date] if archive_date else []
    for run_date in run_dates * 2:
        archive.archive_tables(lake, tables, run_date)
    archive_dfs = {
        name: archive_table.read(run_dates)
        for name, archive_table in lake.archives.items()
    }
    return count_rows(archive_dfs, "archive_name", "row_count").select(
        "archive_name",
        lit(archive_date).cast("date").alias("archive_date"),
        "row_count",
    )


def daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily job for every run date, starting from the stored tables, and return the archived market views."""
    return (
        _run_all_days(spark, data_dir, root)
        .archives[MARKET_VIEW]
        .read()
        .drop("run_date")
    )


def caseless_warehouse_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the daily job ignoring case and trailing spaces, and return the market views with per-operator counts.

    Each operator's licensees and well versions are counted as of the run that produced the view.
    """
    lake = _run_all_days(spark, data_dir, root, CASE_INSENSITIVE)
    market_archive = lake.archives[MARKET_VIEW]

    def compute_operator_counts(run_date: date, release: Warehouse) -> DataFrame:
        dimensions = release.read_current(star.DIM_OPERATOR), release.read(
            star.DIM_WELL
        )
        return operator_footprints(*dimensions, ignore_case=True).withColumn(
            "snapshot_date", lit(run_date)
        )

    # If there are no runs, use a sentinel date that matches nothing so the result keeps its schema.
    releases = gold.find_releases_by_run(
        lake.warehouse(), market_archive.dates() or [date.max]
    )
    counts_df = union_all(
        compute_operator_counts(run_date, release)
        for run_date, release in releases.items()
    )
    return (
        market_archive.read()
        .drop("run_date")
        .join(counts_df, ["snapshot_date", "operator_code"], "left")
    )


def daily_run_resume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a restart: interrupt the last run between two merges, resume it, then rerun it.

    Return each gold table's row counts as seen by readers during the interruption and after completion.
    """
    lake = _create_lake_from_stored(spark, data_dir, root)
    extracts_df, pages_df = read_tables(spark, data_dir, "well_extracts", "price_pages")
    run_dates = collect_run_dates(extracts_df, pages_df)
    resume_dates = run_dates[-1:]
    daily.run_days(
        spark,
        lake.root,
        run_dates,
        extracts_df,
        pages_df,
        stop_after="merge_dim_operator",
    )
    release_at_stop = lake.warehouse()
    for _request in ("resume", "repeat"):
        daily.run_days(spark, lake.root, resume_dates, extracts_df, pages_df)
    final_release = lake.warehouse()

    tables_by_metric = {
        "rows_at_stop": {
            table.name: release_at_stop.read(table) for table in star.GOLD_TABLES
        },
        "total_rows": {
            table.name: final_release.read(table) for table in star.GOLD_TABLES
        },
        "current_rows": {
            table.name: final_release.read_current(table)
            for table in star.GOLD_TABLES
            if table.versioned
        },
        "archived_rows": {
            table.name: lake.archives[name].read(resume_dates)
            for table, name in archive.ARCHIVE_NAMES.items()
        },
    }
    counts_df = union_all(
        count_rows(tables, "table_name", metric)
        for metric, tables in tables_by_metric.items()
    )
    return counts_df.groupBy("table_name").agg(
        *(F.max(metric).alias(metric) for metric in tables_by_metric)
    )


# Corrections


def licensee_change_replay(
    spark: SparkSession, data_dir: str, root: str | None = None, new_code: str = "NEWCO"
) -> DataFrame:
    """Merge the latest run, rename its most frequent licensee, merge again, and return that operator's versions."""
    lake = Lake.at(spark, root)
    extracts_df = read_table(spark, data_dir, "well_extracts")
    replay_dates = collect_run_dates(extracts_df)[-1:]
    warehouse, _ = run_concurrently(
        spark,
        lambda: _import_stored(lake, data_dir, [star.DIM_OPERATOR]),
        lambda: _stage_wells(lake, extracts_df, replay_dates),
    )
    operator_filter = lit(False)
    if link := takeover.find_most_frequent_link(lake.staging_wells.read()):
        batch = Batch(replay_dates[0])
        gold.merge_run(warehouse, {star.DIM_OPERATOR: lake.staging_wells.read()}, batch)
        warehouse = takeover.rename_licensee(lake, link, new_code, batch)
        operator_filter = col("operator_code") == link.operator_code
    return (
        _read_without_load_times(warehouse, star.DIM_OPERATOR)
        .filter(operator_filter)
        .drop("operator_sk")
    )


def dim_well_rollback(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    restore_date: date = date(2024, 6, 30),
) -> DataFrame:
    """Roll back the well dimension to ``restore_date`` and return it with the reopened versions flagged."""
    stored_df = read_table(spark, data_dir, "dim_well")
    warehouse = maintenance.roll_back(
        Lake.at(spark, root), star.DIM_WELL, restore_date, stored_df
    )
    restored_df = warehouse.read_with_changes(star.DIM_WELL).drop(
        *schemas.AUDIT_TIMESTAMPS.names
    )
    return restored_df.withColumn(
        "was_reopened", col(CHANGE_TYPE_COLUMN).eqNullSafe(UPDATED)
    ).drop(CHANGE_TYPE_COLUMN)


def gold_restore_from_lake(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate disaster recovery: run the daily job, rebuild the warehouse from its archives, and report data loss.

    The rebuilt tables are written to a separate lakehouse, ``restored``, under the root.
    """
    lake = _run_all_days(spark, data_dir, root)
    restored_warehouse = restore.restore_warehouse(
        lake, Lake(spark, lake.path("restored"))
    )
    return restore.compare_restored(restored_warehouse, lake.warehouse())


def dim_operator_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Collapse the operator dimension's redundant versions into contiguous periods and return the periods."""
    periods_df = maintenance.compact_operators(
        read_table(spark, data_dir, "dim_operator")
    )
    table = maintenance.OPERATOR_PERIODS
    return maintenance.publish_derived(Lake.at(spark, root), table, periods_df).read(
        table
    )


def well_history_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild each well's operator and mode history from all archived snapshots and return its versions."""
    history_df = maintenance.rebuild_well_history(
        read_table(spark, data_dir, "well_snapshots")
    )
    table = maintenance.WELL_HISTORY
    return maintenance.publish_derived(Lake.at(spark, root), table, history_df).read(
        table
    )


def _select_row_output(df: DataFrame) -> DataFrame:
    return df.select(
        "row_id",
        "run_date",
        *df.drop("run_date", *schemas.INGESTION_METADATA.names).columns,
    )


def _read_without_load_times(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).drop(*schemas.AUDIT_TIMESTAMPS.names)


def _stage_wells(lake: Lake, extracts_df: DataFrame, run_dates: Sequence[date]) -> None:
    lake.silver_wells.replace(clean_wells(extracts_df), run_dates)
    for run_date in run_dates:
        staging.stage_wells(lake, run_date)
    if not run_dates:
        lake.staging_wells.clear()


def _stage_all_prices(
    lake: Lake, pages_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    staged_df = gold.stage_by_run(get_latest_records(page_records(pages_df)))
    staging.quarantine_invalid_prices(lake, staged_df, run_dates)
    return staged_df


def _import_stored(
    lake: Lake, data_dir: str, tables: Sequence[Table] = star.ACCUMULATING_TABLES
) -> Warehouse:
    return gold.import_tables(lake, read_gold_tables(lake.spark, data_dir, tables))


def _import_and_stage(
    lake: Lake,
    data_dir: str,
    extracts_df: DataFrame,
    pages_df: DataFrame,
    run_dates: Sequence[date],
) -> tuple[Warehouse, dict[Table, DataFrame]]:
    warehouse, wells_df, prices_df = run_concurrently(
        lake.spark,
        lambda: _import_stored(lake, data_dir),
        lambda: gold.stage_by_run(
            clean_wells(extracts_df).select("run_date", *gold.MERGED_WELL_COLUMNS)
        ),
        lambda: _stage_all_prices(lake, pages_df, run_dates),
    )
    return warehouse, gold.map_staged_to_gold(wells_df, prices_df)


def _run_all_days(
    spark: SparkSession, data_dir: str, root: str | None, options: LoadOptions = CLASSIC
) -> Lake:
    lake = _create_lake_from_stored(spark, data_dir, root)
    extracts_df, pages_df = read_tables(spark, data_dir, "well_extracts", "price_pages")
    daily.run_days(
        spark,
        lake.root,
        collect_run_dates(extracts_df, pages_df),
        extracts_df,
        pages_df,
        options,
    )
    return lake


def _create_lake_from_stored(
    spark: SparkSession, data_dir: str, root: str | None
) -> Lake:
    lake = Lake.at(spark, root)
    if not lake.warehouse().tables:
        _import_stored(lake, data_dir)
    return lake


def _merge_each_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    table: Table,
    select_attributes: Callable[[DataFrame], DataFrame],
    options: LoadOptions,
) -> DataFrame:
    lake = Lake.at(spark, root)
    extracts_df = read_table(spark, data_dir, "well_extracts")
    warehouse, staged_df, run_dates = run_concurrently(
        spark,
        lambda: _import_stored(lake, data_dir, [table]),
        lambda: gold.stage_by_run(select_attributes(clean_wells(extracts_df))),
        lambda: collect_run_dates(extracts_df),
    )
    return _read_without_load_times(
        gold.merge_runs(warehouse, {table: staged_df}, run_dates, options), table
    )


def _extend_lookup(
    spark: SparkSession, data_dir: str, root: str | None, table: Table
) -> DataFrame:
    """Merge all runs in a single pass, which is safe because lookup tables are insert-only."""
    lake = Lake.at(spark, root)
    extracts_df = read_table(spark, data_dir, "well_extracts")
    warehouse, latest_run_date = run_concurrently(
        spark,
        lambda: _import_stored(lake, data_dir, [table]),
        lambda: get_latest_date(extracts_df, "run_date"),
    )
    if latest_run_date:
        warehouse = gold.merge_run(
            warehouse, {table: clean_wells(extracts_df)}, Batch(latest_run_date)
        )
    return _read_without_load_times(warehouse, table)
