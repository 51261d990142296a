"""Tests for the daily job: checkpointing, recovery, run ordering and load options."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    create_df,
    page,
    get_physical_plan,
    make_raw_well,
    collect_sorted_rows,
    make_dimension_row,
)
from wellhouse import concurrency, schemas, star
from wellhouse.marts import queries as marts
from wellhouse.operators.constraints import ConstraintViolation
from wellhouse.options import LoadOptions
from wellhouse.plans import (
    daily,
    dashboard,
    gold,
    maintenance,
    restore,
    run_reports,
    views,
)
from wellhouse.plans.ledger import RunLedger
from wellhouse.plans.refining import RowCountMismatch
from wellhouse.storage.lake import MARKET_VIEW, Lake
from wellhouse.storage.warehouse import Warehouse
from wellhouse.streaming.feeds import Feed
from wellhouse.streaming.wells import start_dimension_merge

# The operator has two licensees, so every merge adds two versions, which makes a repeated merge of a date detectable.
WELLS = [
    make_raw_well(
        10 * day_index + well_number,
        f"W{well_number}",
        day,
        licensee_code=f"L{well_number}",
    )
    for day_index, day in enumerate((DAY_1, DAY_2, DAY_3))
    for well_number in (1, 2)
]
PAGES = [
    page(1, [(str(DAY_1), "70")]),
    page(2, [(str(DAY_2), "72"), (str(DAY_1), "71")], DAY_2),
]


def run(lake, *dates, wells=WELLS, pages=PAGES, stop_after="archive", **options):
    sources = create_df(lake.spark, schemas.WELL_EXTRACTS, wells), create_df(
        lake.spark, schemas.PRICE_PAGES, pages
    )
    daily.run_days(
        lake.spark, lake.root, dates, *sources, LoadOptions(**options), stop_after
    )


def reload(lake, day, wells=WELLS):
    daily.reload_day(
        lake.spark, lake.root, day, create_df(lake.spark, schemas.WELL_EXTRACTS, wells)
    )


def snapshot_lake(lake):
    """Collect the gold tables, archives and well datasets, excluding load-specific surrogate keys and timestamps."""
    warehouse = lake.warehouse()
    datasets = [
        lake.bronze_wells,
        lake.silver_wells,
        lake.well_rejects,
        *lake.archives.values(),
    ]
    dfs = [
        *map(warehouse.read, star.GOLD_TABLES),
        *(dataset.read() for dataset in datasets),
    ]
    timestamp_cols = [
        *schemas.AUDIT_TIMESTAMPS.names,
        "ingestion_date",
        "quarantine_date",
    ]
    return [
        collect_sorted_rows(
            df.drop(
                *timestamp_cols, *(table.surrogate_key for table in star.GOLD_TABLES)
            )
        )
        for df in dfs
    ]


@pytest.fixture(scope="module")
def plain_lake(spark, tmp_path_factory):
    """Return a baseline lake with three successful daily loads."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("plain")))
    run(lake, DAY_1, DAY_2, DAY_3)
    return lake


def count_operator_versions(lake):
    return lake.warehouse().read(star.DIM_OPERATOR).count()


def read_market_view_archive(lake):
    return collect_sorted_rows(
        lake.archives[MARKET_VIEW].read(),
        "snapshot_date",
        "latest_oil_price_usd",
        "total_wells",
    )


def test_archives_keep_point_in_time_prices_and_completed_dates_are_skipped(lake):
    run(lake, DAY_2, DAY_1)
    published = lake.warehouse()
    run(lake, DAY_1, DAY_2, wells=[], pages=[])
    assert lake.warehouse() == published
    assert read_market_view_archive(lake) == [
        (DAY_1, Decimal(70), 2),
        (DAY_2, Decimal(72), 2),
    ]
    assert collect_sorted_rows(
        published.read(star.FACT_OIL_PRICE), "oil_price_usd"
    ) == [(Decimal(71),), (Decimal(72),)]


def test_run_resumes_after_each_stage_without_rereading_sources(lake):
    run(lake, DAY_1, stop_after="land_prices")
    for stage in daily.STAGES:
        run(lake, DAY_1, wells=[], pages=[], stop_after=stage)
        assert lake.warehouse().release == (1 if stage in ("publish", "archive") else 0)
    assert count_operator_versions(lake) == 2
    assert read_market_view_archive(lake) == [(DAY_1, Decimal(70), 2)]


def test_retry_is_idempotent_after_crash_between_publish_and_ledger_write(
    lake, monkeypatch
):
    original_record = RunLedger.record

    def crash_on_publish(ledger, entry, result=None):
        if entry.startswith("publish"):
            raise ConnectionError
        original_record(ledger, entry, result)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RunLedger, "record", crash_on_publish)
        run(lake, DAY_1)
    run(lake, DAY_1)
    assert count_operator_versions(lake) == 2
    assert read_market_view_archive(lake) == [(DAY_1, Decimal(70), 2)]


def test_merges_prepared_on_stale_release_are_recomputed(lake):
    run(lake, DAY_1, DAY_2, stop_after="merge_fact_well_snapshot")
    maintenance.roll_back(lake, star.DIM_OPERATOR, date(2000, 1, 1))
    run(lake, DAY_2)
    assert (
        collect_sorted_rows(lake.warehouse().read(star.DIM_OPERATOR), "effective_from")
        == [(DAY_2,)] * 2
    )


def test_runs_must_be_sequential_and_in_date_order(spark, lake):
    run(lake, DAY_2, stop_after="stage_wells")
    for day in (DAY_1, DAY_3):
        with pytest.raises(daily.RunOutOfOrder):
            run(lake, day)
    daily.abandon_day(spark, lake.root, DAY_2)
    run(lake, DAY_3)
    assert read_market_view_archive(lake) == [(DAY_3, None, 2)]


@pytest.mark.parametrize("option", ["enforce_widths", "fail_on_invalid_prices"])
def test_constraint_violation_blocks_downstream_stages(lake, option):
    invalid_sources = {
        "wells": [make_raw_well(1, well_name="N" * 51)],
        "pages": [page(1, [("2025-04", "70")])],
    }
    with pytest.raises(ConstraintViolation):
        run(lake, DAY_1, **invalid_sources, **{option: True})
    assert lake.warehouse().release == 0 and read_market_view_archive(lake) == []

    run(lake, DAY_1, **invalid_sources)
    assert read_market_view_archive(lake) == [(DAY_1, None, 1)]
    assert collect_sorted_rows(
        lake.price_rejects.read(), "period", "reject_reason"
    ) == [("2025-04", "INVALID_DATE")]


def test_staging_applies_load_options(lake):
    epoch = date(1900, 1, 1)
    wells = [
        make_raw_well(1),
        make_raw_well(2, fin_drl_date=""),
        make_raw_well(3, "W2", license_issue_date=None),
    ]
    pages = [page(1, [("2025-03-31", "69"), ("2025-04-01", "70")])]
    options = {
        "quarantine_unrouted": True,
        "dedupe_wells": True,
        "blank_date": epoch,
        "newest_prices": 1,
    }
    run(lake, DAY_1, wells=wells, pages=pages, stop_after="stage_prices", **options)
    assert collect_sorted_rows(lake.staging_wells.read(), "row_id", "fin_drl_date") == [
        (2, epoch)
    ]
    assert collect_sorted_rows(lake.well_rejects.read(), "row_id", "reject_reason") == [
        (3, "OTHER")
    ]
    assert collect_sorted_rows(lake.staging_prices.read(), "period") == [
        ("2025-04-01",)
    ]


def test_expired_versions_are_archived_only_when_enabled(lake):
    run(lake, DAY_1, DAY_2)
    run(lake, DAY_3, archive_history=True)
    counts_df = lake.archives["dim_operator"].read().groupBy("run_date").count()
    assert collect_sorted_rows(counts_df) == [(DAY_1, 2), (DAY_2, 2), (DAY_3, 6)]


def test_batch_loads_remaining_tables_for_date_merged_by_stream(lake, plain_lake):
    run(lake, DAY_1, DAY_2, stop_after="land_prices")
    start_dimension_merge(lake, Feed.of_folders(lake.bronze_wells)).awaitTermination()
    assert gold.merged_through(lake.warehouse(), star.DIM_WELL) == DAY_2
    run(lake, DAY_2, DAY_3)
    assert snapshot_lake(lake) == snapshot_lake(plain_lake)


def test_reload_replaces_bad_extract_and_preserves_earlier_dates(lake, plain_lake):
    bad_wells = [
        make_raw_well(98, "W9", DAY_2, operator_code="BAD", licence_status="Bad"),
        make_raw_well(99, "", DAY_2),
    ]
    run(
        lake,
        DAY_1,
        DAY_2,
        DAY_3,
        wells=[*(row for row in WELLS if row["run_date"] != DAY_2), *bad_wells],
    )
    before = lake.warehouse()
    day_1_files = lake.archives["dim_well"].read([DAY_1]).inputFiles()

    reload(lake, DAY_2, [row for row in WELLS if row["run_date"] == DAY_2])
    after = lake.warehouse()
    assert snapshot_lake(lake) == snapshot_lake(plain_lake)
    assert lake.archives["dim_well"].read([DAY_1]).inputFiles() == day_1_files
    old, new = (
        set(
            collect_sorted_rows(
                warehouse.read(star.DIM_OPERATOR), "operator_sk", "effective_from"
            )
        )
        for warehouse in (before, after)
    )
    assert {day for _, day in old & new} == {DAY_1} and min(new - old)[0] > max(old)[0]
    active_paths = {f"{after.root}/{folder}" for folder in after.folders()}
    assert not active_paths & set(
        after.superseded_folders(after.release - before.release)
    )

    run(lake, DAY_2, wells=bad_wells)
    assert lake.warehouse() == after


def test_daily_job_resumes_failed_reload(lake, plain_lake, monkeypatch):
    run(lake, DAY_1, DAY_2, wells=WELLS[:2])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(daily.staging, "stage_wells", None)
        reload(lake, DAY_2)
    with pytest.raises(daily.RunOutOfOrder):
        run(lake, DAY_3)
    run(lake, DAY_2, DAY_3)
    assert snapshot_lake(lake) == snapshot_lake(plain_lake)


def test_reload_rejects_date_that_was_never_loaded(plain_lake):
    with pytest.raises(daily.RunOutOfOrder, match="never"):
        reload(plain_lake, date(2025, 1, 1))


def test_silver_row_count_mismatch_is_recorded_and_blocks_publish(spark, lake):
    wells = [
        *WELLS,
        make_raw_well(50, "", DAY_1),
        make_raw_well(51, "W3", DAY_1, well_total_depth=None),
    ]
    run(lake, DAY_1, DAY_2, wells=wells, stop_after="type_prices", newest_prices=1)
    lake.silver_wells.on(DAY_2).replace(lake.silver_wells.read([DAY_1]).limit(1))
    with pytest.raises(RowCountMismatch, match=str(DAY_2)):
        run(lake, DAY_2)
    assert collect_sorted_rows(
        run_reports.reconciliation_report(lake, LoadOptions(newest_prices=1))
    ) == [
        (DAY_1, 4, 2, 1, 1, 0, 1, 0, True, 2),
        (DAY_2, 2, 1, 0, 0, 1, 1, 1, False, 2),
    ]
    assert read_market_view_archive(lake) == [(DAY_1, Decimal(70), 2)]

    reload(lake, DAY_2)
    assert collect_sorted_rows(run_reports.reconciliation_report(lake))[-1] == (
        DAY_2,
        2,
        2,
        0,
        0,
        0,
        2,
        0,
        True,
        2,
    )


def test_archive_view_and_reports_inherit_ignore_case_from_load(spark, lake):
    wells = [
        make_raw_well(1, "W1"),
        make_raw_well(2, "w1 ", DAY_2, operator_code="op1"),
        make_raw_well(3, "W2", DAY_2),
    ]
    run(lake, DAY_1, DAY_2, wells=wells, ignore_case=True)
    expected = [(DAY_1, "OP1", 1), (DAY_2, "OP1", 2)]
    for view_df in (
        lake.archives[MARKET_VIEW].read(),
        marts.market_trend(spark, lake.root),
    ):
        assert (
            collect_sorted_rows(
                view_df, "snapshot_date", "operator_code", "total_wells"
            )
            == expected
        )
    assert collect_sorted_rows(
        views.market_view(lake.warehouse()), "operator_code", "total_wells"
    ) == [("OP1", 2)]


def test_restore_rebuilds_warehouse_from_complete_archives(lake, plain_lake):
    restored = restore.restore_warehouse(plain_lake, lake)
    original = plain_lake.warehouse()
    # The fact table keeps a price's original description, but the restore takes every column from the latest record.
    ignored_cols = [
        *schemas.AUDIT_TIMESTAMPS.names,
        "oil_price_sk",
        "series_description",
        "added_on",
    ]
    for table in star.GOLD_TABLES:
        assert collect_sorted_rows(
            restored.read(table).drop(*ignored_cols)
        ) == collect_sorted_rows(original.read(table).drop(*ignored_cols))
    assert restored.marks == original.marks


def test_restore_and_compare_scale_partitions_with_archive_size(
    spark, lake, monkeypatch
):
    plans = {}
    original_prepare = Warehouse.prepare
    num_partitions = 3 * spark.sparkContext.defaultParallelism

    def capture_plan_and_prepare(warehouse, table, rows, **options):
        plans[table] = get_physical_plan(rows)
        return original_prepare(warehouse, table, rows, **options)

    base_rows = [
        make_dimension_row(
            well_sk=key, well_id="W1", series_code=f"S{key}", price_date=DAY_1
        )
        for key in range(5 * num_partitions)
    ]
    prices = {DAY_1: Decimal(8), DAY_2: Decimal(7)}
    archived_rows = [
        {**row, "run_date": day, "oil_price_usd": price}
        for row in base_rows
        for day, price in prices.items()
    ]
    for archive in (lake.archives["dim_well"], lake.gold_prices):
        archive.replace(create_df(spark, archive.dated_schema, archived_rows))
    for limit_name in ("MIN_TASK_ROWS", "MAX_TASK_ROWS"):
        monkeypatch.setattr(concurrency, limit_name, 10)
    monkeypatch.setattr(Warehouse, "prepare", capture_plan_and_prepare)
    restored = restore.restore_warehouse(lake, Lake(spark, lake.path("restored")))
    comparison_df = restore.compare_restored(restored, restored)

    shuffle_pattern = rf"Exchange hashpartitioning\([^)]*, {num_partitions}\)"
    for table in (star.DIM_WELL, star.FACT_OIL_PRICE):
        assert "Sort" not in re.split(shuffle_pattern, plans[table])[-1]
    assert len(re.findall(shuffle_pattern, get_physical_plan(comparison_df))) == 4
    assert collect_sorted_rows(restored.read(star.FACT_OIL_PRICE), "oil_price_usd") == [
        (prices[DAY_2],)
    ] * len(base_rows)
    assert collect_sorted_rows(comparison_df.filter("restored_rows > 0")) == [
        ("dim_well", len(base_rows), 0, 0, 0),
        ("fact_oil_price", len(base_rows), None, 0, 0),
    ]


def test_dashboard_refresh_is_atomic_and_keeps_one_kpi_row_per_run(
    lake, plain_lake, monkeypatch
):
    first_release, last_release = (
        gold.find_release_as_of(plain_lake.warehouse(), day) for day in (DAY_1, DAY_3)
    )
    rejects_df = plain_lake.well_rejects.read()
    original_prepare = Warehouse.prepare

    def fail_on_last_table(warehouse, table, rows):
        return original_prepare(
            warehouse, table, None if table is dashboard.HEADLINE_KPIS else rows
        )

    def get_published_dates():
        datasets = dashboard.read_published(lake)
        return {
            collect_sorted_rows(datasets[name], "snapshot_date")[0]
            for name in ("fluid_share", "market_trend")
        }

    dashboard.refresh(lake, first_release, rejects_df)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(Warehouse, "prepare", fail_on_last_table)
        dashboard.refresh(lake, last_release, rejects_df)
    assert get_published_dates() == {(DAY_1,)}

    for _attempt in ("first", "repeated"):
        kpis_df = dashboard.refresh(lake, last_release, rejects_df).read(
            dashboard.HEADLINE_KPIS
        )
    assert (
        get_published_dates() == {(DAY_3,)}
        and len(dashboard.read_published(lake)) == 12
    )
    assert collect_sorted_rows(kpis_df) == [
        (DAY_1, 2, 1, 1000.0, "OP1", 2, 1.0, 70.0, 1, 1.0, 0),
        (DAY_3, 2, 1, 1000.0, "OP1", 2, 1.0, 71.5, 1, 1.0, 0),
    ]
