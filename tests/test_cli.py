"""End-to-end CLI tests: create a lakehouse, load it from files, query it and repair it."""

from __future__ import annotations

import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    page,
    make_raw_well,
    collect_sorted_rows,
    write_tables,
)
from wellhouse import cli, schemas, star
from wellhouse.catalog import discover_queries
from wellhouse.storage.lake import Lake


def run(*args):
    cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield


@pytest.fixture(scope="module")
def root(shared_session, tmp_path_factory):
    """Build a lakehouse from two daily loads. One of two wells changes operator, and a third row has no well ID."""
    root = tmp_path_factory.mktemp("lakehouse")
    run("init", root)
    for run_date, operator_code, price in [(DAY_1, "OP1", "70"), (DAY_2, "OP2", "72")]:
        landing_dir = tmp_path_factory.mktemp("inbox")
        rows = [
            make_raw_well(1, "W1", licence_status="Issued"),
            make_raw_well(2, "W2", operator_code=operator_code),
            make_raw_well(3, ""),
        ]
        lines = [
            "\t".join(row.get(column, "") for column in schemas.REGISTRY_COLUMNS)
            for row in rows
        ]
        (landing_dir / "wells.txt").write_text("\n".join(lines))
        (landing_dir / "CRUDE_REF").mkdir()
        (landing_dir / "CRUDE_REF" / "0.json").write_text(
            page(1, [(str(run_date), price)])["body"]
        )
        run(
            "daily",
            root,
            "--date",
            run_date,
            "--registry-files",
            landing_dir / "wells.txt",
            "--page-files",
            landing_dir,
        )
    return root


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_and_read(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        run(*args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    return run_and_read


def test_reports_and_audits_read_daily_job_output(root, result_of):
    assert collect_sorted_rows(result_of("query", root, "market_trend")) == [
        (DAY_1, "OP1", Decimal(70), 2, 1000.0),
        (DAY_2, "OP1", Decimal(72), 1, 1000.0),
        (DAY_2, "OP2", Decimal(72), 1, 1000.0),
    ]
    assert (
        collect_sorted_rows(
            result_of("query", root, "reconcile_layers"), "silver_rows", "null_uwi_rows"
        )
        == [(2, 1)] * 2
    )
    assert (
        collect_sorted_rows(result_of("query", root, "price_page_audit"), "is_complete")
        == [(True,)] * 2
    )


def test_query_accepts_and_validates_parameters(root, result_of):
    history_df = result_of(
        "query", root, "operator_history", "--set", "operator_codes=OP2,OTHER"
    )
    assert collect_sorted_rows(history_df, "operator_code", "effective_from") == [
        ("OP2", DAY_2)
    ]
    assert result_of("query", root, "deepest_wells", "--set", "count=1").count() == 1
    for setting, expected_error in (
        ("count=many", "invalid literal"),
        ("size=1", "It has: count"),
    ):
        with pytest.raises(SystemExit, match=expected_error):
            run("query", root, "deepest_wells", "--set", setting)


def test_only_reload_overwrites_completed_run_date(root, result_of, tmp_path, capsys):
    root_copy = shutil.copytree(root, tmp_path / "copy")
    corrected_dir = write_tables(
        tmp_path / "tables",
        well_extracts=[make_raw_well(1, "W1", DAY_2, operator_code="OP9")],
    )
    run(
        "daily",
        root_copy,
        "--date",
        DAY_2,
        "--well-table",
        corrected_dir,
        "--page-table",
        corrected_dir,
    )
    assert "nothing was done" in capsys.readouterr().out

    run("reload", root_copy, "--date", DAY_2, "--well-table", corrected_dir)
    assert collect_sorted_rows(
        result_of("runs", root_copy), "bronze_rows", "is_published"
    ) == [(1, True), (3, True)]
    assert collect_sorted_rows(
        result_of("dashboard", root_copy), "top_operator", "avg_price_30d"
    ) == [("OP9", 71.0)]
    assert collect_sorted_rows(
        result_of("sql", root_copy, "SELECT wells FROM dashboard_registry_totals")
    ) == [(1,)]


def test_restore_requires_target_without_existing_warehouse(root, lake):
    with pytest.raises(SystemExit, match="--into"):
        run("restore", root)
    run("restore", root, "--into", lake.root)
    assert lake.warehouse().state(star.DIM_WELL).rows == 3


def test_sql_reads_any_release_and_date_partitions(root, result_of):
    operator_sql = (
        "SELECT operator_code FROM gold_dim_well WHERE is_current AND well_id = 'W2'"
    )
    assert collect_sorted_rows(result_of("sql", root, operator_sql)) == [("OP2",)]
    assert collect_sorted_rows(
        result_of("sql", root, operator_sql, "--release", 2)
    ) == [("OP1",)]
    assert collect_sorted_rows(
        result_of("sql", root, "SELECT run_date FROM quarantine_wells")
    ) == [(DAY_1,), (DAY_2,)]


def test_log_reports_row_changes_per_load(root, result_of):
    loads_df = result_of("log", root).filter("table_name = 'dim_well'")
    counts = collect_sorted_rows(
        loads_df, "release", "inserted_rows", "updated_rows", "total_rows"
    )
    assert counts == [(1, 0, 0, 0), (2, 2, 0, 2), (3, 1, 1, 3)]


def test_row_counts_match_loaded_tables(root, result_of):
    counts = dict(collect_sorted_rows(result_of("counts", root)))
    labels = [
        "staging.Silver_Wells",
        "staging.OilPrice",
        "gold.Dim_Well (Total)",
        "gold.Dim_Well (Current)",
    ]
    assert [counts[label] for label in labels] == [2, 1, 3, 2]


def test_job_writes_to_target_lakehouse(root, lake):
    run("query", root, "well_quarantine", "--into", lake.root)
    assert lake.well_rejects.dates() == [DAY_1, DAY_2]
    with pytest.raises(SystemExit, match="writes nothing"):
        run("query", root, "market_trend", "--into", lake.root)


def test_stream_builds_latest_state_from_bronze(root, result_of):
    run("stream", root, "latest-states")
    states_df = result_of(
        "sql", root, "SELECT well_id, operator_code FROM well_latest_state"
    )
    assert collect_sorted_rows(states_df) == [("W1", "OP1"), ("W2", "OP2")]


def test_tidy_lists_stale_directories_without_deleting_them(root, capsys):
    run("tidy", root, "--earlier-releases", 0)
    stale_dirs = capsys.readouterr().out.split()
    assert stale_dirs and all(
        "/00000002-" in stale_dir and Path(stale_dir).is_dir()
        for stale_dir in stale_dirs
    )


def test_takeover_updates_licensee_for_specified_operator_only(spark, root, tmp_path):
    root_copy = shutil.copytree(root, tmp_path / "copy")
    run("takeover", root_copy, "OP1", "L1", "BUYER")
    current_df = Lake(spark, str(root_copy)).warehouse().read_current(star.DIM_OPERATOR)
    assert collect_sorted_rows(current_df, "operator_code", "licensee_code") == [
        ("OP1", "BUYER"),
        ("OP2", "L1"),
    ]


def test_invalid_commands_exit_with_descriptive_error(root, tmp_path):
    source_args = ("--registry-files", tmp_path, "--page-files", tmp_path)
    with pytest.raises(SystemExit, match="already"):
        run("init", root)
    with pytest.raises(SystemExit, match="no warehouse"):
        run("daily", tmp_path / "mistyped", *source_args)
    with pytest.raises(SystemExit, match="cannot be loaded after"):
        run("daily", root, "--date", "2025-01-01", *source_args)


def test_stored_tables_are_imported_and_rolled_back(lake, awkward_dir):
    run("init", lake.root, "--stored", awkward_dir)
    run("rollback", lake.root, "dim_well", "2024-01-31")
    assert (
        lake.warehouse(1)
        .read(star.DIM_WELL)
        .filter("effective_from > '2024-01-31'")
        .count()
        > 0
    )
    assert (
        lake.warehouse(2)
        .read(star.DIM_WELL)
        .filter("effective_from > '2024-01-31'")
        .count()
        == 0
    )


def test_list_shows_every_query_with_description(capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(discover_queries())
